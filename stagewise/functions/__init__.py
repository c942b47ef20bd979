"""Column functions: distributions and text clean-up."""
