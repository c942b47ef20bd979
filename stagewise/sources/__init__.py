"""Readers and writers: tables, CSV and moment files, result exports."""
