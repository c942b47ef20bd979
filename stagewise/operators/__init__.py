"""Generic table operators with the semantics of the analysis programs.

Merges, null-aware filters, first-match classification, reshaping, means
with a total row and arithmetic that yields null instead of failing.  Each
is a thin composition of DataFrame operations that Catalyst plans as usual.
"""
