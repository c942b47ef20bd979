"""Text clean-up column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a value: ASCII white space plus every Unicode
# space separator (no-break space, thin space, ...), next line and BOM.
EDGE_SPACE = r"^[\s\p{Z}\x{85}\x{FEFF}]+|[\s\p{Z}\x{85}\x{FEFF}]+$"


def strip_space(col: Column) -> Column:
    """Remove white space, Unicode spaces included, at both ends.

    Most values begin and end with a visible ASCII character and are left without a search for spaces.
    """
    plain = F.substring(col, 1, 1).between("!", "~") & F.substring(col, -1, 1).between("!", "~")
    return F.when(plain, col).otherwise(F.regexp_replace(col, EDGE_SPACE, ""))


def tidy_name(col: Column) -> Column:
    """Trimmed, inner runs of white space made one blank, lower-cased; null stays null."""
    return F.lower(F.regexp_replace(strip_space(col), r"[\s\p{Z}]+", " "))


def normalise_env(col: Column) -> Column:
    """Environment code: trimmed, upper-cased, '-' read as '_' (' mem-grid' -> 'MEM_GRID')."""
    return F.regexp_replace(F.upper(F.trim(col)), "-", "_")


def parse_visit_label(col: Column) -> Column:
    """Visit number of a label like 't5', ' T05 ' or 't5' with a no-break space; else null."""
    core = strip_space(col)
    digits = F.regexp_extract(core, r"^[tT]([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def visit_name(t: Column) -> Column:
    """Visit label for visit number ``t``: 't' followed by the number, unpadded."""
    return F.concat(F.lit("t"), t.cast("string"))


def two_decimals(col: Column, fallback: str | None = None, zero_is_failure: bool = False) -> Column:
    """Number shown with exactly two decimals, rounded half up; ``fallback`` for null (or zero)."""
    shown = F.format_string("%.2f", F.round(col, 2))
    failed = col.isNull() | (col == 0) if zero_is_failure else col.isNull()
    if fallback is None:
        return F.when(~failed, shown)
    return F.when(failed, F.lit(fallback)).otherwise(shown)
