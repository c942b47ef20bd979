"""Wide subject extracts: reshape to visit rows, cohort numbering, and the analysis on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.text import visit_name

EXTRACT_KEY = ["study_id", "stage", "subject_id"]
SCORE_COLUMNS = [f"y{k}" for k in range(1, 11)]


def distinct_extracts(wide: DataFrame) -> DataFrame:
    """One row per subject; rows with equal keys are copies of each other."""
    return wide.dropDuplicates(EXTRACT_KEY)


def wide_to_long(wide: DataFrame, ids: list[str], values: list[str]) -> DataFrame:
    """One row per id and value column, t taken from the column name; null cells stay as rows."""
    long = wide.unpivot(ids, values, "column", "y")
    t = F.regexp_extract(F.col("column"), r"([0-9]+)$", 1).cast("int")
    return long.withColumn("t", t).drop("column")


def wide_to_long_scores(wide: DataFrame) -> DataFrame:
    """Ten visit rows per distinct subject, with the label 't<t>'."""
    long = wide_to_long(distinct_extracts(wide), ["study_id", "stage", "arm", "subject_id"], SCORE_COLUMNS)
    return long.select("study_id", "stage", "arm", "subject_id", "t", visit_name(F.col("t")).alias("visit"), "y")


def assign_cohorts(df: DataFrame, by: list[str], order: str, size: int, offset: int = 0,
                   bucket_bits: int = 10) -> DataFrame:
    """Number rows r = 1, 2, ... within ``by`` ordered by ``order``; cohort and position from r.

    cohort = floor((r - 1) / size) + 1 and position = (r mod size) + offset + 1,
    so positions within a cohort run 2, 3, ..., size, 1.  To keep one huge
    group out of a single task, rows are first counted per range bucket of
    ``order`` (``order >> bucket_bits``); each bucket is then numbered on its
    own and shifted by the running count of the buckets before it.
    """
    bucket = F.shiftright(F.col(order), bucket_bits)
    rows = df.withColumn("_bucket", bucket)
    counts = rows.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    within = Window.partitionBy(*by, "_bucket").orderBy(order)
    ranked = rows.join(offsets.drop("_n"), [*by, "_bucket"]).withColumn(
        "_r", F.row_number().over(within) + F.col("_before")
    )
    return ranked.withColumns(
        {
            "cohort": (F.floor((F.col("_r") - 1) / size) + 1).cast("bigint"),
            "position": ((F.col("_r") % size) + offset + 1).cast("int"),
        }
    ).drop("_bucket", "_before", "_r")


def as_clean_visits(long: DataFrame) -> DataFrame:
    """Long extract rows in the shape of the clean visit table (arm as delivered)."""
    return long.select("study_id", "stage", "subject_id", "t", "arm", "y")
