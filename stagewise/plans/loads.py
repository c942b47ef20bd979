"""Nightly loads: build the stored clean visit table and upsert later batches into it.

The stored table keeps each key's current row with its own (unsettled) arm,
in versions; a merge reads the current one, unions the
batch, keeps the winner per key by the clean-visit rule and writes the next
version.  Because the winner is a maximum, merging the same batch twice
changes nothing.  Readers settle arms over the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.plans import visits
from stagewise.sources.versions import read_current, save_version

STORED = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("row_arm", T.IntegerType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("measured_at", T.TimestampNTZType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)


def _as_feed(stored: DataFrame) -> DataFrame:
    return stored.select(
        "study_id", "stage", F.col("row_arm").alias("arm"), "subject_id", "t", "y",
        "measured_at", "recorded_at", "source",
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return read_current(spark, path, STORED)


def _save(rows: DataFrame, path: str) -> None:
    save_version(rows.select(*STORED.fieldNames()), path)


def build_table(spark: SparkSession, feed: DataFrame, path: str) -> None:
    """Store the current rows of ``feed`` as the table."""
    _save(visits.current_rows(feed), path)


def merge_batch(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Upsert ``batch`` (raw feed rows) into the stored table."""
    stored = _as_feed(read_stored(spark, path))
    feed_cols = ["study_id", "stage", "arm", "subject_id", "t", "y", "measured_at", "recorded_at", "source"]
    merged = visits.current_rows(stored.unionByName(batch.select(*feed_cols)))
    _save(merged, path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean visit table: the newest stored version with arms settled."""
    return visits.settle_arms(read_stored(spark, path))
