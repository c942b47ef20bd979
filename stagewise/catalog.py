"""Explicit schemas of the input tables and a reader for a folder of them.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a declared schema keeps column types stable whatever the files
say, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VISITS = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("arm", T.IntegerType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("visit", T.StringType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("measured_at", T.TimestampNTZType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

STUDIES = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("sponsor", T.StringType()),
        T.StructField("nst1", T.IntegerType()),
        T.StructField("nst2", T.IntegerType()),
        T.StructField("nmax", T.IntegerType()),
        T.StructField("cp1fut", T.DoubleType()),
        T.StructField("cp1lowpz", T.DoubleType()),
        T.StructField("cp2highpz", T.DoubleType()),
        T.StructField("cst1", T.DoubleType()),
        T.StructField("cst2", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("target_visit", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)

WIDE_SCORES = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("arm", T.IntegerType()),
        T.StructField("subject_id", T.LongType()),
    ]
    + [T.StructField(f"y{k}", T.DoubleType()) for k in range(1, 11)]
    + [T.StructField("extracted_at", T.TimestampNTZType())]
)

MOMENT_LINES = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("arm", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("suite_id", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField(
            "results",
            T.StructType(
                [
                    T.StructField("stdout", T.StringType()),
                    T.StructField("stderr", T.StringType()),
                    T.StructField("return_code", T.IntegerType()),
                ]
            ),
        ),
    ]
)

BENCH_TIMINGS = T.StructType(
    [
        T.StructField("suite_id", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("env", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

ENROLLMENTS = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("enrolled_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "visits": VISITS,
    "studies": STUDIES,
    "wide_scores": WIDE_SCORES,
    "moment_lines": MOMENT_LINES,
    "run_log": RUN_LOG,
    "bench_timings": BENCH_TIMINGS,
    "sites": SITES,
    "enrollments": ENROLLMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
