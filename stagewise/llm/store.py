"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stagewise.session import job_dir

#: Rows that Spark hands to Python at once; ten times as many, its default, are a lot of memory if they hold whole texts.
ROWS_AT_ONCE = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """``ROWS_AT_ONCE`` holds inside; afterwards the session has its own setting again."""
    own = spark.conf.get(_SETTING)
    spark.conf.set(_SETTING, ROWS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(_SETTING, own)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and return it read back.

    The plan of the result starts at the files: a lost executor costs no
    recomputation of earlier steps, and joins see the true size of the table.
    """
    path = job_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
