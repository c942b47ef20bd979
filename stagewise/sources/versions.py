"""Tables kept in versions, so that writing one anew disturbs nobody who reads it.

Each write makes a folder of its own below the table's; the mark that Spark leaves at the end
of a write makes it the current version.  A write that fails changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Versions that stay when a new one is written: the current one, and the one before for those who still read it.
KEPT = 2

_PREFIX = "version-"
_made_here: dict[str, list[str]] = {}


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the finished versions of the table at ``path``, the current one last."""
    files, folder = _file_system(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    found = [f"{path}/{name}" for name in sorted(names) if name.startswith(_PREFIX)]
    return [version for version in found if files.exists(_file_system(spark, f"{version}/_SUCCESS")[1])]


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """The current version of the table at ``path``."""
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(f"no finished version of a table at {path}")
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(found[-1])


def save_version(df: DataFrame, path: str, fmt: str = "parquet", **options: str | bool) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path`` and return it read back.

    Frames over earlier versions stay readable until ``KEPT`` newer ones exist.  Only versions
    written by this process are removed; ``versions`` lists those of earlier runs for their owner.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    last = versions(spark, path)[-1:]
    number = 1 + int(last[0].rsplit(_PREFIX, 1)[1].split("-")[0]) if last else 1
    version = f"{path}/{_PREFIX}{number:08d}-{uuid.uuid4().hex[:8]}"
    try:
        df.write.format(fmt).options(**options).save(version)
    except Exception:
        _remove(spark, version)
        raise
    made = _made_here.setdefault(path, [])
    made.append(version)
    while len(made) > KEPT:
        _remove(spark, made.pop(0))
    return spark.read.format(fmt).schema(df.schema).load(version)


def _remove(spark: SparkSession, version: str) -> None:
    """Remove a folder that this process wrote."""
    files, folder = _file_system(spark, version)
    files.delete(folder, True)
