"""Table sinks: replace-by-name tables, exports and Parquet outputs of jobs.

Named tables and exports replace what was there.  Outputs of jobs are kept in
versions, so a frame that one run returned stays readable while the next one writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stagewise.sources.versions import save_version


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the job output at ``path``; return it read
    back (the read-back plan starts at the files, cutting lineage)."""
    return save_version(df, path)


def save_table(df: DataFrame, name: str, replace: bool = True) -> None:
    """Create or replace the catalog table ``name`` from ``df``."""
    df.write.mode("overwrite" if replace else "errorifexists").saveAsTable(name)


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the catalog tables."""
    return [t.name for t in spark.catalog.listTables(database)]


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop table ``name`` if it exists; quiet when it does not."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; types from ``schema`` or inferred; blanks around values ignored."""
    reader = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", True).option(
        "ignoreTrailingWhiteSpace", True
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def export_results(summary: DataFrame, detail: DataFrame, path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the zone summary and the per-study detail under ``path``, replacing old exports."""
    folders = {"summary": f"{path.rstrip('/')}/summary", "detail": f"{path.rstrip('/')}/detail"}
    for key, df in (("summary", summary), ("detail", detail)):
        writer = df.coalesce(1).write.mode("overwrite") if key == "summary" else df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(folders[key])
        elif fmt == "parquet":
            writer.parquet(folders[key])
        else:
            raise ValueError(f"unknown export format {fmt!r}")
    return folders
