"""Run records of benchmark jobs: clean-up, durations and outcome summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.text import normalise_env
from stagewise.operators.tables import with_positions
from stagewise.plans.visits import micros_between

STATES = ("completed", "failed", "running", "timeout")
RUN_COLUMNS = ["run_id", "suite_id", "env", "size", "state", "started_at", "ended_at", "elapsed_ms",
               "return_code", "stdout_chars", "has_stderr"]


def normalise_runs(runs: DataFrame) -> DataFrame:
    """Normalised env and state, and the nested results flattened."""
    return runs.select(
        "run_id",
        "suite_id",
        normalise_env(F.col("env")).alias("env"),
        "size",
        F.lower(F.trim(F.col("state"))).alias("state"),
        "started_at",
        "ended_at",
        "elapsed_ms",
        F.col("results.return_code").alias("return_code"),
        F.length(F.col("results.stdout")).cast("int").alias("stdout_chars"),
        F.col("results.stderr").isNotNull().alias("has_stderr"),
    )


def clean_run_log(runs: DataFrame) -> DataFrame:
    """One normalised row per run; repeated records of a run are copies and collapse."""
    return normalise_runs(runs).dropDuplicates(["run_id"])


def run_durations(clean: DataFrame) -> DataFrame:
    """Wall-clock milliseconds of finished runs next to the reported time, with run stamps."""
    wall = (micros_between(F.col("started_at"), F.col("ended_at")) / 1000).cast("bigint")
    text = F.col("started_at").cast("string")  # unlike date_format, it shows a time without a zone as it is
    second, fraction = F.substring(text, 1, 19), F.rpad(F.substring(text, 21, 6), 6, "0")
    rows = clean.filter(F.col("ended_at").isNotNull()).withColumn("wall_ms", wall)
    disagrees = F.col("elapsed_ms").isNull() | (F.abs(F.col("elapsed_ms") - F.col("wall_ms")) > 1000)
    return rows.select(
        "run_id", "env", "size", "state", "wall_ms",
        F.col("elapsed_ms").alias("reported_ms"),
        F.concat(F.translate(second, " ", "T"), F.lit("."), fraction).alias("started_iso"),
        F.translate(second, " -:", "_").alias("stamp"),
        disagrees.alias("disagrees"),
    )


def run_ledger(clean: DataFrame) -> DataFrame:
    """All runs in the order they started, with their position and the machine time used up to each."""
    return with_positions(clean.select("run_id", "env", "started_at", "elapsed_ms"), ["started_at", "run_id"], "position",
                          {"used_ms": "elapsed_ms"}).select("position", "run_id", "env", "started_at", "elapsed_ms", "used_ms")


def run_state_summary(clean: DataFrame) -> DataFrame:
    """Runs by outcome per environment and size, mean successful seconds and failure rate."""
    ok = (F.col("state") == "completed") & (F.col("elapsed_ms") > 0)
    agg = clean.groupBy("env", "size").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count(F.when(F.col("state") == s, 1)).alias(s) for s in STATES],
        F.avg(F.when(ok, F.col("elapsed_ms") / 1000.0)).alias("mean_seconds"),
    )
    return agg.withColumn("failure_rate", (F.col("failed") + F.col("timeout")) / F.col("runs"))


def run_elapsed_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful run times per environment and size."""
    ok = clean.filter((F.col("state") == "completed") & (F.col("elapsed_ms") > 0))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    return ok.groupBy("env", "size").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "env", "size", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms")
    )


def run_throughput(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Problems solved per second of each environment and size, over successful runs.

    ``per_second`` pools the runs (total problems over total seconds), so a
    few very short runs cannot inflate it; ``median_per_second`` is the
    approximate median of the per-run rates.  Runs reporting 0 ms carry no
    time and are left out.
    """
    ok = clean.filter((F.col("state") == "completed") & (F.col("elapsed_ms") > 0))
    rate = F.col("size") / (F.col("elapsed_ms") / 1000.0)
    agg = ok.groupBy("env", "size").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.sum("elapsed_ms") / 1000.0).alias("total_seconds"),
        F.percentile_approx(rate, 0.5, accuracy).alias("median_per_second"),
    )
    return agg.select("env", "size", "runs", "total_seconds",
                      (F.col("size") * F.col("runs") / F.col("total_seconds")).alias("per_second"),
                      "median_per_second")
