"""Benchmark timings: latest results of each sweep and comparisons between environments.

A sweep (``suite_id``) rewrites its whole result set after every size, so
the table holds one copy of the results per save.  Only the latest save of
each sweep counts.  All comparisons are per (suite_id, size) or per
(suite_id, env) groups, whose size is bounded by the number of
environments and sizes, so the windows below never hold a large group.
Ties between equal times go to the environment first in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.dist import t_quantile
from stagewise.functions.text import normalise_env, two_decimals
from stagewise.sources.versions import save_version

SWEEP_SIZE = ["suite_id", "size"]
WIDE_ENVS = {"mem_grid": "MEM_GRID", "batch_server": "BATCH_SERVER", "batch_local": "BATCH_LOCAL"}


def latest_bench_results(timings: DataFrame) -> DataFrame:
    """Rows of each sweep's latest save; env trimmed and upper-cased; sizes in that save."""
    sweep = Window.partitionBy("suite_id")
    rows = timings.withColumn("last_save", F.max("saved_at").over(sweep)).filter("saved_at = last_save")
    return rows.select(
        "suite_id", F.upper(F.trim(F.col("env"))).alias("env"), "size", "seconds", "saved_at",
        F.size(F.collect_set("size").over(sweep)).alias("sizes_done"),
    )


def valid(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("seconds").isNotNull())


def fastest_slowest(latest: DataFrame) -> DataFrame:
    """Fastest and slowest environment per sweep and size, and the slowest/fastest ratio."""
    fast = F.min(F.struct(F.col("seconds"), F.col("env")))
    slow = F.min(F.struct((-F.col("seconds")).alias("neg"), F.col("env")))
    agg = valid(latest).groupBy(*SWEEP_SIZE).agg(fast.alias("f"), slow.alias("s"))
    return agg.select(
        *SWEEP_SIZE,
        F.col("f.env").alias("fastest_env"),
        F.col("f.seconds").alias("fastest_seconds"),
        F.col("s.env").alias("slowest_env"),
        (-F.col("s.neg")).alias("slowest_seconds"),
    ).withColumn(
        "ratio", F.when(F.col("fastest_seconds") > 0, F.col("slowest_seconds") / F.col("fastest_seconds"))
    )


def _ranked(latest: DataFrame) -> DataFrame:
    group = Window.partitionBy(*SWEEP_SIZE)
    return valid(latest).withColumns(
        {
            "rank": F.row_number().over(group.orderBy("seconds", "env")).cast("int"),
            "fastest_seconds": F.min("seconds").over(group),
            "valid_count": F.count(F.lit(1)).over(group),
        }
    )


def percent_slower(latest: DataFrame) -> DataFrame:
    """Percent by which each non-winning environment is slower than the fastest one."""
    rows = _ranked(latest).filter((F.col("valid_count") >= 2) & (F.col("rank") > 1))
    pct = F.when(F.col("fastest_seconds") != 0, (F.col("seconds") / F.col("fastest_seconds") - 1.0) * 100.0)
    return rows.select(*SWEEP_SIZE, "env", "seconds", "fastest_seconds", pct.alias("pct"))


def relative_ranking(latest: DataFrame) -> DataFrame:
    """Rank of every valid time within its sweep and size, and its ratio to the fastest."""
    rel = F.when(F.col("fastest_seconds") != 0, F.col("seconds") / F.col("fastest_seconds"))
    return _ranked(latest).select(*SWEEP_SIZE, "env", "seconds", "rank", rel.alias("relative"))


def average_leader(latest: DataFrame) -> DataFrame:
    """Each environment's mean valid time per sweep over the best mean, with valid and failed counts."""
    per_env = latest.groupBy("suite_id", "env").agg(
        F.avg("seconds").alias("mean_seconds"),
        F.count("seconds").alias("valid_runs"),
        F.count(F.when(F.col("seconds").isNull(), 1)).alias("failed_runs"),
    ).filter(F.col("valid_runs") > 0)
    best = F.min("mean_seconds").over(Window.partitionBy("suite_id"))
    return per_env.withColumn("ratio", F.when(best != 0, F.col("mean_seconds") / best))


def scaling_factors(latest: DataFrame) -> DataFrame:
    """Time over the time at the previous size of the same sweep and environment.

    The previous size is taken before failures are dropped, so a failed size
    in between gives no factor rather than a factor over two steps.
    """
    by_size = Window.partitionBy("suite_id", "env").orderBy("size")
    rows = latest.withColumns(
        {"previous_size": F.lag("size").over(by_size), "previous_seconds": F.lag("seconds").over(by_size)}
    )
    ok = F.col("previous_size").isNotNull() & F.col("seconds").isNotNull() & (F.col("previous_seconds") > 0)
    return rows.filter(ok).select(
        "suite_id", "env", "size", "previous_size", (F.col("seconds") / F.col("previous_seconds")).alias("factor")
    )


def timings_wide(latest: DataFrame) -> DataFrame:
    """One row per sweep and size, one column per environment, seconds rounded half up to 2 places."""
    env = normalise_env(F.col("env"))
    cells = {
        name: F.max(F.when(env == code, F.round(F.col("seconds"), 2))).alias(name) for name, code in WIDE_ENVS.items()
    }
    return latest.groupBy(*SWEEP_SIZE).agg(*cells.values())


def write_timings_csv(wide: DataFrame, path: str) -> None:
    """One CSV with a header per sweep (folder ``suite_id=<id>``); two decimals, empty for failures."""
    shown = [two_decimals(F.col(c)).alias(c) for c in WIDE_ENVS]
    out = wide.select("suite_id", "size", *shown).repartition("suite_id").sortWithinPartitions("suite_id", "size")
    out.write.mode("overwrite").partitionBy("suite_id").option("header", True).option("nullValue", "").option(
        "emptyValue", ""
    ).csv(path)


def timings_json(latest: DataFrame) -> DataFrame:
    """One document per sweep: stamp, ascending sizes, and env -> times aligned with the sizes."""
    per_suite = latest.groupBy("suite_id").agg(
        F.array_sort(F.collect_set("size")).alias("sizes"),
        F.array_sort(F.collect_set("env")).alias("envs"),
        F.collect_list(F.struct("env", "size", "seconds")).alias("cells"),
    )

    def times_of(e):
        def at(s):
            hit = F.filter(F.col("cells"), lambda c: (c["env"] == e) & (c["size"] == s))
            return F.get(hit, 0)["seconds"]

        return F.transform(F.col("sizes"), at)

    results = F.map_from_arrays(F.col("envs"), F.transform(F.col("envs"), times_of))
    return per_suite.select(
        "suite_id", F.substring("suite_id", 1, 15).alias("stamp"), "sizes", results.alias("results")
    )


def save_timings_json(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per sweep as the current version at ``path``, nulls as JSON null; return them read back."""
    return save_version(documents, path, "json", ignoreNullFields=False)


def environment_comparison(latest: DataFrame, level: float = 0.95) -> DataFrame:
    """Every two environments at every size, over all sweeps where both have a time above 0.

    ``ratio`` is the geometric mean of how many times longer ``env`` took than ``other_env``, with
    Student t limits on the logarithms, so a sweep on a slower machine counts like any other.
    """
    times = latest.where("seconds > 0").groupBy(*SWEEP_SIZE).agg(F.collect_list(F.struct("env", "seconds")).alias("runs"))
    pairs = times.withColumn("one", F.explode("runs")).withColumn(
        "other", F.explode(F.filter("runs", lambda run: run["env"] > F.col("one.env"))))
    quotient = F.log(F.col("one.seconds") / F.col("other.seconds"))
    rows = pairs.groupBy("size", F.col("one.env").alias("env"), F.col("other.env").alias("other_env")).agg(
        F.count("*").alias("sweeps"), F.count_if(F.col("one.seconds") < F.col("other.seconds")).alias("wins"),
        F.count_if(F.col("one.seconds") > F.col("other.seconds")).alias("losses"),
        F.avg(quotient).alias("mean"), F.stddev_samp(quotient).alias("spread"))
    several = F.when(F.col("sweeps") > 1, F.col("sweeps") - 1.0)
    reach = t_quantile(F.lit((1 + level) / 2), several) * F.col("spread") / F.sqrt("sweeps")
    return rows.withColumn("reach", reach).select(
        "size", "env", "other_env", "sweeps", "wins", "losses", F.exp("mean").alias("ratio"),
        F.exp(F.col("mean") - F.col("reach")).alias("lower"), F.exp(F.col("mean") + F.col("reach")).alias("upper"))


def timings_report_text(latest: DataFrame) -> DataFrame:
    """Seconds with exactly two decimals, or 'Failed' when null or zero."""
    return latest.select(
        "suite_id", "env", "size", two_decimals(F.col("seconds"), "Failed", zero_is_failure=True).alias("shown")
    )


# The full sweep grid: the five problem sizes run in each of the three environments.
GRID_SIZES = (1, 10, 100, 1000, 10000)
GRID_ENVS = 3


def sweep_completeness(latest: DataFrame) -> DataFrame:
    """Per sweep: what its last save covers against the full grid, and whether it stopped early.

    One aggregation over the latest saves (a bounded number of rows per
    sweep).  ``missing_sizes`` lists the grid sizes the save lacks in order;
    ``failed`` counts cells of the save whose time is null.
    """
    per_sweep = latest.groupBy("suite_id").agg(
        F.countDistinct("env").cast("int").alias("envs"),
        F.array_sort(F.collect_set("size")).alias("sizes"),
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("seconds").isNull(), 1)).alias("failed"),
    )
    grid = F.array(*[F.lit(s).cast("bigint") for s in GRID_SIZES])
    missing = F.array_except(grid, F.col("sizes"))
    return per_sweep.select(
        "suite_id", "envs", F.size("sizes").alias("sizes_done"), F.array_max("sizes").alias("largest_size"),
        "cells", "failed", missing.alias("missing_sizes"),
        ((F.size(missing) == 0) & (F.col("envs") >= GRID_ENVS)).alias("complete"),
    )
