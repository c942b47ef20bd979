"""Approximate distribution summaries of the change from baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def chg_quantiles(chg: DataFrame, targets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the change at each study's target visit, per stage and arm.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    large arm is summarised map-side; with ``accuracy = 10000`` a returned
    value's rank is within n/10000 of the exact rank.  ``n`` is exact.
    """
    rows = chg.join(targets.select("study_id", "target_visit"), "study_id", "left").filter(
        (F.col("t") == F.coalesce(F.col("target_visit"), F.lit(5))) & F.col("chg").isNotNull()
    )
    q = F.percentile_approx("chg", QUARTILES, accuracy)
    agg = rows.groupBy("study_id", "stage", "arm").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "study_id", "stage", "arm", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
