"""Treatment effects pooled over studies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard normal value with 2.5 % of the probability above it.
NORMAL_LIMIT = 1.959964
PROFILE = ["profile_id", "target_visit"]


def study_effects(inference: DataFrame) -> DataFrame:
    """``effect`` and its variance per study: the mean of its stages, weighted by their precision."""
    precision = 1 / (F.col("se") * F.col("se"))
    sums = inference.where("status = 0").groupBy("study_id").agg(
        F.sum(precision).alias("precision"), F.sum(F.col("estimate") * precision).alias("weighted"))
    return sums.select("study_id", (F.col("weighted") / F.col("precision")).alias("effect"), (1 / F.col("precision")).alias("variance"))


def pooled_effects(inference: DataFrame, studies: DataFrame, designs: DataFrame) -> DataFrame:
    """Random-effects mean of the studies planned on one moment profile and target visit (DerSimonian and Laird, 1986).

    ``q`` measures how far the studies disagree, and ``tau2`` the variance between them beyond chance.
    The sums are taken in two passes over the studies, as the second weights need the first result.
    """
    profiles = studies.where("profile_id is not null").select("study_id", "profile_id")
    rows = study_effects(inference).join(profiles, "study_id").join(designs.select("study_id", "target_visit"), "study_id").withColumn(
        "a", 1 / F.col("variance"))
    fixed = rows.groupBy(*PROFILE).agg(
        F.count("*").alias("studies"), F.sum("a").alias("sum_a"), F.sum(F.col("a") * F.col("a")).alias("sum_a2"),
        (F.sum(F.col("a") * F.col("effect")) / F.sum("a")).alias("mean"))
    off = F.col("effect") - F.col("mean")
    spread = rows.join(fixed, PROFILE).groupBy(*PROFILE, "studies", "sum_a", "sum_a2").agg(F.sum(F.col("a") * off * off).alias("q"))
    several, beyond = F.col("studies") > 1, F.col("q") - (F.col("studies") - 1)
    tau2 = F.greatest(F.lit(0.0), F.try_divide(beyond, F.col("sum_a") - F.col("sum_a2") / F.col("sum_a")))
    between = spread.select(*PROFILE, "studies", F.when(several, F.col("q")).otherwise(0.0).alias("q"), F.when(several, tau2).otherwise(0.0).alias("tau2"))
    b = 1 / (F.col("variance") + F.col("tau2"))
    pooled = rows.join(between, PROFILE).groupBy(*PROFILE, "studies", "q", "tau2").agg(
        (F.sum(b * F.col("effect")) / F.sum(b)).alias("estimate"), (1 / F.sqrt(F.sum(b))).alias("se"))
    return pooled.select(*PROFILE, "studies", "estimate", "se", (F.col("estimate") - NORMAL_LIMIT * F.col("se")).alias("lower"),
                         (F.col("estimate") + NORMAL_LIMIT * F.col("se")).alias("upper"), "q", "tau2")
