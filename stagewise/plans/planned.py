"""Observed changes from baseline against the moments that a study was planned on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.plans.moments import FILE, moment_cov, moment_file_rejects, read_moment_files
from stagewise.plans.panel import BASELINE_VISIT, MODELLED_VISITS, usable


def planned_changes(lines: DataFrame) -> DataFrame:
    """``planned_mean`` and ``planned_sd`` of the change from baseline to each visit t, per usable moment file.

    The variance of a difference is the sum of both variances less twice their covariance; both
    entries of the matrix are used, as a file may not be quite symmetric.
    """
    usable_files = moment_cov(read_moment_files(lines)).join(moment_file_rejects(lines), FILE, "left_anti")
    cells = usable_files.groupBy(*FILE).agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("i", "j"), "cov"))).alias("cov"),
        F.map_from_entries(F.collect_set(F.struct("i", "mean_i"))).alias("mean"))
    base, t = F.lit(BASELINE_VISIT), F.col("t")

    def cov(i, j):
        return F.try_element_at("cov", F.struct(i.alias("i"), j.alias("j")))

    return cells.withColumn("t", F.explode(F.array(*map(F.lit, MODELLED_VISITS)))).select(
        *FILE, "t", (F.try_element_at("mean", t) - F.try_element_at("mean", base)).alias("planned_mean"),
        F.sqrt(cov(t, t) + cov(base, base) - cov(base, t) - cov(t, base)).alias("planned_sd"))


def planned_vs_observed(changes: DataFrame, studies: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean and spread of the change per study, stage, arm and visit, beside those of the study's moment profile.

    ``plan`` tells why the planned values are missing: ``no_profile`` for a study that is not registered or
    names none, ``no_file`` if the profile has no usable file for the arm.
    """
    observed = changes.where(usable()).groupBy("study_id", "stage", "arm", "t").agg(
        F.count("*").alias("n"), F.avg("chg").alias("mean_chg"), F.stddev_samp("chg").alias("sd_chg"))
    rows = observed.join(studies.select("study_id", "profile_id"), "study_id", "left").join(planned_changes(lines), [*FILE, "t"], "left")
    plan = F.when(F.col("profile_id").isNull(), "no_profile").when(F.col("planned_sd").isNull(), "no_file").otherwise("ok")
    return rows.select(
        "study_id", "stage", "arm", "t", "n", "mean_chg", "sd_chg", plan.alias("plan"), "planned_mean", "planned_sd",
        F.try_divide("sd_chg", "planned_sd").alias("sd_ratio"),
        F.try_divide(F.col("mean_chg") - F.col("planned_mean"), F.col("planned_sd") / F.sqrt("n")).alias("mean_z"))
