"""Enrolment by recruiting site.

A subject belongs to the site it joined last.  The enrolment log and the visit feed each know
subjects that the other lacks, so they are joined in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.text import strip_space
from stagewise.plans.visits import SUBJECT


def current_sites(enrollments: DataFrame) -> DataFrame:
    """Site and time of each subject's latest enrolment; of equal times the smallest site counts, a missing one last."""
    latest = F.max(F.struct("enrolled_at", F.col("site_id").isNotNull().alias("known"), (-F.col("site_id")).alias("order")))
    return enrollments.groupBy(*SUBJECT).agg(latest.alias("last")).select(
        *SUBJECT, (-F.col("last.order")).alias("site_id"), F.col("last.enrolled_at").alias("enrolled_at"))


def site_enrollment(enrollments: DataFrame, sites: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subjects enrolled, seen at a visit and complete, per study, stage and site.

    ``subjects`` is the table of ``panel.complete_subjects``.  Those never logged count under a
    null site, so that ``seen`` adds up to all of them.
    """
    seen = subjects.select(*SUBJECT, F.lit(1).alias("seen"), F.col("complete").cast("int").alias("complete"))
    counts = current_sites(enrollments).join(seen, SUBJECT, "full").groupBy("study_id", "stage", "site_id").agg(
        F.count("*").alias("subjects"), F.count("seen").alias("seen"), F.coalesce(F.sum("complete"), F.lit(0)).alias("complete"),
        F.max("enrolled_at").alias("last_enrolled_at"))
    countries = sites.select("site_id", F.upper(strip_space(F.col("country"))).alias("country"))
    return counts.join(countries, "site_id", "left").select(
        "study_id", "stage", "site_id", "country", "subjects", "seen", "complete", "last_enrolled_at")
