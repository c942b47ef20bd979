"""Change from baseline and subject completeness.

Both are per-subject windows over clean visit rows.  After ``clean_visits``
the rows are already hash-partitioned by subject, so these windows add no
shuffle.  The baseline is visit 1; its change is null, never 0, and a
subject without a baseline value has a null change throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.plans.visits import SUBJECT

BASELINE_VISIT = 1
MODELLED_VISITS = list(range(2, 11))
N_MODELLED = len(MODELLED_VISITS)
PANEL_COLUMNS = ["study_id", "stage", "subject_id", "t", "arm", "y", "bsl", "chg"]


def change_from_baseline(clean: DataFrame, baseline: int = BASELINE_VISIT) -> DataFrame:
    """Attach the subject's baseline ``bsl`` and ``chg = y - bsl`` (null at the baseline itself)."""
    subject = Window.partitionBy(*SUBJECT)
    bsl = F.max(F.when(F.col("t") == baseline, F.col("y"))).over(subject)
    return (
        clean.withColumn("bsl", bsl)
        .withColumn("chg", F.when(F.col("t") != baseline, F.col("y") - F.col("bsl")))
        .select(*PANEL_COLUMNS)
    )


def usable(col_t="t", col_chg="chg"):
    return F.col(col_t).between(MODELLED_VISITS[0], MODELLED_VISITS[-1]) & F.col(col_chg).isNotNull()


def complete_subjects(panel: DataFrame) -> DataFrame:
    """One row per subject: usable post-baseline visits, last visit with a value, completeness."""
    return panel.groupBy(*SUBJECT).agg(
        F.max("arm").alias("arm"),
        F.count(F.when(usable(), 1)).cast("int").alias("n_visits"),
        F.max(F.when(F.col("y").isNotNull(), F.col("t"))).alias("last_visit"),
    ).withColumn("complete", F.col("n_visits") == N_MODELLED)


def subject_changes(panel: DataFrame) -> DataFrame:
    """One row per subject: its arm, the ``mask`` of its usable visits, and its change at each of them (``c0``, ``c1``, ...)."""
    return panel.groupBy(*SUBJECT).agg(
        F.max("arm").alias("arm"),
        F.coalesce(F.sum(F.when(usable(), F.expr(f"shiftleft(1L, t - {MODELLED_VISITS[0]})"))), F.lit(0)).alias("mask"),
        *[F.max(F.when(F.col("t") == v, F.col("chg"))).alias(f"c{k}") for k, v in enumerate(MODELLED_VISITS)],
    )


def study_enrollment(subjects: DataFrame, designs: DataFrame) -> DataFrame:
    """Observed against planned enrolment per study stage; planned is null for unregistered studies."""
    counts = subjects.groupBy("study_id", "stage").agg(
        F.count(F.when(F.col("arm") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("arm") == 1, 1)).alias("n1"),
        F.count(F.when((F.col("arm") == 0) & F.col("complete"), 1)).alias("complete0"),
        F.count(F.when((F.col("arm") == 1) & F.col("complete"), 1)).alias("complete1"),
    )
    planned = designs.select("study_id", "nst1", "nst2")
    joined = counts.join(planned, "study_id", "left")
    planned_per_arm = F.when(F.col("stage") == 1, F.col("nst1")).when(F.col("stage") == 2, F.col("nst2"))
    return joined.select(
        "study_id", "stage", planned_per_arm.cast("int").alias("planned_per_arm"),
        "n0", "n1", "complete0", "complete1",
    )


def interim_readiness(enrollment: DataFrame) -> DataFrame:
    """Whether both arms of a study stage have reached the planned number of complete subjects."""
    ready = F.coalesce(
        (F.col("complete0") >= F.col("planned_per_arm")) & (F.col("complete1") >= F.col("planned_per_arm")),
        F.lit(False),
    )
    return enrollment.select("study_id", "stage", "planned_per_arm", "complete0", "complete1", ready.alias("ready"))
