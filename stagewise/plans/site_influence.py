"""Decisions of each study without one of its sites at a time.

The model fit needs only the moments of each arm and set of observed visits.  What is left without a site is the
study's moments less those of the site, so no visit row is copied per site: the work grows with sites
times patterns, and all fits are spread over the cluster, also those of a study that recruits everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.design import DEFAULT_DESIGN, Design
from stagewise.plans import mmrm
from stagewise.plans.all_subjects import decide, usable_inference
from stagewise.plans.panel import subject_changes
from stagewise.plans.sites import current_sites
from stagewise.plans.visits import SUBJECT

PATTERN = [*mmrm.STAGE, "arm", "mask"]
DECISION = ["zone", "z_chw", "success"]


def moments_without(total: DataFrame, own: DataFrame, cases: DataFrame) -> DataFrame:
    """Pattern moments of every case (study and site) without the subjects of its site.

    ``total`` holds the moments of the whole study, ``own`` those of each site.  With n = n_s + n_r subjects, the
    means and centred products of the rest follow from those of both others.
    """
    site = F.struct("n", *[f"m{k}" for k in range(mmrm.K)], *[f"w{i}_{j}" for i, j in mmrm.PAIRS]).alias("own")
    rows = total.join(cases.select("study_id", "site_id"), "study_id").join(own.select(*PATTERN, "site_id", site), [*PATTERN, "site_id"], "left")
    rows = rows.withColumn("rest", F.col("n") - F.coalesce("own.n", F.lit(0))).where("rest > 0")
    absent = F.col("own").isNull()

    def mean(k: int):
        return F.when(absent, F.col(f"m{k}")).otherwise((F.col("n") * F.col(f"m{k}") - F.col("own.n") * F.col(f"own.m{k}")) / F.col("rest"))

    def product(i: int, j: int):
        between = F.col("own.n") * F.col("n") / F.col("rest") * (F.col(f"own.m{i}") - F.col(f"m{i}")) * (F.col(f"own.m{j}") - F.col(f"m{j}"))
        left = F.col("n") * F.col(f"w{i}_{j}") - F.col("own.n") * F.col(f"own.w{i}_{j}") - between
        return F.when(absent, F.col(f"w{i}_{j}")).when(F.col(f"w{i}_{j}").isNotNull(), F.when(F.col("rest") > 1, left / F.col("rest")).otherwise(0.0))

    return rows.select(*PATTERN, "site_id", F.col("rest").alias("n"), *[mean(k).alias(f"m{k}") for k in range(mmrm.K)],
                       *[product(i, j).alias(f"w{i}_{j}") for i, j in mmrm.PAIRS])


def site_influence(changes: DataFrame, enrollments: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Each study's decision on all subjects beside the one without each site; ``changed`` where zone or success differ.

    Subjects without a site always stay.  The values without a site are null where no stage can be fitted then.
    """
    placed = current_sites(enrollments).select(*SUBJECT, "site_id")
    subjects = subject_changes(changes).join(placed, SUBJECT, "left").checkpoint()
    total = mmrm.moments_of(subjects).checkpoint()
    own = mmrm.moments_of(subjects.where("site_id is not null"), "site_id").checkpoint()
    cases = own.groupBy("study_id", "site_id").agg(F.sum("n").alias("subjects"))

    whole = usable_inference(mmrm.fit_moments(total, designs, design=design)).checkpoint()
    decided = decide(whole, designs, design).select("study_id", *DECISION)

    # each study without one site is decided like a study of its own
    case = F.struct("study_id", "site_id")
    fits = mmrm.fit_moments(moments_without(total, own, cases), designs, design=design, by=("site_id",))
    without = usable_inference(fits.withColumn("study_id", case)).checkpoint()
    case_designs = cases.select("study_id", "site_id").join(designs, "study_id").withColumn("study_id", case).drop("site_id")
    redone = decide(without, case_designs, design).select("study_id.*", *[F.col(name).alias(f"{name}_without") for name in DECISION])

    same = F.col("zone").eqNullSafe(F.col("zone_without")) & F.col("success").eqNullSafe(F.col("success_without"))
    return cases.join(decided, "study_id").join(redone, ["study_id", "site_id"], "left").select(
        "study_id", "site_id", "subjects", *DECISION, *[f"{name}_without" for name in DECISION], (~same).alias("changed"))
