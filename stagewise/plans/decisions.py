"""Interim and final decisions of two-stage studies (one row per study).

Stage weights use the planned sizes; the signed z of a stage comes from its
two-sided p-value and the sign of its t statistic; conditional power
follows Mehta and Pocock (2011); the two stages are combined with the
fixed-weight statistic of Cui, Hung and Wang (1999).

The decision zones, first match: conditional power null or below
``cp1fut`` FUTILE; at most ``cp1lowpz`` UNFAVO; at most ``cp2highpz``
PROMIS; then, under the default ``efficacy_rule="reference"``, FAVORA when
t exceeds the interim boundary ``cst1`` and EFFICA otherwise.

Warning: the reference rule names the two high zones the opposite way
round from the usual convention, and EFFICA forces success.  Studies whose
interim t is at or below the efficacy boundary are thus declared successful
early, which inflates the false-positive rate (about 0.036 instead of 0.022
at the default design under no effect).  ``efficacy_rule="conventional"``
swaps the names back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.design import DEFAULT_DESIGN, Design, designs_for
from stagewise.functions.dist import normal_cdf, normal_sf, upper_quantile, with_normal_quantile

ZONES = ("FUTILE", "UNFAVO", "PROMIS", "FAVORA", "EFFICA")
FLAGS = {"FUTILE": "fut_flag", "UNFAVO": "unf_flag", "PROMIS": "prm_flag", "FAVORA": "fav_flag", "EFFICA": "eff_flag"}
FLAG_COLUMNS = list(FLAGS.values())
OVERALL = "Overall"


def stage_weights(df: DataFrame) -> DataFrame:
    """w1 = sqrt(N1/N), w2 = sqrt(N2/N), w_ratio = w1/w2, always from planned sizes; null where a size of 0 leaves no ratio."""
    return df.withColumns(
        {
            "w1": F.sqrt(F.try_divide("total_n1", "total_n")),
            "w2": F.sqrt(F.try_divide("total_n2", "total_n")),
        }
    ).withColumn("w_ratio", F.try_divide("w1", "w2"))


def conditional_power(z: Column) -> Column:
    """1 - Phi(cst2/w2 - z*r - z/r) with r = w_ratio; null when z is null."""
    r = F.col("w_ratio")
    return normal_sf(F.try_divide("cst2", "w2") - z * r - F.try_divide(z, r))


def with_conditional_power(df: DataFrame, z: str, out: str = "cond_power") -> DataFrame:
    """Add ``conditional_power`` of column ``z`` as ``out``.

    The argument of the normal tail is stored as a column first: the tail's
    polynomial reads its argument many times, and a stored column keeps the
    optimiser from inlining the whole argument into every read.
    """
    r = F.col("w_ratio")
    arg = F.col(z) * r + F.try_divide(F.col(z), r) - F.try_divide("cst2", "w2")
    return df.withColumn("_cp_arg", arg).withColumn(out, normal_cdf(F.col("_cp_arg"))).drop("_cp_arg")


def with_signed_z(df: DataFrame, t: str, p: str, out: str) -> DataFrame:
    """Add ``signed_z(t, p)`` as ``out``, storing the clamped half p-value as a column first."""
    half = F.greatest(F.col(p) / 2.0, F.lit(1e-300))
    rows = with_normal_quantile(df.withColumn("_half_p", half), "_half_p", "_quantile")
    z = -F.col("_quantile")
    signed = F.when(F.col(t).isNotNull() & F.col(p).isNotNull(), F.when(F.col(t) < 0, -z).otherwise(z))
    return rows.withColumn(out, signed).drop("_half_p", "_quantile")


def classify_zone(cp: Column, t: Column, efficacy_rule: str = "reference") -> Column:
    """Decision zone by the first matching rule; a null conditional power is FUTILE."""
    above = t > F.col("cst1")
    if efficacy_rule == "reference":
        high = F.when(F.coalesce(above, F.lit(False)), F.lit("FAVORA")).otherwise(F.lit("EFFICA"))
    elif efficacy_rule == "conventional":
        high = F.when(F.coalesce(above, F.lit(False)), F.lit("EFFICA")).otherwise(F.lit("FAVORA"))
    else:
        raise ValueError(f"unknown efficacy_rule {efficacy_rule!r}")
    return (
        F.when(cp.isNull() | (cp < F.col("cp1fut")), F.lit("FUTILE"))
        .when(cp <= F.col("cp1lowpz"), F.lit("UNFAVO"))
        .when(cp <= F.col("cp2highpz"), F.lit("PROMIS"))
        .otherwise(high)
    )


def zone_flags(zone: Column) -> dict[str, Column]:
    return {flag: F.when(zone == name, 1).otherwise(0) for name, flag in FLAGS.items()}


def reestimate_size(df: DataFrame) -> DataFrame:
    """Stage-2 total is the enlarged size in PROMIS, else the planned one; final total adds stage 1."""
    new_total = F.when(F.col("zone") == "PROMIS", F.col("total_n2_max")).otherwise(F.col("total_n2"))
    return df.withColumn("total_n2_new", new_total).withColumns(
        {
            "n2_new": (F.col("total_n2_new") / 2).cast("bigint"),
            "total_n_final": F.col("total_n1") + F.col("total_n2_new"),
        }
    )


def stage_rows(inference: DataFrame, stage: int, t_name: str, p_name: str, p_column: str = "p_kr") -> DataFrame:
    return inference.filter(F.col("stage") == stage).select(
        "study_id", F.col("t_value").alias(t_name), F.col(p_column).alias(p_name)
    )


def interim_decision(inference: DataFrame, designs: DataFrame, efficacy_rule: str = "reference",
                     p_column: str = "p_kr", design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Interim analysis of every study with a fitted stage 1."""
    stage1 = stage_rows(inference, 1, "t1", "p1", p_column)
    rows = stage_weights(designs_for(stage1, designs, design))
    rows = with_signed_z(rows, "t1", "p1", "z1")
    rows = with_normal_quantile(with_conditional_power(rows, "z1"), "beta", "_quantile_beta")
    rows = rows.withColumn("z_beta", -F.col("_quantile_beta")).drop("_quantile_beta")
    rows = rows.withColumn("zone", classify_zone(F.col("cond_power"), F.col("t1"), efficacy_rule))
    rows = reestimate_size(rows.withColumns(zone_flags(F.col("zone"))))
    return rows.select(
        "study_id", "t1", "p1", "z1", "w1", "w2", "w_ratio", "cond_power", "z_beta", "zone",
        *FLAG_COLUMNS, "total_n1", "total_n2", "total_n2_new", "n2_new", "total_n_final",
    )


def final_decision(interim: DataFrame, inference: DataFrame, designs: DataFrame,
                   design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Combine both stages per study and decide success.

    A full outer merge keeps studies with only one fitted stage.  z_chw is
    null when a stage is missing, and then success is 0 unless the interim
    zone is EFFICA (forced 1); FUTILE forces 0.
    """
    stage2 = stage_rows(inference, 2, "t2", "p2")
    merged = interim.join(stage2, "study_id", "full")
    weights = stage_weights(designs_for(merged.select("study_id"), designs, design)).select(
        "study_id", F.col("w1").alias("pw1"), F.col("w2").alias("pw2"), "cst2"
    )
    rows = merged.join(weights, "study_id", "left")
    rows = with_signed_z(rows, "t2", "p2", "z2").withColumns(
        {
            "w1": F.coalesce(F.col("w1"), F.col("pw1")),
            "w2": F.coalesce(F.col("w2"), F.col("pw2")),
        }
    )
    rows = rows.withColumn("z_chw", F.col("w1") * F.col("z1") + F.col("w2") * F.col("z2"))
    success = (
        F.when(F.col("zone") == "EFFICA", F.lit(1))
        .when(F.col("zone") == "FUTILE", F.lit(0))
        .when(F.coalesce(F.col("z_chw") > F.col("cst2"), F.lit(False)), F.lit(1))
        .otherwise(F.lit(0))
    )
    return rows.select(
        "study_id", "zone", "z1", "t2", "p2", "z2", "z_chw", "cond_power", "total_n_final",
        success.alias("success"), *FLAG_COLUMNS,
    )


def operating_characteristics(decisions: DataFrame) -> DataFrame:
    """Means per observed zone (a null zone is its own row) plus an 'Overall' row.

    One rollup computes the groups and the total in a single aggregation;
    ``grouping`` tells the total apart from the null-zone group.
    """
    measures = ["total_n_final", "cond_power", *FLAG_COLUMNS, "success"]
    summary = decisions.rollup("zone").agg(
        F.grouping("zone").alias("is_total"),
        F.count(F.lit(1)).alias("studies"),
        *[F.avg(F.col(m).cast("double")).alias(f"{m}_avg") for m in measures],
    )
    zone = F.when(F.col("is_total") == 1, F.lit(OVERALL)).otherwise(F.col("zone"))
    # Empty input gives only the total row from a rollup; such a total is meaningless.
    return summary.filter(F.col("studies") > 0).select(zone.alias("zone"), "studies", *[f"{m}_avg" for m in measures])


def zone_boundaries(designs: DataFrame) -> DataFrame:
    """Stage-1 z at which conditional power equals each cut point of the study's design."""
    rows = stage_weights(designs)
    r = F.col("w_ratio")

    def boundary(cut: str) -> Column:
        return F.try_divide(F.try_divide("cst2", "w2") - upper_quantile(F.col(cut)), r + F.try_divide(F.lit(1.0), r))

    return rows.select(
        "study_id",
        boundary("cp1fut").alias("z_futility"),
        boundary("cp1lowpz").alias("z_unfavourable"),
        boundary("cp2highpz").alias("z_promising"),
    )


def decision_df_sensitivity(inference: DataFrame, designs: DataFrame) -> DataFrame:
    """Interim zones under Kenward-Roger and residual degrees of freedom side by side."""
    kr = interim_decision(inference, designs, p_column="p_kr").select(
        "study_id", F.col("cond_power").alias("cond_power_kr"), F.col("zone").alias("zone_kr")
    )
    res = interim_decision(inference, designs, p_column="p_residual").select(
        "study_id", F.col("cond_power").alias("cond_power_residual"), F.col("zone").alias("zone_residual")
    )
    both = kr.join(res, "study_id")
    return both.select(
        "study_id", "cond_power_kr", "zone_kr", "cond_power_residual", "zone_residual",
        (~F.col("zone_kr").eqNullSafe(F.col("zone_residual"))).alias("changed"),
    )


def needed_stage2_size(interim: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Smallest stage-2 size per arm whose conditional power is the planned one, and what the enlarged size reaches.

    The stage weights stay those of the planned sizes.  Conditional power changes with the size only by
    z1 * sqrt(2n / n1), so the size follows by solving for the root; a trend that is not upward never gets there
    unless stage 1 alone suffices.
    """
    keys = interim.select("study_id", "z1", F.col("w2").alias("_w2"), "w_ratio")
    rows = with_normal_quantile(designs_for(keys, designs, design), "beta", "_quantile").withColumns({
        "_open": F.try_divide("cst2", "_w2") - F.col("z1") * F.col("w_ratio"),
        "_per_root": F.col("z1") * F.sqrt(F.try_divide(F.lit(2.0), "total_n1"))})
    # CP(n) >= 1 - beta exactly when _per_root * sqrt(n) >= _open - quantile(beta)
    missing = F.col("_open") - F.col("_quantile")
    root = F.try_divide(missing, F.col("_per_root"))
    near = F.rint(root * root)  # a double: a weak trend needs more than a whole number type holds
    first = F.coalesce(*[F.when((n >= 0) & (F.col("_per_root") * F.sqrt(n) >= missing), n) for n in (near - 1, near, near + 1)])
    needed = F.when(missing <= 0, F.when(F.col("_per_root").isNotNull(), F.lit(0.0))).when(F.col("_per_root") > 0, first)
    rows = rows.withColumn("needed_n2", needed).withColumn(
        "_power", F.col("_per_root") * F.sqrt(F.col("nmax").cast("double")) - F.col("_open"))
    return rows.select("study_id", "needed_n2", normal_cdf(F.col("_power")).alias("cond_power_max"),
                       F.coalesce(F.col("needed_n2") <= F.col("nmax"), F.lit(False)).alias("reachable"))


def stage2_size_lookup(studies: DataFrame, interim: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Recommended stage-2 size per arm for every registered study (0 without an interim row)."""
    stage2 = enrollment.filter(F.col("stage") == 2).select(
        "study_id", F.col("n0").alias("observed_n0"), F.col("n1").alias("observed_n1")
    )
    rows = (
        studies.select("study_id")
        .join(interim.select("study_id", "n2_new"), "study_id", "left")
        .join(stage2, "study_id", "left")
    )
    return rows.select(
        "study_id",
        F.coalesce(F.col("n2_new"), F.lit(0)).cast("bigint").alias("n2_new"),
        F.coalesce(F.col("observed_n0"), F.lit(0)).cast("bigint").alias("observed_n0"),
        F.coalesce(F.col("observed_n1"), F.lit(0)).cast("bigint").alias("observed_n1"),
    )


def sponsor_success(decisions: DataFrame, designs: DataFrame) -> DataFrame:
    """Success rate and mean final size by tidied sponsor name (null sponsor is its own group)."""
    rows = decisions.join(designs.select("study_id", "sponsor"), "study_id", "left")
    return rows.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("studies"),
        F.sum("success").cast("bigint").alias("successes"),
        (F.sum("success") / F.count(F.lit(1))).alias("success_rate"),
        F.avg("total_n_final").alias("total_n_final_avg"),
    )


def stage_consistency(estimates: DataFrame) -> DataFrame:
    """Do the two stages of a study estimate the same treatment effect?

    For every study with a usable target-visit estimate in both stages:
    the difference stage 1 minus stage 2, its standard error from the two
    independent stages, the z statistic and its two-sided normal p-value.
    A small p-value warns that combining the stages mixes two effects.
    """
    def stage(n: int) -> DataFrame:
        return estimates.filter((F.col("stage") == n) & (F.col("status") == 0)).select(
            "study_id", F.col("estimate").alias(f"estimate{n}"), F.col("se").alias(f"se{n}")
        )

    rows = stage(1).join(stage(2), "study_id")
    se = F.sqrt(F.col("se1") * F.col("se1") + F.col("se2") * F.col("se2"))
    rows = rows.withColumns({"difference": F.col("estimate1") - F.col("estimate2"), "se_difference": se})
    rows = rows.withColumn("z", F.try_divide(F.col("difference"), F.col("se_difference")))
    rows = rows.withColumn("_neg_abs_z", -F.abs(F.col("z")))
    rows = rows.withColumn("p_value", 2.0 * normal_cdf(F.col("_neg_abs_z")))
    return rows.select("study_id", "estimate1", "se1", "estimate2", "se2", "difference", "se_difference", "z", "p_value")


def zone_power_curve(interim: DataFrame) -> DataFrame:
    """Studies and their share per zone for every planned stage-2 size per arm; a zone without studies has a row too."""
    counts = interim.groupBy((F.col("total_n2") / 2).cast("bigint").alias("planned_n2")).agg(
        F.count(F.lit(1)).alias("all"), *[F.count(F.when(F.col("zone") == zone, 1)).alias(zone) for zone in ZONES])
    zones = F.array(*[F.struct(F.lit(zone).alias("zone"), F.col(zone).alias("studies")) for zone in ZONES])
    return counts.select("planned_n2", "all", F.inline(zones)).select(
        "planned_n2", "zone", "studies", (F.col("studies") / F.col("all")).alias("share"))
