"""Per-stage repeated-measures model with AR(1) within-subject correlation.

Model, fitted separately for every (study_id, stage): ``chg = m(arm, t) + e``
with one free mean per arm and post-baseline visit, and a subject's errors
``e`` having covariance ``sigma2 * rho^|i-j|``.  On complete subjects the
generalised least-squares means are the plain cell means, and the REML
estimate of ``rho`` is the root in (-1, 1) of a cubic whose coefficients are
three sums of residual products (see ``fit_from_cells``).

Everything here is a Spark aggregation: rows are reduced to per-cell
moments by a hash aggregate (partial aggregation first, so a study holding
a large share of the feed is spread over all tasks), the cells to one row
per study stage, and the closed form is a column expression.  No Python
runs in this path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.dist import f_upper_tail, t_quantile, t_two_sided_p
from stagewise.plans.panel import MODELLED_VISITS, N_MODELLED, subject_changes

STAGE = ["study_id", "stage"]
FIRST, LAST = MODELLED_VISITS[0], MODELLED_VISITS[-1]

#: Squared changes between visits, as a share of all squared errors, below which rho counts as 1 (or sums, as -1).
EDGE = 1e-8


def div(a: Column, b: Column) -> Column:
    """Null instead of an error (ANSI mode) or NaN when dividing by zero."""
    return F.try_divide(a, b)


def finite(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def arm_moments(panel: DataFrame) -> DataFrame:
    """Per (study, stage, arm), complete and other subjects apart: their number, means, variances and lag covariances.

    All that the closed form needs comes from this one aggregation of the panel, with Spark's numerically stable
    central moments.  Study stages without a complete subject are in it too.
    """
    aggs = [F.count(F.lit(1)).alias("n"), *[F.avg(f"c{k}").alias(f"mean{k}") for k in range(N_MODELLED)],
            *[F.var_pop(f"c{k}").alias(f"var{k}") for k in range(N_MODELLED)],
            *[F.covar_pop(f"c{k}", f"c{k - 1}").alias(f"lag{k}") for k in range(1, N_MODELLED)]]
    complete = F.col("mask") == 2**N_MODELLED - 1
    return subject_changes(panel).withColumn("complete", complete).groupBy(*STAGE, "arm", "complete").agg(*aggs)


def cell_stats(moments: DataFrame) -> DataFrame:
    """Per (study, stage, arm, t) of complete subjects: n, mean change, centred sum of squares and lag cross-products.

    ``ss`` is the sum of squared deviations from the cell mean; ``cp`` the
    sum of products of deviations at t and t-1 of the same subjects.
    """
    n = F.col("n")
    cells = [F.struct(F.lit(t).alias("t"), n.alias("n"), F.col(f"mean{k}").alias("mean_chg"), (F.col(f"var{k}") * n).alias("ss"),
                      (F.col(f"lag{k}") * n if k else F.lit(None).cast("double")).alias("cp")) for k, t in enumerate(MODELLED_VISITS)]
    return moments.where("complete").select(*STAGE, "arm", F.inline(F.array(*cells)))


def cell_means(cells: DataFrame) -> DataFrame:
    """Mean change per arm and visit cell over complete subjects."""
    return cells.select(*STAGE, "arm", "t", "n", "mean_chg")


def with_rho(df: DataFrame, A: str = "A", B: str = "B", C: str = "C", out: str = "rho_raw",
             T: int = N_MODELLED) -> DataFrame:
    """Add the REML rho for complete panels: the middle real root of the score cubic.

    REML minimises ``T ln(A - 2 rho B + rho^2 C) - ln(1 - rho^2)``; setting
    the derivative to zero gives ``rho^3 + a rho^2 + b rho + c = 0`` with
    a = -(T-2)B/d, b = -(A+TC)/d, c = TB/d and d = (T-1)C.  The cubic is
    positive at -1 and negative at +1, so exactly one root lies in (-1, 1):
    the middle one of the trigonometric solution.  Two Newton steps polish
    it inside one higher-order function, so the expression stays small.
    """
    a, b, c = F.col("_a"), F.col("_b"), F.col("_c")
    df = df.withColumn("_d", (T - 1) * F.col(C))
    df = df.withColumns(
        {
            "_a": div(-(T - 2) * F.col(B), F.col("_d")),
            "_b": div(-(F.col(A) + T * F.col(C)), F.col("_d")),
            "_c": div(T * F.col(B), F.col("_d")),
        }
    )
    df = df.withColumns({"_p": b - a * a / 3.0, "_q": 2.0 * a * a * a / 27.0 - a * b / 3.0 + c})
    p, q = F.col("_p"), F.col("_q")
    arg = div(3.0 * q, 2.0 * p) * F.sqrt(div(F.lit(-3.0), p))
    df = df.withColumn("_arg", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), arg)))
    root = 2.0 * F.sqrt(-p / 3.0) * F.cos(F.acos(F.col("_arg")) / 3.0 - 2.0 * math.pi / 3.0) - a / 3.0
    df = df.withColumn("_r", finite(root))

    def newton(r, _):
        f = ((r + a) * r + b) * r + c
        fp = (3.0 * r + 2.0 * a) * r + b
        return r - F.coalesce(F.try_divide(f, fp), F.lit(0.0))

    df = df.withColumn("_r", F.aggregate(F.array(F.lit(1), F.lit(2)), F.col("_r"), newton))
    # C = 0 forces B = 0 and the score reduces to A rho = 0.
    df = df.withColumn(out, F.when(F.col("_d") == 0, F.lit(0.0)).otherwise(finite(F.col("_r"))))
    return df.drop("_d", "_a", "_b", "_c", "_p", "_q", "_arg", "_r")


def fit_from_cells(cells: DataFrame, stages: DataFrame) -> DataFrame:
    """REML sigma2 and rho per study stage from cell moments.

    ``stages`` lists every study stage with its complete-subject counts
    ``n0``, ``n1``; stages without complete subjects get ``status = 1``.
    """
    T = N_MODELLED
    sums = cells.groupBy(*STAGE).agg(
        F.sum("ss").alias("A"),
        F.sum(F.when(F.col("t") > FIRST, F.col("cp"))).alias("B"),
        F.sum(F.when((F.col("t") > FIRST) & (F.col("t") < LAST), F.col("ss"))).alias("C"),
    )
    fits = stages.join(sums, STAGE, "left")
    nu = F.col("n0") + F.col("n1") - 2
    fits = with_rho(fits)
    r = F.col("rho_raw")
    quad = F.col("A") - 2.0 * r * F.col("B") + r * r * F.col("C")
    # Errors that never change, or only flip their sign, have no maximum inside (-1, 1).
    at_edge = F.least(F.col("A") - 2.0 * F.col("B") + F.col("C"), F.col("A") + 2.0 * F.col("B") + F.col("C")) <= EDGE * F.col("A")
    sigma2 = div(quad, (1.0 - r * r) * nu * T)
    failed = (
        (F.col("n0") < 1) | (F.col("n1") < 1) | (nu < 1)
        | F.col("A").isNull() | (F.col("A") <= 0)
        | r.isNull() | (F.abs(r) >= 1.0) | at_edge
    )
    failed = F.coalesce(failed, F.lit(True)) | F.coalesce(sigma2 <= 0, F.lit(True))
    fits = fits.select(
        *STAGE,
        "n0",
        "n1",
        F.when(~failed, sigma2).alias("sigma2"),
        F.when(~failed, r).alias("rho"),
        F.when(failed, F.lit(1)).otherwise(F.lit(0)).alias("status"),
    )
    return fits


def stage_counts(moments: DataFrame) -> DataFrame:
    """Every study stage with its complete-subject count per arm."""
    def complete(arm: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("complete") & (F.col("arm") == arm), F.col("n"))), F.lit(0))

    return moments.groupBy(*STAGE).agg(complete(0).alias("n0"), complete(1).alias("n1"))


def fit_ar1(moments: DataFrame) -> DataFrame:
    """REML fit of the AR(1) model for every study stage in ``arm_moments``."""
    return fit_from_cells(cell_stats(moments), stage_counts(moments))


def arm_pairs(cells: DataFrame) -> DataFrame:
    """One row per (study, stage, t) with both arms' cell means ``m0``, ``m1``."""
    return cells.groupBy(*STAGE, "t").agg(
        F.max(F.when(F.col("arm") == 0, F.col("mean_chg"))).alias("m0"),
        F.max(F.when(F.col("arm") == 1, F.col("mean_chg"))).alias("m1"),
    )


def contrast_estimate(fits: DataFrame, cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Arm 0 minus arm 1 at each study's target visit, with standard error and t.

    ``targets`` holds ``study_id`` and ``target_visit`` for every fitted
    study (defaults already filled in).  A positive estimate means lower
    values in arm 1.
    """
    at_target = (
        arm_pairs(cells)
        .join(targets.select("study_id", "target_visit"), "study_id")
        .filter(F.col("t") == F.col("target_visit"))
        .select(*STAGE, "m0", "m1")
    )
    rows = fits.join(targets.select("study_id", "target_visit"), "study_id", "left").join(at_target, STAGE, "left")
    v_ok = F.col("target_visit").between(FIRST, LAST)
    estimate = F.col("m0") - F.col("m1")
    se = F.sqrt(F.col("sigma2") * (div(F.lit(1.0), F.col("n0")) + div(F.lit(1.0), F.col("n1"))))
    ok = (F.col("status") == 0) & F.coalesce(v_ok, F.lit(False)) & estimate.isNotNull() & (se > 0)
    ok = F.coalesce(ok, F.lit(False))
    return rows.select(
        *STAGE,
        "target_visit",
        "n0",
        "n1",
        F.when(ok, estimate).alias("estimate"),
        F.when(ok, se).alias("se"),
        F.when(ok, div(estimate, se)).alias("t_value"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).alias("status"),
    )


def contrast_df(fits: DataFrame) -> DataFrame:
    """Residual and Kenward-Roger (expected information) degrees of freedom of a same-visit contrast."""
    T = N_MODELLED
    nu = (F.col("n0") + F.col("n1") - 2).cast("double")
    r2 = F.col("rho") * F.col("rho")
    return fits.filter(F.col("status") == 0).select(
        *STAGE,
        (nu * T).alias("df_residual"),
        (nu * (T - 2.0 * r2 * (T - 1) / (1.0 + r2))).alias("df_kr"),
    )


def contrast_inference(estimates: DataFrame, dfs: DataFrame, alphas: DataFrame) -> DataFrame:
    """Two-sided p-values under both df methods and 1 - alpha confidence limits (KR df)."""
    rows = (
        estimates.filter(F.col("status") == 0)
        .join(dfs, STAGE)
        .join(alphas.select("study_id", "alpha"), "study_id", "left")
        .withColumn("alpha", F.coalesce(F.col("alpha"), F.lit(0.05)))
    )
    q = t_quantile(1.0 - F.col("alpha") / 2.0, F.col("df_kr"))
    return rows.select(
        *STAGE,
        "estimate",
        "se",
        "t_value",
        "df_kr",
        t_two_sided_p(F.col("t_value"), F.col("df_kr")).alias("p_kr"),
        "df_residual",
        t_two_sided_p(F.col("t_value"), F.col("df_residual")).alias("p_residual"),
        "alpha",
        (F.col("estimate") - q * F.col("se")).alias("lower"),
        (F.col("estimate") + q * F.col("se")).alias("upper"),
    )


def fixed_effects(cells: DataFrame, fits: DataFrame) -> DataFrame:
    """Reference-coded coefficients (reference arm 1, reference visit 10) of fitted stages."""
    ok = fits.filter(F.col("status") == 0).select(*STAGE)
    pairs = arm_pairs(cells).join(ok, STAGE, "left_semi")
    stage = Window.partitionBy(*STAGE)
    pairs = pairs.withColumns(
        {
            "m0_ref": F.max(F.when(F.col("t") == LAST, F.col("m0"))).over(stage),
            "m1_ref": F.max(F.when(F.col("t") == LAST, F.col("m1"))).over(stage),
        }
    )
    arm_est = F.col("m0_ref") - F.col("m1_ref")

    def effect(name, level, value):
        return F.struct(F.lit(name).alias("effect"), level.cast("int").alias("level"), value.alias("estimate"))

    at_ref = F.array(effect("intercept", F.lit(None), F.col("m1_ref")), effect("arm", F.lit(0), arm_est))
    others = F.array(
        effect("visit", F.col("t"), F.col("m1") - F.col("m1_ref")),
        effect("arm_visit", F.col("t"), F.col("m0") - F.col("m1") - arm_est),
    )
    return pairs.select(*STAGE, F.inline(F.when(F.col("t") == LAST, at_ref).otherwise(others)))


def class_levels(cells: DataFrame) -> DataFrame:
    """Level tables of the factors arm and t per study stage, reference (largest) level last."""
    arms = cells.select(*STAGE, F.lit("arm").alias("factor"), F.col("arm").alias("level")).distinct()
    visits = cells.select(*STAGE, F.lit("t").alias("factor"), F.col("t").alias("level")).distinct()
    levels = arms.unionByName(visits)
    factor = Window.partitionBy(*STAGE, "factor")
    return levels.select(
        *STAGE,
        "factor",
        "level",
        F.dense_rank().over(factor.orderBy("level")).cast("int").alias("level_index"),
        F.count(F.lit(1)).over(factor).cast("int").alias("level_count"),
    )


def _ar1_forms(prefix: str, rho: Column, T: int):
    """x' R^-1 x and 1' R^-1 x from the sums named ``prefix``_*; R is AR(1) over T visits."""
    q, qi, p = F.col(f"{prefix}_sq"), F.col(f"{prefix}_sq_inner"), F.col(f"{prefix}_lag")
    s_in, ends = F.col(f"{prefix}_sum_inner"), F.col(f"{prefix}_ends")
    quad = (q + rho * rho * qi - 2.0 * rho * p) / (1.0 - rho * rho)
    lin = (ends + (1.0 - rho) * s_in) / (1.0 + rho)
    return quad, lin


def effect_tests(cells: DataFrame, fits: DataFrame) -> DataFrame:
    """Type III Wald F tests of arm, visit and arm x visit, sigma2 and rho taken as known.

    With d = m0 - m1 and s = m0 + m1 over visits, k = 1/n0 + 1/n1 and
    G(x) = x'R^-1 x - (1'R^-1 x)^2 / (1'R^-1 1):
    F_arm = (1'd)^2 / (k sigma2 1'R1), F_visit = G(s) / (k sigma2 (T-1)),
    F_arm_visit = G(d) / (k sigma2 (T-1)).  R^-1 of AR(1) is tridiagonal,
    so all quadratic forms reduce to sums over visits and their lags.
    """
    T = N_MODELLED
    ok = fits.filter(F.col("status") == 0)
    pairs = arm_pairs(cells).join(ok.select(*STAGE), STAGE, "left_semi")
    by_t = Window.partitionBy(*STAGE).orderBy("t")
    pairs = pairs.withColumns({"d": F.col("m0") - F.col("m1"), "s": F.col("m0") + F.col("m1")})
    pairs = pairs.withColumns({"d_prev": F.lag("d").over(by_t), "s_prev": F.lag("s").over(by_t)})
    inner = (F.col("t") > FIRST) & (F.col("t") < LAST)
    ends = (F.col("t") == FIRST) | (F.col("t") == LAST)
    aggs = []
    for x in ("d", "s"):
        c = F.col(x)
        aggs += [
            F.sum(c).alias(f"{x}_sum"),
            F.sum(c * c).alias(f"{x}_sq"),
            F.sum(F.when(inner, c * c).otherwise(0.0)).alias(f"{x}_sq_inner"),
            F.sum(F.when(inner, c).otherwise(0.0)).alias(f"{x}_sum_inner"),
            F.sum(F.when(ends, c).otherwise(0.0)).alias(f"{x}_ends"),
            F.sum(F.coalesce(c * F.col(f"{x}_prev"), F.lit(0.0))).alias(f"{x}_lag"),
        ]
    sums = pairs.groupBy(*STAGE).agg(*aggs).join(ok, STAGE)
    rho = F.col("rho")
    k_sigma2 = (1.0 / F.col("n0") + 1.0 / F.col("n1")) * F.col("sigma2")
    one_r_one = F.lit(float(T))
    for lag in range(1, T):
        one_r_one = one_r_one + 2.0 * (T - lag) * F.pow(rho, lag)
    one_rinv_one = (2.0 + (1.0 - rho) * (T - 2)) / (1.0 + rho)
    d_quad, d_lin = _ar1_forms("d", rho, T)
    s_quad, s_lin = _ar1_forms("s", rho, T)
    g_d = d_quad - d_lin * d_lin / one_rinv_one
    g_s = s_quad - s_lin * s_lin / one_rinv_one
    f_arm = F.col("d_sum") * F.col("d_sum") / (k_sigma2 * one_r_one)
    den_df = (9.0 * (F.col("n0") + F.col("n1") - 2)).cast("double")
    tests = sums.select(
        *STAGE,
        den_df.alias("den_df"),
        F.inline(
            F.array(
                F.struct(F.lit("arm").alias("effect"), F.lit(1).alias("num_df"), f_arm.alias("f_value")),
                F.struct(F.lit("visit").alias("effect"), F.lit(T - 1).alias("num_df"),
                         (g_s / (k_sigma2 * (T - 1))).alias("f_value")),
                F.struct(F.lit("arm_visit").alias("effect"), F.lit(T - 1).alias("num_df"),
                         (g_d / (k_sigma2 * (T - 1))).alias("f_value")),
            )
        ),
    )
    return tests.select(
        *STAGE, "effect", "num_df", "den_df", "f_value",
        f_upper_tail(F.col("f_value"), F.col("num_df"), F.col("den_df")).alias("p_value"),
    )
