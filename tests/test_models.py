"""Model fits against an independent dense-matrix REML computation in NumPy."""

import numpy as np
import pytest

from stagewise.design import resolve_designs
from stagewise.plans import analysis, models

STUDIES_DDL = ("study_id bigint, profile_id bigint, title string, sponsor string, nst1 int, nst2 int, nmax int, "
               "cp1fut double, cp1lowpz double, cp2highpz double, cst1 double, cst2 double, beta double, "
               "target_visit int, alpha double, registered_at timestamp_ntz")


def make_panel(seed, n0, n1, rho, drop=0.0, effect=0.8):
    """Invented visit rows: AR(1) errors, a planted arm effect, optional missed visits."""
    rng = np.random.default_rng(seed)
    rows = []
    lag = np.abs(np.subtract.outer(np.arange(10), np.arange(10)))
    cov = 2.0 * rho ** lag
    for sid, arm in enumerate([0] * n0 + [1] * n1):
        y = rng.multivariate_normal(np.linspace(10, 8, 10) - arm * effect * np.arange(10) / 9, cov)
        for t in range(1, 11):
            if t > 1 and rng.random() < drop:
                continue
            rows.append((1, 1, sid, t, arm, float(y[t - 1])))
    return rows


def dense_reml(rows, target=5):
    """REML over visits 2..10 with dense matrices: rho, sigma2, contrast estimate and se."""
    by_subject = {}
    for _, _, sid, t, arm, y in rows:
        by_subject.setdefault(sid, {"arm": arm, "y": {}})["y"][t] = y
    subjects = []
    for s in by_subject.values():
        if 1 not in s["y"]:
            continue
        obs = [t for t in range(2, 11) if t in s["y"]]
        subjects.append((s["arm"], obs, np.array([s["y"][t] - s["y"][1] for t in obs])))
    cells = sorted({(a, t) for a, obs, _ in subjects for t in obs})
    col = {c: k for k, c in enumerate(cells)}
    n_obs = sum(len(o) for _, o, _ in subjects)
    p = len(cells)

    def parts(rho):
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        logdet = 0.0
        blocks = []
        for arm, obs, y in subjects:
            X = np.zeros((len(obs), p))
            for r, t in enumerate(obs):
                X[r, col[(arm, t)]] = 1.0
            R = rho ** np.abs(np.subtract.outer(obs, obs))
            Ri = np.linalg.inv(R)
            logdet += np.linalg.slogdet(R)[1]
            xtx += X.T @ Ri @ X
            xty += X.T @ Ri @ y
            blocks.append((X, Ri, y))
        beta = np.linalg.solve(xtx, xty)
        q = sum(float((y - X @ beta) @ Ri @ (y - X @ beta)) for X, Ri, y in blocks)
        obj = (n_obs - p) * np.log(q) + logdet + np.linalg.slogdet(xtx)[1]
        return obj, q, beta, np.linalg.inv(xtx)

    grid = np.linspace(-0.99, 0.99, 397)
    best = grid[int(np.argmin([parts(r)[0] for r in grid]))]
    lo, hi = best - 0.005, best + 0.005
    for _ in range(100):
        m1, m2 = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        if parts(m1)[0] < parts(m2)[0]:
            hi = m2
        else:
            lo = m1
    rho = (lo + hi) / 2
    _, q, beta, cov = parts(rho)
    sigma2 = q / (n_obs - p)
    i0, i1 = col[(0, target)], col[(1, target)]
    return {"rho": rho, "sigma2": sigma2, "estimate": beta[i0] - beta[i1],
            "se": np.sqrt(sigma2 * (cov[i0, i0] + cov[i1, i1])), "df": n_obs - p}


def _clean(spark, rows):
    return spark.createDataFrame(rows, "study_id bigint, stage int, subject_id bigint, t int, arm int, y double")


def _designs(spark):
    return resolve_designs(spark.createDataFrame([], STUDIES_DDL))


@pytest.mark.parametrize("seed,n0,n1,rho", [(1, 12, 9, 0.6), (2, 7, 10, -0.3), (3, 15, 15, 0.05)])
def test_complete_panel_fit_matches_dense_reml(spark, seed, n0, n1, rho):
    rows = make_panel(seed, n0, n1, rho)
    ref = dense_reml(rows)
    stages = analysis.analyse_stages(_clean(spark, rows), _designs(spark))
    fit = stages.fits.collect()[0]
    est = stages.estimates.collect()[0]
    assert fit.status == 0 and (fit.n0, fit.n1) == (n0, n1)
    assert fit.rho == pytest.approx(ref["rho"], abs=1e-6)
    assert fit.sigma2 == pytest.approx(ref["sigma2"], rel=1e-6)
    assert est.estimate == pytest.approx(ref["estimate"], abs=1e-9)
    assert est.se == pytest.approx(ref["se"], rel=1e-6)
    assert stages.dfs.collect()[0].df_residual == ref["df"]


def test_swapping_arms_negates_the_estimate_and_scaling_keeps_t(spark):
    rows = make_panel(6, 9, 8, 0.3)
    swapped = [(a, b, c, d, 1 - arm, y) for a, b, c, d, arm, y in rows]
    scaled = [(a, b, c, d, arm, 3.0 * y + 7.0) for a, b, c, d, arm, y in rows]
    base = analysis.analyse_stages(_clean(spark, rows), _designs(spark)).estimates.collect()[0]
    sw = analysis.analyse_stages(_clean(spark, swapped), _designs(spark)).estimates.collect()[0]
    sc = analysis.analyse_stages(_clean(spark, scaled), _designs(spark)).estimates.collect()[0]
    assert sw.estimate == pytest.approx(-base.estimate, abs=1e-9)
    assert sc.t_value == pytest.approx(base.t_value, rel=1e-8)


def test_failed_fits_keep_status_one(spark):
    one_arm = [r for r in make_panel(7, 6, 0, 0.2)]
    constant = [(1, 1, sid, t, sid % 2, 5.0) for sid in range(6) for t in range(1, 11)]
    for rows in (one_arm, constant):
        fit = analysis.analyse_stages(_clean(spark, rows), _designs(spark)).fits.collect()[0]
        assert fit.status == 1 and fit.rho is None and fit.sigma2 is None


def test_effect_tests_match_dense_wald(spark):
    rows = make_panel(8, 11, 12, 0.45)
    stages = analysis.analyse_stages(_clean(spark, rows), _designs(spark))
    fit = stages.fits.collect()[0]
    tests = {r.effect: r for r in models.effect_tests(stages.cells, stages.fits).collect()}
    means = {(r.arm, r.t): r.mean_chg for r in stages.cells.collect()}
    d = np.array([means[(0, t)] - means[(1, t)] for t in range(2, 11)])
    s = np.array([means[(0, t)] + means[(1, t)] for t in range(2, 11)])
    R = fit.rho ** np.abs(np.subtract.outer(np.arange(9), np.arange(9)))
    k = 1 / fit.n0 + 1 / fit.n1
    L = np.hstack([np.eye(8), -np.ones((8, 1))])
    wald = lambda x: float((L @ x) @ np.linalg.solve(L @ (k * fit.sigma2 * R) @ L.T, L @ x)) / 8
    one = np.ones(9)
    assert tests["arm"].f_value == pytest.approx((one @ d) ** 2 / (k * fit.sigma2 * one @ R @ one), rel=1e-9)
    assert tests["visit"].f_value == pytest.approx(wald(s), rel=1e-9)
    assert tests["arm_visit"].f_value == pytest.approx(wald(d), rel=1e-9)
    assert tests["arm"].den_df == 9 * (fit.n0 + fit.n1 - 2)
