import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagewise.functions import dist


def test_normal_cdf_matches_erfc():
    for x in np.linspace(-30, 30, 6001):
        ref = 0.5 * math.erfc(-x / math.sqrt(2))
        assert dist.normal_cdf_float(x) == pytest.approx(ref, rel=1e-8, abs=1e-300)


def test_normal_quantile_matches_stdlib():
    nd = statistics.NormalDist()
    for p in list(np.linspace(1e-9, 1 - 1e-9, 5001)) + [1e-300, 1e-100, 1e-20]:
        assert dist.normal_quantile_float(p) == pytest.approx(nd.inv_cdf(p), rel=1e-12, abs=1e-12)


def test_column_versions_agree_with_floats(spark):
    xs = [-40.0, -8.0, -1.5, 0.0, 0.3, 2.5, 9.0]
    ps = [1e-300, 1e-20, 0.01, 0.5, 0.975, 1 - 1e-12]
    df = spark.createDataFrame([(x, p) for x, p in zip(xs, ps + [0.3])], "x double, p double")
    rows = df.select("x", "p", dist.normal_cdf(F.col("x")).alias("c"), dist.normal_quantile(F.col("p")).alias("q")).collect()
    for r in rows:
        assert r.c == pytest.approx(dist.normal_cdf_float(r.x), rel=1e-14, abs=1e-300)
        assert r.q == pytest.approx(dist.normal_quantile_float(r.p), rel=1e-14)


def test_signed_z_stays_finite_for_tiny_p(spark):
    df = spark.createDataFrame([(5.0, 1e-40), (-2.0, 0.05), (3.0, 0.0)], "t double, p double")
    z = [r.z for r in df.select(dist.signed_z(F.col("t"), F.col("p")).alias("z")).collect()]
    assert math.isfinite(z[0]) and z[0] > 13
    assert z[1] == pytest.approx(-1.959964, abs=1e-6)
    assert math.isfinite(z[2])


def test_student_t_tails_of_the_six_subject_example():
    # t = 2.801014 with residual (16) and Kenward-Roger (7.160556) degrees of freedom.
    p = dist.t_two_sided_p_np(np.array([2.801014, 2.801014]), np.array([16.0, 7.160556]))
    assert p[0] == pytest.approx(0.012815, abs=1e-6)
    assert p[1] == pytest.approx(0.025879, abs=1e-6)


def test_t_quantile_and_f_tail():
    q = dist.t_quantile_np(np.array([0.975, 0.975, 0.995]), np.array([16.0, 1e7, 3.5]))
    assert q[0] == pytest.approx(2.119905, abs=1e-6)
    assert q[1] == pytest.approx(1.959964, abs=1e-5)
    back = dist.t_two_sided_p_np(q[2:], np.array([3.5]))
    assert back[0] == pytest.approx(0.01, rel=1e-9)
    # F(1, d) at t^2 equals the two-sided t p-value.
    f = dist.f_upper_tail_np(np.array([4.0]), np.array([1.0]), np.array([10.0]))
    t = dist.t_two_sided_p_np(np.array([2.0]), np.array([10.0]))
    assert f[0] == pytest.approx(t[0], rel=1e-10)


def test_t_quantiles_need_few_looks_at_the_tail(monkeypatch):
    tail, looks = dist.t_two_sided_p_np, []
    monkeypatch.setattr(dist, "t_two_sided_p_np", lambda t, df: looks.append(len(t)) or tail(t, df))
    prob, df = np.array([0.975, 0.6, 0.9995, 0.95, 0.975]), np.array([7.2, 1.5, 0.8, 400.0, 1e6])
    q = dist.t_quantile_np(prob, df)
    assert len(looks) <= 25
    assert tail(q, df) == pytest.approx(2 * (1 - prob), rel=1e-9)


def test_pandas_udfs_handle_nulls(spark):
    df = spark.createDataFrame([(2.0, 10.0), (None, 10.0), (1.0, None)], "t double, df double")
    out = df.select(dist.t_two_sided_p(F.col("t"), F.col("df")).alias("p")).collect()
    assert out[0].p == pytest.approx(0.073388, abs=1e-6)
    assert out[1].p is None and out[2].p is None


def test_stored_argument_helpers_equal_the_column_functions(spark):
    from pyspark.sql import functions as F

    from stagewise.functions.dist import normal_quantile, signed_z, with_normal_quantile
    from stagewise.plans.decisions import conditional_power, with_conditional_power, with_signed_z

    rows = [(2.5, 0.012, 0.7, 0.7, 1.0, 1.96), (-1.0, 0.3, 0.6, 0.8, 0.75, 1.96), (None, 0.5, 0.7, 0.7, 1.0, 1.96),
            (3.0, None, 0.7, 0.7, 1.0, 1.96), (9.0, 0.0, 0.7, 0.7, 1.0, 1.96), (0.0, 1.0, 0.7, 0.7, 1.0, 1.96),
            (40.0, 1e-320, 0.7, 0.7, 1.0, 1.96)]
    df = spark.createDataFrame(rows, "t double, p double, w1 double, w2 double, w_ratio double, cst2 double")
    plain = df.select("*", signed_z(F.col("t"), F.col("p")).alias("z"), normal_quantile(F.col("p")).alias("q"))
    plain = plain.withColumn("cp", conditional_power(F.col("z"))).select("z", "q", "cp").collect()
    stored = with_normal_quantile(with_signed_z(df, "t", "p", "z"), "p", "q")
    stored = with_conditional_power(stored, "z", "cp").select("z", "q", "cp").collect()
    assert [tuple(r) for r in stored] == [tuple(r) for r in plain]
