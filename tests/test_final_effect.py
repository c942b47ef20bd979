"""Effect over both stages, missing subjects, single sites and planned designs, against closed forms and plain versions."""

import math
import random
import statistics

import numpy as np
import pytest
from test_all_subjects import REGISTER, START
from test_comparisons import moment_file

from stagewise.design import resolve_designs
from stagewise.functions.dist import normal_cdf_np, normal_quantile_np, t_as_normal_np
from stagewise.plans import final_effect, prospects
from stagewise.plans.site_influence import site_influence

INFERENCE = "study_id long, stage int, estimate double, se double, df_kr double, status int"
NORMAL = statistics.NormalDist()
CRITICAL = 1.960395


def register(spark, *rows):
    """Designs of made-up studies: (study, profile, nst1, nst2, nmax, target visit)."""
    full = [(study, profile, "made up", "x", n1, n2, most, None, None, None, None, None, None, target, None, START)
            for study, profile, n1, n2, most, target in rows]
    return spark.createDataFrame(full, REGISTER)


def test_t_values_as_normal_values():
    t = np.array([-3.0, -0.5, 0.0, 0.7, 40.0, 1e150])
    cauchy = t_as_normal_np(t[:5], np.ones(5))
    assert cauchy == pytest.approx([-NORMAL.inv_cdf(math.atan2(1, x) / math.pi) for x in t[:5]], rel=1e-9, abs=1e-12)
    assert t_as_normal_np(t, np.full(6, 2.0))[5] == pytest.approx(-NORMAL.inv_cdf(5e-301), rel=1e-9)
    assert t_as_normal_np(np.array([1e120]), np.array([9.0]))[0] > 60
    p = np.array([0.0, 1e-200, 0.01, 0.5, 0.93, 1.0])
    assert normal_quantile_np(p)[1:5] == pytest.approx([NORMAL.inv_cdf(x) for x in p[1:5]], rel=1e-12)
    assert list(normal_quantile_np(p)[[0, 5]]) == [-np.inf, np.inf]
    assert normal_cdf_np(np.array([-np.inf, -1.0, 0.0, 8.0, np.inf])) == pytest.approx([0, NORMAL.cdf(-1), 0.5, 1, 1], rel=1e-10)


def effects(spark, rows, designs):
    stages = final_effect.both_stages(spark.createDataFrame(rows, INFERENCE), designs)
    return stages, {row.study_id: row for row in final_effect.final_estimate(stages).collect()}


def test_effect_over_both_stages(spark):
    designs = resolve_designs(register(spark, (1, 1, 90, 10, 20, 5), (4, 1, 0, 0, 0, 5)))
    rows = [(1, 1, 0.8, 0.2, 1e5, 0), (1, 2, 0.3, 0.4, 1e5, 0), (2, 1, 0.9, 0.3, 11.5, 0), (2, 2, 0.5, 0.2, 7.0, 0),
            (3, 1, 1.0, 0.1, 9.0, 0), (3, 2, None, None, None, 1), (4, 1, 1.0, 0.1, 9.0, 0), (4, 2, 1.0, 0.1, 9.0, 0)]
    _, found = effects(spark, rows, designs)
    assert set(found) == {1, 2, 4}
    w1, w2 = math.sqrt(0.9), math.sqrt(0.1)  # with so many degrees of freedom t is normal and the sum is linear
    pull, z = w1 / 0.2 + w2 / 0.4, w1 * 0.8 / 0.2 + w2 * 0.3 / 0.4
    expected = (z / pull, (z - CRITICAL) / pull, (z + CRITICAL) / pull, z)
    assert tuple(found[1])[1:] == pytest.approx(expected, rel=2e-3)
    assert tuple(found[4])[1:] == (None,) * 4
    assert 0.5 < found[2].estimate < 0.9 and (found[2].lower > 0) == (found[2].z_chw > CRITICAL)
    scaled = [(study, stage, e and e * 1e6, s and s * 1e6, df, status) for study, stage, e, s, df, status in rows]
    _, large = effects(spark, scaled, designs)
    assert [large[2][name] / 1e6 for name in ("estimate", "lower", "upper")] == pytest.approx([found[2][name] for name in ("estimate", "lower", "upper")])


def test_tipping_point_of_missing_subjects(spark):
    designs = resolve_designs(register(spark, (1, 1, 50, 50, 75, 5)))
    rows = [(study, stage, e, 0.2, df, 0) for study, e, df in ((1, 0.9, 1e5), (2, 0.9, 6.0), (3, 0.1, 9.0), (4, 0.9, 9.0), (5, 3.0, 30.0)) for stage in (1, 2)]
    stages, found = effects(spark, rows, designs)
    shares = spark.createDataFrame([(1, 0.1, 0.3), (2, 0.2, 0.0), (3, 0.5, 0.5), (4, 0.0, 0.0), (5, 0.0, 0.02)],
                                   "study_id long, missing_1 double, missing_2 double")
    tipping = {row.study_id: row.tipping_shift for row in final_effect.dropout_tipping_point(stages, shares).collect()}
    weight = math.sqrt(0.5)
    assert tipping[1] == pytest.approx((found[1].z_chw - CRITICAL) / (weight * 0.4 / 0.2), rel=2e-3)
    assert (tipping[3], tipping[4]) == (0.0, None)
    for study, share1, share2 in ((2, 0.2, 0.0), (5, 0.0, 0.02)):
        moved = [(s, stage, e - (share1, share2)[stage - 1] * tipping[study], se, df, 0) for s, stage, e, se, df, _ in rows if s == study]
        assert effects(spark, moved, designs)[1][study].z_chw == pytest.approx(CRITICAL, abs=1e-8)


def test_missing_share_counts_treated_subjects_at_the_target(spark):
    designs = resolve_designs(register(spark, (1, 1, 50, 50, 75, 4)))
    at_4, at_5 = 1 << 2, 1 << 3
    rows = [(1, 1, 1, at_4, 3), (1, 1, 1, at_5, 2), (1, 1, 1, 0, 1), (1, 1, 0, 0, 50), (1, 2, 1, at_4 | at_5, 5), (2, 1, 1, at_5, 1), (2, 1, 1, at_4, 3)]
    moments = spark.createDataFrame(rows, "study_id long, stage int, arm int, mask long, n long")
    found = {row.study_id: (row.missing_1, row.missing_2) for row in final_effect.missing_shares(moments, designs).collect()}
    assert found == {1: (0.5, 0.0), 2: (0.75, None)}


def simulated(difference, variance, n1, n2, most, draws=400_000):
    """The averages over many made-up studies, decided one by one at the default cut points."""
    rng = np.random.default_rng(7)
    z1, z2 = (rng.standard_normal(draws) + difference / math.sqrt(variance / n) for n in (n1, n2))
    w1, w2 = math.sqrt(n1 / (n1 + n2)), math.sqrt(n2 / (n1 + n2))
    power = normal_cdf_np(z1 * w1 / w2 + z1 * w2 / w1 - CRITICAL / w2)
    zone = np.select([power < 0.1, power <= 0.3, power <= 0.9, z1 > 3.586925], [0, 1, 2, 3], 4)
    success = np.where(zone == 4, True, (zone != 0) & (w1 * z1 + w2 * z2 > CRITICAL))
    size = 2 * n1 + 2 * np.where(zone == 2, most, n2)
    return [size.mean(), power.mean(), *[(zone == k).mean() for k in range(5)], success.mean()]


def test_prospects_of_planned_designs(spark):
    lines = moment_file(5, 0, 2.0, 0.5) + moment_file(5, 1, 2.0, 0.5) + moment_file(6, 0, 1.0, 0.5) + moment_file(7, 0, 2.0, 0.5)
    lines += [(7, 1, k, line.replace("MEAN,,1,", "MEAN,,1.6,")) for _, _, k, line in moment_file(7, 1, 2.0, 0.5)]  # a difference of 0.6
    files = spark.createDataFrame(lines, "profile_id long, arm int, line_no int, line string")
    studies = register(spark, (1, 5, None, None, None, None), (2, None, 50, 50, 75, 5), (3, 6, 50, 50, 75, 5), (4, 7, 60, 20, 45, 3),
                       (5, 7, 400, 1, 2, 3), (6, 7, 50, 50, 75, 1), (7, 7, 0, 50, 75, 5), (8, 99, 50, 50, 75, 5))
    found = {row.study_id: row for row in prospects.planned_operating_characteristics(studies, resolve_designs(studies), files).collect()}
    assert {key: row.plan for key, row in found.items()} == {
        1: "ok", 2: "no_profile", 3: "no_file", 4: "ok", 5: "ok", 6: "ok", 7: "ok", 8: "no_file"}
    assert (round(found[1].success_avg, 5), round(found[1].fut_flag_avg, 5)) == (0.03587, 0.77199)
    assert all(found[key][name] is None for key in (2, 3, 6, 7, 8) for name in prospects.AVERAGES)
    for study, n1, n2, most in ((4, 60, 20, 45), (5, 400, 1, 2)):
        expected = simulated(0.6, 8.0, n1, n2, most)
        assert [found[study][name] for name in prospects.AVERAGES] == pytest.approx(expected, abs=4e-3, rel=1e-3)
