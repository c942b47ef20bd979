import pytest
from pyspark.sql import functions as F

from stagewise.design import DEFAULT_DESIGN, resolve_designs
from stagewise.functions.dist import normal_cdf_float
from stagewise.plans import decisions

STUDIES_DDL = ("study_id bigint, profile_id bigint, title string, sponsor string, nst1 int, nst2 int, nmax int, "
               "cp1fut double, cp1lowpz double, cp2highpz double, cst1 double, cst2 double, beta double, "
               "target_visit int, alpha double, registered_at timestamp_ntz")


def _inference(spark, stage1, stage2=()):
    rows = [(sid, 1, t, p, p) for sid, t, p in stage1] + [(sid, 2, t, p, p) for sid, t, p in stage2]
    return spark.createDataFrame(rows, "study_id bigint, stage int, t_value double, p_kr double, p_residual double")


def _designs(spark):
    return resolve_designs(spark.createDataFrame([], STUDIES_DDL))


def _p_of_z(z):
    return 2 * (1 - normal_cdf_float(abs(z)))


TABLE = [  # z = t, conditional power, zone under both rules, final size
    (None, None, "FUTILE", "FUTILE", 200),
    (0.0, 0.002782, "FUTILE", "FUTILE", 200),
    (1.0, 0.219934, "UNFAVO", "UNFAVO", 200),
    (1.5, 0.590015, "PROMIS", "PROMIS", 250),
    (2.5, 0.987046, "EFFICA", "FAVORA", 200),
    (4.0, 1.000000, "FAVORA", "EFFICA", 200),
]


@pytest.mark.parametrize("rule,col", [("reference", 2), ("conventional", 3)])
def test_default_design_decision_table(spark, rule, col):
    stage1 = [(i, z, None if z is None else _p_of_z(z)) for i, (z, *_rest) in enumerate(TABLE)]
    out = decisions.interim_decision(_inference(spark, stage1), _designs(spark), efficacy_rule=rule)
    got = {r.study_id: r for r in out.collect()}
    for i, row in enumerate(TABLE):
        r = got[i]
        if row[1] is None:
            assert r.cond_power is None
        else:
            assert r.cond_power == pytest.approx(row[1], abs=1e-6)
        assert r.zone == row[col]
        assert r.total_n_final == row[4]
        flags = [r.fut_flag, r.unf_flag, r.prm_flag, r.fav_flag, r.eff_flag]
        assert sum(flags) == 1
    assert got[1].w1 == pytest.approx(0.707107, abs=1e-6)
    assert got[1].z_beta == pytest.approx(2.326348, abs=1e-6)


def test_zone_cut_points_and_ties(spark):
    bounds = decisions.zone_boundaries(_designs(spark).unionByName(
        resolve_designs(spark.createDataFrame([(7, None, "x", None) + (None,) * 11 + (None,)], STUDIES_DDL))
    )).collect()[0]
    assert bounds.z_futility == pytest.approx(0.745433, abs=1e-6)
    assert bounds.z_unfavourable == pytest.approx(1.124008, abs=1e-6)
    assert bounds.z_promising == pytest.approx(2.026984, abs=1e-6)
    df = spark.createDataFrame([(0.10, 1.0), (0.30, 1.0), (0.90, 1.0)], "cp double, t double")
    df = df.withColumns({k: F.lit(getattr(DEFAULT_DESIGN, k)) for k in ("cp1fut", "cp1lowpz", "cp2highpz", "cst1")})
    zones = [r.z for r in df.select(decisions.classify_zone(F.col("cp"), F.col("t")).alias("z")).collect()]
    assert zones == ["UNFAVO", "UNFAVO", "PROMIS"]


def test_final_decision_rules(spark):
    stage1 = [(1, 1.5, _p_of_z(1.5)), (2, 2.5, _p_of_z(2.5)), (3, 0.0, 1.0), (4, 1.5, _p_of_z(1.5))]
    stage2 = [(1, 3.0, _p_of_z(3.0)), (3, 5.0, _p_of_z(5.0)), (5, 4.0, _p_of_z(4.0))]
    inference = _inference(spark, stage1, stage2)
    designs = _designs(spark)
    interim = decisions.interim_decision(inference, designs)
    final = {r.study_id: r for r in decisions.final_decision(interim, inference, designs).collect()}
    assert final[1].success == 1 and final[1].z_chw == pytest.approx(0.707107 * 1.5 + 0.707107 * 3.0, abs=1e-5)
    assert final[2].zone == "EFFICA" and final[2].z_chw is None and final[2].success == 1
    assert final[3].zone == "FUTILE" and final[3].success == 0
    assert final[4].z2 is None and final[4].success == 0
    assert final[5].zone is None and final[5].total_n_final is None and final[5].success == 0
    summary = {r.zone: r for r in decisions.operating_characteristics(decisions.final_decision(interim, inference, designs)).collect()}
    assert summary["Overall"].studies == 5
    assert summary["Overall"].success_avg == pytest.approx(2 / 5)
    assert summary[None].studies == 1 and summary[None].cond_power_avg is None and summary[None].success_avg == 0.0
