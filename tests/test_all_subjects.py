"""Decisions on every subject, and the interim decision on what was known at the time."""

import datetime as dt
import math
import random

import pytest

from stagewise.design import resolve_designs
from stagewise.plans import all_subjects, analysis
from stagewise.sources.versions import read_current

START = dt.datetime(2025, 1, 1)
FEED = ("study_id long, stage int, arm int, subject_id long, t int, visit string, y double, measured_at timestamp_ntz, "
        "recorded_at timestamp_ntz, source string, note string")
REGISTER = ("study_id long, profile_id long, title string, sponsor string, nst1 int, nst2 int, nmax int, cp1fut double, cp1lowpz double, "
            "cp2highpz double, cst1 double, cst2 double, beta double, target_visit int, alpha double, registered_at timestamp_ntz")


def feed_rows(study, effect, skips=0.0, seed=1, subjects=24):
    """A made-up study: both stages, ten visits a subject, stage 2 a hundred days after stage 1."""
    rng, rows = random.Random(seed), []
    for stage in (1, 2):
        for subject in range(subjects):
            arm, own = subject % 2, rng.gauss(0, 1)
            for t in range(1, 11):
                if t > 1 and rng.random() < skips:
                    continue
                y = own + rng.gauss(0, 0.7) + (effect if arm == 0 and t > 1 else 0)
                at = START + dt.timedelta(days=100 * (stage - 1) + t, seconds=subject)
                rows.append((study, stage, arm, subject, t, f"t{t}", y, at, at, "edc", None))
    return rows


@pytest.fixture(scope="module")
def register(spark):
    rows = [(k, 1, "made up", "x", 12, 12, 20, None, None, None, None, None, None, None, None, START) for k in (1, 2, 3)]
    return spark.createDataFrame(rows, REGISTER)


def test_equals_the_complete_analysis_where_no_visit_is_missing(spark, register, scratch):
    rows = feed_rows(1, 0.9) + feed_rows(2, 0.3, seed=2) + feed_rows(3, 0.8, skips=0.2, seed=3)
    spark.createDataFrame(rows, FEED).write.parquet(f"{scratch}/visits")
    register.write.parquet(f"{scratch}/studies")
    decided, summary = all_subjects.run(spark, f"{scratch}/visits", f"{scratch}/studies", f"{scratch}/all")
    complete, _ = analysis.run_two_stage(spark, f"{scratch}/visits", f"{scratch}/studies", f"{scratch}/complete")
    found = {row.study_id: row.asDict() for row in decided.collect()}
    for row in complete.where("study_id < 3").collect():
        for name, value in row.asDict().items():
            same = found[row.study_id][name]
            assert same == value if not isinstance(value, float) else math.isclose(same, value, rel_tol=1e-5, abs_tol=1e-7), name
    assert found[3]["z1"] is not None and found[3]["z2"] is not None
    assert {r.zone: r.studies for r in summary.collect()}["Overall"] == 3
    fits = read_current(spark, f"{scratch}/all/stage_fits")
    assert fits.count() == 6 and fits.where("status = 0").count() == 6


def test_power_from_t_is_the_normal_formula_at_t(spark, register):
    designs = resolve_designs(register)
    got = all_subjects.power_from_t(spark.createDataFrame([(1, 2.0), (2, None)], "study_id long, t1 double"), designs)
    found = {row.study_id: row.cond_power_t for row in got.collect()}
    assert found[2] is None
    expected = 0.5 * math.erfc((1.960395 / math.sqrt(0.5) - 2.0 - 2.0) / math.sqrt(2))
    assert math.isclose(found[1], expected, rel_tol=1e-6)


def test_study_without_a_first_stage_keeps_its_row(spark, register):
    inference = spark.createDataFrame([(1, 2, 2.5, 0.02)], "study_id long, stage int, t_value double, p_kr double")
    row = all_subjects.decide(inference, resolve_designs(register)).first()
    assert (row.zone, row.z1, row.cond_power, row.cond_power_t, row.total_n_final, row.fut_flag, row.success) == (None,) * 6 + (0,)
    assert row.z2 > 2


def test_later_entries_never_reach_the_earlier_state(spark, register):
    designs, rows = resolve_designs(register), feed_rows(1, 0.9)
    cutoff = min(row[8] for row in rows if row[1] == 2)
    before = all_subjects.interim_replay(spark.createDataFrame(rows, FEED), designs).first()
    assert before.cutoff == cutoff
    assert (before.n_obs_then, before.n_obs_now, before.changed) == (216, 216, False)
    late = [(*row[:6], row[6] + (9 if row[2] else -9), row[7], cutoff, "correction", None) for row in rows if row[1] == 1 and row[4] > 1]
    after = all_subjects.interim_replay(spark.createDataFrame(rows + late, FEED), designs).first()
    assert (after.zone_then, after.n_obs_then) == (before.zone_then, 216)
    assert math.isclose(after.cond_power_then, before.cond_power_then, rel_tol=1e-9)
    assert after.zone_now == "FUTILE" and after.changed


def test_replay_without_any_early_row(spark, register):
    rows = [row for row in feed_rows(2, 0.5) if row[1] == 2]
    row = all_subjects.interim_replay(spark.createDataFrame(rows, FEED), resolve_designs(register)).first()
    assert (row.n_obs_then, row.n_obs_now, row.zone_then, row.zone_now, row.changed) == (0, 0, None, None, False)
