"""Environment comparison, planned moments, enrolment by site and the run ledger against values worked out by hand."""

import datetime as dt
import math
import random
import statistics

from stagewise.design import resolve_designs
from stagewise.operators.tables import with_positions
from stagewise.plans.decisions import needed_stage2_size
from stagewise.plans.planned import planned_vs_observed
from stagewise.plans.pooling import pooled_effects
from stagewise.plans.runs import run_ledger
from stagewise.plans.sites import site_enrollment
from stagewise.plans.timings import environment_comparison

DAY = dt.datetime(2025, 3, 1)
LATEST = "suite_id string, env string, size long, seconds double"


def test_environments_are_compared_within_sweeps(spark):
    times = {"s1": (2.0, 1.0), "s2": (3.0, 3.0), "s3": (1.0, 4.0), "s4": (5.0, None), "s5": (0.0, 2.0)}
    rows = [(suite, env, 10, seconds) for suite, pair in times.items() for env, seconds in zip("AB", pair, strict=True)]
    rows += [("s1", "A", 100, 6.0), ("s1", "B", 100, 3.0), ("s2", "A", 1000, 1.0)]
    found = {row.size: row for row in environment_comparison(spark.createDataFrame(rows, LATEST)).collect()}
    assert set(found) == {10, 100}
    row, logs = found[10], [math.log(2), 0.0, math.log(0.25)]
    reach = 4.302652729911275 * statistics.stdev(logs) / math.sqrt(3)
    assert (row.env, row.other_env, row.sweeps, row.wins, row.losses) == ("A", "B", 3, 1, 1)
    for value, expected in ((row.ratio, 0), (row.lower, -reach), (row.upper, reach)):
        assert math.isclose(value, math.exp(statistics.mean(logs) + expected), rel_tol=1e-9)
    assert (found[100].ratio, found[100].lower, found[100].upper) == (2.0, None, None)
    slower = [(suite, env, size, seconds and seconds * (7 if suite == "s1" else 1)) for suite, env, size, seconds in rows]
    again = {row.size: row for row in environment_comparison(spark.createDataFrame(slower, LATEST)).collect()}
    assert math.isclose(again[10].ratio, row.ratio, rel_tol=1e-12)


def moment_file(profile, arm, sd, corr):
    """Lines of a made-up moment file: means 1 to 10, equal deviations, equal correlations."""
    names = [f"y{k}" for k in range(1, 11)]
    lines = [",".join(["_TYPE_", "_NAME_", *names]), ",".join(["MEAN", "", *map(str, range(1, 11))]), ",".join(["STD", "", *[str(sd)] * 10])]
    lines += [",".join(["CORR", name, *["1" if name == other else str(corr) for other in names]]) for name in names]
    return [(profile, arm, i, line) for i, line in enumerate(lines, 1)]


def test_planned_moments_of_a_difference(spark):
    lines = spark.createDataFrame(moment_file(5, 0, 2.0, 0.5) + moment_file(5, 1, 1.0, 0.5)[:-1] + [(5, 1, 13, "CORR,y10,1")],
                                  "profile_id long, arm int, line_no int, line string")
    studies = spark.createDataFrame([(1, 5), (2, None)], "study_id long, profile_id long")
    changes = [(1, 1, 0, 4, 2.0), (1, 1, 0, 4, 6.0), (1, 1, 0, 4, None), (1, 1, 0, 1, None), (1, 1, 1, 4, 1.0), (2, 1, 0, 4, 1.0), (3, 2, 0, 4, 1.0)]
    table = spark.createDataFrame(changes, "study_id long, stage int, arm int, t int, chg double")
    found = {(row.study_id, row.arm): row for row in planned_vs_observed(table, studies, lines).collect()}
    row = found[1, 0]  # the variance of a difference is 4 + 4 - 2 * 0.5 * 4 = 4
    assert (row.n, row.mean_chg, row.plan, row.planned_mean, row.planned_sd) == (2, 4.0, "ok", 3.0, 2.0)
    assert math.isclose(row.sd_ratio, math.sqrt(8) / 2) and math.isclose(row.mean_z, 1 / (2 / math.sqrt(2)))
    assert {key: r.plan for key, r in found.items()} == {(1, 0): "ok", (1, 1): "no_file", (2, 0): "no_profile", (3, 0): "no_profile"}
    assert (found[1, 1].n, found[1, 1].sd_chg, found[1, 1].planned_sd, found[1, 1].mean_z) == (1, None, None, None)


def test_subjects_belong_to_their_latest_site(spark):
    log = [(1, 1, 1, 10, DAY), (1, 1, 1, 20, DAY + dt.timedelta(1)), (1, 1, 1, 20, DAY + dt.timedelta(1)),
           (1, 1, 2, 20, DAY), (1, 1, 2, None, DAY), (1, 1, 2, 30, DAY), (1, 1, 3, 20, DAY), (1, 1, 3, None, DAY + dt.timedelta(2)),
           (1, 1, 4, 99, DAY)]
    enrollments = spark.createDataFrame(log, "study_id long, stage int, subject_id long, site_id long, enrolled_at timestamp_ntz")
    sites = spark.createDataFrame([(10, "a", "fr"), (20, "b", " de "), (30, "c", None)], "site_id long, name string, country string")
    seen = [(1, 1, 1, True), (1, 1, 3, False), (1, 1, 5, True)]
    subjects = spark.createDataFrame(seen, "study_id long, stage int, subject_id long, complete boolean")
    found = {row.site_id: tuple(row)[3:] for row in site_enrollment(enrollments, sites, subjects).collect()}
    assert found == {
        20: ("DE", 2, 1, 1, DAY + dt.timedelta(1)),
        99: (None, 1, 0, 0, DAY),
        None: (None, 2, 2, 1, DAY + dt.timedelta(2)),
    }


def test_ledger_numbers_all_runs_over_many_tasks(spark):
    rng = random.Random(4)
    rows = [(f"r{i:04d}", "A", DAY + dt.timedelta(minutes=rng.randint(0, 300)), rng.choice([None, 5, 70])) for i in range(900)]
    table = spark.createDataFrame(rows, "run_id string, env string, started_at timestamp_ntz, elapsed_ms long").repartition(7)
    found = sorted(run_ledger(table).collect(), key=lambda row: row.position)
    used = 0
    for position, (row, (run_id, _, started_at, elapsed)) in enumerate(zip(found, sorted(rows, key=lambda r: (r[2], r[0])), strict=True), 1):
        used += elapsed or 0
        assert (row.position, row.run_id, row.started_at, row.elapsed_ms, row.used_ms) == (position, run_id, started_at, elapsed, used)


def test_positions_of_an_empty_table(spark):
    assert with_positions(spark.range(0), ["id"], "position", {"total": "id"}).collect() == []


DESIGNS = ("study_id long, profile_id long, sponsor string, nst1 int, nst2 int, nmax int, cp1fut double, cp1lowpz double, cp2highpz double, "
           "cst1 double, cst2 double, beta double, alpha double, target_visit int")


def test_needed_size_is_the_smallest_with_the_planned_power(spark):
    designs = resolve_designs(spark.createDataFrame([(1, None, "x", *[None] * 11), (2, None, "x", 40, 60, 300, *[None] * 8)], DESIGNS))
    sizes = {1: (50, 50, 75), 2: (40, 60, 300)}
    cases = [(1, 1.5), (1, 1e-12), (1, -1.0), (1, None), (1, 4.9), (2, 2.0), (2, 2.6)]
    for study, z1 in cases:
        n1, n2, most = sizes[study]
        w2, ratio = math.sqrt(n2 / (n1 + n2)), math.sqrt(n1 / n2)
        interim = spark.createDataFrame([(study, z1, w2, ratio)], "study_id long, z1 double, w2 double, w_ratio double")
        row = needed_stage2_size(interim, designs).first()
        if z1 is None:
            assert (row.needed_n2, row.cond_power_max, row.reachable) == (None, None, False)
            continue
        power = [statistics.NormalDist().cdf(z1 * ratio + z1 * math.sqrt(n / n1) - 1.960395 / w2) for n in range(2000)]
        needed = next((n for n, p in enumerate(power) if p >= 0.99), None)
        assert row.needed_n2 == needed or z1 == 1e-12 and row.needed_n2 > 1e20
        assert math.isclose(row.cond_power_max, power[most], abs_tol=1e-6)
        assert row.reachable == (needed is not None and needed <= most)


def test_pooled_effect_of_three_studies(spark):
    rows = [(1, 1, 1.0, 0.5, 0), (1, 2, 2.0, 1.0, 0), (2, 1, 3.0, 0.5, 0), (3, 1, 0.0, 0.4, 0), (4, 1, 5.0, 2.0, 0), (5, 1, 9.0, 1.0, 0),
            (6, 1, 9.0, 1.0, 0), (3, 2, None, None, 1)]
    inference = spark.createDataFrame(rows, "study_id long, stage int, estimate double, se double, status int")
    studies = spark.createDataFrame([(k, p, "x", *[None] * 11) for k, p in ((1, 7), (2, 7), (3, 7), (4, 8), (5, None))], DESIGNS)
    found = {row.profile_id: row for row in pooled_effects(inference, studies, resolve_designs(studies)).collect()}
    assert set(found) == {7, 8}
    alone = found[8]
    assert (alone.studies, alone.estimate, alone.se, alone.q, alone.tau2) == (1, 5.0, 2.0, 0.0, 0.0)
    effects, variances = [(1.0 * 4 + 2.0 * 1) / 5, 3.0, 0.0], [1 / 5, 0.25, 0.16]
    a = [1 / v for v in variances]
    mean = sum(w * y for w, y in zip(a, effects, strict=True)) / sum(a)
    q = sum(w * (y - mean) ** 2 for w, y in zip(a, effects, strict=True))
    tau2 = (q - 2) / (sum(a) - sum(w * w for w in a) / sum(a))
    b = [1 / (v + tau2) for v in variances]
    estimate, se = sum(w * y for w, y in zip(b, effects, strict=True)) / sum(b), 1 / math.sqrt(sum(b))
    row = found[7]
    for value, expected in ((row.q, q), (row.tau2, tau2), (row.estimate, estimate), (row.se, se), (row.lower, estimate - 1.959964 * se)):
        assert math.isclose(value, expected, rel_tol=1e-9)
