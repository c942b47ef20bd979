import datetime as dt
import math
import statistics

from pyspark.sql import functions as F

from stagewise.plans.decisions import stage_consistency
from stagewise.plans.runs import run_throughput
from stagewise.plans.timings import sweep_completeness


def test_stage_consistency_matches_brute_force(spark):
    est = spark.createDataFrame(
        [(1, 1, 2.0, 0.5, 0), (1, 2, 1.0, 0.5, 0), (2, 1, 1.0, 0.4, 0), (2, 2, None, None, 1), (3, 2, 1.0, 0.3, 0),
         (4, 1, -1.0, 0.2, 0), (4, 2, 0.5, 0.3, 0)],
        "study_id long, stage int, estimate double, se double, status int",
    )
    got = {r["study_id"]: r for r in stage_consistency(est).collect()}
    assert set(got) == {1, 4}
    for sid, (e1, s1, e2, s2) in {1: (2.0, 0.5, 1.0, 0.5), 4: (-1.0, 0.2, 0.5, 0.3)}.items():
        se = math.sqrt(s1 * s1 + s2 * s2)
        z = (e1 - e2) / se
        p = math.erfc(abs(z) / math.sqrt(2.0))
        assert math.isclose(got[sid]["z"], z, rel_tol=1e-12)
        assert math.isclose(got[sid]["p_value"], p, rel_tol=1e-6)


def test_sweep_completeness_flags_stopped_sweeps(spark):
    t = dt.datetime(2025, 1, 1)
    full = [("s1", t, env, size, 1.0) for env in ("A", "B", "C") for size in (1, 10, 100, 1000, 10000)]
    partial = [("s2", t, env, size, None if env == "B" else 2.0) for env in ("A", "B", "C") for size in (1, 10)]
    latest = spark.createDataFrame(full + partial, "suite_id string, saved_at timestamp, env string, size long, seconds double")
    got = {r["suite_id"]: r for r in sweep_completeness(latest).collect()}
    assert got["s1"]["complete"] and got["s1"]["missing_sizes"] == [] and got["s1"]["cells"] == 15
    assert not got["s2"]["complete"] and got["s2"]["missing_sizes"] == [100, 1000, 10000]
    assert got["s2"]["failed"] == 2 and got["s2"]["largest_size"] == 10 and got["s2"]["envs"] == 3


def test_run_throughput_matches_brute_force(spark):
    rows = [("A", 10, "completed", 2000), ("A", 10, "completed", 4000), ("A", 10, "completed", 0),
            ("A", 10, "failed", 100), ("B", 100, "completed", 1000), ("B", 100, "running", None)]
    clean = spark.createDataFrame(rows, "env string, size long, state string, elapsed_ms long")
    got = {(r["env"], r["size"]): r for r in run_throughput(clean).collect()}
    assert set(got) == {("A", 10), ("B", 100)}
    a = got[("A", 10)]
    assert a["runs"] == 2 and math.isclose(a["per_second"], 20 / 6.0)
    assert a["median_per_second"] in (10 / 2.0, 10 / 4.0)
    assert math.isclose(got[("B", 100)]["per_second"], 100.0)
    assert statistics.median([100.0]) == got[("B", 100)]["median_per_second"]
