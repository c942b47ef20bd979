import datetime as dt

import pytest

from stagewise.plans import runs, timings

SAVE = dt.datetime(2025, 1, 1)


def latest(spark, rows):
    df = spark.createDataFrame(rows, "suite_id string, saved_at timestamp_ntz, env string, size long, seconds double")
    return timings.latest_bench_results(df)


def test_percent_slower_and_fastest(spark):
    rows = [("s", SAVE, "BATCH_LOCAL", 1, 0.98), ("s", SAVE, "MEM_GRID", 1, 1.25), ("s", SAVE, "BATCH_SERVER", 1, 1.45),
            ("s", SAVE, "BATCH_LOCAL", 10, 9.87), ("s", SAVE, "MEM_GRID", 10, 10.56), ("s", SAVE, "BATCH_SERVER", 10, 12.34)]
    lat = latest(spark, rows)
    pct = {(r.size, r.env): r.pct for r in timings.percent_slower(lat).collect()}
    assert pct[(1, "MEM_GRID")] == pytest.approx(27.55, abs=0.01)
    assert pct[(1, "BATCH_SERVER")] == pytest.approx(47.96, abs=0.01)
    assert pct[(10, "MEM_GRID")] == pytest.approx(7.0, abs=0.05)
    assert pct[(10, "BATCH_SERVER")] == pytest.approx(25.0, abs=0.05)
    fs = {r.size: r for r in timings.fastest_slowest(lat).collect()}
    assert fs[1].fastest_env == "BATCH_LOCAL" and fs[1].slowest_env == "BATCH_SERVER"


def test_only_latest_save_counts_and_failures_are_not_skipped(spark):
    later = SAVE + dt.timedelta(minutes=5)
    rows = [("s", SAVE, "MEM_GRID", 1, 1.0), ("s", later, "MEM_GRID", 1, 1.0), ("s", later, "MEM_GRID", 10, None),
            ("s", later, "MEM_GRID", 100, 9.0), ("s", later, " mem_grid", 1000, 0.0)]
    lat = latest(spark, rows)
    assert lat.count() == 4 and {r.sizes_done for r in lat.collect()} == {4}
    factors = [(r.size, r.previous_size, r.factor) for r in timings.scaling_factors(lat).collect()]
    assert factors == [(1000, 100, 0.0)]
    shown = {r.size: r.shown for r in timings.timings_report_text(lat).collect()}
    assert shown == {1: "1.00", 10: "Failed", 100: "9.00", 1000: "Failed"}
    single = timings.fastest_slowest(lat).filter("size = 1").collect()[0]
    assert single.ratio == 1.0 and single.fastest_env == single.slowest_env


def test_timings_json_keeps_nulls_in_place(spark):
    rows = [("20250101_000000_x", SAVE, "A", 1, 1.0), ("20250101_000000_x", SAVE, "A", 10, None),
            ("20250101_000000_x", SAVE, "B", 10, 2.0)]
    doc = timings.timings_json(latest(spark, rows)).collect()[0]
    assert doc.stamp == "20250101_000000" and doc.sizes == [1, 10]
    assert doc.results == {"A": [1.0, None], "B": [None, 2.0]}


def test_run_log_cleaning(spark):
    results = ("made-up output", None, 0)
    rows = [("r1", "s", " mem-grid", 1, "COMPLETED ", SAVE, SAVE + dt.timedelta(milliseconds=1500), 1500, results),
            ("r1", "s", " mem-grid", 1, "COMPLETED ", SAVE, SAVE + dt.timedelta(milliseconds=1500), 1500, results),
            ("r2", "s", "BATCH_LOCAL", 1, "running", SAVE, None, None, (None, None, None))]
    ddl = ("run_id string, suite_id string, env string, size long, state string, started_at timestamp_ntz, "
           "ended_at timestamp_ntz, elapsed_ms long, results struct<stdout:string,stderr:string,return_code:int>")
    clean = runs.clean_run_log(spark.createDataFrame(rows, ddl))
    got = {r.run_id: r for r in clean.collect()}
    assert len(got) == 2 and got["r1"].env == "MEM_GRID" and got["r1"].state == "completed"
    assert got["r1"].stdout_chars == 14 and got["r2"].stdout_chars is None and not got["r2"].has_stderr
    dur = runs.run_durations(clean).collect()
    assert [(r.run_id, r.wall_ms, r.disagrees, r.stamp) for r in dur] == [("r1", 1500, False, "20250101_000000")]
