import os

import pytest

from stagewise import jobs
from stagewise.catalog import BENCH_TIMINGS, RUN_LOG, VISITS, table_path
from stagewise.plans import panel, visits
from stagewise.streaming import feeds


def test_stream_restart_gives_batch_result(spark, data_dir, scratch):
    raw = spark.read.schema(VISITS).parquet(table_path(f"{data_dir}/sf0.001", "visits"))
    source = f"{scratch}/feed"
    ordered = raw.orderBy("recorded_at")
    ordered.repartition(4).write.parquet(source)
    out = f"{scratch}/out"
    expected = sorted(visits.clean_visits(raw).collect())
    first = sorted(feeds.stream_visit_feed(spark, source, out, max_files=1).collect())
    # A restart from the same checkpoint finds nothing new and leaves the table unchanged.
    again = sorted(feeds.stream_visit_feed(spark, source, out, max_files=1).collect())
    assert first == expected
    assert again == expected
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == visits.quarantine_rows(raw).count()


def test_readiness_follows_visits_over_several_batches(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw, designs = spark.read.schema(VISITS).parquet(table_path(root, "visits")), jobs.resolve_designs(spark, root)
    raw.repartition(3).write.parquet(f"{scratch}/feed")
    subjects = panel.complete_subjects(panel.change_from_baseline(visits.clean_visits(raw)))
    expected = panel.interim_readiness(panel.study_enrollment(subjects, designs))
    found = feeds.stream_interim_readiness(spark, f"{scratch}/feed", designs, f"{scratch}/out", max_files=1)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize(("stream", "table", "schema", "name"), [
    (feeds.stream_visit_feed, "visits", VISITS, "changes"),
    (feeds.stream_run_log, "run_log", RUN_LOG, "runs"),
    (feeds.stream_bench_results, "bench_timings", BENCH_TIMINGS, "changes"),
])
def test_a_backlog_of_many_files_takes_few_batches(spark, data_dir, scratch, stream, table, schema, name):
    spark.read.schema(schema).parquet(table_path(f"{data_dir}/sf0.001", table)).repartition(9).write.parquet(f"{scratch}/feed")
    assert stream(spark, f"{scratch}/feed", f"{scratch}/out").count() > 0
    done = [file for file in os.listdir(f"{scratch}/out/_checkpoints/{name}/commits") if file.isdigit()]
    assert 1 <= len(done) <= feeds.BATCHES
