"""Tables in versions: readers are not disturbed, and a failed write changes nothing."""

import pytest
from pyspark.sql import functions as F

from stagewise import jobs
from stagewise.sources.versions import read_current, save_version, versions


def numbers(df):
    return sorted(row[0] for row in df.collect())


def test_a_frame_outlives_the_next_write(spark, scratch):
    path = f"{scratch}/table"
    first = save_version(spark.range(3), path)
    second = save_version(first.select((F.col("id") + 10).alias("id")), path)
    assert (numbers(first), numbers(second)) == ([0, 1, 2], [10, 11, 12])
    assert numbers(read_current(spark, path)) == [10, 11, 12]
    save_version(spark.range(1), path)
    assert len(versions(spark, path)) == 2
    assert numbers(second) == [10, 11, 12]


def test_a_failed_write_leaves_the_current_version(spark, scratch):
    path = f"{scratch}/table"
    save_version(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        save_version(spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), path)
    assert numbers(read_current(spark, path)) == [0, 1, 2]
    assert len(versions(spark, path)) == 1


def test_no_version_yet(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_current(spark, f"{scratch}/nothing")


@pytest.mark.parametrize("job", [jobs.latest_bench_results, jobs.timings_json, jobs.clean_visits, jobs.quarantine_visits])
def test_results_survive_a_rerun(spark, data_dir, job):
    first = job(spark, f"{data_dir}/sf0.001")
    rows = first.count()
    second = job(spark, f"{data_dir}/sf0.001")
    assert rows > 0
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
