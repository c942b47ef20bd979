"""Keep clean tables current while the raw feeds arrive as streams.

Pattern shared by the visit and timing jobs: each micro-batch is reduced to
its winning row per key (the same ``max(struct(...))`` rule as the batch
job) and appended to a change log, one folder per epoch written with
overwrite, so a batch replayed after a restart rewrites the same folder and
nothing is applied twice.  The current table is the winner per key over the
change log (merge on read).  A correction or a late row may arrive at any
time, and no key has to be held in memory for it.

Every batch has a fixed cost, and some read the log back.  So a long backlog
is read in few large batches, not file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.catalog import BENCH_TIMINGS, RUN_LOG, VISITS
from stagewise.plans import panel, runs, timings, visits
from stagewise.plans.visits import VISIT_KEY
from stagewise.sources.versions import save_version


#: A backlog is read in batches of this many bytes, or in this many batches if they would be more.
BATCH_BYTES, BATCHES = 256 * 2**20, 4


def read_feed(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``source`` in file order, ``max_files`` per batch or as many as ``BATCH_BYTES`` allows.

    ``source`` may be a folder of files or a single file; a single file is
    streamed from its folder with a file-name filter.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files is None:
        size = fs.getContentSummary(path).getLength()
        reader = reader.option("maxBytesPerTrigger", max(BATCH_BYTES, -(-size // BATCHES)))
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _visit_winners(raw: DataFrame) -> DataFrame:
    pick = F.max(
        F.struct(
            F.col("recorded_at"), F.col("y"), F.col("measured_at"),
            visits.clean_source(F.col("source")).alias("source"), F.col("arm"),
        )
    )
    return raw.filter(visits.scheduled()).groupBy(*VISIT_KEY).agg(pick.alias("w"))


def _epoch_writer(path: str, winners, after=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        winners(batch).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
        if after is not None:
            after(epoch_id)

    return write


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def current_visits(spark: SparkSession, changes: str, schema) -> DataFrame:
    """Clean visit table over the change log: winner per key, arm settled."""
    return _current_from(_read_log(spark, changes, schema))


def stream_visit_feed(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None,
                      readiness_designs: DataFrame | None = None) -> DataFrame:
    """Maintain the clean visit table (and the quarantine) from a stream of feed files.

    ``source`` is a folder (or file) of Parquet feed files, consumed in file
    order (see ``read_feed`` for ``max_files``).  Writes ``quarantine`` (append),
    ``changes`` (the upsert log) and, at the end, the compacted
    ``clean_visits``; returns the compacted table read back.  With
    ``readiness_designs`` each batch also refreshes ``readiness`` for the
    study stages it touched.
    """
    raw = read_feed(spark, source, VISITS, max_files)
    quarantine = (
        visits.quarantine_rows(raw).writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .trigger(availableNow=True).start()
    )
    schema = _visit_winners(raw).schema
    changes = f"{out_dir}/changes"
    after = None
    if readiness_designs is not None:
        after = _readiness_refresh(spark, changes, schema, f"{out_dir}/readiness", readiness_designs)
    upserts = (
        raw.writeStream.foreachBatch(_epoch_writer(changes, _visit_winners, after))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/changes")
        .trigger(availableNow=True).start()
    )
    _run(quarantine)
    _run(upserts)
    return save_version(current_visits(spark, changes, schema), f"{out_dir}/clean_visits")


def _readiness_refresh(spark, changes: str, schema, path: str, designs: DataFrame):
    def refresh(epoch_id: int) -> None:
        touched = _read_log(spark, f"{changes}/epoch={epoch_id}", schema).select("study_id", "stage").distinct()
        log = _read_log(spark, changes, schema).join(touched, ["study_id", "stage"], "left_semi")
        clean = _current_from(log)
        subjects = panel.complete_subjects(panel.change_from_baseline(clean))
        ready = panel.interim_readiness(panel.study_enrollment(subjects, designs))
        ready.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/epoch={epoch_id}"
        )

    return refresh


def _current_from(log: DataFrame) -> DataFrame:
    rows = visits.by_subject(log).groupBy(*VISIT_KEY).agg(F.max("w").alias("w"))
    current = rows.select(
        *VISIT_KEY, F.col("w.arm").alias("row_arm"), F.col("w.y").alias("y"),
        F.col("w.measured_at").alias("measured_at"), F.col("w.recorded_at").alias("recorded_at"),
        F.col("w.source").alias("source"),
    )
    return visits.settle_arms(current)


def current_readiness(spark: SparkSession, path: str) -> DataFrame:
    """Latest readiness row per study stage over the per-epoch refreshes."""
    log = spark.read.parquet(path)
    latest = log.groupBy("study_id", "stage").agg(F.max("epoch").alias("epoch"))
    return log.join(latest, ["study_id", "stage", "epoch"], "left_semi").drop("epoch")


def stream_interim_readiness(spark: SparkSession, source: str, designs: DataFrame, out_dir: str,
                             max_files: int | None = None) -> DataFrame:
    """Track complete subjects per study stage and arm, and readiness, as visits stream in."""
    stream_visit_feed(spark, source, out_dir, max_files, readiness_designs=designs)
    return current_readiness(spark, f"{out_dir}/readiness")


def stream_run_log(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Append each new run to the clean run table; repeats of a run id add nothing."""
    raw = read_feed(spark, source, RUN_LOG, max_files)
    deduped = runs.normalise_runs(raw).dropDuplicates(["run_id"])
    query = (
        deduped.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/runs")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/runs")
        .trigger(availableNow=True).start()
    )
    _run(query)
    return spark.read.schema(deduped.schema).parquet(f"{out_dir}/runs")


def _timing_winners(raw: DataFrame) -> DataFrame:
    env = F.upper(F.trim(F.col("env")))
    return raw.groupBy("suite_id", env.alias("env"), "size").agg(F.max(F.struct("saved_at", "seconds")).alias("w"))


def stream_bench_results(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep each sweep's latest saved results current as saves stream in."""
    raw = read_feed(spark, source, BENCH_TIMINGS, max_files)
    changes = f"{out_dir}/changes"
    query = (
        raw.writeStream.foreachBatch(_epoch_writer(changes, _timing_winners))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/changes")
        .trigger(availableNow=True).start()
    )
    _run(query)
    log = _read_log(spark, changes, _timing_winners(raw).schema)
    cells = log.groupBy("suite_id", "env", "size").agg(F.max("w").alias("w")).select(
        "suite_id", "env", "size",
        F.col("w.saved_at").alias("saved_at"), F.col("w.seconds").alias("seconds"),
    )
    latest = timings.latest_bench_results(cells)
    return save_version(latest, f"{out_dir}/latest")
