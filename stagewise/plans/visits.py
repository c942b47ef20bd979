"""Cleaning the raw visit feed.

The feed holds one row per entered measurement.  The clean table keeps, for
every scheduled visit (t in 1..10) of every subject, the row entered last:
latest ``recorded_at``, then the larger ``y``, a null ``y`` last.  Exact
repeats therefore never matter, and a later correction supersedes the
earlier value even when the correction is null.  Each subject's arm is then
settled by majority over its current rows, ties to arm 0.

Subjects are identified only within a study and stage, so every subject
level operation keys on ``(study_id, stage, subject_id)``.  The feed is
hash-partitioned on that key and sorted once; the per-visit pick and the
per-subject window both reuse that order, so cleaning costs one shuffle and one sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.text import parse_visit_label, strip_space

SUBJECT = ["study_id", "stage", "subject_id"]
VISIT_KEY = SUBJECT + ["t"]
CLEAN_COLUMNS = ["study_id", "stage", "subject_id", "t", "arm", "y", "measured_at", "recorded_at", "source"]
FIRST_VISIT, LAST_VISIT = 1, 10
DAY_MICROS = 86_400_000_000

#: Of the entries of one visit, the one that comes last in this order counts.
ENTRY_ORDER = ["recorded_at", "y", "measured_at", "source", "arm"]


def scheduled(col: Column | None = None) -> Column:
    """True for the ten scheduled visits."""
    col = F.col("t") if col is None else col
    return col.between(FIRST_VISIT, LAST_VISIT)


def out_of_schedule(col: Column | None = None) -> Column:
    """True for stray visit numbers (0, 11, 99, ...) and for a missing one.

    Written as plain comparisons joined by OR so that the Parquet scan can
    take it as a pushed filter.
    """
    col = F.col("t") if col is None else col
    return col.isNull() | (col < FIRST_VISIT) | (col > LAST_VISIT)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one time without a zone to another, whatever the session's time zone."""
    return ((end - start).cast("interval second").cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def clean_source(col: Column) -> Column:
    return F.lower(strip_space(col))


def by_subject(visits: DataFrame) -> DataFrame:
    """Hash-partition rows on the subject key; later per-visit and per-subject steps reuse it."""
    return visits.repartition(*SUBJECT)


def winning_entry() -> Column:
    """Aggregate that picks the entry which counts among those of one visit.

    It is the maximum of (recorded_at, y, ...) as a struct; Spark orders a
    null ``y`` below every number, which is exactly "null last".
    """
    return F.max(F.struct(*[clean_source(F.col(name)).alias(name) if name == "source" else F.col(name) for name in ENTRY_ORDER]))


def current_rows(visits: DataFrame) -> DataFrame:
    """One row per scheduled visit key: the winning entry with its own, unsettled arm.

    The entries of a subject are sorted, and those followed by another entry of the same visit are
    dropped.  That is quicker than an aggregate, since most visits are entered once.  A hot study is
    spread over its subjects.
    """
    entries = by_subject(visits.filter(scheduled())).withColumn("source", clean_source(F.col("source")))
    next_t = F.lead("t").over(Window.partitionBy(*SUBJECT).orderBy("t", *ENTRY_ORDER))
    last = entries.withColumn("next_t", next_t).filter(F.col("next_t").isNull() | (F.col("next_t") != F.col("t")))
    return last.select(*VISIT_KEY, F.col("arm").alias("row_arm"), "y", "measured_at", "recorded_at", "source")


def majority_arm(row_arm: Column, over) -> Column:
    """Arm found on most rows of the window, ties to 0."""
    ones = F.sum(F.when(row_arm == 1, 1).otherwise(0)).over(over)
    zeros = F.sum(F.when(row_arm == 0, 1).otherwise(0)).over(over)
    return F.when(ones > zeros, F.lit(1)).otherwise(F.lit(0))


def settle_arms(current: DataFrame) -> DataFrame:
    """Give every current row its subject's settled arm."""
    subject = Window.partitionBy(*SUBJECT)
    return current.withColumn("arm", majority_arm(F.col("row_arm"), subject)).select(*CLEAN_COLUMNS)


def clean_visits(visits: DataFrame) -> DataFrame:
    """Current value of every scheduled visit, repeats and superseded rows removed, arm settled."""
    return settle_arms(current_rows(visits))


def quarantine_rows(visits: DataFrame) -> DataFrame:
    """The raw rows with a visit number outside the schedule, as entered."""
    return visits.filter(out_of_schedule())


def quarantine_visits(visits: DataFrame) -> DataFrame:
    """Per quarantined key: raw row count (repeats included), null-y count, latest recording."""
    return (
        quarantine_rows(visits)
        .groupBy(*VISIT_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("y").isNull(), 1)).alias("null_y"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )


def visits_as_of(visits: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The clean table as it was known before ``cutoff`` (filter pushed into the scan)."""
    return clean_visits(visits.filter(F.col("recorded_at") < F.lit(cutoff).cast("timestamp_ntz")))


def subject_arm_conflicts(visits: DataFrame) -> DataFrame:
    """Subjects whose current rows carry both arms, with row counts and the settled arm."""
    per_subject = current_rows(visits).groupBy(*SUBJECT).agg(
        F.count(F.when(F.col("row_arm") == 0, 1)).alias("rows_arm0"),
        F.count(F.when(F.col("row_arm") == 1, 1)).alias("rows_arm1"),
    )
    return per_subject.filter((F.col("rows_arm0") > 0) & (F.col("rows_arm1") > 0)).withColumn(
        "arm", F.when(F.col("rows_arm1") > F.col("rows_arm0"), F.lit(1)).otherwise(F.lit(0))
    )


def visit_corrections_audit(visits: DataFrame) -> DataFrame:
    """Visit keys entered more than once with differing content: first and current values."""
    distinct_rows = by_subject(visits.filter(scheduled())).dropDuplicates()
    # First entry: earliest recorded_at, then the larger y, a null y last.
    first = F.min(F.struct(F.col("recorded_at"), F.col("y").isNull(), -F.col("y"), F.col("y").alias("y")))
    current = F.max(F.struct(F.col("recorded_at"), F.col("y")))
    audit = distinct_rows.groupBy(*VISIT_KEY).agg(
        F.count(F.lit(1)).alias("entries"), first.alias("f"), current.alias("c")
    )
    return audit.filter(F.col("entries") >= 2).select(
        *VISIT_KEY,
        "entries",
        F.col("f.y").alias("first_y"),
        F.col("c.y").alias("current_y"),
        F.col("f.recorded_at").alias("first_recorded_at"),
        F.col("c.recorded_at").alias("last_recorded_at"),
        (~F.col("f.y").eqNullSafe(F.col("c.y"))).alias("changed"),
    )


def late_visit_report(visits: DataFrame, late_days: int = 30) -> DataFrame:
    """Per study: raw rows, rows recorded more than ``late_days`` after measurement, worst delay."""
    delay = micros_between(F.col("measured_at"), F.col("recorded_at"))
    return (
        visits.select("study_id", "measured_at", "recorded_at", delay.alias("delay"))
        .groupBy("study_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay") > late_days * DAY_MICROS, 1)).alias("late_rows"),
            (F.max("delay") / F.lit(float(DAY_MICROS))).alias("max_delay_days"),
            F.min("measured_at").alias("first_measured_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )


def visit_label_parse(visits: DataFrame) -> DataFrame:
    """Each distinct raw visit label, its parsed visit number, and how often it disagrees with t."""
    per_label_t = visits.filter(F.col("visit").isNotNull()).groupBy("visit", "t").agg(F.count(F.lit(1)).alias("n"))
    labelled = per_label_t.withColumn("t_label", parse_visit_label(F.col("visit")))
    mismatch = F.col("t_label").isNotNull() & ~F.col("t").eqNullSafe(F.col("t_label"))
    return labelled.groupBy(F.col("visit").alias("label")).agg(
        F.first("t_label").alias("t_label"),
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0)).cast("bigint").alias("mismatched"),
    )


def visit_completeness(clean: DataFrame) -> DataFrame:
    """Share of each study arm's subjects with a value at each scheduled visit."""
    seen = {f"v{k}": F.max(F.when((F.col("t") == k) & F.col("y").isNotNull(), 1).otherwise(0)) for k in range(1, 11)}
    per_subject = clean.groupBy(*SUBJECT).agg(F.max("arm").alias("arm"), *[c.alias(n) for n, c in seen.items()])
    per_arm = per_subject.groupBy("study_id", "stage", "arm").agg(
        F.count(F.lit(1)).alias("subjects"), *[F.sum(n).alias(n) for n in seen]
    )
    visits = F.array(*[F.struct(F.lit(k).alias("t"), F.col(f"v{k}").cast("bigint").alias("observed")) for k in range(1, 11)])
    return per_arm.select("study_id", "stage", "arm", "subjects", F.inline(visits)).select(
        "study_id", "stage", "arm", "t", "subjects", "observed",
        (F.col("observed") / F.col("subjects")).alias("share"),
    )


def approx_distinct_subjects(visits: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct (stage, subject) count per study from a mergeable theta sketch.

    The sketch keeps up to 2^14 hashes, so it is exact for studies with
    fewer subjects; beyond that its relative standard error is about 0.8%.  Sketches combine map-side, so a study holding a
    third of the feed costs no more than any other.
    """
    key = F.xxhash64(F.col("stage"), F.col("subject_id"))
    return visits.groupBy("study_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_entries)).cast("double").alias("subjects_estimate")
    )
