"""What each daily load of the visit feed changed in the clean visit table.

A load holds all rows recorded on one date.  An entry of a later load always wins over those of earlier
ones, so the state of a visit after a load is the winning entry of the last load that had it.  The
clean table is thus never rebuilt per load: every visit that a load touches is one row, and the arm of
a subject after each load follows from running counts over the subject's own loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.plans.visits import SUBJECT, VISIT_KEY, scheduled, winning_entry

#: Tasks that sort the entries, for each partition the feed is read in.
TASKS_PER_PARTITION = 8


def visit_entries(feed: DataFrame) -> DataFrame:
    """One row per visit and load: its raw rows, the arm entered, and the arm that the load before it left there.

    Each task sorts its subjects' entries several times, so a longer feed is dealt to more tasks, not to larger ones.
    """
    tasks = max(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_PARTITION * feed.rdd.getNumPartitions())
    loads = feed.withColumn("load_date", F.to_date("recorded_at")).repartition(tasks, *SUBJECT).groupBy(*VISIT_KEY, "load_date").agg(
        F.count("*").alias("rows"), winning_entry()["arm"].alias("arm"))
    of_visit = Window.partitionBy(*VISIT_KEY).orderBy("load_date")
    return loads.withColumns({"known": F.row_number().over(of_visit) > 1, "arm_before": F.lag("arm").over(of_visit)})


def subject_loads(entries: DataFrame) -> DataFrame:
    """Visits that each load added and changed, per subject.

    A visit entered again has changed, as its time of recording has.  If the load tips the subject's majority
    of arms, all visits known before have changed.
    """
    def gained(arm: int):
        return F.count(F.when(scheduled() & (F.col("arm") == arm), 1)) - F.count(F.when(scheduled() & (F.col("arm_before") == arm), 1))

    loads = entries.groupBy(*SUBJECT, "load_date").agg(
        F.sum("rows").alias("rows_read"), F.coalesce(F.sum(F.when(~F.coalesce(scheduled(), F.lit(False)), F.col("rows"))), F.lit(0)).alias("rejected"),
        F.count(F.when(scheduled() & ~F.col("known"), 1)).alias("added"), F.count(F.when(scheduled() & F.col("known"), 1)).alias("again"),
        (gained(1) - gained(0)).alias("lead"))
    so_far = Window.partitionBy(*SUBJECT).orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = loads.withColumns({"lead_after": F.sum("lead").over(so_far), "visits_before": F.sum("added").over(so_far) - F.col("added")})
    tipped = (F.col("lead_after") > 0) != (F.col("lead_after") - F.col("lead") > 0)
    return running.withColumn("changed", F.when(tipped, F.col("visits_before")).otherwise(F.col("again")))


def visit_load_history(feed: DataFrame) -> DataFrame:
    """One row per load: rows read and rejected, visits added and changed, studies touched, and the table's size after it.

    Rows without a time of recording form a load of their own, before all others.
    """
    counts = ["rows_read", "rejected", "added", "changed"]
    by_study = subject_loads(visit_entries(feed)).groupBy("study_id", "load_date").agg(*[F.sum(name).alias(name) for name in counts])
    loads = by_study.groupBy("load_date").agg(
        *[F.sum(name).alias(name) for name in counts], F.count(F.when(F.col("added") + F.col("changed") > 0, 1)).alias("studies_touched"))
    # one row per calendar day is left here, so a single task can add them up in order
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loads.withColumn("table_rows", F.sum("added").over(so_far))
