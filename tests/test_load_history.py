"""What each load changed, against clean tables rebuilt after every load."""

import datetime as dt
import random

from test_all_subjects import FEED

from stagewise.plans.load_history import TASKS_PER_PARTITION, visit_entries, visit_load_history
from stagewise.plans.visits import SUBJECT, clean_visits

DAY = dt.datetime(2025, 5, 1)


def made_up_feed(seed):
    """Entries, corrections, exact repeats, wrong arms and stray visits over seven dates."""
    rng, rows = random.Random(seed), []
    for _ in range(220):
        at = DAY + dt.timedelta(days=rng.choice([0, 1, 2, 3, 5, 8, 9]), minutes=rng.randrange(3))
        subject, t = rng.randrange(9), rng.choice([1, 2, 3, 4, 0, 99, None])
        rows.append((rng.randrange(2), 1, int(rng.random() < 0.5), subject, t, None, rng.choice([None, 1.0, 2.0]), DAY, at, "edc", None))
    return rows + rng.sample(rows, 20)


def rebuilt(spark, rows):
    """The same counts from whole clean tables, one per load."""
    known, found = {}, {}
    for day in sorted({row[8].date() for row in rows}):
        table = clean_visits(spark.createDataFrame([row for row in rows if row[8].date() <= day], FEED)).collect()
        now = {tuple(row[name] for name in [*SUBJECT, "t"]): tuple(row) for row in table}
        added, changed = now.keys() - known.keys(), {key for key in known if known[key] != now[key]}
        load = [row for row in rows if row[8].date() == day]
        rejected = sum(row[4] is None or not 1 <= row[4] <= 10 for row in load)
        found[day] = (len(load), rejected, len(added), len(changed), len({key[0] for key in added | changed}), len(now))
        known = now
    return found


def test_equals_tables_rebuilt_after_every_load(spark):
    for seed in (1, 2):
        rows = made_up_feed(seed)
        got = visit_load_history(spark.createDataFrame(rows, FEED)).collect()
        assert {row.load_date: tuple(row)[1:] for row in got} == rebuilt(spark, rows)


def test_tipped_arm_changes_every_known_visit(spark):
    def entry(t, arm, day):
        return (1, 1, arm, 7, t, None, 1.0, DAY, DAY + dt.timedelta(days=day), "edc", None)

    rows = [entry(1, 0, 0), entry(2, 0, 0), entry(3, 1, 1), entry(4, 1, 1), entry(5, 1, 2), entry(99, 1, 3)]
    got = visit_load_history(spark.createDataFrame(rows, FEED)).orderBy("load_date").collect()
    assert [(row.added, row.changed, row.studies_touched, row.table_rows) for row in got] == [(2, 0, 1, 2), (2, 0, 1, 4), (1, 4, 1, 5), (0, 0, 0, 5)]
    assert visit_load_history(spark.createDataFrame([], FEED)).count() == 0


def test_a_longer_feed_is_dealt_to_more_tasks(spark):
    feed = spark.createDataFrame(made_up_feed(1), FEED)
    for parts in (5, 20):
        assert visit_entries(feed.repartition(parts)).rdd.getNumPartitions() == TASKS_PER_PARTITION * parts
