import datetime as dt

from pyspark.sql import functions as F

from stagewise.functions import text
from stagewise.plans import loads, panel, visits

DDL = ("study_id bigint, stage int, arm int, subject_id bigint, t int, visit string, y double, "
       "measured_at timestamp_ntz, recorded_at timestamp_ntz, source string, note string")


def d(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


# Invented feed rows with the awkward cases: repeats, a later null correction,
# a tie on recorded_at, a stray visit number, a disputed arm and a subject id
# reused in another stage.
ROWS = [
    (1, 1, 0, 7, 1, "t1", 10.0, d(0), d(1), "EDC ", None),
    (1, 1, 0, 7, 1, "t1", 10.0, d(0), d(1), "EDC ", None),
    (1, 1, 0, 7, 2, " T2", 9.0, d(14), d(15), "edc", None),
    (1, 1, 0, 7, 2, "t02", None, d(14), d(90), "correction", "made-up correction note"),
    (1, 1, 1, 7, 3, "t3", 8.0, d(28), d(30), "paper", None),
    (1, 1, 1, 7, 3, "t3", 8.5, d(28), d(30), "paper", None),
    (1, 1, 0, 7, 99, "t99", 1.0, d(28), d(30), "paper", None),
    (1, 2, 1, 7, 2, "t2", 4.0, d(14), d(15), "lab_import ", None),
    (1, 2, 1, 8, 1, "t1", 3.0, d(0), d(1), "edc", None),
    (1, 2, 0, 8, 2, "t2", 5.0, d(14), d(15), "edc", None),
]


def feed(spark, rows=ROWS):
    return spark.createDataFrame(rows, DDL)


def test_clean_visit_rules(spark):
    clean = {(r.stage, r.subject_id, r.t): r for r in visits.clean_visits(feed(spark)).collect()}
    assert len(clean) == 6
    assert clean[(1, 7, 2)].y is None and clean[(1, 7, 2)].source == "correction"
    assert clean[(1, 7, 3)].y == 8.5
    assert clean[(1, 7, 1)].source == "edc"
    assert {r.arm for k, r in clean.items() if k[:2] == (1, 7)} == {0}
    assert clean[(2, 8, 1)].arm == 0 and clean[(2, 8, 2)].arm == 0
    assert clean[(2, 7, 2)].arm == 1


def test_cleaning_sorts_the_feed_once_without_aggregates(spark, capsys):
    """Made-up entries of one visit that tie on time, value or both; the one that is largest throughout counts."""
    rows = [(3, 1, arm, 9, 4, "t4", y, d(seen), d(9), source, None)
            for arm, y, seen, source in [(1, None, 8, "x"), (0, 2.0, 7, "b"), (1, 2.0, 8, "A "), (0, 2.0, 8, " b"), (1, 2.0, 8, "B")]]
    clean = visits.current_rows(feed(spark, rows + rows))
    (row,) = clean.collect()
    assert (row.y, row.measured_at, row.source, row.row_arm) == (2.0, d(8), "b", 1)
    visits.clean_visits(feed(spark)).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_quarantine_and_conflicts(spark):
    q = visits.quarantine_visits(feed(spark)).collect()
    assert [(r.t, r.rows) for r in q] == [(99, 1)]
    conflicts = {(r.stage, r.subject_id): r for r in visits.subject_arm_conflicts(feed(spark)).collect()}
    assert conflicts[(1, 7)].rows_arm0 == 2 and conflicts[(1, 7)].rows_arm1 == 1 and conflicts[(1, 7)].arm == 0
    assert conflicts[(2, 8)].arm == 0


def test_change_from_baseline_never_crosses_stages(spark):
    chg = {(r.stage, r.subject_id, r.t): r for r in panel.change_from_baseline(visits.clean_visits(feed(spark))).collect()}
    assert chg[(1, 7, 1)].chg is None and chg[(1, 7, 1)].bsl == 10.0
    assert chg[(1, 7, 3)].chg == -1.5
    assert chg[(2, 7, 2)].bsl is None and chg[(2, 7, 2)].chg is None
    assert chg[(2, 8, 2)].chg == 2.0


def test_audit_labels_and_as_of(spark):
    audit = {(r.stage, r.subject_id, r.t): r for r in visits.visit_corrections_audit(feed(spark)).collect()}
    assert audit[(1, 7, 2)].entries == 2 and audit[(1, 7, 2)].first_y == 9.0 and audit[(1, 7, 2)].changed
    assert audit[(1, 7, 3)].first_y == 8.5 and not audit[(1, 7, 3)].changed
    assert (1, 7, 1) not in audit
    labels = {r.label: r for r in visits.visit_label_parse(feed(spark)).collect()}
    assert labels[" T2"].t_label == 2 and labels["t02"].t_label == 2 and labels["t99"].t_label == 99
    assert labels["t1"].rows == 3 and labels["t1"].mismatched == 0
    past = {(r.stage, r.subject_id, r.t): r for r in visits.visits_as_of(feed(spark), d(20)).collect()}
    assert past[(1, 7, 2)].y == 9.0 and (1, 7, 3) not in past


def test_nightly_merge_equals_full_clean_and_is_idempotent(spark, scratch):
    raw = feed(spark)
    cut = d(20)
    table = f"{scratch}/clean"
    loads.build_table(spark, raw.filter(raw.recorded_at < cut), table)
    loads.merge_batch(spark, raw.filter(raw.recorded_at >= cut), table)
    once = sorted(loads.read_clean(spark, table).collect())
    loads.merge_batch(spark, raw.filter(raw.recorded_at >= cut), table)
    twice = sorted(loads.read_clean(spark, table).collect())
    assert once == twice == sorted(visits.clean_visits(raw).collect())


def test_only_values_with_an_unusual_edge_are_searched_for_spaces(spark, monkeypatch):
    rows = spark.createDataFrame([(" web",), ("web\u00a0",), ("web",), ("\u2009",), ("",), (None,)], "source string")
    assert [r[0] for r in rows.select(text.strip_space(F.col("source"))).collect()] == ["web", "web", "web", "", "", None]
    monkeypatch.setattr(text, "EDGE_SPACE", "^.*$")  # a search would now empty the value
    assert [r[0] for r in rows.select(text.strip_space(F.col("source"))).collect()] == ["", "", "web", "", "", None]
