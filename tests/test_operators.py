from pyspark.sql import functions as F

from stagewise.functions.arith import parse_measure_name, safe_divide, safe_mod, safe_sqrt
from stagewise.operators import tables as ops


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]


def test_match_merge_right_wins_even_with_null(spark):
    left = spark.createDataFrame([(1, "a", 10.0), (2, "b", 20.0), (None, "n", 0.0)], "k int, l string, v double")
    right = spark.createDataFrame([(1, None, "x"), (3, 3.0, "y"), (None, 9.0, "z")], "k int, v double, r string")
    out = ops.match_merge(left, right, ["k"])
    assert out.columns == ["k", "l", "v", "r"]
    got = sorted(rows(out), key=lambda t: (t[0] is not None, t[0] or 0))
    assert got == [(None, "n", 9.0, "z"), (1, "a", None, "x"), (2, "b", 20.0, None), (3, None, 3.0, "y")]


def test_merge_detail_shared_column_on_first_row_only(spark):
    detail = spark.createDataFrame([(1, 1, 5.0), (1, 2, 6.0), (2, 1, 7.0)], "s int, t int, y double")
    header = spark.createDataFrame([(1, 100.0, 1.5), (3, 300.0, 3.5)], "s int, y double, bsl double")
    out = ops.merge_detail(detail, header, ["s"], ["t"])
    got = sorted(rows(out.select("s", "t", "y", "bsl")), key=lambda t: (t[0], t[1] or 0))
    assert got == [(1, 1, 100.0, 1.5), (1, 2, 6.0, 1.5), (2, 1, 7.0, None), (3, None, 300.0, 3.5)]


def test_merge_detail_rejects_repeated_header_keys(spark):
    detail = spark.createDataFrame([(1, 5.0)], "s int, y double")
    header = spark.createDataFrame([(1, 1.0), (1, 2.0)], "s int, bsl double")
    try:
        ops.merge_detail(detail, header, ["s"])
    except ValueError:
        return
    raise AssertionError("a repeated header key was accepted")


def test_delete_if_keeps_missing_condition_and_keep_if_drops_it(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "status int")
    assert sorted(rows(ops.delete_if(df, F.col("status") == 1)), key=str) == sorted([(0,), (None,)], key=str)
    assert rows(ops.keep_if(df, F.col("status") == 1)) == [(1,)]


def test_flag_threshold_treats_missing_as_lowest(spark):
    df = spark.createDataFrame([(None,), (0.05,), (0.5,)], "cp double")
    got = df.select(*[ops.flag_threshold(F.col("cp"), op, 0.1).alias(f"c{i}")
                      for i, op in enumerate(["<", "<=", ">", ">=", "==", "!="])]).collect()
    brute = {None: [True, True, False, False, False, True], 0.05: [True, True, False, False, False, True],
             0.5: [False, False, True, True, False, True]}
    for cp, r in zip([None, 0.05, 0.5], got):
        assert list(r) == brute[cp]


def test_classify_first_match_and_default(spark):
    df = spark.createDataFrame([(0.05,), (0.2,), (0.95,), (None,)], "cp double")
    zone = ops.classify([(F.col("cp") < 0.1, "low"), (F.col("cp") <= 0.3, "mid"), (F.col("cp") < 0.1, "never")], "high")
    got = dict(rows(df.select("cp", zone.alias("z"))))
    assert got == {0.05: "low", 0.2: "mid", 0.95: "high", None: "high"}
    no_default = ops.classify([(F.col("cp") < 0.1, "low")])
    assert dict(rows(df.select("cp", no_default.alias("z"))))[0.95] is None


def test_long_to_wide_lists_every_key(spark):
    df = spark.createDataFrame([("s1", "A", 1, 1.5), ("s1", "B", 1, None), ("s1", "A", 10, 2.0)],
                               "suite string, env string, size int, seconds double")
    out = ops.long_to_wide(df, ["suite", "size"], "env", ["A", "B", "C"], "seconds")
    assert out.columns == ["suite", "size", "A", "B", "C"]
    assert rows(out, "size") == [("s1", 1, 1.5, None, None), ("s1", 10, 2.0, None, None)]


def test_means_with_total_separates_null_group_from_total(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), ("b", None)], "zone string, v double")
    got = dict(rows(ops.means_with_total(df, "zone", ["v"])))
    assert got == {"a": 2.0, None: 5.0, "b": None, "Overall": 3.0}
    empty = spark.createDataFrame([], "zone string, v double")
    assert ops.means_with_total(empty, "zone", ["v"]).count() == 0


def test_group_and_overall_means(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 3.0, 2.0), (None, 5.0, 4.0)], "g string, x double, y double")
    got = {r["g"]: (r["x"], r["y"]) for r in ops.group_means(df, ["g"], ["x", "y"]).collect()}
    assert got == {"a": (2.0, 2.0), None: (5.0, 4.0)}
    assert tuple(ops.overall_means(df, ["x", "y"]).first()) == (3.0, 3.0)


def test_lookup_defaults_missing_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "study_id long")
    table = spark.createDataFrame([(1, 80)], "study_id long, n2_new int")
    assert sorted(rows(ops.lookup(df, table, "study_id", "n2_new"))) == [(1, 80), (2, 0), (2, 0)]


def test_project_derive_sort_concat_union(spark):
    df = spark.createDataFrame([(2, None), (1, "x"), (None, "y")], "a int, b string")
    p = ops.project(df, keep=["a", "b"], drop=["b", "absent"], rename={"a": "k"})
    assert p.columns == ["k"]
    d = ops.derive(df, c=1, e=F.col("c") + F.col("a"))
    assert rows(d.select("e"), "e")[-1] == (3,)
    assert [r[0] for r in rows(ops.sort_by(df, ["a"]))] == [None, 1, 2]
    other = spark.createDataFrame([(9, 1.0)], "a int, z double")
    stacked = ops.concat(df, other, df)
    assert stacked.count() == 7 and stacked.columns == ["a", "b", "z"]
    assert ops.union_all(df, df.select("a", "b")).count() == 6


def test_null_safe_arithmetic_and_measure_names(spark):
    df = spark.createDataFrame([(7.0, 2.0), (-7.0, 2.0), (1.0, 0.0), (-4.0, None)], "a double, b double")
    got = rows(df.select(safe_divide(F.col("a"), F.col("b")), safe_mod(F.col("a"), F.col("b")), safe_sqrt(F.col("a"))))
    assert got[0] == (3.5, 1.0, 7.0 ** 0.5)
    assert got[1][1] == -1.0 and got[1][2] is None
    assert got[2][:2] == (None, None) and got[3][:2] == (None, None)
    names = spark.createDataFrame([("y1",), ("y10",), ("yx",), (None,)], "name string")
    t, label = parse_measure_name(F.col("name"))
    assert rows(names.select(t, label)) == [(1, "t1"), (10, "t10"), (None, None), (None, None)]
