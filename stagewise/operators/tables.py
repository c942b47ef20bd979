"""Relational table operators with data-step semantics.

The analysis programs treat a missing value as lower than every number,
merge tables by key so that the right table's row wins on shared columns,
and keep a row whose delete condition is missing.  Plain Spark comparisons
and joins do not behave that way, so the few places where the semantics
differ are spelled out here once.  Everything else is the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_column(value: Any) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


# -- projections and filters ------------------------------------------------

def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep columns (all when ``keep`` is None), drop some (absent names are ignored), then rename."""
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def derive(df: DataFrame, **exprs: Any) -> DataFrame:
    """Add columns in the given order; each expression can read the columns added before it."""
    for name, expr in exprs.items():
        df = df.withColumn(name, _as_column(expr))
    return df


def keep_if(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is true; a missing condition drops the row."""
    return df.filter(cond)


def delete_if(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is not true; a missing condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def classify(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Value of the first rule whose condition holds, else ``default`` (null when None)."""
    if not rules:
        return _as_column(default)
    cond, value = rules[0]
    out = F.when(cond, _as_column(value))
    for cond, value in rules[1:]:
        out = out.when(cond, _as_column(value))
    return out.otherwise(_as_column(default)) if default is not None else out


def flag_threshold(col: Column, op: str, bound: Any) -> Column:
    """Two-valued comparison in which a missing value is below every number.

    ``flag_threshold(cp, "<", 0.1)`` is true for a null ``cp``; ``">"`` and
    ``">="`` are false for it; ``"=="`` is false and ``"!="`` true.
    """
    b = _as_column(bound)
    comparisons = {"<": col < b, "<=": col <= b, ">": col > b, ">=": col >= b, "==": col == b, "!=": col != b}
    if op not in comparisons:
        raise ValueError(f"unknown comparison {op!r}")
    missing_result = op in ("<", "<=", "!=")
    return F.when(col.isNull(), F.lit(missing_result)).otherwise(F.coalesce(comparisons[op], F.lit(False)))


# -- reshaping ------------------------------------------------------------------

def long_to_wide(df: DataFrame, by: Sequence[str], key: str, keys: Sequence[Any], value: str) -> DataFrame:
    """One row per ``by`` group and one column per listed key; cells are expected to be unique.

    The keys are listed, so Spark does not run a job to find them, and the
    pivot is a single hash aggregation with partial aggregation per task.
    """
    return df.groupBy(*by).pivot(key, list(keys)).agg(F.max(value))


# -- joins ------------------------------------------------------------------------

def match_merge(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """One-to-one full outer merge by key; missing keys match each other.

    On a column both tables carry, the right table's value wins whenever the
    right table has the row, even when that value is null; a ``coalesce``
    would wrongly let the left value show through.
    """
    by = list(by)
    shared = [c for c in left.columns if c in right.columns and c not in by]
    left_only = [c for c in left.columns if c not in by and c not in shared]
    right_only = [c for c in right.columns if c not in by and c not in shared]
    l = left.select(*[F.col(c).alias(f"_l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns], F.lit(True).alias("_r_present"))
    cond = reduce(lambda a, b: a & b, [F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in by])
    joined = l.join(r, cond, "full")
    present = F.coalesce(F.col("_r_present"), F.lit(False))
    out = [F.when(present, F.col(f"_r_{k}")).otherwise(F.col(f"_l_{k}")).alias(k) for k in by]
    out += [F.col(f"_l_{c}").alias(c) for c in left_only]
    out += [F.when(present, F.col(f"_r_{c}")).otherwise(F.col(f"_l_{c}")).alias(c) for c in shared]
    out += [F.col(f"_r_{c}").alias(c) for c in right_only]
    return joined.select(*out)


def merge_detail(detail: DataFrame, header: DataFrame, by: Sequence[str], order: Sequence[str] = (),
                 check_unique: bool = True) -> DataFrame:
    """Many-to-one full outer merge: the header row's columns are carried onto every detail row.

    A column both tables carry takes the header's value on the first detail
    row of the group (by ``order``) and keeps the detail value on the rest.
    Groups in only one table keep their rows.  With ``check_unique`` a
    header with a repeated key is rejected, since a many-to-many merge has
    no defined result.  The row numbering, needed only for shared columns,
    is a window over ``by``, which suits keys of bounded group size such as
    subjects.
    """
    by = list(by)
    if check_unique and header.groupBy(*by).count().filter(F.col("count") > 1).limit(1).count():
        raise ValueError("header has repeated keys; a many-to-many merge is not defined")
    shared = [c for c in header.columns if c in detail.columns and c not in by]
    if not shared:
        return detail.join(header, by, "full")
    d = detail.withColumn("_row", F.row_number().over(Window.partitionBy(*by).orderBy(*(order or by))))
    h = header.select(*by, *[F.col(c).alias(f"_h_{c}") for c in header.columns if c not in by],
                      F.lit(True).alias("_h_present"))
    joined = d.join(h, by, "full")
    first = F.coalesce(F.col("_row"), F.lit(1)) == 1
    take = first & F.coalesce(F.col("_h_present"), F.lit(False))
    out = [F.col(c) for c in detail.columns if c not in shared]
    out += [F.when(take, F.col(f"_h_{c}")).otherwise(F.col(c)).alias(c) for c in shared]
    out += [F.col(f"_h_{c}").alias(c) for c in header.columns if c not in by and c not in shared]
    return joined.select(*out)


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Composite-key left join; AQE turns it into a broadcast join when the right side is small at run time."""
    return left.join(right, list(on), "left")


def lookup(df: DataFrame, table: DataFrame, key: Sequence[str] | str, value: str, default: Any = 0) -> DataFrame:
    """Attach ``value`` from ``table`` by key, ``default`` where the key is absent (one left join)."""
    keys = [key] if isinstance(key, str) else list(key)
    found = table.select(*keys, F.col(value).alias("_found"))
    return df.join(found, keys, "left").withColumn(value, F.coalesce(F.col("_found"), _as_column(default))).drop("_found")


# -- aggregation, sorting and stacking ------------------------------------------

def group_means(df: DataFrame, by: Sequence[str], cols: Iterable[str]) -> DataFrame:
    """Mean of each column per group; each mean skips its own nulls; a null key is its own group."""
    return df.groupBy(*by).agg(*[F.avg(c).alias(c) for c in cols])


def overall_means(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Mean of each column over the whole table, one row."""
    return df.agg(*[F.avg(c).alias(c) for c in cols])


def means_with_total(df: DataFrame, by: str, cols: Sequence[str], label: str = "Overall") -> DataFrame:
    """Group means plus one total row labelled ``label``, in a single rollup aggregation.

    ``grouping`` tells the total apart from a group whose key is null; an
    empty input yields no rows at all.
    """
    agg = df.rollup(by).agg(F.grouping(by).alias("_total"), F.count(F.lit(1)).alias("_n"),
                            *[F.avg(c).alias(c) for c in cols])
    key = F.when(F.col("_total") == 1, F.lit(label)).otherwise(F.col(by).cast("string"))
    return agg.filter(F.col("_n") > 0).select(key.alias(by), *cols)


def sort_by(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Ascending sort with missing values first; ``tiebreak`` makes the order of equal keys fixed."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in [*keys, *tiebreak]])


def with_positions(df: DataFrame, keys: Sequence[str], position: str, running: Mapping[str, str]) -> DataFrame:
    """Number the rows of the whole table from 1 in the order of ``keys``, which must tell all rows apart.

    ``running`` maps names of new columns to number columns that they add up, missing values as 0, over all rows so far.
    The table is dealt to tasks by ranges of the keys.  Each task counts within its range, and what
    earlier ranges hold is added, so no task sees the whole table.
    """
    ranges = df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()).checkpoint()
    amounts = {"_rows": F.lit(1), **{f"_{name}": F.coalesce(F.col(column), F.lit(0)) for name, column in running.items()}}
    totals = ranges.groupBy("_range").agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = totals.select("_range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in amounts])
    so_far = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = {new: F.sum(amounts[name]).over(so_far) + F.col(name) for new, name in
               [(position, "_rows"), *[(name, f"_{name}") for name in running]]}
    return ranges.join(before, "_range").select(*df.columns, *[column.alias(new) for new, column in counted.items()])


def concat(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name; a column absent from a table is null there; repeats stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two tables by column position."""
    return a.union(b)
