"""Moment files: parse, check, covariance, Cholesky factor, and the rescaling they drive.

A moment file is one (profile_id, arm): a CSV header ``_TYPE_,_NAME_,y1..y10``,
a MEAN row, an STD row and ten CORR rows.  Files arrive as raw text lines;
parsing is a Spark job over all files at once.  Linear algebra on a file's
10 x 10 matrix (eigenvalues, Cholesky) runs per file in ``applyInPandas``;
a file is a bounded group of at most 100 cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions.text import strip_space

FILE = ["profile_id", "arm"]
N_VARS = 10


def _visit_of(name):
    digits = F.regexp_extract(name, r"^[yY]([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.select(
        *FILE, "line_no", F.transform(F.split(F.col("line"), ","), lambda x: strip_space(x)).alias("fields")
    )


def field_count_rejects(lines: DataFrame) -> DataFrame:
    """Files with a line whose field count differs from its header's."""
    parsed = _parsed(lines)
    header = parsed.filter(F.col("line_no") == 1).select(*FILE, F.size("fields").alias("header_fields"))
    checked = parsed.join(header, FILE, "left")
    bad = F.max(F.coalesce(F.size("fields") != F.col("header_fields"), F.lit(True)).cast("int"))
    return checked.groupBy(*FILE).agg(bad.alias("bad")).filter(F.col("bad") == 1).select(
        *FILE, F.lit("field_count").alias("reason")
    )


def read_moment_files(lines: DataFrame) -> DataFrame:
    """Tidy rows (profile_id, arm, stat, var_i, var_j, value) of every well-formed file."""
    parsed = _parsed(lines)
    header = parsed.filter(F.col("line_no") == 1).select(*FILE, F.col("fields").alias("header"))
    good = parsed.join(field_count_rejects(lines), FILE, "left_anti").filter(F.col("line_no") > 1)
    rows = good.join(header, FILE).select(
        *FILE,
        F.upper(F.col("fields")[0]).alias("stat"),
        F.col("fields")[1].alias("name"),
        F.posexplode("fields").alias("pos", "field"),
        "header",
    ).filter(F.col("pos") >= 2)
    column_visit = _visit_of(F.element_at(F.col("header"), F.col("pos") + 1))
    is_corr = F.col("stat") == "CORR"
    return rows.select(
        *FILE,
        "stat",
        F.when(is_corr, _visit_of(F.col("name"))).otherwise(column_visit).alias("var_i"),
        F.when(is_corr, column_visit).alias("var_j"),
        F.col("field").try_cast("double").alias("value"),
    )


def moment_cov(tidy: DataFrame) -> DataFrame:
    """cov_ij = corr_ij * sd_i * sd_j per file, with the mean of visit i on each row."""
    corr = tidy.filter(F.col("stat") == "CORR").select(*FILE, F.col("var_i").alias("i"), F.col("var_j").alias("j"),
                                                        F.col("value").alias("corr"))
    sd = tidy.filter(F.col("stat") == "STD").select(*FILE, F.col("var_i").alias("k"), F.col("value").alias("sd"))
    mean = tidy.filter(F.col("stat") == "MEAN").select(*FILE, F.col("var_i").alias("i"), F.col("value").alias("mean_i"))
    sd_i = sd.withColumnsRenamed({"k": "i", "sd": "sd_i"})
    sd_j = sd.withColumnsRenamed({"k": "j", "sd": "sd_j"})
    rows = corr.join(sd_i, FILE + ["i"], "left").join(sd_j, FILE + ["j"], "left").join(mean, FILE + ["i"], "left")
    return rows.select(*FILE, "i", "j", (F.col("corr") * F.col("sd_i") * F.col("sd_j")).alias("cov"), "mean_i")


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    m = np.full((N_VARS, N_VARS), np.nan)
    for i, j, v in zip(pdf["i"], pdf["j"], pdf["cov"]):
        if 1 <= i <= N_VARS and 1 <= j <= N_VARS and v is not None:
            m[int(i) - 1, int(j) - 1] = v
    return (m + m.T) / 2.0


_REJECT_SCHEMA = T.StructType([T.StructField("profile_id", T.LongType()), T.StructField("arm", T.IntegerType()),
                               T.StructField("reason", T.StringType())])
_CHOL_SCHEMA = T.StructType([T.StructField("profile_id", T.LongType()), T.StructField("arm", T.IntegerType()),
                             T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                             T.StructField("l", T.DoubleType())])


def _factor(pdf: pd.DataFrame) -> np.ndarray | None:
    """Lower triangular factor of a file's covariance; None if it has none, which also rejects the file."""
    m = _matrix(pdf)
    try:
        return np.linalg.cholesky(m) if np.isfinite(m).all() else None
    except np.linalg.LinAlgError:
        return None


def _definiteness(pdf: pd.DataFrame) -> pd.DataFrame:
    if _factor(pdf) is not None:
        return pd.DataFrame(columns=["profile_id", "arm", "reason"])
    return pd.DataFrame({"profile_id": [pdf["profile_id"].iloc[0]], "arm": [pdf["arm"].iloc[0]],
                         "reason": ["not_positive_definite"]})


def _cholesky(pdf: pd.DataFrame) -> pd.DataFrame:
    low = _factor(pdf)
    ii, jj = np.tril_indices(N_VARS)
    return pd.DataFrame({"profile_id": pdf["profile_id"].iloc[0], "arm": pdf["arm"].iloc[0],
                         "i": ii + 1, "j": jj + 1, "l": low[ii, jj]})


def moment_file_rejects(lines: DataFrame) -> DataFrame:
    """Unusable files with the reason: 'field_count' first, else 'not_positive_definite'."""
    counts = field_count_rejects(lines)
    cov = moment_cov(read_moment_files(lines))
    definite = cov.groupBy(*FILE).applyInPandas(_definiteness, _REJECT_SCHEMA)
    return counts.unionByName(definite.join(counts.select(*FILE), FILE, "left_anti"))


def moment_cholesky(lines: DataFrame) -> DataFrame:
    """Lower-triangular L with L L' equal to the symmetrised covariance of every usable file."""
    cov = moment_cov(read_moment_files(lines)).join(moment_file_rejects(lines), FILE, "left_anti")
    return cov.groupBy(*FILE).applyInPandas(_cholesky, _CHOL_SCHEMA)


def moment_factors(cholesky: DataFrame, cov: DataFrame) -> DataFrame:
    """One row per file: mean vector and Cholesky factor as arrays (a bounded 10 x 10 per file)."""
    means = cov.filter(F.col("j") == 1).groupBy(*FILE).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "mean_i"))), lambda s: s["mean_i"]).alias("mean")
    )
    cells = cholesky.groupBy(*FILE).agg(F.collect_list(F.struct("i", "j", "l")).alias("cells"))
    idx = F.sequence(F.lit(1), F.lit(N_VARS))

    def entry(i, j):
        hit = F.filter(F.col("cells"), lambda c: (c["i"] == i) & (c["j"] == j))
        return F.coalesce(F.get(hit, 0)["l"], F.lit(0.0))

    factor = F.transform(idx, lambda i: F.transform(idx, lambda j: entry(i, j)))
    return cells.select(*FILE, factor.alias("factor")).join(means, FILE)


def _whitening(products: np.ndarray, rows: int) -> np.ndarray:
    """Symmetric matrix that gives centred scores with these summed ``products`` unit covariance."""
    low = np.zeros((N_VARS, N_VARS))
    low[np.tril_indices(N_VARS)] = products
    values, vectors = np.linalg.eigh(low + np.tril(low, -1).T)
    spread = values > 1e-10 * max(values.max(), 1e-300)
    scale = np.where(spread, np.sqrt(max(rows - 1, 0) / np.where(spread, values, 1.0)), 0.0)
    return (vectors * scale) @ vectors.T


def uncorrelated(scores: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """``scores`` with the ten ``cols`` centred, uncorrelated and of variance 1 within each group ``by``.

    Missing and infinite scores count as the group's mean.  The groups are only aggregated, so a
    large one is spread over all tasks.  Where a group has no spread (a constant column, or no
    more subjects than columns) the result has none either.
    """
    known = [F.when(F.abs(F.col(c)) < float("inf"), F.col(c)) for c in cols]
    means = scores.groupBy(*by).agg(F.array(*[F.avg(c) for c in known]).alias("_mean"))
    gaps = [F.coalesce(c - F.col("_mean")[k], F.lit(0.0)) for k, c in enumerate(known)]
    centred = scores.join(means, by).withColumn("_gap", F.array(*gaps)).drop("_mean", *cols)
    products = [F.sum(F.col("_gap")[i] * F.col("_gap")[j]) for i, j in zip(*np.tril_indices(N_VARS), strict=True)]

    @F.pandas_udf("array<array<double>>")
    def whitening(sums: pd.Series, rows: pd.Series) -> pd.Series:
        return pd.Series([_whitening(s, n).tolist() for s, n in zip(sums, rows, strict=True)])

    turns = (centred.groupBy(*by).agg(F.array(*products).alias("_sums"), F.count("*").alias("_rows"))
             .select(*by, whitening("_sums", "_rows").alias("_turn")))
    turned = [_dot(F.col("_turn")[k], F.col("_gap")).alias(c) for k, c in enumerate(cols)]
    return centred.join(turns, by).select(*[c for c in scores.columns if c not in cols], *turned)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def apply_moments(scores: DataFrame, factors: DataFrame, score_cols: list[str], out_prefix: str = "y") -> DataFrame:
    """Rescale standardised, uncorrelated scores per subject: y = mean + L z.

    ``scores`` carries ``profile_id``, ``arm`` and the ten score columns; ``factors`` is
    ``moment_factors``.  Subjects whose profile has no usable moment file stay, with
    ``rescaled`` false and null scores.
    """
    z = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in score_cols])
    rows = scores.withColumn("_z", z).join(factors, FILE, "left")
    keep = [c for c in scores.columns if c not in score_cols]
    return rows.select(
        *keep, F.col("factor").isNotNull().alias("rescaled"),
        *[(F.col("mean")[k] + _dot(F.col("factor")[k], F.col("_z"))).alias(f"{out_prefix}{k + 1}") for k in range(N_VARS)],
    )


def profile_moments(wide: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """MEAN, STD (n - 1) and pairwise CORR of ``cols`` per group, tidy like a moment file."""
    rows = wide.dropDuplicates()
    aggs = [F.avg(c).alias(f"mean_{k}") for k, c in enumerate(cols, 1)]
    aggs += [F.stddev_samp(c).alias(f"std_{k}") for k, c in enumerate(cols, 1)]
    for i, ci in enumerate(cols, 1):
        for j, cj in enumerate(cols, 1):
            if j >= i:
                spread = F.sqrt(F.regr_sxx(ci, cj) * F.regr_syy(ci, cj))  # 0 for a constant column, which has no correlation
                aggs.append(F.try_divide(F.regr_sxy(ci, cj), spread).alias(f"corr_{i}_{j}"))
    stats = rows.groupBy(*by).agg(*aggs)

    def clean(c):
        return F.when(~F.isnan(c), c)

    entries = []
    for k in range(1, len(cols) + 1):
        entries.append(F.struct(F.lit("MEAN").alias("stat"), F.lit(k).alias("var_i"), F.lit(None).cast("int").alias("var_j"),
                                F.col(f"mean_{k}").alias("value")))
        entries.append(F.struct(F.lit("STD").alias("stat"), F.lit(k).alias("var_i"), F.lit(None).cast("int").alias("var_j"),
                                F.col(f"std_{k}").alias("value")))
    for i in range(1, len(cols) + 1):
        for j in range(1, len(cols) + 1):
            name = f"corr_{min(i, j)}_{max(i, j)}"
            entries.append(F.struct(F.lit("CORR").alias("stat"), F.lit(i).alias("var_i"), F.lit(j).alias("var_j"),
                                    clean(F.col(name)).alias("value")))
    return stats.select(*by, F.inline(F.array(*entries)))
