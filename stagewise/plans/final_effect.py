"""Treatment effect over both stages, and how far it stands up to missing subjects.

A study's final test adds the weighted normal values of its stages.  Taken as a function of the supposed true
difference, the same sum gives an estimate (where it is 0) and limits (where it meets the critical value) that
never contradict the test.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.design import DEFAULT_DESIGN, Design, designs_for
from stagewise.functions.dist import t_as_normal_np
from stagewise.plans.decisions import stage_weights
from stagewise.plans.panel import MODELLED_VISITS

STAGE_VALUES = ["estimate", "se", "df_kr"]


def both_stages(inference: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """One row per study with a usable contrast in both stages: their values, the stage weights and the critical value."""
    values = F.struct(*STAGE_VALUES)
    pairs = inference.where("status = 0").groupBy("study_id").agg(
        *[F.max(F.when(F.col("stage") == k, values)).alias(f"stage{k}") for k in (1, 2)]).where("stage1 is not null and stage2 is not null")
    flat = pairs.select("study_id", *[F.col(f"stage{k}.{name}").alias(f"{name}{k}") for k in (1, 2) for name in STAGE_VALUES])
    return stage_weights(designs_for(flat, designs, design)).select(*flat.columns, "w1", "w2", "cst2")


def combined_z(rows: pd.DataFrame, shift1: np.ndarray, shift2: np.ndarray) -> np.ndarray:
    """The weighted final statistic when each stage's estimate is lower by its shift."""
    return sum(rows[f"w{k}"].to_numpy(float) * t_as_normal_np((rows[f"estimate{k}"] - shift) / rows[f"se{k}"], rows[f"df_kr{k}"])
               for k, shift in ((1, shift1), (2, shift2)))


def crossing(falling: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray, fixed_low: bool = False) -> np.ndarray:
    """Where a falling function meets 0: the range is widened until it holds the place (``fixed_low``: upwards only), then halved.

    NaN where there is no such place.
    """
    reach = high - low
    for _ in range(60):
        above, below = falling(high) > 0, (falling(low) < 0) & (not fixed_low)
        if not (above | below).any():
            break
        low, high = (np.where(above, high, np.where(below, low - reach, low)), np.where(above, high + reach, np.where(below, low, high)))
        reach = 4 * reach
    found = (falling(low) >= 0) & (falling(high) <= 0)
    for _ in range(60):
        middle = (low + high) / 2
        above = falling(middle) > 0
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return np.where(found, high, np.nan)


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        ends, margin = rows[["estimate1", "estimate2"]].to_numpy(float), rows[["se1", "se2"]].to_numpy(float).max(axis=1)
        low, high, critical = ends.min(axis=1) - margin, ends.max(axis=1) + margin, rows["cst2"].to_numpy(float)
        found = {name: crossing(lambda d, goal=goal, rows=rows: combined_z(rows, d, d) - goal, low, high)
                 for name, goal in (("estimate", 0.0), ("lower", critical), ("upper", -critical))}
        nothing = np.zeros(len(rows))
        yield pd.DataFrame({"study_id": rows["study_id"], **found, "z_chw": combined_z(rows, nothing, nothing)})


def final_estimate(stages: DataFrame) -> DataFrame:
    """Estimate, limits and final statistic per row of ``both_stages``; all null where the planned sizes give no weights."""
    return stages.mapInPandas(_estimates, "study_id long, estimate double, lower double, upper double, z_chw double")


def missing_shares(moments: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Share of each stage's treated subjects without a change at the target visit, from the pattern moments of the fit."""
    treated = designs_for(moments.where("arm = 1").select("study_id", "stage", "mask", "n"), designs, design)
    seen = F.expr(f"shiftright(mask, target_visit - {MODELLED_VISITS[0]}) & 1")
    missing = F.sum(F.col("n") * (1 - seen)) / F.sum("n")
    shares = treated.groupBy("study_id", "stage").agg(missing.alias("missing"))
    return shares.groupBy("study_id").agg(*[F.max(F.when(F.col("stage") == k, F.col("missing"))).alias(f"missing_{k}") for k in (1, 2)])


def _tipping(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        share1, share2 = (rows[f"missing_{k}"].to_numpy(float) for k in (1, 2))

        def excess(x: np.ndarray, rows=rows, share1=share1, share2=share2) -> np.ndarray:
            return combined_z(rows, share1 * x, share2 * x) - rows["cst2"].to_numpy(float)

        nothing = np.zeros(len(rows))
        shift = crossing(excess, nothing, rows[["se1", "se2"]].to_numpy(float).max(axis=1), fixed_low=True)
        yield pd.DataFrame({"study_id": rows["study_id"], "missing_1": share1, "missing_2": share2,
                            "tipping_shift": np.where(excess(nothing) <= 0, 0.0, shift)})


def dropout_tipping_point(stages: DataFrame, shares: DataFrame) -> DataFrame:
    """How much worse (higher) than modelled the missing treated subjects must be for the final test to fail.

    0 where it fails anyway, null where no shift is enough since nobody who counts is missing.
    """
    return stages.join(shares, "study_id").mapInPandas(
        _tipping, "study_id long, missing_1 double, missing_2 double, tipping_shift double")
