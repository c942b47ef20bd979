"""What a registered design can expect before it starts, under the moments it was planned on.

Conditional power rises with the z value of stage 1, so each interim zone is a range of it.  Chances of zones and the
mean conditional power are then normal probabilities.  Only the chance of success needs an integral, over the z values
at which the study goes on and the final test decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.dist import normal_cdf_np, normal_quantile_np
from stagewise.plans.decisions import FLAG_COLUMNS, stage_weights
from stagewise.plans.planned import planned_changes

AVERAGES = ["total_n_final_avg", "cond_power_avg", *[f"{flag}_avg" for flag in FLAG_COLUMNS], "success_avg"]
NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(64)

#: Normal values further than this from their mean have no weight that matters.
FAR = 9.0


def planned_effects(studies: DataFrame, designs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every registered design with its ``plan``, and the ``difference`` (arm 0 minus arm 1) and ``variance`` planned at its target visit."""
    visit = F.struct("t", F.struct("planned_mean", "planned_sd"))
    profiles = planned_changes(lines).groupBy("profile_id").agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("arm") == k, visit))).alias(f"arm{k}") for k in (0, 1)])
    rows = designs.join(studies.select("study_id", "profile_id"), "study_id").join(profiles, "profile_id", "left")
    both = (F.size("arm0") > 0) & (F.size("arm1") > 0)
    plan = F.when(F.col("profile_id").isNull(), "no_profile").when(F.coalesce(both, F.lit(False)), "ok").otherwise("no_file")
    at = [F.try_element_at(f"arm{k}", F.col("target_visit")) for k in (0, 1)]
    return rows.withColumns({
        "plan": plan, "difference": at[0]["planned_mean"] - at[1]["planned_mean"],
        "variance": at[0]["planned_sd"] * at[0]["planned_sd"] + at[1]["planned_sd"] * at[1]["planned_sd"]})


def success_between(low: np.ndarray, high: np.ndarray, mean1: np.ndarray, mean2: np.ndarray, w1: np.ndarray, w2: np.ndarray,
                    critical: np.ndarray) -> np.ndarray:
    """P(low < z1 < high and w1 z1 + w2 z2 > critical) for independent normal z1 and z2.

    The range is cut where the second condition turns from nearly never to nearly always met, so that
    each part is smooth, however unequal the stages are.
    """
    low = np.clip(low, mean1 - FAR, mean1 + FAR)
    high = np.maximum(np.clip(high, mean1 - FAR, mean1 + FAR), low)
    turn, width = (critical - w2 * mean2) / w1, w2 / w1
    edges = [low, np.clip(turn - FAR * width, low, high), np.clip(turn + FAR * width, low, high), high]
    total = np.zeros(len(low))
    for start, end in zip(edges, edges[1:], strict=False):
        half = (end - start)[:, None] / 2
        z = start[:, None] + half * (1 + NODES)
        density = np.exp(-(z - mean1[:, None])**2 / 2) / np.sqrt(2 * np.pi)
        total += (half * NODE_WEIGHTS * density * normal_cdf_np((z - turn[:, None]) / width[:, None])).sum(axis=1)
    return total


def expected_outcomes(rows: pd.DataFrame) -> pd.DataFrame:
    """The averages of each design; ``rows`` hold its parameters, its weights, and the planned ``difference`` and ``variance``."""
    value = {name: rows[name].to_numpy(float) for name in rows.columns if name not in ("study_id", "plan")}
    w1, w2, critical = value["w1"], value["w2"], value["cst2"]
    mean1, mean2 = (value["difference"] / np.sqrt(value["variance"] / value[n]) for n in ("nst1", "nst2"))
    slope, open_power = w1 / w2 + w2 / w1, critical / w2  # conditional power is Phi(slope * z1 - open_power)

    ends = [(open_power + normal_quantile_np(value[cut])) / slope for cut in ("cp1fut", "cp1lowpz", "cp2highpz")]
    ends = list(np.maximum.accumulate(ends))  # the first matching zone counts
    fast = np.maximum(ends[2], value["cst1"])
    below = [normal_cdf_np(end - mean1) for end in (*ends, fast)]
    futile, unfavourable, promising, efficacy = below[0], below[1] - below[0], below[2] - below[1], below[3] - below[2]
    favourable = normal_cdf_np(mean1 - fast)
    forever = np.full(len(rows), np.inf)
    success = efficacy + sum(success_between(low, high, mean1, mean2, w1, w2, critical) for low, high in ((ends[0], ends[2]), (fast, forever)))
    sizes = value["total_n1"] + value["total_n2"] + promising * (value["total_n2_max"] - value["total_n2"])
    power = normal_cdf_np((slope * mean1 - open_power) / np.sqrt(1 + slope**2))
    return pd.DataFrame(dict(zip(AVERAGES, (sizes, power, futile, unfavourable, promising, favourable, efficacy, success), strict=True)))


def _outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        rows = rows.reset_index(drop=True)
        yield pd.concat([rows[["study_id"]], expected_outcomes(rows)], axis=1)


def planned_operating_characteristics(studies: DataFrame, designs: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per registered study: chance of each interim zone and of success, mean conditional power and mean final size.

    The averages are null where the plan has no moments, a stage has no subjects, or the planned variance is 0.
    """
    planned = planned_effects(studies, designs, lines).checkpoint()
    inputs = ["difference", "variance", "nst1", "nst2", "cp1fut", "cp1lowpz", "cp2highpz", "cst1", "cst2", "total_n1", "total_n2", "total_n2_max"]
    able = stage_weights(planned.where("plan = 'ok' and variance > 0 and nst1 >= 1 and nst2 >= 1"))
    schema = ", ".join(["study_id long", *[f"{name} double" for name in AVERAGES]])
    outcomes = able.select("study_id", *inputs, "w1", "w2").mapInPandas(_outcomes, schema)
    return planned.select("study_id", "plan").join(outcomes, "study_id", "left")
