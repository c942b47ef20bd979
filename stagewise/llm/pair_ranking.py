"""Quality scores learned from pairs of a better and a worse text (Bradley-Terry model).

The chance that one text beats another is the logistic function of the difference of
their scores, and a score is linear in the rates of the text.  The weights come from
pairs of labelled texts; the cut between good and poor is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.store import stored
from stagewise.llm.text_measures import COUNTS, measured, sampled, shares

SAMPLE_ROWS = 20_000
PAIRS = 100_000
CUT = 0.3
#: Raw scores are counted in steps of 1 / STEPS between -LIMIT and LIMIT to find their quantile.
STEPS, LIMIT = 100, 50


def fit_weights(better: np.ndarray, worse: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights that maximise the logistic likelihood of every row of ``better`` beating its row of ``worse``."""
    gap = better - worse
    weights = np.zeros(gap.shape[1])
    for _ in range(steps):
        lose = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ lose / len(gap) - ridge * weights
        bend = (gap * (lose * (1 - lose))[:, None]).T @ gap / len(gap) + ridge * np.eye(len(weights))
        move = np.linalg.solve(bend, slope)
        weights = weights + move * min(1.0, 5 / max(float(np.abs(move).max()), 1e-12))
        if np.abs(move).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class PairRanking:
    """Standardising centre and scale, weights, and the raw score that is mapped to ``CUT``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def raw(self, counts: np.ndarray) -> np.ndarray:
        return (shares(counts) - self.centre) / self.scale @ self.weights

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1, ``CUT`` at the raw score ``cut``."""
        shift = np.log(CUT / (1 - CUT)) - self.cut
        return 1 / (1 + np.exp(-np.clip(self.raw(counts) + shift, -500, 500)))

    def rank(self, measures: DataFrame) -> DataFrame:
        """``measures`` (rows with ``COUNTS``) with ``score`` and ``predicted`` (1 from ``CUT`` on)."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                score = self.score(batch[COUNTS].to_numpy(np.int64))
                yield batch.assign(score=score, predicted=(score >= CUT).astype(np.int32))

        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in measures.schema.fields)
        return measures.mapInPandas(run, f"{kinds}, score double, predicted int")


def fit(measures: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, pairs: int = PAIRS) -> PairRanking:
    """Learn from ``measures`` (doc_id, ``COUNTS``) of the texts in ``labels`` (doc_id, quality).

    The weights come from ``pairs`` random pairs among about ``sample_rows`` labelled texts at most,
    chosen by a hash of doc_id.  The cut is the quantile of the scores of all labelled texts
    that leaves as many above it as are labelled 1, halfway to the next score.  With only one label every text scores alike.
    """
    quality = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    labelled = measures.join(quality, "doc_id")
    chosen = sampled(labelled, [*COUNTS, "quality"], sample_rows)
    rates = shares(chosen[COUNTS].to_numpy(np.int64))
    good, poor = (np.flatnonzero(chosen["quality"] == label) for label in (1, 0))
    width = rates.shape[1]
    if not len(good) or not len(poor):
        return PairRanking(np.zeros(width), np.ones(width), np.zeros(width))
    centre, scale = rates.mean(axis=0), np.maximum(rates.std(axis=0), 1e-9)
    rates, rng = (rates - centre) / scale, np.random.default_rng(11)
    model = PairRanking(centre, scale, fit_weights(rates[rng.choice(good, pairs)], rates[rng.choice(poor, pairs)]))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(model.raw(batch[COUNTS].to_numpy(np.int64)), -LIMIT, LIMIT)
            yield pd.DataFrame({"step": np.floor(raw * STEPS).astype(np.int64), "quality": batch["quality"]})

    bins = (labelled.mapInPandas(steps, "step long, quality long").groupBy("step")
            .agg(F.count("*").alias("rows"), F.sum("quality").alias("good")).toPandas().sort_values("step"))
    last_poor = int(np.searchsorted(bins["rows"].cumsum(), bins["rows"].sum() - bins["good"].sum()))
    edge = bins["step"].to_numpy()[last_poor:last_poor + 2]
    return PairRanking(centre, scale, model.weights, float(edge.mean() + 0.5) / STEPS)


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` and ``predicted`` of every row of ``docs`` (doc_id, text), learned from ``labels`` alone.

    A null text counts as empty.  Repeated rows get the same score.
    """
    measures = stored(measured(docs, ["doc_id"]), "ranking-measures")
    return fit(measures, labels).rank(measures)
