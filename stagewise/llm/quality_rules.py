"""Rules on the counts of a text, with an isolation forest for texts no single rule catches.

A text fails the base rules if it is very short or repeats itself.  The forest is
grown on the rates of a bounded sample of labelled texts.  Texts whose rates are
singled out early by its random splits are rejected; how early is calibrated on all
labelled texts, so that few texts labelled good are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.isolation import IsolationForest
from stagewise.llm.store import stored
from stagewise.llm.text_measures import COUNTS, measure, measured, sampled, shares

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 8192
GOOD_LOSS = 0.003
BINS = 4096

#: The rates of ``shares`` that the forest splits on: symbols, capitals, marks, repeats, word length.
_SPLIT_ON = [0, 1, 2, 3, 6]


def fails_base_rules(counts: np.ndarray) -> np.ndarray:
    """Whether rows of ``COUNTS`` have too few words or too many repeated ones."""
    n_words, n_repeats = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    return (n_words < MIN_WORDS) | (100 * n_repeats > MAX_REPEATED_PERCENT * n_words)


@dataclass(frozen=True)
class QualityRules:
    """A fitted forest and the anomaly above which a text is rejected."""

    forest: IsolationForest
    limit: float

    def anomaly(self, counts: np.ndarray) -> np.ndarray:
        return self.forest.score(shares(counts)[:, _SPLIT_ON])

    def judge(self, measures: DataFrame) -> DataFrame:
        """``measures`` (rows with ``COUNTS``) with ``base_failed``, ``anomaly`` and ``kept``."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                counts = batch[COUNTS].to_numpy(np.int64)
                failed, anomaly = fails_base_rules(counts), self.anomaly(counts)
                yield batch.assign(base_failed=failed, anomaly=anomaly, kept=~failed & (anomaly <= self.limit))

        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in measures.schema.fields)
        return measures.mapInPandas(run, f"{kinds}, base_failed boolean, anomaly double, kept boolean")

    def keep(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The rows of ``docs`` that pass, with all their columns; repeated rows are judged alike."""

        @F.pandas_udf("boolean")
        def passes(texts: pd.Series) -> pd.Series:
            counts = np.array([measure(x) for x in texts], np.int64).reshape(-1, len(COUNTS))
            return pd.Series(~fails_base_rules(counts) & (self.anomaly(counts) <= self.limit))

        return docs.filter(passes(F.col(text)))


def fit(measures: DataFrame, labels: DataFrame, good_loss: float = GOOD_LOSS,
        sample_rows: int = SAMPLE_ROWS) -> QualityRules:
    """Fit the forest and its limit from ``measures`` (doc_id, ``COUNTS``) and ``labels`` (doc_id, quality).

    The forest sees about ``sample_rows`` labelled texts at most, chosen by a hash of doc_id.  The
    limit covers all labelled texts: at most the share ``good_loss`` of those labelled 1 that
    pass the base rules lies above it.  Null labels and ids are left out; without any text
    labelled 1 nothing is rejected beyond the base rules.
    """
    quality = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    labelled = measures.join(quality, "doc_id")
    chosen = sampled(labelled, COUNTS, sample_rows)
    forest = IsolationForest.fit(shares(chosen.to_numpy(np.int64))[:, _SPLIT_ON], trees=100, sample=64)
    open_rules = QualityRules(forest, 1.0)
    bins = (open_rules.judge(labelled).where("quality = 1 and not base_failed")
            .groupBy(F.floor(F.col("anomaly") * BINS).alias("bin")).count().toPandas().sort_values("bin"))
    if bins.empty:
        return open_rules
    below = bins["count"].cumsum() / bins["count"].sum()
    return QualityRules(forest, float((bins["bin"][below >= 1 - good_loss].iloc[0] + 1) / BINS))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text); a null text counts as empty."""
    measures = stored(measured(docs, ["doc_id"]), "quality-measures")
    return fit(measures, labels).judge(measures)


def passing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules fitted on ``docs`` and ``labels``."""
    return fit(stored(measured(docs, ["doc_id"]), "quality-measures"), labels).keep(docs)
