"""Counts of a text that tell prose from junk.

Words are runs of characters other than ASCII white space.  Every count is taken
over the whole text; null counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8

_SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"!?|"

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_commas",
]


def repeated_window_words(words: Sequence[bytes], width: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    n = len(words)
    distinct = set(words)
    if n <= width or len(distinct) == n:
        return 0
    number = {word: i for i, word in enumerate(distinct)}
    ranks = np.fromiter(map(number.__getitem__, words), np.int64, n)
    length = 1
    while length < width:  # equal ranks stand for equal windows of the current length
        step = min(length, width - length)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        kinds, ranks = np.unique(pairs, return_inverse=True)
        length += step
        if len(kinds) == len(pairs):
            return 0
    starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges)[:n] > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")

    def count(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - count(_WHITE), count(_SYMBOLS), len(lines) - len(set(lines)),
        repeated_window_words(words), len(lines), len(set(words)), count(_UPPER), count(_DIGITS),
        count(_MARKS), count(b","),
    )


def measured(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its ``keys`` columns and ``COUNTS`` as longs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.array([measure(x) for x in batch.iloc[:, -1]], np.int64).reshape(-1, len(COUNTS))
            yield pd.concat([batch.iloc[:, :-1], pd.DataFrame(counts, columns=COUNTS, index=batch.index)], axis=1)

    chosen = docs.select(*keys, text)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInPandas(run, f"{kinds}, " + ", ".join(f"{c} long" for c in COUNTS))


def sampled(labelled: DataFrame, columns: list[str], rows: int) -> pd.DataFrame:
    """About ``rows`` rows of ``labelled`` (doc_id, ``columns``) at most, chosen by a hash of doc_id, in its order.

    The hash decides before anything is collected, so what reaches the driver depends neither on
    the size of the table nor on its number of partitions.
    """
    order = F.xxhash64("doc_id")
    total = max(labelled.count(), 1)
    chosen = labelled.select(order.alias("order"), *columns).where((F.pmod(order, F.lit(total)) < rows))
    return chosen.toPandas().sort_values(["order", *columns])[columns]


def shares(counts: np.ndarray) -> np.ndarray:
    """Length-free rates from rows of ``COUNTS``, one column per rate."""
    n_words, chars, symbols, dup_lines, repeats, lines, distinct, upper, digits, marks, commas = np.asarray(
        counts, float).reshape(-1, len(COUNTS)).T
    words, chars, lines = np.maximum(n_words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([
        symbols / chars, upper / chars, marks / chars, repeats / words, dup_lines / lines,
        digits / chars, np.minimum(chars / words, 40) / 40, 1 - distinct / words, commas / chars,
        1 / (1 + n_words / 10),
    ], axis=1)
