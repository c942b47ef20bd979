"""Passages that repeat the same words over and over, such as a stuck generator or a broken page leaves.

A run is a stretch of words that is periodic, as long as its period allows: words one period
apart are the same, and no word beside it goes on like that.  It counts if it has
``LEAST_WORDS`` words and holds its period ``LEAST_REPEATS`` times.

Every run holds a rotation of its period that is a Lyndon word, smaller than all its own
ends.  Such words start at every place and end before the next smaller suffix, in the
alphabet or in the reversed one.  How far each goes on with the same period, to the right and to
the left, is the common length of two suffixes of the text and of its reversal, which their
suffix trees tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.chunk_tokens import portions
from stagewise.llm.suffix_tree import CommonLength, SuffixTree

LEAST_WORDS = 6
LEAST_REPEATS = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 21


def next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For every place but the last, the next one with a smaller rank; the last place has the smallest."""
    found, open_places = np.empty(len(ranks) - 1, np.int64), []
    for i, rank in enumerate(ranks.tolist()):
        while open_places and open_places[-1][1] > rank:
            found[open_places.pop()[0]] = i
        open_places.append((i, rank))
    return found


def runs_of(symbols: list[int]) -> np.ndarray:
    """Start, length and period of every run of ``symbols`` (positive integers), by start, then period."""
    n = len(symbols)
    tree, mirrored = SuffixTree(symbols), SuffixTree(symbols[::-1])
    ahead, behind = CommonLength(*tree.tour()), CommonLength(*mirrored.tour())
    falling = np.empty(n + 1, np.int64)
    falling[tree.tour(falling=True)[0]] = np.arange(n + 1)
    rows = []
    for ranks in (ahead.rank, falling):
        root, after = np.arange(n), next_smaller(ranks)
        period = after - root
        start = root - behind(n - root, n - after)
        length = after + ahead(root, after) - start
        rows.append(np.stack([start, length, period], axis=1)[length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)])
    return _ordered(np.concatenate(rows))


def _ordered(rows: np.ndarray) -> np.ndarray:
    """Distinct rows (start, length, period) by start, then period."""
    return np.unique(rows[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repetitive_stretches(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Narrow stretches (first word, end) of a row of hashed words to parts that can hold a run.

    Any three neighbouring words of a run occur in it once less than it repeats, at least.  So a
    run lies within a part where all of them do; what is left is split and counted anew until
    little more goes.  Equal hashes of different words only make a part longer.
    """
    least = LEAST_REPEATS - 1
    while len(first):
        sizes = np.maximum(last - first - 2, 0)
        which = np.repeat(np.arange(len(first)), sizes)
        at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[which]
        three = (((hashes[at] * _MIX) ^ hashes[at + 1]) * _MIX ^ hashes[at + 2] ^ which.astype(np.uint64)) * _MIX
        place = (three >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        often = np.bincount(place, minlength=1 << _TABLE_BITS)[place] >= least
        at, which = at[often], which[often]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(which) != 0)
        cuts = np.flatnonzero(new)
        starts, ends = at[cuts], np.append(at[cuts[1:] - 1], at[-1:]) + 3
        long_enough = ends - starts >= LEAST_WORDS
        before, first, last = (last - first).sum(), starts[long_enough], ends[long_enough]
        if (last - first).sum() > 0.9 * before:
            break
    return first, last


def text_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of every text, given as its words."""
    sizes = np.array([len(words) for words in texts], np.int64)
    stops = np.cumsum(sizes)
    hashes = np.fromiter((hash(word) & 0xFFFFFFFFFFFFFFFF for words in texts for word in words), np.uint64, int(sizes.sum()))
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for first, last in zip(*repetitive_stretches(hashes, stops - sizes, stops), strict=True):
        text = int(np.searchsorted(stops, first, side="right"))
        begin = int(first - (stops[text] - sizes[text]))
        number: dict[bytes, int] = {}
        symbols = [number.setdefault(word, len(number) + 1) for word in texts[text][begin:begin + int(last - first)]]
        runs = runs_of(symbols)
        runs[:, 0] += begin
        found[text].append(runs)
    return [_ordered(np.concatenate([*parts, np.zeros((0, 3), np.int64)])) for parts in found]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with each run cut down to its first period, words joined by one space."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
    return b" ".join(words)


def periodic_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period of each run in words (anything but ASCII white space)
    from 0, by start, then period.  ``collapsed`` is the text without what runs repeat, words
    joined by one space.  A null or empty text has no runs and collapses to an empty one.
    Repeated rows stay, and an empty table gives an empty one.  The work grows with the length of a text,
    so very long texts are taken whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = [(text or b"").split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
            runs = text_runs(texts)
            rows = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
            places = pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), places),
                pa.array(map(without_repeats, texts, runs), pa.binary()).cast(pa.string()),
            ], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often; ties go to the smallest start, then period; null without runs."""
    ranked = F.transform(runs, lambda run: F.struct(
        (-run["length"] / run["period"]).alias("repeats"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length")))
    return F.array_min(ranked)
