"""Spelling variants: rare words that are one edit away from a much more frequent one.

The words of all texts are counted first.  The edits of every word are then looked up in Bloom
filters of the vocabulary, which every task holds; only those that may be words are
written out and joined with the vocabulary, which removes the false ones.  The filters have a
fixed greatest size: a larger vocabulary is dealt to parts, and the edits are looked up in one
after the other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.edit_filter import LETTERS, WORDS_IN_BLOCK, EditProbe, Layout, by_length, mixed, part_of, polynomial
from stagewise.llm.store import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its standard form is, at least.
FORM_RATIO = 10
#: Blocks of 8 bytes in the filters that are sent to every task.
FILTER_BLOCKS = 1 << 22
#: Words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000

_AS_LETTER = bytes(c + 32 if 65 <= c <= 90 else c if c in LETTERS else 32 for c in range(256))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all rows of ``docs`` (text), for words of the least length and count.

    A word is a run of letters (A-Z, a-z and code points 192 to 255) as long as it goes, A-Z in lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                split = (text or "").encode("latin-1", "replace").translate(_AS_LETTER).split()
                counts.update(word for word in split if len(word) >= LEAST_LETTERS)
                if len(counts) > COUNTED_AT_ONCE:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    return (docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def _filter_blocks(words: DataFrame, layout: Layout, part: int, parts: int) -> np.ndarray:
    """The filters of one part of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters, _ in by_length([word.encode("latin-1") for word in batch.column(0).to_pylist()]):
                hashes = mixed(polynomial(letters))
                block, bits = layout.places(letters.shape[1], hashes[part_of(hashes, parts) == part])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    rows = words.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    blocks = np.zeros(layout.size, np.int64)
    blocks[rows["block"]] = rows["bits"]
    return blocks.view(np.uint64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, each in both orders.

    Returns word, n, near and near_n.
    """
    spark = words.sparkSession
    lengths = {row[0]: row[1] for row in words.groupBy(F.length("word")).count().collect()}
    parts = 1 + sum(lengths.values()) // (WORDS_IN_BLOCK * FILTER_BLOCKS)
    layout = Layout.of(lengths, parts)

    def probed(part: int) -> DataFrame:
        filters = spark.sparkContext.broadcast(_filter_blocks(words, layout, part, parts))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            probe = EditProbe(layout, filters.value, part, parts)
            for batch in batches:
                own = [word.encode("latin-1") for word in batch.column(0).to_pylist()]
                for letters, places in by_length(own):
                    row, at, new = probe.edits(letters)
                    source = places[row]
                    edited = [own[i][:j] + (bytes([c]) if c else b"") + own[i][j + 1:]
                              for i, j, c in zip(source.tolist(), at.tolist(), new.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([word.decode("latin-1") for word in edited], pa.string()), *(x.take(pa.array(source)) for x in batch.columns)],
                        ["near", "word", "n"])

        return stored(words.select("word", "n").mapInArrow(run, "near string, word string, n long"), "spelling-edits")

    edits = probed(0)
    for part in range(1, parts):
        edits = edits.unionByName(probed(part))
    pairs = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last one that its forms lead to, for ``forms`` (word, form).

    A form is ten times as frequent as the word, so there are few steps; each pass doubles them.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def variants(docs: DataFrame) -> DataFrame:
    """The vocabulary of ``docs`` (text): word, form, root, n, n_near and form_n.

    ``form`` is the most frequent word one edit away (ties: the first in code-point order), if it is
    ``FORM_RATIO`` times as frequent as the word, and ``form_n`` its count; else both are null.
    ``root`` is the last word that forms lead to, the word itself without a form.  ``n_near`` counts
    the words one edit away.  Null and empty texts add nothing, repeated rows count each, and an empty
    table gives an empty one.
    """
    words = stored(word_counts(docs), "spelling-words")
    near = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    found = -F.col("best.order") >= FORM_RATIO * F.col("n")
    near = stored(near.select("word", "n_near", F.when(found, F.col("best.form")).alias("form"),
                              F.when(found, -F.col("best.order")).alias("form_n")), "spelling-forms")
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
