"""A bigram language model by deleted interpolation, counted and applied in blocks of texts.

The probability of a word mixes its relative frequency after the word before, its relative
frequency anywhere, and a uniform share.  How much each counts depends on how often the
word before was seen.  These weights are learned by expectation-maximisation on a part
of the training texts whose own counts are deleted for it.

No task needs the counts of the whole corpus.  A block of texts sends its distinct words and
word pairs, as sorted hashes, to the owners of their ranges.  These add up the counts of all
blocks and send back those that the block asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm import golomb
from stagewise.llm.store import stored

BLOCK_CHARS = 2_000_000
#: Blocks whose counts one owner could hold; more blocks mean more owners.
OWNER_BLOCKS = 8
FOLDS, HELD_OUT, DELETED = 7, 2, 3
#: Bits of the hashes of single words and of word pairs.
BITS = {1: 60, 2: 48}
#: Steps per doubling in which probabilities are grouped while the weights are learned.
STEPS = 4

_END = np.uint64(0x632BE59BD9B4E019)
_START = np.uint64(0x9E6C63D0876A9A62)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def fold(doc_id: Column) -> Column:
    """Which of ``FOLDS`` parts a document belongs to, by the checksum of its id as text."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS).cast("int")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


@dataclass
class Grams:
    """The words and word pairs of some texts: distinct hashes in order, and which one each token has."""

    lengths: np.ndarray
    hashes: dict[int, np.ndarray]
    which: dict[int, np.ndarray]

    @staticmethod
    def of(texts: pd.Series) -> Grams:
        rows = [np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split)) for split in map(words, texts)]
        lengths = np.array([len(row) + 1 for row in rows], np.int64)
        flat = np.concatenate([part for row in rows for part in (row, [_END])]).astype(np.uint64)
        before = np.roll(flat, 1)
        before[np.cumsum(lengths) - lengths] = _START
        pairs = (before ^ (before >> np.uint64(29))) * _MIX + flat
        pairs = (pairs ^ (pairs >> np.uint64(32))) * _MIX
        hashes, which = {}, {}
        for order, values in ((1, flat), (2, pairs)):
            short = (values >> np.uint64(64 - BITS[order])).astype(np.int64)
            hashes[order], which[order] = np.unique(short, return_inverse=True)
        return Grams(lengths, hashes, which)

    def context(self) -> np.ndarray:
        """For every token, the place of the word before it among the words; the end mark stands for a start."""
        before = np.roll(self.which[1], 1)
        end = np.searchsorted(self.hashes[1], np.int64(_END >> np.uint64(64 - BITS[1])))
        before[np.cumsum(self.lengths) - self.lengths] = end
        return before


def _ask(owners: int):
    """Turns a block of texts into lists of hashes with their counts in the training texts, one for each owner."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        grams, rows = Grams.of(block["text"]), []
        training = np.repeat((block["fold"] != HELD_OUT).to_numpy(), grams.lengths)
        for order, values in grams.hashes.items():
            counts = np.bincount(grams.which[order][training], minlength=len(values))
            owner = (values >> BITS[order] - 20) * owners >> 20
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            for own, part, count in zip(owner[cuts], np.split(values, cuts[1:]), np.split(counts, cuts[1:]), strict=True):
                width, code = golomb.encode(part - part[0])
                rows.append((order, own, block["block"].iloc[0], part[0], len(part), width, code, _small(count)))
        return pd.DataFrame(rows, columns=["order", "owner", "block", "first", "n", "width", "code", "counts"])

    return run


def _small(counts: np.ndarray) -> bytes:
    """Counts as unsigned integers of 4 bytes, or of 8 if one needs them."""
    return counts.astype("<u8" if len(counts) and counts.max() >= 2**32 else "<u4").tobytes()


def _counts(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{len(raw) // n}").astype(np.int64)


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """Adds up the counts of all blocks and gives each its own; one more row has the totals of this owner."""
    values = np.concatenate([golomb.decode(n, width, code) + first for n, width, code, first in
                             zip(lists["n"], lists["width"], lists["code"], lists["first"], strict=True)])
    counts = np.concatenate([_counts(raw, n) for raw, n in zip(lists["counts"], lists["n"], strict=True)])
    _, which = np.unique(values, return_inverse=True)
    deleted = np.repeat((lists["block"] % 2 == 1).to_numpy(), lists["n"])
    every = np.bincount(which, weights=counts).astype(np.int64)
    without = np.bincount(which, weights=np.where(deleted, 0, counts)).astype(np.int64)
    cuts = np.cumsum(lists["n"].to_numpy())[:-1]
    replies = pd.DataFrame({
        "block": lists["block"], "order": lists["order"], "owner": lists["owner"],
        "counts": [_small(x) for x in np.split(every[which], cuts)],
        "rest": [_small(x) if odd else None for x, odd in zip(np.split(without[which], cuts), lists["block"] % 2 == 1, strict=True)],
        "n": lists["n"], "tokens": 0, "rest_tokens": 0, "kinds": 0})
    totals = {"block": -1, "order": lists["order"].iloc[0], "owner": lists["owner"].iloc[0], "counts": b"", "rest": None, "n": 0,
              "tokens": every.sum(), "rest_tokens": without.sum(), "kinds": int((every > 0).sum())}
    return pd.concat([replies, pd.DataFrame([totals])])


def _told(replies: pd.DataFrame, column: str) -> dict[int, np.ndarray]:
    """The counts that a block asked for, in the order of its hashes."""
    ordered = replies.sort_values(["order", "owner"])
    return {order: np.concatenate([_counts(raw, n) for raw, n in zip(own[column], own["n"], strict=True)])
            for order, own in ordered.groupby("order")}


@dataclass(frozen=True)
class Corpus:
    """Training tokens, those of the texts not deleted, and distinct training words."""

    tokens: int
    rest_tokens: int
    kinds: int


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the whole part of the binary logarithm of its count."""
    return np.frexp(count.astype(float))[1]


def _shares(grams: Grams, counts: dict[int, np.ndarray], tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: bucket of its context, relative frequency after it, and anywhere."""
    context = counts[1][grams.context()]
    after = counts[2][grams.which[2]] / np.maximum(context, 1)
    return context_bucket(context), after, counts[1][grams.which[1]] / max(tokens, 1)


def _cells(tokens: int):
    """Counts the tokens of a block by bucket and rounded frequencies."""

    def rounded(share: np.ndarray) -> np.ndarray:
        return np.where(share > 0, np.round(-STEPS * np.log2(np.maximum(share, 1e-300))), -1).astype(np.int64)

    def run(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame({"bucket": [], "after": [], "anywhere": [], "n": []}, dtype="int64")
        bucket, after, anywhere = _shares(Grams.of(block["text"]), _told(replies, "rest"), tokens)
        cells = pd.DataFrame({"bucket": bucket, "after": rounded(after), "anywhere": rounded(anywhere)})
        return cells.value_counts().rename("n").reset_index()

    return run


def fit_weights(cells: pd.DataFrame, uniform: float, steps: int = 100) -> np.ndarray:
    """Weights of the three shares for each of 65 buckets, by expectation-maximisation over ``cells``.

    A bucket without tokens gets the weights of all tokens together.
    """
    shares = np.stack([*[np.where(cells[c] < 0, 0, 2.0 ** (-cells[c] / STEPS)) for c in ("after", "anywhere")],
                       np.full(len(cells), uniform)], axis=1)
    n, weights = cells["n"].to_numpy(float), np.zeros((65, 3))

    def learn(own: np.ndarray) -> np.ndarray:
        mix = np.full(3, 1 / 3)
        for _ in range(steps if own.any() else 0):
            parts = shares[own] * mix
            mix = (parts / parts.sum(axis=1, keepdims=True) * n[own, None]).sum(axis=0) / n[own].sum()
        return 0.999 * mix + 0.001 / 3  # never rules a word out

    weights[:] = learn(np.ones(len(cells), bool))
    for bucket in cells["bucket"].unique():
        weights[bucket] = learn((cells["bucket"] == bucket).to_numpy())
    return weights


def _score(corpus: Corpus, weights: np.ndarray):
    def run(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame({"doc_id": [], "fold": [], "n_tokens": [], "n_known": [], "base_score": [], "score": []})
        grams, counts = Grams.of(block["text"]), _told(replies, "counts")
        seen = counts[1][grams.which[1]]
        base = np.log10((seen + 1) / (corpus.tokens + corpus.kinds + 1))
        bucket, after, anywhere = _shares(grams, counts, corpus.tokens)
        mix = weights[bucket]
        model = np.log10(mix[:, 0] * after + mix[:, 1] * anywhere + mix[:, 2] / (corpus.kinds + 1))
        starts = np.cumsum(grams.lengths) - grams.lengths
        return pd.DataFrame({
            "doc_id": block["doc_id"], "fold": block["fold"], "n_tokens": grams.lengths,
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(model, starts)})

    return run


def scored(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (doc_id, text), learned from all folds but ``HELD_OUT``.

    Words are split at ASCII white space, A-Z in lower case, and each text ends with an end mark
    that counts as a token.  Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one unigram model) and score.  A null text counts
    as empty and a null doc_id as an empty id; repeated rows are counted and scored each.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    part = fold(F.col("doc_id"))
    place = F.xxhash64("doc_id", "text")
    dealt = docs.select("doc_id", "text", part.alias("fold"), F.when(part == DELETED, 2 * F.pmod(place, F.lit(1 + blocks // FOLDS)) + 1)
                        .otherwise(2 * F.pmod(place, F.lit(blocks))).alias("block"))
    owners = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks // OWNER_BLOCKS), 1 << 20)
    lists = dealt.groupBy("block").applyInPandas(
        _ask(owners), "order int, owner int, block long, first long, n int, width int, code binary, counts binary")
    replies = stored(lists.groupBy("order", "owner").applyInPandas(
        _answer, "block long, order int, owner int, counts binary, rest binary, n int, tokens long, rest_tokens long, kinds long"), "lm-counts")
    corpus = Corpus(*[x or 0 for x in replies.where("block = -1 and order = 1").agg(
        F.sum("tokens"), F.sum("rest_tokens"), F.sum("kinds")).first()])
    told = replies.where("block >= 0")
    cells = (dealt.where(F.col("fold") == DELETED).groupBy("block")
             .cogroup(told.where("block % 2 = 1").select("block", "order", "owner", "rest", "n").groupBy("block"))
             .applyInPandas(_cells(corpus.rest_tokens), "bucket long, after long, anywhere long, n long")
             .groupBy("bucket", "after", "anywhere").agg(F.sum("n").alias("n")).toPandas())
    weights = fit_weights(cells, 1 / (corpus.kinds + 1))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = (dealt.groupBy("block").cogroup(told.select("block", "order", "owner", "counts", "n").groupBy("block"))
              .applyInPandas(_score(corpus, weights), f"doc_id {kind}, fold int, n_tokens long, n_known long, base_score double, score double"))
    return scores.select("doc_id", (F.col("fold") == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                         F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")
