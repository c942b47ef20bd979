"""Near duplicates by SimHash fingerprints, searched for in BK-trees.

A fingerprint has the bits that are set in most shingle hashes of a text, so similar texts
differ in few bits.  Texts are linked if these are at most ``RADIUS``.

Two fingerprints that differ in two bits agree in two of their four quarters.  So each one goes to
six shards, one for each pair of quarters, with all that have the same bits there.  A shard is a
BK-tree; small ones are searched many in a task.  A shard with very many fingerprints is dealt
to smaller ones, which also agree in two of the four bytes left.  These have at most 2^16, since
only 16 bits are free.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.bk_forest import BkForest
from stagewise.llm.chunk_tokens import portions
from stagewise.llm.components import components
from stagewise.llm.store import stored

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
#: Fingerprints above which a shard is dealt to smaller ones.
SHARD_PRINTS = 4096
#: Fingerprints that a task holds at once, on average.
TASK_PRINTS = 100_000

_BYTE = 0xFF


def _pairs(fields: list[int]) -> list[int]:
    return [a | b for a, b in combinations(fields, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shard_masks() -> dict[int, list[int]]:
    """The bits that a shard agrees in, and for each such mask those of the smaller shards within it."""
    quarters = [0xFFFF << 16 * i for i in range(4)]
    bytes_of = {mask: [_BYTE << 8 * i for i in range(8) if not mask >> 8 * i & _BYTE] for mask in _pairs(quarters)}
    return {_signed(mask): [_signed(mask | more) for more in _pairs(free)] for mask, free in bytes_of.items()}


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text's shingles, repeats included; a shorter text is one shingle, an empty one gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends])[:len(words) - width + 1].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist(), strict=True)),
                         np.uint64, len(starts))
    ones = sum((np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                for i in range(0, len(hashes), 65536)), np.zeros(64, np.int64))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            prints = np.array([fingerprint(x) for x in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between rows of ``prints`` (id, distinct ``fingerprint``) that join all within ``RADIUS`` of each other."""
    masks = shard_masks()
    coarse = F.array(*map(F.lit, masks))
    shard = F.col("fingerprint").bitwiseAND(F.col("mask"))
    keyed = prints.withColumn("mask", F.explode(coarse)).withColumn("shard", shard)
    crowded = stored(keyed.groupBy("mask", "shard").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_PRINTS), "simhash-crowded")
    finer = F.create_map(*[x for mask, more in masks.items() for x in (F.lit(mask), F.array(*map(F.lit, more)))])
    dealt = keyed.join(crowded, ["mask", "shard"], "left").select(
        "id", "fingerprint", F.explode(F.when(F.col("n") > 0, finer[F.col("mask")]).otherwise(F.array("mask"))).alias("mask"))
    tasks = 1 + prints.count() * len(masks) // TASK_PRINTS

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        mask = rows["mask"].to_numpy().view(np.uint64)
        _, tree = np.unique(np.stack([mask, prints & mask]), axis=1, return_inverse=True)
        ids, least = rows["id"].to_numpy(), BkForest(prints, tree.ravel()).groups(RADIUS)
        linked = np.flatnonzero(least != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[least[linked]]})

    return (dealt.withColumn("task", F.pmod(F.xxhash64("mask", shard), F.lit(tasks)))
            .groupBy("task").applyInPandas(search, "a long, b long"))


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Words are split at ASCII white space, A-Z in lower case.  ``component_id`` is the smallest doc_id
    that links lead to, the row's own included.  Texts without words all have fingerprint 0 and
    are linked like any others; a null text is one of them.  Rows without a doc_id link nothing and have no
    component.  Repeated rows stay; an empty table gives an empty one.
    """
    sketches = stored(fingerprints(docs), "simhash-prints")
    classes = stored(sketches.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")), "simhash-classes")
    found = components(stored(near_links(classes), "simhash-links"))
    named = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return sketches.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
