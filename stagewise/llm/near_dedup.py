"""Near duplicates by word shingles: circulant MinHash, banding and exact Jaccard similarity.

One permutation of the shingle hashes scatters them, and a second one, shifted by one more
place for every coordinate, gives the whole signature.  Texts that agree in all
coordinates of a band share a bucket.  Within a bucket their full shingle sets are compared,
only as far as needed to know which texts hang together.

Texts with equal shingle sets are one class and are compared once.  A first pass over a few
bands joins most groups; the second looks only at buckets that still hold several groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.chunk_tokens import portions
from stagewise.llm.components import components
from stagewise.llm.store import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
FIRST_BANDS = 4
#: Texts of a bucket that one task compares at once; larger buckets are dealt out.
GROUP_TEXTS = 4000

_SCATTER = np.uint32(0x9E3779B1)
_FIRST, _SECOND = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
_BASE = 0x9FB21C651E98DF25
_AT_ONCE = 4096


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; a shorter text is one shingle, an empty one has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i:len(hashes) - width + 1 + i]
    return np.unique(total ^ (total >> np.uint64(29)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Circulant MinHash signatures, one row per non-empty set.

    Both permutations are bijections of 32-bit integers.  Shifting the second by k places
    before taking the minimum gives coordinate k.
    """
    count = BANDS * BAND_ROWS
    result = np.full((len(sets), count), 0xFFFFFFFF, np.uint32)
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    scattered = (flat ^ (flat >> np.uint64(32))).astype(np.uint32) * _SCATTER
    scattered = (scattered ^ (scattered >> np.uint32(16))) * _FIRST
    shifts = (np.arange(count, dtype=np.uint32) * _FIRST)[:, None]
    stops = np.cumsum([len(x) for x in sets])
    for start in range(0, len(flat), _AT_ONCE):
        part = scattered[start:start + _AT_ONCE] + shifts
        part ^= part >> np.uint32(15)
        part *= _SECOND
        part ^= part >> np.uint32(13)
        first, last = np.searchsorted(stops, [start, start + part.shape[1] - 1], side="right")
        cuts = np.maximum(np.concatenate([[0], stops])[first:last + 1] - start, 0)
        rows = slice(first, last + 1)
        result[rows] = np.minimum(result[rows], np.minimum.reduceat(part, cuts, axis=1).T)
    return result


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (digest of the shingle set) and ``bands`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [shingles(x) for x in batch.column(1).to_pylist()]
            full = np.flatnonzero([len(x) > 0 for x in sets])
            rows = signatures([sets[i] for i in full]).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(full), 1), np.uint64)
            for i in range(BAND_ROWS):
                keys = (keys ^ (keys >> np.uint64(31)) ^ rows[:, :, i]) * np.uint64(_BASE)
            sizes = np.where([len(x) > 0 for x in sets], BANDS, 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                         pa.array(keys.view(np.int64).ravel())),
            ], ["doc_id", "n_shingles", "set_key", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>")


def links_within(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets that join ``groups`` as far as any similar pair does.

    One group is home.  Every set outside it is compared with all others; sets at home are
    not, as they are joined already and all others have been compared with them.
    """
    sizes = np.array([len(x) for x in sets])
    kinds, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    common = np.add.reduceat(np.bincount(flat)[flat], starts) / sizes
    _, group, members = np.unique(groups, return_inverse=True, return_counts=True)
    home = int(np.lexsort((common, members[group]))[-1])
    found: list[tuple[int, int]] = []
    held = np.zeros(len(kinds), np.int32)
    for at in [home, *np.argsort(-common)]:
        if at != home and group[at] == group[home]:
            continue
        own = flat[starts[at]:starts[at] + sizes[at]]
        held[own] = 1
        shared = np.add.reduceat(held[flat], starts)
        held[own] = 0
        similar = 100 * shared >= SIMILAR_PERCENT * (sizes + sizes[at] - shared)
        near = np.flatnonzero(similar & (group != group[at]))
        for joined, other in zip(*np.unique(group[near], return_index=True), strict=True):
            found.append((int(at), int(near[other])))
            group[group == joined] = group[at]
    return found


def _in_blocks(crowd: DataFrame, sets: DataFrame) -> DataFrame:
    """``crowd`` (id, component) dealt to small groups (key, part) in which all similar texts meet.

    Of two similar sets, the larger one has a shingle among its rarest quarter, plus one, that
    is also among the rarest seventh, plus one, of the smaller one.  So a bucket is a shingle,
    with the texts that have it in the first range, and only those that have it in the second
    one as well need to meet the others.  Passages that many texts share are rare in neither range.
    A bucket that is still too large becomes a grid of blocks, one for each part of either side.
    """

    @F.pandas_udf("array<long>")
    def unpacked(sets: pd.Series) -> pd.Series:
        return sets.map(lambda x: np.frombuffer(x, np.int64))

    own = sets.join(crowd.select("id").distinct(), "id", "left_semi").withColumn("own", F.xxhash64("shingles"))
    single = stored(own.dropDuplicates(["id", "own"]).select("id", "own", F.explode(unpacked("shingles")).alias("key")), "near-shingles")
    ranked = (single.join(single.groupBy("key").agg(F.count("*").alias("texts")), "key")
              .groupBy("id", "own").agg(F.array_sort(F.collect_list(F.struct("texts", "key"))).alias("rarest")))
    size, apart = F.size("rarest"), 100 - SIMILAR_PERCENT
    range_of_small = F.floor(size * apart / (100 + SIMILAR_PERCENT)) + 1
    met = stored(ranked.select("id", range_of_small.alias("few"), F.posexplode(
                     F.slice("rarest", F.lit(1), (F.floor(size * apart / 100) + 1).cast("int"))).alias("at", "shingle"))
                 .groupBy(F.col("shingle.key").alias("key"), "id").agg(F.max(F.col("at") < F.col("few")).alias("small"))
                 .join(crowd.distinct(), "id"), "near-met")
    mark = F.xxhash64("id", "small")
    buckets = (met.groupBy("key")
               .agg(F.count("*").alias("n"), F.count_if("small").alias("n_small"), F.bit_xor(mark).alias("ids"), F.min("id").alias("first"),
                    F.min("component").alias("low"), F.max("component").alias("high"))
               .where("n_small > 0 and low < high").dropDuplicates(["n", "n_small", "ids", "first"]))
    rows, columns = (F.ceil(F.col(n) / GROUP_TEXTS).cast("int") for n in ("n_small", "n"))
    row, column = (F.pmod(F.xxhash64("id"), n).cast("int") for n in (rows, columns))
    down = F.transform(F.sequence(F.lit(0), rows - 1), lambda i: i * columns + column)
    across = F.transform(F.sequence(F.lit(0), columns - 1), lambda i: row * columns + i)
    return met.join(buckets.select("key", "n", "n_small"), "key").select(
        "key", "id", "component", F.explode(F.when(F.col("small"), F.array_union(down, across)).otherwise(down)).alias("part"))


def _compared(members: DataFrame, docs: DataFrame, settled: bool) -> DataFrame:
    """Links (a, b) between the texts that share a bucket in ``members`` (key, id, component).

    Buckets of one component and repeated buckets are left out.  A bucket of more than
    ``GROUP_TEXTS`` texts is dealt out in parts.  If components are ``settled``, its texts
    outside the largest component go to every part, so that each still meets all others; if these
    alone are more than ``GROUP_TEXTS``, rare shingles tell which texts have to meet.  Else one
    text goes to every part, which joins what is like it.
    """
    hashed = members.withColumn("_hash", F.xxhash64("id"))
    buckets = (hashed.groupBy("key", "component")
               .agg(F.count("*").alias("n"), F.bit_xor("_hash").alias("ids"), F.sum(F.shiftright("_hash", 32)).alias("total"),
                    F.min("id").alias("first"))
               .groupBy("key")
               .agg(F.sum("n").alias("n"), F.bit_xor("ids").alias("ids"), F.sum("total").alias("total"), F.min("first").alias("first"),
                    F.max_by("component", "n").alias("home"), F.max("n").alias("at_home"), F.count("*").alias("components"))
               .where("components > 1").dropDuplicates(["n", "ids", "total", "first"]))
    parts = F.ceil(F.col("n") / GROUP_TEXTS).cast("int")
    everywhere = (F.col("component") != F.col("home")) if settled else (F.col("id") == F.col("home"))
    crowded = F.lit(settled) & (F.col("n") - F.col("at_home") > GROUP_TEXTS)
    dealt = stored(members.join(buckets, "key").select(
        "key", "id", "component",
        F.explode(F.when(crowded, F.array(F.lit(-1))).when(everywhere, F.sequence(F.lit(0), parts - 1))
                  .otherwise(F.array(F.pmod(F.xxhash64("id"), parts).cast("int")))).alias("part")), "near-buckets")
    wanted = stored(dealt.select(F.col("id").alias("doc_id")).distinct(), "near-wanted")

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: shingles(x).tobytes())

    sets = (docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
            .select(F.col("doc_id").alias("id"), packed(F.coalesce("text", F.lit(""))).alias("shingles")))
    crowd = dealt.where("part < 0")
    if settled and not crowd.isEmpty():
        dealt = dealt.where("part >= 0").union(stored(_in_blocks(crowd.select("id", "component").distinct(), sets), "near-blocks"))

    def link(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket[bucket["shingles"].map(len) > 0]
        if bucket["component"].nunique() < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ids = bucket["id"].to_numpy()
        found = links_within([np.frombuffer(x, np.uint64) for x in bucket["shingles"]], bucket["component"].to_numpy())
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    return dealt.join(sets, "id").groupBy("key", "part").applyInPandas(link, "a long, b long")


def near_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Two texts are linked if their sets of distinct five-word shingles, A-Z in lower case, have
    a Jaccard similarity of at least 0.75.  ``component_id`` is the smallest doc_id that links lead
    to, and only that row is kept.  Texts without words are linked with nothing.  Rows that
    repeat a doc_id count as one document; rows without one are kept and linked with nothing.
    """
    sketches = stored(sketched(docs), "near-sketches")
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("class_id")), "near-classes")
    bands = stored(sketches.join(classes, (F.col("doc_id") == F.col("class_id"))
                                 & (sketches["set_key"] == classes["set_key"]), "left_semi")
                   .select(F.col("doc_id").cast("long").alias("id"), "bands"), "near-bands")
    opening = bands.select(F.explode(F.slice("bands", 1, FIRST_BANDS)).alias("key"), "id")
    links = stored(_compared(opening.withColumn("component", F.col("id")), docs, settled=False), "near-links")
    joined = components(links)
    every = (bands.join(joined, "id", "left")
             .select(F.explode("bands").alias("key"), "id", F.coalesce("component", "id").alias("component")))
    more = stored(_compared(every, docs, settled=True), "near-links")
    found = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    named = (classes.join(found, classes["class_id"] == found["id"], "left")
             .select("set_key", F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``near_groups`` does not keep, with all columns."""
    dropped = stored(near_groups(docs).where("not kept").select("doc_id").distinct(), "near-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
