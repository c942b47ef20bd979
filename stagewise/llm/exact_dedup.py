"""Exact duplicates, found by an exchange of compressed fingerprints.

Every task sends its sorted fingerprints, Golomb coded, to the owners of their ranges.
An owner answers each task with one bit per fingerprint: whether another task has it too.
Only texts whose fingerprint occurs twice are then shuffled and compared in full.

Texts are equal when they are identical after replacing every run of ASCII white space by
one space.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm import golomb
from stagewise.llm.store import stored

FINGERPRINT_BITS = 48
#: Fingerprints that one owner gets, about; more rows mean more owners.
OWNER_ROWS = 200_000
#: Leading bits of a fingerprint that tell its owner.
_OWNER_BITS = 28


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def fingerprint(text: Column) -> Column:
    """The leading bits of a hash of the normalised text."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS)


def _listed(digests: DataFrame, owners: int) -> DataFrame:
    """``digests`` (doc_id, text_sha256, fingerprint) with places in the lists, and the lists as rows of their own.

    ``place`` counts the distinct fingerprints that a task has for an owner; ``here_twice`` marks
    those that the task holds more than once, so that a list has each fingerprint once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        task = TaskContext.get().partitionId()
        values, where, copies = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True, return_counts=True)
        owner = (values >> FINGERPRINT_BITS - _OWNER_BITS) * owners >> _OWNER_BITS
        first = np.searchsorted(owner, np.arange(owners + 1))
        place = np.arange(len(values)) - first[owner]
        n = rows.num_rows
        yield from pa.table({
            "doc_id": rows["doc_id"], "text_sha256": rows["text_sha256"], "fingerprint": rows["fingerprint"],
            "task": np.full(n, task, np.int32), "owner": owner[where].astype(np.int32),
            "place": place[where].astype(np.int32), "here_twice": copies[where] > 1,
            "width": pa.nulls(n, pa.int32()), "code": pa.nulls(n, pa.binary()),
        }).to_batches()
        held = np.flatnonzero(np.diff(first))
        base = -(-(held << _OWNER_BITS) // owners) << FINGERPRINT_BITS - _OWNER_BITS
        codes = [golomb.encode(values[first[o]:first[o + 1]] - b) for o, b in zip(held, base, strict=True)]
        n = len(held)
        yield from pa.table({
            "doc_id": pa.nulls(n, rows.schema.field("doc_id").type), "text_sha256": pa.nulls(n, pa.string()),
            "fingerprint": base, "task": np.full(n, task, np.int32), "owner": held.astype(np.int32),
            "place": np.diff(first)[held].astype(np.int32), "here_twice": pa.nulls(n, pa.bool_()),
            "width": pa.array([w for w, _ in codes], pa.int32()), "code": pa.array([c for _, c in codes], pa.binary()),
        }).to_batches()

    kind = digests.schema["doc_id"].dataType.simpleString()
    return digests.mapInArrow(run, f"doc_id {kind}, text_sha256 string, fingerprint long, task int, owner int, "
                                   "place int, here_twice boolean, width int, code binary")


def _answers(lists: pd.DataFrame) -> pd.DataFrame:
    """For the lists that one owner got, the bits of those fingerprints that are in two lists or more."""
    values = [golomb.decode(n, width, code) for n, width, code in
              zip(lists["place"], lists["width"], lists["code"], strict=True)]
    seen, where, copies = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = np.split(copies[where] > 1, np.cumsum([len(x) for x in values])[:-1])
    words = [np.packbits(np.pad(x, (0, -len(x) % 64)), bitorder="little").view("<i8") for x in shared]
    found = [bool(x.any()) for x in shared]
    return pd.DataFrame({"task": lists["task"], "owner": lists["owner"], "bits": words})[found]


def _suspects(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Digests of every row of ``docs`` (doc_id, text), and the fingerprints that occur twice or more."""
    spark = docs.sparkSession
    text = normalised(F.col("text"))
    digests = docs.select("doc_id", text.alias("_text")).select(
        "doc_id", F.sha2(F.col("_text"), 256).alias("text_sha256"), fingerprint(F.col("_text")).alias("fingerprint"))
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // OWNER_ROWS)
    table = stored(_listed(digests, owners), "dedup-lists")
    lists = table.where("code is not null").select("task", "owner", "place", "width", "code")
    answers = stored(lists.groupBy("owner").applyInPandas(_answers, "task int, owner int, bits array<long>"),
                     "dedup-answers")
    digests = table.where("code is null")
    bit = F.getbit(F.element_at("bits", F.shiftright("place", 6) + 1), F.col("place").bitwiseAND(63))
    twice = (digests.join(answers, ["task", "owner"], "left").where(F.col("here_twice") | (F.coalesce(bit, F.lit(0)) == 1))
             .select("fingerprint").distinct())
    return digests.select("doc_id", "text_sha256"), stored(twice, "dedup-suspects")


def _with_fingerprint(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text", normalised(F.col("text"))).withColumn("fingerprint", fingerprint(F.col("_text")))


def grouped_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest doc_id with an equal text; rows that repeat this id are all
    marked kept.  Null ids are never kept unless every copy has one; then keep_id is null.
    """
    digests, twice = _suspects(docs)
    groups = (_with_fingerprint(docs.select("doc_id", "text")).join(twice, "fingerprint", "left_semi")
              .groupBy("_text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2(F.col("_text"), 256).alias("text_sha256"), "keep_id", "group_size"))
    return (digests.join(stored(groups, "dedup-groups"), "text_sha256", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, that with the smallest doc_id, with all its columns.

    Null ids come last, and of rows that also share their id any one stays.
    """
    _, twice = _suspects(docs)
    whole = _with_fingerprint(docs.select(F.struct("*").alias("_row"), "doc_id", "text"))
    alone = whole.join(twice, "fingerprint", "left_anti").select("_row.*")
    first = (whole.join(twice, "fingerprint", "left_semi").groupBy("_text")
             .agg(F.min_by("_row", F.struct(F.col("doc_id").isNull(), F.col("doc_id"))).alias("_row")))
    return alone.unionByName(first.select("_row.*"))
