"""Packing of token sequences with little padding, planned on the histogram of lengths.

Texts longer than a sequence are cut into full sequences and a rest.  The plan places the
rests longest first, each into the emptiest pack that has room, and handles all rests of
one length together, so its work depends on the sequence length and not on the number
of texts.  The pieces then find their place by their rank among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.llm.chunk_tokens import portions, word_ids
from stagewise.llm.store import stored

SEQUENCE_TOKENS = 2048
END_ID = 1


def pieces(docs: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokens of every row of ``docs`` (doc_id, text) and ``end_id``, cut into pieces of at most ``capacity``.

    Returns doc_id, start, length, doc_tokens and token_ids (little-endian unsigned 32-bit
    integers).  A null or empty text is a single ``end_id``.  Repeated rows stay.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(spec)
        for batch in portions(batches):
            rows, starts, parts, totals = [], [], [], []
            for row, tokens in enumerate(ids.tokens(batch.column(1).to_pylist())):
                raw = tokens + end
                for start in range(0, len(raw), step):
                    rows.append(row)
                    starts.append(start // 4)
                    parts.append(raw[start:start + step])
                    totals.append(len(raw) // 4)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                pa.array([len(x) // 4 for x in parts], pa.int64()), pa.array(totals, pa.int64()),
                pa.array(parts, pa.binary()),
            ], ["doc_id", "start", "length", "doc_tokens", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, token_ids binary")


def plan_packs(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in a pack, number of such packs) for ``counts`` pieces of each length."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r in by_room if r >= length), default=None)
            if room is None:
                in_pack = min(left, capacity // length)
                pattern, packs = (length,) * in_pack, left // in_pack
                left -= packs * in_pack
                by_room.setdefault(capacity - in_pack * length, []).append((pattern, packs))
                continue
            pattern, packs = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            used = min(packs, left)
            left -= used
            if used < packs:
                by_room.setdefault(room, []).append((pattern, packs - used))
            by_room.setdefault(room - length, []).append(((*pattern, length), used))
    return [pack for packs in by_room.values() for pack in packs]


@dataclass(frozen=True)
class PackPlan:
    """Places in order of length, then rank: the last rank of each run of places, its first pack and offset."""

    first_of_length: np.ndarray
    run_ends: np.ndarray
    first_pack: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(counts: dict[int, int], capacity: int) -> PackPlan:
        slots, pack = [], 0
        for pattern, packs in plan_packs(counts, capacity):
            offset = 0
            for length in pattern:
                slots.append((length, pack, offset, packs))
                offset += length
            pack += packs
        table = np.array(sorted(slots), np.int64).reshape(-1, 4)
        sizes = np.zeros(capacity + 2, np.int64)
        np.add.at(sizes, table[:, 0] + 1, table[:, 3])
        return PackPlan(np.cumsum(sizes), np.cumsum(table[:, 3]), table[:, 1], table[:, 2])

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack and offset of the piece with ``rank`` (from 0) among those of its ``length``."""
        at = self.first_of_length[length] + rank
        run = np.searchsorted(self.run_ends, at, side="right")
        before = np.concatenate([[0], self.run_ends])[run]
        return self.first_pack[run] + at - before, self.offset[run]


def packed(parts: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``parts`` (as from ``pieces``) with ``sequence_id`` and ``offset``.

    All columns stay.  Each row gets its own place, repeated rows too.  A rank is counted
    within the rows that one task wrote and moved by what earlier tasks hold of that length,
    so a length that most rows share is still spread over all tasks.
    """
    table = stored(parts.withColumn("_task", F.spark_partition_id()), "packing-pieces")
    by_task = table.groupBy("_task", "length").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(by_task.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))), "packing-counts")
    counts = {row[0]: row[1] for row in before.groupBy("length").agg(F.sum("_rows")).collect()}
    plan = PackPlan.of(counts, capacity)
    own = Window.partitionBy("_task", "length").orderBy("doc_id", "start")
    ranked = table.withColumn("_rank", F.row_number().over(own) - 1).join(before, ["_task", "length"]).select(
        *parts.columns, (F.col("_rank") + F.col("_before")).alias("_rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        pack, offset = plan.place(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": pack, "offset": offset})

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*parts.columns, "_place.sequence_id", "_place.offset"))
