"""Credentials in texts, also those whose parts only mean something together.

Named secrets, access key ids and long hexadecimal strings are reported wherever they occur.
Bare keys, logins and endpoints are common in harmless text.  They are parts of a
credential: an interval join reports one only if a part that completes it lies within the
same scope, a stretch of ``SCOPE`` characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.store import stored

SCOPE = 200
#: Matches of a text that are walked together.
BLOCK_MATCHES = 512

#: Kind, pattern, group whose length counts, and its least length.
STRONG = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
WEAK = [
    ("key", r"[A-Za-z0-9+/]{32,}={0,2}", 0, 32),
    ("login", r"""(?i:client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 3),
    ("endpoint", r"""(?i:https?|postgres|postgresql|mysql|redis|amqp|mongodb|s3)://[^\s"'<>]+""", 0, 8),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]

#: Which kinds complete a weak part.
COMPLETES = {
    "key": ["access", "login"],
    "login": ["assign", "key"],
    "endpoint": ["assign", "key"],
}

_SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, found: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Places of the matches ``found`` of ``pattern``, from the lengths of the text between them.

    Matches are walked in blocks of ``BLOCK_MATCHES``, and then the blocks, since every step copies
    what was collected before it.
    """
    gaps = F.split(text, pattern, -1)
    number = F.lit(KINDS.index(kind))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        long_enough = F.length(F.regexp_extract(pair["match"], pattern, group)) >= least
        span = F.array(F.struct(start.alias("start"), number.alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def walked(pairs: Column) -> Column:
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)

    def next_block(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda span: F.struct(
            (span["start"] + state["at"]).alias("start"), span["kind"].alias("kind"), (span["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["blocks"], F.array(moved)).alias("blocks"))

    def in_blocks(pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK_MATCHES))
        blocks = F.transform(starts, lambda start: walked(F.slice(pairs, start, BLOCK_MATCHES)))
        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("blocks"))
        return F.aggregate(blocks, first, next_block, lambda state: F.flatten(state["blocks"]))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("match"))
    # held as the one element of an array, so that the blocks share it
    shared = F.transform(F.array(pairs), in_blocks)[0]
    return F.when(F.size(found) > 0, shared).otherwise(none)


def _parts(docs: DataFrame) -> DataFrame:
    """doc_id, a number for each row, and the arrays ``strong`` and ``weak`` of its spans."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    # a run of 16 hexadecimal digits or more is matched directly: shorter runs never overlap it
    patterns = {kind: pattern if kind != "hex" else r"[0-9a-f]{16,}" for kind, pattern, *_ in STRONG + WEAK}
    found = rows.select("doc_id", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k)
                                            for k, p in patterns.items()])
    spans = {kind: _spans(F.col("text"), F.col(kind), kind, patterns[kind], group, least)
             for kind, _, group, least in STRONG + WEAK}
    return found.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.concat(*[spans[kind] for kind, *_ in STRONG]).alias("strong"),
                        F.concat(*[spans[kind] for kind, *_ in WEAK]).alias("weak"))


def _completed(parts: DataFrame) -> DataFrame:
    """The weak parts of each row that a complementary part within the scope completes, as ``linked``.

    Each part is put into the cells of ``SCOPE`` characters that it touches, the weak ones also into
    the cells beside them, so that only neighbours meet.
    """
    def placed(spans: Column, beside: int) -> DataFrame:
        cells = F.sequence(F.floor(F.col("part.start") / SCOPE) - beside, F.floor(F.col("part.end") / SCOPE) + beside)
        return (parts.where(F.size("weak") > 0).select("row", F.explode(spans).alias("part"))
                .select("row", "part", F.explode(cells).alias("cell")))

    weak = placed(F.col("weak"), 1).alias("weak")
    other = placed(F.concat("strong", "weak"), 0).alias("other")
    pair = F.lit(False)
    for kind, by in COMPLETES.items():
        pair |= (F.col("weak.part.kind") == KINDS.index(kind)) & F.col("other.part.kind").isin([KINDS.index(x) for x in by])
    near = ((F.col("other.part.start") - F.col("weak.part.end") <= SCOPE)
            & (F.col("weak.part.start") - F.col("other.part.end") <= SCOPE))
    apart = ((F.col("other.part.start") >= F.col("weak.part.end"))
             | (F.col("weak.part.start") >= F.col("other.part.end")))
    return (weak.join(other, (F.col("weak.row") == F.col("other.row")) & (F.col("weak.cell") == F.col("other.cell"))
                      & pair & near & apart)
            .select("weak.row", "weak.part").distinct().groupBy("row").agg(F.collect_list("part").alias("linked")))


def _clear_of(weak: str, strong: str) -> Column:
    """The spans in ``weak`` that overlap none in ``strong``, which are looked through in blocks by their outer bounds."""
    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def bounded(block: Column) -> Column:
        return F.struct(block[0]["start"].alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"), block.alias("spans"))

    def clear(blocks: Column) -> Column:
        return F.filter(weak, lambda w: ~F.exists(blocks, lambda b: overlap(b, w) & F.exists(b["spans"], lambda s: overlap(s, w))))

    starts = F.sequence(F.lit(1), F.size(strong), F.lit(BLOCK_MATCHES))
    in_order = F.transform(F.array(F.array_sort(strong)), lambda spans: F.transform(starts, lambda at: bounded(F.slice(spans, at, BLOCK_MATCHES))))[0]
    return F.when((F.size(strong) == 0) | (F.size(weak) == 0), F.col(weak)).otherwise(F.transform(F.array(in_order), clear)[0])


def credentials(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strong`` and ``linked`` spans (start, kind as its place in ``KINDS``, end) of every row of ``docs``.

    Positions count characters from 0, the end excluded; spans are sorted by start, then kind.
    A weak part that overlaps a strong one is left out.  A null text counts as empty.
    """
    parts = stored(_parts(docs), "credential-parts")
    parts = parts.withColumn("weak", _clear_of("weak", "strong"))
    none = F.array().cast(f"array<{_SPAN}>")
    return (parts.join(_completed(parts), "row", "left")
            .select("doc_id", F.array_sort("strong").alias("strong"),
                    F.array_sort(F.coalesce("linked", none)).alias("linked")))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """How many spans have this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
