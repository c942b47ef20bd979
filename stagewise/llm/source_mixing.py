"""How often to read every source, by temperature mixing.

The weight of a source is its share of all tokens to the power of an exponent between 0
(all sources alike) and 1 (as they come).  The exponent is the one that meets a target
entropy of the weights or a limit on repetition.  A source is then read in blocks: each
whole block is one pass over all its documents in a new order, and the last one ends where
the source's budget is spent.

A document counts its words and one end mark.  A null source is a source of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.llm.store import stored

MAX_REPEATS = 1.5
SEED = 20
POINTS, PASSES = 16, 7
#: Slices of a permuted source whose tokens are summed before the budget's end is looked for in one of them.
SLICES = 4096

_TOP = 63


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def order_key(*parts: Column) -> Column:
    """A pseudo-random whole number from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *parts), 1)


def fit_exponent(sources: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent that meets the target, from ``sources`` (one row per source with ``tokens``).

    ``entropy``: of the weights, as a share of the largest possible; between what the sources
    have and 1.  ``max_repeats``: how often at most a source is read if each is read at least
    once.  Each pass over the sources tries ``POINTS`` exponents and keeps the gap between
    two of them.  A target that the given shares meet already gives 1.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either an entropy or a limit on repetition")
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    shares = sources.select((F.col("tokens") / F.lit(total)).alias("share"))
    count, spread = shares.agg(F.count("*"), F.max("share") / F.min("share")).first()
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / POINTS for i in range(POINTS + 1)]
        row = shares.agg(*[F.sum(F.pow("share", F.lit(e))) for e in tried],
                         *[F.sum(F.pow("share", F.lit(e)) * F.ln("share")) for e in tried]).first()
        flat = None  # the largest exponent that is still at least as flat as asked for
        for exponent, power, logs in zip(tried, row[:POINTS + 1], row[POINTS + 1:], strict=True):
            have = 1.0 if count == 1 else (math.log(power) - exponent * logs / power) / math.log(count)
            if have >= entropy if entropy is not None else spread ** (1 - exponent) > max_repeats:
                flat = exponent
        low = low if flat is None else flat
        high = min(high, low + (high - low) / POINTS if flat is None else low + (tried[1] - tried[0]))
    return high if max_repeats is not None else low


def reading_plan(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """One row per source of ``docs`` (doc_id, text, source) with its weight and blocks.

    ``whole`` passes read every document; one more reads those whose key is at most ``cut``.  The
    budget is the smallest that reads every document at least once, so none is dropped.
    """
    keyed = stored(docs.select("source", token_count(F.col("text")).alias("tokens"),
                               order_key(F.col("doc_id"), F.col("text")).alias("key")), "mixing-keys")
    sources = stored(keyed.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixing-sources")
    exponent = fit_exponent(sources, entropy, None if entropy is not None else max_repeats)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    powers, largest = sources.agg(F.sum(power), F.max("tokens")).first()
    passes = F.pow(F.lit(largest or 1) / F.col("tokens"), F.lit(1 - exponent))
    plan = (sources
            .select("source", "tokens", (power / F.lit(powers or 1.0)).alias("weight"), passes.alias("passes"),
                    F.floor(passes).cast("int").alias("whole"))
            .withColumn("rest", F.round((F.col("passes") - F.col("whole")) * F.col("tokens")).cast("long")))
    plan = stored(plan, "mixing-plan")
    width = _TOP - (SLICES.bit_length() - 1)
    sliced = keyed.withColumn("slice", F.shiftright("key", width))
    upto = Window.partitionBy("source").orderBy("slice")
    sums = sliced.groupBy("source", "slice").agg(F.sum("tokens").alias("held")).withColumn("upto", F.sum("held").over(upto))
    same = sums["source"].eqNullSafe(plan["source"])
    last = stored(sums.join(plan, same).where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("held") <= F.col("rest")))
                  .select(sums["source"], "slice", (F.col("rest") - F.col("upto") + F.col("held")).alias("left")), "mixing-cuts")
    inside = (sliced.join(last, sliced["source"].eqNullSafe(last["source"]) & (sliced["slice"] == last["slice"]))
              .select(sliced["source"], sliced["slice"], "key", "tokens", "left")
              .withColumn("run", F.sum("tokens").over(Window.partitionBy("source").orderBy("key"))))
    cuts = (inside.groupBy("source", "slice")
            .agg(F.max(F.when(F.col("run") <= F.col("left"), F.col("key"))).alias("inner"))
            .select(F.col("source").alias("_source"),
                    F.coalesce("inner", F.shiftleft(F.col("slice"), width) - 1).alias("cut")))
    return stored(plan.join(cuts, plan["source"].eqNullSafe(cuts["_source"]), "left")
                  .select("source", "tokens", "weight", "passes", "whole", F.coalesce("cut", F.lit(2**_TOP - 1)).alias("cut")),
                  "mixing-plan")  # without a cut, the rest of the budget is one more whole block


def _blocks(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` as ``_row`` with its plan and one row for each block that reads it."""
    named = plan.select(F.struct("*").alias("_plan"))
    key = order_key(F.col("doc_id"), F.col("text"))
    rows = (docs.select(F.struct("*").alias("_row"), F.col("source").alias("_source"), key.alias("_key"))
            .join(named, F.col("_source").eqNullSafe(F.col("_plan.source"))))
    reads = F.col("_plan.whole") + F.when(F.col("_key") <= F.col("_plan.cut"), 1).otherwise(0)
    return rows.withColumn("_block", F.explode(F.sequence(F.lit(1), reads)))


def mixed(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """The rows of ``docs`` as often as their source is to be read, with all columns.

    Every row comes at least once.  Repeated rows share their key, so they are read alike.
    """
    return _blocks(docs, reading_plan(docs, max_repeats, entropy)).select("_row.*")


def mixing_order(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """doc_id, source, tokens, weight of the source, block and position of every reading.

    Sorted by ``position`` (0 to 1), any stretch of the readings holds the sources by their weights.
    """
    rows = _blocks(docs, reading_plan(docs, max_repeats, entropy))
    whole = F.col("_block") <= F.col("_plan.whole")
    within = F.when(whole, order_key(F.col("_key"), F.col("_block"))).otherwise(F.col("_key")) / F.lit(2.0 ** _TOP)
    return rows.select("_row.doc_id", "_row.source", token_count(F.col("_row.text")).alias("tokens"), "_plan.weight",
                       F.col("_block").alias("block"),
                       F.least((F.col("_block") - 1 + within) / F.col("_plan.passes"), F.lit(1.0)).alias("position"))
