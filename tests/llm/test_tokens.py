"""Token counts, prefix tables and packing against the tokenizer itself."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stagewise.llm import packing
from stagewise.llm.prefix_tokens import WordPrefixes, counted, truncated, words_within


@pytest.fixture(scope="module")
def encode(spec):
    tokenizer = Tokenizer.from_str(spec)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer(docs_of, odd_texts, prose, spec, encode):
    texts = odd_texts + prose(30)
    rows = counted(docs_of(texts), spec).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [len(encode(t)) for t in texts]
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]


def test_the_table_holds_the_count_at_every_word(docs_of, prose, spec, encode):
    texts = prose(10) + ["One, two-three: don't (4.5%)!"]
    for row, text in zip(counted(docs_of(texts), spec).orderBy("doc_id").collect(), texts, strict=True):
        words = text.split()
        assert row["prefix_tokens"] == [len(encode(" ".join(words[:i + 1]))) for i in range(len(words))]


@pytest.mark.parametrize("word", ["internationalisation", "don't", "x2y,3.4;", "naïve", "漢字かな", "İs", "aaaaaaaaaaaa", "<|endoftext|>a", "🙂👍🏽"])
def test_counts_inside_a_word(word, spec, encode):
    assert WordPrefixes(spec).counts(word) == [len(encode(word[:i])) for i in range(len(word) + 1)]


def test_counts_inside_random_words(spec, encode):
    rng, prefixes = random.Random(6), WordPrefixes(spec)
    for _ in range(200):
        word = "".join(rng.choices("etaoinshrdluEA-1é", k=rng.randint(1, 14)))
        assert prefixes.counts(word) == [len(encode(word[:i])) for i in range(len(word) + 1)], word


def test_truncation_is_the_longest_prefix_within_the_budget(docs_of, prose, spec, encode):
    texts, budget = [*prose(15, 30), "extraordinarily " * 12, "short", "", None], 17
    docs = docs_of(texts)
    tables = counted(docs, spec)
    rows = (docs.join(tables, "doc_id").select("doc_id", truncated(F.col("text"), F.col("prefix_tokens"), budget, spec).alias("cut"),
                                               words_within(F.col("prefix_tokens"), budget).alias("whole")).orderBy("doc_id").collect())
    for row, text in zip(rows, texts, strict=True):
        if text is None:
            assert row["cut"] is None
            continue
        fits = [i for i in range(len(text) + 1) if len(encode(text[:i])) <= budget]
        assert row["cut"] == text[:max(fits)]
        assert row["whole"] == sum(len(encode(" ".join(text.split()[:i + 1]))) <= budget for i in range(len(text.split())))


@pytest.mark.parametrize("capacity", [64, 2048])
def test_sequences_hold_every_token_once(docs_of, odd_texts, prose, spec, encode, capacity):
    texts = odd_texts + prose(200, 40) + ["same text"] * 150
    docs = docs_of(texts).repartition(4)
    rows = packing.packed(packing.pieces(docs, spec, capacity), capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
    assert len(by_doc) == len(texts)
    for doc_id, own in by_doc.items():
        own.sort(key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["token_ids"], "<u4") for r in own])
        assert ids.tolist() == [*encode(texts[doc_id - 1]), packing.END_ID]
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own[:-1]]).tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0] + [r["length"] for r in own[:-1]]).tolist()
        assert sum(r["length"] for r in own) <= capacity
    tokens = sum(r["length"] for r in rows)
    assert len(by_sequence) <= 1.05 * tokens / capacity + 1


def test_the_plan_places_every_length():
    rng = np.random.default_rng(2)
    counts = {int(n): int(rng.integers(1, 10**6)) for n in np.unique(rng.integers(1, 2049, 300))}
    placed = defaultdict(int)
    for pattern, packs in packing.plan_packs(counts, 2048):
        assert sum(pattern) <= 2048
        for length in pattern:
            placed[length] += packs
    assert dict(placed) == counts


def test_no_documents(docs_of, spec):
    none = docs_of(["x"]).where("false")
    assert counted(none, spec).collect() == []
    assert packing.packed(packing.pieces(none, spec)).collect() == []


def test_repeated_rows_each_get_a_place(spark, spec):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    rows = packing.packed(packing.pieces(docs, spec)).collect()
    assert sorted(r["offset"] for r in rows) == sorted(np.cumsum([0] + [r["length"] for r in sorted(rows, key=lambda r: r["offset"])])[:3])
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 3
