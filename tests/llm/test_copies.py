"""Exact and near duplicates against versions that compare every text with every other."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagewise.llm import golomb, near_dedup
from stagewise.llm.components import components
from stagewise.llm.exact_dedup import grouped_copies, without_copies
from stagewise.llm.near_dedup import links_within, near_groups, without_near_copies
from stagewise.llm.store import stored


@given(st.sets(st.integers(0, 2**50)))
def test_golomb_round_trip(values):
    ordered = np.array(sorted(values), np.int64)
    width, code = golomb.encode(ordered)
    assert golomb.decode(len(ordered), width, code).tolist() == ordered.tolist()


def same(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_match_grouping_by_text(docs_of, odd_texts, prose):
    texts = odd_texts + prose(50) + [x.replace(" ", "\n ") for x in prose(20)] + ["copy me"] * 300 + odd_texts
    docs = docs_of(texts).repartition(5)
    groups = {}
    for doc_id, text in enumerate(texts, 1):
        groups.setdefault(same(text), []).append(doc_id)
    found = {row["doc_id"]: row for row in grouped_copies(docs).collect()}
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for doc_id in ids:
            row = found[doc_id]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (ids[0], len(ids), doc_id == ids[0])
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(ids[0] for ids in groups.values())


def test_copies_of_rows_that_repeat_or_lack_their_id(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in grouped_copies(docs).collect())
    assert found == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True)]
    assert sorted(r["text"] for r in without_copies(docs).collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("job", [grouped_copies, without_copies, near_groups, without_near_copies])
def test_no_documents(docs_of, job):
    assert job(docs_of(["x"]).where("false")).collect() == []


def shingle_set(text):
    words = [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(texts):
    """Component of each document by comparing all pairs."""
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return [top(i) + 1 for i in range(len(texts))], [len(s) for s in sets]


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_copies_match_all_pairs(docs_of, odd_texts, prose):
    rng = random.Random(3)
    texts = odd_texts + prose(60, 120)
    for base in prose(12, 150, seed=5):
        texts += [base, base.upper()] + [edited(base, rng, 1) for _ in range(rng.randint(1, 6))]
    chain = prose(1, 200, seed=9)[0]
    for _ in range(12):  # each one is near the last one only
        texts.append(chain)
        chain = edited(chain, rng, 3)
    rng.shuffle(texts)
    expected, sizes = smallest_reachable(texts)
    docs = docs_of(texts)
    found = {r["doc_id"]: r for r in near_groups(docs).collect()}
    assert [found[i + 1]["component_id"] for i in range(len(texts))] == expected
    assert [found[i + 1]["n_shingles"] for i in range(len(texts))] == sizes
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(expected))


def test_buckets_larger_than_one_task_still_join_all(docs_of, prose, monkeypatch):
    monkeypatch.setattr("stagewise.llm.near_dedup.GROUP_TEXTS", 10)
    rng = random.Random(4)
    base = prose(1, 200, seed=2)[0]
    texts = [edited(base, rng, 1) for _ in range(80)] + prose(10)
    assert smallest_reachable(texts)[0] == [r["component_id"] for r in near_groups(docs_of(texts)).orderBy("doc_id").collect()]


def test_texts_that_share_a_passage_are_compared_in_bounded_groups(docs_of, prose, monkeypatch):
    """Most of each text is the same passage, yet only a few are similar enough to be linked."""
    limit, tables = 6, []
    monkeypatch.setattr(near_dedup, "GROUP_TEXTS", limit)
    monkeypatch.setattr(near_dedup, "stored", lambda df, name: tables.append((name, stored(df, name))) or tables[-1][1])
    rng = random.Random(8)
    passage, ends = prose(1, 400, seed=12)[0].split()[:150], prose(90, 100, vocabulary=3000, seed=13)
    texts = [" ".join(passage + end.split()[:35]) for end in ends]
    texts += [edited(text, rng, 1) for text in texts[:25]]
    rng.shuffle(texts)
    found = [r["component_id"] for r in near_groups(docs_of(texts)).orderBy("doc_id").collect()]
    expected = smallest_reachable(texts)[0]
    assert found == expected and 60 < len(set(expected)) < len(texts)
    groups = [df.where("part >= 0").groupBy("key", "part").count() for name, df in tables if name in ("near-buckets", "near-blocks")]
    assert max(df.agg(F.max("count")).first()[0] or 0 for df in groups) <= 5 * limit


def test_buckets_of_repeated_rows_are_told_apart(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (7, f"{text} x"), (9, f"y {text}")], "doc_id long, text string")
    members = spark.createDataFrame([(key, i, i) for key, other in ((70, 7), (90, 9)) for i in (1, 1, other, other)],
                                    "key long, id long, component long")
    links = near_dedup._compared(members, docs, settled=False).collect()
    assert {frozenset(link) for link in links} == {frozenset((1, 7)), frozenset((1, 9))}


def test_near_copies_in_a_table_that_holds_every_row_twice(docs_of, prose):
    rng, texts = random.Random(10), []
    for base in prose(25, 150, seed=11):
        texts += [base, *[edited(base, rng, 3) for _ in range(4)]]
    docs = docs_of(texts)
    rows = near_groups(docs.union(docs)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == [x for x in smallest_reachable(texts)[0] for _ in range(2)]


def test_near_rows_that_repeat_or_lack_their_id(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (2, None), (None, None), (1, "A B C D E F")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in near_groups(docs).collect())
    assert found == [(0, 0, True), (0, 0, True), (1, 1, True), (2, 2, True), (3, 1, False), (3, 1, False)]


def test_links_join_groups_as_all_pairs_do():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 40, 30)).astype(np.uint64) for _ in range(60)]
    root = np.arange(60)
    for a, b in links_within(sets, np.arange(60)):
        assert 4 * len(np.intersect1d(sets[a], sets[b])) >= 3 * len(np.union1d(sets[a], sets[b]))
        root[root == root[a]] = root[b]
    for a, b in combinations(range(60), 2):
        if 4 * len(np.intersect1d(sets[a], sets[b])) >= 3 * len(np.union1d(sets[a], sets[b])):
            assert root[a] == root[b]


def test_components_of_a_path_a_ring_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    ring = [(i, 200 + (i + 1) % 20) for i in range(200, 220)]
    star = [(5, i) for i in range(300, 340)]
    random.Random(1).shuffle(path)
    links = spark.createDataFrame(path + ring + star + [(7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == ({i: 100 for i in range(101, 161)} | {i: 200 for i in range(201, 220)} | {i: 5 for i in range(300, 340)})
