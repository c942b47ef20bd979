"""Periodic passages, SimHash groups and spelling variants against plain versions that compare everything with everything."""

import random

import numpy as np
import pytest
import xxhash

from stagewise.llm import simhash, spelling, word_runs
from stagewise.llm.bk_forest import BkForest
from stagewise.llm.edit_filter import Layout
from stagewise.llm.suffix_tree import CommonLength, SuffixTree


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            shorter = any(all(words[at + k] == words[at + k + p] for k in range(length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not shorter:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_suffix_tree_gives_order_and_common_lengths():
    rng = random.Random(5)
    for _ in range(200):
        text = [rng.randint(1, 3) for _ in range(rng.randint(1, 40))]
        tree = SuffixTree(text)
        suffixes, turns = tree.tour()
        assert suffixes.tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:])
        assert tree.tour(falling=True)[0].tolist() == sorted(range(len(text) + 1), key=lambda i: [-x for x in text[i:]])
        common = CommonLength(suffixes, turns)
        a, b = rng.sample(range(len(text) + 1), 2)
        same = next(k for k in range(len(text) + 1) if max(a, b) + k == len(text) or text[a + k] != text[b + k])
        assert common(np.array([a]), np.array([b])).tolist() == [same]


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(7)
    texts = []
    for _ in range(1500):
        words = [b"%d" % rng.randint(0, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 70))]
        start, period = rng.randint(0, 30), rng.randint(1, 7)
        texts.append(words[:start] + (words[start:start + period] * 12)[:len(words)])
    for words, runs in zip(texts, word_runs.text_runs(texts), strict=True):
        assert [tuple(run) for run in runs.tolist()] == plain_runs(words)


def test_collapsed_text_keeps_one_period(spark, docs_of):
    long = " ".join(str(i % 977) for i in range(60_000))
    texts = ["so a b  a b\na b a b a end", "no no no no no", None, "", "no " * 6, long]
    rows = {r.doc_id: r for r in word_runs.periodic_passages(docs_of(texts)).collect()}
    assert [tuple(run) for run in rows[1].runs] == [(1, 9, 2)]
    assert [rows[i].collapsed for i in range(1, 6)] == ["so a b end", "no no no no no", "", "", "no"]
    assert [tuple(run) for run in rows[6].runs] == [(0, 60_000, 977)]
    assert rows[6].collapsed == " ".join(map(str, range(977)))


def test_strongest_run_takes_the_first_of_equals(spark):
    runs = spark.createDataFrame([([(9, 8, 2), (3, 12, 3), (1, 12, 4)],), ([],)], "runs array<struct<start:long,length:long,period:long>>")
    best = [r[0] for r in runs.select(word_runs.strongest(runs["runs"])).collect()]
    assert (best[0].start, best[0].length, best[0].period) == (3, 12, 3)
    assert best[1] is None


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_spark_hashes_bit_by_bit(spark, docs_of, odd_texts):
    for row in simhash.fingerprints(docs_of(odd_texts)).collect():
        assert row.fingerprint % 2**64 == plain_fingerprint(odd_texts[row.doc_id - 1])
    one = spark.sql("select xxhash64('one two three') as h").first().h
    assert simhash.fingerprint(b"One  two\nthree") == one % 2**64


def near_groups_of(prints):
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("shard_prints", [simhash.SHARD_PRINTS, 5])
def test_near_fingerprints_hang_together(spark, monkeypatch, shard_prints):
    """Also when nearly every shard is dealt to smaller ones."""
    monkeypatch.setattr(simhash, "SHARD_PRINTS", shard_prints)
    monkeypatch.setattr(simhash, "TASK_PRINTS", 100)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = list({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(260)})
    table = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "id long, fingerprint long")
    links = [(r.a, r.b) for r in simhash.near_links(table).collect()]
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == near_groups_of(prints)


def test_forest_keeps_trees_apart():
    prints = np.array([0, 1, 3, 0, 7, 15 << 60], np.uint64)
    assert BkForest(prints, np.array([0, 0, 0, 1, 1, 1])).groups(2).tolist() == [0, 0, 0, 3, 4, 5]
    assert BkForest(prints[:0], np.zeros(0, int)).groups(2).tolist() == []


def test_similar_texts_with_odd_rows(spark, docs_of, prose):
    text = prose(1, words=400)[0]
    docs = docs_of([text, None, text.upper(), " \n", "", text + " more"])
    rows = simhash.similar_texts(docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 1").selectExpr(
        "cast(null as long) as doc_id", "text", "lang", "source", "n_chars", "kept"))).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 8
    assert (found[1], found[3], found[None]) == (1, 1, None)
    assert (found[2], found[4], found[5]) == (2, 2, 2)
    assert simhash.similar_texts(docs.limit(0)).count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("blocks", [spelling.FILTER_BLOCKS, 20])
def test_variants_equal_a_comparison_of_all_words(spark, docs_of, monkeypatch, blocks):
    """Also with filters so small that the vocabulary is dealt to several parts."""
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", blocks)
    rng = random.Random(11)
    stems = ["".join(rng.choices("abnoÿéz", k=rng.randint(7, 10))) for _ in range(12)] + ["aaaaaaaa", "bbbbbbbb"]
    counts = {}
    for stem in stems:
        counts[stem] = rng.choice([3, 40, 900])
        for _ in range(14):
            at, edited = rng.randrange(len(stem)), stem
            edited = edited[:at] + rng.choice(["", "a", "é", "bo", edited[at] * 2]) + edited[at + 1:]
            counts.setdefault(edited, rng.choice([1, 2, 4, 30]))
    texts = [f"{word.replace('a', 'A')}, " * n for word, n in counts.items()] + [None, "", "short short", "x" * 3000 + " " + "x" * 3000]
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2} | {"x" * 3000: 2}
    rows = {r.word: r for r in spelling.variants(docs_of(texts)).collect()}
    assert set(rows) == set(known)
    forms = {}
    for word, n in known.items():
        near = [x for x in known if one_edit_apart(word, x)]
        best = min(near, key=lambda x: (-known[x], x), default=None)
        forms[word] = best if best and known[best] >= 10 * n else None
        assert (rows[word].n, rows[word].n_near, rows[word].form) == (n, len(near), forms[word])
        assert rows[word].form_n == (known[best] if forms[word] else None)
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        assert rows[word].root == root


def test_no_words_no_variants(spark, docs_of):
    assert spelling.variants(docs_of([None, "", "all too brief"])).count() == 0
    assert Layout.of({7: 10, 9: 1}, 1).size == 5
