"""Text measures, quality rules, pair ranking and the language model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stagewise.llm import interpolated_lm, pair_ranking, quality_rules
from stagewise.llm.isolation import IsolationForest
from stagewise.llm.text_measures import COUNTS, measure, measured, repeated_window_words, sampled


def repeats_by_hand(words, width):
    windows = Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    inside = {i + k for i in range(len(words) - width + 1) if windows[tuple(words[i:i + width])] > 1 for k in range(width)}
    return len(inside)


def test_repeated_windows_match_plain_counting():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        width = rng.choice([3, 8])
        assert repeated_window_words(words, width) == repeats_by_hand(words, width)


def test_counts_of_odd_texts(docs_of, odd_texts):
    rows = measured(docs_of(odd_texts), ["doc_id"]).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts, strict=True):
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == repeats_by_hand(words, 8)


def made_up_junk(rng):
    """Symbols and capitals, as left over from tables and menus; made up for the test."""
    return " ".join(rng.choice(["|", "$$", "CLICK", "HERE!", "***", "A|B", "&&", "%%%"]) + str(rng.randrange(999)) for _ in range(50))


@pytest.fixture(scope="module")
def labelled(spark, docs_of, prose):
    rng = random.Random(2)
    good, poor = prose(300, 80, vocabulary=3000), [made_up_junk(rng) for _ in range(60)]
    docs = docs_of([text.capitalize() + "." for text in good] + poor)
    labels = spark.createDataFrame([(i, int(i <= 300)) for i in range(1, 361)], "doc_id long, quality long")
    return docs, labels


def test_anomalous_texts_go_and_good_ones_stay(labelled):
    docs, labels = labelled
    rows = quality_rules.judged(docs, labels).collect()
    good = [r["kept"] for r in rows if r["doc_id"] <= 300]
    poor = [r["kept"] for r in rows if r["doc_id"] > 300]
    assert sum(good) >= 0.98 * len(good)
    assert sum(poor) <= 0.2 * len(poor)
    left = quality_rules.passing(docs, labels)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {r["doc_id"] for r in rows if r["kept"]}


def test_base_rules_hold_whatever_the_forest_says(docs_of, labelled, prose):
    texts = [None, "", "too short", "again and again we say the very same thing " * 20, prose(1, 100)[0]]
    rows = quality_rules.judged(docs_of(texts), labelled[1].where("false")).orderBy("doc_id").collect()
    assert [r["base_failed"] for r in rows] == [True, True, True, True, False]
    assert [r["kept"] for r in rows] == [False, False, False, False, True]


def test_forest_finds_the_outlier():
    rng = np.random.default_rng(3)
    rows = np.vstack([rng.normal(size=(500, 3)), [[9, -9, 9]]])
    score = IsolationForest.fit(rows).score(rows)
    assert score.argmax() == 500
    assert np.median(score) < 0.55


def test_ranking_on_held_out_texts(labelled):
    docs, labels = labelled
    rows = pair_ranking.scored(docs, labels.where("doc_id % 3 != 0")).where("doc_id % 3 = 0").toPandas()
    right = (rows["predicted"] == (rows["doc_id"] <= 300)).mean()
    assert right >= 0.95
    assert rows["score"].between(0, 1).all()


def test_ranking_without_two_labels_and_without_documents(docs_of, labelled, odd_texts):
    docs, labels = labelled
    rows = pair_ranking.scored(docs_of(odd_texts), labels.where("quality = 1")).toPandas()
    assert len(rows) == len(odd_texts) and rows["score"].nunique() == 1
    assert pair_ranking.scored(docs.where("false"), labels).count() == 0
    assert quality_rules.judged(docs.where("false"), labels).count() == 0
    assert quality_rules.passing(docs.where("false"), labels).count() == 0


def test_weights_follow_the_better_rows():
    rng = np.random.default_rng(4)
    worse = rng.normal(size=(5000, 2))
    weights = pair_ranking.fit_weights(worse + rng.normal([1.0, 0.0], 1, (5000, 2)), worse)
    assert weights[0] > 5 * abs(weights[1])


def words_of(text):
    return [w.lower() for w in (text or "").encode().split()] + [None]


def test_likelihood_against_plain_counts(docs_of, odd_texts, prose):
    texts = odd_texts + prose(80, 50, vocabulary=100) + ["the same"] * 40
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(1, len(texts) + 1)}
    counts = Counter(w for i, text in enumerate(texts, 1) if not held[i] for w in words_of(text))
    tokens, kinds = sum(counts.values()), len(counts)
    rows = {r["doc_id"]: r for r in interpolated_lm.scored(docs_of(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts, 1):
        own, row = words_of(text), rows[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(own), tokens)
        assert row["n_known"] == sum(counts[w] > 0 for w in own)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (tokens + kinds + 1)) for w in own), abs=1e-6)
        assert -1e9 < row["score"] < 0


def test_word_order_helps_on_held_out_texts(docs_of):
    """Texts in which every word mostly decides the next one."""
    rng, texts = random.Random(7), []
    for _ in range(400):
        at, words = rng.randrange(50), []
        for _ in range(60):
            words.append(f"w{at}")
            at = (at * 7 + 3) % 50 if rng.random() < 0.8 else rng.randrange(50)
        texts.append(" ".join(words))
    rows = interpolated_lm.scored(docs_of(texts)).where("held_out").toPandas()
    assert len(rows) > 30
    assert rows["score"].sum() > 0.6 * rows["base_score"].sum()


def test_likelihood_of_no_documents(docs_of):
    assert interpolated_lm.scored(docs_of(["x"]).where("false")).count() == 0


def test_mixture_weights_reach_the_known_mix():
    cells = pd.DataFrame({"bucket": [3, 3], "after": [0, -1], "anywhere": [40, 0], "n": [7000, 3000]})
    weights = interpolated_lm.fit_weights(cells, 1e-6)
    assert weights[3][:2] == pytest.approx([0.7, 0.3], abs=0.01)
    assert weights[9] == pytest.approx(weights[3], abs=0.01)  # a bucket without tokens


def test_measures_are_complete():
    assert len(measure(None)) == len(COUNTS)


def test_sample_for_fitting_does_not_grow_with_partitions(spark):
    """What reaches the session's own process is about the sample, however the table is dealt out."""
    table = spark.range(40_000).selectExpr("id as doc_id", "id % 7 as n_words")
    few, many = (sampled(table.repartition(n), ["n_words"], 500) for n in (2, 64))
    assert few["n_words"].tolist() == many["n_words"].tolist()
    assert 350 < len(few) < 650
    assert len(sampled(table.limit(300), ["n_words"], 500)) == 300
