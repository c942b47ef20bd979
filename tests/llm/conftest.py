import os
import random

import pytest

#: Texts that trip careless code, made up for the tests: none, blanks, other scripts, repeats, very long words.
ODD_TEXTS = [
    None, "", " \t\n\x0b\x0c\r ", "a", "A  a\n\na", "one two three four", "one two three four five", "ONE two\tthree  four five",
    "no break   separator \x1c control", "İstanbul ẞ ΑΣ naïve", "it's I'll 'tis can't've", "<|endoftext|> inside <|startoftext|>x",
    "x" * 5000, "word " * 5000, "漢字かな交じり文 " * 40, "a\x00b ﻿ c", "#*$%&|<>", "12:34,56 3.14 -7", "🙂 🙂👍🏽 end",
]


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, numbered from 1, with a column whose name clashes with ones that jobs add."""

    def make(texts, sources=None, first=1):
        rows = [(i, text, "en", source, len(text or ""), i % 7) for i, (text, source) in
                enumerate(zip(texts, sources or ["web"] * len(texts), strict=True), first)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept long")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS


@pytest.fixture(scope="session")
def prose():
    """Random sentences over a small vocabulary, the same in every run."""

    def make(count, words=60, vocabulary=400, seed=1):
        rng = random.Random(seed)
        known = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(vocabulary)]
        return [" ".join(rng.choices(known, k=max(1, int(rng.gauss(words, words / 4))))) for _ in range(count)]

    return make


@pytest.fixture(scope="session")
def spec():
    from stagewise.llm.chunk_tokens import tokenizer_json

    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
