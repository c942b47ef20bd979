"""Exact token counts at every prefix of a text, stored once and read many times.

The count up to the end of a word is the count up to the word before plus its own
tokens, so one pass over the words fills the table of a text.  A prefix that ends inside a
word adds the entry of a second table, over the characters of that word: its last token
is the one that the merges would keep next to the last token of the prefix before it.
Both tables answer how many tokens a prefix has and how much text fits a budget, without
encoding the text again.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stagewise.llm.chunk_tokens import portions, word_ids

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens`` for every row of ``docs``.

    ``prefix_tokens`` holds the tokens up to the end of each word.  ``spec`` is the content of
    a tokenizer file.  A null text counts as empty; repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(spec)
        for batch in portions(batches):
            texts = batch.column(1).to_pylist()
            split = ids.words(texts)
            tables = [np.cumsum(np.fromiter(map(len, map(ids.__getitem__, words)), np.int64, len(words)) // 4)
                      for words in split]
            sizes = np.array([len(x) for x in tables], np.int32)
            flat = np.concatenate([*tables, np.zeros(0, np.int64)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len((x or "").encode("utf-8", "replace")) for x in texts], pa.int64()),
                pa.array([int(x[-1]) if len(x) else 0 for x in tables], pa.int64()),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(flat)),
            ], [key, "n_bytes", "n_tokens", "prefix_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_bytes long, n_tokens long, prefix_tokens array<int>")


def words_within(prefix_tokens: Column, budget: int) -> Column:
    """How many whole words from the start of a text have at most ``budget`` tokens."""
    return F.size(F.filter(prefix_tokens, lambda count: count <= budget))


class WordPrefixes:
    """Token counts of every prefix of a single word."""

    def __init__(self, spec: str) -> None:
        model = json.loads(spec)["model"]
        self.tokenizer = Tokenizer.from_str(spec)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary = model["vocab"]
        self.longest = max(map(len, self.vocabulary))
        merges = (x if isinstance(x, list) else x.split(" ") for x in model["merges"])
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.side_by_side = functools.lru_cache(maxsize=200_000)(self._side_by_side)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a short row of symbols, the earliest merge first."""
        while len(symbols) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(symbols, symbols[1:], strict=False)]
            at = int(np.argmin(ranks))
            if ranks[at] == len(self.rank):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def _side_by_side(self, left: str, right: str, ends: bool) -> bool:
        """Whether the merges leave exactly these two tokens; ``ends``: ``right`` ends the word."""
        stem = right.removesuffix(self.suffix) if ends else right
        last = [*stem[:-1], stem[-1] + (self.suffix if ends else "")]
        return self._merged([*left, *last]) == [left, right]

    def _last_token(self, piece: str, end: int, last: list[str], ends: bool) -> str:
        """The token that ends the first ``end`` symbols of ``piece``, given those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = piece[start:end] + (self.suffix if ends else "")
            if token in self.vocabulary:
                symbols = [*piece[start:end - 1], piece[end - 1] + (self.suffix if ends else "")]
                alone = start > 0 or self._merged(symbols) == [token]
                if alone and (start == 0 or self.side_by_side(last[start], token, ends)):
                    return token
        return piece[end - 1] + (self.suffix if ends else "")

    def _piece(self, piece: str) -> list[int]:
        """Counts of all prefixes of one piece of a word, in byte symbols."""
        last, inner, whole = [""], [0], [0]
        for end in range(1, len(piece) + 1):
            closing = self._last_token(piece, end, last, True)
            whole.append(inner[end - len(closing.removesuffix(self.suffix))] + 1)
            token = self._last_token(piece, end, last, False)
            last.append(token)
            inner.append(inner[end - len(token)] + 1)
        return whole

    def counts(self, word: str) -> list[int]:
        """Entry i is the number of tokens of the first i characters of ``word``.

        Words that change length when normalised, or hold an apostrophe or a special token,
        whose parts depend on what follows, have each prefix encoded instead.
        """
        plain = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        if len(plain) != len(word) or "'" in word or "<|" in word:
            starts = [word[:i] for i in range(len(word) + 1)]
            return [len(x) for x in self.tokenizer.encode_batch_fast(starts, add_special_tokens=False)]
        counts = [0] * (len(word) + 1)
        for piece, (start, stop) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
            table, symbol = self._piece(piece), 0
            for i in range(start, stop):
                symbol += len(plain[i].encode())
                counts[i + 1] = counts[start] + table[symbol]
        return counts


@functools.lru_cache(maxsize=2)
def word_prefixes(spec: str) -> WordPrefixes:
    """One ``WordPrefixes`` for each tokenizer and worker process."""
    return WordPrefixes(spec)


def cut_to_budget(text: str, prefix_tokens: np.ndarray, budget: int, prefixes: WordPrefixes) -> str:
    """The longest prefix of ``text`` that has at most ``budget`` tokens."""
    fits = int(np.searchsorted(prefix_tokens, budget, side="right"))
    if fits == len(prefix_tokens):
        return text
    for number, match in enumerate(_WORD.finditer(text)):
        if number == fits:
            left = budget - (int(prefix_tokens[fits - 1]) if fits else 0)
            inside = max(i for i, count in enumerate(prefixes.counts(match[0])) if count <= left)
            return text[:match.start() + inside]
    return text


def truncated(text: Column, prefix_tokens: Column, budget: int, spec: str) -> Column:
    """``text`` cut to at most ``budget`` tokens; null stays null."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, tables: pd.Series) -> pd.Series:
        prefixes = word_prefixes(spec)
        return pd.Series([None if x is None else cut_to_budget(x, t, budget, prefixes)
                          for x, t in zip(texts, tables, strict=True)])

    return cut(text, prefix_tokens)
