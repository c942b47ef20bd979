"""Token ids of whole texts, put together from the ids of their words.

A tokenizer that drops white space splits no token across it, so the ids of a text are
those of its words in order.  Words recur, so each is encoded once per worker.  Words made
of letters are encoded many at a time and told apart by the tokenizer's end-of-word mark.
They need none of the tokenizer's steps before the merges but the mapping of bytes, which saves
most of the time.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Words that a worker remembers from the texts at hand; it holds as many older ones.
MAX_WORDS = 200_000

#: Texts whose words are held in memory at once.
TEXTS_AT_ONCE = 250

_MARKS = ".,;:!?$%&*#|()-"
_BEFORE_MARK = re.compile(rb"(?<=[a-z0-9])(?=[.,;:!?)-])")

#: A tokenizer file with these parts replaced maps bytes and merges them, nothing else.
_MERGES_ONLY = {
    "normalizer": None, "post_processor": None, "added_tokens": [],
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordIds(dict):
    """Maps a word (UTF-8 bytes) to its ids (little-endian unsigned 32-bit integers).

    Once it holds ``MAX_WORDS`` it puts them aside, and forgets those that were put aside before and
    not used since.  This bounds the memory of a worker.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer, parts = Tokenizer.from_str(spec), json.loads(spec)
        suffix = parts["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1 + 1000, bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        if self._encode([" \t\n"]) != [b""] or b"".join(self._encode(["a", "b"])) != self._encode(["a b"])[0]:
            raise ValueError("the tokenizer gives white space a meaning, so words can't be encoded alone")
        self.special = [token["content"].lower().encode() for token in parts["added_tokens"]]
        self.merging = Tokenizer.from_str(json.dumps(parts | _MERGES_ONLY))
        sample = [token.removesuffix(suffix or "") for token in list(vocabulary)[:5000]]
        sample = [word for word in sample if word.isascii() and word.isalpha()] + ["Capital", "naïve"]
        self.any_case = self._encode(sample) == self._encode([word.lower() for word in sample])
        self.marks_apart = self._encode(["it, no.9) a-b"]) == self._encode(["it , no .9 ) a -b"])
        if not self.any_case or [x.ids for x in self.merging.encode_batch_fast([word.lower() for word in sample])] != [
                x.ids for x in self.tokenizer.encode_batch_fast(sample, add_special_tokens=False)]:
            self.merging = None

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only, from one call."""
        line = " ".join(words)
        plain = self.merging and line == line.lower() and unicodedata.is_normalized("NFC", line)
        encoded = (self.merging if plain else self.tokenizer).encode_batch_fast([line], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, "<u4")
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != len(words):  # a letter that becomes several characters in lower case, say
            return self._encode(words)
        raw, stops = ids.tobytes(), (stops * 4).tolist()
        return [raw[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not known yet."""
        missing = words - self.keys()
        if len(self) + len(missing) > MAX_WORDS:
            self.older, missing = dict(self), words
            self.clear()
        used_again = missing & self.older.keys()
        self.update(zip(used_again, map(self.older.__getitem__, used_again), strict=True))
        new = list(missing - used_again)
        ascii_letters = [word for word in new if word.isalpha()]
        if ascii_letters:
            self.update(zip(ascii_letters, self._encode_letters(b" ".join(ascii_letters).decode().split(" ")), strict=True))
        new = [word for word in new if not word.isalpha()]
        if not new:
            return
        texts = b" ".join(new).decode("utf-8").split(" ")
        stems = [text.rstrip(_MARKS) for text in texts]
        plain = [stem.isalpha() for stem in stems]
        letters = list({stem for stem, ok in zip(stems, plain, strict=True) if ok})
        ids = dict(zip(letters, self._encode_letters(letters), strict=True))
        rest = list({text[len(stem):] if ok else text for text, stem, ok in zip(texts, stems, plain, strict=True)})
        ids_of_rest = dict(zip(rest, self._encode(rest), strict=True))
        for word, text, stem, ok in zip(new, texts, stems, plain, strict=True):
            self[word] = ids[stem] + ids_of_rest[text[len(stem):]] if ok else ids_of_rest[text]

    def tokens(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text.  Marks are parted from the letters and digits before them, so that there are fewer words to learn."""
        folded = [self._folded((text or "").encode("utf-8", "replace")) for text in texts]
        split = [(_BEFORE_MARK.sub(b" ", text) if self.marks_apart else text).split() for text in folded]
        self.learn(set().union(*split))
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def words(self, texts: list[str | None]) -> list[list[bytes]]:
        """The words of every text, all of them learned."""
        split = [self._folded((text or "").encode("utf-8", "replace")).split() for text in texts]
        self.learn(set().union(*split))
        return split

    def _folded(self, text: bytes) -> bytes:
        """The text with A-Z in lower case, if that changes no token; capitals may tell a special token from plain text."""
        folded = text.lower() if self.any_case else text
        return text if any(token in folded for token in self.special) else folded


@functools.lru_cache(maxsize=2)
def word_ids(spec: str) -> WordIds:
    """One ``WordIds`` for each tokenizer and worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(spec)


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)
    pa.default_memory_pool().release_unused()  # the worker lives on, and later stages need the memory
