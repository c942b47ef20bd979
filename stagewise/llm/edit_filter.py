"""Which words may be one edit away from a vocabulary: hashes of edited words, probed in Bloom filters.

Words are bytes of Latin letters.  The hash of a word is a polynomial in its letters, so that of an
edited word follows from it without writing the word.  Every word length has a filter of its own, made of blocks of 64 bits;
a word sets ``BITS`` bits in one block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The letters that words are made of, in order of their code points.
LETTERS = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint8)
BITS = 4
WORDS_IN_BLOCK = 3
#: Edits that are held in memory at once.
EDITS_AT_ONCE = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_ORDER = np.zeros(256, np.int64)
_ORDER[LETTERS] = np.arange(len(LETTERS))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, np.uint64))


def polynomial(letters: np.ndarray) -> np.ndarray:
    """The hash of every row of ``letters``, before it is mixed."""
    return letters.astype(np.uint64) @ _powers(letters.shape[1])


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` parts of the vocabulary a mixed hash belongs to."""
    return (hashes & np.uint64(0xFFFF)).astype(np.int64) * parts >> 16


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that a word sets in its block."""
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(16 + 6 * i) & np.uint64(63))
    return bits


@dataclass(frozen=True)
class Layout:
    """For each word length, the first block of its filter and how many it has."""

    first: dict[int, int]
    blocks: dict[int, int]

    @staticmethod
    def of(words: dict[int, int], parts: int) -> Layout:
        """Room for ``words`` of each length, dealt to ``parts`` equal parts."""
        blocks = {length: 1 + n // (WORDS_IN_BLOCK * parts) for length, n in sorted(words.items())}
        ends = np.cumsum([0, *blocks.values()]).tolist()
        return Layout(dict(zip(blocks, ends, strict=False)), blocks)

    @property
    def size(self) -> int:
        return sum(self.blocks.values())

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words of one ``length`` with these mixed hashes."""
        block = ((hashes >> np.uint64(40)) * np.uint64(self.blocks[length]) >> np.uint64(24)).astype(np.int64)
        return self.first[length] + block, _bits(hashes)


def by_length(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words of each length as a table of letters, with their places in ``words``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [(np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), -1), rows)
            for rows in (np.flatnonzero(lengths == n) for n in np.unique(lengths[lengths > 0]))]


class EditProbe:
    """Tells which edits of a word may be in the part ``part`` of the vocabulary whose filters are ``blocks``."""

    def __init__(self, layout: Layout, blocks: np.ndarray, part: int, parts: int) -> None:
        self.layout, self.blocks, self.part, self.parts = layout, blocks, part, parts

    def _known(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if length not in self.layout.blocks:
            return np.zeros(0, np.int64)
        hashes = mixed(hashes)
        block, bits = self.layout.places(length, hashes)
        return np.flatnonzero((self.blocks[block] & bits == bits) & (part_of(hashes, self.parts) == self.part))

    def edits(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, position and new letter (0: none, the old one is deleted) of edits that may be known words.

        Only deletions and replacements by an earlier letter are tried: of two words one edit
        apart, one leads to the other by these.  In a row of equal letters only the first is deleted.
        """
        found = []
        width = max(1, EDITS_AT_ONCE // (letters.shape[1] * len(LETTERS)))
        for start in range(0, len(letters), width):
            for row, at, new in self._portion(letters[start:start + width]):
                found.append((row + start, at, new))
        return tuple(np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*found, strict=True))

    def _portion(self, letters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        count, length = letters.shape
        powers, whole = _powers(length), polynomial(letters)
        earlier = _ORDER[letters].ravel()
        cell = np.repeat(np.arange(count * length), earlier)
        new = LETTERS[np.arange(len(cell)) - np.repeat(np.cumsum(earlier) - earlier, earlier)]
        row, at = np.divmod(cell, length)
        change = (new.astype(np.uint64) - letters.ravel()[cell].astype(np.uint64)) * powers[at]
        replaced = self._known(length, whole[row] + change)

        ahead = np.cumsum(letters * powers, axis=1, dtype=np.uint64)  # up to and including each letter
        shorter = ahead - letters * powers + (whole[:, None] - ahead) * _INVERSE
        once = np.ones(letters.shape, bool)
        once[:, 1:] = letters[:, 1:] != letters[:, :-1]
        cut = np.flatnonzero(once)
        deleted = cut[self._known(length - 1, shorter.ravel()[cut])]
        return [(row[replaced], at[replaced], new[replaced].astype(np.int64)),
                (*np.divmod(deleted, length), np.zeros(len(deleted), np.int64))]
