"""Letter n-grams of texts as arrays, and tables to look them up in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import regex

#: Stands for every character that is no letter, and for the time before a word.
BOUNDARY = 32
#: Characters of one text that are looked at together; longer texts come in parts, cut between words.
PART = 1 << 20


def parts(text: str) -> Iterator[str]:
    """The whole text in order, in parts of bounded length."""
    at = 0
    while at < len(text):
        end = at + PART
        if end < len(text):
            cut = text.rfind(" ", at, end)
            end = cut + 1 if cut > at else end
        yield text[at:end]
        at = end


class LetterGrams:
    """Turns text into the n-grams that end at each letter, and at each word's end.

    Case is ignored. An n-gram reaches back to the start of its word only, so
    the first ones of a word begin with boundaries.
    """

    def __init__(self, order: int):
        self.order = order
        self.letter = np.zeros(0x110000, bool)
        every = "".join(map(chr, range(0xD800))) + "" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
        for run in regex.finditer(r"\p{L}+", every):
            self.letter[slice(*run.span())] = True

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams as rows of code points, and for each the number of its word (from 0)."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = self.letter[codes]
        codes = np.where(letter, codes, np.uint32(BOUNDARY))
        at = np.arange(len(codes))
        in_word = at - np.maximum.accumulate(np.where(letter, 0, at))
        # A word's end looks back over the word.
        ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
        in_word[ends] = in_word[ends - 1] + 1
        used = np.flatnonzero(in_word)
        grams = np.full((len(used), self.order), BOUNDARY, np.uint32)
        grams[:, -1] = codes[used]
        for back in range(1, self.order):
            grams[:, -1 - back] = np.where(in_word[used] > back - 1, codes[used - back], BOUNDARY) if back > 1 else codes[used - 1]
        words = np.cumsum(in_word[used] == 1) - 1
        return grams, words


def hashes(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    h = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        h = (h ^ column) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h * np.uint64(0xD6E8FEB86659FD93)


def as_strings(grams: np.ndarray) -> np.ndarray:
    """Rows of code points as strings."""
    return np.ascontiguousarray(grams).view(f"<U{grams.shape[1]}").ravel()


def as_grams(strings: list[str]) -> np.ndarray:
    """Strings of equal length as rows of code points."""
    codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.reshape(len(strings), len(strings[0]) if strings else 0)


class GramTable:
    """Values by n-gram, for lookups of whole arrays: open addressing by the hash's top bits."""

    def __init__(self, grams: np.ndarray, values: np.ndarray, default):
        keys = hashes(grams)
        bits = max(4, (4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.zeros(1 << bits, np.int32)
        self.values = np.vstack([np.full((1, *values.shape[1:]), default, values.dtype), values]) if values.ndim > 1 else np.append(values.dtype.type(default), values)
        left, self.probes = np.arange(len(keys)), 0
        while len(left):
            at = self.place(keys[left], self.probes)
            free = np.flatnonzero(self.rows[at] == 0)
            _, first = np.unique(at[free], return_index=True)
            put = free[first]
            self.keys[at[put]], self.rows[at[put]] = keys[left[put]], left[put] + 1
            left = np.delete(left, put)
            self.probes += 1

    def place(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return ((keys >> self.shift).astype(np.int64) + probe) & self.mask

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Each n-gram's row in ``values``; 0, the default, for those the table lacks."""
        keys = hashes(grams)
        at = self.place(keys, 0)
        found = np.where(self.keys[at] == keys, self.rows[at], 0)
        open_ = np.flatnonzero((found == 0) & (self.rows[at] != 0))
        for probe in range(1, self.probes):
            if not len(open_):
                break
            at = self.place(keys[open_], probe)
            found[open_] = np.where(self.keys[at] == keys[open_], self.rows[at], 0)
            open_ = open_[(found[open_] == 0) & (self.rows[at] != 0)]
        return found
