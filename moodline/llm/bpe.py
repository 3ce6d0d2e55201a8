"""Byte-level BPE: texts to token ids and back, with the vocabulary of a rank file."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import shipped
from .recent import Recent

#: Pre-tokens of a generation that an encoder remembers between texts.
REMEMBERED = 150_000

#: Unicode white space, as the inside of a character set.
SPACES = r"\t-\r \x85\xa0  -     　"


def _ranges(category: str, end: int) -> str:
    """A Unicode category's characters below ``end`` as the inside of a character set."""
    every = "".join(map(chr, chain(range(min(end, 0xD800)), range(0xE000, end))))
    runs = (m.span() for m in regex.finditer(rf"\p{{{category}}}+", every))
    return "".join(f"{re.escape(every[i])}-{re.escape(every[j - 1])}" for i, j in runs)


class Splitter:
    """Splits a text into pre-tokens: contractions, letters, digits, other marks, white space.

    Letters, digits and marks take one space before them along. The sets of
    letters and digits are spelled out for the standard library's matcher,
    which looks a character up in one step only if its sets end at U+FFFF;
    texts with characters beyond that get a pattern of their own.
    """

    def __init__(self):
        self.common, self.full = (self.pattern(end).findall for end in (0x10000, 0x110000))
        self.beyond = re.compile("[\U00010000-\U0010ffff]").search

    @staticmethod
    def pattern(end: int) -> re.Pattern:
        letters, digits = _ranges("L", end), _ranges("N", end)
        return re.compile(
            rf" ?[{letters}]+| ?[{digits}]+|'(?:[stmd]|re|ve|ll)| ?[^{SPACES}{letters}{digits}]+"
            rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
        )

    def __call__(self, text: str) -> list[str]:
        return self.full(text) if self.beyond(text) else self.common(text)


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys, n slots, one probe.

    Keys fall into small groups; for each group, largest first, a displacement
    is searched that sends its keys to free slots. A group of one key takes
    the next free slot and notes it as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.seeds = [0] * (self.n // 3 + 1)
        groups: dict[int, list[bytes]] = {}
        for key in keys:
            groups.setdefault(xxhash.xxh3_64_intdigest(key) % len(self.seeds), []).append(key)
        self.keys: list[bytes | None] = [None] * self.n
        free = 0
        for g in sorted(groups, key=lambda g: -len(groups[g])):
            if len(groups[g]) == 1:
                free = self.keys.index(None, free)
                self.seeds[g], self.keys[free] = ~free, groups[g][0]
                continue
            hashes = [xxhash.xxh3_64_intdigest(k) for k in groups[g]]
            seed = 0
            while True:
                slots = {self.slot(h, seed) for h in hashes}
                if len(slots) == len(hashes) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[g] = seed
            for k, h in zip(groups[g], hashes):
                self.keys[self.slot(h, seed)] = k

    def slot(self, h: int, seed: int) -> int:
        if seed < 0:
            return ~seed
        h = (h ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        return (h >> 32) * self.n >> 32

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 for a string that is no key."""
        h = xxhash.xxh3_64_intdigest(key)
        at = self.slot(h, self.seeds[h % len(self.seeds)])
        return at if self.keys[at] == key else -1


class Vocabulary:
    """Token ids by their bytes, and the bytes by id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.decimal = list(map(str, range(len(self.tokens))))
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks[k] for k in self.whole.keys]
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.merges: dict[int, int] = {}
        for token, i in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left << 32 | right] = i

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(i) for t, i in (line.split() for line in lines if line.strip())})

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one pre-token: itself if it is a token, else merged from its bytes."""
        at = self.whole.find(piece)
        return [self.ids[at]] if at >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals.

        The parts form a linked list and the possible merges a heap, so a
        piece of any length takes n log n steps.
        """
        find, ids, n = self.merges.get, [self.single[b] for b in piece], len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # What each part would become together with the next one.
        offers = [find(ids[i] << 32 | ids[i + 1]) for i in range(n - 1)]
        offers.append(None)
        # A possible merge is one number: the merged token's rank, then the place of its left part.
        heap = [m * n + i for i, m in enumerate(offers) if m is not None]
        heapify(heap)
        while heap:
            merged, i = divmod(heappop(heap), n)
            if offers[i] != merged:
                continue
            j = after[i]
            ids[i], ids[j], offers[i], offers[j] = merged, -1, None, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                offers[i] = m = find(merged << 32 | ids[k])
                if m is not None:
                    heappush(heap, m * n + i)
            h = before[i]
            if h >= 0:
                offers[h] = m = find(ids[h] << 32 | merged)
                if m is not None:
                    heappush(heap, m * n + h)
        return [i for i in ids if i >= 0]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Encoder:
    """Encodes texts and remembers the ids of the pre-tokens it has met lately."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = Splitter()
        self.met = Recent(self.encode, REMEMBERED)

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Each pre-token's ids as 32-bit numbers, which take less memory than a list."""
        return [array("i", self.vocabulary.encode(piece.encode())).tobytes() for piece in pieces]

    def __call__(self, text: str) -> list[int]:
        pieces = self.split(text)
        return array("i", b"".join(map(self.met(set(pieces)).__getitem__, pieces))).tolist()


def _mapped(docs: DataFrame, vocabulary_path: str, make: Callable, schema: str) -> DataFrame:
    """Encode each document and let ``make`` turn (ids, vocabulary) into the further columns."""
    shared = shipped(docs, Vocabulary.load(vocabulary_path))
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    names, types = zip(*(c.split() for c in schema.split(", ")))

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = [make(encoder(t.as_py() or ""), encoder.vocabulary) for t in part.column(1)]
                columns = [pa.array(c, kinds[t]) for c, t in zip(zip(*made), types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        worker, f"doc_id long, {schema}"
    )


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document.

    ``vocabulary_path`` is a rank file on the driver; it reaches the executors
    as a broadcast of fixed size. No special tokens are recognised. A null or
    empty text has no ids; repeated rows and null ids are kept as they are,
    other columns are ignored.
    """
    return _mapped(
        docs,
        vocabulary_path,
        lambda ids, _: (len(ids), ids),
        "n_tokens long, ids array<int>",
    )


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encode`` with a further column decoded_sha256, the digest of the bytes that the ids decode to."""
    return _mapped(
        docs,
        vocabulary_path,
        lambda ids, vocabulary: (len(ids), ids, sha256(vocabulary.decode(ids)).hexdigest()),
        "n_tokens long, ids array<int>, decoded_sha256 string",
    )


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); bytes that are not UTF-8 become U+FFFD, null ids an empty text."""
    shared = shipped(encoded, Vocabulary.load(vocabulary_path))

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared()
        for batch in batches:
            texts = [vocabulary.decode(x.as_py() or []).decode("utf-8", "replace") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(worker, "doc_id long, text string")


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space), decoded_sha256 (of the decoded bytes). Rules as for ``encode``.
    An empty table gives an empty result.
    """

    def digests(ids: list[int], vocabulary: Vocabulary) -> tuple[int, str, str]:
        decimal = " ".join(map(vocabulary.decimal.__getitem__, ids))
        return len(ids), sha256(decimal.encode()).hexdigest(), sha256(vocabulary.decode(ids)).hexdigest()

    return _mapped(docs, vocabulary_path, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


