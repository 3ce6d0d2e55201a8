"""Alignment of two tokenizers' tokens on the same texts, and how often their ids go together."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, count, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .frames import shipped, written
from .hmm import frequent_level
from .recent import Recent
from .token_counts import groups

#: Characters of texts that are worked on together.
TOGETHER = 1 << 20
#: Characters that the tokenizers get at once.
ENCODED = 1 << 14
#: Words of a generation whose alignment a task remembers.
REMEMBERED = 250_000
#: Links of one group above which it is linked by distinct ids and their numbers.
LARGE_GROUP = 1 << 12


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: visible Latin-1 for itself, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokens:
    """Ids of a byte-level BPE (a JSON file of ``tokenizers``); special strings in a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        letter = byte_letters()
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in json.loads(definition)["model"]["vocab"].items():
            self.tokens[i] = bytes(map(letter.__getitem__, token))

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokens:
    """Ids of a SentencePiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        single = [re.fullmatch(r"<0x([0-9A-F]{2})>", p) for p in pieces]
        self.tokens = [bytes([int(m[1], 16)]) if m else p.replace("▁", " ").encode() for p, m in zip(pieces, single)]
        if any(" " in t.lstrip(b" ").decode("utf-8", "replace") for t in self.tokens):
            raise ValueError("the model has pieces that go on after a space, so that words can't be encoded one by one")
        # The library gives an empty text no space; inside a text, it stands alone.
        self.space = self.model.encode("x ")[len(self.model.encode("x")) :]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text with a space before it."""
        return [ids or self.space for ids in self.model.encode(texts, num_threads=1)]


def common_cuts(lengths_a: Iterable[int], lengths_b: Iterable[int]) -> tuple[list[int], list[int]]:
    """Where tokens of both lists end at the same byte, as positions in each list, with 0 first."""
    ends_a = dict(zip(accumulate(lengths_a), count(1)))
    ends_b = dict(zip(accumulate(lengths_b), count(1)))
    both = sorted(ends_a.keys() & ends_b.keys())
    return [0, *map(ends_a.__getitem__, both)], [0, *map(ends_b.__getitem__, both)]


def links(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs of ids that share a group, in order of groups: the group, both ids, and how often they are linked."""
    sizes_a, sizes_b = np.diff(cuts_a), np.diff(cuts_b)
    large = sizes_a * sizes_b > LARGE_GROUP
    # Each token of the first list meets a run of the second list's tokens, those of its group.
    run = np.repeat(np.where(large, 0, sizes_b), sizes_a)
    met = np.arange(run.sum()) + np.repeat(np.repeat(cuts_b[:-1], sizes_a) - np.cumsum(run) + run, run)
    group = np.repeat(np.repeat(np.arange(len(large)), sizes_a), run)
    found = [(group, np.repeat(a, run), b[met], np.ones(len(met), np.int64))]
    for g in np.flatnonzero(large):
        ids_a, n_a = np.unique(a[cuts_a[g] : cuts_a[g + 1]], return_counts=True)
        ids_b, n_b = np.unique(b[cuts_b[g] : cuts_b[g + 1]], return_counts=True)
        pairs = len(ids_a) * len(ids_b)
        found.append((np.full(pairs, g), np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)), np.outer(n_a, n_b).ravel()))
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.argsort(columns[0], kind="stable") if large.any() else slice(None)
    return tuple(c[order] for c in columns)


#: What is known of a word and the space before it: whether its tokens spell it, its groups as text, its numbers of
#: tokens and groups, and its linked pairs and their numbers as 64-bit integers.
Word = tuple[bool, str, tuple[int, int, int], bytes, bytes]
LOSSLESS, SPELLED, COUNTS, PAIRS, TIMES = map(itemgetter, range(5))


class Aligner:
    """Aligns texts, with a space before each, word by word.

    Neither tokenizer joins a word to the space after it, so tokens of both
    end there, and a word is aligned in the same way wherever it occurs.
    """

    between_words = re.compile(r"(?<=\S) ")

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteLevelTokens(definition), PieceTokens(model)
        self.lengths_a, self.lengths_b = ([*map(len, t.tokens)] for t in (self.a, self.b))
        ids = range(max(len(self.a.tokens), len(self.b.tokens)))
        self.decimal = [f"{i}{mark}" for mark in ",|;\n" for i in ids]
        self.words = Recent(self.align, REMEMBERED)

    def encode(self, words: list[str]) -> tuple[list[int], list[int]] | None:
        """The ids of all words in a row by both tokenizers, if their bytes are those of the words."""
        # White space at a word's end would join the space before the next word.
        ends = [i + 1 for i, w in enumerate(words) if not w or w[-1].isspace()]
        runs = [[f" {w}" for w in words[i:j]] for i, j in pairwise([0, *ends, len(words)])]
        texts = ["".join(chunk) for run in runs for chunk in groups(run, ENCODED)]
        ids = [*chain.from_iterable(self.a(texts))], [*chain.from_iterable(self.b([t[1:] for t in texts]))]
        whole = "".join(texts).encode()
        both = zip((self.a, self.b), ids)
        return ids if all(b"".join(map(t.tokens.__getitem__, x)) == whole for t, x in both) else None

    def align(self, words: list[str]) -> list[Word]:
        """Align many words at once, as one long text; a word whose bytes get lost has no tokens."""
        found = self.encode(words)
        if not found:
            if len(words) == 1:
                return [(False, "", (0, 0, 0), b"", b"")]
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:])
        a, b = found
        cuts_a, cuts_b = common_cuts(map(self.lengths_a.__getitem__, a), map(self.lengths_b.__getitem__, b))
        a, b, cuts_a, cuts_b = (np.fromiter(x, np.int64, len(x)) for x in (a, b, cuts_a, cuts_b))
        group, ids_a, ids_b, times = links(a, b, cuts_a, cuts_b)
        pairs, times = (ids_a * len(self.b.tokens) + ids_b).tobytes(), times.tobytes()
        # Both tokenizers end a token at each word's end, so these are ends of groups too.
        group_ends = np.append(0, np.cumsum(np.array(self.lengths_a)[a]))[cuts_a]
        last = np.searchsorted(group_ends, np.cumsum([len(w.encode()) + 1 for w in words]))
        spelled = self.spell(a, b, cuts_a, cuts_b, last)
        link = (8 * np.searchsorted(group, last)).tolist()
        counts = np.diff(np.array([cuts_a[last], cuts_b[last], last]), prepend=0).T.tolist()
        made, i = [], 0
        for groups_, n, j in zip(spelled, counts, link):
            made.append((True, groups_, tuple(n), pairs[i:j], times[i:j]))
            i = j
        return made

    def spell(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, last: np.ndarray) -> list[str]:
        """Each word's groups as decimal ids, ``a1,a2|b1;a3|b2,b3``; ``last`` has the number of groups up to its end."""
        comma, bar, semicolon, line = (i * len(self.decimal) // 4 for i in range(4))
        after_a, after_b = np.full(len(a), comma), np.full(len(b), comma)
        after_a[cuts_a[1:] - 1], after_b[cuts_b[1:] - 1] = bar, semicolon
        after_b[cuts_b[last] - 1] = line
        made = np.empty(len(a) + len(b), np.int64)
        made[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a + after_a
        made[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = b + after_b
        return "".join(map(self.decimal.__getitem__, made.tolist())).split("\n")

    def __call__(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's groups, spelled out, and its numbers of tokens and groups; then all distinct linked pairs
        of         of a text in three arrays: the text's place, the pair (the first id in the upper 32 bits), and how often it
        is linked."""
        split = [self.between_words.split(t) if t else [] for t in texts]
        words = list(set(chain.from_iterable(split)))
        known = self.words(set(words))
        found = [known[w] for w in words]
        place = {w: i for i, w in enumerate(words)}
        if not all(map(LOSSLESS, found)):
            split = [ws if all(map(LOSSLESS, map(known.__getitem__, ws))) else [] for ws in split]
        spelled = [";".join(map(SPELLED, map(known.__getitem__, ws))) for ws in split]

        # How often each text holds each word, then the pairs of that word.
        owner = np.repeat(np.arange(len(texts)), [*map(len, split)])
        at = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int64, len(owner))
        keys, n = np.unique(owner * len(words) + at, return_counts=True)
        owner, at = np.divmod(keys, max(len(words), 1))
        counts = np.zeros((len(texts), 3), np.int64)
        np.add.at(counts, owner, np.array([*map(COUNTS, found)], np.int64).reshape(-1, 3)[at] * n[:, None])
        pairs, times = (np.frombuffer(b"".join(map(field, found)), np.int64) for field in (PAIRS, TIMES))
        sizes = np.array([*map(len, map(PAIRS, found))], np.int64) // 8
        run = sizes[at]
        source = np.arange(run.sum()) + np.repeat((np.cumsum(sizes) - sizes)[at] - np.cumsum(run) + run, run)
        span = len(self.a.tokens) * len(self.b.tokens)
        keys, times = np.repeat(owner, run) * span + pairs[source], times[source] * np.repeat(n, run)
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, times = keys[first], np.add.reduceat(times, first) if len(first) else times
        owner, pair = np.divmod(keys, span)
        a, b = np.divmod(pair, len(self.b.tokens))
        return spelled, counts, owner, a << 32 | b, times


def align(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every document.

    ``byte_level_path`` is a byte-level BPE as a JSON file of ``tokenizers``,
    ``piece_path`` a SentencePiece model; both lie on the driver and reach
    the executors as broadcasts of fixed size. Both see the text with a space
    before it, without special tokens. The bytes at which tokens of both end
    cut them into groups; all pairs of tokens in a group are linked.

    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups,
    groups (decimal ids, ``a1,a2|b1;a3|b2,b3``), pairs (distinct linked ids,
    the first in the upper 32 bits) and times (how often each is linked). A
    null or empty text, and one that a tokenizer can't spell, has no tokens.
    Repeated rows and null ids are kept as they are, other columns are
    ignored, and an empty table gives an empty result.
    """
    shared = shipped(docs, (Path(byte_level_path).read_text("utf-8"), Path(piece_path).read_bytes()))

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared())
        for batch in batches:
            at = 0
            for texts in groups(batch.column(1).to_pylist(), TOGETHER):
                spelled, counts, owner, pairs, times = aligner(texts)
                ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
                lists = (pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs, times))
                columns = [batch.column(0).slice(at, len(texts)), *map(pa.array, counts.T.copy()), pa.array(spelled, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, *lists], names)
                at += len(texts)

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
    names = [c.split()[0] for c in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return texts.mapInArrow(worker, schema)


def rate_links(aligned: DataFrame, most: int = 1 << 20) -> DataFrame:
    """Rate each document's links by the number of documents that hold the same pair.

    ``aligned`` has the columns pairs and times of ``align``; they are
    replaced by n_links, count_sum (over the links, the number of documents
    with that pair) and n_best (links whose number is the highest that their
    first id has with any other, ties included).

    The ``most`` widest spread pairs are broadcast. Rarer ones are joined by
    a shuffle; none of them is in many documents, so no key is hot.
    """
    numbered = written(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = numbered.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    counts = written(counts.withColumn("level", F.floor(8 * F.log2("count")).cast("int")))
    cut = frequent_level(counts, most)
    # One row for each id of the first vocabulary.
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("best"))
    frequent = counts.where(F.col("level") >= cut).orderBy("pair").select("pair", "count").toPandas()
    highest = best.toPandas()
    table = np.zeros(int(highest["a"].max()) + 1 if len(highest) else 1, np.int64)
    table[highest["a"]] = highest["best"]
    shared = shipped(aligned, (frequent["pair"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64), table))

    others = [f for f in numbered.schema.fields if f.name not in ("pairs", "times")]
    sums = "n_links long, count_sum long, n_best long, rare_pairs array<long>, rare_times array<long>"
    names = [*(f.name for f in others), *(c.split()[0] for c in sums.split(", "))]

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count_of, best_of = shared()
        for batch in batches:
            lists = batch.column(batch.num_columns - 2)
            pairs, times = (batch.column(batch.num_columns - i).flatten().to_numpy() for i in (2, 1))
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            count = np.where(found, count_of[at], 0) if len(known) else np.zeros(len(pairs), np.int64)
            is_best = found & (count == best_of[pairs >> 32])
            made = []
            for values in (times, times * count, times * is_best):
                total = np.append(0, np.cumsum(values))[ends]
                made.append(pa.array(np.diff(total)))
            rare_ends = pa.array(np.searchsorted(owner[~found], np.arange(batch.num_rows + 1)), pa.int32())
            made += [pa.ListArray.from_arrays(rare_ends, pa.array(x[~found])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *made], names)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), sums])
    rated = numbered.select(*(f.name for f in others), "pairs", "times").mapInArrow(worker, schema)
    if counts.where(F.col("level") < cut).isEmpty():
        return rated.drop("row", "rare_pairs", "rare_times")
    rare = rated.select("row", F.explode(F.arrays_zip("rare_pairs", "rare_times")).alias("r"))
    rare = rare.select("row", F.col("r.rare_pairs").alias("pair"), F.col("r.rare_times").alias("times"))
    more = (
        rare.join(counts.where(F.col("level") < cut), "pair")
        .join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a"))
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.col("count")).alias("more_sum"),
            F.sum(F.when(F.col("count") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        )
    )
    joined = rated.drop("rare_pairs", "rare_times").join(more, "row", "left")
    added = {c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in (("count_sum", "more_sum"), ("n_best", "more_best"))}
    return joined.withColumns(added).drop("row", "more_sum", "more_best")
