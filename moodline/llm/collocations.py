"""Phrase collocations: word sequences that occur more often than their parts suggest."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators.topk import top_k_per_group

from .frames import shipped, written
from .hmm import frequent_level

#: Characters that end a piece of text; no phrase goes across them.
ENDS = ".,;:!?\n\v\f\r"
#: Word occurrences that a task counts together, distinct words it remembers, and characters split at once.
TOGETHER, REMEMBERED, PART = 1 << 20, 1 << 18, 1 << 20
#: Groups in which single words are counted.
WORD_GROUPS = 1 << 10
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


class WordIds(dict):
    """Numbers for words from 1 on, alike for A-Z and a-z; ends of pieces are 0."""

    def __init__(self):
        super().__init__(dict.fromkeys(ENDS, 0))
        self.words: list[str | None] = [None]
        self.hashes = [0]

    def __missing__(self, word: str) -> int:
        lower = word.translate(LOWER)
        if lower == word:
            self.words.append(word)
            self.hashes.append(crc32(word.encode("utf-8", "surrogatepass")))
            self[word] = len(self.words) - 1
        else:
            self[word] = self[lower]
        return self[word]


class SuffixCounter:
    """Counts the suffixes of pieces, each cut after ``depth`` words: the leaves of a truncated suffix tree.

    A leaf is dealt to one of ``n_groups`` groups by its first word, and by one
    more word for each hot word it begins with: its prefix.
    """

    token = re.compile(rf"[{ENDS}]|[^ \t{ENDS}]+")
    gap = re.compile(rf"[ \t{ENDS}]")

    def __init__(self, depth: int, n_groups: int, hot: dict[str, list[str]]):
        self.depth, self.n_groups, self.hot = depth, n_groups, hot
        self.ids, self.texts, self.held = WordIds(), {}, 0

    def add(self, lang: str, text: str) -> None:
        texts, at = self.texts.setdefault(lang, []), 0
        while at < len(text):
            cut = self.gap.search(text, at + PART)
            end = cut.start() if cut else len(text)
            found = self.token.findall(text, at, end)
            texts.append(np.fromiter(map(self.ids.__getitem__, found), np.int32, len(found)))
            self.held += len(found)
            at = end
        texts.append(np.zeros(1, np.int32))

    def leaves(self) -> Iterator[pa.RecordBatch]:
        """What has been added since the last call, a row for all leaves of a language, a group and a length of prefix."""
        words = pa.array(self.ids.words, pa.string())
        for lang, texts in self.texts.items():
            stream = np.concatenate([*texts, np.zeros(self.depth, np.int32)]).astype(np.int64)
            at = np.flatnonzero(stream)
            columns = [stream[at]]
            for k in range(1, self.depth):
                columns.append(np.where(columns[-1] != 0, stream[at + k], 0))
            key, size = columns[0], len(words)
            for k, column in enumerate(columns[1:], 1):
                if size ** (k + 1) >= 2**63:
                    key = np.unique(key, return_inverse=True)[1]
                key = key * size + column
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            columns = [c[first] for c in columns]

            hot = np.zeros(size, bool)
            hot[[self.ids[w] for w in self.hot.get(lang, []) if w in self.ids]] = True
            hashes = np.array(self.ids.hashes, np.uint64)
            prefix, longer, group = np.ones(len(first), np.int64), hot[columns[0]], hashes[columns[0]]
            for column in columns[1:]:
                group = np.where(longer, group * np.uint64(0x9E3779B97F4A7C15) + hashes[column], group)
                prefix += longer
                longer &= hot[column]
            group = ((group ^ group >> np.uint64(32)) % np.uint64(self.n_groups)).astype(np.int64)

            order = np.lexsort((prefix, group))
            place = group[order] * (self.depth + 1) + prefix[order]
            begin = np.flatnonzero(np.diff(place, prepend=-1))
            ends = pa.array(np.append(begin, len(place)), pa.int32())
            parts = [words.take(pa.array(c[order])) for c in columns]
            phrases = pa.ListArray.from_arrays(ends, pc.binary_join_element_wise(*parts, " ", null_handling="skip"))
            made = [pa.array([lang] * len(begin)), *(pa.array(x[order][begin]) for x in (group, prefix))]
            made += [pc.binary_join(phrases, "\n"), pa.ListArray.from_arrays(ends, pa.array(n[order]))]
            for i in range(0, len(begin), 1 << 10):
                yield pa.RecordBatch.from_arrays([c.slice(i, 1 << 10) for c in made], LEAVES.names)
        self.texts, self.held = {}, 0
        if len(self.ids.words) > REMEMBERED:
            self.ids = WordIds()


#: Leaves on their way from the task that counted them to their group: phrases one to a line, and their counts.
LEAVES = pa.schema(
    {"lang": pa.string(), "group": pa.int64(), "prefix": pa.int64(), "phrases": pa.string(), "counts": pa.list_(pa.int64())}
)


def summed(phrases: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[pa.ChunkedArray, pa.ChunkedArray]:
    """Each distinct phrase with the sum of its counts."""
    table = pa.table({"phrase": phrases, "count": counts}).group_by("phrase", use_threads=False).aggregate([("count", "sum")])
    return table["phrase"], table["count_sum"]


class Subtree:
    """The suffixes of one language that share a prefix of hot words, or that begin with a word that isn't hot."""

    def __init__(self):
        self.leaves: list[pa.Table] = []
        self.held = self.distinct = 0

    def add(self, phrases: str, counts: pa.Array) -> None:
        lines = pc.split_pattern(pa.array([phrases]), "\n").flatten()
        self.leaves.append(pa.table({"phrase": lines, "count": counts}))
        self.held += len(lines)
        if self.held > 2 * self.distinct + TOGETHER:
            self.combine()

    def combine(self) -> pa.Table:
        """The leaves with their totals, each once."""
        table = pa.concat_tables(self.leaves)
        self.leaves = [pa.table(dict(zip(("phrase", "count"), summed(*table.columns))))]
        self.held = self.distinct = len(self.leaves[0])
        return self.leaves[0]

    def nodes(self, depth: int, first: int) -> Iterator[tuple[int, pa.ChunkedArray, pa.ChunkedArray]]:
        """From ``first`` words down to ``depth``: the phrases of the nodes and the totals of the leaves below them."""
        leaves = self.combine()
        n_words = pc.add(pc.count_substring(leaves["phrase"], " "), 1)
        for k in range(first, depth + 1):
            below = leaves.filter(pc.greater_equal(n_words, k))
            if k < depth:
                phrases = pc.replace_substring_regex(below["phrase"], rf"^((?:[^ ]+ ){{{k - 1}}}[^ ]+) (?s:.*)$", r"\1")
                yield k, *summed(phrases, below["count"])
            else:
                yield k, *below.columns


def phrase_totals(
    docs: DataFrame, depth: int, first: int, least: int, n_groups: int, hot: dict[str, list[str]]
) -> DataFrame:
    """(lang, phrase, split, count) of phrases of ``first`` to ``depth`` words.

    Each group of prefixes builds its subtrees by itself. A phrase that is
    shorter than its prefix is ``split`` over several groups, and its counts
    are still to be added; of the others, those counted less than ``least``
    times are left out.
    """
    shared = shipped(docs, (depth, n_groups, hot))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = SuffixCounter(*shared())
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                counter.add(lang, text)
                if counter.held >= TOGETHER:
                    yield from counter.leaves()
        yield from counter.leaves()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtrees: dict[tuple[str, int], Subtree] = {}
        for batch in batches:
            lang, _, prefix, phrases, counts = batch.columns
            for i in range(batch.num_rows):
                subtree = subtrees.setdefault((lang[i].as_py(), prefix[i].as_py()), Subtree())
                subtree.add(phrases[i].as_py(), counts[i].values)
        for (lang, prefix), subtree in subtrees.items():
            for k, phrase, total in subtree.nodes(depth, first):
                found = pa.table({"phrase": phrase, "count": total})
                if k >= prefix:
                    found = found.filter(pc.greater_equal(found["count"], least))
                for part in found.combine_chunks().to_batches(1 << 16):
                    both = (pa.array([x] * len(part)) for x in (lang, k < prefix))
                    yield pa.RecordBatch.from_arrays([*both, *part.columns], ["lang", "split", "phrase", "count"])

    build.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text").cast("string"), F.lit("")))
    leaves = texts.mapInArrow(count, "lang string, group long, prefix long, phrases string, counts array<long>")
    return leaves.groupBy("group").applyInArrow(build, "lang string, split boolean, phrase string, count long")


def first_words(phrase: str, n: int | str) -> str:
    return f"substring_index({phrase}, ' ', {n})"


def phrase_counts(docs: DataFrame, words: DataFrame, max_words: int, least: int, budget: int) -> DataFrame:
    """(lang, phrase, count) of every phrase of 2 to ``max_words`` words that occurs ``least`` times or more.

    The suffix tree is cut into subtrees by prefix, so that a group of
    prefixes has about ``budget`` suffixes at most: a word with more than
    that is extended by the word after it, and again where that is as
    frequent. A phrase is no more frequent than its words, so word counts
    suffice to plan this. Each group then sums its own leaves to the totals of
    the nodes above them. Only nodes above an extended prefix lie in several
    groups and are summed once more.
    """
    total = words.agg(F.sum("count")).first()[0] or 0
    budget = max(budget, total // 50_000)
    hot: dict[str, list[str]] = {}
    for r in words.where(F.col("count") > budget).select("lang", "phrase").collect():
        hot.setdefault(r["lang"], []).append(r["phrase"])

    kept = written(phrase_totals(docs, max_words, 2, least, total // budget + 1, hot))
    joined = kept.where("split").groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return kept.where("not split").drop("split").unionByName(joined)


def looked_up(parts: DataFrame, counts: DataFrame, cut: int, part: str, name: str) -> DataFrame:
    """Add the count of the phrase in column ``part`` as column ``name``.

    The counts at level ``cut`` or above, a bounded number, are broadcast. A
    rarer phrase is part of few others, so the shuffle for the rest has no hot key.
    """
    table = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name), "level")
    frequent, rare = (table.where(c).drop("level") for c in (F.col("level") >= cut, F.col("level") < cut))
    on = ["lang", part]
    frequent = F.broadcast(frequent)
    return parts.join(frequent, on).unionByName(parts.join(frequent, on, "left_anti").join(rare, on))


def mine(
    docs: DataFrame,
    max_words: int = 3,
    least: int = 10,
    absorbed: int = 50,
    top: int = 2000,
    budget: int = 1 << 20,
    most_broadcast: int = 1 << 17,
) -> DataFrame:
    """The strongest phrases of each language in ``docs`` (text, lang).

    A-Z count as lower case. Punctuation and line breaks cut a text into
    pieces, and spaces or tabs cut these into words. A phrase is a run of 2 to
    ``max_words`` words within a piece that occurs at least ``least`` times.
    Its score is the lowest of ``floor(1000000 * a * a / (l * r))`` over the
    places where it can be cut in two; a, l and r count the phrase and both
    parts. A phrase is left out if a longer one that holds it occurs in at
    least ``absorbed`` percent as many places.

    Returns the first ``top`` phrases of each language: lang, rank, phrase, a,
    l, r, n (all words of the language) and score; ties go to the higher a,
    then to the phrase that sorts first. A null language is ``und``, a null
    text empty; repeated rows count each, other columns are ignored, and a
    table without phrases gives an empty result.
    """
    words = written(phrase_totals(docs, 1, 1, 1, WORD_GROUPS, {}).drop("split"))
    phrases = phrase_counts(docs, words, max_words, least, budget)
    counts = phrases.unionByName(words.where(F.col("count") >= least))
    counts = written(counts.withColumn("level", F.floor(8 * F.log2("count")).cast("int")))
    cut = frequent_level(counts, most_broadcast)
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    places = F.explode(F.expr("sequence(1, size(words) - 1)"))
    halves = phrases.select("lang", "phrase", "a", places.alias("k")).select(
        "*",
        F.expr(first_words("phrase", "k")).alias("left"),
    )
    halves = halves.withColumn("right", F.expr("substr(phrase, length(left) + 2)"))
    both = looked_up(looked_up(halves, counts, cut, "left", "l"), counts, cut, "right", "r")
    wide = "cast({} as decimal(15, 0))".format
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    scored = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> "
        "transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )
    held = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
    longest = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = (
        scored.join(longest, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    first = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "phrase")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
