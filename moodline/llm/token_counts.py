"""Token counts of texts of any length, as a tokenizer's own library gives them for the whole text."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer, processors

from .frames import shipped
from .recent import Recent

#: Characters of texts whose words are looked up together.
TOGETHER = 1 << 20
#: Words of a generation whose number of tokens a task remembers, and the most characters of such a word.
REMEMBERED, LONGEST = 500_000, 64
#: White space as split patterns see it; Python's ``\s`` has four control characters more.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it, or the white space at a text's end.
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Characters of a huge text that are encoded at once, and those that neighbouring chunks share at first.
CHUNK, OVERLAP = 1 << 16, 256
#: Characters after a pre-token that can decide where it ends.
LOOKAHEAD = 3


def groups(texts: list[str], size: int) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def ends_tokens_at_words(definition: dict) -> bool:
    """Whether a tokenizer always ends a token where white space follows a word, so that words can be counted one by one.

    The split pattern of byte-level tokenizers does so. Special strings that
    hold or take in white space, or look at what is around them, could not.
    """
    split = definition.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
    return (
        plain
        and not definition.get("normalizer")
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in definition["added_tokens"]
        )
    )


class TokenCounter:
    """Counts tokens, word by word where the tokenizer allows it, as most words of a text have been met before.

    Texts or words above ``chunk`` characters are encoded in overlapping
    chunks. A tokenizer first splits a text into pre-tokens, from left to right, and
    encodes each by itself. Where a pre-token begins at the same place in two
    chunks, both go on alike from there, so their tokens can be spliced at
    that place. It must lie far enough from the later chunk's start and from
    the earlier one's end that no special string and no pre-token was decided
    on a part of it. If there is no such place, the overlap is doubled, at
    last until the later chunk covers the earlier one. Thus only a pre-token
    without any break is ever encoded as one long text.
    """

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Only special tokens and trimmed offsets come from this step; neither is wanted.
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.margin = LOOKAHEAD + max((len(t.content) for t in special), default=0)
        self.chunk, self.overlap = chunk, overlap
        self.by_words = ends_tokens_at_words(json.loads(definition))
        self.known = Recent(self.count, REMEMBERED)

    def __call__(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if not self.by_words:
            return self.count(texts)
        counts = []
        for group in groups(texts, TOGETHER):
            found = iter(self.count_words([WORD.findall(t) for t in group if len(t) <= TOGETHER]))
            counts += [next(found) if len(t) <= TOGETHER else self.count_huge(t) for t in group]
        return counts

    def count_words(self, split: list[list[str]]) -> list[int]:
        """The number of tokens of each list of words."""
        words = set(chain.from_iterable(split))
        long = [w for w in words if len(w) > LONGEST]
        known = self.known(words.difference(long))
        if long:
            known = {w: known[w] for w in words.difference(long)} | dict(zip(long, self.count(long)))
        return [sum(map(known.__getitem__, ws)) for ws in split]

    def count_huge(self, text: str) -> int:
        words = (m[0] for m in WORD.finditer(text))
        return sum(self.count_words([list(part)])[0] for part in batched(words, TOGETHER // 8))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, encoded as a whole."""
        counts = []
        for group in groups(texts, self.chunk * 4):
            short = self.tokenizer.encode_batch_fast([t for t in group if len(t) <= self.chunk], add_special_tokens=False)
            found = map(len, short)
            counts += [next(found) if len(t) <= self.chunk else self.count_long(t) for t in group]
        return counts

    def encode(self, text: str, begin: int, end: int) -> Encoding:
        return self.tokenizer.encode(text[begin:end], add_special_tokens=False)

    @staticmethod
    def starts(encoding: Encoding, begin: int, low: int, high: int) -> dict[int, int]:
        """Where pre-tokens begin between two places of the text, with the number of tokens before each."""
        words, at = encoding.word_ids, [begin + start for start, _ in encoding.offsets]
        return {at[i]: i for i in range(1, len(at)) if words[i] != words[i - 1] and low <= at[i] <= high}

    def count_long(self, text: str) -> int:
        total, begin, end, used, ahead = 0, 0, self.chunk, 0, self.chunk
        chunk = self.encode(text, begin, end)
        while end < len(text):
            overlap, further = self.overlap, min(end + ahead, len(text))
            while True:
                later = max(end - overlap, begin)
                following = self.encode(text, later, further)
                if later == begin:
                    ahead *= 2
                    break
                low, high = later + self.margin, end - self.margin
                left = self.starts(chunk, begin, low, high)
                right = self.starts(following, later, low, high)
                shared = [place for place in left.keys() & right.keys() if left[place] >= used]
                if shared:
                    place = max(shared)
                    total += left[place] - used
                    used, ahead = right[place], self.chunk
                    break
                overlap *= 2
            chunk, begin, end = following, later, further
        return total + len(chunk) - used


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document.

    ``tokenizer_path`` is a JSON file of the ``tokenizers`` library on the
    driver; it reaches the executors as a broadcast of fixed size. Counts are
    those of the whole text without tokens added around it, truncation or
    padding; special strings inside a text count as the file says. Texts above
    ``chunk`` characters are encoded piece by piece, in bounded memory.

    A null or empty text has no bytes and no tokens. Repeated rows and null
    ids are kept as they are, other columns are ignored, and an empty table
    gives an empty result.
    """
    shared = shipped(docs, (Path(tokenizer_path).read_text("utf-8"), chunk, overlap))

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TokenCounter(*shared())
        for batch in batches:
            n_bytes = pc.binary_length(batch.column(1)).cast(pa.int64())
            n_tokens = pa.array(count(batch.column(1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = texts.mapInArrow(worker, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
