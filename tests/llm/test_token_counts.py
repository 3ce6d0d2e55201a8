"""Token counts against the library's own for whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodline.llm import token_counts

PATHS = {f: os.path.join(os.environ["TOKENIZER_DIR"], f"{f}.json") for f in ("byte_bpe_50k", "word_bpe_49k")}
WHOLE = {f: Tokenizer.from_file(p) for f, p in PATHS.items()}
PARTS = ["'re", "'s", "'", "<|endoftext|>", "<|end", "text|>", "   ", "\n\n", "\t", " ", "the", " river", "ü", "日本語", "👍🏽"]
PARTS += ["123", "!!!", "=" * 35, "abcdefgh" * 9, "don't"]


def count(file, text):
    return len(WHOLE[file].encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counters():
    return {f: token_counts.TokenCounter(open(p, encoding="utf-8").read()) for f, p in PATHS.items()}


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(sorted(PATHS)), st.lists(st.sampled_from(PARTS), max_size=80), st.sampled_from([40, 64, 100]), st.sampled_from([8, 36]))
def test_spliced_counts(counters, file, parts, chunk, overlap):
    counter, text = counters[file], "".join(parts)
    counter.chunk, counter.overlap = chunk, overlap
    assert counter([text, "x", text]) == [count(file, text), 1, count(file, text)]


def test_words_are_encoded_once(counters, monkeypatch):
    counter, encoded = counters["byte_bpe_50k"], []
    whole = counter.count
    monkeypatch.setattr(counter.known, "make", lambda words: encoded.extend(words) or whole(words))
    texts = ["quokka  wombat\n", "wombat quokka quokka wombat", "quokka " * 500]
    assert counter(texts) == [count("byte_bpe_50k", t) for t in texts]
    assert len(encoded) == len(set(encoded)) <= 6


def test_words_end_at_every_kind_of_white_space(counters, monkeypatch):
    monkeypatch.setattr(token_counts, "TOGETHER", 64)
    odd = [chr(i) for i in range(0x3100) if not chr(i).isalnum()]
    texts = [t for c in odd for t in (f"a{c}b", f"!{c}!", f"a {c} {c}{c}b{c}", f"1{c}  '{c}s\n {c}")] + ["".join(odd), " a\n" * 99]
    assert counters["byte_bpe_50k"](texts) == [count("byte_bpe_50k", t) for t in texts]


def test_count_tokens(spark):
    texts = [None, "", " ", "one two", "one two", "a <|endoftext|> b", "word " * 2000, "é" * 30_000, "x y, " * 40_000]
    rows = [(None if i == 3 else i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(2)
    found = token_counts.count_tokens(docs, PATHS["byte_bpe_50k"]).collect()
    expected = [(r[0], len((r[1] or "").encode()), n := count("byte_bpe_50k", r[1] or ""), n > 1024) for r in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(docs.limit(0), PATHS["byte_bpe_50k"]).count() == 0
