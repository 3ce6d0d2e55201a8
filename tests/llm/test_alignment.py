"""Cross-tokenizer alignment against whole-text encodings and plain loops."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodline.llm import alignment
from moodline.llm.recent import Recent

SCHEMA = "doc_id long, text string, pairs string, row string, n_a string"
PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \t and\n lines \n\n ",
    "The river's bank isn't far: 1234 metres, naïve façade 日本語のテキスト 👍🏽 end",
    "special <|endoftext|> string and <s> too",
    "a text with ▁ is not spelled by pieces",
    "trailing ",
    "x",
    "=" * 300 + " " + "ab" * 500,
    "same words again and again " * 40,
    "same words again",
]


def brute(texts):
    """Whole texts by both libraries; every pair of tokens is compared by its bytes' group."""
    a_tok, b_tok = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_tok.encode_special_tokens = True
    rows = []
    for text in texts:
        groups, linked = [], Counter()
        if text and "▁" not in text:
            a, b = a_tok.encode(f" {text}", add_special_tokens=False).ids, b_tok.encode(text)
            lengths = [len(a_tok.id_to_token(i)) for i in a]
            pieces = [b_tok.id_to_piece(i) for i in b]
            sizes = [1 if p.startswith("<0x") else len(p.replace("▁", " ").encode()) for p in pieces]
            i = k = at_a = at_b = 0
            while i < len(a):
                group = ([], [])
                while not group[0] or at_a != at_b:
                    if at_a <= at_b and i < len(a) and (at_a < at_b or not group[0]):
                        group[0].append(a[i])
                        at_a, i = at_a + lengths[i], i + 1
                    else:
                        group[1].append(b[k])
                        at_b, k = at_b + sizes[k], k + 1
                groups.append(group)
                linked.update((x, y) for x in group[0] for y in group[1])
        rows.append((groups, linked))
    return rows


@pytest.mark.parametrize("most, large", [(1 << 20, 1 << 12), (3, 1)])
def test_alignment(spark, monkeypatch, most, large):
    monkeypatch.setattr(alignment, "LARGE_GROUP", large)
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    aligned = alignment.align(docs, *PATHS)
    spelled = {r["doc_id"]: r for r in aligned.collect()}
    rated = {r["doc_id"]: r for r in alignment.rate_links(aligned).collect()}
    rows = brute(TEXTS)
    held = Counter(pair for _, linked in rows for pair in linked)
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    assert len(spelled) == len(rated) == len(TEXTS)
    for i, (groups, linked) in enumerate(rows):
        expected = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert spelled[i]["groups"] == expected
        r = rated[i]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert r["n_links"] == linked.total()
        assert r["count_sum"] == sum(n * held[p] for p, n in linked.items())
        assert r["n_best"] == sum(n for p, n in linked.items() if held[p] == best[p[0]])


def test_alignment_of_an_empty_table(spark):
    aligned = alignment.align(spark.createDataFrame([], SCHEMA), *PATHS)
    assert alignment.rate_links(aligned.withColumn("more", F.lit(1))).count() == 0


def test_recent_results_stay_known():
    asked = []
    recent = Recent(lambda keys: asked.extend(keys) or [k.upper() for k in keys], most=3)
    for keys in ({"a", "b"}, {"a", "c"}, {"a", "d"}, {"a", "e", "f", "g", "h"}, {"a"}):
        known = recent(keys)
        assert all(known[k] == k.upper() for k in keys)
    assert asked.count("a") == 1 and len(recent.new) + len(recent.old) <= 8
