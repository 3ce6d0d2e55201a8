"""Phrase collocations against a count of every phrase in plain loops."""

import random
import re
from collections import Counter, defaultdict

import pytest

from moodline.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, count string"
ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, max_words, least, absorbed, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        chosen = [p for p, a in f.items() if len(p) > 1 and a >= least]
        kept = []
        for p in chosen:
            a, inside = f[p], f" {' '.join(p)} "
            if any(len(q) > len(p) and inside in f" {' '.join(q)} " and 100 * f[q] >= absorbed * a for q in chosen):
                continue
            cuts = ((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["the", "The", "river", "ran", "past", "Öl", "öl", "stone", "x", "<b>", "it's"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "!"]
    texts = [None, "", " \n", "...", "lone", "the river " * 300, "the river the river"]
    texts += ["".join(rnd.choice(words) + rnd.choice(ends) for _ in range(rnd.randint(1, 60))) for _ in range(150)]
    return [(i, t, rnd.choice([None, "en", "de", "en"]), "x", "y") for i, t in enumerate(texts)]


@pytest.mark.parametrize(
    "max_words, least, top, budget, most_broadcast, together",
    [(3, 10, 2000, 1 << 20, 1 << 17, 1 << 21), (3, 3, 20, 40, 10, 50), (4, 4, 2000, 300, 100, 500), (2, 2, 5, 1, 1, 1)],
)
def test_phrases(spark, rows, monkeypatch, max_words, least, top, budget, most_broadcast, together):
    """Also with hot words in split subtrees, rare parts joined by shuffle, and counts handed on at once."""
    monkeypatch.setattr(collocations, "TOGETHER", together)
    monkeypatch.setattr(collocations, "PART", 20)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    options = dict(max_words=max_words, least=least, top=top, budget=budget, most_broadcast=most_broadcast)
    found = sorted(map(tuple, collocations.mine(docs, **options).collect()))
    assert found == brute(rows, max_words, least, 50, top)


def test_tables_without_phrases(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collocations.mine(docs.limit(0)).count() == 0
    assert collocations.mine(docs.where("doc_id < 5")).count() == 0
