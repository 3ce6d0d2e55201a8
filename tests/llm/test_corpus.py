"""The corpus operators against brute force on small made-up tables with odd rows."""

import base64
import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from moodline.llm import (
    bpe,
    exact_dedup,
    frames,
    hmm,
    html_text,
    langid,
    mixing,
    sharding,
    simhash,
    toxicity,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"
WORDS = "the river ran past old stone houses while people walked home under a pale evening sky".split()


def long_text(i, n=60):
    return " ".join(WORDS[(i * 7 + j * j + j) % len(WORDS)] + str(i) for j in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts that are null, empty, blank, repeated, nearly repeated and very long; columns that clash with results."""
    texts = [None, "", " \n", "one", "Two  words", "two words", long_text(1, 400), long_text(1, 400) + " end", "x " * 30_000]
    texts += [long_text(i) for i in range(10, 40)] + ["same text here"] * 20
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, empty, weak):
    digest = (lambda body: F.length(body) % 3) if weak else exact_dedup.sha256
    groups = {}
    for r in docs.collect():
        groups.setdefault(_spaces(r["text"]), []).append(r["doc_id"])
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact_dedup.exact_duplicates(docs, digest=digest).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected
    assert len(found) == len(expected)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def _spaces(text):
    import re

    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    prints = {r["doc_id"]: _fingerprint(r["text"]) for r in docs.collect()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_links_in_split_shards(spark):
    """A dense cluster and a chain, far above the size of one tree."""
    rng = np.random.default_rng(1)
    values = {int(rng.integers(1 << 62)) for _ in range(100)} | {0b111 << i for i in range(50)} | {1 << i | 1 << j for i in range(12) for j in range(i)}
    rows = [(i, v) for i, v in enumerate(sorted(values))]
    from moodline.llm.components import connected_components

    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long"), radius=3, tree_size=8)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    group = {i: i for i, _ in rows}
    for _ in rows:
        before = dict(group)
        for i, a in rows:
            group[i] = min(group[j] for j, b in rows if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    assert {i: found.get(i, i) for i, _ in rows} == group


def test_shards(docs, empty):
    found = sharding.stratified_shards(docs, 4).toPandas()
    sizes = found.groupby("shard")["slot"].agg(lambda s: sorted(s) == list(range(len(s))) and len(s))
    assert len(found) == docs.count() and sizes.max() - sizes.min() <= 1 and sizes.min() > 0
    shares = found.fillna({"source": "~"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (shares.max(axis=1) - shares.min(axis=1)).max() <= 2
    assert sharding.stratified_shards(empty, 4).count() == 0


def test_mixture(docs, empty):
    found = mixing.allocation(docs, [3, 1, 2], 1.5).toPandas()
    found["taken"] = found["size"] * found["shards"].map(len)
    assert len(found) == docs.count() and found["shards"].map(len).max() <= 2
    assert (found.groupby("source_size")["size"].sum() == found["source_size"].unique()[found["source_size"].unique().argsort()]).all()
    per_source = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), largest=("size", "max"))
    assert (per_source["taken"] <= per_source["target"] + 1e-6).all()
    assert (per_source["target"] - per_source["taken"] <= per_source["largest"]).all()
    again = mixing.allocation(docs.repartition(3), [3, 1, 2], 1.5).toPandas()
    assert dict(zip(found["doc_id"], found["taken"])) == dict(zip(again["doc_id"], again["size"] * again["shards"].map(len)))
    assert mixing.mixture(docs, [3, 1, 2], 1.5).columns == docs.columns
    assert mixing.allocation(empty, [3, 1, 2], 1.5).count() == 0


def test_mixture_leaves_no_room_that_a_document_fits(spark):
    # Made-up sizes: one document holds about a third of its source.
    sizes = [2000] + [1 + i * 37 % 17 for i in range(500)]
    rows = spark.createDataFrame([(i, "w " * n, "a") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    for seed in range(4):
        found = mixing.allocation(rows, [1], 0.5, seed=seed).toPandas()
        once = found["shards"].map(len) == 1
        room = found["target"].iloc[0] - found["size"][once].sum()
        assert len(found) == len(sizes) and 0 <= room < found["size"][~once].min()


def test_targets_and_quotas():
    assert mixing.targets([10, 100, 0], [3, 1, 2], 1.5, 2) == [20.0, 145.0, 0.0]
    dealt = mixing.split_quotas([100, 7, 0], 5, np.random.default_rng(0))
    assert dealt.sum(axis=0).tolist() == [100, 7, 0] and np.ptp(dealt.sum(axis=1)) <= 2


def test_bpe_equals_tiktoken(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    exact = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = docs.sparkSession.createDataFrame(
        [(100, "it's  \n\n é中文😀²  x\t"), (101, "a" * 9999), (102, None)], "doc_id long, text string"
    )
    both = docs.select("doc_id", "text").union(odd)
    encoded = bpe.encode(both, path).cache()
    texts = {r["doc_id"]: r["text"] or "" for r in both.collect()}
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: exact.encode_ordinary(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["text"] for r in bpe.decode(encoded, path).collect()} == texts


@pytest.mark.parametrize("limits", [{}, {"most_rings": 3, "queries_together": 2}])
def test_vector_search(spark, limits):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=6).tolist() for _ in range(300)] + [[0.5] * 6] * 60 + [None, [1.0, None], [float("nan")] * 6]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = vector_search.search(frame, "vec_id % 20 = 0", k=7, rows_each=16, n_pivots=5, **limits).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in enumerate(vectors[:360])}
    expected = set()
    for q in range(0, 360, 20):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.search(frame.limit(0), "vec_id % 20 = 0").count() == 0


def test_annuli_keep_their_size(spark):
    """More vectors give more annuli, not larger ones, and no more rings; repeated vectors change nothing."""
    rows = [(i, [float(i % 50), 1.0] if i % 3 else [7.0, 7.0]) for i in range(2000)]
    whole, width = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1.0)
    index, rings, pivots = vector_search.annuli(whole, width, n_pivots=4, rows_each=10, most_rings=8, seed=0)
    sizes = [r["count"] for r in index.groupBy("annulus").count().collect()]
    assert max(sizes) == 10 and len(sizes) >= 200 and len(rings) <= 8 + len(pivots) + index.rdd.getNumPartitions() + 8
    assert index.groupBy("annulus").agg(F.countDistinct("ring", "pivot").alias("n")).where("n > 1").count() == 0


def test_main_text(spark):
    article = "<article><h1>A title</h1><p>One &amp; two<br>three <b>four</b>.<p>Five\n six<ul><li>seven</li></ul></article>"
    page = f'<html><head><title>A title</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy this</div>{article}<div id="comments"><p>Nice one</p></div><footer>Us</footer>'
    plain = page.replace("article>", "div>")
    rows = [(1, "u", page), (2, "u", plain), (3, "u", None), (4, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages, html_text.Weights()).collect()}
    assert found[1] == found[2] == "A title\nOne & two three four.\nFive six\nseven"
    assert found[3] == found[4] == ""
    assert html_text.extract(pages, html_text.learn(pages)).where("page_id = 1").first()["text"] == found[1]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="page has-sidebar"><article>{}</article></div>',
        '<div class="no-sidebar"><p>{}</div>',
        '<article class="post comment-open"><p>{}</article>',
        '<form action="/"><nav><a href="/">Home</a></nav><div><p>{}</div><footer>Us</footer></form>',
        '<div class="sidebar"><article>{}</article></div><p>Us',
        '<main><h1></h1><form><p>{}</form></main>',
        '<main><p>{}<section id="comments"><p>Nice one, nice two, nice three, nice four, nice five</section></main>',
        '<div><p>{}</div><aside><article>Read more</article></aside>',
    ],
)
def test_marks_of_asides_spare_the_article(page):
    text = "One two three four five six seven"
    assert html_text.main_text(f"<html><body>{page.format(text)}</body></html>", html_text.Weights()) == text


def test_names_of_topics_inside_an_article():
    page = (
        '<article><p>Ants</p><section class="social"><p>Social life of ants</p></section><p id="search">Search for food</p>'
        '<div class="share"><a href="/t">Tell others</a></div><div class="ad">Buy this</div><div class="related">More: '
        '<a href="/b">All about bees</a></div><p>The end</p></article>'
    )
    assert html_text.main_text(page, html_text.Weights()) == "Ants\nSocial life of ants\nSearch for food\nThe end"


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>A title</title><meta charset=utf-8><body><p>{}<p>{}",
        "<head><title>A title</title><p>{}<p>{}",
        '<p>{}</p><svg class="a>b"/><p>{}</p><svg><text>Drawn</text></svg>',
        '<div><p class="ad">Buy this<p>{}<p>{}</div>',
        '<div><p class="ad">Buy <b>this<div>{}</div><hr>{}</div>',
        '<ul><li class="menu">Home<ul><li>Inner</ul><li>{}<li>{}</ul>',
        '<table><tr><td class="menu">Home<td>{}<tr class="ad"><td>Buy this<tr><td>{}</table>',
    ],
)
def test_end_tags_may_be_left_out(page):
    texts = ["One two three four", "Five six seven eight"]
    assert html_text.main_text(page.format(*texts), html_text.Weights()).split("\n") == texts


def test_hidden_markov_likelihood(docs):
    """The forward recursion equals the sum over all state paths, and base scores the add-one unigram."""
    model = hmm.HiddenMarkov.blank(2, 5, 0)
    symbols = np.array([0, 3, 1, 4])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * model.emission[symbols[0], path[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emission[symbols[t], path[t]]
        total += p
    assert model.forward([symbols, symbols[:1]])[0] == pytest.approx(math.log10(total))

    marked = docs.withColumn("train", F.col("doc_id") % 3 != 0)
    found = hmm.score_texts(marked, n_states=2, most_frequent=20, steps={4: 2}, least_texts=5).collect()
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    n, kinds = sum(counts.values()), len(counts)
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in own))
        assert r["score"] < 0


def test_baum_welch_step_equals_the_sum_over_paths(spark):
    start, move = np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]])
    model = hmm.HiddenMarkov(start, move, np.array([[0.5, 0.1], [0.2, 0.3], [0.3, 0.6]]))
    texts = [[0, 1, 2], [2], [1, 1, 0, 2], [0, 2], [2]]
    uses, moves, starts = np.zeros((3, 2)), np.zeros((2, 2)), np.zeros(2)
    for text in texts:
        paths = {}
        for path in np.ndindex(*[2] * len(text)):
            p = start[path[0]] * np.prod([move[a, b] for a, b in zip(path, path[1:])])
            paths[path] = p * np.prod([model.emission[s, k] for s, k in zip(text, path)])
        for path, p in paths.items():
            share = p / sum(paths.values())
            starts[path[0]] += share
            for symbol, k in zip(text, path):
                uses[symbol, k] += share
            for a, b in zip(path, path[1:]):
                moves[a, b] += share
    expected = model.learned(uses, moves, starts)
    found, counts = hmm.baum_welch(spark.createDataFrame([(t,) for t in texts], "symbols array<int>").repartition(3), model)
    for name in ("start", "move", "emission"):
        assert np.allclose(getattr(found, name), getattr(expected, name))
    assert counts.tolist() == [3, 3, 5]


def test_score_of_rare_and_unseen_words(docs, empty):
    """With one state the tokens are drawn independently, so that every score can be worked out."""
    marked = docs.withColumn("train", F.col("doc_id") % 3 != 0)
    found = {r["doc_id"]: r["score"] for r in hmm.score_texts(marked, n_states=1, most_frequent=5, steps={4: 1}).collect()}
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    level = hmm.frequent_level(hmm.word_counts(marked.where("train")), 5)
    frequent = {w for w, n in counts.items() if w is None or math.floor(8 * math.log2(n)) >= level}
    assert 2 <= len(frequent) <= 6

    def ending(word):
        return zlib.crc32(word[-3:]) % hmm.ENDINGS

    symbols = Counter()
    places = Counter()
    for w, n in counts.items():
        symbols[w if w in frequent else ending(w)] += n
        if w not in frequent:
            places[ending(w)] += n + 1
    n, kinds = sum(counts.values()), len(frequent) + hmm.ENDINGS

    def chance(word):
        symbol = word if word in frequent else ending(word)
        drawn = (symbols[symbol] + kinds / 10 * (symbols[symbol] + 1) / (n + kinds)) / (n + kinds / 10)
        return drawn if word in frequent else drawn * (counts[word] + 1) / (places[symbol] + 1)

    for i, own in tokens.items():
        assert found[i] == pytest.approx(sum(math.log10(chance(t)) for t in own))
    assert hmm.score_texts(empty.withColumn("train", F.lit(True))).count() == 0


def test_languages(spark):
    english, german = "the quick brown fox runs through the wood", "der schnelle braune Fuchs läuft durch den Wald"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(40)]
    rows += [(100, None, "en"), (101, "12 !?", None), (102, (english + " ") * 20 + (german + " ") * 19, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in langid.identify(docs, langid.learn(docs)).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:40])
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und"
    assert {x["lang"] for x in found[102]["languages"]} == {"en", "de"}
    assert langid.identify(docs.limit(0), langid.learn(docs.limit(0))).count() == 0


def test_toxicity(spark):
    """Made-up insults mark the toxic texts."""
    rows = [(i, long_text(i) + (" you utter blorgface" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(120)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 80"))
    found = {r["doc_id"]: r for r in toxicity.toxicity(docs, model).collect()}
    assert sum(found[i]["predicted"] == label for i, _, label in rows[80:]) >= 38
    assert 0 <= found[999]["score"] <= 1
    none = toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))
    assert toxicity.toxicity(docs, none).agg(F.max("score")).first()[0] == 0


def test_empty_tables_give_empty_results(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert html_text.extract(pages, html_text.learn(pages)).count() == 0
    assert bpe.round_trip(empty, path).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity(empty, toxicity.learn(empty, labels)).count() == 0


def test_samples_repeat_and_have_about_the_stated_size(spark):
    rows = spark.range(20_000)
    drawn = [{r["id"] for r in rows.where(frames.sampled(1000, 20_000, seed, "id")).collect()} for seed in (0, 0, 1)]
    assert drawn[0] == drawn[1] != drawn[2]
    assert all(850 < len(d) < 1150 for d in drawn)
    assert rows.where(frames.sampled(1000, 500, 0, "id")).count() == 20_000


def test_frequent_words_never_exceed_their_number(spark):
    docs = spark.createDataFrame([("a a a a b b b c c d",), ("A b e",), (None,)], "text string")
    counts = hmm.word_counts(docs)
    assert {r["word"].decode(): r["count"] for r in counts.collect()} == {"a": 5, "b": 4, "c": 2, "d": 1, "e": 1}
    for most, found in ((0, 0), (1, 1), (2, 2), (4, 3), (5, 5), (9, 5)):
        assert counts.where(f"level >= {hmm.frequent_level(counts, most)}").count() == found


def test_pipeline_keeps_texts_of_unlabelled_tables(spark):
    rows = spark.createDataFrame([(1, "Some words", None), (2, "été", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, rows, "").collect()} == {1, 2}


def test_pipeline_decides_by_row_where_ids_repeat_or_are_null(spark):
    texts = [long_text(i) for i in range(4)]
    ids = [None, None, None, None, 7, 7, 8]
    rows = list(zip(ids, ["", texts[0], texts[0], texts[1], texts[2], texts[3], texts[3]], ["en"] * 7, ["a"] * 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.distinct_texts, corpus_pipeline.no_near_duplicates):
        docs = frames.written(stage(spark, docs, ""))
    found = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(found, key=lambda r: texts.index(r[1])) == [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
    mixed = corpus_pipeline.weighted_mixture(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() == 6


def test_pipeline_decodes_its_tokens(spark):
    texts = ["It's  some\n text é 😀", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["decoded_sha256"] for r in corpus_pipeline.token_ids(spark, rows, "").collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
