"""Language identification that allows for texts in several languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import sampled, shipped
from .ngrams import GramTable, LetterGrams, as_grams, as_strings, parts

UNDETERMINED = "und"


def mixture(likelihood: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: the languages' proportions among words, and the log-likelihood they reach.

    ``likelihood`` has a row for each word and a column for each language, in logarithms.
    """
    top = likelihood.max(axis=1)
    scaled = np.exp(likelihood - top[:, None])
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        weighted = scaled * share
        share = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
    return share, float(np.log(scaled @ share).sum() + top.sum())


@dataclass
class LanguageModel:
    """Log-probabilities of letter n-grams in each language."""

    languages: list[str]
    grams: GramTable
    order: int
    #: What a further language has to add to the log-likelihood, times the logarithm of the number of words.
    penalty: float

    @classmethod
    def fit(cls, counts: pd.DataFrame, order: int, penalty: float) -> LanguageModel:
        """``counts`` has a row for each n-gram and a column for each language."""
        total = counts.sum().to_numpy(float)
        smooth = 0.5
        values = np.log((counts.to_numpy(float) + smooth) / (total + smooth * (len(counts) + 1))).astype(np.float32)
        unseen = np.log(smooth / (total + smooth * (len(counts) + 1))).astype(np.float32)
        return cls(list(counts.columns), GramTable(as_grams(list(counts.index)), values, unseen), order, penalty)

    def predict(self, text: str, letters: LetterGrams) -> tuple[str, float, list[tuple[str, float]]]:
        """The main language, a score from 0 to 1, and all languages of the text with their shares.

        Starting from the likeliest language, the one that raises the
        likelihood most is added for as long as that exceeds the penalty.
        """
        likelihood = []
        for part in parts(text):
            grams, words = letters(part)
            if len(grams):
                likelihood.append(np.add.reduceat(self.grams.values[self.grams.find(grams)], np.flatnonzero(np.diff(words, prepend=-1)), axis=0))
        if not likelihood or not self.languages:
            return UNDETERMINED, 0.0, []
        words = np.concatenate(likelihood).astype(float)
        alone = words.sum(axis=0)
        chosen, share, reached = [int(alone.argmax())], np.ones(1), float(alone.max())
        price = self.penalty * np.log(len(words) + 1)
        # No mixture can do better than the best language for each word.
        while len(chosen) < words.shape[1] and words.max(axis=1).sum() - reached > price:
            tried = [(mixture(words[:, [*chosen, i]]), i) for i in range(words.shape[1]) if i not in chosen]
            (more, likelier), i = max(tried, key=lambda t: t[0][1])
            if likelier - reached <= price:
                break
            chosen, share, reached = [*chosen, i], more, likelier
        best = int(share.argmax())
        certain = 1 / np.exp(np.minimum(alone - alone[chosen[best]], 700)).sum() if len(chosen) == 1 else 1.0
        languages = sorted(((self.languages[i], float(s)) for i, s in zip(chosen, share)), key=lambda x: -x[1])
        return self.languages[chosen[best]], float(share[best] * certain), languages


def learn(docs: DataFrame, order: int = 3, penalty: float = 3.0, max_texts: int = 20_000, seed: int = 0) -> LanguageModel:
    """Fit a model to documents with a known ``lang``.

    Rows with a null text or lang are left out. Of more than ``max_texts``
    documents a seeded random sample of about that size is used; it bounds
    what reaches the driver.
    """
    known = docs.where("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = LetterGrams(order)
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                counts = [
                    pd.Series(*reversed(np.unique(as_strings(letters(part)[0]), return_counts=True)))
                    for text, own in zip(batch.column(0), langs)
                    if own == lang
                    for part in parts(text.as_py())
                ]
                if counts:
                    summed = pd.concat(counts).groupby(level=0).sum()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(summed), pa.string()), pa.array(summed.index, pa.string()), pa.array(summed.to_numpy(np.int64))],
                        ["lang", "gram", "n"],
                    )

    counts = (
        known.where(sampled(max_texts, known.count(), seed, "doc_id"))
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram string, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = counts.pivot(index="gram", columns="lang", values="n").fillna(0).sort_index()
    return LanguageModel.fit(table, order, penalty)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document, from its whole text alone.

    Returns doc_id, lang_pred, score (the main language's share of the words,
    less for short texts that fit several languages) and languages (all that
    the text holds, with their shares). A text that is null or has no letter
    is ``und`` with score 0. Repeated rows are predicted one by one, other
    columns are ignored.
    An empty table gives an empty result.
    """
    shared = shipped(docs, model)
    schema = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared()
        letters = LetterGrams(known.order)
        for batch in batches:
            found = [known.predict(t.as_py() or "", letters) for t in batch.column(1)]
            pred, score, languages = zip(*found) if found else ((), (), ())
            mixed = [[{"lang": a, "share": s} for a, s in x] for x in languages]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(pred, pa.string()), pa.array(score, pa.float64()), pa.array(mixed, kind)],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(worker, schema)
