"""Toxicity scores from class-conditional Kneser-Ney models of letters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import sampled, shipped, shuffled
from .ngrams import GramTable, LetterGrams, as_grams, as_strings, parts

DISCOUNT = 0.75


def backoff(grams: pd.Index) -> pd.Series:
    """Kneser-Ney probabilities of the distinct n-grams' last n-1 letters, from how many letters come before them."""
    before = grams.str[1:].value_counts()
    if len(before.index[0]) == 1:
        return (before - DISCOUNT) / before.sum() + DISCOUNT * len(before) / before.sum() / (len(before) + 1)
    context = before.groupby(before.index.str[:-1])
    rest = DISCOUNT * context.transform("size") * backoff(before.index).reindex(before.index.str[1:]).to_numpy()
    return (before - DISCOUNT + rest) / context.transform("sum")


@dataclass
class ToxicityModel:
    """How much likelier each letter is in toxic than in ordinary text, and where scores cross 0.5.

    Each class has its own counts of the longest n-grams. Both back off to the
    same shorter ones, counted over all classes, so that a rare expression
    counts for neither class just because one of them has seen less text.
    """

    grams: GramTable
    contexts: GramTable
    order: int
    middle: float = 0.0
    width: float = 1.0

    @classmethod
    def fit(cls, counts: pd.DataFrame, order: int) -> ToxicityModel:
        """``counts`` has a row for each n-gram and the columns ordinary and toxic."""
        if counts.empty:
            none = np.zeros((0, order), np.uint32)
            return cls(GramTable(none, np.zeros(0, np.float32), 0), GramTable(none, np.zeros(0, np.float32), 0), order)
        shared = backoff(counts.index).reindex(counts.index.str[1:]).to_numpy()
        context = counts.index.str[:-1]
        likelihood, weight = {}, {}
        for name in ("ordinary", "toxic"):
            groups = counts[name].groupby(context)
            total, kinds = groups.transform("sum"), (counts[name] > 0).groupby(context).transform("sum")
            weight[name] = (DISCOUNT * kinds / total).where(total > 0, 1.0)
            likelihood[name] = ((counts[name] - DISCOUNT).clip(lower=0) / total).where(total > 0, 0.0) + weight[name] * shared
        ratio = np.log(likelihood["toxic"] / likelihood["ordinary"])
        unseen = np.log(weight["toxic"] / weight["ordinary"]).groupby(context).first()
        tables = (GramTable(as_grams(list(r.index)), r.to_numpy(np.float32), 0) for r in (ratio, unseen))
        return cls(*tables, order)

    def ratio(self, text: str, letters: LetterGrams) -> float:
        """The difference of both classes' log-likelihoods, per letter."""
        total, n = 0.0, 0
        for part in parts(text):
            grams, _ = letters(part)
            rows = self.grams.find(grams)
            unseen = grams[rows == 0][:, :-1]
            total += float(self.grams.values[rows].sum() + self.contexts.values[self.contexts.find(unseen)].sum())
            n += len(grams)
        return total / max(n, 1)

    def calibrate(self, ratios: np.ndarray, toxic: np.ndarray) -> None:
        """Set the middle where toxic and ordinary texts are told apart best, by the F1 of the toxic class."""
        if not toxic.any() or toxic.all():
            self.middle = np.inf if not toxic.any() else -np.inf
            return
        order = np.argsort(-ratios, kind="stable")
        found = toxic[order].cumsum()
        f1 = 2 * found / (np.arange(1, len(order) + 1) + toxic.sum())
        best = int(f1.argmax())
        after = ratios[order[min(best + 1, len(order) - 1)]]
        self.middle = float((ratios[order[best]] + after) / 2)
        self.width = float(max(np.abs(ratios - self.middle).mean() / 2, 1e-6))

    def score(self, ratio: float) -> float:
        if not np.isfinite(self.middle):
            return float(self.middle < 0)
        return float(1 / (1 + np.exp(np.clip((self.middle - ratio) / self.width, -700, 700))))


def learn(docs: DataFrame, labels: DataFrame, order: int = 5, max_texts: int = 20_000, seed: int = 0) -> ToxicityModel:
    """Fit a model to labelled documents.

    ``labels`` holds (doc_id, toxic); rows with a null in either are left out.
    Of more than ``max_texts`` labelled documents a seeded random sample of
    about that size is used, which bounds what reaches the driver. Four fifths
    of it are counted, the rest sets where scores cross 0.5.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    known = known.where(sampled(max_texts, known.count(), seed, "doc_id")).withColumn("fold", F.pmod(shuffled(seed + 1, "doc_id"), F.lit(5)))
    # The sample's ids fit any executor: at most about max_texts rows of three numbers.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = LetterGrams(order)
        for batch in batches:
            for toxic in (0, 1):
                grams = [
                    np.unique(as_strings(letters(part)[0]), return_counts=True)
                    for text, label in zip(batch.column(0), batch.column(1))
                    if int(label.as_py() > 0) == toxic
                    for part in parts(text.as_py())
                ]
                if grams:
                    counts = pd.Series(np.concatenate([n for _, n in grams])).groupby(np.concatenate([g for g, _ in grams])).sum()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(counts.index, pa.string()), pa.array(np.full(len(counts), toxic, np.int32)), pa.array(counts.to_numpy(np.int64))],
                        ["gram", "toxic", "n"],
                    )

    counted = (
        sample.where("fold > 0")
        .select("text", "toxic")
        .mapInArrow(count, "gram string, toxic int, n long")
        .groupBy("gram")
        .agg(
            F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"),
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        )
        .toPandas()
        .sort_values("gram")
        .set_index("gram")
    )
    model = ToxicityModel.fit(counted, order)
    rest = ratios(sample.where("fold = 0"), model).join(F.broadcast(known), "doc_id").select("ratio", "toxic").toPandas()
    model.calibrate(rest["ratio"].to_numpy(float), rest["toxic"].to_numpy() > 0)
    return model


def ratios(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, ratio, score) of every document."""
    shared = shipped(docs, model)

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared()
        letters = LetterGrams(known.order)
        for batch in batches:
            found = [known.ratio(t.as_py() or "", letters) for t in batch.column(1)]
            columns = [batch.column(0), pa.array(found, pa.float64()), pa.array(map(known.score, found), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ratio", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(worker, "doc_id long, ratio double, score double")


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every document; predicted is 1 from a score of 0.5.

    The score uses the whole text and nothing else. A text without letters,
    empty or null, has ratio 0 and the score that goes with it. Repeated rows
    are scored one by one, other columns are ignored. A model without toxic
    examples gives 0 throughout.
    An empty table gives an empty result.
    """
    return ratios(docs, model).select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
