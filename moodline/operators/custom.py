"""Pluggable scoring models.

A model is any Python callable that maps a pandas Series of texts to a
pandas DataFrame with ``polarity_v`` (in [-1, 1]) and ``subjectivity_v``
(in [0, 1]) -- a pretrained transformer, a rules engine, or the lexicon
model below. It runs in a vectorised pandas UDF (Arrow batches, not rows);
if a batch fails, its texts are scored one by one, and only those that fail
get 0.0, as do NaN and missing scores. The labels follow the same thresholds
as the built-in scorer.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline import config
from moodline.functions.scoring import DEFAULT_RULES, ScoringRules, polarity_label, subjectivity_label

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Model = Callable[[pd.Series], pd.DataFrame]


def _scores(model: Model, texts: pd.Series) -> pd.DataFrame:
    try:
        out = model(texts)[["polarity_v", "subjectivity_v"]].astype("float64")
        out.index = texts.index
        return out
    except Exception:
        if len(texts) > 1:
            return pd.concat([_scores(model, texts.iloc[i : i + 1]) for i in range(len(texts))])
        return pd.DataFrame({"polarity_v": 0.0, "subjectivity_v": 0.0}, index=texts.index)


def score_with_model(df: DataFrame, text_col: str, model: Model) -> DataFrame:
    """Add polarity_v, polarity, subjectivity_v, subjectivity from a custom model, which is sent with each task."""
    return _score(df, text_col, lambda: model)


def score_with_stored_model(df: DataFrame, text_col: str, path: str, load: Callable[[str], Model]) -> DataFrame:
    """Like ``score_with_model``, for a model too large to be sent with each task.

    The file or folder at ``path`` is copied to every executor once. Each
    task calls ``load`` with the local path before its first batch.
    """
    df.sparkSession.sparkContext.addFile(path, recursive=os.path.isdir(path.removeprefix("file:")))
    name = os.path.basename(path.rstrip("/"))
    return _score(df, text_col, lambda: load(SparkFiles.get(name)))


def _score(df: DataFrame, text_col: str, model: Callable[[], Model]) -> DataFrame:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        loaded = model()
        for texts in batches:
            yield _scores(loaded, texts.fillna("")).fillna(0.0)

    # The kinds are named here, as annotations are text until they are looked up.
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    scored = df.withColumn("__s", F.pandas_udf(run, "polarity_v double, subjectivity_v double")(F.col(text_col)))
    return (
        scored.withColumn("polarity_v", F.col("__s.polarity_v"))
        .withColumn("subjectivity_v", F.col("__s.subjectivity_v"))
        .drop("__s")
        .withColumn("polarity", polarity_label(F.col("polarity_v")))
        .withColumn("subjectivity", subjectivity_label(F.col("subjectivity_v")))
    )


def score_row_by_row(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Score against a lexicon of any size up to ``config.BROADCAST_MAX_ROWS`` words without a join.

    The words are broadcast once, so each row is scored by itself. A stream
    can thus be scored before a window without keeping state for it.
    """
    entries = LexiconModel.from_frame(lexicon).entries
    shared = df.sparkSession.sparkContext.broadcast(entries)
    return _score(df, text_col, lambda: LexiconModel(shared.value))


_TOKEN = re.compile(r"[a-z]+(?:'[a-z]+)?")


class LexiconModel:
    """The lexicon scorer as a plain Python model, usable through the hook.

    It follows the same rules as the built-in expression scorer and serves
    to check that a model plugged in through ``score_with_model`` reproduces
    the rules of scores and labels.
    """

    def __init__(self, entries: dict[str, tuple[int, int]]):
        self.entries = entries

    @classmethod
    def from_frame(cls, lexicon: DataFrame, max_words: int = config.BROADCAST_MAX_ROWS) -> "LexiconModel":
        """Load the lexicon into the model; it travels with every task, so its size is checked."""
        rows = lexicon.select("word", "polarity", "subjectivity").limit(max_words + 1).collect()
        if len(rows) > max_words:
            raise ValueError(f"lexicon has more than {max_words} words; use the built-in scorer instead")
        return cls({r["word"]: (int(r["polarity"]), int(r["subjectivity"])) for r in rows if r["word"] is not None})

    def score_one(self, text: str, rules: ScoringRules = DEFAULT_RULES) -> tuple[float, float]:
        toks = _TOKEN.findall(text.lower())
        scale, base = rules.scale, rules.base_factor
        ifac, nfac = rules._ifac, rules._nfac
        boost = base * ifac.numerator // ifac.denominator
        n = p_sum = s_sum = 0
        for i, tok in enumerate(toks):
            hit = self.entries.get(tok)
            if hit is None:
                continue
            prev = toks[i - 1] if i >= 1 else None
            prev2 = toks[i - 2] if i >= 2 else None
            p, s = hit[0] * base, hit[1] * base
            boosted = prev == rules.intensifier
            if boosted:
                p = max(-scale, min(scale, hit[0] * boost))
                s = max(0, min(scale, hit[1] * boost))
            if prev in rules.negators or (boosted and prev2 in rules.negators):
                p = p * nfac.numerator // nfac.denominator
            n += 1
            p_sum += p
            s_sum += s
        if n == 0:
            return 0.0, 0.0
        return _round6(p_sum, n * scale), _round6(s_sum, n * scale)

    def __call__(self, texts: pd.Series) -> pd.DataFrame:
        scores = [self.score_one(t) for t in texts]
        return pd.DataFrame(scores, columns=["polarity_v", "subjectivity_v"])


def _round6(total: int, den: int) -> float:
    num = abs(total) * 2_000_000 + den
    micros = num // (2 * den)
    return (micros if total >= 0 else -micros) / 1_000_000
