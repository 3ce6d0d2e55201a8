"""Lexicon sentiment scoring as Spark expressions.

A lexicon maps lower-case words to a polarity in [-1000, 1000] and a
subjectivity in [0, 1000], both in thousandths. A post is scored as follows:

1. Tokens are the matches of ``[a-z]+('[a-z]+)?`` in the lower-cased text.
2. A token equal to a lexicon word is a hit worth (polarity, subjectivity)/1000.
3. If the token before a hit is the intensifier, both values are multiplied
   by its factor and clamped to [-1, 1] and [0, 1].
4. If the token before the hit -- or before that intensifier -- is a negator,
   the polarity is then multiplied by the negator factor.
5. Each score is the mean over hits, rounded half away from zero to six
   decimals, and exactly 0.0 without hits.

All arithmetic is exact: every hit value is an integer number of
``1 / scale`` units, where ``scale`` absorbs the denominators of both factors,
so sums are integer sums and the mean is rounded once with integer division.
That makes Neutral (exactly zero) and the 0.5 subjectivity threshold
reliable, which floating-point averages are not.

Two physical paths compute the same numbers:

* ``inline``: the lexicon is compiled into literal maps, bucketed by the
  hash of the word, and every post is scored by higher-order array
  functions -- no shuffle, no Python, constant-time lookups, and the same
  expression works on batch and streaming DataFrames;
* ``join``: tokens are exploded with their two predecessors, joined to the
  lexicon and summed per post key -- for lexicons too large to inline.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline import config
from moodline.functions.jsonval import sql_literal
from moodline.functions.text import tokens as token_array

_MICRO = 1_000_000


@dataclass(frozen=True)
class ScoringRules:
    """Intensifier and negator words and their factors."""

    intensifier: str = config.INTENSIFIER
    intensifier_factor: float = config.INTENSIFIER_FACTOR
    negators: tuple[str, ...] = config.NEGATORS
    negator_factor: float = config.NEGATOR_FACTOR

    @property
    def _ifac(self) -> Fraction:
        return Fraction(str(self.intensifier_factor))

    @property
    def _nfac(self) -> Fraction:
        return Fraction(str(self.negator_factor))

    @property
    def scale(self) -> int:
        """Units per 1.0; every intermediate hit value is a whole number of units."""
        return 1000 * self._ifac.denominator * self._nfac.denominator

    @property
    def base_factor(self) -> int:
        """Units per thousandth."""
        return self.scale // 1000


DEFAULT_RULES = ScoringRules()


def hit_units_sql(p_milli: str, s_milli: str, prev: str, prev2: str, rules: ScoringRules = DEFAULT_RULES) -> tuple[str, str]:
    """SQL for the polarity and subjectivity units of one hit given its two predecessors."""
    scale, base = rules.scale, rules.base_factor
    ifac, nfac = rules._ifac, rules._nfac
    # base is a multiple of the intensifier's denominator, so boosting is exact.
    boost = base * ifac.numerator // ifac.denominator
    negators = ", ".join(sql_literal(w) for w in rules.negators)
    intensified = f"coalesce({prev} = {sql_literal(rules.intensifier)}, false)"
    negated = f"(coalesce({prev} IN ({negators}), false) OR ({intensified} AND coalesce({prev2} IN ({negators}), false)))"
    p, s_ = f"CAST({p_milli} AS BIGINT)", f"CAST({s_milli} AS BIGINT)"
    p1 = f"(CASE WHEN {intensified} THEN least(greatest({p} * {boost}, {-scale}), {scale}) ELSE {p} * {base} END)"
    s1 = f"(CASE WHEN {intensified} THEN least(greatest({s_} * {boost}, 0), {scale}) ELSE {s_} * {base} END)"
    p2 = f"(CASE WHEN {negated} THEN ({p1} * {nfac.numerator}) div {nfac.denominator} ELSE {p1} END)"
    return p2, s1


def mean_score_sql(total: str, hits: str, scale: int) -> str:
    """SQL: round_half_away(total / (hits * scale), 6 decimals) as DOUBLE; 0.0 without hits."""
    micros = f"CAST(signum({total}) AS BIGINT) * ((abs({total}) * {2 * _MICRO} + {hits} * {scale}) div ({hits} * {2 * scale}))"
    return f"CASE WHEN {hits} = 0 THEN 0.0D ELSE ({micros}) / {float(_MICRO)}D END"


def polarity_label(score: Column) -> Column:
    """Positive above zero, Neutral at exactly zero (either sign), else Negative."""
    return (
        F.when(score > 0, F.lit(config.POSITIVE))
        .when(score == 0, F.lit(config.NEUTRAL))
        .otherwise(F.lit(config.NEGATIVE))
    )


def subjectivity_label(score: Column) -> Column:
    """Subjective at or above the threshold, else Objective."""
    return F.when(score >= F.lit(config.SUBJECTIVITY_THRESHOLD), F.lit(config.SUBJECTIVE)).otherwise(
        F.lit(config.OBJECTIVE)
    )


class Lexicon:
    """A scoring lexicon and the physical path used to apply it.

    ``Lexicon.load`` reads at most ``inline_max_words + 1`` rows: when the
    lexicon fits, it is compiled into the scoring expression (its size is
    thereby proven) and scoring stays a per-row expression; otherwise the
    lexicon stays a DataFrame and scoring joins exploded tokens to it.

    An inline lexicon is an array of small literal maps indexed by Spark's
    ``hash`` of the word, so a lookup costs one hash and about one string
    comparison however many words the lexicon holds.
    """

    def __init__(self, frame: DataFrame, entries: dict[str, tuple[int, int]] | None, buckets: dict[str, int] | None = None):
        self.frame = frame
        self.entries = entries
        self.buckets = buckets or {}

    @classmethod
    def load(cls, frame: DataFrame, inline_max_words: int = config.INLINE_LEXICON_MAX_WORDS) -> "Lexicon":
        words = frame.select(
            F.col("word").cast("string").alias("word"),
            F.col("polarity").cast("int").alias("polarity"),
            F.col("subjectivity").cast("int").alias("subjectivity"),
        ).where(F.col("word").isNotNull())
        # Size check first: at most inline_max_words + 1 rows reach the driver.
        head = words.limit(inline_max_words + 1)
        width = _bucket_count(inline_max_words)
        rows = head.select("*", F.pmod(F.hash("word"), F.lit(width)).alias("bucket")).collect()
        if len(rows) > inline_max_words:
            return cls(words, None)
        width = _bucket_count(len(rows))
        entries = {r["word"]: (int(r["polarity"] or 0), int(r["subjectivity"] or 0)) for r in rows}
        # hash(word) mod a power of two is unchanged when reduced to a smaller power of two.
        buckets = {r["word"]: int(r["bucket"]) % width for r in rows}
        return cls(words, entries, buckets)

    @property
    def inline(self) -> bool:
        return self.entries is not None

    @property
    def width(self) -> int:
        return _bucket_count(len(self.entries or {}))

    def lookup_sql(self, token: str) -> str:
        """SQL: STRUCT<p INT, s INT> of a token, or NULL when it is not a lexicon word."""
        return f"try_element_at(try_element_at({self.literal_map_sql()}, pmod(hash({token}), {self.width}) + 1), {token})"

    def literal_map_sql(self) -> str:
        """SQL text of the lexicon as ARRAY<MAP<STRING, STRUCT<p INT, s INT>>>, one map per hash bucket."""
        assert self.entries is not None
        empty = "CAST(map() AS map<string, struct<p: int, s: int>>)"
        groups: dict[int, list[str]] = {}
        for word in sorted(self.entries):
            groups.setdefault(self.buckets[word], []).append(word)
        maps = []
        for b in range(self.width):
            ws = groups.get(b)
            if not ws:
                maps.append(empty)
                continue
            keys = ", ".join(sql_literal(w) for w in ws)
            vals = ", ".join(f"named_struct('p', {self.entries[w][0]}, 's', {self.entries[w][1]})" for w in ws)
            maps.append(f"map_from_arrays(array({keys}), array({vals}))")
        return "array(" + ", ".join(maps) + ")"


def _bucket_count(words: int) -> int:
    """Power of two at least the number of words (16 at least)."""
    width = 16
    while width < words:
        width *= 2
    return width


_TOK = "__tokens"
_SUMS = "__sums"


def score_column_sums(tok: str, lexicon: Lexicon, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """STRUCT<n, p, s>: hit count and polarity/subjectivity unit sums of a token array.

    ``tok`` names a column holding the token array, so that the array is
    computed once per row and not once per lookup.
    """
    p, s = hit_units_sql("lex_hit.h.p", "lex_hit.h.s", "lex_hit.prev", "lex_hit.prev2", rules)
    per_token = (
        f"transform({tok}, (lex_tok, lex_pos) -> named_struct('h', {lexicon.lookup_sql('lex_tok')}, "
        f"'prev', get({tok}, lex_pos - 1), 'prev2', get({tok}, lex_pos - 2)))"
    )
    return F.expr(
        f"aggregate({per_token}, named_struct('n', 0L, 'p', 0L, 's', 0L), "
        f"(lex_acc, lex_hit) -> CASE WHEN lex_hit.h IS NULL THEN lex_acc "
        f"ELSE named_struct('n', lex_acc.n + 1, 'p', lex_acc.p + {p}, 's', lex_acc.s + {s}) END)"
    )


def _with_labels(df: DataFrame, n: str, p: str, s: str, scale: int, hits: str | None) -> DataFrame:
    counted = df.withColumn(hits, F.expr(n)) if hits else df
    return (
        counted.withColumn("polarity_v", F.expr(mean_score_sql(p, n, scale)))
        .withColumn("subjectivity_v", F.expr(mean_score_sql(s, n, scale)))
        .withColumn("polarity", polarity_label(F.col("polarity_v")))
        .withColumn("subjectivity", subjectivity_label(F.col("subjectivity_v")))
    )


def score(
    df: DataFrame,
    text_col: str,
    lexicon: Lexicon,
    key_cols: list[str] | None = None,
    rules: ScoringRules = DEFAULT_RULES,
    force_join: bool = False,
    hits: str | None = None,
) -> DataFrame:
    """Add polarity_v, polarity, subjectivity_v, subjectivity scored from ``text_col``.

    ``hits`` names a further column for the number of lexicon words found.

    Scores are never NULL: a NULL text has no tokens and scores 0.0.
    ``key_cols`` must identify rows uniquely; it is needed by the join path.
    """
    scale = rules.scale
    text = F.coalesce(F.col(text_col), F.lit(""))
    if lexicon.inline and not force_join:
        from moodline.operators.fence import evaluate_once

        # Tokenise once, then score once: the token array is referenced by
        # every lookup, and later filters on labels must not re-run scoring.
        cols = list(df.columns)
        tokenised = evaluate_once(df, cols, {_TOK: token_array(text)})
        summed = evaluate_once(tokenised, cols, {_SUMS: score_column_sums(_TOK, lexicon, rules)})
        out = _with_labels(summed, f"{_SUMS}.n", f"{_SUMS}.p", f"{_SUMS}.s", scale, hits)
        return out.drop(_SUMS)
    if not key_cols:
        raise ValueError("scoring with a large lexicon needs key columns that identify rows")
    return _score_by_join(df, text, lexicon, key_cols, rules, hits)


def _score_by_join(
    df: DataFrame, text: Column, lexicon: Lexicon, key_cols: list[str], rules: ScoringRules, hits_col: str | None
) -> DataFrame:
    from moodline.operators.joins import join_small

    tok = F.col(_TOK)
    with_neighbours = F.transform(
        tok, lambda t, i: F.struct(t.alias("t"), F.get(tok, i - 1).alias("prev"), F.get(tok, i - 2).alias("prev2"))
    )
    exploded = (
        df.select(*key_cols, token_array(text).alias(_TOK))
        .select(*key_cols, F.explode(with_neighbours).alias("x"))
        .select(*key_cols, F.col("x.t").alias("word"), F.col("x.prev").alias("prev"), F.col("x.prev2").alias("prev2"))
    )
    hits = join_small(exploded, lexicon.frame, on="word")
    p, s = hit_units_sql("polarity", "subjectivity", "prev", "prev2", rules)
    sums = hits.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(F.expr(p)).alias("__p"), F.sum(F.expr(s)).alias("__s")
    )
    out = df.join(sums, on=key_cols, how="left")
    out = _with_labels(out, "coalesce(__n, 0L)", "coalesce(__p, 0L)", "coalesce(__s, 0L)", rules.scale, hits_col)
    return out.drop("__n", "__p", "__s")
