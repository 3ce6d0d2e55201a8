"""Analytics over stored time-series points.

A point has a series name (``measurement``), two tags (``polarity_cat``,
``subjectivity_cat``), three fields (``polarity_val``, ``subjectivity_val``,
``text``) and a ``point_time``. Labels are compared exactly -- 'positive' is
not 'Positive' and NULL matches nothing -- and every stored row counts,
including repeated writes of one point, unless an operator says otherwise.

Time buckets are aligned to UTC regardless of the session time zone.
Aggregations are hash aggregations with map-side partial aggregation, so a
hot minute, text or label is combined on each executor before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline import config
from moodline.functions.scoring import DEFAULT_RULES, Lexicon, ScoringRules, polarity_label, score, subjectivity_label
from moodline.functions.jsonval import sql_literal
from moodline.functions.text import TOKEN_PATTERN, tokens
from moodline.functions.timeutil import utc_day
from moodline.operators.joins import join_small
from moodline.operators.topk import top_k_per_group
from moodline.sources.tables import POINT_COLUMNS

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
_TOKENS_SQL = f"regexp_extract_all(lower(coalesce(text, '')), {sql_literal(TOKEN_PATTERN)}, 0)"


def parse_instant(value: str) -> datetime:
    """An ISO-8601 instant; a value without zone is taken as UTC."""
    instant = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return instant


def parse_duration(value: str) -> timedelta:
    """'10 seconds', '1 minute', '2 hours', '1 day' -> timedelta."""
    amount, unit = value.split()
    unit = unit.lower().rstrip("s")
    return timedelta(seconds=float(amount) * _UNITS[unit])


def of_series(points: DataFrame, measurement: str | None) -> DataFrame:
    """Points whose measurement equals ``measurement`` exactly (all when None)."""
    if measurement is None:
        return points
    return points.where(F.col("measurement") == F.lit(measurement))


def in_lookback(points: DataFrame, now: str, lookback: str) -> DataFrame:
    """Points with now - lookback <= point_time < now (literal bounds reach the scan).

    On a point store partitioned by UTC ``day`` the matching days are also
    selected explicitly, so only their folders are listed and read.
    """
    end = parse_instant(now)
    start = end - parse_duration(lookback)
    out = points
    if "day" in points.columns:
        first = start.astimezone(timezone.utc).date()
        last = (end - timedelta(microseconds=1)).astimezone(timezone.utc).date()
        out = out.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
    return out.where((F.col("point_time") >= F.lit(start)) & (F.col("point_time") < F.lit(end)))


def recent_points(points: DataFrame, now: str, lookback: str = "1 hour") -> DataFrame:
    return in_lookback(points, now, lookback).select(*POINT_COLUMNS)


def tag_filter(points: DataFrame, measurement: str, **tags: str) -> DataFrame:
    """Points of one series whose tags equal the given values exactly."""
    out = of_series(points, measurement)
    for tag, value in tags.items():
        out = out.where(F.col(tag) == F.lit(value))
    return out.select(*POINT_COLUMNS)


def category_counts(points: DataFrame, measurement: str, tag: str = "polarity_cat") -> DataFrame:
    """Points per distinct value of ``tag`` (NULL is a value of its own)."""
    return of_series(points, measurement).groupBy(tag).agg(F.count(F.lit(1)).alias("points"))


def sentiment_per_window(points: DataFrame, measurement: str, width: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Posts and mean scores per tumbling (or sliding) window of point_time."""
    w = F.window("point_time", width, slide) if slide else F.window("point_time", width)
    agg = of_series(points, measurement).groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity_val").alias("avg_polarity"),
        F.avg("subjectivity_val").alias("avg_subjectivity"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "posts",
        "avg_polarity",
        "avg_subjectivity",
    )


def rolling_sentiment(points: DataFrame, measurement: str, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Posts and mean polarity per sliding window; each point lands in length/slide windows."""
    return sentiment_per_window(points, measurement, length, slide).select(
        "window_start", "window_end", "posts", "avg_polarity"
    )


def _count_label(col: str, value: str) -> Column:
    return F.count_if(F.col(col) == F.lit(value))


def daily_sentiment_summary(points: DataFrame, measurement: str) -> DataFrame:
    return of_series(points, measurement).groupBy(utc_day(F.col("point_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity_val").alias("avg_polarity"),
        F.avg("subjectivity_val").alias("avg_subjectivity"),
        _count_label("polarity_cat", config.POSITIVE).alias("positive"),
        _count_label("polarity_cat", config.NEUTRAL).alias("neutral"),
        _count_label("polarity_cat", config.NEGATIVE).alias("negative"),
        _count_label("subjectivity_cat", config.SUBJECTIVE).alias("subjective"),
    )


def category_counts_per_minute(points: DataFrame, measurement: str) -> DataFrame:
    return (
        of_series(points, measurement)
        .groupBy(F.window("point_time", "1 minute").alias("w"), "polarity_cat")
        .agg(F.count(F.lit(1)).alias("points"))
        .select(F.col("w.start").alias("window_start"), "polarity_cat", "points")
    )


def label_crosstab(points: DataFrame, measurement: str) -> DataFrame:
    """Counts per (polarity, subjectivity) pair, per polarity, and overall."""
    rolled = (
        of_series(points, measurement)
        .rollup("polarity_cat", "subjectivity_cat")
        .agg(F.count(F.lit(1)).alias("points"), F.grouping_id().alias("gid"))
    )
    level = F.when(F.col("gid") == 0, "pair").when(F.col("gid") == 1, "polarity").otherwise("all")
    return rolled.select(level.alias("level"), "polarity_cat", "subjectivity_cat", "points")


def score_histogram(points: DataFrame, measurement: str, width: str = "0.1") -> DataFrame:
    """Points per polarity bin [k * width, (k + 1) * width).

    A bin's border is the double nearest to the decimal multiple, so 0.3
    lands in bin 0.3. From 2^52 on a double is a whole number and its own
    border for widths that divide 1.
    """
    value = F.col("polarity_val")

    def border(k):
        return (k.cast("decimal(20,0)") * F.lit(width).cast("decimal(10,4)")).cast("double")

    near = F.floor(value / F.lit(float(width)))
    # The division may round across a border; the neighbours settle it.
    k = F.when(border(near + 1) <= value, near + 1).when(border(near) > value, near - 1).otherwise(near)
    low = F.when(F.abs(value) >= F.lit(float(2**52)), value).otherwise(border(k))
    return of_series(points, measurement).groupBy(low.alias("bin_low")).agg(F.count(F.lit(1)).alias("points"))


def busiest_minutes(points: DataFrame, measurement: str, k: int = 10) -> DataFrame:
    """The k minutes with most points (ties: earlier first), ranked 1..k."""
    per_minute = sentiment_per_window(points, measurement, "1 minute")
    top = per_minute.orderBy(F.col("posts").desc(), F.col("window_start").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("window_start").asc()))
    return top.select(rank.cast("int").alias("rank"), "window_start", "posts", "avg_polarity")


def volume_spikes(points: DataFrame, measurement: str, factor: float = 3.0, minimum: int = 10) -> DataFrame:
    """Hours whose count is >= minimum and >= factor x the mean of the 24 hours before.

    Each hour's count is sent to the 24 hours that follow it and summed
    there, so the baseline is an equi-join and not a time-ordered window
    over the whole series.
    """
    hour_us = 3_600_000_000
    hourly = (
        of_series(points, measurement)
        .groupBy(F.window("point_time", "1 hour").start.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    spread_forward = hourly.select(
        "hour_start", "posts", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("k")
    ).select(
        F.timestamp_micros(F.unix_micros("hour_start") + F.col("k").cast("long") * F.lit(hour_us)).alias("hour_start"),
        F.col("posts").alias("earlier"),
    )
    baseline = spread_forward.groupBy("hour_start").agg(F.sum("earlier").alias("earlier"))
    joined = hourly.join(baseline, on="hour_start", how="left")
    base = F.coalesce(F.col("earlier"), F.lit(0)).cast("double") / F.lit(24.0)
    return joined.select("hour_start", "posts", base.alias("baseline")).where(
        (F.col("posts") >= F.lit(minimum)) & (F.col("posts") >= F.lit(factor) * F.col("baseline"))
    )


def _term_filter(text: Column, terms: list[str]) -> Column:
    wanted = sorted({t.lower() for t in terms})
    cond = F.lit(True)
    for term in wanted:
        # A token match implies a substring match; this cheap test runs first.
        cond = cond & F.contains(F.lower(text), F.lit(term))
    if not wanted:
        return cond
    # Every term is among the tokens; the text is tokenised once for all terms.
    missing = F.array_except(F.array(*[F.lit(t) for t in wanted]), tokens(text))
    return cond & (F.size(missing) == 0)


def post_search(points: DataFrame, terms: list[str], polarity: str | None = None) -> DataFrame:
    """Points whose text tokens include every term, optionally with one polarity label."""
    out = points
    if polarity is not None:
        out = out.where(F.col("polarity_cat") == F.lit(polarity))
    return out.where(_term_filter(F.col("text"), terms))


POINT_IDENTITY = ["measurement", "polarity_cat", "subjectivity_cat", "point_time"]


def point_upsert(points: DataFrame) -> DataFrame:
    """One row per (measurement, tags, point_time): the one with the highest write_seq.

    NULL tags are equal to each other, as grouping keys; a hot identity is
    reduced on each executor before the shuffle (max_by is partial).
    """
    latest = points.groupBy(*POINT_IDENTITY).agg(F.max_by(F.struct(*POINT_COLUMNS), F.col("write_seq")).alias("p"))
    return latest.select(*[F.col(f"p.{c}").alias(c) for c in POINT_COLUMNS])


def merge_points(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new writes into a points table by identity: a later write replaces an earlier one."""
    return point_upsert(existing.select(*POINT_COLUMNS).unionByName(incoming.select(*POINT_COLUMNS)))


def expected_labels(points: DataFrame) -> DataFrame:
    return points.withColumn("expected_polarity", polarity_label(F.col("polarity_val"))).withColumn(
        "expected_subjectivity", subjectivity_label(F.col("subjectivity_val"))
    )


def label_consistency_check(points: DataFrame) -> DataFrame:
    """Points whose labels differ from the labels their values imply."""
    e = expected_labels(points)
    differs = ~F.col("polarity_cat").eqNullSafe(F.col("expected_polarity")) | ~F.col(
        "subjectivity_cat"
    ).eqNullSafe(F.col("expected_subjectivity"))
    return e.where(differs).select(
        "write_seq", "polarity_cat", "expected_polarity", "subjectivity_cat", "expected_subjectivity"
    )


def _share(count: Column, total: Column) -> Column:
    return F.when(total > 0, count.cast("double") / total)


def last_hour_summary(points: DataFrame, measurement: str, now: str, lookback: str = "1 hour") -> DataFrame:
    recent = in_lookback(of_series(points, measurement), now, lookback)
    agg = recent.agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity_val").alias("avg_polarity"),
        F.avg("subjectivity_val").alias("avg_subjectivity"),
        _count_label("polarity_cat", config.POSITIVE).alias("pos"),
        _count_label("polarity_cat", config.NEUTRAL).alias("neu"),
        _count_label("polarity_cat", config.NEGATIVE).alias("neg"),
    )
    return agg.select(
        "posts",
        "avg_polarity",
        "avg_subjectivity",
        _share(F.col("pos"), F.col("posts")).alias("positive_share"),
        _share(F.col("neu"), F.col("posts")).alias("neutral_share"),
        _share(F.col("neg"), F.col("posts")).alias("negative_share"),
    )


def sentiment_share_per_hour(points: DataFrame, measurement: str) -> DataFrame:
    agg = (
        of_series(points, measurement)
        .groupBy(F.window("point_time", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            _count_label("polarity_cat", config.POSITIVE).alias("pos"),
            _count_label("polarity_cat", config.NEGATIVE).alias("neg"),
        )
    )
    return agg.select(
        "window_start",
        "posts",
        _share(F.col("pos"), F.col("posts")).alias("positive_share"),
        _share(F.col("neg"), F.col("posts")).alias("negative_share"),
    )


def duplicate_posts(points: DataFrame, measurement: str, min_points: int = 2) -> DataFrame:
    """Texts ('' excluded) held by at least ``min_points`` points, with first and last time."""
    return (
        of_series(points, measurement)
        .where(F.col("text") != "")
        .groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min("point_time").alias("first_time"),
            F.max("point_time").alias("last_time"),
        )
        .where(F.col("points") >= F.lit(min_points))
    )


def approx_distinct_texts(points: DataFrame, measurement: str, rsd: float = 0.01) -> DataFrame:
    return of_series(points, measurement).groupBy(utc_day(F.col("point_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("text", rsd).alias("distinct_texts"),
    )


def approx_polarity_quantiles(points: DataFrame, measurement: str, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("polarity_val", [0.1, 0.5, 0.9], accuracy)
    agg = of_series(points, measurement).groupBy(utc_day(F.col("point_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), q.alias("q")
    )
    return agg.select("day", "posts", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def lexicon_coverage(points: DataFrame, lexicon: Lexicon, measurement: str) -> DataFrame:
    """Per UTC day: posts, and posts without any lexicon word (a silent Neutral)."""
    series = of_series(points, measurement)
    if lexicon.inline:
        hit = F.expr(f"exists({_TOKENS_SQL}, w -> {lexicon.lookup_sql('w')} IS NOT NULL)")
        flagged = series.select("point_time", hit.alias("hit"))
    else:
        words = series.select("write_seq", F.explode(F.array_distinct(tokens(F.col("text")))).alias("word"))
        known = join_small(words, lexicon.frame.select("word"), on="word")
        hits = known.select("write_seq").distinct().withColumn("hit", F.lit(True))
        flagged = series.join(hits, "write_seq", "left").select(
            "point_time", F.coalesce(F.col("hit"), F.lit(False)).alias("hit")
        )
    agg = flagged.groupBy(utc_day(F.col("point_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(~F.col("hit")).alias("no_hit_posts")
    )
    return agg.select("day", "posts", "no_hit_posts", (F.col("no_hit_posts") / F.col("posts")).alias("no_hit_share"))


def lexicon_hit_counts(points: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per lexicon word: token hits over all texts, and points holding it.

    Both are counted in one aggregation by word. Only hits are exploded if the
    lexicon is inline; otherwise every token is, and the words meet the
    lexicon once they are counted.
    """
    found = F.expr(f"filter({_TOKENS_SQL}, w -> {lexicon.lookup_sql('w')} IS NOT NULL)") if lexicon.inline else tokens(F.col("text"))

    def counted(words: Column, hits: int, held: int) -> Column:
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(hits).alias("hits"), F.lit(held).alias("points")))

    each = F.concat(counted(F.col("found"), 1, 0), counted(F.array_distinct("found"), 0, 1))
    counts = (
        points.select(found.alias("found"))
        .select(F.inline(each))
        .groupBy("word")
        .agg(F.sum("hits").alias("hits"), F.sum("points").alias("points"))
    )
    return counts if lexicon.inline else counts.join(lexicon.frame.select("word"), "word", "left_semi")


def top_terms_by_label(
    points: DataFrame,
    measurement: str,
    labels: tuple[str, ...] = (config.POSITIVE, config.NEGATIVE),
    k: int = 20,
    min_length: int = 3,
) -> DataFrame:
    """Per label, the k tokens held by most points (ties by token), ranked 1..k."""
    series = of_series(points, measurement).where(F.col("polarity_cat").isin(list(labels)))
    distinct_tokens = F.array_distinct(F.filter(tokens(F.col("text")), lambda t: F.length(t) >= min_length))
    per_token = (
        series.select("polarity_cat", F.explode(distinct_tokens).alias("token"))
        .groupBy("polarity_cat", "token")
        .agg(F.count(F.lit(1)).alias("points"))
    )
    ranked = top_k_per_group(per_token, ["polarity_cat"], [F.col("points").desc(), F.col("token").asc()], k, "token")
    return ranked.select("polarity_cat", "rank", "token", "points")


def trending_terms(points: DataFrame, measurement: str, k: int = 10, days_before: int = 7) -> DataFrame:
    """Per day, the k tokens whose share of posts rose most clearly against the days before.

    The score is the log-likelihood ratio of the two shares. Each token has
    one row per day at most when it is compared with its past.
    """
    series = of_series(points, measurement).withColumn("day", utc_day(F.col("point_time")))
    number = F.unix_date("day")
    before = Window.orderBy(number).rangeBetween(-days_before, -1)
    daily = series.groupBy("day").agg(F.count(F.lit(1)).alias("n")).withColumn("m", F.sum("n").over(before))
    held = series.select("day", "polarity_val", F.explode(F.array_distinct(tokens(F.col("text")))).alias("token"))
    counts = held.groupBy("day", "token").agg(F.count(F.lit(1)).alias("a"), F.avg("polarity_val").alias("avg_polarity"))
    past = F.sum("a").over(before.partitionBy("token"))
    # One row per calendar day.
    both = counts.withColumn("b", F.coalesce(past, F.lit(0))).join(F.broadcast(daily.where("m > 0")), "day")
    score = F.expr(
        "2 * (a * ln(a / (n * ((a + b) / (n + m)))) + CASE WHEN b > 0 THEN b * ln(b / (m * ((a + b) / (n + m)))) ELSE 0 END)"
    )
    risen = both.where("a * m > b * n").withColumn("score", F.round(score, 6))
    ranked = top_k_per_group(risen, ["day"], [F.col("score").desc(), F.col("token").asc()], k, "token")
    return ranked.select("day", "rank", "token", F.col("a").alias("posts"), "score", "avg_polarity")


def rescore_points(points: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Points whose labels change when their stored text is scored again."""
    scored = score(points.select(*POINT_COLUMNS), "text", lexicon, key_cols=["write_seq"])
    changed = ~F.col("polarity").eqNullSafe(F.col("polarity_cat")) | ~F.col("subjectivity").eqNullSafe(
        F.col("subjectivity_cat")
    )
    return scored.where(changed).select(
        "write_seq",
        "polarity_cat",
        F.col("polarity").alias("new_polarity"),
        "subjectivity_cat",
        F.col("subjectivity").alias("new_subjectivity"),
        "polarity_val",
        F.col("polarity_v").alias("new_polarity_v"),
        "subjectivity_val",
        F.col("subjectivity_v").alias("new_subjectivity_v"),
    )


def lexicon_diff(points: DataFrame, old: Lexicon, new: Lexicon, measurement: str) -> DataFrame:
    """Per UTC day: points whose label would change from one lexicon to another, by kind and pair of labels."""
    series = of_series(points, measurement).select("write_seq", utc_day(F.col("point_time")).alias("day"), "text")
    before = score(series, "text", old, key_cols=["write_seq"]).select(
        *series.columns, F.col("polarity").alias("old_polarity"), F.col("subjectivity").alias("old_subjectivity")
    )
    both = score(before, "text", new, key_cols=["write_seq"])
    labels = [
        F.struct(F.lit(kind).alias("label_kind"), F.col(f"old_{kind}").alias("old_label"), F.col(kind).alias("new_label"))
        for kind in ("polarity", "subjectivity")
    ]
    changes = both.select("day", F.inline(F.array(*labels))).where("old_label != new_label")
    return changes.groupBy("day", "label_kind", "old_label", "new_label").agg(F.count(F.lit(1)).alias("points"))


def suggest_lexicon_words(
    points: DataFrame, lexicon: Lexicon, measurement: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Words the lexicon lacks, with the mood of the posts that use them.

    Only posts with a lexicon word show a mood and count, once per word.
    """
    series = of_series(points, measurement).select("write_seq", "text")
    moods = score(series, "text", lexicon, key_cols=["write_seq"], rules=rules, hits="hits").where("hits > 0")
    words = moods.select("polarity_v", F.explode(F.array_distinct(tokens(F.col("text")))).alias("token"))
    per_word = words.groupBy("token").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("polarity_v") > 0).alias("positive"),
        F.count_if(F.col("polarity_v") < 0).alias("negative"),
        F.avg("polarity_v").alias("avg_polarity"),
    )
    known = lexicon.frame.select(F.col("word").alias("token"))
    return per_word.where(~F.col("token").isin(rules.intensifier, *rules.negators)).join(known, "token", "left_anti")
