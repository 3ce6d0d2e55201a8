"""A hidden Markov language model: latent states trained by Baum-Welch, texts scored by the forward recursion."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import sampled, shipped, written

#: Words other than the frequent ones share a symbol with those of a like ending.
ENDINGS = 1024
#: Tokens whose state probabilities are held at a time, and the longest run of tokens trained as one sequence.
TOGETHER, RUN = 400_000, 4096
#: Distinct words that a task counts before it hands the counts on.
COUNTED_TOGETHER = 500_000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count, level) over all texts, written once; an eighth more or so in count is one level up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words(text.as_py()))
                if len(counts) > COUNTED_TOGETHER:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    summed = counts.groupBy("word").agg(F.sum("n").alias("count"))
    return written(summed.withColumn("level", F.floor(8 * F.log2("count")).cast("int")))


def frequent_level(counts: DataFrame, most: int) -> int:
    """The lowest level such that at most ``most`` words lie on it or above."""
    levels = sorted(((r["level"], r["n"]) for r in counts.groupBy("level").agg(F.count("*").alias("n")).collect()), reverse=True)
    cut = levels[0][0] + 1 if levels else 0
    for level, n in levels:
        most -= n
        if most < 0:
            break
        cut = level
    return cut


def nested_samples(texts: DataFrame, shares: list[int], least: int, seed: int) -> list[DataFrame]:
    """Random samples of one text in each of ``shares``, every smaller one drawn from the one before it.

    They grow with the table; each has at least about ``least`` texts, if there are as many.
    """
    n, found = texts.count(), [texts]
    for share in shares:
        found.append(written(found[-1].where(sampled(max(n // share, least), n, seed, "row"))))
    return found[1:]


def encode(docs: DataFrame, frequent: list[bytes]) -> DataFrame:
    """Each text as symbols, written once: frequent words, endings of the others, and one end.

    Columns: row (unique), doc_id, train, symbols, and the other words with
    their numbers of occurrences.
    """
    shared = shipped(docs, frequent)
    schema = "row long, doc_id long, train boolean, symbols array<int>, words array<binary>, counts array<int>"

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w: i for i, w in enumerate(shared())}
        first, end = len(known), len(known) + ENDINGS
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                symbols, others = [], []
                for text in part.column(2):
                    tokens = words(text.as_py())
                    rest = Counter(w for w in tokens if w not in known)
                    met = {w: first + crc32(w[-3:]) % ENDINGS for w in rest}
                    symbols.append(np.array([known[w] if w in known else met[w] for w in tokens] + [end], np.int32))
                    others.append(rest)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(symbols))),
                        part.column(0),
                        part.column(1),
                        pa.array(symbols, pa.list_(pa.int32())),
                        pa.array([list(o) for o in others], pa.list_(pa.binary())),
                        pa.array([list(o.values()) for o in others], pa.list_(pa.int32())),
                    ],
                    [f.split()[0] for f in schema.split(", ")],
                )
                row += len(symbols)

    columns = docs.select(F.col("doc_id").cast("long"), F.coalesce("train", F.lit(False)), F.col("text").cast("string"))
    return written(columns.mapInArrow(worker, schema))


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities; emission has a row for each symbol."""

    start: np.ndarray
    move: np.ndarray
    emission: np.ndarray

    @classmethod
    def blank(cls, n_states: int, n_symbols: int, seed: int) -> HiddenMarkov:
        """States that last, with emissions close to each other; training makes them differ."""
        emission = np.random.default_rng(seed).uniform(0.5, 1.5, (n_symbols, n_states))
        move = np.full((n_states, n_states), 0.05 / n_states) + 0.95 * np.eye(n_states)
        return cls(np.full(n_states, 1 / n_states), move, emission / emission.sum(axis=0))

    def forward(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10-probability of each sequence of symbols, all in step and rescaled at each."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        flat = np.concatenate([texts[i] for i in order])
        lengths = np.array([len(texts[i]) for i in order])
        starts = np.cumsum(lengths) - lengths
        total, state = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for t in range(int(lengths[0])):
            n = int(np.searchsorted(-lengths, -t, "left"))
            state = state[:n] * self.emission[flat[starts[:n] + t]]
            scale = state.sum(axis=1)
            total[:n] += np.log10(scale)
            state = (state / scale[:, None]) @ self.move
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expect(self, runs: list[np.ndarray], into: np.ndarray, moves: np.ndarray, starts_: np.ndarray) -> None:
        """Add the expected uses of emissions, transitions and starts by Baum-Welch's forward-backward pass."""
        runs = sorted(runs, key=len, reverse=True)
        flat, lengths = np.concatenate(runs), np.array([len(r) for r in runs])
        first = np.cumsum(lengths) - lengths
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        emitted = self.emission[flat]
        ahead = np.empty_like(emitted)
        scale = np.empty(len(flat))
        state = np.tile(self.start, (len(runs), 1))
        for t, n in enumerate(active):
            at = first[:n] + t
            state = state[:n] * emitted[at]
            scale[at] = s = state.sum(axis=1)
            ahead[at] = state = state / s[:, None]
            state = state @ self.move
        emitted /= scale[:, None]
        back = np.ones((len(runs), len(self.start)))
        for t in range(len(active) - 1, -1, -1):
            at = first[: active[t]] + t
            here = ahead[at]
            if t + 1 < len(active):
                n = active[t + 1]
                coming = emitted[at[:n] + 1] * back[:n]
                moves += here[:n].T @ coming * self.move
                back[:n] = coming @ self.move.T
            ahead[at] = here * back[: active[t]]
        starts_ += ahead[first].sum(axis=0)
        for k in range(len(self.start)):
            into[:, k] += np.bincount(flat, ahead[:, k], len(into))

    def learned(self, uses: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> HiddenMarkov:
        """The next parameters; words rare in a state lean on their share of all text."""
        overall = (uses.sum(axis=1) + 1) / (uses.sum() + len(uses))
        lean = len(uses) / 10
        emission = (uses + lean * overall[:, None]) / (uses.sum(axis=0) + lean)
        move = (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True)
        return HiddenMarkov((starts + 1) / (starts + 1).sum(), move, emission)


def runs(symbols: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """All tokens as runs of bounded length, in groups of bounded size."""
    group, size = [], 0
    for text in symbols:
        for at in range(0, len(text), RUN):
            group.append(text[at : at + RUN])
            size += len(group[-1])
            if size >= TOGETHER:
                yield group
                group, size = [], 0
    if group:
        yield group


def arrays(column: pa.Array) -> list[np.ndarray]:
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    return [values[i:j] for i, j in zip(offsets[:-1], offsets[1:])]


def baum_welch(texts: DataFrame, model: HiddenMarkov) -> tuple[HiddenMarkov, np.ndarray]:
    """One step over the ``symbols`` of all texts: expected counts are summed in each task, then across tasks.

    Returns the new model and how often each symbol occurs. What reaches the
    driver has one row for each symbol, whatever the number of texts.
    """
    shared = shipped(texts, model)
    n_symbols, n_states = model.emission.shape
    names = [f"s{k}" for k in range(n_states)]

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared()
        uses, moves, starts = np.zeros((n_symbols, n_states)), np.zeros((n_states, n_states)), np.zeros(n_states)
        n = np.zeros(n_symbols, np.int64)
        for batch in batches:
            for group in runs(arrays(batch.column(0))):
                now.expect(group, uses, moves, starts)
                n += np.bincount(np.concatenate(group), minlength=n_symbols)
        seen = np.flatnonzero(n)
        table = np.vstack([uses[seen], moves, starts])
        ids = np.concatenate([seen, n_symbols + np.arange(n_states + 1)])
        n = np.concatenate([n[seen], np.zeros(n_states + 1, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(n), *(pa.array(np.ascontiguousarray(c)) for c in table.T)], ["symbol", "n", *names]
        )

    summed = (
        texts.select("symbols")
        .mapInArrow(worker, ", ".join(["symbol long", "n long", *(f"{c} double" for c in names)]))
        .groupBy("symbol")
        .agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in names))
        .toPandas()
    )
    total = np.zeros((n_symbols + n_states + 1, n_states))
    total[summed["symbol"]] = summed[names]
    counts = np.zeros(len(total), np.int64)
    counts[summed["symbol"]] = summed["n"]
    return model.learned(total[:n_symbols], total[n_symbols:-1], total[-1]), counts[:n_symbols]


def score_texts(
    docs: DataFrame,
    n_states: int = 8,
    most_frequent: int = 1 << 16,
    steps: dict[int, int] = {64: 8, 16: 4, 4: 2, 1: 1},
    least_texts: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents marked ``train`` and give every document its log-probability.

    ``docs`` has doc_id, text and train. Tokens are the words between ASCII
    white space, A-Z in lower case, and one end for each text.

    In each hidden state the model draws a symbol: a frequent word (at most
    ``most_frequent`` are told apart) or, for any other word, its ending. A word is then drawn among those of its ending by
    add-one counts over the whole training text, with one place for a word
    never seen.

    ``steps`` says how many Baum-Welch steps see one in so many training texts
    (but no fewer than about ``least_texts``): many steps on small samples tell
    the states apart, few on large ones make them exact. One step over all
    training texts always comes last. Every sample grows with the table and
    every step runs in tasks. The counts of the less frequent words never leave
    the executors.

    Returns one row per input row: doc_id, n_tokens, n_known (tokens that
    occur in training texts), train_tokens, base_score (the add-one unigram's
    log10-probability) and score (the model's). A null text has the end alone,
    a null ``train`` means no; repeated rows are scored one by one, other
    columns are ignored. Without training texts all words are unseen.
    An empty table gives an empty result.
    """
    counted = word_counts(docs.where("train"))
    cut = frequent_level(counted, most_frequent)
    frequent = sorted(bytes(r["word"]) for r in counted.where(F.col("level") >= cut).select("word").collect())
    encoded = encode(docs, frequent)
    n_symbols, end = len(frequent) + ENDINGS + 1, len(frequent) + ENDINGS

    model = HiddenMarkov.blank(n_states, n_symbols, seed)
    texts = encoded.where("train").select("row", "symbols")
    shares = sorted(steps.keys() - {1})
    for share, sample in reversed([*zip(shares, nested_samples(texts, shares, least_texts, seed))]):
        for _ in range(steps[share]):
            model, _ = baum_welch(sample, model)
    for _ in range(max(1, steps.get(1, 1))):
        model, counts = baum_welch(texts, model)

    others = encoded.select("row", F.explode(F.arrays_zip("words", "counts")).alias("o")).select(
        "row", F.col("o.words").alias("word"), F.col("o.counts").alias("n")
    )
    by_word = counted.where(F.col("level") < cut).select("word", "count")
    ending = F.pmod(F.crc32(F.unhex(F.expr("right(hex(word), 6)"))), F.lit(ENDINGS))
    by_ending = by_word.groupBy(ending.alias("ending")).agg(F.count("*").alias("kinds"), F.sum("count").alias("n")).collect()
    places = np.ones(ENDINGS)
    for r in by_ending:
        places[r["ending"]] += r["kinds"] + r["n"]
    own = np.concatenate([np.arange(len(frequent)), [end]])
    total = int(counts.sum())
    kinds = int((counts[own] > 0).sum()) + sum(r["kinds"] for r in by_ending)

    model.emission[len(frequent) : end] /= places[:, None]
    log_count = np.zeros(n_symbols)
    log_count[own] = np.log10(counts[own] + 1)
    known = np.zeros(n_symbols, np.int64)
    known[own] = counts[own] > 0
    shared = shipped(docs, (model, log_count, known))

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, log_count, known = shared()
        for batch in batches:
            texts = arrays(batch.column(2))
            scores = np.empty(len(texts))
            sizes = np.cumsum([len(t) for t in texts])
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // (4 * TOGETHER))) + 1):
                scores[part] = model.forward([texts[i] for i in part])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([int(known[t].sum()) for t in texts], pa.int64()),
                    pa.array([float(log_count[t].sum()) for t in texts], pa.float64()),
                    pa.array(scores),
                ],
                ["row", "doc_id", "n_tokens", "known", "logs", "score"],
            )

    scored = encoded.select("row", "doc_id", "symbols").mapInArrow(
        worker, "row long, doc_id long, n_tokens long, known long, logs double, score double"
    )
    rest = (
        others.join(by_word, "word")
        .groupBy("row")
        .agg(F.sum("n").alias("more_known"), F.sum(F.expr("n * log10(count + 1)")).alias("more_logs"))
    )
    logs = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
