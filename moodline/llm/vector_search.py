"""Exact search for the vectors with the largest inner products, by a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import durable, shipped, shuffled, written


def matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors kept as bytes, as rows of whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist() if isinstance(column, pa.Array) else column), np.float64).reshape(-1, width)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def whole_vectors(vectors: DataFrame, scale: float) -> tuple[DataFrame, int]:
    """(vec_id, vector) with each component x as floor(scale * x), and the vectors' width.

    Vectors that are null or hold a null or non-finite component are left
    out; shorter ones count as ending in zeros.
    """
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    kept = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, width))
            for row, v in zip(rows, batch.column(1)):
                v = v.values.to_numpy(zero_copy_only=False)
                row[: len(v)] = np.floor(scale * v)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "vector"])

    return kept.mapInArrow(worker, "vec_id long, vector binary"), width


def annuli(
    vectors: DataFrame, width: int, n_pivots: int, rows_each: int, most_rings: int, seed: int
) -> tuple[DataFrame, pd.DataFrame, np.ndarray]:
    """Index every vector by its nearest pivot and the distance to it.

    Sorted by both, the vectors are cut into annuli of at most ``rows_each``
    rows: runs around one pivot with an inner and an outer radius. Equal
    vectors may fill many annuli. Neighbouring annuli form rings. Rings grow
    with the table, so that there are at most about ``most_rings`` of them and
    their radii fit the driver and a broadcast; those of the annuli stay a table.
    """
    chosen = vectors.orderBy(shuffled(seed, "vec_id")).limit(n_pivots)
    pivots = np.unique(matrix(chosen.toPandas()["vector"], width), axis=0)
    annuli_each = max(1, vectors.count() // (rows_each * most_rings))
    shared = shipped(vectors, pivots)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared()
        for batch in batches:
            rows = matrix(batch.column(1), width)
            d = distances(rows, pivots)
            at = d.argmin(axis=1)
            columns = [at.astype(np.int32), d[np.arange(len(at)), at], (rows * rows).sum(axis=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], ["vec_id", "vector", "pivot", "distance", "square"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annulus = ring = TaskContext.get().partitionId() << 32
        filled, pivot = 0, None
        for batch in batches:
            places = []
            for p in batch.column(2).to_pylist():
                if p != pivot or filled % rows_each == 0:
                    annulus += 1
                    if p != pivot or filled == rows_each * annuli_each:
                        ring, filled, pivot = annulus, 0, p
                filled += 1
                places.append((ring, annulus))
            rings, numbers = zip(*places) if places else ((), ())
            yield batch.append_column("ring", pa.array(rings, pa.int64())).append_column("annulus", pa.array(numbers, pa.int64()))

    schema = "vec_id long, vector binary, pivot int, distance double, square double"
    index = written(
        vectors.mapInArrow(nearest, schema)
        .repartitionByRange("pivot", "distance", "vec_id")
        .sortWithinPartitions("pivot", "distance", "vec_id")
        .mapInArrow(cut, f"{schema}, ring long, annulus long")
    )
    return index, radii(index, "ring").toPandas().sort_values("ring", ignore_index=True), pivots


def radii(index: DataFrame, *parts: str) -> DataFrame:
    """The inner and outer radius of each part of the index, and its largest squared length."""
    return index.groupBy("pivot", *parts).agg(
        F.min("distance").alias("inner"), F.max("distance").alias("outer"), F.max("square").alias("square")
    )


def best_of(annulus: pd.DataFrame, queries: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """Each query's k best vectors of one annulus that reach the query's floor, ties to smaller ids."""
    if annulus.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    annulus = annulus.sort_values("vec_id", ignore_index=True)
    ids, asked = annulus["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    scores = matrix(queries["vector"], width) @ matrix(annulus["vector"], width).T
    scores[asked[:, None] == ids] = -np.inf
    least = np.maximum(queries["floor"].to_numpy(), -1e300)
    if len(ids) > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    q, at = np.nonzero(scores >= least[:, None])
    order = np.lexsort((at, -scores[q, at], q))
    q, at = q[order], at[order]
    # Ties at the k-th score can leave a query more than k.
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    q, at = q[top], at[top]
    return pd.DataFrame({"query_id": asked[q], "vec_id": ids[at], "score": scores[q, at].astype(np.int64)})


def search(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    scale: float = 64.0,
    n_pivots: int = 64,
    rows_each: int = 1024,
    most_rings: int = 1 << 15,
    first: int = 2,
    queries_together: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """For each query the k other vectors with the largest inner products, exactly.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id. Components x count as floor(scale * x), so that scores are whole
    numbers. By the triangle inequality a vector of an annulus is no nearer to
    the query than the annulus's radii allow, which bounds its inner product.
    A query first visits the ``first`` annuli of the highest bounds in the most
    promising rings. Its k-th score there is its floor: it then visits just the
    annuli whose bounds reach it. A task compares at most ``queries_together``
    queries or so with one annulus at a time, whatever the table's size.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id. A query has fewer rows if there are fewer other vectors.
    Unusable vectors (see ``whole_vectors``) take no part; rows that repeat a
    vec_id are one vector; other columns are ignored. An empty table gives an
    empty result.
    """
    whole, width = whole_vectors(vectors.where("vec_id is not null").dropDuplicates(["vec_id"]), scale)
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index, rings, pivots = annuli(whole, width, n_pivots, rows_each, most_rings, seed)
    shared = shipped(vectors, (rings, pivots))
    finer = written(radii(index, "ring", "annulus").drop("pivot"))

    def promising(queries: DataFrame, most: int | None) -> DataFrame:
        """The rings, at most ``most``, that can reach each query's floor, and the query's distance to their pivots."""

        def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rings, pivots = shared()
            ring, inner, outer, square = (rings[c].to_numpy() for c in ("ring", "inner", "outer", "square"))
            for whole_batch in batches:
                for at in range(0, whole_batch.num_rows, 128):
                    batch = whole_batch.slice(at, 128)
                    rows = matrix(batch.column(1), width)
                    to_pivot = distances(rows, pivots)[:, rings["pivot"]]
                    length = (rows * rows).sum(axis=1)
                    gap = np.maximum(np.maximum(to_pivot - outer, inner - to_pivot) - 1e-6 * (1 + to_pivot), 0)
                    bound = (length[:, None] + square - gap**2) / 2
                    reached = bound + 1e-6 * np.abs(bound) >= batch.column(2).to_numpy()[:, None]
                    if most and most < len(ring):
                        best = np.argpartition(-bound, most - 1, axis=1)[:, :most]
                        reached = np.zeros_like(reached)
                        np.put_along_axis(reached, best, True, axis=1)
                    q, place = np.nonzero(reached)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(pa.array(q)) for c in batch.columns), *map(pa.array, (ring[place], to_pivot[q, place], length[q]))],
                        ["query_id", "vector", "floor", "ring", "to_pivot", "length"],
                    )

        schema = "query_id long, vector binary, floor double, ring long, to_pivot double, length double"
        return queries.select("query_id", "vector", "floor").mapInArrow(worker, schema)

    def visits(queries: DataFrame, most: int | None = None) -> DataFrame:
        """The annuli each query goes to: ``most`` of the highest bounds, or all that can reach its floor."""
        # Rounding of distances must not rule anything out.
        gap = F.expr("greatest(to_pivot - outer, inner - to_pivot, 1e-6 * (1 + to_pivot)) - 1e-6 * (1 + to_pivot)")
        bounded = promising(queries, most).join(finer, "ring").withColumn("bound", (F.col("length") + F.col("square") - gap * gap) / 2)
        if most:
            order = Window.partitionBy("query_id").orderBy(F.desc("bound"), "annulus")
            found = bounded.withColumn("place", F.row_number().over(order)).where(f"place <= {most}")
        else:
            found = bounded.where("bound + 1e-6 * abs(bound) >= floor")
        return durable(found.select("query_id", "vector", "floor", "annulus"))

    def matches(visited: DataFrame) -> DataFrame:
        """Meet each annulus with its visitors, in groups of bounded size on both sides."""
        groups = visited.groupBy("annulus").agg(F.ceil(F.count("*") / queries_together).cast("int").alias("groups"))
        visitors = visited.join(groups, "annulus").withColumn("group", F.pmod(F.xxhash64("query_id"), "groups")).drop("groups")
        members = index.select("annulus", "vec_id", "vector").join(groups, "annulus")
        members = members.withColumn("group", F.explode(F.expr("sequence(0L, groups - 1L)"))).drop("groups")
        found = (
            members.groupBy("annulus", "group")
            .cogroup(visitors.groupBy("annulus", "group"))
            .applyInPandas(lambda a, q: best_of(a, q, width, k), "query_id long, vec_id long, score long")
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")

    queries = index.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", F.lit(float("-inf")).alias("floor"))
    floors = matches(visits(queries, first)).where(f"rank = {k}").select("query_id", F.col("score").cast("double").alias("reached"))
    raised = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("reached", "floor"))
    return matches(visits(raised)).select("query_id", "rank", "vec_id", "score")
