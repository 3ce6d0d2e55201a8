"""Near-duplicate detection by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import durable

FINGERPRINT_BITS = 64
#: Shingles whose bits are counted at a time, so that memory does not follow a text's length.
COUNTED_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle: int, seed: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: n - 1]]
    stops = [e - 1 for e in (ends[shingle - 1 :] if len(words) >= shingle else ends[-1:])]
    ones = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        part = zip(starts[at : at + COUNTED_AT_ONCE], stops[at : at + COUNTED_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], seed) for i, j in part], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit number.

    Words are runs without ASCII white space in the text with A-Z in lower
    case; a text with fewer words than a shingle has one shingle.
    """

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(worker, "doc_id long, fingerprint long")


class BKTree:
    """Fingerprints by Hamming distance: a node's children are keyed by their distance to it.

    Adding a fingerprint joins it to the groups of all members within the
    radius. Only edges whose distance can lead to such a member are followed.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []
        self.groups = 0

    def root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def add(self, value: int) -> None:
        new = len(self.values)
        self.values.append(value)
        self.children.append({})
        self.group.append(new)
        self.groups += 1
        if not new:
            return
        open_nodes = [0]
        # Once all members form one group, further neighbours cannot join anything.
        while open_nodes and self.groups > 1:
            at = open_nodes.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= self.radius and (a := self.root(at)) != (b := self.root(new)):
                self.group[max(a, b)] = min(a, b)
                self.groups -= 1
            for d, child in self.children[at].items():
                if abs(d - distance) <= self.radius:
                    open_nodes.append(child)
        at = 0
        while (child := self.children[at].get(d := (self.values[at] ^ value).bit_count())) is not None:
            at = child
        self.children[at][d] = new


def band_keys(fingerprint: Column, radius: int) -> Column:
    """Keys of which two fingerprints within the radius share at least one.

    The bits are cut into radius + 2 bands; at most ``radius`` of them can
    differ, so that some pair of bands is equal in both.
    """
    edges = [FINGERPRINT_BITS * i // (radius + 2) for i in range(radius + 3)]
    keys = []
    for k, pair in enumerate(combinations(range(radius + 2), 2)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in pair)
        signed = mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        keys.append(F.struct(F.lit(k).alias("bands"), fingerprint.bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.array(*keys)


def fingerprint_links(nodes: DataFrame, radius: int = 3, tree_size: int = 1024) -> DataFrame:
    """Links (a, b) between ids that join all fingerprints within ``radius`` bits.

    ``nodes`` holds (id, fingerprint), each fingerprint once. Fingerprints
    that share a band key form a shard, and a BK-tree searches each shard. A
    shard above ``tree_size`` is split into blocks, and every two blocks meet
    in a tree of their own, so that no tree outgrows a task and no pair is
    missed. A tree returns a spanning set of links, not all pairs.
    """
    keyed = nodes.select("id", "fingerprint", F.explode(band_keys(F.col("fingerprint"), radius)).alias("key"))
    shards = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.expr(f"cast(ceil(n / {tree_size}) as int)")
    trees = (
        keyed.join(shards, "key")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list(F.struct("id", "fingerprint")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0).to_pylist():
                members.sort(key=lambda m: m["id"])
                tree = BKTree(radius)
                for m in members:
                    tree.add(m["fingerprint"] & (1 << FINGERPRINT_BITS) - 1)
                for i, m in enumerate(members):
                    if (top := tree.root(i)) != i:
                        a.append(m["id"])
                        b.append(members[top]["id"])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return trees.mapInArrow(worker, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, seed: int = 42, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: doc_id, fingerprint (signed 64-bit) and
    component_id, the smallest doc_id of the group. Texts that are null or
    have no word share the fingerprint 0, which is linked like any other.
    Rows with a null doc_id get their fingerprint and the group's smallest
    id; a repeated doc_id keeps one row each time it occurs. Other columns are
    ignored; an empty table gives an empty result.
    """
    marked = durable(fingerprints(docs, shingle, seed))
    nodes = durable(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    links = fingerprint_links(nodes.where("id is not null"), radius)
    # A document may carry several fingerprints if its id repeats; each is a node of its own then.
    groups = connected_components(links).withColumnsRenamed({"node": "id"})
    named = nodes.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hexadecimal(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
