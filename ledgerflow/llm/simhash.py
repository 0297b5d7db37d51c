"""Near-duplicate documents by SimHash, found with a generalised pigeonhole index.

Documents link when their 64-bit fingerprints differ in few bits.  The bits
are split into parts, and each part gets its own number of bits that may
differ; two fingerprints within the total distance must agree that closely
in at least one part.  Correlated bits share a part, and a small dynamic
programme divides the distance so that the fewest candidates are expected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.row_keys import row_key
from ledgerflow.llm.skew import join_unique
from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints whose bits and distances are studied to plan the index.
PLAN_SAMPLE = 2_000
#: Largest bucket compared in one task; fingerprints in larger ones are linked through shared neighbours.
MAX_BUCKET = 50_000


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], 42) for s, e in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=False)], dtype="<u8"
    )
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(text.as_py(), shingle_words) for text in texts], pa.int64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.select(F.col(id_column).alias("id"), F.arrow_udf(run, "bigint")(F.col(text_column)).alias("fingerprint"))


@dataclass(frozen=True)
class Part:
    """Bit positions, and how far from a fingerprint's own value its keys may lie."""

    bits: tuple[int, ...]
    radius: int


def _group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bit positions into equal parts, keeping correlated bits together."""
    spread = bits.std(axis=0) + 1e-9
    related = np.abs((bits - bits.mean(axis=0)).T @ (bits - bits.mean(axis=0)) / len(bits) / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for number in range(parts):
        size = BITS // parts + (number < BITS % parts)
        group = [min(free)]
        free.remove(group[0])
        while len(group) < size:
            nearest = max(sorted(free), key=lambda bit: related[bit, group].sum())
            group.append(nearest)
            free.remove(nearest)
        groups.append(sorted(group))
    return groups


def plan_index(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """Choose the parts and the distance allowed in each.

    ``sample`` holds fingerprints out of ``total``.  If the allowed distances
    plus one add up to ``distance + 1``, no pair within ``distance`` is
    missed.  Keys within half the allowed distance of both fingerprints meet,
    so a part costs the keys written plus the candidates expected from the
    distances seen in the sample.
    """
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    best = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = _group_bits(bits, parts)
        cost = {}
        for number, group in enumerate(groups):
            chosen = bits[:, group]
            apart = chosen @ (1 - chosen.T) + (1 - chosen) @ chosen.T
            near = np.bincount(apart[np.triu_indices(len(bits), 1)].round().astype(int), minlength=BITS + 1)
            pairs = max(near.sum(), 1)
            for allowed in range(distance + 1):
                radius = (allowed + 1) // 2
                by_chance = sum(comb(len(group), k) for k in range(2 * radius + 1)) / 2.0 ** len(group)
                share = max(near[: 2 * radius + 1].sum() / pairs, by_chance)
                keys = sum(comb(len(group), k) for k in range(radius + 1))
                cost[number, allowed] = total * (20.0 * keys + share * total / 2)
        # reached[s]: cheapest way for the parts so far to take s of the distance + 1 units.
        reached = {0: (0.0, [])}
        for number in range(parts):
            grown = {}
            for used, (spent, chosen) in reached.items():
                for allowed in range(-1, distance - used + 1):
                    extra = cost[number, allowed] if allowed >= 0 else 0.0
                    option = (spent + extra, [*chosen, allowed])
                    if option < grown.get(used + allowed + 1, (np.inf, [])):
                        grown[used + allowed + 1] = option
            reached = grown
        spent, allowed = reached[distance + 1]
        if spent < best[0]:
            best = (spent, [Part(tuple(g), (a + 1) // 2) for g, a in zip(groups, allowed, strict=True) if a >= 0])
    return best[1]


def _flips(bits: tuple[int, ...] | range, radius: int) -> np.ndarray:
    """All masks that flip at most ``radius`` of the given bits."""
    masks = [sum(1 << b for b in chosen) for k in range(radius + 1) for chosen in combinations(bits, k)]
    return np.array(masks, dtype=np.uint64)


def _keys(nodes: DataFrame, parts: list[Part]) -> DataFrame:
    """Index keys ``part, key`` of every fingerprint ``node``."""
    plan = [(np.uint64(sum(1 << b for b in part.bits)), _flips(part.bits, part.radius)) for part in parts]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, (mask, flips) in enumerate(plan):
                step = max(1, (1 << 20) // len(flips))
                for at in range(0, len(values), step):
                    some = values[at : at + step]
                    keys = ((some & mask)[:, None] ^ flips[None, :]).ravel()
                    yield pa.record_batch(
                        [
                            pa.array(np.full(len(keys), number, np.int32)),
                            pa.array(keys.view(np.int64)),
                            pa.array(np.repeat(some, len(flips)).view(np.int64)),
                        ],
                        names=["part", "key", "node"],
                    )

    return nodes.mapInArrow(write, "part int, key bigint, node bigint")


def link_bucket(nodes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one bucket as all its pairs within ``distance`` would.

    Each fingerprint is compared with those not reached yet, so a tight
    group costs little more than one pass.
    """
    rest = np.unique(nodes)
    links = []
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            node = waiting.pop()
            near = np.bitwise_count((rest ^ node).view(np.uint64)) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(int(node), int(other)) for other in found]
                waiting += list(found)
    return links


def link_fingerprints(
    nodes: DataFrame, distance: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET, plan_sample: int = PLAN_SAMPLE
) -> DataFrame:
    """Links ``a, b`` whose components are those of all pairs within ``distance`` bits.

    ``nodes`` has the distinct fingerprints in one column ``node``.
    """
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(plan_sample).toPandas()["node"].to_numpy(np.int64)
    if len(sample) < 2:
        return nodes.selectExpr("node AS a", "node AS b").limit(0)
    keys = _keys(nodes, plan_index(sample, nodes.count(), distance))

    def link(buckets: pa.Array) -> pa.Array:
        found = [link_bucket(np.asarray(nodes, dtype=np.int64), distance) for nodes in buckets.to_pylist()]
        return pa.array([[{"a": a, "b": b} for a, b in links] for links in found], pa.list_(link_type))

    link_type = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    link.__annotations__ = {"buckets": pa.Array, "return": pa.Array}
    sizes = keys.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n"))
    oversized = sizes.where(F.col("n") > max_bucket).select(F.struct("part", "key").alias("bucket")).checkpoint()
    crowded = None
    if not oversized.isEmpty():
        marked = join_unique(
            keys.withColumn("bucket", F.struct("part", "key")), oversized.withColumn("over", F.lit(True)), "bucket", ["node"], "left"
        )
        crowded = marked.where("over").select("node").distinct()
        keys = marked.where("over IS NULL")
    buckets = keys.groupBy("part", "key").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    links = buckets.select(F.explode(F.arrow_udf(link, "array<struct<a: bigint, b: bigint>>")("nodes")).alias("link")).select(
        "link.a", "link.b"
    )
    return links if crowded is None else links.union(link_through_neighbours(crowded, distance))


def link_through_neighbours(nodes: DataFrame, distance: int) -> DataFrame:
    """Links for fingerprints too crowded to compare: linear in their number, whatever their distances.

    Two fingerprints are within ``distance`` if some value is within half of
    it (rounded down) from one and within the rest from the other.  The
    smallest fingerprint that is so near to a value links to all others
    around it.
    """
    around = _keys(nodes, [Part(tuple(range(BITS)), (distance + 1) // 2)]).select("key", "node")
    near = F.bit_count(F.col("key").bitwiseXOR(F.col("node"))) <= distance // 2
    smallest = around.groupBy("key").agg(F.min(F.when(near, F.col("node"))).alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1 AND a IS NOT NULL")
    return join_unique(around, smallest, "key", spread_by=["node"]).where("a != node").select("a", F.col("node").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents are in one group if a chain of fingerprints, each within
    ``distance`` bits of the next, connects them.  Texts without words, null
    ones included, have fingerprint 0 and link like any other.  Null ids
    never name a group unless it has no other.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_column, text_column).checkpoint()
    nodes = marked.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(link_fingerprints(nodes.select("node"), distance))
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = join_unique(placed, smallest, "component", spread_by=["node"]).select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return join_unique(marked, named, "fingerprint", spread_by=["id"]).select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def keep_one_of_each(docs: DataFrame, distance: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without their near duplicates: one row of each group stays, that with the smallest ``doc_id``.

    Different texts with one id, or without any, are documents of their own.
    """
    rows = docs.withColumn("__row", row_key())
    groups = near_duplicates(rows.select("__row", "text"), distance, shingle_words, id_column="__row")
    kept = groups.select(F.col("component_id").alias("__row")).distinct()
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
