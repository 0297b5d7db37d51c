"""The trie of conversation prefixes, with the size and the savings of every subtree.

Conversations that start with the same turns share nodes.  An Euler tour
enters and leaves every node once; a subtree is what lies between its two
arcs.  The tour starts as a linked list.  It is ranked by jumping pointers
between sampled arcs, so no task follows it from end to end, and subtree
totals are differences of prefix sums at the arcs' positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.skew import join_unique
from ledgerflow.operators.keys import number_in_order
from ledgerflow.session import checkpoint_dir

#: One arc in this many is a stop; pointers jump from stop to stop.
STOP_EVERY = 16
#: Longest list that is ranked in one task.
SHORT_LIST = 1 << 17
#: Arc positions summed together.
STRETCH = 1 << 16


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth``, whether it is the ``last``, its text's length and two prefix digests.

    A prefix is the exclusive-or of hashes of its turns, each salted with its
    depth; so leaving out the newest turn gives the digest of the parent.
    Together the two digests have 128 bits.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    numbered = said.select(
        "conv_id",
        F.row_number().over(in_order).alias("depth"),
        F.lead(F.lit(False), 1, True).over(in_order).alias("last"),
        F.char_length("text").cast("long").alias("chars"),
        "role", "text",
    )
    hashed = numbered.select(
        "conv_id", "depth", "last", "chars",
        *[F.xxhash64(F.lit(salt), "depth", "role", "text").alias(name) for salt, name in ((1, "turn_a"), (2, "turn_b"))],
    )
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hashed.select(
        "*", F.bit_xor("turn_a").over(so_far).alias("a"), F.bit_xor("turn_b").over(so_far).alias("b")
    ).select(
        "conv_id", "depth", "last", "chars", "a", "b",
        F.col("a").bitwiseXOR(F.col("turn_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("turn_b")).alias("up_b"),
    )


NODE = ["depth", "a", "b"]


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids in ascending order for each node of ``depth, a, b, conv_id``.

    Ids are sorted over all tasks and joined to longer pieces there.  Only
    these pieces meet per node, where they stream through the hash.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch[name].to_numpy() for name in NODE])
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            ids = batch["conv_id"].cast(pa.string()).to_pylist()
            pieces = [",".join(ids[s:e]) for s, e in zip(starts, [*starts[1:], len(ids)], strict=True)]
            yield pa.record_batch(
                [*(batch[name].take(pa.array(starts)) for name in [*NODE, "conv_id"]), pa.array(pieces)],
                names=[*NODE, "first", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        done: list[tuple] = []
        schema = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*done), schema, strict=True)], schema=schema)

        for batch in batches:
            for *key, ids in zip(*(batch[name].to_pylist() for name in [*NODE, "ids"]), strict=True):
                if key == node:
                    total.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, total.hexdigest()))
                node, total = key, hashlib.sha256(ids.encode())
            if done:
                yield rows()
                done.clear()
        if node is not None:
            done.append((*node, total.hexdigest()))
            yield rows()

    ordered = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = ordered.select(*NODE, "conv_id").mapInArrow(join, "depth int, a long, b long, first long, ids string")
    met = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "ids")
    return met.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string")


def _rank_short(links: DataFrame) -> DataFrame:
    """:func:`distance_to_end` for a list of at most ``SHORT_LIST`` items, in one task."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        item, after, steps = (table[name].to_numpy() for name in ("item", "next", "steps"))
        order = np.argsort(item)
        item, after, steps = item[order], after[order], steps[order].copy()
        at = np.searchsorted(item, after)
        for _ in range(max(len(item), 1).bit_length()):
            steps, at = steps + steps[at], at[at]
        yield pa.record_batch([pa.array(item), pa.array(steps)], names=["item", "distance"])

    return links.select("item", "next", "steps").coalesce(1).mapInArrow(rank, "item long, distance long")


def distance_to_end(links: DataFrame, stop_every: int = STOP_EVERY, short_list: int = SHORT_LIST) -> DataFrame:
    """How far each item of a linked list is from its end, as ``item, distance``.

    ``links`` has ``item``, ``next`` and ``steps``, the distance between them;
    the last item points to itself with no steps.  Every pointer jumps on,
    twice as far each round, until it reaches a stop; the list of stops is
    ranked the same way, and is ``stop_every`` times shorter.
    """
    if links.count() <= short_list:
        return _rank_short(links)
    # Hashing with the list's own length picks other stops each time.
    is_stop = lambda name: F.pmod(F.xxhash64(F.lit(links.count()), name), F.lit(stop_every)) == 0
    last = links.where("item = next").select("item").first()[0]
    state = links.select("item", "next", "steps", (is_stop("next") | (F.col("next") == last)).alias("done")).checkpoint()
    while not state.where("NOT done").isEmpty():
        ahead = state.selectExpr("item AS next", "next AS next2", "steps AS steps2", "done AS done2")
        jumped = state.where("NOT done").join(ahead, "next").selectExpr("item", "next2 AS next", "steps + steps2 AS steps", "done2 AS done")
        state = state.where("done").unionByName(jumped).checkpoint()
    stops = state.where(is_stop("item") | (F.col("item") == last))
    ranked = distance_to_end(stops.select("item", "next", "steps"), stop_every, short_list)
    return state.join(ranked.withColumnRenamed("item", "next"), "next").select("item", (F.col("steps") + F.col("distance")).alias("distance"))


def _sums_before(arcs: DataFrame, values: list[str]) -> DataFrame:
    """Replace ``values`` by their sums over all smaller positions."""
    placed = arcs.withColumn("stretch", F.floor(F.col("position") / STRETCH))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    # One row per stretch of arcs.
    offsets = placed.groupBy("stretch").agg(*[F.sum(v).alias(v) for v in values]).select(
        "stretch", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"before_{v}") for v in values]
    )
    inside = Window.partitionBy("stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.select("arc", "stretch", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(v) for v in values])
    return summed.join(offsets, "stretch").select("arc", *[(F.col(v) + F.col(f"before_{v}")).alias(v) for v in values])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stop_every: int = STOP_EVERY, short_list: int = SHORT_LIST) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``;
    other columns are ignored.  Turns are ordered by ``turn``, nulls first,
    then role and text; null roles and texts are empty, and repeated rows are
    repeated turns.  Rows without ``conv_id`` are ignored.  ``conversations``
    may list further ``conv_id`` values, which have no turns.  Without any
    conversation there is no node.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (characters that members share, over the
    subtree) and ``ends_sha256`` (digest of the members that end here).
    """
    checkpoint_dir(turns.sparkSession)
    turns = turns.where(F.col("conv_id").isNotNull()).withColumn("conv_id", F.col("conv_id").cast("long"))
    rows = prefixes(turns).checkpoint()
    zero = [F.lit(0).cast("long").alias(name) for name in ("a", "b", "up_a", "up_b", "chars")]
    started = rows.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long"), F.lit(True).alias("last")).where(F.col("conv_id").isNotNull())
        started = started.unionByName(listed).groupBy("conv_id").agg(F.min("last").alias("last"))
    roots = started.select("conv_id", F.lit(0).alias("depth"), "last", *zero)
    members = rows.unionByName(roots)

    nodes = members.groupBy(*NODE, "up_a", "up_b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars")
    )
    # Sorted like this, the children of a node have consecutive numbers.
    nodes = number_in_order(nodes, [F.col(c) for c in ("depth", "up_a", "up_b", "conv_id")], position="id", start=0).checkpoint()
    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.min("id").alias("first_child"), F.max("id").alias("last_child"), F.count(F.lit(1)).alias("n_children")
    )
    parents = nodes.join(families, NODE).select(
        F.struct((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b")).alias("family"),
        F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "last_child",
    )
    placed = join_unique(
        nodes.join(families.select(*NODE, "first_child", "n_children"), NODE, "left").withColumn("family", F.struct("depth", "up_a", "up_b")),
        parents, "family", spread_by=["id"], how="left",
    ).drop("family").checkpoint()

    enter, leave = lambda node: 2 * F.col(node), lambda node: 2 * F.col(node) + 1
    after_leaving = F.when(F.col("parent").isNull(), leave("id")).when(F.col("id") == F.col("last_child"), leave("parent")).otherwise(enter("id") + 2)
    arcs = placed.select(F.inline(F.array(
        F.struct(enter("id").alias("item"), F.coalesce(enter("first_child"), leave("id")).alias("next")),
        F.struct(leave("id").alias("item"), after_leaving.alias("next")),
    ))).withColumn("steps", F.when(F.col("item") == F.col("next"), 0).otherwise(1).cast("long"))
    distance = distance_to_end(arcs.checkpoint(), stop_every, short_list)

    weights = placed.select(
        enter("id").alias("item"), F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )
    arc_count = 2 * nodes.count()
    positions = distance.join(weights, "item", "left").select(
        F.col("item").alias("arc"), (F.lit(arc_count - 1) - F.col("distance")).alias("position"),
        *[F.coalesce(v, F.lit(0)).alias(v) for v in ("leaves", "saved")],
    )
    sign = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    subtrees = _sums_before(positions, ["leaves", "saved"]).groupBy(F.floor(F.col("arc") / 2).alias("id")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens")
    )
    digests = member_digests(members.where("last").select(*NODE, "conv_id"))
    return placed.join(subtrees, "id").join(digests, NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
