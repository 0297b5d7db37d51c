"""Remove every long byte string that stands more than once in the corpus.

A suffix array over every byte would be many times larger than the texts, so
suffixes are first thinned out.  The ``LENGTH`` bytes from a position contain
one *anchor*: the piece whose hash is smallest.  Equal strings have equal
anchors, so positions with one anchor are handled together, and those whose
anchor stands nowhere else are done.  What remains is sorted as suffixes:
split into ranges by the text at the anchor, using sampled splitters, then
sorted token by token inside each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.row_keys import text_key
from ledgerflow.llm.skew import join_unique
from ledgerflow.llm.text_blocks import TextBlock, mix, text_blocks
from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.tables import read_table

LENGTH = 400
#: Bytes of an anchor, a quarter of the length.
ANCHOR_SHARE = 4
#: Bytes compared at a time when suffixes are sorted.
TOKEN = 50
#: Different surroundings of one anchor that are sorted together; those of a more common anchor are told apart by
#: the text beside it, and compared by digests if that is common too.
MAX_SURROUNDINGS = 2_000
#: Text sorted at a time inside a task.
SORT_BYTES = 2 << 20


def anchored_ranges(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of start positions with one anchor, as ``(first start, last start, anchor)``.

    Only positions with ``length`` bytes of their own text after them count.
    The anchor depends on these bytes alone.
    """
    size = max(length // ANCHOR_SHARE, 1)
    width = length - size + 1
    n = len(block.data) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3
    at = np.arange(len(block.data) - size + 1)
    order = block.rolling_hashes(at, at + size) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    rows = -(-len(order) // width) + 1
    padded = np.full(rows * width, np.uint64(2**64 - 1))
    padded[: len(order)] = order
    table = padded.reshape(rows, width)
    so_far = np.minimum.accumulate(table, axis=1).ravel()
    to_come = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(to_come[:n], so_far[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(n + 1, dtype=np.int64)
    for edge, step in ((block.offsets[:-1], 1), (np.maximum(block.offsets[1:] - length + 1, block.offsets[:-1]), -1)):
        np.add.at(whole, np.minimum(edge, n), step)
    valid = np.cumsum(whole)[:n] > 0
    change = np.ones(n, dtype=bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
    starts_text = block.offsets[1:-1]
    change[starts_text[starts_text < n]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], n) - 1
    inside = valid[first]
    return first[inside], last[inside], anchor[first[inside]]


def _schema(id_type: T.DataType, **columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("doc", id_type), *[T.StructField(name, kind) for name, kind in columns.items()]])


def ranges_of(docs: DataFrame, length: int) -> DataFrame:
    """Start ranges of ``doc, text``: ``first``, ``last`` and ``anchor`` as byte positions, and two digests.

    ``core`` is the digest of the anchor, ``around`` that of all bytes that
    the strings starting in the range cover.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                first, last, anchor = anchored_ranges(block, length)
                row = np.searchsorted(block.offsets, first, side="right") - 1
                base = block.offsets[row]
                core = block.range_hashes(anchor, anchor + max(length // ANCHOR_SHARE, 1))
                around = block.range_hashes(first, last + length)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row + block.first_row)),
                        pa.array(first - base, pa.int32()),
                        pa.array(last - base, pa.int32()),
                        pa.array(anchor - base, pa.int32()),
                        pa.array(core.view(np.int64)),
                        pa.array(around.view(np.int64)),
                    ],
                    names=["doc", "first", "last", "anchor", "core", "around"],
                )

    positions = dict.fromkeys(("first", "last", "anchor"), T.IntegerType())
    schema = _schema(docs.schema["doc"].dataType, **positions, core=T.LongType(), around=T.LongType())
    return docs.mapInArrow(scan, schema)


def token_hashes(block: TextBlock, length: int) -> dict[int, np.ndarray]:
    """Hash of the token at every byte, for the sizes of tokens that ``length`` bytes are cut into."""
    every = np.arange(len(block.data) + 1)
    sizes = {min(TOKEN, length), length % TOKEN} - {0}
    return {size: block.rolling_hashes(every[: len(block.data) - size + 1], every[size:]) for size in sizes}


def string_digests(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for the ``length`` bytes from every position, scrambled token by token."""
    tokens = token_hashes(block, length)
    at = np.arange(len(block.data) - length + 1)
    high, low = np.zeros(len(at), np.uint64), np.ones(len(at), np.uint64)
    for k in range(0, length, TOKEN):
        token = tokens[min(TOKEN, length - k)][at + k]
        high, low = mix(high + token), mix(low ^ (token * np.uint64(0x9E3779B97F4A7C15)))
    return high, low


def repeated_suffixes(texts: pa.Array, length: int) -> list[np.ndarray]:
    """For each text, the positions whose next ``length`` bytes also start at another position of these texts.

    All suffixes are sorted by their first token, those that tie by the next,
    and so on; a suffix without a tie is unique and drops out.
    """
    data = np.frombuffer(b"".join(text.as_py() for text in texts), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(text.as_buffer()) for text in texts])]).astype(np.int64)
    block = TextBlock(0, data, offsets)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(texts)), sizes)
    start = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[row]
    tokens = token_hashes(block, length)
    tied = np.zeros(len(start), dtype=np.int64)
    for at in range(0, length, TOKEN):
        token = tokens[min(TOKEN, length - at)][start + at]
        order = np.lexsort((token, tied))
        start, row, token, tied = start[order], row[order], token[order], tied[order]
        new = np.ones(len(start) + 1, dtype=bool)
        new[1:-1] = (token[1:] != token[:-1]) | (tied[1:] != tied[:-1])
        again = ~(new[:-1] & new[1:])
        start, row, tied = start[again], row[again], np.cumsum(new[:-1])[again]
    order = np.argsort(start)
    return np.split(start[order] - offsets[row[order]], np.searchsorted(row[order], np.arange(1, len(texts))))


def _runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of consecutive positions."""
    breaks = np.flatnonzero(np.diff(positions) > 1)
    return positions[np.concatenate([[0], breaks + 1])], positions[np.append(breaks, len(positions) - 1)]


def sorted_ranges(surroundings: DataFrame, length: int) -> DataFrame:
    """Start ranges ``doc, first, last`` of repeated strings among ``doc, first, leading, bytes``.

    Equal strings share ``leading``, the text at their anchor, and range
    partitioning never splits equal keys, so no string has its copy beyond
    the boundary of its range.
    """

    def repeats(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        found = repeated_suffixes(rows["bytes"].combine_chunks(), length)
        runs = [(row, *_runs(positions)) for row, positions in enumerate(found) if len(positions)]
        if not runs:
            return
        row = np.concatenate([np.full(len(first), row) for row, first, _ in runs])
        base = rows["first"].to_numpy()[row]
        first, last = (np.concatenate([run[k] for run in runs]) + base for k in (1, 2))
        ids = rows["doc"].combine_chunks().take(pa.array(row))
        yield pa.record_batch([ids, pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["doc", "first", "last"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for whole in batches:
            step = max(1, SORT_BYTES * whole.num_rows // max(whole.nbytes, 1))
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                if held >= SORT_BYTES:
                    # Everything before the newest leading text is complete.
                    rows = pa.Table.from_batches([*waiting, batch])
                    leading = rows["leading"]
                    newest = leading[-1]
                    low, high = 0, rows.num_rows
                    while low < high:
                        middle = (low + high) // 2
                        low, high = (low, middle) if leading[middle] == newest else (middle + 1, high)
                    if low:
                        yield from repeats(rows.slice(0, low))
                    waiting = rows.slice(low).combine_chunks().to_batches()
                    held = sum(part["bytes"].nbytes for part in waiting) if low else held + batch.nbytes
                else:
                    waiting.append(batch)
                    held += batch.nbytes
        if waiting:
            yield from repeats(pa.Table.from_batches(waiting))

    ordered = surroundings.repartitionByRange("leading").sortWithinPartitions("leading")
    schema = _schema(surroundings.schema["doc"].dataType, first=T.IntegerType(), last=T.IntegerType())
    return ordered.select("doc", "first", "leading", "bytes").mapInArrow(sort, schema)


def told_apart(surroundings: DataFrame, length: int) -> DataFrame:
    """The same surroundings with more ``leading`` text, to spread those of a common anchor over several tasks.

    A string of ``length`` bytes holds, besides the anchor, half of the rest
    either after it or before it; strings of the two sorts are separated.
    """
    size = max(length // ANCHOR_SHARE, 1)
    half = (length - size) // 2
    low, high = F.greatest(F.col("ahead") - half, F.lit(0)), F.octet_length("bytes") - length
    top = F.least(high, F.col("ahead") - half - 1)
    part = lambda start, n: F.substring(F.col("bytes"), start + 1, n)
    side = lambda first, leading, text: F.struct(first.alias("first"), leading.alias("leading"), text.alias("bytes"))
    after = side(F.col("first") + low, part(F.col("ahead"), F.lit(size + half)), part(low, F.octet_length("bytes")))
    before = side(F.col("first"), part(F.col("ahead") - half, F.lit(size + half)), part(F.lit(0), top + length))
    sides = F.array_compact(F.array(F.when(low <= high, after), F.when(top >= 0, before)))
    return surroundings.select("doc", F.inline(sides))


def compared_ranges(surroundings: DataFrame, length: int) -> DataFrame:
    """The same as :func:`sorted_ranges` for anchors in any number of surroundings, by digests of single strings."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch["bytes"][row].as_buffer(), dtype=np.uint8)
                at = np.arange(len(data) - length + 1)
                high, low = string_digests(TextBlock(0, data, np.array([0, len(data)])), length)
                ids = batch["doc"].take(pa.array(np.full(len(at), row)))
                start = pa.array(at + batch["first"][row].as_py(), pa.int32())
                yield pa.record_batch(
                    [ids, start, pa.array(high.view(np.int64)), pa.array(low.view(np.int64))], names=["doc", "start", "high", "low"]
                )

    schema = _schema(surroundings.schema["doc"].dataType, start=T.IntegerType(), high=T.LongType(), low=T.LongType())
    strings = surroundings.select("doc", "first", "bytes").mapInArrow(scan, schema)
    strings = strings.select("doc", "start", F.struct("high", "low").alias("digest"))
    repeated = strings.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    return join_unique(strings, repeated, "digest", spread_by=["doc", "start"]).selectExpr("doc", "start AS first", "start AS last")


def repeated_ranges(docs: DataFrame, length: int = LENGTH, max_surroundings: int = MAX_SURROUNDINGS) -> DataFrame:
    """Ranges ``doc, first, last`` of all byte positions where a repeated string starts; ``docs`` has ``doc, text``."""
    checkpoint_dir(docs.sparkSession)
    ranges = ranges_of(docs, length)
    shared = ranges.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    ranges = join_unique(ranges, shared, "core", spread_by=["doc", "first"]).withColumn(
        "kind", F.struct("core", "around", F.expr("anchor - first"), F.expr("last - anchor"))
    )
    ranges = ranges.checkpoint()
    kinds = ranges.groupBy("kind", "core").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "first", "last", "anchor")).alias("one")
    )
    copied = join_unique(ranges, kinds.where("n > 1").select("kind"), "kind", spread_by=["doc", "first"])
    varied = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    unsure = (
        join_unique(kinds, varied, "core", spread_by=["one"])
        .select("one.doc", F.struct("one.first", "one.last", "one.anchor", "m").alias("range"))
        .groupBy("doc")
        .agg(F.collect_list("range").alias("ranges"))
    )
    texts = docs.select("doc", F.col("text").cast("binary").alias("text"))
    opened = texts.join(unsure.hint("shuffle_hash"), "doc").select("doc", "text", F.explode("ranges").alias("range"))
    bytes_from = lambda start, size: F.substring(F.col("text"), start + 1, size)
    surroundings = opened.select(
        "doc",
        F.col("range.first").alias("first"),
        F.col("range.m").alias("m"),
        (F.col("range.anchor") - F.col("range.first")).alias("ahead"),
        bytes_from(F.col("range.anchor"), F.lit(max(length // ANCHOR_SHARE, 1))).alias("leading"),
        bytes_from(F.col("range.first"), F.col("range.last") - F.col("range.first") + length).alias("bytes"),
    ).checkpoint()
    plain = surroundings.where(F.col("m") <= max_surroundings).select("doc", "first", "leading", "bytes")
    split = told_apart(surroundings.where(F.col("m") > max_surroundings), length).withColumn("beside", F.xxhash64("leading"))
    common = split.groupBy("beside").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_surroundings).select("beside", F.lit(True).alias("common"))
    split = join_unique(split, common, "beside", spread_by=["doc", "first"], how="left")
    found = copied.select("doc", "first", "last").union(
        sorted_ranges(plain.unionByName(split.where("common IS NULL").select(*plain.columns)), length)
    )
    return found.union(compared_ranges(split.where("common"), length))


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, max_surroundings: int = MAX_SURROUNDINGS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross texts and are judged on the
    input.  Returns one row per input row: the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes, which may begin or end inside a character.  A null text
    is empty.  Different texts with one id, or without any, are documents of
    their own; exact repeats of a row are copies of each other.
    """
    texts = docs.select(text_key(id_column, text_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    starts = (
        repeated_ranges(texts, length, max_surroundings)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("starts"))
    )

    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in zip(texts, starts, strict=True):
            data, kept, at, removed, spans = text.as_py(), [], 0, 0, 0
            for piece in ranges.as_py() or ():
                first, end = max(piece["first"], at), piece["last"] + length
                if piece["first"] > at or not spans:
                    kept.append(data[at:first])
                    spans += 1
                removed += max(end - first, 0)
                at = max(at, end)
            rows.append({"n_removed": removed, "n_spans": spans, "kept": b"".join([*kept, data[at:]])})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    cut.__annotations__ = {"texts": pa.Array, "starts": pa.Array, "return": pa.Array}
    rows = texts.select("doc", F.col("text").cast("binary").alias("text"))
    joined = rows.join(starts.hint("shuffle_hash"), "doc", "left")
    done = joined.select(
        F.col("doc.id").alias("doc"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.arrow_udf(cut, "n_removed bigint, n_spans bigint, kept binary").asNondeterministic()("text", "starts").alias("cut"),
    )
    return done.select(F.col("doc").alias(id_column), "n_bytes", "cut.*")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes before, bytes and runs removed, and the digest of what stays."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
