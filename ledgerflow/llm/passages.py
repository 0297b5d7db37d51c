"""Find passages that repeat across documents by hashing their sentences.

Lines are cut further at sentence ends, so a passage is also found where it
starts or ends inside another line.  Of equal units the earliest stays; a run
of repeated units long enough to be a passage is removed, and its place in the
original text kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.row_keys import text_key
from ledgerflow.llm.skew import join_counted
from ledgerflow.llm.text_blocks import NOT_SPACES, SPACES, TextBlock, byte_set, text_blocks
from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.tables import read_table

MIN_WORDS = 30
SENTENCE_WORDS = 4
STOPS = byte_set(*[(ord(c), ord(c)) for c in ".!?"])


def _units(block: TextBlock, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines, cut at sentence ends, as ``(text number, start, end)`` without white space around them.

    A stop less than ``SENTENCE_WORDS`` words after the one before ends no
    sentence, so units stay long enough to tell texts apart.
    """
    data = block.data
    stop = np.zeros(len(data), dtype=bool)
    stop[1:] = STOPS[data[:-1]] & SPACES[data[1:]]
    line_starts = np.concatenate([block.offsets[:-1], np.flatnonzero(data == 0x0A)])
    places = np.unique(np.concatenate([line_starts, np.flatnonzero(stop)]))
    words = np.searchsorted(word_starts, places)
    keep = np.isin(places, line_starts)
    keep[1:] |= words[1:] - words[:-1] >= SENTENCE_WORDS
    starts = places[keep]
    ends = np.append(starts[1:], len(data))
    row = np.searchsorted(block.offsets, starts, side="right") - 1
    starts, ends = block.stripped(starts, ends)
    filled = starts < ends
    return row[filled], starts[filled], ends[filled]


def hashed_units(docs: DataFrame) -> DataFrame:
    """Every unit of ``doc, text``: ``doc``, its number ``at``, character range, ``words`` and ``digest``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), caseless=True):
                block.fold_accents()
                word_starts, _, _ = block.runs(NOT_SPACES)
                row, starts, ends = _units(block, word_starts)
                first = np.searchsorted(row, np.arange(block.rows))
                words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
                before = block.code_points[block.offsets[row]]
                high, low = block.range_digests(starts, ends)
                columns = [
                    (np.arange(len(row)) - first[row], pa.int32()),
                    (block.code_points[starts] - before, pa.int32()),
                    (block.code_points[ends] - before, pa.int32()),
                    (words, pa.int32()),
                    (high.view(np.int64), pa.int64()),
                    (low.view(np.int64), pa.int64()),
                ]
                ids = batch.column(0).take(pa.array(row + block.first_row))
                yield pa.record_batch(
                    [ids, *[pa.array(values, kind) for values, kind in columns]],
                    names=["doc", "at", "start", "end", "words", "high", "low"],
                )

    integers = [T.StructField(name, T.IntegerType()) for name in ("at", "start", "end", "words")]
    longs = [T.StructField(name, T.LongType()) for name in ("high", "low")]
    schema = T.StructType([T.StructField("doc", docs.schema["doc"].dataType), *integers, *longs])
    rows = docs.select("doc", "text").mapInArrow(scan, schema)
    return rows.select("doc", "at", "start", "end", "words", F.struct("high", "low").alias("digest"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words or more in ``doc, text`` that stand earlier in the corpus, one row each.

    Returns ``doc``, ``start`` and ``end`` (characters from 0, end excluded),
    ``n_words``, and ``kept_in``, the document that keeps the passage's first
    unit.  Documents rank by ``doc``, units by place.
    """
    checkpoint_dir(docs.sparkSession)
    units = hashed_units(docs)
    first = (
        units.groupBy("digest")
        .agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .checkpoint()
    )
    repeats = (
        join_counted(units, first, "digest", spread_by=["doc", "at"])
        .where(F.struct("doc", "at") != F.col("first"))
        .select("doc", "at", "start", "end", "words", F.col("first.doc").alias("kept_in"))
        .distinct()
    )
    in_text = Window.partitionBy("doc").orderBy("at")
    runs = repeats.withColumn("run", F.col("at") - F.row_number().over(in_text))
    return (
        runs.groupBy("doc", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("n_words"),
            F.min_by("kept_in", "at").alias("kept_in"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("run")
    )


def remove_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text", changed_only: bool = False
) -> DataFrame:
    """The documents without the passages that stand earlier in the corpus; all other columns stay as they are.

    Adds ``passages`` (replacing a column of that name): ``start``, ``end``
    and ``n_words`` of each removed passage in the original text, and
    ``kept_in``, the id of the document that keeps it.  Documents rank by id,
    null first.  Different texts with one id, or without any, are documents
    of their own; exact repeats of a row are one document.  Case and the
    white space around sentences do not matter.  Null and empty texts stay.
    With ``changed_only``, documents that lose nothing are left out.
    """
    keyed = docs.select(text_key(id_column, text_column).alias("doc"), F.col(text_column).alias("text"))
    found = repeated_passages(keyed, min_words)
    passage = F.struct("start", "end", "n_words", F.col("kept_in.id").alias("kept_in"))
    spans = found.groupBy("doc").agg(F.sort_array(F.collect_list(passage)).alias("passages"))
    text = F.col(f"row.`{text_column}`")
    starts = F.concat(F.array(F.lit(0)), F.transform("passages", lambda p: p["end"]))
    ends = F.concat(F.transform("passages", lambda p: p["start"]), F.array(F.lit(2**31 - 1)))
    pieces = F.zip_with(starts, ends, lambda start, end: F.substring(text, start + 1, end - start))
    rows = docs.select(text_key(id_column, text_column).alias("doc"), F.struct("*").alias("row"))
    joined = rows.join(spans.hint("shuffle_hash"), "doc", "inner" if changed_only else "left")
    columns = {name: F.col(f"row.`{name}`") for name in docs.columns if name != "passages"}
    columns[text_column] = F.when(F.col("passages").isNull(), text).otherwise(F.array_join(pieces, ""))
    none = F.from_json(F.lit("[]"), spans.schema["passages"].dataType)
    return joined.select(*[value.alias(name) for name, value in columns.items()], F.coalesce("passages", none).alias("passages"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document that loses passages: what was removed, by original offsets, and the digest of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.char_length("text").cast("long").alias("before"))
    listed = F.transform("passages", lambda p: F.concat_ws(":", p["start"].cast("string"), p["end"].cast("string"), p["kept_in"].cast("string")))
    return remove_passages(docs, changed_only=True).select(
        "doc_id",
        F.size("passages").cast("long").alias("n_passages"),
        (F.col("before") - F.char_length("text")).alias("n_removed"),
        F.array_join(listed, ",").alias("passages"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )
