"""Remove lines that many documents share, such as navigation text and notices.

Lines are normalised, exploded to 128-bit hashes and counted by distinct
document.  Only hashes and positions are shuffled for the count; each text
moves once, when its surviving lines are put together again.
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
from ledgerflow.llm.text_blocks import row_of, text_blocks
from ledgerflow.sources.tables import read_table


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of ``min_chars`` characters or more in ``doc, text``: ``doc``, line number ``at``, 128-bit ``digest``.

    Lines are compared without surrounding white space and with A-Z in lower case.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), caseless=True):
                starts, ends, bounds = block.lines()
                row = row_of(bounds)
                at = np.arange(len(starts)) - bounds[row]
                starts, ends = block.stripped(starts, ends)
                kept = np.flatnonzero(block.code_points[ends] - block.code_points[starts] >= min_chars)
                high, low = block.range_digests(starts[kept], ends[kept])
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row[kept] + block.first_row)),
                        pa.array(at[kept], pa.int32()),
                        pa.array(high.view(np.int64)),
                        pa.array(low.view(np.int64)),
                    ],
                    names=["doc", "at", "high", "low"],
                )

    schema = T.StructType(
        [
            T.StructField("doc", docs.schema["doc"].dataType),
            T.StructField("at", T.IntegerType()),
            T.StructField("high", T.LongType()),
            T.StructField("low", T.LongType()),
        ]
    )
    rows = docs.select("doc", "text").mapInArrow(scan, schema)
    return rows.select("doc", "at", F.struct("high", "low").alias("digest"))


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop each line found in ``min_documents`` documents or more, except in the largest id holding it.

    Only lines whose key has at least ``min_chars`` characters count.  The
    result has the columns of ``docs`` with the text rewritten, and
    ``n_lines`` and ``n_dropped`` (replacing input columns of those names).

    A null text stays null and counts as one empty line.  Rows with the same
    id count as one document, and each of them is rewritten by its own lines;
    rows without an id count as one that ranks below all others.  Other columns may have
    any name and pass through unchanged.
    """
    keyed = docs.select(text_key(id_column, text_column).alias("doc"), F.col(text_column).alias("text"))
    found = long_lines(keyed, min_chars).withColumn("named", F.struct("doc.id"))
    common = (
        found.groupBy("digest", "named").agg(F.lit(1).alias("one"))
        .groupBy("digest").agg(F.count("one").alias("n"), F.max("named").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("digest", "keeper")
    )
    dropped = (
        join_unique(found, common, "digest", spread_by=["doc", "at"])
        .where(F.col("named") != F.col("keeper"))
        .groupBy("doc")
        .agg(F.collect_set("at").alias("drop"))
    )
    rows = docs.select(text_key(id_column, text_column).alias("doc"), F.struct("*").alias("row"))
    joined = rows.join(dropped.hint("shuffle_hash"), "doc", "left")
    text = F.col(f"row.`{text_column}`")
    every = F.split(F.coalesce(text, F.lit("")), "\n")
    kept = F.array_join(F.filter(every, lambda _, at: ~F.array_contains("drop", at)), "\n")
    added = {
        "n_lines": F.size(every).cast("long"),
        "n_dropped": F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long"),
    }
    columns = [
        F.when(F.col("drop").isNull(), text).otherwise(kept).alias(name)
        if name == text_column
        else F.col(f"row.`{name}`").alias(name)
        for name in docs.columns
        if name not in added
    ]
    return joined.select(*columns, *[value.alias(name) for name, value in added.items()])


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
