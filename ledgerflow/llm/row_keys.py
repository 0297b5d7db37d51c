"""Tell documents apart that share an id or have none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """A key of ``doc_id`` and ``text`` that only exact repeats share, ordered by id with nulls last.

    It follows from the row alone, so a task that runs again gives the same keys.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.xxhash64(F.lit(1), F.col("text")).alias("second_digest"),
    )


def text_key(id_column: str, text_column: str) -> Column:
    """``id`` and a digest of the text: tells rows apart that share an id or have none, unless they are exact repeats."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("mark"))
