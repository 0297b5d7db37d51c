"""Joins of dated rows with the version that was valid on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_valid_version(rows: DataFrame, versions: DataFrame, key: str, day: str, valid_from: str, value: str) -> DataFrame:
    """Add ``value`` of the key's latest version whose ``valid_from`` is not after ``day``; NULL without one.

    ``versions`` has each key and ``valid_from`` once; NULL there means valid
    from the start.  Versions and rows are
    ordered together per key, so the cost is linear however many versions a
    key has.  Aggregate ``rows`` to key and day first: a key then meets with
    at most one row a day.
    """
    changes = versions.select(
        key, F.col(valid_from).alias(day), F.lit(0).alias("__after"), F.struct(value).alias("__version"), F.lit(None).alias("__row")
    )
    dated = rows.select(
        key, day, F.lit(1).alias("__after"), F.lit(None).alias("__version"), F.struct(*[c for c in rows.columns if c not in (key, day)]).alias("__row")
    )
    so_far = Window.partitionBy(key).orderBy(day, "__after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = changes.unionByName(dated).withColumn("__version", F.last("__version", ignorenulls=True).over(so_far))
    return latest.where("__after = 1").select(key, day, "__row.*", F.col(f"__version.{value}").alias(value))
