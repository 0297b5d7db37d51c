"""Joins whose keys may be very uneven."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 16
#: Keys that :func:`join_counted` spreads; any other holds less than one in so many rows.
HOT_KEYS = 1_000


def join_unique(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Sequence[str], how: str = "inner", spread: int = SPREAD
) -> DataFrame:
    """Join many ``rows`` to a ``table`` that holds each ``key`` at most once.

    Rows of one key are spread over ``spread`` tasks by a hash of their
    ``spread_by`` columns, and the much smaller table is repeated for each of
    them.  So a key that holds a third of all rows never meets in one task;
    adaptive execution can split the parts further.
    """
    salted = rows.withColumn("__part", F.pmod(F.xxhash64(*spread_by), F.lit(spread)).cast("int"))
    copies = table.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return salted.join(copies, [key, "__part"], how).drop("__part")


def join_counted(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Sequence[str], spread: int = SPREAD, hot_keys: int = HOT_KEYS
) -> DataFrame:
    """Join many ``rows`` to a large ``table`` that holds each ``key`` at most once, and in ``n`` how many rows have it.

    Only the ``hot_keys`` commonest keys are spread as in :func:`join_unique`,
    so the rest of the table is not repeated.  The table is read three times:
    pass one that is already written.
    """
    hot = F.broadcast(table.orderBy(F.desc("n"), key).limit(hot_keys).select(key, F.lit(True).alias("__hot")))
    part = F.pmod(F.xxhash64(*spread_by), F.lit(spread)).cast("int")
    salted = rows.join(hot, key, "left").withColumn("__part", F.when(F.col("__hot"), part).otherwise(0))
    parts = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    copies = table.drop("n").join(hot, key, "left").withColumn("__part", F.explode(parts))
    return salted.drop("__hot").join(copies.drop("__hot"), [key, "__part"]).drop("__part")
