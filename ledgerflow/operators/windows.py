"""Window-style operators.

"Latest row per key" is written as an aggregate of a struct rather than a
``row_number`` window: the aggregate combines rows map-side before the
shuffle, whereas a window must move and sort every row of a key in one task.
Rolling sums shuffle each monthly total once and run over the steps at which
the sum changes, which also yields periods whose own month has no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_index, month_start


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by``, ties broken by the remaining columns in table order.

    NULL sorts lowest.  The whole row is carried in one struct whose
    leading fields are the ordering columns, so ``max`` picks it directly.
    """
    keys, order_by = list(keys), list(order_by)
    others = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*order_by, *others)).alias("__latest")
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in rest]).select(*df.columns)


def dedup_identical(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries of rows that are identical copies (same id, same values).

    Written as ``distinct`` over the projected columns: exact because copies
    are identical, and planned as a hash aggregate keyed by the whole row
    (no per-column ``first`` buffers, no sort).  The id is part of the key,
    so the shuffle spreads evenly however skewed other columns are.  Apply
    row filters and projections before it so they reach the scan.
    """
    return df.distinct()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over all of the session's shuffle partitions.

    Adaptive execution merges partitions by their compressed size.  Rows that
    compress well, like billing lines, would then fill a task's memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def rolling_month_sum(
    df: DataFrame,
    keys: Sequence[str],
    month: str,
    value: str,
    first_period: int,
    last_period: int,
    months: int = 12,
    period_col: str = "period",
) -> DataFrame:
    """Sum of ``value`` over the ``months`` months ending at each period, for every period in range.

    ``first_period``/``last_period`` are month indexes.  A row joins the sum
    in its own month and leaves it ``months`` later; between two such steps
    the sum stands still, so the periods are filled in after the shuffle and
    a period gets a row whenever any month of its window has one.  NULL
    values are ignored and a window of only NULLs sums to NULL.
    """
    m, v = month_index(F.col(month)), F.col(value)
    filled = v.isNotNull().cast("int")

    def step(at: Column, change: Column, rows: Column, values: Column) -> Column:
        return F.struct(at.alias("__at"), change.alias("__change"), rows.alias("__rows"), values.alias("__values"))

    in_range = df.where((m + F.lit(months - 1) >= F.lit(first_period)) & (m <= F.lit(last_period)))
    steps = spread(in_range.select(*keys, m.alias("__m"), v.alias("__v"), filled.alias("__filled")), *keys).select(
        *keys, F.inline(F.array(
            step(F.col("__m"), F.col("__v"), F.lit(1), F.col("__filled")),
            step(F.col("__m") + months, -F.col("__v"), F.lit(-1), -F.col("__filled")),
        ))
    )
    in_order = Window.partitionBy(*keys).orderBy("__at")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.select(
        *keys, F.greatest("__at", F.lit(first_period)).alias("__from"),
        F.least(F.lead("__at").over(in_order) - 1, F.lit(last_period)).alias("__to"),
        F.sum("__rows").over(so_far).alias("__rows"),
        F.when(F.sum("__values").over(so_far) > 0, F.sum("__change").over(so_far)).alias(value),
    ).where((F.col("__rows") > 0) & (F.col("__from") <= F.col("__to")))
    return sums.select(*keys, F.explode(F.sequence("__from", "__to")).alias("__p"), value).select(
        *keys, month_start(F.col("__p")).alias(period_col), value
    )


def trailing_month_sum(df: DataFrame, keys: Sequence[str], month: str, value: str, period: int, months: int = 12, period_col: str = "period") -> DataFrame:
    """Sum over the ``months`` months ending at one period (a month index)."""
    m = month_index(F.col(month))
    window = df.where((m >= F.lit(period - months + 1)) & (m <= F.lit(period)))
    return window.groupBy(*keys).agg(F.sum(value).alias(value)).select(
        *keys, month_start(F.lit(period)).alias(period_col), value
    )
