import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators.windows import rolling_month_sum
from tests.duckdb_check import duckdb_result


def test_rolling_sums_use_every_shuffle_partition(spark):
    rows = spark.range(200).selectExpr("id AS account", "DATE '2024-01-01' AS month", "1L AS revenue")
    january = 2024 * 12
    sums = rolling_month_sum(rows, ["account"], "month", "revenue", january, january)
    tasks = sums.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(row["count"] for row in tasks) == 200
