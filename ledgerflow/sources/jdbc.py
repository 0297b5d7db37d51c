"""Relational databases and warehouses over JDBC.

Reads push the query into the database and can be split into parallel
range reads on a numeric column; writes append in batches or truncate and
reload.  Connection options (URL, user, password, driver) come from the
caller and are never logged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    options: Mapping[str, str] | None = None,
    fetch_size: int = 100_000,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Result of a query (or a whole table) run inside the database, as a distributed table.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run in parallel; this needs ``table``
    (a table name or a parenthesised sub-query with an alias).
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if table is None or None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need table, bounds and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.option("query", query).load() if query is not None else reader.option("dbtable", table).load()


def sink_jdbc_append(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None, batch_size: int = 1_000) -> None:
    """Append rows to a staging table in batches.  Not exactly-once: a rerun appends again."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def truncate_reload(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None, batch_size: int = 1_000) -> None:
    """Empty the table (keeping its definition) and reload it in batches."""
    writer = (df.write.format("jdbc").mode("overwrite").option("truncate", "true").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
