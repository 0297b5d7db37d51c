"""Customer master jobs: current versions, staging copy and its CSV export, country and name checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import customers
from ledgerflow.session import scratch_path
from ledgerflow.sources.files import materialize, scan_csv, sink_csv, table_versions
from ledgerflow.sources.tables import Tables

AS_OF = dt.date(2024, 7, 15)


def upsert_customer_master(spark: SparkSession, tables_dir: str, master: str | None = None) -> DataFrame:
    """Merge the delivered versions into the master table at ``master`` (created when absent) and return it.

    Each run writes a new version folder beside the older ones.
    """
    deliveries = Tables(spark, tables_dir).customer_master
    master = master or scratch_path(spark, "customer-master")
    newest, following = table_versions(spark, master)
    current = spark.read.schema(deliveries.schema).parquet(newest) if newest else None
    return materialize(customers.upsert_customer_master(current, deliveries), following)


def stage_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Write the staged customers (to a new folder without ``output``) and return them."""
    staged = customers.stage_customers(Tables(spark, tables_dir).customer_master, as_of)
    return materialize(staged, output or scratch_path(spark, "stage-customers"))


def export_staged_customers_csv(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Write the staged customers as CSV (header, quoted where needed) and read them back as text."""
    output = output or scratch_path(spark, "staged-customers-csv")
    sink_csv(customers.stage_customers(Tables(spark, tables_dir).customer_master, as_of), output)
    return scan_csv(spark, output)


def multibyte_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.multibyte_names(Tables(spark, tables_dir).customer_master)


def canonical_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.canonical_countries(Tables(spark, tables_dir).customer_master)


def valid_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.valid_tax_ids(Tables(spark, tables_dir).customer_master)


def rematch_queue(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Replace the re-match queue at ``output`` (a new folder by default) and return it."""
    queue = customers.rematch_queue(Tables(spark, tables_dir).customer_master)
    return materialize(queue, output or scratch_path(spark, "rematch-queue"))


def customer_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_change_log(Tables(spark, tables_dir).customer_master)


def duplicate_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.duplicate_companies(Tables(spark, tables_dir).customer_master)
