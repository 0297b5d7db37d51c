"""Billing-line jobs: de-duplicated copy, sample, daily and bounded totals, reports and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import billing
from ledgerflow.session import scratch_path
from ledgerflow.sources.files import materialize, sink_csv, sink_parquet
from ledgerflow.sources.tables import Tables


def distinct_billing_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the de-duplicated billing lines, replacing the copy at ``output``, and return them."""
    lines = billing.distinct_billing_lines(Tables(spark, tables_dir).billing_lines)
    return materialize(lines, output or scratch_path(spark, "distinct-billing-lines"))


def sample_billing_lines(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42, output: str | None = None
) -> DataFrame:
    """One-percent sample, written as a single CSV file with a header."""
    result = billing.sample_billing_lines(Tables(spark, tables_dir).billing_lines, fraction, seed)
    sink_csv(result, output or scratch_path(spark, "billing-sample"), single_file=True)
    return result


def daily_billing_totals(spark: SparkSession, tables_dir: str, after: dt.date = billing.DAILY_AFTER) -> DataFrame:
    return billing.daily_billing_totals(Tables(spark, tables_dir).billing_lines, after)


def bounded_billing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.bounded_billing_totals(Tables(spark, tables_dir).billing_lines)


def invoiced_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.invoiced_customers_by_month(Tables(spark, tables_dir).billing_lines)


def mean_days_draft_to_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.mean_days_draft_to_invoice(Tables(spark, tables_dir).billing_lines)


def quarantine_billing_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Failing lines with their reason.

    The lines are de-duplicated once and written to ``outcome=quarantine``
    and ``outcome=clean`` under ``output``.
    """
    output = output or scratch_path(spark, "billing-quarantine")
    checked = billing.quarantine_billing_lines(Tables(spark, tables_dir).billing_lines)
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    sink_parquet(checked.withColumn("outcome", outcome), output, partition_by=["outcome"])
    return spark.read.parquet(output).where(F.col("outcome") == "quarantine").select("line_id", "reason")
