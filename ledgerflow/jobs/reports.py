"""Report jobs over the event stream and the prepared inputs of the other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import reports
from ledgerflow.sources.tables import Tables


def events_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.events_by_month(Tables(spark, tables_dir).events)


def average_classification_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_classification_scores(Tables(spark, tables_dir).events)


def order_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_year_report(Tables(spark, tables_dir).orders)
