"""The monthly ERP staging load and its parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import staging
from ledgerflow.plans.customers import stage_customers as stage_customer_rows
from ledgerflow.session import path_exists, scratch_path
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import SCHEMAS, Tables

AS_OF = staging.AS_OF


def _month(t: Tables, as_of: dt.date) -> staging.LoadMonth:
    return staging.resolve_month(staging.fiscal_month_bounds(t.fiscal_calendar, as_of))


def fiscal_month_bounds(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return staging.fiscal_month_bounds(Tables(spark, tables_dir).fiscal_calendar, as_of)


def stage_invoices(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Write the month's invoice staging table (a new folder without ``output``) and return it."""
    t = Tables(spark, tables_dir)
    lines = staging.month_invoice_lines(t.billing_lines, _month(t, as_of))
    return materialize(staging.stage_invoices(lines, t.business_units, as_of), output or scratch_path(spark, "stage-invoices"))


def late_invoice_load(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Write the corrections that late lines make to invoices staged before, by fiscal month, and return them.

    The folder of each month under ``output`` holds all its late lines so far
    and is replaced as a whole, so a rerun adds no correction twice.
    """
    t = Tables(spark, tables_dir)
    lines = staging.late_invoice_lines(t.billing_lines, t.fiscal_calendar)
    corrections = staging.late_invoices(lines, t.business_units, as_of)
    output = output or scratch_path(spark, "late-invoices")
    (corrections.hint("rebalance", "fiscal_month_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fiscal_month_id").parquet(output))
    return spark.read.schema(corrections.schema).parquet(output).select(*corrections.columns)


def stage_invoice_products(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None
) -> DataFrame:
    """Write the month's invoice products and return them."""
    t = Tables(spark, tables_dir)
    products = staging.stage_invoice_products(staging.month_invoice_lines(t.billing_lines, _month(t, as_of)), as_of)
    return materialize(products, output or scratch_path(spark, "stage-invoice-products"))


KEY_SCHEMA = "bu_account_key string, bu_account string, is_new boolean, fiscal_month_id int"


def _append_keys(rows: DataFrame, account_keys: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Key the unseen names of ``rows``, which have ``fiscal_month_id``, and append their keys to the table at ``path``.

    Every key stored there or in ``account_keys`` counts as existing, so a
    key never changes once issued and a rerun appends nothing.  Returns all
    keys, and the stored ones with the month that added them.
    """
    spark = rows.sparkSession
    known = account_keys.select("bu_account_key", "bu_account")
    if path_exists(spark, path):
        stored = spark.read.schema(KEY_SCHEMA).parquet(path)
        known = known.unionByName(stored.select("bu_account_key", "bu_account"))
    _, new_keys = staging.assign_account_keys(rows, known, batch="fiscal_month_id")
    new_keys.write.mode("append").partitionBy("fiscal_month_id").parquet(path)
    stored = spark.read.schema(KEY_SCHEMA).parquet(path)
    old = account_keys.select("bu_account_key", "bu_account", F.lit(False).alias("is_new"))
    return old.unionByName(stored.drop("fiscal_month_id")), stored


def _keyed_month(rows: DataFrame, account_keys: DataFrame, month: staging.LoadMonth, path: str) -> tuple[DataFrame, DataFrame]:
    """All keys after adding those of one month, and the keys that this month added in any of its runs."""
    part = F.lit(month.fiscal_month_id)
    all_keys, stored = _append_keys(rows.withColumn("fiscal_month_id", part), account_keys, path)
    return all_keys, stored.where(F.col("fiscal_month_id") == part).drop("fiscal_month_id")


def assign_account_keys(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Append keys for the month's new client names to the key table at ``output`` and return every key."""
    t = Tables(spark, tables_dir)
    month = _month(t, as_of)
    rows = staging.month_authorizations(t.authorizations, month)
    return _keyed_month(rows, t.account_keys, month, output or scratch_path(spark, "account-keys-added"))[0]


def stage_orders(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Write the newly keyed accounts and then the order lines that use them, in two folders of ``output``."""
    t = Tables(spark, tables_dir)
    output = output or scratch_path(spark, "stage-orders")
    month = _month(t, as_of)
    rows = staging.month_authorizations(t.authorizations, month)
    all_keys, _ = _keyed_month(rows, t.account_keys, month, f"{output}/account_keys_added")
    return materialize(staging.stage_orders(rows, all_keys, t.business_units), f"{output}/stage_orders")


def stage_order_products(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None
) -> DataFrame:
    """Write the month's order products and return them."""
    t = Tables(spark, tables_dir)
    products = staging.stage_order_products(staging.month_authorizations(t.authorizations, _month(t, as_of)))
    return materialize(products, output or scratch_path(spark, "stage-order-products"))


def load_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Audit figures of the month's load, computed from the staging results without writing them."""
    t = Tables(spark, tables_dir)
    month = _month(t, as_of)
    lines = staging.month_invoice_lines(t.billing_lines, month)
    rows = staging.month_authorizations(t.authorizations, month)
    all_keys, new_keys = staging.assign_account_keys(rows, t.account_keys)
    return staging.load_audit(
        stage_customer_rows(t.customer_master, as_of),
        staging.stage_invoices(lines, t.business_units, as_of),
        staging.stage_invoice_products(lines, as_of),
        new_keys,
        staging.stage_orders(rows, all_keys, t.business_units),
        staging.stage_order_products(rows),
    )


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fiscal_month_load(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Whole monthly load: writes every staging table for the month and returns the audit.

    Layout under ``output``: ``<table>/fiscal_month_id=<id>/`` for the six
    staging tables and the audit, and ``account_keys_added/fiscal_month_id=<id>/``
    for keys created by this month.  Each month's folders are replaced as a
    whole (dynamic partition overwrite), so a restarted or repeated run
    leaves the same tables as one clean run.  Keys are only ever appended:
    every stored key counts as existing, this month's own included.
    """
    output = output or scratch_path(spark, "fiscal-month-load")
    customer_master = _read(spark, tables_dir, "customer_master")
    billing = _read(spark, tables_dir, "billing_lines")
    authorizations = _read(spark, tables_dir, "authorizations")
    units = _read(spark, tables_dir, "business_units")
    account_keys = _read(spark, tables_dir, "account_keys")
    month = staging.resolve_month(staging.fiscal_month_bounds(_read(spark, tables_dir, "fiscal_calendar"), as_of))
    part = F.lit(month.fiscal_month_id).alias("fiscal_month_id")

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{output}/{name}"
        (df.select("*", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fiscal_month_id").parquet(path))
        return spark.read.parquet(f"{path}/fiscal_month_id={month.fiscal_month_id}")

    lines = materialize(staging.month_invoice_lines(billing, month), scratch_path(spark, "month-lines"))
    rows = materialize(staging.month_authorizations(authorizations, month), scratch_path(spark, "month-authorizations"))
    all_keys, new_keys = _keyed_month(rows, account_keys, month, f"{output}/account_keys_added")

    customers = write(stage_customer_rows(customer_master, as_of), "stage_customers")
    invoices = write(staging.stage_invoices(lines, units, as_of), "stage_invoices")
    invoice_products = write(staging.stage_invoice_products(lines, as_of), "stage_invoice_products")
    orders = write(staging.stage_orders(rows, all_keys, units), "stage_orders")
    order_products = write(staging.stage_order_products(rows), "stage_order_products")
    audit = staging.load_audit(customers, invoices, invoice_products, new_keys, orders, order_products)
    return write(audit, "load_audit")


def load_all_fiscal_months(
    spark: SparkSession, tables_dir: str, first: int = 202101, last: int = 202406, as_of: dt.date = AS_OF, output: str | None = None
) -> DataFrame:
    """First load of every fiscal month from ``first`` to ``last``: writes all staging tables, returns an audit row per month.

    The months are staged together, each table in one pass with the month as
    part of its key.  Clients get their keys in the first month they appear
    in.  The layout under ``output`` is that of :func:`fiscal_month_load`,
    which can carry on from here; a rerun replaces the months and adds no keys.
    """
    t = Tables(spark, tables_dir)
    output = output or scratch_path(spark, "all-fiscal-months")
    by = ("fiscal_month_id",)
    calendar = t.fiscal_calendar.where(F.col("fiscal_month_id").between(first, last))
    days = calendar.agg(F.min("date_of_year").alias("lo"), F.max("date_of_year").alias("hi")).first()
    span = staging.LoadMonth(last, last // 100, days.lo, days.hi)

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(f"{output}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output}/{name}").where(F.col(*by).between(first, last))

    def gathered(df: DataFrame) -> DataFrame:
        # Rebalancing gives each month few files and still splits large months over several tasks.
        return df.hint("rebalance", *by)

    # Products are the same however often a line was delivered.
    delivered = staging.with_fiscal_month(staging.delivered_invoice_lines(t.billing_lines, span), "ar_date", calendar)
    rows = staging.with_fiscal_month(staging.month_authorizations(t.authorizations, span), "period_end_dt", calendar)
    rows = materialize(rows, scratch_path(spark, "history-authorizations"))
    all_keys, new_keys = _append_keys(rows, t.account_keys, f"{output}/account_keys_added")

    audit = staging.audit_by_month(
        calendar.select(*by).distinct(),
        write(staging.invoice_history(t.billing_lines, t.business_units, calendar, span, as_of), "stage_invoices"),
        write(gathered(staging.stage_invoice_products(delivered, as_of, by=by)), "stage_invoice_products"),
        new_keys,
        write(gathered(staging.stage_orders(rows, all_keys, t.business_units, by=by)), "stage_orders"),
        write(gathered(staging.stage_order_products(rows, by=by)), "stage_order_products"),
    )
    return materialize(audit, f"{output}/history_audit")
