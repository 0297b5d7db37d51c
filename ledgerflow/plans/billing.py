"""Billing-line hygiene and small reports: de-duplication, reproducible samples,
daily and bounded totals, invoiced customers per month, draft-to-invoice days
and the quarantine of lines that cannot be staged.

Every line id counts once: repeated deliveries are identical rows, so a
``distinct`` over the projected columns removes them exactly.  Filters on
raw columns are applied before that step so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_yyyymmdd, two_digit_month
from ledgerflow.functions.numbers import is_decimal_text, round_half_even_to_long
from ledgerflow.functions.text import trim_spaces
from ledgerflow.operators.filters import sample_by_key
from ledgerflow.operators.windows import dedup_identical

DAILY_AFTER = dt.date(2024, 1, 1)
MID_SIZED = (1_000, 20_000)


def distinct_billing_lines(billing: DataFrame) -> DataFrame:
    """One copy of each line: repeated deliveries are identical rows."""
    return dedup_identical(billing)


def sample_billing_lines(billing: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of distinct lines, chosen by a hash of ``line_id``.

    The choice depends only on the id and the seed, so the same seed and
    input give the same rows under any partitioning; sampling happens before
    de-duplication, which then only touches the sampled copies.
    """
    return dedup_identical(sample_by_key(billing, "line_id", fraction, seed))


def daily_billing_totals(billing: DataFrame, after: dt.date = DAILY_AFTER) -> DataFrame:
    """Total US-dollar amount and line count per day strictly after ``after``."""
    lines = dedup_identical(billing.where(F.col("ar_date") > F.lit(after)).select("line_id", "ar_date", "usd_amount"))
    return lines.groupBy("ar_date").agg(
        F.sum("usd_amount").cast("decimal(38,2)").alias("total"), F.count(F.lit(1)).alias("lines")
    )


def bounded_billing_totals(billing: DataFrame, lo: int = MID_SIZED[0], hi: int = MID_SIZED[1]) -> DataFrame:
    """Whole-dollar totals (halves to even) per currency and business unit of lines between ``lo`` and ``hi``."""
    amount = F.col("usd_amount")
    lines = dedup_identical(
        billing.where(amount.between(lo, hi) & F.col("invoice_currency").isNotNull())
        .select("line_id", "invoice_currency", "business_unit", "usd_amount")
    )
    return lines.groupBy("invoice_currency", "business_unit").agg(
        round_half_even_to_long(F.sum("usd_amount")).alias("total")
    )


def accepted(status_column: str = "invoice_status_code"):
    return F.upper(trim_spaces(status_column)) == F.lit("ACCEPTED")


def invoiced_customers_by_month(billing: DataFrame) -> DataFrame:
    """Distinct customers with accepted lines per month of the year, years pooled."""
    rows = billing.where(accepted() & F.col("customer_number").isNotNull())
    return rows.groupBy(two_digit_month("ar_date").alias("month")).agg(
        F.count_distinct("customer_number").alias("customers")
    )


def mean_days_draft_to_invoice(billing: DataFrame) -> DataFrame:
    """Number of lines with a real ``yyyyMMdd`` draft date and the mean days from draft to invoice date."""
    draft = parse_yyyymmdd("draft_date")
    lines = dedup_identical(billing.select("line_id", "ar_date", "draft_date")).where(draft.isNotNull())
    days = F.datediff("ar_date", draft)
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.avg(days).cast("double").alias("mean_days"))


QUARANTINE_RULES = ("amount", "draft_date", "customer")


def quarantine_reason():
    """First failing rule of a raw line: unreadable amount, invalid draft date, missing customer; NULL when it passes."""
    customer = F.col("customer_number")
    return (
        F.when(~is_decimal_text("amount_text"), F.lit("amount"))
        .when(parse_yyyymmdd("draft_date").isNull(), F.lit("draft_date"))
        .when(customer.isNull() | (F.length(F.btrim(customer)) == 0), F.lit("customer"))
    )


def quarantine_billing_lines(billing: DataFrame) -> DataFrame:
    """Distinct lines with the ``reason`` that keeps each from being staged (NULL when it passes)."""
    return dedup_identical(billing).withColumn("reason", quarantine_reason())


# Reference SQL (DuckDB) for the tests.

DISTINCT_BILLING_LINES_SQL = "SELECT DISTINCT * FROM billing_lines"

DAILY_BILLING_TOTALS_SQL = """
SELECT ar_date, CAST(sum(usd_amount) AS DECIMAL(38,2)) AS total, count(*) AS lines
FROM (SELECT DISTINCT line_id, ar_date, usd_amount FROM billing_lines) WHERE ar_date > DATE '2024-01-01'
GROUP BY ar_date
"""

BOUNDED_BILLING_TOTALS_SQL = """
SELECT invoice_currency, business_unit, CAST(round_even(sum(usd_amount), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT line_id, invoice_currency, business_unit, usd_amount FROM billing_lines)
WHERE usd_amount BETWEEN 1000 AND 20000 AND invoice_currency IS NOT NULL
GROUP BY ALL
"""

INVOICED_CUSTOMERS_BY_MONTH_SQL = """
SELECT strftime(ar_date, '%m') AS month, count(DISTINCT customer_number) AS customers
FROM billing_lines WHERE upper(trim(invoice_status_code, ' ')) = 'ACCEPTED' AND customer_number IS NOT NULL
GROUP BY 1
"""

MEAN_DAYS_DRAFT_TO_INVOICE_SQL = """
WITH l AS (SELECT DISTINCT line_id, ar_date, draft_date FROM billing_lines),
d AS (SELECT ar_date, try_strptime(draft_date, '%Y%m%d')::DATE AS dd FROM l WHERE regexp_matches(draft_date, '^[0-9]{8}$'))
SELECT count(*) AS lines, avg(date_diff('day', dd, ar_date))::DOUBLE AS mean_days FROM d WHERE dd IS NOT NULL
"""

QUARANTINE_BILLING_LINES_SQL = """
WITH l AS (SELECT DISTINCT line_id, amount_text, draft_date, customer_number FROM billing_lines),
r AS (SELECT line_id,
  CASE WHEN amount_text IS NULL OR trim(replace(amount_text, ',', ''), ' ') = ''
            OR TRY_CAST(trim(replace(amount_text, ',', ''), ' ') AS DECIMAL(38,10)) IS NULL THEN 'amount'
       WHEN draft_date IS NULL OR NOT regexp_matches(draft_date, '^[0-9]{8}$')
            OR try_strptime(draft_date, '%Y%m%d') IS NULL THEN 'draft_date'
       WHEN customer_number IS NULL OR trim(customer_number) = '' THEN 'customer' END AS reason
  FROM l)
SELECT line_id, reason FROM r WHERE reason IS NOT NULL
"""
