"""Small reports: events and revenue by month of year, response rates, the
phased annual plan, the most common classification and daily-series extracts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import two_digit_month
from ledgerflow.functions.numbers import half_up_ratio
from ledgerflow.operators.ordering import top_k

# Share of a quarter's target placed on its first, second and third month.
QUARTER_WEIGHTS = ("0.34", "0.32", "0.34")
PLAN_SEGMENTS = ("Global Biotech", "Pharma and Applied", "BioPharma")
PLAN_TYPE = "Oppty"


def events_by_month(events: DataFrame, ts: str = "ts") -> DataFrame:
    """Events per month of the year (``'01'``..``'12'``), years pooled; rows without a time are left out."""
    return events.where(F.col(ts).isNotNull()).groupBy(two_digit_month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("events")
    )


def revenue_by_month(orders: DataFrame, created: str = "created_at", cents: str = "cents", by_year: bool = False) -> DataFrame:
    """Whole dollars per creation month: summed cents divided by 100, fraction dropped toward zero.

    Months of different years are pooled unless ``by_year``.
    """
    rows = orders.where(F.col(created).isNotNull() & F.col(cents).isNotNull())
    keys = [two_digit_month(created).alias("month")]
    if by_year:
        keys.insert(0, F.year(created).alias("year"))
    return rows.groupBy(*keys).agg(F.expr(f"sum({cents}) div 100").cast("bigint").alias("dollars"))


def lowest_response_rates(answers: DataFrame, surveys: DataFrame, k: int = 10, min_title_length: int = 8) -> DataFrame:
    """The ``k`` titles with the lowest answered share among titles having both answered and unanswered rows.

    ``answers`` has ``survey_id``, ``no_answer`` (boolean) and ``answer``;
    ``surveys`` gives each ``survey_id`` its ``title``, which several may
    share.  Answers are counted per survey before the titles are joined.
    Rows with a NULL flag are ignored; ``rate`` is answered / (answered +
    unanswered) rounded half up to two places; ties go by title, NULL rates last.
    """
    counts = {
        "__false_rows": F.count_if(~F.col("no_answer")),
        "__true_rows": F.count_if(F.col("no_answer")),
        "answered": F.count(F.when(~F.col("no_answer"), F.col("answer"))),
        "unanswered": F.count(F.when(F.col("no_answer"), F.col("answer"))),
    }
    per_survey = answers.where(F.col("no_answer").isNotNull()).groupBy("survey_id").agg(*[c.alias(name) for name, c in counts.items()])
    titled = per_survey.join(surveys.where(F.length("title") > min_title_length), "survey_id")
    per_title = titled.groupBy("title").agg(*[F.sum(name).alias(name) for name in counts]).where(
        (F.col("__false_rows") > 0) & (F.col("__true_rows") > 0)
    )
    rated = per_title.select(
        "title", "answered", "unanswered",
        half_up_ratio(F.col("answered"), F.col("answered") + F.col("unanswered")).alias("rate"),
    )
    return top_k(rated, [F.col("rate").asc_nulls_last(), F.col("title").asc()], k)


def phase_quarters(df: DataFrame, quarters: Sequence[str] = ("q1", "q2", "q3", "q4"), weights: Sequence[str] = QUARTER_WEIGHTS) -> DataFrame:
    """Twelve rows per input row: ``month`` 1..12 and ``amount`` = its quarter's total times the month's weight.

    Weights are exact decimals, so a quarter's three months add up to its
    total; a NULL quarter gives three NULL months.
    """
    months = F.sequence(F.lit(1), F.lit(12))
    quarter_totals = F.array(*[F.col(q).cast("decimal(36,2)") for q in quarters])
    w = F.array(*[F.lit(x).cast("decimal(3,2)") for x in weights])
    exploded = df.withColumn("month", F.explode(months))
    quarter_index = ((F.col("month") - 1) / 3).cast("int")
    weight = F.element_at(w, ((F.col("month") - 1) % 3 + 1).cast("int"))
    amount = F.element_at(quarter_totals, quarter_index + 1) * weight
    return exploded.withColumn("amount", amount.cast("decimal(38,4)")).drop(*quarters)


def annual_plan(opportunities: DataFrame, accounts: DataFrame, year: int = 2024, segments: Sequence[str] = PLAN_SEGMENTS) -> DataFrame:
    """Twelve monthly plan rows per opportunity and each matching account of its parent.

    ``opportunities`` has ``parent_number``, ``division`` and ``q1``..``q4``;
    ``accounts`` are current customer rows.  A parent with several accounts
    repeats the full amounts for each.
    """
    acc = accounts.where(F.col("ca_segment").isin(list(segments))).select(
        "parent_number", "party_number", F.col("party_name").alias("account_name"), "ca_segment", "segment"
    )
    joined = opportunities.join(acc, "parent_number", "inner")
    phased = phase_quarters(joined)
    return phased.select(
        F.lit(year).cast("int").alias("year"), F.col("month").cast("int"), "parent_number", "party_number",
        "account_name", "ca_segment", "segment", "division", F.lit(PLAN_TYPE).alias("type"), "amount",
    )


def plan_attainment(plan: DataFrame, revenue: DataFrame, months: int) -> DataFrame:
    """Planned against billed amounts per parent, division and month, for the first ``months`` months of the plan's year.

    ``plan`` has the rows of :func:`annual_plan`, where each account repeats
    its parent's amount, so an amount counts once.  ``revenue`` has
    ``parent_number``, ``division``, ``month`` and ``actual``.  In the
    difference a missing side counts as zero; with both missing it is NULL.
    Revenue without a plan is left out.
    """
    keys = ["parent_number", "division", "month"]
    planned = plan.where(F.col("month") <= months).groupBy(*keys).agg(F.max("amount").cast("decimal(38,4)").alias("planned"))
    both = planned.join(revenue.select(*keys, F.col("actual").cast("decimal(38,2)").alias("actual")), keys, "left")
    zero = F.lit(0).cast("decimal(38,4)")
    difference = F.coalesce(F.col("actual").cast("decimal(38,4)"), zero) - F.coalesce("planned", zero)
    known = F.col("actual").isNotNull() | F.col("planned").isNotNull()
    return both.select(*keys, "planned", "actual", F.when(known, difference).cast("decimal(38,4)").alias("difference"))


def most_common_classification(
    classifications: DataFrame, events: DataFrame, types: Sequence[str], key: str = "event_id",
    classification: str = "classification", type_column: str = "type",
) -> DataFrame:
    """The classification with the most events, overall (non-NULL event ids) and among events of ``types``.

    Ties go to the smaller classification name.  One row per scope.
    """
    overall = classifications.groupBy(classification).agg(F.count(key).alias("events"))
    of_types = (
        classifications.join(events.where(F.col(type_column).isin(list(types))).select(key), key, "left_semi")
        .groupBy(classification).agg(F.count(F.lit(1)).alias("events"))
    )
    order = [F.col("events").desc(), F.col(classification).asc_nulls_last()]
    return top_k(overall, order, 1).select(F.lit("overall").alias("scope"), "*").unionByName(
        top_k(of_types, order, 1).select(F.lit("types").alias("scope"), "*")
    )


def average_classification_scores(
    events: DataFrame, classification: str = "event_type", score: str = "value"
) -> DataFrame:
    """Mean of the non-NULL scores of the events in each classification; NULL is a classification of its own."""
    return events.groupBy(F.col(classification).alias("classification")).agg(F.avg(score).alias("average_score"))


def order_year_report(orders: DataFrame) -> DataFrame:
    """Each order with its year and the total amount of all orders with the same order count and year.

    The order count is the customer's number of orders over all years.  Only
    sums per customer and year are joined back to the orders, so neither a
    busy customer nor a common order count gathers rows in one task.
    """
    amount = F.round(F.col("o_totalprice").cast("decimal(28,10)"), 2).cast("decimal(18,2)")
    rows = orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("started_year"), amount.alias("total_amount"))
    # Inside structs, NULLs match each other.
    rows = rows.select("*", F.struct("o_custkey").alias("customer"), F.struct("started_year").alias("year"))
    per_year = rows.groupBy("customer", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    counts = per_year.groupBy("customer").agg(F.sum("n").alias("n")).select(
        "customer", F.struct(F.when(F.col("customer.o_custkey").isNotNull(), F.col("n")).alias("orders")).alias("counted")
    )
    keyed = per_year.join(counts, "customer")
    groups = keyed.groupBy("counted", "year").agg(F.sum("amount").cast("decimal(38,2)").alias("sum_orders"))
    totals = keyed.select("customer", "year", "counted").join(groups, ["counted", "year"])
    return rows.join(totals, ["customer", "year"]).select(
        F.col("o_orderkey").alias("order_id"), "counted.orders", "started_year", "total_amount", "sum_orders"
    )


def _number(c: str):
    return F.col(c).try_cast("double")


def mortality_extract(daily: DataFrame, since: dt.date = dt.date(2020, 1, 1), more_than: float = 5) -> DataFrame:
    """Eight columns of a daily series (read as text) for rows dated ``since`` or later with totals above ``more_than``.

    Totals are read as numbers first: unreadable text and NaN are dropped
    before comparing, so ``'6.0'`` passes and ``'NaN'`` does not.
    """
    total = _number("total_deaths")
    date = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    typed = daily.select(
        F.col("index").try_cast("bigint").alias("index"), "iso_code", "location",
        total.alias("total_deaths"), _number("new_deaths").alias("new_deaths"),
        _number("median_age").alias("median_age"), _number("aged_70_older").alias("aged_70_older"),
        date.alias("date"),
    )
    t = F.col("total_deaths")
    return typed.where(t.isNotNull() & ~F.isnan(t) & (F.col("date") >= F.lit(since)) & (t > more_than))


def regional_bounded_totals(daily: DataFrame, lo: float = 1_000, hi: float = 20_000) -> DataFrame:
    """Integer sum (halves to even) of ``new_deaths`` per continent and location over rows between ``lo`` and ``hi``."""
    new = _number("new_deaths")
    rows = daily.where(new.between(lo, hi) & ~F.isnan(new) & F.col("continent").isNotNull())
    return rows.groupBy("continent", "location").agg(F.bround(F.sum(new), 0).cast("bigint").alias("new_deaths"))


# Reference SQL (DuckDB) for the tests.

EVENTS_BY_MONTH_SQL = "SELECT strftime(ts, '%m') AS month, count(*) AS events FROM events WHERE ts IS NOT NULL GROUP BY 1"

AVERAGE_CLASSIFICATION_SCORES_SQL = "SELECT event_type AS classification, avg(value) AS average_score FROM events GROUP BY 1"

ORDER_YEAR_REPORT_SQL = """
WITH o AS (
  SELECT o_orderkey AS order_id, CASE WHEN o_custkey IS NOT NULL THEN count(*) OVER (PARTITION BY o_custkey) END AS orders,
         CAST(year(o_orderdate) AS INT) AS started_year, CAST(round(CAST(o_totalprice AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS total_amount
  FROM orders)
SELECT *, sum(total_amount) OVER (PARTITION BY orders, started_year) AS sum_orders FROM o
"""
