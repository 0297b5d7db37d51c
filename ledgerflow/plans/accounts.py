"""CRM accounts: features, above-mean flags, service tiers and tier changes,
won deals, online-sales write-back, subscription purges and case activity.

Features are per-account aggregates of cases, deals and subscriptions,
each computed map-side-combined and left-joined to the accounts, so one
very active account never lands in a single task with all its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import trim_spaces
from ledgerflow.operators.aggregates import histogram
from ledgerflow.operators.changes import apply_deletes, apply_updates
from ledgerflow.operators.filters import first_match
from ledgerflow.operators.joins import flag_at_or_above_mean
from ledgerflow.operators.keys import number_in_order

AS_OF = dt.date(2024, 7, 15)
RECENT_DAYS = 730
LATEST_DEAL_DAYS = 365
CUSTOMER_SUCCESS = "customer success"
SUPPORT_TAG = "support"
WON_STAGE = "closed won"
IN_PROCESS_STAGE = "order_inprocess"
ONLINE_PRODUCT = "ONL-STORE"
ONLINE_SINCE = dt.date(2020, 1, 1)
FEATURES = ("interactions", "support", "amount", "subscriptions")

# Service tiers, in rule order.
TIER_OVERRIDE = "ELA"
TIER_KEY = "Cuenta_Clave"
TIER_GROW = "Cuenta_Crecer"
TIER_DEFEND = "Cuenta_Defender_y_Mantener"
TIER_TRANSACTIONAL = "Cuenta_Transaccional"


def _normalized(column: str):
    return F.lower(trim_spaces(column))


def won_deals(deals: DataFrame) -> DataFrame:
    """Deals whose stage, trimmed and lower-cased, is ``closed won``, with an account and a close date."""
    return deals.where(
        (_normalized("stage") == WON_STAGE) & F.col("account_id").isNotNull() & F.col("close_date").isNotNull()
    )


def recent_won_amount(deals: DataFrame, as_of: dt.date = AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    """Sum and count of won deals closed at most ``days`` before ``as_of`` (later dates pass)."""
    recent = won_deals(deals).where(F.datediff(F.lit(as_of), F.col("close_date")) <= days)
    return recent.groupBy("account_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("deals")
    )


def latest_won_deal(deals: DataFrame, as_of: dt.date = AS_OF, days: int = LATEST_DEAL_DAYS) -> DataFrame:
    """Each account's latest won deal (ties: largest id), kept if it closed at most ``days`` before ``as_of``."""
    latest = won_deals(deals).groupBy("account_id").agg(
        F.max(F.struct("close_date", "id", "amount")).alias("d")
    )
    return latest.select(
        "account_id", F.col("d.id").alias("deal_id"), F.col("d.close_date").alias("close_date"),
        F.col("d.amount").alias("amount"),
    ).where(F.datediff(F.lit(as_of), F.col("close_date")) <= days)


def account_features(
    accounts: DataFrame, cases: DataFrame, deals: DataFrame, subscriptions: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Per account: owner, customer-success interactions, support cases, recent won amount, subscriptions.

    Each feature is NULL, not 0, when the account has no qualifying row.
    """
    case_counts = cases.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.nullif(F.count_if(F.coalesce(_normalized("campaign") == CUSTOMER_SUCCESS, F.lit(False))), F.lit(0)).alias("interactions"),
        F.nullif(F.count_if(F.coalesce(_normalized("tag") == SUPPORT_TAG, F.lit(False))), F.lit(0)).alias("support"),
    )
    amounts = recent_won_amount(deals, as_of).select("account_id", "amount")
    subs = subscriptions.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count_distinct("id").alias("subscriptions")
    )
    base = accounts.select(F.col("id").alias("account_id"), "name", "owner_name")
    out = base.join(case_counts, "account_id", "left").join(amounts, "account_id", "left").join(subs, "account_id", "left")
    return out.select(
        "account_id", "name", "owner_name", F.col("interactions").cast("bigint"), F.col("support").cast("bigint"),
        F.col("amount").cast("decimal(38,2)"), F.col("subscriptions").cast("bigint"),
    )


def above_mean_flags(features: DataFrame) -> DataFrame:
    """``<feature>_high``: not NULL and at least the mean over all accounts (amount: mean of positive amounts)."""
    metrics = {"interactions": None, "support": None, "amount": F.col("amount") > 0, "subscriptions": None}
    return flag_at_or_above_mean(features, metrics)


def classify_account_tier(flagged: DataFrame, overrides: tuple[str, ...] = ()) -> DataFrame:
    """One of five tiers per account, first matching rule wins; comparisons with NULL are false."""
    amount, inter = F.col("amount"), F.col("interactions")
    hi = {f: F.col(f"{f}_high") for f in FEATURES}
    in_override = F.col("account_id").isin(list(overrides)) if overrides else F.lit(False)
    tier = first_match(
        [
            (in_override, TIER_OVERRIDE),
            ((hi["interactions"] & hi["support"] & hi["amount"] & hi["subscriptions"])
             | (amount > 1_000_000) | ((amount > 100_000) & (inter > 2)), TIER_KEY),
            ((amount > 0) & (((hi["amount"] | hi["subscriptions"]) & ~hi["support"] & inter.isNull())
                             | ((amount > 80_000) & (inter < 3))), TIER_GROW),
            ((hi["support"] | hi["interactions"]) & ~hi["amount"], TIER_DEFEND),
        ],
        TIER_TRANSACTIONAL,
    )
    return flagged.withColumn("tier", tier)


def account_tiers(accounts, cases, deals, subscriptions, as_of: dt.date = AS_OF, overrides: tuple[str, ...] = ()) -> DataFrame:
    features = account_features(accounts, cases, deals, subscriptions, as_of)
    return classify_account_tier(above_mean_flags(features), overrides)


def tier_changes(tiers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose computed tier differs from the stored one (null-safe, case-sensitive)."""
    stored = accounts.select(F.col("id").alias("account_id"), "stored_tier")
    joined = tiers.join(stored, "account_id", "inner")
    return joined.where(~F.col("tier").eqNullSafe(F.col("stored_tier"))).select(
        "account_id", "name", F.col("tier").alias("new_tier"), "stored_tier", "owner_name"
    )


def tier_counts(tiers: DataFrame) -> DataFrame:
    return tiers.groupBy("tier").agg(F.count(F.lit(1)).alias("accounts"))


def online_sales_rollup(deals: DataFrame, product: str = ONLINE_PRODUCT, since: dt.date = ONLINE_SINCE) -> DataFrame:
    """Online-store line revenue of in-process deals, per account (a NULL account forms its own row)."""
    open_deals = deals.where((F.col("stage") == IN_PROCESS_STAGE) & (F.col("close_date") >= F.lit(since)))
    lines = open_deals.select("account_id", F.explode("lines").alias("line")).where(F.col("line.product_code") == product)
    return lines.groupBy("account_id").agg(F.sum("line.gross_price").cast("decimal(38,2)").alias("online_sales"))


def sync_online_sales(accounts: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(snapshot, rejects)``: totals replace each account's stored online sales; bad keys are rejected."""
    changes = totals.select(F.col("account_id").alias("id"), "online_sales")
    snapshot, rejects = apply_updates(
        accounts.withColumn("online_sales", F.col("online_sales").cast("decimal(38,2)")), changes, "id", ["online_sales"]
    )
    return snapshot, rejects


def purge_subscriptions(subscriptions: DataFrame, account_id: str, end_date: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(remaining, deleted, failures)``: one account's subscriptions ending on ``end_date`` with no version."""
    version = F.col("version")
    doomed = subscriptions.where(
        (F.col("account_id") == account_id) & (F.col("end_date") == F.lit(end_date)) & (version.isNull() | (version == ""))
    )
    remaining, deleted, failures = apply_deletes(subscriptions, doomed.select("id"), "id")
    return remaining, deleted.select("id", "license_code", "purchase_order"), failures


def case_activity_histogram(cases: DataFrame, edges: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """Accounts per number of cases in unit bins 1..10 (the last bin closed); more than 10 is left out."""
    return histogram(cases.where(F.col("account_id").isNotNull()), "account_id", list(edges))


def rank_accounts_by_cases(cases: DataFrame) -> DataFrame:
    """Accounts by case count, most active first; positions 1..n without gaps, ties by account id."""
    counts = cases.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("cases"))
    ranked = number_in_order(counts, [F.col("cases").desc(), F.col("account_id").asc()])
    return ranked.select("account_id", "cases", F.col("position").cast("int"))


def case_bursts(cases: DataFrame, gap_days: int = 14, min_cases: int = 3) -> DataFrame:
    """Runs of at least ``min_cases`` cases of an account with at most ``gap_days`` from one to the next.

    Cases of one day always belong together, so each account is reduced to a
    row per day before its days are put in order.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    days = cases.where(F.col("account_id").isNotNull()).groupBy("account_id", F.to_date("created_date").alias("day")).agg(
        F.min("created_date").alias("first"), F.max("created_date").alias("last"), F.count(F.lit(1)).alias("cases")
    )
    in_order = Window.partitionBy("account_id").orderBy("day")
    apart = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(F.lit(gap_days))
    bursts = days.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("burst", F.sum("apart").over(in_order))
    return bursts.groupBy("account_id", "burst").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("cases").alias("cases")
    ).where(F.col("cases") >= min_cases).drop("burst")


# Reference SQL (DuckDB) for the tests, with the run date 2024-07-15.

ACCOUNT_FEATURES_SQL = """
WITH c AS (SELECT account_id,
             nullif(count(*) FILTER (WHERE lower(trim(campaign, ' ')) = 'customer success'), 0) AS interactions,
             nullif(count(*) FILTER (WHERE lower(trim(tag, ' ')) = 'support'), 0) AS support
           FROM crm_cases WHERE account_id IS NOT NULL GROUP BY 1),
d AS (SELECT account_id, sum(amount) AS amount FROM crm_deals
      WHERE lower(trim(stage, ' ')) = 'closed won' AND account_id IS NOT NULL AND close_date IS NOT NULL
        AND date_diff('day', close_date, DATE '2024-07-15') <= 730 GROUP BY 1),
s AS (SELECT account_id, count(DISTINCT id) AS subscriptions FROM crm_subscriptions GROUP BY 1)
SELECT a.id AS account_id, a.name, a.owner_name, c.interactions, c.support,
       CAST(d.amount AS DECIMAL(38,2)) AS amount, s.subscriptions
FROM crm_accounts a LEFT JOIN c ON c.account_id = a.id LEFT JOIN d ON d.account_id = a.id
LEFT JOIN s ON s.account_id = a.id
"""

ABOVE_MEAN_FLAGS_SQL = f"""
WITH f AS ({ACCOUNT_FEATURES_SQL}),
m AS (SELECT avg(interactions) AS mi, avg(support) AS ms, avg(amount) FILTER (WHERE amount > 0) AS ma,
             avg(subscriptions) AS mu FROM f)
SELECT account_id, coalesce(interactions >= mi, false) AS interactions_high, coalesce(support >= ms, false) AS support_high,
       coalesce(amount >= ma, false) AS amount_high, coalesce(subscriptions >= mu, false) AS subscriptions_high
FROM f, m
"""

CLASSIFY_ACCOUNT_TIER_SQL = f"""
WITH f AS ({ACCOUNT_FEATURES_SQL}), g AS ({ABOVE_MEAN_FLAGS_SQL})
SELECT f.account_id, f.name, f.owner_name,
  CASE WHEN (interactions_high AND support_high AND amount_high AND subscriptions_high)
            OR amount > 1000000 OR (amount > 100000 AND interactions > 2) THEN 'Cuenta_Clave'
       WHEN amount > 0 AND (((amount_high OR subscriptions_high) AND NOT support_high AND interactions IS NULL)
                            OR (amount > 80000 AND interactions < 3)) THEN 'Cuenta_Crecer'
       WHEN (support_high OR interactions_high) AND NOT amount_high THEN 'Cuenta_Defender_y_Mantener'
       ELSE 'Cuenta_Transaccional' END AS tier
FROM f JOIN g USING (account_id)
"""

TIER_CHANGES_SQL = f"""
SELECT t.account_id, t.name, t.tier AS new_tier, a.stored_tier, t.owner_name
FROM ({CLASSIFY_ACCOUNT_TIER_SQL}) t JOIN crm_accounts a ON a.id = t.account_id
WHERE t.tier IS DISTINCT FROM a.stored_tier
"""

ACCOUNT_TIER_REPORT_SQL = f"SELECT tier, count(*) AS accounts FROM ({CLASSIFY_ACCOUNT_TIER_SQL}) GROUP BY tier"

LATEST_WON_DEAL_SQL = """
SELECT account_id, id AS deal_id, close_date, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY close_date DESC, id DESC) AS rn
  FROM crm_deals WHERE lower(trim(stage, ' ')) = 'closed won' AND account_id IS NOT NULL AND close_date IS NOT NULL)
WHERE rn = 1 AND date_diff('day', close_date, DATE '2024-07-15') <= 365
"""

RECENT_WON_AMOUNT_SQL = """
SELECT account_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(*) AS deals FROM crm_deals
WHERE lower(trim(stage, ' ')) = 'closed won' AND account_id IS NOT NULL AND close_date IS NOT NULL
  AND date_diff('day', close_date, DATE '2024-07-15') <= 730
GROUP BY 1
"""

ONLINE_SALES_ROLLUP_SQL = """
SELECT account_id, CAST(sum(l.gross_price) AS DECIMAL(38,2)) AS online_sales
FROM (SELECT account_id, unnest(lines) AS l FROM crm_deals
      WHERE stage = 'order_inprocess' AND close_date >= DATE '2020-01-01')
WHERE l.product_code = 'ONL-STORE'
GROUP BY 1
"""

SYNC_ONLINE_SALES_SQL = f"""
WITH t AS ({ONLINE_SALES_ROLLUP_SQL})
SELECT a.id, CAST(CASE WHEN t.account_id IS NOT NULL THEN t.online_sales ELSE a.online_sales END AS DECIMAL(38,2)) AS online_sales,
       t.account_id IS NOT NULL AS changed
FROM crm_accounts a LEFT JOIN t ON t.account_id = a.id
"""

PURGE_SUBSCRIPTIONS_SQL = """
SELECT id, license_code, purchase_order FROM crm_subscriptions
WHERE account_id = '001000000HOTACC01A' AND end_date = DATE '2024-12-31' AND (version IS NULL OR version = '')
"""

CASE_ACTIVITY_HISTOGRAM_SQL = """
WITH c AS (SELECT account_id, count(*) AS n FROM crm_cases WHERE account_id IS NOT NULL GROUP BY 1)
SELECT CAST(least(n, 9) AS INTEGER) AS bin_low, CAST(least(n, 9) + 1 AS INTEGER) AS bin_high, count(*) AS accounts
FROM c WHERE n BETWEEN 1 AND 10 GROUP BY 1, 2
"""

RANK_ACCOUNTS_BY_CASES_SQL = """
SELECT account_id, count(*) AS cases, CAST(row_number() OVER (ORDER BY count(*) DESC, account_id) AS INTEGER) AS position
FROM crm_cases WHERE account_id IS NOT NULL GROUP BY 1
"""

CASE_BURSTS_SQL = """
WITH g AS (SELECT *, coalesce(created_date > lag(created_date) OVER w + INTERVAL 14 DAY, false) AS apart
           FROM crm_cases WHERE account_id IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY created_date)),
b AS (SELECT *, sum(apart::INT) OVER (PARTITION BY account_id ORDER BY created_date) AS burst FROM g)
SELECT account_id, min(created_date) AS started_at, max(created_date) AS ended_at, count(*) AS cases
FROM b GROUP BY account_id, burst HAVING count(*) >= 3
"""
