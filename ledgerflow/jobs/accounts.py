"""CRM account jobs over the account, case, deal and subscription snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import accounts
from ledgerflow.session import scratch_path
from ledgerflow.sources.files import materialize, sink_parquet
from ledgerflow.sources.tables import Tables

AS_OF = accounts.AS_OF
PURGE_ACCOUNT = "001000000HOTACC01A"
PURGE_END_DATE = dt.date(2024, 12, 31)


def _features(t: Tables, as_of: dt.date) -> DataFrame:
    return accounts.account_features(t.crm_accounts, t.crm_cases, t.crm_deals, t.crm_subscriptions, as_of)


def account_features(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _features(Tables(spark, tables_dir), as_of)


def above_mean_flags(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    flagged = accounts.above_mean_flags(_features(Tables(spark, tables_dir), as_of))
    return flagged.select("account_id", *[f"{f}_high" for f in accounts.FEATURES])


def _tiers(spark: SparkSession, tables_dir: str, as_of: dt.date, overrides: tuple[str, ...]) -> DataFrame:
    t = Tables(spark, tables_dir)
    return accounts.account_tiers(t.crm_accounts, t.crm_cases, t.crm_deals, t.crm_subscriptions, as_of, overrides)


def classify_account_tier(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, overrides: tuple[str, ...] = ()) -> DataFrame:
    return _tiers(spark, tables_dir, as_of, overrides).select("account_id", "name", "owner_name", "tier")


def tier_changes(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, overrides: tuple[str, ...] = ()) -> DataFrame:
    return accounts.tier_changes(_tiers(spark, tables_dir, as_of, overrides), Tables(spark, tables_dir).crm_accounts)


def account_tier_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, overrides: tuple[str, ...] = (), output: str | None = None
) -> DataFrame:
    """Accounts per computed tier; writes ``features``, ``changes`` and ``counts`` under ``output``."""
    output = output or scratch_path(spark, "account-tier-report")
    features = materialize(_features(Tables(spark, tables_dir), as_of), f"{output}/features")
    tiers = accounts.classify_account_tier(accounts.above_mean_flags(features), overrides)
    sink_parquet(accounts.tier_changes(tiers, Tables(spark, tables_dir).crm_accounts), f"{output}/changes")
    sink_parquet(accounts.tier_counts(tiers), f"{output}/counts")
    return spark.read.parquet(f"{output}/counts")


def latest_won_deal(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return accounts.latest_won_deal(Tables(spark, tables_dir).crm_deals, as_of)


def recent_won_amount(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return accounts.recent_won_amount(Tables(spark, tables_dir).crm_deals, as_of)


def online_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.online_sales_rollup(Tables(spark, tables_dir).crm_deals)


def sync_online_sales(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes the updated snapshot to ``output/accounts`` and rejected totals to ``output/rejects``."""
    output = output or scratch_path(spark, "online-sales-sync")
    t = Tables(spark, tables_dir)
    snapshot, rejects = accounts.sync_online_sales(t.crm_accounts, accounts.online_sales_rollup(t.crm_deals))
    sink_parquet(snapshot, f"{output}/accounts")
    sink_parquet(rejects, f"{output}/rejects")
    return spark.read.parquet(f"{output}/accounts").select("id", "online_sales", "changed")


def purge_subscriptions(
    spark: SparkSession, tables_dir: str, account_id: str = PURGE_ACCOUNT, end_date: dt.date = PURGE_END_DATE,
    output: str | None = None,
) -> DataFrame:
    """Writes the purged snapshot and the failed deletes under ``output``; returns the deleted subscriptions."""
    output = output or scratch_path(spark, "subscription-purge")
    remaining, deleted, failures = accounts.purge_subscriptions(Tables(spark, tables_dir).crm_subscriptions, account_id, end_date)
    sink_parquet(deleted, f"{output}/deleted")
    sink_parquet(remaining, f"{output}/subscriptions")
    sink_parquet(failures, f"{output}/failures")
    return spark.read.parquet(f"{output}/deleted")


def case_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.case_activity_histogram(Tables(spark, tables_dir).crm_cases)


def rank_accounts_by_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.rank_accounts_by_cases(Tables(spark, tables_dir).crm_cases)


def case_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.case_bursts(Tables(spark, tables_dir).crm_cases)
