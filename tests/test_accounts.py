import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import accounts as jobs
from ledgerflow.plans import accounts
from tests.duckdb_check import assert_same_rows

CASES = [
    (jobs.account_features, accounts.ACCOUNT_FEATURES_SQL),
    (jobs.above_mean_flags, accounts.ABOVE_MEAN_FLAGS_SQL),
    (jobs.classify_account_tier, accounts.CLASSIFY_ACCOUNT_TIER_SQL),
    (jobs.tier_changes, accounts.TIER_CHANGES_SQL),
    (jobs.account_tier_report, accounts.ACCOUNT_TIER_REPORT_SQL),
    (jobs.latest_won_deal, accounts.LATEST_WON_DEAL_SQL),
    (jobs.recent_won_amount, accounts.RECENT_WON_AMOUNT_SQL),
    (jobs.online_sales_rollup, accounts.ONLINE_SALES_ROLLUP_SQL),
    (jobs.sync_online_sales, accounts.SYNC_ONLINE_SALES_SQL),
    (jobs.purge_subscriptions, accounts.PURGE_SUBSCRIPTIONS_SQL),
    (jobs.case_activity_histogram, accounts.CASE_ACTIVITY_HISTOGRAM_SQL),
    (jobs.rank_accounts_by_cases, accounts.RANK_ACCOUNTS_BY_CASES_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_grow_tier_needs_known_interactions(spark):
    rows = [("a", "A", "o", 1, None, Decimal(90000), None), ("b", "B", "o", None, None, Decimal(90000), None)]
    features = spark.createDataFrame(rows, "account_id string, name string, owner_name string, interactions bigint, support bigint, amount decimal(38,2), subscriptions bigint")
    flagged = features.withColumns({f"{f}_high": F.lit(False) for f in accounts.FEATURES})
    got = {r.account_id: r.tier for r in accounts.classify_account_tier(flagged).collect()}
    assert got == {"a": "Cuenta_Crecer", "b": "Cuenta_Transaccional"}


def test_purge_twice_deletes_nothing_more(spark, sf_dir):
    from ledgerflow.sources.tables import Tables

    subs = Tables(spark, sf_dir).crm_subscriptions
    remaining, deleted, _ = accounts.purge_subscriptions(subs, jobs.PURGE_ACCOUNT, jobs.PURGE_END_DATE)
    _, again, _ = accounts.purge_subscriptions(remaining, jobs.PURGE_ACCOUNT, jobs.PURGE_END_DATE)
    assert deleted.count() > 0 and again.count() == 0
    assert remaining.count() + deleted.count() == subs.count()


def test_updates_reject_null_unknown_and_duplicate_keys(spark):
    from ledgerflow.operators.changes import apply_updates

    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    changes = spark.createDataFrame([("a", 10), (None, 5), ("z", 7), ("b", 3), ("b", 4)], "id string, v int")
    snapshot, rejects = apply_updates(target, changes, "id", ["v"])
    assert sorted(map(tuple, snapshot.collect())) == [("a", 10, True), ("b", 2, False)]
    assert sorted((r.id or "", r.reason) for r in rejects.collect()) == [
        ("", "null key"), ("b", "duplicate key"), ("b", "duplicate key"), ("z", "unknown key")]
