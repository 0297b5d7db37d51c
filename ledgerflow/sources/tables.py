"""Declared schemas of the ERP, CRM and match-service extracts, and their reader.

Reading with a declared schema skips inference and fails fast when an
extract changes shape.  Each table is one Parquet dataset named after the
table inside a folder passed by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_CANDIDATE = _schema(
    ("displaySequence", I),
    (
        "organization",
        _schema(
            ("duns", S),
            ("primaryName", S),
            ("tradeStyleNames", S),
            (
                "primaryAddress",
                _schema(
                    ("streetAddress", _schema(("line1", S))),
                    ("addressLocality", _schema(("name", S))),
                    ("postalCode", S),
                ),
            ),
            ("dunsControlStatus", _schema(("operatingStatus", _schema(("description", S))))),
        ),
    ),
    (
        "matchQualityInformation",
        _schema(("matchGrade", S), ("confidenceCode", I), ("nameMatchScore", T.DoubleType())),
    ),
)

MATCH_RESPONSE = _schema(("transactionId", S), ("matchCandidates", T.ArrayType(_CANDIDATE, True)))

DEAL_LINE = _schema(("id", S), ("product_code", S), ("gross_price", MONEY))

SCHEMAS: dict[str, T.StructType] = {
    "fiscal_calendar": _schema(
        ("date_id", I), ("date_of_year", D), ("calendar_month", S), ("fiscal_month", S),
        ("fiscal_month_id", I), ("fiscal_quarter", I), ("fiscal_year", I),
    ),
    "business_units": _schema(("bu_id", I), ("business_unit", S), ("consolidate_bu", S), ("lob", S), ("region", S)),
    "revenue_thresholds": _schema(("grouping", S), ("derived_division", S), ("breadth", S), ("depth", S)),
    "account_keys": _schema(("bu_account_key", S), ("erp_id", I), ("bu_account", S), ("created_at", TS)),
    "customer_master": _schema(
        ("party_number", S), ("party_name", S), ("translated_name", S), ("address1", S), ("address2", S),
        ("address3", S), ("address4", S), ("po_box", S), ("city", S), ("state", S), ("province", S),
        ("postal_code", S), ("country", S), ("tax_registration_number", S), ("telephone", S),
        ("parent_number", S), ("parent_name", S), ("ca_flag", S), ("ca_segment", S), ("segment", S),
        ("account_rank", S), ("ca_territory", S), ("duns_number", S), ("duns_confidence", I),
        ("source_system", S), ("updated_at", TS),
    ),
    "billing_lines": _schema(
        ("line_id", L), ("customer_number", S), ("parent_number", S), ("invoice_status_code", S),
        ("level_type", S), ("ar_date", D), ("draft_date", S), ("contract_line", S),
        ("ar_invoice_credit_number", S), ("business_unit", S), ("lob", S), ("legal_entity_name", S),
        ("amount_text", S), ("invoice_currency", S), ("bt_division", S), ("bt_sub_division", S),
        ("division_group", S), ("fiscal_year", I), ("fiscal_month_as_date", D), ("usd_amount", MONEY),
        ("loaded_at", TS),
    ),
    "authorizations": _schema(
        ("auth_id", L), ("bus_unit_client_nm", S), ("bc_number", S), ("consolidtd_bu", S),
        ("period_end_dt", D), ("net_auth_amt_605", MONEY),
        ("indirect_investigator_amt_awarded", MONEY), ("indirect_passthrough_amt_awarded", MONEY),
        ("indirect_travel_amt_awarded", MONEY), ("indirect_lab_amt_awarded", MONEY),
        ("indirect_site_amt_awarded", MONEY), ("indirect_drug_amt_awarded", MONEY),
        ("indirect_other_amt_awarded", MONEY), ("loaded_at", TS),
    ),
    "match_responses": _schema(
        ("request_id", L), ("party_number", S), ("requested_at", TS), ("http_status", I), ("error", S),
        ("response", MATCH_RESPONSE),
    ),
    "crm_accounts": _schema(
        ("id", S), ("name", S), ("sector", S), ("industry", S), ("stored_tier", S), ("owner_id", S),
        ("owner_name", S), ("manual_check", T.BooleanType()), ("online_sales", MONEY), ("party_number", S),
        ("last_modified", TS),
    ),
    "crm_cases": _schema(
        ("id", S), ("created_date", TS), ("account_id", S), ("type", S), ("status", S), ("origin", S),
        ("campaign", S), ("tag", S),
    ),
    "crm_deals": _schema(
        ("id", S), ("account_id", S), ("stage", S), ("close_date", D), ("amount", MONEY),
        ("lines", T.ArrayType(DEAL_LINE, True)), ("last_modified", TS),
    ),
    "crm_subscriptions": _schema(
        ("id", S), ("account_id", S), ("license_code", S), ("version", S), ("purchase_order", S),
        ("end_date", D), ("status", S),
    ),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "events": _schema(
        ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", T.DoubleType()), ("props", S),
    ),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", T.DoubleType()),
        ("o_orderdate", TS), ("o_orderpriority", S),
    ),
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", T.DoubleType()),
        ("l_extendedprice", T.DoubleType()), ("l_discount", T.DoubleType()), ("l_tax", T.DoubleType()),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS),
    ),
    "part": _schema(
        ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
        ("p_retailprice", T.DoubleType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (inference only for unknown tables)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the extracts in one folder: ``Tables(spark, folder).billing_lines``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
