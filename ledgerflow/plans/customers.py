"""Customer master data: current versions, staging copy, multibyte names,
country recognition, tax-id checks, the re-match queue, the change log and
probable duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import (
    canonical_country,
    clean_text,
    is_multibyte,
    letters_and_digits,
    pad_postal_code,
    valid_tax_id,
)
from ledgerflow.operators.similarity import similar_texts
from ledgerflow.operators.windows import latest_per_key

CUSTOMER_COLUMNS = (
    "party_number", "party_name", "translated_name", "address1", "address2", "address3", "address4",
    "po_box", "city", "state", "province", "postal_code", "country", "tax_registration_number",
    "telephone", "parent_number", "parent_name", "ca_flag", "ca_segment", "segment", "account_rank",
    "ca_territory", "duns_number", "duns_confidence", "source_system", "updated_at",
)

# Staging stamps for customer rows.
CUSTOMER_SYSTEM_ID = 968
CUSTOMER_STATUS = "P"
CUSTOMER_SOURCE_NAME = "ERP_CUSTOMER_MASTER"


def current_customers(customer_master: DataFrame) -> DataFrame:
    """Each party's current row: latest ``updated_at``, ties by the greatest other columns in table order (NULL lowest)."""
    return latest_per_key(customer_master, ["party_number"], ["updated_at"])


def customer_versions(customer_master: DataFrame) -> DataFrame:
    """One row per party and ``updated_at``: ties and repeated rows are settled like those of the current row."""
    return latest_per_key(customer_master, ["party_number", "updated_at"], [])


def customer_change_log(customer_master: DataFrame) -> DataFrame:
    """Every field whose value differs between a party's version and the one before, with both values as text.

    Values compare as they are, and NULL differs from everything but NULL.
    A first version changes nothing.
    """
    fields = [c for c in CUSTOMER_COLUMNS if c not in ("party_number", "updated_at")]
    versions = customer_versions(customer_master).select(
        "party_number", F.col("updated_at").alias("changed_at"), F.struct(*[F.col(c).cast("string").alias(c) for c in fields]).alias("new")
    )
    in_order = Window.partitionBy("party_number").orderBy("changed_at")
    compared = versions.withColumn("old", F.lag("new").over(in_order)).where(F.col("old").isNotNull())
    pairs = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in fields
    ])
    changes = F.filter(pairs, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"]))
    return compared.select("party_number", "changed_at", F.inline(changes))


def duplicate_companies(customer_master: DataFrame) -> DataFrame:
    """Pairs of parties whose names differ in at most a tenth of their characters, for review.

    Names compare without case, spaces and punctuation; a translated name
    counts before the original one.  Similar spellings are found among
    distinct names, and only then matched with the parties that bear them.
    """
    parties = current_customers(customer_master).select(
        "party_number",
        F.coalesce(letters_and_digits("translated_name"), letters_and_digits("party_name")).alias("name"),
        *[letters_and_digits(column).alias(column) for column in ("country", "city", "address1")],
    ).where(F.col("name").isNotNull())
    alike = similar_texts(parties.select("name").distinct(), "name")
    both_ways = alike.select("text", "other", "distance").union(alike.select("other", "text", "distance"))
    one = parties.select(*[F.col(c).alias(f"{c}_1") for c in parties.columns])
    other = parties.select(*[F.col(c).alias(f"{c}_2") for c in parties.columns])
    in_order = F.col("party_number_1") < F.col("party_number_2")
    same = one.join(other, (F.col("name_1") == F.col("name_2")) & in_order).withColumn("distance", F.lit(0))
    similar = one.join(both_ways, F.col("name_1") == F.col("text")).join(other, (F.col("other") == F.col("name_2")) & in_order)
    return same.unionByName(similar.drop("text", "other")).select(
        F.col("party_number_1").alias("party_number"), F.col("party_number_2").alias("other_party_number"), "distance",
        *[
            (F.col(f"{column}_1") == F.col(f"{column}_2")).alias(label)
            for column, label in (("country", "same_country"), ("city", "same_city"), ("address1", "same_street"))
        ],
    )


def upsert_customer_master(master: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merge delivered versions into the master: newer versions replace, new parties are inserted.

    The merge is a "latest per key" over master and deliveries together, so
    it is idempotent and independent of delivery order or batching.
    """
    both = deliveries if master is None else master.select(*deliveries.columns).unionByName(deliveries)
    return current_customers(both)


def stage_customers(customer_master: DataFrame, as_of: dt.date, source_name: str = CUSTOMER_SOURCE_NAME) -> DataFrame:
    """Cleaned, stamped staging copy: one row per cleaned customer key, from that key's current row."""
    keyed = customer_master.withColumn("customer_key", clean_text("party_number", 48))
    latest = latest_per_key(keyed, ["customer_key"], ["updated_at"])
    return latest.select(
        "customer_key",
        clean_text("party_name", 90).alias("customer_name"),
        *[clean_text(c, 90).alias(c) for c in ("address1", "address2", "address3", "address4", "city")],
        clean_text(F.coalesce("state", "province"), 32).alias("state"),
        pad_postal_code("postal_code", "country").alias("postal_code"),
        clean_text("country").alias("country"),
        clean_text("party_number").alias("account_number"),
        clean_text("tax_registration_number", 60).alias("tax_registration_number"),
        F.lit(CUSTOMER_SYSTEM_ID).cast("int").alias("system_id"),
        F.lit(CUSTOMER_STATUS).alias("status"),
        F.lit(source_name).alias("source_name"),
        F.lit(as_of).cast("date").alias("load_date"),
    )


def multibyte_names(customer_master: DataFrame) -> DataFrame:
    """Distinct (party, name) pairs whose stored name has more UTF-8 bytes than characters."""
    return (
        customer_master.select("party_number", "party_name")
        .where(is_multibyte("party_name"))
        .distinct()
        .select(
            "party_number", "party_name",
            F.length("party_name").cast("int").alias("chars"),
            F.octet_length("party_name").cast("int").alias("bytes"),
        )
    )


def canonical_countries(customer_master: DataFrame) -> DataFrame:
    """Each distinct raw country text with the recognised country it names (China, Korea, Taiwan, Japan) or NULL."""
    raw = customer_master.select(F.col("country").alias("raw_country")).where(F.col("raw_country").isNotNull()).distinct()
    return raw.select("raw_country", canonical_country("raw_country").alias("country"))


def valid_tax_ids(customer_master: DataFrame) -> DataFrame:
    """Distinct (party, tax id, country) triples with whether the id is long enough for a named country."""
    tax = F.col("tax_registration_number")
    rows = customer_master.select("party_number", "tax_registration_number", "country").where(tax.isNotNull() & (tax != "?")).distinct()
    return rows.withColumn("valid", valid_tax_id("tax_registration_number", "country"))


# Placeholders meaning "no value" in the customer extract.
NO_STREET = "."
NO_VALUE = "?"
NO_DUNS = "999999999"
CONFIRMED_MATCH = 100


def rematch_queue(customer_master: DataFrame) -> DataFrame:
    """Unmatched current parties in China, Korea, Taiwan or Japan with multibyte names, cleaned for re-matching."""
    cur = current_customers(customer_master)
    duns = F.col("duns_number")
    keep = (
        (duns.isNull() | (duns == NO_DUNS))
        & (F.octet_length("party_name") > F.length("party_name"))
        & (F.col("duns_confidence") < CONFIRMED_MATCH)
        & canonical_country("country").isNotNull()
    )
    tax = F.col("tax_registration_number")
    return cur.where(keep).select(
        "party_number",
        F.col("party_name").alias("company_name"),
        F.nullif(F.col("address1"), F.lit(NO_STREET)).alias("street"),
        F.nullif(F.col("po_box"), F.lit(NO_VALUE)).alias("po_box"),
        "city", "state", "postal_code",
        F.col("country").alias("raw_country"),
        "telephone",
        F.nullif(duns, F.lit(NO_DUNS)).alias("duns_number"),
        "duns_confidence", "source_system",
        F.when((tax != NO_VALUE) & valid_tax_id(tax, "country"), tax).alias("tax_id"),
        canonical_country("country").alias("country"),
    )


# Reference SQL (DuckDB) for the tests.  The current row is picked with
# ROW_NUMBER here, unlike the struct aggregate above.

_CURRENT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in CUSTOMER_COLUMNS if c not in ("party_number", "updated_at"))

CURRENT_CUSTOMERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY party_number ORDER BY updated_at DESC NULLS LAST, {_CURRENT_ORDER}) AS rn
  FROM customer_master) WHERE rn = 1
"""

UPSERT_CUSTOMER_MASTER_SQL = CURRENT_CUSTOMERS_SQL


def _clean_sql(c: str, width: int | None = None) -> str:
    inner = f"replace(replace(trim({c}, ' '), chr(13), ''), chr(10), '')"
    return f"substr({inner}, 1, {width})" if width else inner


STAGE_CUSTOMERS_SQL = f"""
WITH k AS (SELECT *, {_clean_sql('party_number', 48)} AS customer_key FROM customer_master),
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY updated_at DESC NULLS LAST,
                                 party_number DESC NULLS LAST, {_CURRENT_ORDER}) AS rn FROM k) WHERE rn = 1)
SELECT customer_key, {_clean_sql('party_name', 90)} AS customer_name,
       {_clean_sql('address1', 90)} AS address1, {_clean_sql('address2', 90)} AS address2,
       {_clean_sql('address3', 90)} AS address3, {_clean_sql('address4', 90)} AS address4,
       {_clean_sql('city', 90)} AS city, {_clean_sql('coalesce(state, province)', 32)} AS state,
       CASE WHEN country = 'US' AND length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS postal_code,
       {_clean_sql('country')} AS country, {_clean_sql('party_number')} AS account_number,
       {_clean_sql('tax_registration_number', 60)} AS tax_registration_number,
       968 AS system_id, 'P' AS status, '{CUSTOMER_SOURCE_NAME}' AS source_name, DATE '2024-07-15' AS load_date
FROM cur
"""

MULTIBYTE_NAMES_SQL = """
SELECT DISTINCT party_number, party_name, length(party_name) AS chars, octet_length(encode(party_name)) AS bytes
FROM customer_master WHERE length(party_name) <> octet_length(encode(party_name))
"""

_COUNTRY_SQL = """CASE WHEN contains(lower({c}), 'china') THEN 'China' WHEN contains(lower({c}), 'korea') THEN 'Korea'
     WHEN contains(lower({c}), 'taiwan') THEN 'Taiwan' WHEN contains(lower({c}), 'japan') THEN 'Japan' END"""

_TAX_OK_SQL = """coalesce((length({t}) >= 15 AND contains(lower({c}), 'china')) OR (length({t}) >= 13 AND contains(lower({c}), 'korea'))
     OR (length({t}) >= 10 AND contains(lower({c}), 'taiwan')) OR (length({t}) >= 12 AND contains(lower({c}), 'japan')), false)"""

CANONICAL_COUNTRIES_SQL = f"""
SELECT raw_country, {_COUNTRY_SQL.format(c='raw_country')} AS country
FROM (SELECT DISTINCT country AS raw_country FROM customer_master WHERE country IS NOT NULL)
"""

VALID_TAX_IDS_SQL = f"""
SELECT party_number, tax_registration_number, country,
       {_TAX_OK_SQL.format(t='tax_registration_number', c='country')} AS valid
FROM (SELECT DISTINCT party_number, tax_registration_number, country FROM customer_master
      WHERE tax_registration_number IS NOT NULL AND tax_registration_number <> '?')
"""

REMATCH_QUEUE_SQL = f"""
WITH cur AS ({CURRENT_CUSTOMERS_SQL})
SELECT party_number, party_name AS company_name, nullif(address1, '.') AS street, nullif(po_box, '?') AS po_box,
       city, state, postal_code, country AS raw_country, telephone, nullif(duns_number, '999999999') AS duns_number,
       duns_confidence, source_system,
       CASE WHEN tax_registration_number <> '?' AND {_TAX_OK_SQL.format(t='tax_registration_number', c='country')}
            THEN tax_registration_number END AS tax_id,
       {_COUNTRY_SQL.format(c='country')} AS country
FROM cur
WHERE (duns_number IS NULL OR duns_number = '999999999')
  AND octet_length(encode(party_name)) > length(party_name)
  AND duns_confidence < 100
  AND {_COUNTRY_SQL.format(c='country')} IS NOT NULL
"""

_LOGGED = [c for c in CUSTOMER_COLUMNS if c not in ("party_number", "updated_at")]

CUSTOMER_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY party_number, updated_at ORDER BY {_CURRENT_ORDER}) AS rn
  FROM customer_master) WHERE rn = 1
"""

CUSTOMER_CHANGE_LOG_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY party_number ORDER BY updated_at) AS n FROM ({CUSTOMER_VERSIONS_SQL}))
""" + " UNION ALL ".join(
    f"""SELECT b.party_number, b.updated_at AS changed_at, '{c}' AS field, a.{c}::VARCHAR AS old_value, b.{c}::VARCHAR AS new_value
FROM v a JOIN v b ON a.party_number = b.party_number AND b.n = a.n + 1 WHERE a.{c} IS DISTINCT FROM b.{c}
""" for c in _LOGGED
)

_LETTERS_SQL = "nullif(regexp_replace(lower({}), '[^\\p{{L}}\\p{{Nd}}]', '', 'g'), '')"

DUPLICATE_COMPANIES_SQL = f"""
WITH p AS (SELECT party_number, coalesce({_LETTERS_SQL.format('translated_name')}, {_LETTERS_SQL.format('party_name')}) AS name,
                  {_LETTERS_SQL.format('country')} AS country, {_LETTERS_SQL.format('city')} AS city, {_LETTERS_SQL.format('address1')} AS street
           FROM ({CURRENT_CUSTOMERS_SQL}))
SELECT a.party_number, b.party_number AS other_party_number, d.distance,
       a.country = b.country AS same_country, a.city = b.city AS same_city, a.street = b.street AS same_street
FROM p a JOIN p b ON a.party_number < b.party_number AND abs(length(a.name) - length(b.name)) <= greatest(length(a.name), length(b.name)) // 10,
LATERAL (SELECT levenshtein(a.name, b.name) AS distance) d
WHERE d.distance <= greatest(length(a.name), length(b.name)) // 10
"""
