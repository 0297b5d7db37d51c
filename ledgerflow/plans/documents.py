"""Keyword routing of documents: exact keyword token counts, category scores,
near-empty documents and routing to category folders.

Counting is narrow: each document row is tokenized, its tokens are
filtered to the keyword set, and per-keyword counts and per-category
maxima are computed inside the row with array functions.  No token ever
becomes a row or crosses a shuffle, so a 20,000-word document costs one
pass over its own text, whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import tokenize

# Routing keywords per category.
KEYWORDS = {
    "english": ("the", "and"),
    "french": ("les", "dans"),
    "german": ("der", "und"),
    "spanish": ("que", "los"),
}
EMPTY_CATEGORY = "empty"
NEAR_EMPTY_BYTES = 50


def _equals(value: str):
    return lambda x: x == F.lit(value)


def _in_category(category: str):
    return lambda h: h["category"] == F.lit(category)


def _keyword_hits(keywords: dict[str, tuple[str, ...]]):
    """Per document: an array of (category, keyword, occurrences) for every configured keyword."""
    words = sorted({w for ws in keywords.values() for w in ws})
    matched = F.filter(tokenize("text"), lambda t: t.isin(words))
    entries = [
        F.struct(
            F.lit(cat).alias("category"), F.lit(w).alias("keyword"),
            F.size(F.filter(F.col("__matched"), _equals(w))).cast("bigint").alias("occurrences"),
        )
        for cat, ws in keywords.items() for w in ws
    ]
    return matched, F.array(*entries)


def keyword_hits(docs: DataFrame, keywords: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """``doc_id`` with ``hits``: every (category, keyword, occurrences), zero counts included."""
    matched, entries = _keyword_hits(keywords or KEYWORDS)
    return docs.select("doc_id", matched.alias("__matched")).select("doc_id", entries.alias("hits"))


def keyword_counts(docs: DataFrame, keywords: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Occurrences of each keyword per document and category; zero counts are left out."""
    hits = keyword_hits(docs, keywords)
    # inline_outer: a plain inline makes Spark copy the whole per-row
    # expression into an inferred "non-empty array" filter; the outer form's
    # NULL rows are dropped by the count predicate anyway.
    return hits.select("doc_id", F.inline_outer("hits")).where(F.col("occurrences") > 0)


def _category_scores(keywords: dict[str, tuple[str, ...]]) -> Column:
    """Every category with its score, from the ``hits`` column."""
    return F.array(*[
        F.struct(
            F.lit(cat).alias("category"),
            F.array_max(F.transform(F.filter("hits", _in_category(cat)), lambda h: h["occurrences"])).alias("score"),
        )
        for cat in keywords
    ])


def category_scores(docs: DataFrame, keywords: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Category scores computed within each document row (no shuffle)."""
    keywords = keywords or KEYWORDS
    hits = keyword_hits(docs, keywords)
    return hits.select("doc_id", F.inline_outer(_category_scores(keywords))).where(F.col("score") > 0)


def near_empty_documents(docs: DataFrame, min_bytes: int = NEAR_EMPTY_BYTES) -> DataFrame:
    """Documents whose text (NULL as empty) has fewer than ``min_bytes`` UTF-8 bytes."""
    size = F.octet_length(F.coalesce(F.col("text"), F.lit("")))
    return docs.select("doc_id", size.cast("int").alias("bytes")).where(F.col("bytes") < min_bytes)


def route_documents(docs: DataFrame, keywords: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(doc_id, category) for every matched category, plus ``empty`` for near-empty documents.

    Near-empty counts as one more category of the same row, so the texts are
    read once and nothing is shuffled.
    """
    keywords = keywords or KEYWORDS
    matched, entries = _keyword_hits(keywords)
    near_empty = F.octet_length(F.coalesce(F.col("text"), F.lit(""))) < NEAR_EMPTY_BYTES
    hits = docs.select("doc_id", near_empty.alias("near_empty"), matched.alias("__matched")).select(
        "doc_id", "near_empty", entries.alias("hits")
    )
    empty = F.array(F.struct(F.lit(EMPTY_CATEGORY).alias("category"), F.col("near_empty").cast("int").alias("score")))
    every = F.concat(_category_scores(keywords), empty)
    return hits.select("doc_id", F.inline_outer(every)).where(F.col("score") > 0).select("doc_id", "category")


# Reference SQL (DuckDB) for the tests.  Tokens are split with a regular
# expression over an explicit list of Unicode white-space characters.

_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

KEYWORD_COUNTS_SQL = f"""
WITH t AS (SELECT doc_id, trim(unnest(regexp_split_to_array(lower(coalesce(text, '')), '{_WS}')), '@#$%') AS tok FROM documents),
k AS (SELECT * FROM (VALUES ('english', 'the'), ('english', 'and'), ('french', 'les'), ('french', 'dans'),
                            ('german', 'der'), ('german', 'und'), ('spanish', 'que'), ('spanish', 'los')) v(category, keyword))
SELECT doc_id, category, keyword, count(*) AS occurrences FROM t JOIN k ON t.tok = k.keyword GROUP BY ALL
"""

CATEGORY_SCORES_SQL = f"SELECT doc_id, category, max(occurrences) AS score FROM ({KEYWORD_COUNTS_SQL}) GROUP BY ALL"

NEAR_EMPTY_DOCUMENTS_SQL = """
SELECT doc_id, CAST(octet_length(encode(coalesce(text, ''))) AS INTEGER) AS bytes FROM documents
WHERE octet_length(encode(coalesce(text, ''))) < 50
"""

ROUTE_DOCUMENTS_SQL = f"""
SELECT DISTINCT doc_id, category FROM ({CATEGORY_SCORES_SQL})
UNION
SELECT doc_id, 'empty' FROM ({NEAR_EMPTY_DOCUMENTS_SQL})
"""
