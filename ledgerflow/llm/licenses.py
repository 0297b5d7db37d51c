"""Find license notices in documents by diagonal voting.

All word 3-grams of every document are hashed and joined to the positions
where the same 3-gram stands in a set of notice templates.  Matches of one
notice lie on one diagonal (document position minus template position);
words added or left out shift it a little, so neighbouring diagonals are
merged.  The votes only propose spans: a notice counts if enough of its words
stand there in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.text_blocks import WORD_CHARACTERS, text_blocks, windows
from ledgerflow.sources.tables import read_table

GRAM = 3
#: Diagonals this close belong to one notice with words added or left out.
MAX_SHIFT = 2
MIN_COVERAGE = 0.8
#: Words kept on either side of a matching 3-gram, enough for the longest notice.
REACH = 24


class Notice(NamedTuple):
    label: str
    words: str
    exact: bool = False
    #: Words without which, and words with which, the text names another license.
    needs: str = ""
    unless: str = ""


#: Phrases that name a license, counted where their words stand consecutively.
PHRASES = (
    Notice("mit", "under the mit license", True),
    Notice("apache-2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", True),
)

#: Opening sentences of common license notices, found also with small changes.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-2", "you may not use this file except in compliance with the license"),
    Notice("apache-2", "licensed under the apache license version 2 0", unless="1"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", unless="1 2 lesser library affero"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", unless="1"),
    Notice("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", needs="noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike 4 0 international license", needs="sharealike"),
    Notice("cc-by", "creative commons attribution 4 0 international license", unless="noncommercial sharealike noderivatives"),
)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per block: text number, word number and hash of every 3-gram, the words of each text, and every word's hash."""
    for block in text_blocks(texts, caseless=True):
        starts, ends, bounds = block.runs(WORD_CHARACTERS)
        words = block.range_hashes(starts, ends)
        hashes, first = windows(words, bounds, GRAM)
        row = np.searchsorted(bounds, first, side="right") - 1
        yield row + block.first_row, first - bounds[row], hashes.view(np.int64), np.diff(bounds), words.view(np.int64)


def _word_hashes(texts: Sequence[str]) -> list[list[int]]:
    """The hashes of each text's words."""
    found = []
    for *_, n_words, words in _grams(pa.array(texts, pa.string())):
        found += [part.tolist() for part in np.split(words, np.cumsum(n_words)[:-1])]
    return found


def share_in_order(template: list[int], words: list[int], needs: set[int], unless: set[int]) -> float:
    """The largest share of the template's words that stand in ``words`` in order; 0 if they name another license.

    Words added between them lower the share.
    """
    # Most words found, then the closest together: count, first place, minus the last place, last template word.
    best = [(0, 0, 0, -1)] * (len(words) + 1)
    for number, wanted in enumerate(template):
        row = [best[0]]
        for at, word in enumerate(words):
            options = [best[at + 1], row[at]]
            if word == wanted:
                count, first, _, _ = best[at]
                options.append((count + 1, first if count else at, -at, number))
            row.append(max(options))
        best = row
    count, first, last, number = best[-1]
    span = set(words[first : len(template) - number - last])
    return count / max(len(template), 1 - last - first) if needs <= span and not unless & span else 0.0


def template_positions(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """Where each 3-gram stands in the templates: a few hundred rows, fixed by the list of notices."""
    rows = []
    for row, at, gram, n_words, _ in _grams(pa.array([n.words for n in notices])):
        size = n_words[row] - GRAM + 1
        rows += [
            (int(g), int(r), int(a), notices[r].label, notices[r].exact, int(s))
            for g, r, a, s in zip(gram, row, at, size, strict=True)
        ]
    return spark.createDataFrame(rows, "gram long, notice int, template_at int, label string, exact boolean, grams int")


def document_grams(docs: DataFrame, notices: Sequence[Notice], id_column: str, text_column: str) -> DataFrame:
    """Every 3-gram that a notice has, as ``doc, at, gram`` and the hashed ``words`` around it.

    One more row per document has -1 minus its word count as ``at``.
    """
    wanted = np.unique(np.concatenate([gram for _, _, gram, _, _ in _grams(pa.array([n.words for n in notices]))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for row, at, gram, n_words, words in _grams(batch.column(1)):
                hit = wanted[np.minimum(np.searchsorted(wanted, gram), len(wanted) - 1)] == gram
                row, at, gram = row[hit], at[hit], gram[hit]
                near = at[:, None] + np.arange(-REACH, REACH + 1)
                inside = (near >= 0) & (near < n_words[row - done][:, None])
                before = (np.cumsum(n_words) - n_words)[row - done][:, None]
                around = np.where(inside, words[np.where(inside, near + before, 0)], 0) if len(row) else near
                sizes = np.concatenate([np.full(len(row), 2 * REACH + 1), np.zeros(len(n_words), np.int64)])
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                rows = np.concatenate([row, np.arange(done, done + len(n_words))])
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(np.concatenate([at, -1 - n_words]), pa.int32()),
                        pa.array(np.concatenate([gram, np.zeros(len(n_words), np.int64)])),
                        pa.ListArray.from_arrays(offsets, pa.array(around.ravel(), pa.int64())),
                    ],
                    names=["doc", "at", "gram", "words"],
                )
                done += len(n_words)

    schema = T.StructType(
        [
            T.StructField("doc", docs.schema[id_column].dataType),
            T.StructField("at", T.IntegerType()),
            T.StructField("gram", T.LongType()),
            T.StructField("words", T.ArrayType(T.LongType())),
        ]
    )
    return docs.select(id_column, text_column).mapInArrow(scan, schema)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = PHRASES + NOTICES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document id with the licenses its whole text names.

    ``n_base`` counts the places of exact phrases, ``first_word`` and
    ``last_word`` are where the first and last of them start (words from 0,
    null if none), ``base_labels`` their labels.  ``labels`` adds those of
    notices of which at least ``MIN_COVERAGE`` of the words are found in order
    and close together; ``score`` is the best coverage, 0 without a license.

    Null texts have no words.  Rows that repeat an id are read as one
    document, so exact repeats change nothing; a null id is an id.
    """
    table = template_positions(docs.sparkSession, notices)
    templates, needs, unless = (_word_hashes([getattr(n, name) for n in notices]) for name in ("words", "needs", "unless"))

    def verify(notice: pa.Array, template_at: pa.Array, words: pa.Array) -> pa.Array:
        shares = []
        for number, at, around in zip(notice.to_pylist(), template_at.to_pylist(), words.to_pylist(), strict=True):
            if number is None or notices[number].exact:
                shares.append(0.0)
                continue
            start = REACH - at - MAX_SHIFT
            near = around[max(start, 0) : start + len(templates[number]) + 2 * MAX_SHIFT]
            shares.append(share_in_order(templates[number], near, set(needs[number]), set(unless[number])))
        return pa.array(shares, pa.float64())

    verify.__annotations__ = dict.fromkeys(("notice", "template_at", "words", "return"), pa.Array)
    found = (
        document_grams(docs, notices, id_column, text_column)
        .join(F.broadcast(table), "gram", "left")
        .where((F.col("at") < 0) | F.col("notice").isNotNull())
        .withColumn("diagonal", F.when(F.col("at") >= 0, F.col("at") - F.col("template_at")))
        .withColumn("n_words", F.when(F.col("at") < 0, -1 - F.col("at")))
        .repartition("doc")
    )
    votes = found.groupBy("doc", "notice", "label", "exact", "grams", "diagonal").agg(
        F.collect_set("template_at").alias("matched"),
        F.max("n_words").alias("n_words"),
        F.min(F.struct("at", "template_at", "words")).alias("first"),
    )
    along = Window.partitionBy("doc", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT), F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("doc", "notice", "label", "exact", "grams", "span")
        .agg(
            F.min("diagonal").alias("start"),
            F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("covered"),
            F.max("n_words").alias("n_words"),
            F.min("first").alias("first"),
        )
        .withColumn("in_order", F.arrow_udf(verify, "double")("notice", "first.template_at", "first.words"))
        .withColumn("coverage", F.when(F.col("exact"), F.col("covered") / F.col("grams")).otherwise(F.col("in_order")))
    )
    base = F.col("exact") & (F.col("covered") == F.col("grams"))
    named = base | (~F.col("exact") & (F.col("coverage") >= MIN_COVERAGE))
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy(F.col("doc").alias(id_column)).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(named).alias("labels"),
        F.coalesce(F.max(F.when(named, F.col("coverage"))), F.lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
