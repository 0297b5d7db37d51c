"""Toxicity scores from character n-grams.

A linear classifier over hashed character n-grams, each present or absent.
Features are scaled by their naive Bayes log-count ratio, so an n-gram's
weight starts from how much more often it occurs in toxic text, and a
logistic regression on labelled documents adjusts it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text_blocks import SPACES, TextBlock, text_blocks
from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.tables import read_table

SIZES = (5, 6, 7)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the byte positions where an n-gram starts and its hash bucket.

    N-grams are byte strings with A-Z in lower case and any white space read
    as a blank; they never cross texts.
    """
    values = block.values.copy()
    values[SPACES[block.data]] = 0
    whole = np.ones(len(values), dtype=bool)
    hashed = values
    for size in range(2, max(SIZES) + 1):
        edges = block.offsets[1:] - size + 1
        whole[edges[edges >= 0]] = False
        if len(values) < size:
            return
        hashed = hashed[:-1] * _STEP
        hashed += values[size - 1 :]
        if size in SIZES:
            at = np.flatnonzero(whole[: len(hashed)])
            spread = (hashed[at] ^ (hashed[at] >> np.uint64(32))) * _STEP
            yield at, (spread >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def distinct_pairs(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of text and feature once."""
    pairs = np.unique(text.astype(np.int64) << 20 | feature)
    return pairs >> 20, pairs & ((1 << 20) - 1)


@dataclass
class Classifier:
    """``feature[bucket]`` numbers the selected n-grams from 0 (-1: not selected); ``weight`` is theirs."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The selected n-grams present in each text, as pairs of text number and feature."""
        rows, features = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for block in text_blocks(texts, caseless=True):
            for at, bucket in ngram_buckets(block):
                feature = self.feature[bucket]
                hit = np.flatnonzero(feature >= 0)
                rows.append(np.searchsorted(block.offsets, at[hit], side="right") - 1 + block.first_row)
                features.append(feature[hit])
        return distinct_pairs(np.concatenate(rows), np.concatenate(features))

    def score(self, texts: pa.Array) -> np.ndarray:
        row, feature = self.found(texts)
        total = self.bias + np.bincount(row, weights=self.weight[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def document_counts(sample: DataFrame) -> DataFrame:
    """Per n-gram bucket, how many toxic and how many other documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        last = np.empty(BUCKETS, dtype=np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for block in text_blocks(batch.column(0), caseless=True, block_bytes=1):
                for_text = np.concatenate([np.empty(0, np.int64), *[bucket for _, bucket in ngram_buckets(block)]])
                order = np.arange(len(for_text))
                last[for_text] = order
                totals[toxic[block.first_row]][for_text[last[for_text] == order]] += 1
        buckets = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [pa.array(buckets), pa.array(totals[1][buckets]), pa.array(totals[0][buckets])], names=["bucket", "toxic", "other"]
        )

    counted = sample.select("text", "toxic").mapInArrow(count, "bucket bigint, toxic bigint, other bigint")
    return counted.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def fit_logistic(
    row: np.ndarray, feature: np.ndarray, scale: np.ndarray, toxic: np.ndarray, penalty: float = 3e-4, steps: int = 500
) -> tuple[np.ndarray, float]:
    """Logistic regression on present features scaled by ``scale``; returns weights for unscaled features and a bias."""
    size = len(scale)
    weight = np.zeros(size + 1)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    value = scale[feature]
    for step in range(1, steps + 1):
        total = np.bincount(row, weights=weight[feature] * value, minlength=len(toxic)) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -35, 35))) - toxic) / len(toxic)
        slope = np.append(np.bincount(feature, weights=error[row] * value, minlength=size) + penalty * weight[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weight -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return weight[:-1] * scale, float(weight[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 16_000,
    n_features: int = 1_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Classifier:
    """Fit the classifier on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id column and ``toxic`` (1 or 0; null rows are ignored,
    and the highest of several labels counts).  The ``n_features`` n-grams
    whose share of documents differs most surely between the two classes are
    used.  If one class is missing, every text scores the share of the other.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("labelled"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(max_labelled)
    )
    checkpoint_dir(docs.sparkSession)
    sample = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
        .select("id", "text", "toxic")
        .checkpoint()
    )
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
    feature = np.full(BUCKETS, -1, dtype=np.int64)
    if not n_toxic or not n_other:
        share = (n_toxic + 0.01) / (n_toxic + n_other + 1)
        return Classifier(feature, np.zeros(1), float(np.log(share / (1 - share))))

    counts = document_counts(sample)
    p, q = F.col("toxic") / n_toxic, F.col("other") / n_other
    spread = F.sqrt((F.col("toxic") + F.col("other") + 1) / (n_toxic + n_other) * (1 / n_toxic + 1 / n_other))
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("other") + 1) / (n_other + 2))
    selected = (
        counts.select("bucket", ratio.alias("ratio"), F.abs((p - q) / spread).alias("surety"))
        .orderBy(F.desc("surety"), "bucket")
        .limit(n_features)
        .toPandas()
    )
    feature[selected["bucket"].to_numpy()] = np.arange(len(selected))
    model = Classifier(feature, np.zeros(len(selected)), 0.0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, present = model.found(batch.column(0))
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(present, pa.int32()))
            yield pa.record_batch([batch.column(1), batch.column(2), lists], names=["order", "toxic", "present"])

    rows = (
        sample.select("text", F.xxhash64("id", "text").alias("order"), "toxic")
        .mapInArrow(look_up, "order bigint, toxic int, present array<int>")
        .toPandas()
        .sort_values("order", ignore_index=True)
    )
    row = np.repeat(np.arange(len(rows)), rows["present"].map(len))
    weight, bias = fit_logistic(
        row, np.concatenate(rows["present"].to_list()).astype(np.int64), selected["ratio"].to_numpy(), rows["toxic"].to_numpy()
    )
    return Classifier(feature, weight, bias)


def score_texts(docs: DataFrame, model: Classifier, text_column: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every document (replacing a column of that name).

    The whole text is read, and nothing but the text: repeated rows score the
    same, and null texts score like empty ones.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn("score", F.arrow_udf(run, "double").asNondeterministic()(F.col(text_column)))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of one fold in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
