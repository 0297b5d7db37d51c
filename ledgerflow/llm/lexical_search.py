"""Rank all documents for each search item by the words they share, with integer scores.

Rare words and words frequent in a short document count most.  The items'
words form a compact vocabulary.  Per tile, a dense matrix of word weights is
multiplied with one of word impacts in a block of documents, in float64.
Every product is a whole number and a tile's sums stay far below 2^53, so the
scores are exact; each task keeps the best documents of every item, ties
included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text_blocks import WORD_CHARACTERS, TextBlock, row_of, text_blocks
from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.tables import read_table

TOP = 10
#: Items scored together, and words multiplied at a time.  A product is below 5e10 (weight 44,000, impact
#: 1,000,000), so the sum over so many words is below 2^53.
ITEMS_TILE = 64
WORDS_TILE = 4096
DOCUMENTS_TILE = 512
#: Words of items sent to the executors at once; more items are searched in several passes.
MAX_ITEM_WORDS = 2_000_000
#: Stands for a missing document id inside tasks, so that it ranks last.
NO_ID = 2**63 - 1


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the words of each text."""
    starts, ends, bounds = block.runs(WORD_CHARACTERS)
    return block.range_hashes(starts, ends), bounds


def item_words(items: DataFrame) -> DataFrame:
    """Each different word of every item, as ``item_id, word``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), caseless=True):
                words, bounds = _words(block)
                ids = batch.column(0).take(pa.array(row_of(bounds) + block.first_row))
                yield pa.record_batch([ids, pa.array(words.view(np.int64))], names=["item_id", "word"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(scan, f"item_id {kind}, word long").distinct()


def counted_words(block: TextBlock, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the sorted ``vocabulary`` in each text: text number, word number and count; and each text's length in words."""
    words, bounds = _words(block)
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[place] == words)
    pairs, count = np.unique(row_of(bounds)[hit] * len(vocabulary) + place[hit], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), count, np.diff(bounds)


@dataclass
class Statistics:
    """Documents with words, their words in all, and how many documents hold each word of the vocabulary."""

    documents: int
    words: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in self.holding])

    def impacts(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each word adds per unit of weight, for its ``count`` in a document of ``length`` words."""
        norm = 10 + 90 * length * self.documents // self.words
        return 1_000_000_000 * count // (1000 * count + 8 * norm)


def collect_statistics(docs: DataFrame, vocabulary: np.ndarray, text_column: str) -> Statistics:
    """Counts over all documents; only one row per word of the vocabulary comes back."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0), caseless=True):
                _, word, _, length = counted_words(block, vocabulary)
                totals[:-2] += np.bincount(word, minlength=len(vocabulary))
                totals[-2:] += np.count_nonzero(length), length.sum()
        found = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(found), pa.array(totals[found])], names=["number", "total"])

    rows = docs.select(text_column).mapInArrow(scan, "number long, total long").groupBy("number").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    totals[rows["number"].to_numpy(np.int64)] = rows["total"].to_numpy(np.int64)
    return Statistics(int(totals[-2]), int(totals[-1]), totals[:-2])


@dataclass
class ItemsTile:
    """Some items with their own vocabulary: ``column`` maps words of the whole one to it (-1: not in the tile)."""

    first: int
    column: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, first: int, item: np.ndarray, word: np.ndarray, weights: np.ndarray) -> ItemsTile:
        own = np.unique(word)
        column = np.full(len(weights), -1, dtype=np.int64)
        column[own] = np.arange(len(own))
        table = np.zeros((item.max() - first + 1, len(own)))
        table[item - first, column[word]] = weights[word]
        return cls(first, column, table)

    def scores(self, text: np.ndarray, word: np.ndarray, impact: np.ndarray, texts: int) -> np.ndarray:
        """Scores of all the tile's items for ``texts`` documents."""
        column = self.column[word]
        text, column, impact = text[column >= 0], column[column >= 0], impact[column >= 0]
        total = np.zeros((len(self.weights), texts), dtype=np.int64)
        for at in range(0, self.weights.shape[1], WORDS_TILE):
            part = (column >= at) & (column < at + WORDS_TILE)
            weights = self.weights[:, at : at + WORDS_TILE]
            impacts = np.zeros((weights.shape[1], texts))
            impacts[column[part] - at, text[part]] = impact[part]
            total += (weights @ impacts).astype(np.int64)
        return total


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each item, best first; equal scores by id."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < top
    return item[kept], score[order][kept], doc[order][kept]


def best_per_task(docs: DataFrame, vocabulary: np.ndarray, tiles: list[ItemsTile], statistics: Statistics, top: int, columns: tuple[str, str]) -> DataFrame:
    """The ``top`` documents of every item among those of each task, as ``item, score, doc``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {tile.first: (np.empty(0, np.int64),) * 3 for tile in tiles}
        for batch in batches:
            ids = pc.fill_null(batch.column(0).cast(pa.int64()), NO_ID).to_numpy()
            for block in text_blocks(batch.column(1), caseless=True):
                text, word, count, length = counted_words(block, vocabulary)
                impact = statistics.impacts(count, length[text])
                for start in range(0, block.rows, DOCUMENTS_TILE):
                    low, high = np.searchsorted(text, (start, start + DOCUMENTS_TILE))
                    if low == high:
                        continue
                    for tile in tiles:
                        scores = tile.scores(text[low:high] - start, word[low:high], impact[low:high], min(DOCUMENTS_TILE, block.rows - start))
                        item, score, doc = best[tile.first]
                        least = np.ones(len(scores), dtype=np.int64)
                        full = np.bincount(item, minlength=len(scores)) == top
                        least[full] = score[np.searchsorted(item, np.flatnonzero(full), side="right") - 1]
                        new_item, column = np.nonzero(scores >= least[:, None])
                        if len(new_item):
                            found = (new_item, scores[new_item, column], ids[block.first_row + start + column])
                            best[tile.first] = _best(*(np.concatenate(pair) for pair in zip((item, score, doc), found, strict=True)), top)
        for first, (item, score, doc) in best.items():
            yield pa.record_batch([pa.array(item + first), pa.array(score), pa.array(doc)], names=["item", "score", "doc"])

    return docs.select(*columns).mapInArrow(search, "item long, score long, doc long")


def _search(docs: DataFrame, words: pd.DataFrame, items: DataFrame, top: int, columns: tuple[str, str]) -> DataFrame:
    """Search for the items that ``words`` (``item``, ``word``) numbers from 0."""
    vocabulary, word = np.unique(words["word"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    item = words["item"].to_numpy(np.int64)
    statistics = collect_statistics(docs, vocabulary, columns[1])
    weights = statistics.weights()
    tiles = []
    for first in range(0, int(item.max()) + 1, ITEMS_TILE):
        part = (item >= first) & (item < first + ITEMS_TILE)
        tiles.append(ItemsTile.build(first, item[part], word[part], weights))
    ranked = best_per_task(docs, vocabulary, tiles, statistics, top, columns)
    for part in (["item", F.pmod(F.xxhash64("doc", "score"), F.lit(64))], ["item"]):
        order = Window.partitionBy(*part).orderBy(F.desc("score"), "doc")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(items), "item").select("item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    max_item_words: int = MAX_ITEM_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``top`` documents for each item, as ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id`` and ``text``.  Only documents that share a word
    of some weight appear; equal scores rank by ascending id, a missing id
    last.  Null texts have no words.  Rows that repeat an item's id are one
    item with the words of all; each document row ranks for itself.  Words
    are runs of letters, digits and characters outside ASCII, with A-Z in
    lower case.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    words = item_words(items).checkpoint()
    passes = max(1, -(-words.count() // max_item_words))
    found = None
    for number in range(passes):
        part = words.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        if not len(part):
            continue
        part["item"], ids = pd.factorize(part["item_id"], use_na_sentinel=False)
        names = [(n, None if pd.isna(i) else i.item() if hasattr(i, "item") else i) for n, i in enumerate(ids)]
        kind = items.schema["item_id"].dataType
        if kind.typeName() in ("integer", "long", "short", "byte"):
            names = [(n, None if i is None else int(i)) for n, i in names]
        numbered = docs.sparkSession.createDataFrame(names, f"item long, item_id {kind.simpleString()}")
        result = _search(docs, part, numbered, top, (id_column, text_column))
        found = result if found is None else found.unionByName(result)
    if found is None:
        return items.selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score").limit(0)
    return found


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in wording to every benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
