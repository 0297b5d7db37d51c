"""Quality rules: plain limits on text statistics, and an isolation forest for what no single limit catches.

A forest of random splits isolates unusual documents after few steps.  The
path length is turned into the usual anomaly score between 0 and 1, and the
score above which a document is rejected is calibrated on labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text_blocks import NOT_SPACES, TextBlock, byte_set, repeated, row_of, text_blocks, windows
from ledgerflow.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct_words")
SYMBOLS = byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
CAPITALS = byte_set((0x41, 0x5A))
MARKS = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))

#: Rejected by rule: fewer words than this, or more than this percentage of words in repeated windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3


def count_block(block: TextBlock) -> dict[str, np.ndarray]:
    """The statistics in ``COUNTS`` for each text of a block."""
    starts, ends, words = block.runs(NOT_SPACES)
    word_hashes = block.range_hashes(starts, ends)
    found, first = windows(word_hashes, words, WINDOW)
    text_of_word = row_of(words)
    salt = text_of_word.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
    again = repeated(found ^ salt[first])
    covered = np.zeros(len(starts) + WINDOW, dtype=bool)
    for k in range(WINDOW):
        covered[first[again] + k] = True

    line_starts, line_ends, lines = block.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = row_of(lines)[filled]
    line_keys = block.range_hashes(line_starts[filled], line_ends[filled]) ^ (
        line_text.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
    )
    _, first_line = np.unique(line_keys, return_index=True)
    n_lines = np.bincount(line_text, minlength=block.rows)
    n_different = np.bincount(line_text[first_line], minlength=block.rows)

    _, first_word = np.unique(word_hashes ^ salt, return_index=True)
    byte_bounds = block.offsets
    return {
        "n_words": np.diff(words),
        "word_chars": block.per_row(block.code_points[ends] - block.code_points[starts], words),
        "n_symbols": block.per_row(SYMBOLS[block.data], byte_bounds),
        "n_dup_lines": n_lines - n_different,
        "n_repeat_words": block.per_row(covered[: len(starts)], words),
        "n_capitals": block.per_row(CAPITALS[block.data], byte_bounds),
        "n_marks": block.per_row(MARKS[block.data], byte_bounds),
        "n_distinct_words": np.bincount(text_of_word[first_word], minlength=block.rows),
    }


def count_texts(texts: pa.Array) -> pd.DataFrame:
    """One row of ``COUNTS`` per text; a null text counts as empty."""
    parts = [count_block(block) for block in text_blocks(texts)]
    return pd.DataFrame({name: np.concatenate([[], *[part[name] for part in parts]]).astype(np.int64) for name in COUNTS})


def features(counts: pd.DataFrame) -> np.ndarray:
    """Logarithms of ratios that do not depend on the length of the text, so that a split falls among small ones as easily."""
    words = np.maximum(counts["n_words"].to_numpy(float), 1)
    chars = np.maximum(counts["word_chars"].to_numpy(float), 1)
    ratios = np.column_stack(
        [
            counts["n_symbols"] / chars,
            counts["n_capitals"] / chars,
            counts["n_marks"] / chars,
            counts["n_repeat_words"] / words,
            counts["n_dup_lines"] / words,
            chars / words,
            np.log1p(counts["n_distinct_words"]) / np.log1p(words),
        ]
    )
    return np.log(ratios + 0.001)


def _mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` rows, the forest's unit of depth."""
    n = np.asarray(n, dtype=float)
    safe = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(safe - 1) + 0.5772156649) - 2 * (safe - 1) / safe, np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as flat arrays: split column (-1 at a leaf), split value, and path length at a leaf."""

    column: np.ndarray
    value: np.ndarray
    length: np.ndarray
    sample: int
    threshold: float = 1.0

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, trees: int = 100, sample: int = 256, bad_share: float = 0.01, seed: int = 0) -> IsolationForest:
        """Grow each tree on its own sample of ``rows``.

        Only what is rare gets isolated early, so rows not marked ``good``
        make up ``bad_share`` of a sample, however many there are.
        """
        random = np.random.default_rng(seed)
        usual, rare = np.flatnonzero(good), np.flatnonzero(~good)
        n_rare = min(len(rare), int(np.ceil(sample * bad_share))) if len(usual) else min(len(rare), sample)
        n_usual = min(len(usual), sample - n_rare)
        sample = n_usual + n_rare
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (depth + 1)
        column = np.full((trees, nodes), -1, dtype=np.int64)
        value = np.zeros((trees, nodes))
        length = np.zeros((trees, nodes))
        for t in range(trees):
            chosen = rows[np.concatenate([random.choice(usual, n_usual, replace=False), random.choice(rare, n_rare, replace=False)])]
            todo = [(1, 0, chosen)]
            while todo:
                node, at, part = todo.pop()
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if at == depth or len(part) < 2 or not len(varied):
                    length[t, node] = at + _mean_path(len(part))
                    continue
                c = random.choice(varied)
                cut = random.uniform(low[c], high[c])
                column[t, node], value[t, node] = c, cut
                left = part[:, c] < cut
                todo += [(2 * node, at + 1, part[left]), (2 * node + 1, at + 1, part[~left])]
        return cls(column, value, length, sample)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score, near 1 for rows that few splits isolate."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, value, length in zip(self.column, self.value, self.length, strict=True):
            node = np.ones(len(rows), dtype=np.int64)
            inner = column[node] >= 0
            while inner.any():
                c = column[node]
                node = np.where(inner, 2 * node + (rows[every, np.maximum(c, 0)] >= value[node]), node)
                inner = column[node] >= 0
            total += length[node]
        return 2.0 ** (-total / len(self.column) / max(float(_mean_path(self.sample)), 1e-9))

    def calibrate(self, scores: np.ndarray, good: np.ndarray, bad: np.ndarray, max_good_rejected: float) -> None:
        """Set the threshold that tells good rows from bad ones best.

        ``good`` and ``bad`` are the numbers of such rows with each of the
        ``scores``.  Among all thresholds that reject at most
        ``max_good_rejected`` of the good rows, take the one with the greatest
        difference between the bad and the good share rejected; without bad
        rows, nothing is rejected.
        """
        self.threshold = 1.0
        if not good.sum() or not bad.sum():
            return
        levels, at = np.unique(scores, return_inverse=True)
        bad_rejected, good_rejected = (1 - np.cumsum(np.bincount(at, weights=n)) / n.sum() for n in (bad, good))
        gain = np.where(good_rejected <= max_good_rejected, bad_rejected - good_rejected, -1)
        self.threshold = float(np.append((levels[1:] + levels[:-1]) / 2, 1.0)[np.argmax(gain)])


def assess(forest: IsolationForest | None = None):
    """A column function from text to a struct of its ``COUNTS`` and, with a forest, its anomaly ``score``."""

    def run(texts: pa.Array) -> pa.Array:
        counts = count_texts(texts)
        score = forest.score(features(counts)) if forest else np.zeros(len(counts))
        arrays = [pa.array(counts[name]) for name in COUNTS] + [pa.array(score)]
        return pa.StructArray.from_arrays(arrays, names=[*COUNTS, "score"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    fields = ", ".join(f"{name} bigint" for name in COUNTS) + ", score double"
    return F.arrow_udf(run, fields).asNondeterministic()


def score_counts(forest: IsolationForest):
    """A column function from a struct of ``COUNTS`` to the anomaly score."""

    def run(counts: pa.Array) -> pa.Array:
        table = pd.DataFrame({name: counts.field(name).to_numpy(zero_copy_only=False) for name in COUNTS})
        return pa.array(forest.score(features(table)))

    run.__annotations__ = {"counts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_good_rejected: float = 0.005,
    id_column: str = "doc_id",
    text_column: str = "text",
    trees: int = 100,
    sample: int = 256,
) -> IsolationForest | None:
    """Grow the forest on labelled documents and calibrate its threshold on all of them.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad; null rows are
    ignored, and the lowest of several labels counts).  The trees draw their
    rows from all labelled documents, in the order of a hash.  The threshold
    weighs the score of every one, to five decimals, so that Spark can count
    them.  Without labelled documents there is no model.
    """
    labelled = (
        labels.where(F.col("quality").isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg((F.min("quality") == 1).alias("good"))
    )
    # Texts are counted before the join, so that only numbers are shuffled.
    counted = docs.select(F.col(id_column).alias("id"), assess()(F.col(text_column)).alias("counts"))
    # Documents that fail the plain limits never reach the forest.
    passing = counted.join(labelled, "id").where(~base_failed(F.col("counts.n_words"), F.col("counts.n_repeat_words")))
    passing = passing.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        order = [F.xxhash64("id"), F.col("id"), F.col("counts")]
        drawn = [passing.where(F.col("good") == good).orderBy(*order).limit(trees * sample) for good in (True, False)]
        rows = drawn[0].unionByName(drawn[1]).select("id", "good", "counts.*").toPandas().sort_values(["id", *COUNTS], ignore_index=True)
        if not len(rows):
            return None
        forest = IsolationForest.fit(features(rows), rows["good"].to_numpy(bool), trees, sample)
        scores = passing.select("good", F.round(score_counts(forest)("counts"), 5).alias("score")).groupBy("score").agg(
            F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad")
        ).toPandas()
        forest.calibrate(scores["score"].to_numpy(), scores["n_good"].to_numpy(), scores["n_bad"].to_numpy(), max_good_rejected)
    finally:
        passing.unpersist()
    return forest


def base_failed(n_words, n_repeat_words):
    """The plain limits, for columns of Spark or pandas."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def apply_rules(docs: DataFrame, forest: IsolationForest | None, text_column: str = "text") -> DataFrame:
    """Add ``counts`` (a struct), ``base_failed`` and ``kept`` to every document.

    A document is kept if it passes the plain limits and its anomaly score
    does not exceed the forest's threshold.  Null and empty texts have no
    words and fail.  Each row is judged by its text alone, so repeated rows
    get the same verdict; input columns with the three added names are
    replaced.
    """
    threshold = forest.threshold if forest else 1.0
    return (
        docs.withColumn("counts", assess(forest)(F.col(text_column)))
        .withColumn("base_failed", base_failed(F.col("counts.n_words"), F.col("counts.n_repeat_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("counts.score") <= threshold))
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    forest = train(docs, read_table(spark, tables_dir, "labels"))
    return apply_rules(docs, forest).select(
        "doc_id", *[f"counts.{name}" for name in COUNTS[:5]], "base_failed", "kept", F.col("counts.score").alias("anomaly")
    )
