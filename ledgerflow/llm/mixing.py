"""Mix documents from several sources to target weights.

Words are handed out in blocks of equal size.  Sainte-Laguë apportionment
gives each source a whole number of blocks, then each of its shards; inside
a shard the blocks are taken from the front of a seeded random order of its
documents, going round again when a source is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.skew import join_unique
from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.tables import read_table

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20
#: Shards of a source that share out blocks among themselves.
GROUP_SHARDS = 1 << 10


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(table: DataFrame, votes: str, seats: str, quota: str, order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Add ``quota``: each row's share of ``seats`` by Sainte-Laguë, separately in each group ``within``.

    Seats go to the highest quotients ``votes / (2 * held + 1)``.  Rounding
    each row's exact share is right up to half a seat per row on average, so
    only the few quotients next to that are ranked, however many seats there
    are.  Ties go by ``order``.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    total, rows = F.sum(votes).over(group), F.count(F.lit(1)).over(group)
    exact = F.when(total > 0, F.col(votes) * F.col(seats) / total).otherwise(0)
    rounded = table.select(
        "*",
        F.floor(exact + 0.5).alias("__held"),
        F.when(total > 0, F.ceil(F.col(votes) * rows / (2 * total)) + 1).otherwise(1).cast("int").alias("__near"),
    ).withColumn("__missing", F.col(seats) - F.sum("__held").over(group))
    contested = rounded.withColumn("__k", F.explode(F.sequence(F.lit(1), "__near")))
    gain = F.col(votes) / (2 * (F.col("__held") + F.col("__k")) - 1)
    loss = F.when(F.col("__k") <= F.col("__held"), -F.col(votes) / (2 * (F.col("__held") - F.col("__k")) + 1))
    ranked = contested.withColumn("__quotient", F.when(F.col("__missing") > 0, gain).otherwise(loss)).withColumn(
        "__rank", F.row_number().over(group.orderBy(F.desc_nulls_last("__quotient"), *order, "__k"))
    )
    changed = F.col("__quotient").isNotNull() & (F.col(votes) > 0) & (F.col("__rank") <= F.abs("__missing"))
    step = F.when(changed, F.signum("__missing")).otherwise(0)
    return (
        ranked.groupBy(*table.columns, "__held").agg(F.sum(step).alias("__step"))
        .select(*table.columns, (F.col("__held") + F.col("__step")).cast("long").alias(quota))
    )


def fill_level(sources: DataFrame, wanted: float) -> float:
    """Words per unit of weight at which the sources hold ``wanted`` words, none above its ``cap``.

    Starts from shares by weight alone; sources above their cap stop there
    and the excess is shared again, until none is above.
    """
    level, full = 0.0, -1
    while True:
        capped = F.col("cap") <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.count_if(capped).alias("full"),
            F.sum(F.when(capped, F.col("cap"))).alias("fixed"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            return level
        full = row["full"]
        level = (wanted - (row["fixed"] or 0)) / row["open"]


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    group_shards: int = GROUP_SHARDS,
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in words; ``weights``
    has each ``source`` once with its ``weight`` (null or missing: 0).  The
    mix holds ``share`` times all words, split by weight; no source or
    document is taken more than ``max_repeats`` times.  Returns ``doc_id,
    size, source_size, target, taken``: one row per input row, so repeated
    rows are documents of their own.  A null source is a source; a null size
    counts as 0.  The choice depends on ids, sizes and the seed alone.
    """
    sizes = sizes.select("doc_id", F.struct("source").alias("source"), F.coalesce("size", F.lit(0)).alias("size"))
    checkpoint_dir(sizes.sparkSession)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = weights.select(F.struct("source").alias("source"), F.col("weight").cast("double").alias("weight"))
    sources = (
        totals.join(weighed, "source", "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .checkpoint()
    )
    every_word = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources, share * every_word)
    targets = sources.withColumn("target", F.least("cap", F.lit(level) * F.col("weight")))
    blocks = targets.withColumn("__seats", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words))
    quotas = apportion(blocks, "target", "__seats", "source_blocks", ["source"]).select(
        "source", "source_size", "target", "source_blocks"
    ).checkpoint()

    n_shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    placed = join_unique(sizes, quotas, "source", spread_by=["doc_id"]).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), n_shards)
    )
    # A very large source has millions of shards: groups of them get their blocks first.
    shards = placed.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    shards = shards.withColumn("group", F.floor(F.col("shard") / group_shards))
    groups = shards.groupBy("source", "group", "source_blocks").agg(F.sum("shard_size").alias("group_size"))
    group_quotas = apportion(groups, "group_size", "source_blocks", "group_blocks", ["group"], within=["source"])
    shards = shards.join(group_quotas.select("source", "group", "group_blocks"), ["source", "group"])
    shard_quotas = apportion(shards, "shard_size", "group_blocks", "blocks", ["shard"], within=["source", "group"]).select(
        "source", "shard", "shard_size", F.least(F.col("blocks") * block_words, F.col("shard_size") * max_repeats).alias("goal")
    )

    shuffled = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), F.lit("order"), "doc_id"), "doc_id", "size")
    before = F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("goal") / F.col("shard_size"))).otherwise(0)
    rest = F.col("goal") - rounds * F.col("shard_size")
    return placed.join(shard_quotas, ["source", "shard"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - before))).cast("long").alias("taken"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words per document, counted once and kept for the several passes of the mix."""
    checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()


def cycling_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating ``cycle``."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.select("source").distinct().select("source", F.get(values, place % len(cycle)).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take 1.5 times the words of all documents, sources weighing 3, 1, 2 in turn."""
    sizes = document_sizes(read_table(spark, tables_dir, "documents"))
    return mix_sources(sizes, cycling_weights(sizes, (3, 1, 2)))
