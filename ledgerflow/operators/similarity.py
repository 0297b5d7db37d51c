"""Pairs of texts within a small edit distance, without comparing all pairs.

If two texts differ in at most ``k`` edits and one is cut into ``k + 1``
pieces, at least one piece stands unchanged in the other, moved by few
places.  Texts are joined on such pieces.  A piece that very many texts share,
such as a legal form at the end of company names, is no help alone: what is
left of these texts is cut again, and a second piece joins the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir

#: Texts that may share a key before a further piece is added to it.
CROWDED = 200
#: Pieces that a key may get.
MAX_PIECES = 4


def _add_piece(entries: DataFrame) -> DataFrame:
    """Cut each entry's ``rest`` and add one unchanged piece to its ``key``, once for each place the piece may have.

    ``short`` is the length of the shorter text's rest, ``gap`` how much
    longer this one is, ``slack`` how far pieces may have moved (before and
    after), and ``allowed`` the edit distance.
    """
    cut = entries.withColumn("piece", F.explode(F.expr("sequence(0, allowed)"))).selectExpr(
        "*", "int(piece * short div (allowed + 1)) AS start", "int((piece + 1) * short div (allowed + 1)) AS stop"
    )
    moved = cut.withColumn("place", F.explode(F.expr("sequence(greatest(start - moved_left, 0), least(start + moved_right, start + short + gap - stop))")))
    return moved.selectExpr(
        "text", "allowed", "gap", "moved_left", "moved_right",
        "short - (stop - start) AS short",
        "xxhash64(key, bigint(allowed), bigint(short), piece, substring(rest, place + 1, stop - start)) AS key",
        "concat(substring(rest, 1, place), substring(rest, place + stop - start + 1)) AS rest",
    )


def similar_texts(texts: DataFrame, column: str, per_edit: int = 10, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``text, other, distance`` of different texts with at most one edit per ``per_edit`` characters of the longer.

    ``column`` holds distinct texts.  ``text`` is the smaller of the two.
    """
    checkpoint_dir(texts.sparkSession)
    sized = texts.select(F.col(column).alias("text")).withColumn("size", F.char_length("text"))
    # The longer text decides the distance allowed; the shorter is filed under each value that a longer one may have.
    longest = F.expr(f"size + size div ({per_edit} - 1) + 1")
    filed = sized.withColumn("allowed", F.explode(F.sequence(F.expr(f"size div {per_edit}"), F.floor(longest / per_edit).cast("int"))))
    filed = filed.where("allowed > 0").selectExpr(
        "text", "allowed", "0 AS gap", "0 AS moved_left", "0 AS moved_right", "size AS short", "0L AS key", "text AS rest"
    )
    sought = (
        sized.withColumn("allowed", F.expr(f"size div {per_edit}")).where("allowed > 0")
        .withColumn("gap", F.explode(F.expr("sequence(0, allowed)")))
        .selectExpr(
            "text", "allowed", "gap", "(allowed - gap) div 2 AS moved_left", "(allowed + gap) div 2 AS moved_right",
            "size - gap AS short", "0L AS key", "text AS rest",
        )
    )
    pairs = None
    for pieces in range(1, MAX_PIECES + 1):
        filed, sought = _add_piece(filed).checkpoint(), _add_piece(sought).checkpoint()
        common = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded).select("key").checkpoint()
        last = pieces == MAX_PIECES or common.isEmpty()
        few, asked = (side if last else side.join(common, "key", "left_anti") for side in (filed, sought))
        met = few.select("key", F.col("text").alias("a")).join(asked.select("key", F.col("text").alias("b"), "allowed"), "key")
        met = met.where("a != b").select(F.least("a", "b").alias("text"), F.greatest("a", "b").alias("other"), "allowed")
        pairs = met if pairs is None else pairs.unionByName(met)
        if last:
            break
        filed, sought = (side.join(common, "key", "left_semi") for side in (filed, sought))
    distance: Column = F.levenshtein("text", "other")
    return pairs.distinct().withColumn("distance", distance).where("distance <= allowed").select("text", "other", "distance").distinct()
