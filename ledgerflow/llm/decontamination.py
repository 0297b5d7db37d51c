"""Find benchmark items in documents, also with their numbers, names and units changed.

Numbers, names and units become typed placeholders, so a question keeps its
template when its values change.  Windows of five words are joined by hash,
as templates and as plain words in lower case, so a copy is also found when its
punctuation or its capitals are gone.  A document holds an item if it holds
most of the item's windows in either form and fills its slots consistently,
every changed value always by the same new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.text_blocks import WORD_CHARACTERS, TextBlock, byte_set, mix, text_blocks, windows
from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.tables import read_table

WINDOW = 5
MIN_SHARE = 0.8
#: Windows that are mostly placeholders say nothing about the source of a text.
MIN_PLAIN_WORDS = 3
#: Most benchmark windows that are broadcast to be joined; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: Bits of the table that tells which windows may be in the benchmark: 16 MB, whatever the benchmark's size.
TABLE_BITS = 27

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degrees mph kmh watt watts kwh"
).split()

DIGITS = byte_set((0x30, 0x39))
CAPITALS = byte_set((0x41, 0x5A))
SMALL = byte_set((0x61, 0x7A))
SENTENCE_ENDS = byte_set(*[(ord(c), ord(c)) for c in ".!?:\n\"'"])
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def _unit_hashes() -> np.ndarray:
    (block,) = text_blocks(pa.array(UNITS), caseless=True)
    return np.sort(block.range_hashes(block.offsets[:-1], block.offsets[1:]))


def canonical_words(block: TextBlock, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word as template, as loose template and as written (in lower case), and the words of each text.

    A number is a word of digits; a unit a listed word after a number; a name
    a capitalised word inside a sentence.  The first word of a sentence may be
    a name too: it is one in the loose template only.
    """
    block.fold_accents()
    block.fold_sharp_s()
    starts, ends, bounds = block.runs(WORD_CHARACTERS)
    written = block.range_hashes(starts, ends)
    digits = np.concatenate([[0], np.cumsum(DIGITS[block.data])])
    number = digits[ends] - digits[starts] == ends - starts
    after_number = np.zeros(len(starts), dtype=bool)
    after_number[1:] = number[:-1]
    after_number[bounds[:-1][np.diff(bounds) > 0]] = False
    place = np.minimum(np.searchsorted(units, written), len(units) - 1)
    unit = after_number & (units[place] == written)

    solid = np.flatnonzero((block.data > 0x20) | (block.data == 0x0A))
    before = np.searchsorted(solid, starts) - 1
    inside = before >= 0
    inside &= solid[np.maximum(before, 0)] >= np.repeat(block.offsets[:-1], np.diff(bounds)) if len(solid) else False
    if len(solid):
        inside &= ~SENTENCE_ENDS[block.data[solid[np.maximum(before, 0)]]]
    second = np.minimum(starts + 1, max(len(block.data) - 1, 0))
    capitalised = (ends - starts > 1) & CAPITALS[block.data[starts]] & SMALL[block.data[second]]

    template, loose = written.copy(), written.copy()
    for words, name in ((template, capitalised & inside), (loose, capitalised)):
        words[name], words[unit], words[number] = NAME, UNIT, NUMBER
    return template, loose, written, bounds


def _placeholders(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of placeholders in each window."""
    filled = np.concatenate([[0], np.cumsum(words <= UNIT)])
    return filled[first + WINDOW] - filled[first]


def window_table(windows: DataFrame) -> np.ndarray:
    """A table of bits, set where the top bits of some ``template`` point."""
    place = F.shiftrightunsigned("template", 64 - TABLE_BITS)
    cells = windows.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(template, {64 - TABLE_BITS}) & 63))")).alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    rows = cells.toPandas()
    table[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def template_windows(
    texts: DataFrame, id_column: str, text_column: str, items: bool = False, wanted: np.ndarray | None = None
) -> DataFrame:
    """Every window as ``id, at, template, slots``, once for each of its forms that differ.

    The forms are plain words, the template and the loose template.  ``slots``
    packs 32 bits of the first and the last word.  With ``items``, it is zero
    where those are plain words, and windows that are mostly placeholders are
    left out unless the text has no others.  With ``wanted``, a
    :func:`window_table`, only windows that may be in it are returned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _unit_hashes()
        for batch in batches:
            for block in text_blocks(batch.column(1), caseless=True):
                template, loose, written, bounds = canonical_words(block, units)
                plain, first = windows(mix(written), bounds, WINDOW)
                row = np.searchsorted(bounds, first, side="right") - 1
                value = written >> np.uint64(32) | np.uint64(1)
                counted = np.ones(len(first), dtype=bool)
                if items:
                    value[template > UNIT] = 0
                    telling = _placeholders(template, first) <= WINDOW - MIN_PLAIN_WORDS
                    counted = telling | (np.bincount(row[telling], minlength=block.rows)[row] == 0)
                forms = [(plain, counted)]
                before = plain
                for words in (template, loose):
                    hashed, _ = windows(mix(words), bounds, WINDOW)
                    # The first word of a sentence may take one more place.
                    few = _placeholders(words, first) <= WINDOW - MIN_PLAIN_WORDS + 1
                    forms.append((hashed, counted & few & (hashed != before)))
                    before = hashed
                hashed = np.concatenate([form[chosen] for form, chosen in forms])
                first, row = (np.concatenate([each[chosen] for _, chosen in forms]) for each in (first, row))
                if wanted is not None:
                    place = hashed >> np.uint64(64 - TABLE_BITS)
                    known = np.flatnonzero(wanted[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                    hashed, first, row = hashed[known], first[known], row[known]
                slots = value[first] << np.uint64(32) | value[first + WINDOW - 1]
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row + block.first_row)),
                        pa.array(first - bounds[row], pa.int32()),
                        pa.array(hashed.view(np.int64)),
                        pa.array(slots.view(np.int64)),
                    ],
                    names=["id", "at", "template", "slots"],
                )

    schema = T.StructType(
        [
            T.StructField("id", texts.schema[id_column].dataType),
            T.StructField("at", T.IntegerType()),
            T.StructField("template", T.LongType()),
            T.StructField("slots", T.LongType()),
        ]
    )
    return texts.select(id_column, text_column).mapInArrow(scan, schema)


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_share: float = MIN_SHARE,
    broadcast_windows: int = BROADCAST_WINDOWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pairs of document and benchmark item it holds.

    ``benchmark`` has ``item_id`` and ``text``.  Returns the document id,
    ``item_id``, ``share`` (of the item's windows found), ``n_slots`` (values
    seen in the matched part), ``n_changed`` (those that differ from the
    item's), and ``first_word``.  The first word of a sentence may change but is
    no value.  Texts of fewer than five words, null texts
    included, match nothing.  Rows that repeat an id are read as one document
    or item, so exact repeats change nothing.
    """
    checkpoint_dir(docs.sparkSession)
    items = (
        template_windows(benchmark, "item_id", "text", items=True)
        .dropDuplicates()
        .select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "template", F.col("slots").alias("item_slots"))
        .checkpoint()
    )
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("n_windows"))
    words = template_windows(docs, id_column, text_column, wanted=window_table(items))
    found = words.join(F.broadcast(items) if items.count() <= broadcast_windows else items, "template")

    half = lambda packed, high: F.shiftrightunsigned(packed, 32) if high else F.col(packed).bitwiseAND(F.lit(0xFFFFFFFF))
    pair = lambda high: F.struct(half("item_slots", high).alias("was"), half("slots", high).alias("now"))
    slots = F.filter(F.array(pair(True), pair(False)), lambda slot: slot["was"] != 0)
    places = found.groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("diagonal")).agg(
        F.collect_set("item_at").alias("matched"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
        F.min("at").alias("first_word"),
    )
    # An added or missing word moves the rest of the item to another diagonal.  Starting with the longest match,
    # each diagonal counts that adds windows and fills the slots as those before it did.
    alignment = F.struct(F.size("matched").alias("size"), (-F.col("diagonal")).alias("order"), "matched", "slots", "first_word")
    ordered = places.groupBy("id", "item_id").agg(F.sort_array(F.collect_list(alignment), asc=False).alias("found"))
    originals = lambda slots: F.size(F.array_distinct(F.transform(slots, lambda slot: slot["was"])))

    def join_in(held: Column, more: Column) -> Column:
        matched, slots = F.array_union(held["matched"], more["matched"]), F.array_union(held["slots"], more["slots"])
        fits = (F.size(matched) > F.size(held["matched"])) & (F.size(slots) == originals(slots))
        return F.when(fits, F.struct(matched.alias("matched"), slots.alias("slots"))).otherwise(held)

    empty = lambda name: F.filter(F.col("found")[0][name], lambda _: F.lit(False)).alias(name)
    held = ordered.select(
        "id", "item_id", F.col("found")[0]["first_word"].alias("first_word"),
        F.aggregate("found", F.struct(empty("matched"), empty("slots")), join_in).alias("held"),
    )
    return (
        held.join(sizes, "item_id")
        .withColumn("share", F.size("held.matched") / F.col("n_windows"))
        .where(F.col("share") >= min_share)
        .select(
            F.col("id").alias(id_column),
            "item_id",
            "share",
            F.size("held.slots").alias("n_slots"),
            F.size(F.filter("held.slots", lambda slot: slot["was"] != slot["now"])).alias("n_changed"),
            "first_word",
        )
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
