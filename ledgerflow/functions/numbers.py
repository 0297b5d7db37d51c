"""Amounts and rounding as Spark column expressions (decimal arithmetic throughout)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import ColumnLike, _col


def parse_amount(c: ColumnLike, precision: int = 18, scale: int = 2) -> Column:
    """Text amount with thousands commas to a decimal; unreadable or empty text is NULL."""
    text = F.btrim(F.replace(_col(c), F.lit(","), F.lit("")), F.lit(" "))
    return F.nullif(text, F.lit("")).try_cast(f"decimal({precision},{scale})")


def is_decimal_text(c: ColumnLike) -> Column:
    """True when the text, commas removed and spaces trimmed, reads as a decimal number."""
    text = F.btrim(F.replace(_col(c), F.lit(","), F.lit("")), F.lit(" "))
    return F.coalesce((text != F.lit("")) & text.try_cast("decimal(38,10)").isNotNull(), F.lit(False))


def text_to_int(c: ColumnLike) -> Column:
    """Numeric text truncated toward zero to a whole number (``'12.7'`` gives 12); unreadable is NULL."""
    return F.btrim(_col(c), F.lit(" ")).try_cast("decimal(38,10)").try_cast("bigint")


def null_safe_sum(cols: Sequence[ColumnLike]) -> Column:
    """Row-wise sum with each NULL counted as zero."""
    parts = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def round_half_even_to_long(c: ColumnLike) -> Column:
    """Round to a whole number, halves to the even neighbour, as a bigint."""
    return F.bround(_col(c), 0).cast("bigint")


def half_up_ratio(numerator: ColumnLike, denominator: ColumnLike, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``digits`` places using integers; NULL when the denominator is 0.

    Integer arithmetic avoids the binary-fraction surprises of rounding a
    double (29 / 200 is 0.145 exactly and rounds to 0.15).
    """
    a, b = _col(numerator).cast("bigint"), _col(denominator).cast("bigint")
    scale = 10**digits
    scaled = F.floor((F.lit(2 * scale) * a + b) / (F.lit(2) * b))
    return F.when(b != 0, (scaled / F.lit(scale)).cast(f"decimal({digits + 1},{digits})"))
