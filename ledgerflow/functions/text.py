"""Text cleaning, identifiers and keys as Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs, CR, LF and no-break spaces stay)."""
    return F.btrim(_col(c), F.lit(" "))


def clean_text(c: ColumnLike, width: int | None = None) -> Column:
    """Trim ASCII spaces, then delete every CR and LF, then keep the first ``width`` characters.

    The order matters: a space before a trailing newline survives, because
    the newline shields it from the trim (``" a \\r\\n"`` becomes ``"a "``).
    """
    out = F.translate(trim_spaces(c), "\r\n", "")
    return F.substring(out, 1, width) if width is not None else out


def pad_postal_code(code: ColumnLike, country: ColumnLike, us_value: str = "US", width: int = 5) -> Column:
    """Left-pad a postal code with zeros when the raw country is exactly ``US`` and the code is shorter."""
    code, country = _col(code), _col(country)
    return F.when((country == F.lit(us_value)) & (F.length(code) < width), F.lpad(code, width, "0")).otherwise(code)


def composite_key(cols: Sequence[ColumnLike], sep: str = "|", width: int | None = None) -> Column:
    """Join key parts with ``sep``; NULL parts are skipped along with their separator."""
    out = F.concat_ws(sep, *[_col(c) for c in cols])
    return F.substring(out, 1, width) if width is not None else out


def name_key(c: ColumnLike, width: int = 90) -> Column:
    """Join key for a typed name: trimmed of spaces, upper-cased, cut to ``width`` characters."""
    return F.substring(F.upper(trim_spaces(c)), 1, width)


def entity_key(c: ColumnLike, rewrites: dict[str, str] | None = None) -> Column:
    """Keep ASCII letters, digits, ``_`` and ``-``, then apply whole-value spelling rewrites; case is kept."""
    out = F.regexp_replace(_col(c), r"[^A-Za-z0-9_-]", "")
    for old, new in (rewrites or {}).items():
        out = F.when(out == F.lit(old), F.lit(new)).otherwise(out)
    return out


def letters_and_digits(c: ColumnLike) -> Column:
    """Lower-cased text with only its letters and digits (of any script) left; NULL when nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def is_multibyte(c: ColumnLike) -> Column:
    """True when the UTF-8 byte length differs from the character length."""
    c = _col(c)
    return F.length(c) != F.octet_length(c)


# Countries recognised in raw country text, in priority order: the first one
# whose lower-case name occurs in the lower-cased text wins.
MATCH_COUNTRIES = ("China", "Korea", "Taiwan", "Japan")

# Shortest acceptable tax registration number per recognised country.
TAX_ID_MIN_LENGTH = {"China": 15, "Korea": 13, "Taiwan": 10, "Japan": 12}


def canonical_country(c: ColumnLike, names: Sequence[str] = MATCH_COUNTRIES) -> Column:
    """First of ``names`` found anywhere in the text, ignoring case; else NULL."""
    low = F.lower(_col(c))
    out = None
    for name in names:
        cond = F.instr(low, name.lower()) > 0
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def valid_tax_id(tax_id: ColumnLike, country: ColumnLike, min_lengths: dict[str, int] | None = None) -> Column:
    """True when the id is long enough for any recognised country named in the country text."""
    tax_id, low = _col(tax_id), F.lower(_col(country))
    rules = min_lengths or TAX_ID_MIN_LENGTH
    conds = [(F.instr(low, name.lower()) > 0) & (F.length(tax_id) >= n) for name, n in rules.items()]
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return F.coalesce(out, F.lit(False))


# Split points for document tokens: the Unicode White_Space characters plus
# the four ASCII information separators U+001C..U+001F, listed explicitly
# (a literal class is about twice as fast as Java's (?U)\s on long texts).
TOKEN_SPLIT = (
    r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)


def tokenize(c: ColumnLike, strip: str = "@#$%") -> Column:
    """Lower-cased tokens split at white space, with ``strip`` characters removed from both ends.

    Empty pieces are dropped; other punctuation stays, so ``the,`` is not
    ``the``.  A NULL text gives an empty array.
    """
    pieces = F.split(F.lower(F.coalesce(_col(c), F.lit(""))), TOKEN_SPLIT)
    stripped = F.transform(pieces, lambda t: F.btrim(t, F.lit(strip)))
    return F.filter(stripped, lambda t: t != F.lit(""))


def url_form_encode(c: ColumnLike) -> Column:
    """UTF-8 form encoding: letters, digits and ``.-*_`` kept, space as ``%20``, other bytes ``%XX``.

    Spark's ``url_encode`` writes a space as ``+`` and already keeps the same
    four marks, so only the space needs rewriting.
    """
    return F.replace(F.url_encode(_col(c)), F.lit("+"), F.lit("%20"))
