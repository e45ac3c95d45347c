"""Column expressions shared by the operators.

Every helper returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters (the set Python's str.strip() removes, minus the
# four ASCII information separators): tab..carriage return, space, next line,
# no-break space, ogham space mark, en quad..hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
UNICODE_SPACES = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  No thousands separators, no NaN or inf.
NUMERIC_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO calendar date, the only accepted chart date form.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Track id: the run of letters and digits right after "track/" in a link.
TRACK_ID_PATTERN = r"track/([A-Za-z0-9]+)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tab, no-break space, ...).

    A trim looks at the ends alone; a regular expression would search the whole text.
    """
    return F.btrim(col_of(c), F.lit(UNICODE_SPACES))


def is_numeric_text(c: str | Column) -> Column:
    """True when the trimmed text is a finite decimal number; NULL for NULL input."""
    return strip_unicode(c).rlike(NUMERIC_TEXT_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Lenient text-to-double: junk, NaN, infinities and overflow become NULL."""
    return finite(numeric_text_value(strip_unicode(c)))


def numeric_text_value(trimmed: str | Column) -> Column:
    """Double value of already trimmed text that matches the numeric pattern."""
    t = col_of(trimmed)
    return F.when(t.rlike(NUMERIC_TEXT_PATTERN), t.try_cast("double"))


def finite(c: str | Column) -> Column:
    """NULL for NaN and infinities (NaN compares above every number in Spark)."""
    x = col_of(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def with_parsed_numbers(
    df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Parse the named text columns to clipped doubles in three projections, so
    the trim and the cast are each evaluated once per value."""
    names = list(bounds)
    df = df.withColumns({n: strip_unicode(n) for n in names})
    df = df.withColumns({n: numeric_text_value(n) for n in names})
    df = df.withColumns({n: finite(n) for n in names})
    return df.withColumns({n: clamp(n, *bounds[n]) for n in names})


def clamp(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """NULL-preserving clip; ``least``/``greatest`` would turn NULL into a bound."""
    x = col_of(c)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(float(hi))).otherwise(out)
    return F.when(x.isNotNull(), out)


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the double value half to even at ``digits`` decimals (scaled rint)."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def parse_iso_date(c: str | Column) -> Column:
    """A ``YYYY-MM-DD`` text naming a real day, else NULL.

    A cast is faster than a date format, but takes a final line break, which the pattern
    lets pass; so the length counts too.
    """
    x = col_of(c)
    return F.when((F.length(x) == 10) & x.rlike(ISO_DATE_PATTERN), x.try_cast("date"))


def extract_track_id(c: str | Column) -> Column:
    """First letters-and-digits run after ``track/``; NULL when there is none."""
    return F.nullif(F.regexp_extract(col_of(c), TRACK_ID_PATTERN, 1), F.lit(""))


def percent_encode_path(c: str | Column) -> Column:
    """UTF-8 percent-encoding that keeps letters, digits, ``_ . - ~ /``.

    ``url_encode`` is form encoding: it writes a space as ``+`` and escapes ``/``
    and ``~`` while keeping ``*``.  Four replacements turn it into path encoding.
    """
    encoded = F.url_encode(col_of(c))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%2F"), F.lit("/"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return encoded


def shorten(c: str | Column, width: int) -> Column:
    """Keep text of at most ``width`` characters, else its first ``width`` and ``...``."""
    x = col_of(c)
    return F.when(F.char_length(x) <= width, x).otherwise(
        F.concat(F.substring(x, 1, width), F.lit("..."))
    )


def first_non_null_by(value: str | Column, order: str | Column) -> Column:
    """Value of the row with the smallest ``order`` among rows where value is set."""
    v = col_of(value)
    return F.min_by(v, F.when(v.isNotNull(), col_of(order)))
