"""Conforming expressions: the load-time rules that turn feed text into typed values.

Every function returns a ``Column`` built from Spark's own functions, so the
rules stay inside whole-stage code generation and Catalyst can still prune
and push filters around them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starfold.schema import TIME_FORMAT

# A value made only of ASCII whitespace (space, tab, CR, LF, vertical tab,
# form feed). Java's \s is exactly that set; \A and \z anchor the whole value.
_BLANK = r"\A\s+\z"
# The one accepted time shape: 'yyyy-MM-dd HH:mm:ss' with two-digit fields.
_TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c: str | Column) -> Column:
    """Whitespace-only text becomes NULL; '' and everything else stay as they are."""
    c = col_(c)
    return F.when(c.rlike(_BLANK), F.lit(None).cast("string")).otherwise(c)


def cut(c: str | Column, width: int | None) -> Column:
    """Cut text to ``width`` characters (code points, not bytes)."""
    c = col_(c)
    return c if width is None else F.substring(c, 1, width)


def conform_text(c: str | Column, width: int | None = None) -> Column:
    """Staging rule for strings: whitespace-only to NULL, then cut to the width."""
    return cut(blank_as_null(c), width)


def try_parse_time(c: str | Column) -> Column:
    """Parse trimmed 'yyyy-MM-dd HH:mm:ss' text to TIMESTAMP_NTZ, NULL if it is not a real time.

    The shape check keeps the parse strict (two-digit fields, nothing around
    them); ``try_to_timestamp`` rejects impossible dates such as February 29
    of a common year. Only text that passed both reaches ``to_timestamp_ntz``,
    which never goes through a time zone.
    """
    s = F.trim(col_(c))
    fmt = F.lit(TIME_FORMAT)
    valid = s.rlike(_TIME_SHAPE) & F.try_to_timestamp(s, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(s, fmt))


def is_valid_time(c: str | Column) -> Column:
    """True when the trimmed text is a real calendar time in 'yyyy-MM-dd HH:mm:ss'."""
    s = F.trim(col_(c))
    return s.rlike(_TIME_SHAPE) & F.try_to_timestamp(s, F.lit(TIME_FORMAT)).isNotNull()


def parse_time_strict(c: str | Column, what: str) -> Column:
    """Parse a time; a non-NULL value that is not a real time fails the job."""
    c = col_(c)
    return F.coalesce(try_parse_time(c), F.when(
        c.isNotNull(), F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), c, F.lit("'")))
    ).cast("timestamp_ntz"))


def date_key(c: str | Column) -> Column:
    """yyyymmdd integer key of a date or timestamp; NULL stays NULL."""
    c = col_(c)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def round_half_away(c: str | Column, to: str = "int") -> Column:
    """Round half away from zero (3.7 -> 4, 2.5 -> 3, -2.5 -> -3) and cast."""
    return F.round(col_(c)).cast(to)


def to_midnight(c: str | Column) -> Column:
    """Cut a timestamp to midnight of its day, keeping the TIMESTAMP_NTZ type."""
    return col_(c).cast("date").cast("timestamp_ntz")


def split_items(c: str | Column, sep: str = ",") -> Column:
    """Split a packed list on every separator; NULL gives NULL (and so no rows when exploded)."""
    return F.split(col_(c), sep, -1)


def ltrim_spaces(c: str | Column) -> Column:
    """Remove leading spaces only (tabs and trailing spaces stay)."""
    return F.ltrim(col_(c))


def trim_spaces(c: str | Column) -> Column:
    """Remove spaces (not tabs) from both ends."""
    return F.trim(col_(c))


def empty_as_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
