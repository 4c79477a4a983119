"""Text and time expressions.

Python's ``str.strip()`` removes every Unicode white-space character and the
four separators U+001C..U+001F; Spark's ``trim`` only removes spaces.  The
expressions below reproduce the Python behaviour with Java regular expressions:
``(?U)`` makes ``\\s`` Unicode-aware and ``\\A``/``\\z`` anchor at the very
start and end of the text, not at line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode white space (plus U+001C..U+001F).
STRIP_PATTERN = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"

# Text that is an optional minus sign followed by ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+$"


def unicode_strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``str.strip()``."""
    return F.regexp_replace(_col(col), STRIP_PATTERN, "")


def code_points(col: Column | str) -> Column:
    """Number of Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.char_length(_col(col)).cast("long")


def split_on_space(col: Column | str) -> Column:
    """Split on every single space character; empty pieces are kept.

    An empty string gives one empty piece; tabs and other white space stay
    inside pieces.
    """
    return F.split(_col(col), " ", -1)


def parse_integer_text(col: Column | str) -> Column:
    """Integer value of text that is, once stripped, an optional ``-`` and digits.

    Anything else (null, empty, ``NN.5``, words, a value beyond 64 bits) gives
    null, so the column doubles as the validity test.
    """
    stripped = unicode_strip(col)
    return F.when(stripped.rlike(INTEGER_TEXT), stripped.try_cast("long"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
