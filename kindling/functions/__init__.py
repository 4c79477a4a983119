"""Column expressions shared by the jobs; all run inside the JVM (no Python UDFs)."""

from kindling.functions.text import (
    code_points,
    parse_integer_text,
    split_on_space,
    unicode_strip,
    utc_day,
    utc_hour,
)

__all__ = [
    "code_points",
    "parse_integer_text",
    "split_on_space",
    "unicode_strip",
    "utc_day",
    "utc_hour",
]
