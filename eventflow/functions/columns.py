"""Scalar column expressions: payload text, positional fields and event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are text of this shape, with an optional fraction of 1 to 9
# digits; Spark keeps microseconds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """Parse text to a timestamp in the session time zone; anything else is null.

    Strict: padding, other separators, hour 24, impossible dates, epoch digits
    and words all give null instead of an error.
    """
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def utf8_text(c: str | Column) -> Column:
    """Payload bytes as text; null when null or not valid UTF-8, '' when empty."""
    return F.try_validate_utf8(_col(c).cast("string"))


def field_at(c: str | Column, index: int, sep: str = ",") -> Column:
    """Field ``index`` (0-based) of a delimited line, split without quoting.

    A missing field is null.  ``sep`` is a literal separator, not a pattern.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.get(F.split(_col(c), pattern), index)
