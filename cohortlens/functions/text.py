"""String helpers shared by the curriculum parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, tab and no-break space included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (F.trim only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def first_nonempty(*cols: Column) -> Column:
    """First argument that is neither NULL nor the empty string, else ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols], F.lit(""))


def utc_day(ts: Column) -> Column:
    """Calendar day of a UTC wall-clock timestamp."""
    return F.to_date(ts)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)
