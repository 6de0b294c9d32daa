"""Column expressions for the three meanings of "missing" and for white space.

- *null*: only SQL null.
- *empty*: null or ``''``.
- *blank*: null, ``''`` or white space only (white space in the Unicode sense).

Spark's ``trim`` removes only spaces, so stripping uses a Unicode regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WS = r"(?U)\A\s+|\s+\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), F.lit(_EDGE_WS), F.lit(""))


def is_empty(c) -> Column:
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def has_text(c) -> Column:
    """Not blank: holds at least one non-white-space character (null is False)."""
    return F.coalesce(col_(c).rlike(r"(?U)\S"), F.lit(False))


def is_blank(c) -> Column:
    return ~has_text(c)


def null_as_empty(c) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def drop_final_dot_zero(c) -> Column:
    """Remove one final ``.0``, as a spreadsheet adds to whole numbers."""
    return F.regexp_replace(col_(c), F.lit(r"\.0\z"), F.lit(""))


def file_name(path_col) -> Column:
    """Text after the last ``/`` of a path."""
    return F.regexp_extract(col_(path_col), r"([^/]*)\z", 1)


def contains_ci(c, needle: str) -> Column:
    """Case-insensitive containment; null is False."""
    return F.coalesce(F.lower(col_(c)).contains(needle.lower()), F.lit(False))
