"""Column expressions for the free-text keys of the daily sheets.

Town and product names arrive as typed by distributors: mixed case, stray
spaces, nulls.  Joins use the upper-cased text and nothing else, so a name
with a trailing space stays a separate key (and is reported by the
spelling-variant audit rather than silently merged).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSPECIFIED = "unspecified"
OVERALL = "overall"


def normalize_key(col: Column | str) -> Column:
    """Upper-case a join key; white space is kept as typed."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(col: Column | str) -> Column:
    """True for null, empty or all-white-space text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(r"^\s*$")


def label_unspecified(col: Column | str) -> Column:
    """A missing key reads 'unspecified' in report frames."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(UNSPECIFIED))


def contains_ci(col: Column | str, text: str) -> Column:
    """Case-insensitive literal substring test; null text never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.instr(F.lower(c), text.lower()) > 0, F.lit(False))
