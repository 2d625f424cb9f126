"""Date parsing and report-period labels.

Replenishment sheets carry their date in a text cell (``05 Feb 2024``); fill
sheets carry it only in the attachment's file name
(``Secondary Fill Status 05 Feb 2024_K3Q.xlsx``).  Both parsers are strict:
an impossible date (``30 Feb 2024``), ISO text or junk gives null instead of
failing the job, so bad lines can be routed to quarantine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report date cell: day, English three-letter month, four-digit year, single spaces.
REPORT_DATE_SHAPE = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"
SHORT_MONTH_PATTERN = "d MMM yyyy"
FULL_MONTH_PATTERN = "d MMMM yyyy"
# A fill file name is '<three words> <day> <month> <year><9 trailing characters>',
# the trailing characters being '_' + a three-character region + '.xlsx'.
FILE_NAME_SUFFIX_LEN = 9


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def try_to_date(col: Column, pattern: str) -> Column:
    """Parse text to a date; null when it does not parse (month names ignore case)."""
    return F.call_function("try_to_date", col, F.lit(pattern))


def parse_report_date(col: Column | str) -> Column:
    """The ``Date`` cell of a replenishment sheet, e.g. ``05 Feb 2024``; null if invalid."""
    c = _c(col)
    return F.when(c.rlike(REPORT_DATE_SHAPE), try_to_date(c, SHORT_MONTH_PATTERN))


def _dated_part(col: Column | str) -> Column:
    """Tokens 4 to 6 of a fill file name: its date, region and extension; null if there are fewer."""
    tokens = F.split(F.regexp_replace(_c(col), r"^\s+|\s+$", ""), r"\s+")
    return F.when(F.size(tokens) >= 4, F.array_join(F.slice(tokens, 4, 3), " "))


def file_name_date_text(col: Column | str) -> Column:
    """The date part of a fill file name: tokens 4 to 6, less the last nine characters."""
    joined = _dated_part(col)
    return F.left(joined, F.greatest(F.length(joined) - F.lit(FILE_NAME_SUFFIX_LEN), F.lit(0)))


def region_from_file_name(col: Column | str) -> Column:
    """The sender's region code at the end of a fill file name, e.g. ``K3Q``; null if it has another ending."""
    return F.upper(F.nullif(F.regexp_extract(_dated_part(col), r"(?i)_([a-z0-9]{3})\.xlsx$", 1), F.lit("")))


def date_from_file_name(col: Column | str) -> Column:
    """Report day written in a fill file name, short or full month name; null if absent."""
    text = file_name_date_text(col)
    return F.coalesce(try_to_date(text, SHORT_MONTH_PATTERN), try_to_date(text, FULL_MONTH_PATTERN))


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or ISO text for job parameters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def day_label(col: Column | str) -> Column:
    """Daily report name, ``2024-02-05``."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def month_text(col: Column | str) -> Column:
    """Month name used by the report store, ``2024-02``."""
    return F.date_format(_c(col), "yyyy-MM")


def ten_day_period(col: Column | str) -> Column:
    """1 for days 1-10, 2 for 11-20, 3 from day 21 to month end (8 to 11 days)."""
    return F.least(F.ceil(F.dayofmonth(_c(col)) / F.lit(10)), F.lit(3)).cast("int")


def tdp_label(col: Column | str) -> Column:
    """Ten-day period name, ``2024-02-TDP1``."""
    c = _c(col)
    return F.concat(month_text(c), F.lit("-TDP"), ten_day_period(c).cast("string"))


def mtd_name(month: dt.date) -> str:
    return f"{month:%Y-%m}-MTD"


def tdp_name(month: dt.date, n: int) -> str:
    return f"{month:%Y-%m}-TDP{n}"


def trend_name(month: dt.date) -> str:
    return f"{month:%Y-%m}-trends"


def tdp_bounds(as_of: dt.date) -> list[tuple[int, dt.date, dt.date]]:
    """The three ten-day periods of as_of's month, each cut at as_of (may be empty)."""
    first = month_start(as_of)
    last = month_end(as_of)
    spans = [(1, first, first.replace(day=10)),
             (2, first.replace(day=11), first.replace(day=20)),
             (3, first.replace(day=21), last)]
    return [(n, a, min(b, as_of)) for n, a, b in spans]
