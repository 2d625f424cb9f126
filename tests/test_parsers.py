"""The Spark date parsers agree with a plain-Python statement of the same rules on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supplygrid.functions import date_from_file_name, parse_report_date

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
FULL = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
        "October", "November", "December"]


def python_file_day(name):
    """Tokens 4-6 of the name, less the last nine characters, as a day with short or full month."""
    if name is None:
        return None
    tokens = name.split()
    if len(tokens) < 4:
        return None
    text = " ".join(tokens[3:6])[:-9]
    for fmt in ("%d %b %Y", "%d %B %Y"):
        try:
            parsed = dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
        if text.split()[-1].isdigit() and len(text.split()[-1]) == 4 and text.split()[0].isdigit():
            return parsed
    return None


def python_report_date(text):
    if text is None or len(text.split(" ")) != 3:
        return None
    d, m, y = text.split(" ")
    if not (d.isdigit() and len(d) <= 2 and len(m) == 3 and y.isdigit() and len(y) == 4):
        return None
    try:
        return dt.datetime.strptime(text, "%d %b %Y").date()
    except ValueError:
        return None


DAY = st.one_of(st.integers(min_value=0, max_value=32).map(str), st.integers(min_value=1, max_value=9).map(lambda d: f"0{d}"))
MONTH = st.one_of(st.sampled_from(MONTHS + FULL), st.sampled_from(MONTHS + FULL).map(str.upper),
                  st.sampled_from(MONTHS).map(str.lower), st.sampled_from(["Sept", "Fbe", "2"]))
YEAR = st.sampled_from(["2024", "2023", "24", "20245"])
SUFFIX = st.sampled_from(["_K3Q.xlsx", "_729.xlsx", ".xlsx", "_K3Q (2).xlsx", ""])
NAME = st.builds(lambda pre, d, m, y, suf, pad: f"{pad}{pre} {d} {m} {y}{suf}{pad}",
                 st.sampled_from(["Secondary Fill Status", "Secondary  Fill\tStatus", "Sec Fill", "Fill Status"]),
                 DAY, MONTH, YEAR, SUFFIX, st.sampled_from(["", " ", "  "]))
REPORT = st.builds(lambda d, m, y, sep: f"{d}{sep}{m}{sep}{y}", DAY, MONTH, YEAR, st.sampled_from([" ", "  ", "-"]))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(names=st.lists(NAME, min_size=50, max_size=120), reports=st.lists(REPORT, min_size=50, max_size=120))
def test_parsers_match_python_rules(spark, names, reports):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(date_from_file_name("n")).collect()]
    assert got == [python_file_day(n) for n in names]
    rd = spark.createDataFrame([(t,) for t in reports], "t string")
    got = [r[0] for r in rd.select(parse_report_date("t")).collect()]
    assert got == [python_report_date(t) for t in reports]
