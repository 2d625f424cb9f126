"""One case per rule: parsing, blanks, category fan-out, achievement targets, flags, periods."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplygrid.functions import date_from_file_name, parse_report_date, ten_day_period
from supplygrid.operators import flags
from supplygrid.operators.frame import contribution_frames
from supplygrid.operators.kpi import ACH, SCCF, fill_measures
from supplygrid.operators.periods import month_periods, single_period
from supplygrid.operators.targets import category_map

JUNE = single_period(dt.date(2024, 6, 1), dt.date(2024, 6, 30))


def targets_df(spark, rows):
    return spark.createDataFrame(
        [(c, t, b, None if cs is None else Decimal(cs), None if cr is None else Decimal(cr))
         for c, t, b, cs, cr in rows],
        "category string, town string, basepack string, tgt_cs decimal(18,2), tgt_cr decimal(28,10)")


def fill_df(spark, rows):
    return spark.createDataFrame(
        [(d, t, b, None if o is None else Decimal(o), None if i is None else Decimal(i)) for d, t, b, o, i in rows],
        "day date, town string, basepack string, ord_qty decimal(18,2), inv_qty decimal(18,2)")


def test_file_name_dates(spark):
    names = ["Secondary Fill Status 5 Feb 2024_K3Q.xlsx", "Secondary Fill Status 05 February 2024_K3Q.xlsx",
             "Secondary Fill Status 31 Feb 2024_K3Q.xlsx", "Secondary Fill Status 2024-02-05_K3Q.xlsx",
             "image001.png", "  Secondary   Fill Status  05 FEB 2024_729.xlsx ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(date_from_file_name("n")).collect()]
    feb5 = dt.date(2024, 2, 5)
    assert got == [feb5, feb5, None, None, None, feb5, None]


def test_report_dates(spark):
    texts = ["05 Feb 2024", "5 feb 2024", "30 Feb 2024", "2024-02-05", "TOTAL", None, "05  Feb 2024", "05 February 2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_report_date("t")).collect()]
    feb5 = dt.date(2024, 2, 5)
    assert got == [feb5, feb5, None, None, None, None, None, None]


def test_ten_day_periods(spark):
    days = [10, 11, 20, 21, 31]
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in days], "d date")
    assert [r[0] for r in df.select(ten_day_period("d")).collect()] == [1, 2, 2, 3, 3]


def test_blank_measures_skip_or_fill(spark):
    # A cell whose only line has no quantities.
    facts = fill_df(spark, [(dt.date(2024, 6, 3), "T", "P", None, None)])
    targets = targets_df(spark, [("C", "T", "P", 1, 1)])
    plain = contribution_frames(facts, targets, SCCF, JUNE).first()
    filled = contribution_frames(fill_measures(facts, SCCF.measures, -0.01), targets, SCCF, JUNE).first()
    assert plain["sccf"] is None
    assert filled["sccf"] == pytest.approx(1.0)


def test_null_keys_never_match(spark):
    facts = fill_df(spark, [(dt.date(2024, 6, 3), None, "P", 10, 5)])
    targets = targets_df(spark, [("C", None, "P", 1, 1), ("C", "T", "P", 1, 1)])
    rows = {(r["basepack"], r["town"]): r for r in contribution_frames(facts, targets, SCCF, JUNE).collect()}
    assert set(rows) == {("P", "unspecified"), ("unspecified", "T")}
    assert rows[("P", "unspecified")]["town_bc"] == 0.0
    assert rows[("P", "unspecified")]["bp_bc"] == pytest.approx(1.0)
    assert rows[("unspecified", "T")]["town_bc"] == pytest.approx(0.5)


def test_category_fanout(spark):
    facts = fill_df(spark, [(dt.date(2024, 6, 3), "T", "P", 10, 5)])
    targets = targets_df(spark, [("B", "T", "P", 1, 1), ("A", "U", "P", 1, 1)])
    one = contribution_frames(facts, targets, SCCF, JUNE).where("town = 'T'").collect()
    two = contribution_frames(facts, targets, SCCF, JUNE, category_fanout=True).where("town = 'T'").collect()
    assert [r["category"] for r in one] == ["A"]
    assert sorted(r["category"] for r in two) == ["A", "B"]
    assert {r["n_categories"] for r in category_map(targets).collect()} == {2}


def test_achievement_target_counts_once(spark):
    facts = fill_df(spark, [(dt.date(2024, 6, d), "T", "P", 10, 5) for d in (3, 4, 5)])
    targets = targets_df(spark, [("C", "T", "P", 30, 1)])
    row = contribution_frames(facts, targets, ACH, JUNE).first()
    assert row["tgt_cs"] == Decimal("30.00")
    assert row["ach"] == pytest.approx(0.5)


def test_flag_bounds(spark):
    df = spark.createDataFrame([(0.0,), (0.001,), (0.75,), (None,), (0.9,)], "sccf double")
    bench = spark.createDataFrame([("sccf", 0.75)], "kpi string, benchmark double")
    got = [r["below"] for r in flags.flag_below(df, SCCF, bench).collect()]
    assert got == [False, True, True, False, False]


def test_empty_last_ten_days_keep_target_rows(spark):
    facts = fill_df(spark, [(dt.date(2024, 6, 3), "T", "P", 10, 5), (dt.date(2024, 6, 12), "T", "P", 10, 9)])
    targets = targets_df(spark, [("C", "T", "P", 1, 1), ("C", "U", "Q", 1, 1)])
    frame = contribution_frames(facts, targets, SCCF, month_periods(dt.date(2024, 6, 14)))
    tdp3 = {(r["basepack"], r["town"]) for r in frame.where("period = '2024-06-TDP3'").collect()}
    assert tdp3 == {("P", "unspecified"), ("Q", "unspecified"), ("unspecified", "T"), ("unspecified", "U")}
    tdp2 = frame.where("period = '2024-06-TDP2' and town = 'T'").first()
    assert tdp2["ord_qty"] == Decimal("10.00")


def test_zero_denominator_and_proposed_above_norm(spark):
    from supplygrid.operators.kpi import QMIX
    facts = spark.createDataFrame(
        [(dt.date(2024, 6, 3), "T", "P", Decimal(5), Decimal(0)), (dt.date(2024, 6, 3), "T", "Q", Decimal(15), Decimal(10))],
        "day date, town string, basepack string, proposed_qty decimal(18,2), norm_qty decimal(18,2)")
    targets = targets_df(spark, [("C", "T", "P", 1, 1)])
    got = {r["basepack"]: r["qmix"] for r in contribution_frames(facts, targets, QMIX, JUNE)
           .where(F.col("town") == "T").collect()}
    assert got["P"] is None
    assert got["Q"] == pytest.approx(-0.5)


def test_month_days_follow_the_lagged_day(spark):
    from supplygrid.operators.periods import month_days

    days = spark.range(1).select(month_days(dt.date(2024, 3, 1), lag_days=2).alias("days")).first()["days"]
    assert days[0] == dt.date(2024, 2, 1) and days[-1] == dt.date(2024, 2, 28) and len(days) == 28
