"""A small month worked out by hand: frames, margins, national lines, trends and reconciliation.

Targets (total value 10):
    HAIR ALPHA P1 100/4, HAIR BETA P1 50/2, SKIN ALPHA P2 40/1, SKIN BETA P2 0/1, FOOD GAMMA P3 20/2
Facts on 1 and 2 February 2024 for ALPHA/BETA/DELTA, one product (P4) without any target.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplygrid.operators import flags, margins
from supplygrid.operators.alerts import trailing_streak
from supplygrid.operators.frame import contribution_frames, daily_cells
from supplygrid.operators.kpi import ACH, QMIX, SCCF, STOCK
from supplygrid.operators.periods import month_periods, single_period
from supplygrid.operators.trend import kpi_trend
from supplygrid.plans.frames import reconcile

D1, D2 = dt.date(2024, 2, 1), dt.date(2024, 2, 2)
FEB = single_period(D1, dt.date(2024, 2, 29), "2024-02-MTD")


@pytest.fixture(scope="module")
def targets(spark):
    rows = [("HAIR", "ALPHA", "P1", 100, 4), ("HAIR", "BETA", "P1", 50, 2), ("SKIN", "ALPHA", "P2", 40, 1),
            ("SKIN", "BETA", "P2", 0, 1), ("FOOD", "GAMMA", "P3", 20, 2)]
    return spark.createDataFrame(
        [(c, t, b, Decimal(cs), Decimal(cr)) for c, t, b, cs, cr in rows],
        "category string, town string, basepack string, tgt_cs decimal(18,2), tgt_cr decimal(28,10)")


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(D1, "ALPHA", "P1", 10, 8, 20, 5, 15), (D1, "BETA", "P1", 10, 0, 10, 10, 0),
            (D1, "BETA", "P2", 10, 5, 0, 4, 7), (D2, "ALPHA", "P1", 30, 30, 20, 15, 5),
            (D2, "DELTA", "P4", 20, 17, 10, 2, None)]
    return spark.createDataFrame(
        [(d, t, b, *[dec(v) for v in vals]) for d, t, b, *vals in rows],
        "day date, town string, basepack string, ord_qty decimal(18,2), inv_qty decimal(18,2), "
        "norm_qty decimal(18,2), proposed_qty decimal(18,2), stock decimal(18,2)")


def dec(v):
    return None if v is None else Decimal(v)


def by_cell(df, value):
    return {(r["basepack"], r["town"]): (None if r[value] is None else round(r[value], 9))
            for r in df.collect()}


def test_mtd_frames(facts, targets):
    sccf = contribution_frames(facts, targets, SCCF, FEB)
    qmix = contribution_frames(facts, targets, QMIX, FEB)
    ach = contribution_frames(facts, targets, ACH, FEB)
    assert by_cell(sccf, "sccf") == {
        ("P1", "ALPHA"): 0.95, ("P1", "BETA"): 0.0, ("P2", "BETA"): 0.5, ("P3", "unspecified"): None,
        ("P4", "DELTA"): 0.85, ("unspecified", "GAMMA"): None}
    assert by_cell(qmix, "qmix") == {
        ("P1", "ALPHA"): 0.5, ("P1", "BETA"): 0.0, ("P2", "BETA"): None, ("P3", "unspecified"): None,
        ("P4", "DELTA"): 0.8, ("unspecified", "GAMMA"): None}
    assert by_cell(ach, "ach") == {
        ("P1", "ALPHA"): 0.38, ("P1", "BETA"): 0.0, ("P2", "BETA"): None, ("P3", "unspecified"): None,
        ("P4", "DELTA"): None, ("unspecified", "GAMMA"): None}
    assert by_cell(sccf, "bp_bc") == {
        ("P1", "ALPHA"): 0.6, ("P1", "BETA"): 0.6, ("P2", "BETA"): 0.2, ("P3", "unspecified"): 0.2,
        ("P4", "DELTA"): 0.0, ("unspecified", "GAMMA"): 0.0}
    assert by_cell(sccf, "town_bc") == {
        ("P1", "ALPHA"): 0.5, ("P1", "BETA"): 0.3, ("P2", "BETA"): 0.3, ("P3", "unspecified"): 0.0,
        ("P4", "DELTA"): 0.0, ("unspecified", "GAMMA"): 0.2}
    cats = {r["basepack"]: r["category"] for r in sccf.collect()}
    assert cats == {"P1": "HAIR", "P2": "SKIN", "P3": "FOOD", "P4": "unspecified", "unspecified": "unspecified"}


def test_national_lines(facts, targets):
    def national(kpi):
        frame = contribution_frames(facts, targets, kpi, FEB)
        row = margins.national_summary(frame, kpi, ["DELTA"]).first()
        return row[f"national_{kpi.name}"], row[f"national_{kpi.name}_excl"]

    assert national(SCCF) == pytest.approx((60 / 80, 43 / 60))
    assert national(QMIX) == pytest.approx((1 - 36 / 60, 1 - 34 / 50))
    assert national(ACH) == pytest.approx((60 / 150, 43 / 150))


def test_benchmarks_divide_by_all_targets(facts, targets):
    assert flags.benchmark_row(facts, ACH, targets).first()["benchmark"] == pytest.approx(60 / 210)
    assert flags.benchmark_row(facts, SCCF).first()["benchmark"] == pytest.approx(0.75)


def test_cumulative_shares_tie(facts, targets):
    frame = contribution_frames(facts, targets, SCCF, FEB)
    bp = {r["basepack"]: r["cum_share"] for r in margins.basepack_margins(frame, SCCF).collect()}
    assert bp["P1"] == pytest.approx(0.6)
    assert bp["P2"] == pytest.approx(1.0) and bp["P3"] == pytest.approx(1.0)
    tw = {r["town"]: (r["position"], r["cum_share"]) for r in margins.town_margins(frame, SCCF).collect()}
    assert tw["ALPHA"] == (1, pytest.approx(0.5))
    assert tw["BETA"] == (2, pytest.approx(0.8))
    assert [tw[t][1] for t in ("GAMMA", "DELTA", "unspecified")] == [pytest.approx(1.0)] * 3
    # ties at share 0 are ordered by name
    assert tw["DELTA"][0] < tw["unspecified"][0]


def test_only_the_weak_nonzero_cell_is_flagged(facts, targets):
    frame = contribution_frames(facts, targets, SCCF, FEB)
    flagged = flags.flag_below(frame, SCCF, flags.benchmark_row(facts, SCCF))
    assert {(r["basepack"], r["town"]) for r in flagged.where("below").collect()} == {("P2", "BETA")}


def test_trends_and_reconciliation(facts, targets):
    daily = daily_cells(facts, SCCF)
    assert kpi_trend(daily, SCCF).count() == 13
    assert kpi_trend(daily_cells(facts, ACH), ACH, targets).count() == 10
    stock = kpi_trend(daily_cells(facts, STOCK), STOCK)
    national_stock = {r["day"]: r["stock"] for r in stock.where(F.col("basepack") == "overall")
                      .groupBy("day").agg(F.sum("stock").alias("stock")).collect()}
    assert national_stock == {D1: Decimal("22.00"), D2: Decimal("5.00")}
    assert reconcile(facts, targets).count() == 6


def test_ten_day_sums_add_up_to_month_to_date(facts, targets):
    periods = month_periods(dt.date(2024, 2, 29), daily=True)
    frame = contribution_frames(facts, targets, SCCF, periods)
    mtd = {(r["basepack"], r["town"]): r["ord_qty"] for r in frame.where("period = '2024-02-MTD'").collect()}
    tdp = (frame.where(F.col("period").contains("TDP")).groupBy("basepack", "town")
           .agg(F.sum("ord_qty").alias("o")).collect())
    for r in tdp:
        assert mtd.get((r["basepack"], r["town"])) == r["o"]
    # days with facts get their own period; empty TDPs keep target-only rows
    labels = {r["period"] for r in frame.select("period").distinct().collect()}
    assert labels == {"2024-02-01", "2024-02-02", "2024-02-MTD", "2024-02-TDP1", "2024-02-TDP2", "2024-02-TDP3"}
    tdp3 = frame.where("period = '2024-02-TDP3'").collect()
    assert tdp3 and all(r["ord_qty"] is None for r in tdp3)


def test_streak_needs_every_day(spark):
    def trend(values):
        start = dt.date(2024, 6, 30) - dt.timedelta(days=len(values) - 1)
        return spark.createDataFrame(
            [(start + dt.timedelta(days=i), "P", "T", v) for i, v in enumerate(values)],
            "day date, basepack string, town string, sccf double")

    assert trailing_streak(trend([0.5] * 4), "sccf").count() == 0
    assert trailing_streak(trend([0.5] * 5), "sccf").count() == 1
    assert trailing_streak(trend([0.5] * 6), "sccf").count() == 1
    assert trailing_streak(trend([0.5, 0.5, 0.9, 0.5, 0.5]), "sccf").count() == 0
    assert trailing_streak(trend([0.5, 0.5, None, 0.5, 0.5]), "sccf").count() == 0
    gap = trend([0.5] * 6).where(F.col("day") != F.lit(dt.date(2024, 6, 28)))
    assert trailing_streak(gap, "sccf").count() == 0
