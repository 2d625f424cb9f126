"""Laws that hold for any month of facts: generated inputs, including null keys and repeated lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalized
from supplygrid.operators import alerts, margins
from supplygrid.operators.frame import contribution_frames
from supplygrid.operators.kpi import SCCF
from supplygrid.operators.periods import month_periods, single_period

TOWNS = st.sampled_from(["ALPHA", "BETA", "GAMMA", "ALPHA ", None])
PACKS = st.sampled_from(["P1", "P2", "P3", None])
QTY = st.one_of(st.none(), st.integers(min_value=0, max_value=50))
LINE = st.tuples(st.integers(min_value=1, max_value=30), TOWNS, PACKS, QTY, QTY)
TARGET = st.tuples(st.sampled_from(["A", "B", None]), TOWNS, PACKS,
                   st.integers(min_value=0, max_value=9), st.one_of(st.none(), st.integers(min_value=0, max_value=9)))
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
AS_OF = dt.date(2024, 6, 30)


def make(spark, lines, targets):
    facts = spark.createDataFrame(
        [(dt.date(2024, 6, d), t, b, None if o is None else Decimal(o), None if i is None else Decimal(i))
         for d, t, b, o, i in lines],
        "day date, town string, basepack string, ord_qty decimal(18,2), inv_qty decimal(18,2)")
    tg = spark.createDataFrame(
        [(c, t, b, Decimal(cs), None if cr is None else Decimal(cr)) for c, t, b, cs, cr in targets],
        "category string, town string, basepack string, tgt_cs decimal(18,2), tgt_cr decimal(28,10)")
    return facts, tg


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=25), targets=st.lists(TARGET, min_size=0, max_size=8))
def test_period_frames_equal_separate_slices(spark, lines, targets):
    facts, tg = make(spark, lines, targets)
    periods = month_periods(AS_OF)
    together = contribution_frames(facts, tg, SCCF, periods).drop("bp_tgt_cr", "town_tgt_cr", "tot_tgt_cr")
    for name, a, b in periods.fixed:
        alone = contribution_frames(facts, tg, SCCF, single_period(a, b, name)).drop(
            "bp_tgt_cr", "town_tgt_cr", "tot_tgt_cr")
        assert normalized(together.where(F.col("period") == name).collect()) == normalized(alone.collect())
    # per cell, ten-day sums add up to the month to date
    fixed = together.where(~F.col("period").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    sums = fixed.groupBy("basepack", "town").agg(
        F.sum(F.when(F.col("period").contains("TDP"), F.col("ord_qty"))).alias("tdp"),
        F.sum(F.when(F.col("period").endswith("MTD"), F.col("ord_qty"))).alias("mtd"))
    assert sums.where(~F.col("tdp").eqNullSafe(F.col("mtd"))).count() == 0


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=25), targets=st.lists(TARGET, min_size=1, max_size=8))
def test_shares_and_pareto(spark, lines, targets):
    facts, tg = make(spark, lines, targets)
    frame = contribution_frames(facts, tg, SCCF, single_period(dt.date(2024, 6, 1), AS_OF))
    shares = frame.groupBy("basepack").agg(F.max("bp_bc").alias("s")).agg(F.sum("s")).first()[0]
    assert shares <= 1.0 + 1e-9
    for m in (margins.town_margins(frame, SCCF), margins.basepack_margins(frame, SCCF)):
        rows = sorted(m.collect(), key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        cums = [r["cum_share"] for r in rows]
        assert all(a <= b + 1e-12 for a, b in zip(cums, cums[1:]))


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=25), targets=st.lists(TARGET, min_size=0, max_size=8))
def test_result_ignores_partitioning_and_row_order(spark, lines, targets):
    facts, tg = make(spark, lines, targets)
    periods = month_periods(AS_OF)
    a = contribution_frames(facts.repartition(1), tg, SCCF, periods)
    b = contribution_frames(facts.repartition(5).orderBy(F.rand(7)), tg.repartition(3), SCCF, periods)
    assert normalized(a.collect()) == normalized(b.collect())


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["P1", "P2", None]),
                                 st.integers(min_value=20, max_value=30),
                                 st.one_of(st.none(), st.sampled_from([0.5, 0.89, 0.9, 0.95]))),
                       min_size=1, max_size=40))
def test_streak_by_count_equals_streak_by_next_dates(spark, values):
    rows = {(p, d): v for p, d, v in values}
    trend = spark.createDataFrame([(dt.date(2024, 6, d), p, "T", v) for (p, d), v in rows.items()],
                                  "day date, basepack string, town string, sccf double")
    by_count = {(r["basepack"], r["town"]) for r in alerts.trailing_streak(trend, "sccf").collect()}
    latest = trend.agg(F.max("day")).first()[0]
    bad = alerts.next_dates(alerts.below_threshold(trend, "sccf", 0.9), 4)
    gapless = (F.datediff("next_4", "day") == 4) & (F.col("next_4") == F.lit(latest))
    w = Window.partitionBy("basepack", "town")
    by_lead = {(r["basepack"], r["town"]) for r in bad.where(gapless).withColumn("n", F.count("*").over(w)).collect()}
    assert by_count == by_lead
