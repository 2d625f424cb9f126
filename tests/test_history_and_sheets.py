"""Sheets worked out by hand, and whole histories against monthly runs (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from supplygrid.operators import sheets, wide
from supplygrid.operators.frame import contribution_frames
from supplygrid.operators.kpi import SCCF, STOCK
from supplygrid.operators.margins import town_margins
from supplygrid.operators.periods import single_period
from supplygrid.plans import frames, history

DAY = dt.date(2024, 6, 3)
CHANNEL = "KEY ACCOUNTS CHAIN"


@pytest.fixture(scope="module")
def frame(spark):
    """Two towns and two products with targets of 10 in all; one product sold, in a town and a channel."""
    targets = spark.createDataFrame(
        [("HAIR", "ALPHA", "P1", Decimal(9), Decimal(4)), ("HAIR", "BETA", "P1", Decimal(9), Decimal(2)),
         ("SKIN", "ALPHA", "P2", Decimal(9), Decimal(4))],
        "category string, town string, basepack string, tgt_cs decimal(18,2), tgt_cr decimal(28,10)")
    facts = spark.createDataFrame([(DAY, "ALPHA", "P1", Decimal(10), Decimal(8)), (DAY, CHANNEL, "P1", Decimal(10), Decimal(2))],
                                  "day date, town string, basepack string, ord_qty decimal(18,2), inv_qty decimal(18,2)")
    return contribution_frames(facts, targets, SCCF, single_period(DAY, DAY, "2024-06-03")).cache()


def test_matrix_sheet_by_hand(spark, frame):
    cells = sheets.matrix_cells(frame, SCCF)
    got = {(r["field"], r["line"], r["place"]): r["value"] for r in cells.collect()}
    products, towns = ["P1", "P2", "unspecified"], ["ALPHA", "BETA", CHANNEL, "unspecified"]
    expected = {("value", i, j): -0.01 for i in (1, 2, 3) for j in (1, 2, 3, 4)} | {
        ("value", 1, 1): 0.8, ("value", 1, 3): 0.2, ("value", 0, 0): 0.5, ("value_excl", 0, 0): 0.8}
    for i, (share, total, value) in enumerate([(0.6, 0.6, 0.5), (0.4, 1.0, None), (0.0, 1.0, None)], 1):
        expected |= {("share", i, 0): share, ("cum_share", i, 0): total, ("value", i, 0): value}
    for j, (share, total, value) in enumerate([(0.8, 0.8, 0.8), (0.2, 1.0, None), (0.0, 1.0, 0.2), (0.0, 1.0, None)], 1):
        expected |= {("share", 0, j): share, ("cum_share", 0, j): total, ("value", 0, j): value}
    assert got == pytest.approx(expected)
    assert {(r["line"], r["basepack"]) for r in cells.where("line > 0").collect()} == set(enumerate(products, 1))
    assert {(r["place"], r["town"]) for r in cells.where("place > 0").collect()} == set(enumerate(towns, 1))
    assert [r["value"] for r in sheets.matrix_lines(cells).collect()] == [
        "basepack,share,cum_share,value," + ",".join(towns), "share,,,,0.8,0.2,0.0,0.0", "cum_share,,,,0.8,1.0,1.0,1.0",
        "value,,,0.5,0.8,,0.2,", "value_excl,,,0.8",
        "P1,0.6,0.6,0.5,0.8,-0.01,0.2,-0.01", "P2,0.4,1.0,,-0.01,-0.01,-0.01,-0.01", "unspecified,0.0,1.0,,-0.01,-0.01,-0.01,-0.01"]


def test_wide_views_by_hand(spark, frame):
    margins = town_margins(frame, SCCF)
    towns = wide.ordered_towns(margins)
    assert towns == ["ALPHA", "BETA", CHANNEL, "unspecified"]
    header = [tuple(r) for r in wide.margin_header(margins, SCCF, towns).orderBy("line").collect()]
    assert header == [(1, "cum_share", 0.8, 1.0, 1.0, 1.0), (2, "share", 0.8, 0.2, 0.0, 0.0), (3, "sccf", 0.8, None, 0.2, None)]
    matrix = {r[0]: tuple(r)[1:] for r in wide.pivot_matrix(frame, SCCF, towns).collect()}
    blank = (-0.01,) * 4
    assert matrix == {"P1": (0.8, -0.01, 0.2, -0.01), "P2": blank, "unspecified": blank}


def test_trend_sheet_by_hand(spark):
    later = DAY + dt.timedelta(days=2)
    trend = spark.createDataFrame([(DAY, "P1", "A, B", 0.5), (later, "P1", "A, B", 0.9), (DAY, None, None, 0.0), (later, "P2", None, None)],
                                  "day date, basepack string, town string, sccf double")
    cells = sheets.trend_cells(trend, SCCF, F.lit(0.7))
    assert sorted(map(tuple, cells.collect()), key=str) == sorted([
        ("A, B", "P1", DAY, 1, 0.5, True), ("A, B", "P1", later, 2, 0.9, False), (None, None, DAY, 1, 0.0, False),
        (None, None, later, 2, -0.01, False), (None, "P2", DAY, 1, -0.01, False), (None, "P2", later, 2, -0.01, False)], key=str)
    assert [r["value"] for r in sheets.trend_lines(cells, "2024-06-trends").collect()] == [
        "town,basepack,2024-06-03,2024-06-05", ",,0.0,-0.01", ",P2,-0.01,-0.01", '"A, B",P1,0.5,0.9']
    stock = sheets.trend_cells(trend.withColumnRenamed("sccf", "stock"), STOCK, None)
    assert stock.where("below").count() == 0 and stock.where("value = -1").count() == 3


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sheets of May and June, one line of May sent in June, a resent sheet, and targets of three months."""
    path = str(tmp_path_factory.mktemp("history"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")

    fill, rpl = "Secondary CCFOT", "Replenishment report"
    mail = [(1, dt.datetime(2024, 5, 31, 9), fill, "Secondary Fill Status 30 May 2024_AAA.xlsx"),
            (2, dt.datetime(2024, 6, 4, 9), fill, "Secondary Fill Status 03 Jun 2024_AAA.xlsx"),
            (3, dt.datetime(2024, 7, 2, 9), fill, "Secondary Fill Status 03 Jun 2024_AAA.xlsx"),
            (4, dt.datetime(2024, 5, 31, 9), rpl, "Replenishment Repot_1.xlsx"), (5, dt.datetime(2024, 6, 1, 9), rpl, "Replenishment Repot_2.xlsx")]
    write("mail_attachments", [(i, i, sent, subject, name, 9) for i, sent, subject, name in mail],
          "attachment_id long, message_id long, sent_at timestamp_ntz, subject string, file_name string, size_bytes long")
    write("fill_sheet_rows", [(i, t, "P1", Decimal(10), Decimal(q)) for i, t, q in
                              ((1, "Alpha", 4), (1, None, 3), (2, "Alpha", 5), (3, "Alpha", 9), (3, "Beta", 1))],
          "attachment_id long, local_sales_region_4 string, pack_size string, cs decimal(18,2), cs_1 decimal(18,2)")
    write("rpl_sheet_rows", [(i, day, "Alpha", "P1", Decimal(2), Decimal(n), Decimal(7)) for i, day, n in
                             ((4, "30 May 2024", 8), (5, "31 May 2024", 9), (5, "01 Jun 2024", 4), (5, "TOTAL", 1))],
          "attachment_id long, report_date string, town string, basepack string, "
          "proposed_qty decimal(18,2), norm_qty decimal(18,2), stock_on_hand decimal(18,2)")
    write("town_sku_targets", [(dt.date(2024, m, 1), "Hair", t, "P1", Decimal(20 * m), Decimal(m)) for m, t in
                               ((4, "Alpha"), (5, "Alpha"), (6, "Alpha"), (6, "Gamma"))],
          "target_month date, category string, town_name string, sku_name string, allocation_cs decimal(18,2), tgt_tp_cr decimal(28,10)")
    return path


def test_national_summary_has_one_row_without_facts(spark, folder):
    assert [tuple(r) for r in frames.national_summary(spark, folder, "2023-01-01", "2023-01-31").collect()] == [(None, None)]
