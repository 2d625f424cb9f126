"""The report store after stopped runs, backfills and new targets (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from supplygrid.plans import trends

KINDS = ("frames", "town_margins", "basepack_margins", "national", "trend")
TARGET = "target_month date, category string, town_name string, sku_name string, allocation_cs decimal(18,2), tgt_tp_cr decimal(28,10)"


@pytest.fixture
def folder(spark, tmp_path):
    """Two days of fill sheets of one cell, with a target for it."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    sent = dt.datetime(2024, 6, 4, 8)
    write("mail_attachments", [(i, i, sent, "Secondary CCFOT", f"Secondary Fill Status 0{i} Jun 2024_0YA.xlsx", 9)
                               for i in (1, 2)],
          "attachment_id long, message_id long, sent_at timestamp_ntz, subject string, file_name string, size_bytes long")
    write("fill_sheet_rows", [(i, "Town", "Soap", Decimal(10), Decimal(5)) for i in (1, 2)],
          "attachment_id long, local_sales_region_4 string, pack_size string, cs decimal(18,2), cs_1 decimal(18,2)")
    write("rpl_sheet_rows", [], "attachment_id long, report_date string, town string, basepack string, "
                                "proposed_qty decimal(18,2), norm_qty decimal(18,2), stock_on_hand decimal(18,2)")
    write("town_sku_targets", [(dt.date(2024, 6, 1), "Home", "Town", "Soap", Decimal(20), Decimal(3))], TARGET)
    return str(tmp_path)


def test_later_targets_leave_the_default_month(spark, folder):
    before = trends.sccf_trend(spark, folder).collect()
    spark.createDataFrame([(dt.date(2024, 7, 1), "Home", "Town", "Soap", Decimal(1), Decimal(1))], TARGET) \
        .write.mode("append").parquet(f"{folder}/town_sku_targets.parquet")
    assert before and trends.sccf_trend(spark, folder).collect() == before
