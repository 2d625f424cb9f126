"""Stored reports, incremental fact tables and the streaming refresh under reruns and restarts."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import normalized
from supplygrid.plans import frames, ingest, jobs
from supplygrid.streaming import incremental
from supplygrid.operators.kpi import  SCCF
from supplygrid.sources.tables import Tables

MAIL = ("attachment_id bigint, message_id bigint, sent_at timestamp_ntz, subject string, "
        "file_name string, size_bytes bigint")
FILL = "attachment_id bigint, local_sales_region_4 string, pack_size string, cs decimal(18,2), cs_1 decimal(18,2)"
RPL = ("attachment_id bigint, report_date string, town string, basepack string, proposed_qty decimal(18,2), "
       "norm_qty decimal(18,2), stock_on_hand decimal(18,2)")
TARGETS = ("target_month date, category string, town_name string, sku_name string, "
           "allocation_cs decimal(18,2), tgt_tp_cr decimal(28,10)")


def ts(day, hour=9):
    return dt.datetime(2024, 6, day, hour)


def write_folder(spark, path, mail_rows, fill_rows):
    """A tiny reporting folder; every value is made up for the test."""
    spark.createDataFrame(mail_rows, MAIL).write.parquet(f"{path}/mail_attachments.parquet")
    spark.createDataFrame(
        [(a, t, b, Decimal(o), Decimal(i)) for a, t, b, o, i in fill_rows], FILL
    ).write.parquet(f"{path}/fill_sheet_rows.parquet")
    spark.createDataFrame([], RPL).write.parquet(f"{path}/rpl_sheet_rows.parquet")
    spark.createDataFrame(
        [(dt.date(2024, 6, 1), "HAIR", "ALPHA", "P1", Decimal(100), Decimal(3)),
         (dt.date(2024, 6, 1), "HAIR", "BETA", "P1", Decimal(50), Decimal(1))], TARGETS
    ).write.parquet(f"{path}/town_sku_targets.parquet")


FIRST_MAIL = [
    (1, 1, ts(4), "Secondary CCFOT 03 Jun 2024", "Secondary Fill Status 03 Jun 2024_AAA.xlsx", 10),
    (2, 2, ts(5), "Secondary CCFOT 04 Jun 2024", "Secondary Fill Status 04 Jun 2024_AAA.xlsx", 10),
    (3, 2, ts(5), "Secondary CCFOT 04 Jun 2024", "logo.png", 10),
]
FIRST_LINES = [(1, "alpha", "p1", 10, 9), (1, "BETA", "P1", 10, 5), (2, "ALPHA", "P1", 20, 10)]
# A revised copy of the 3 June sheet, mailed again later under the same name.
RESENT_MAIL = FIRST_MAIL + [
    (4, 4, ts(6), "RE: Secondary CCFOT 03 Jun 2024 Revised", "Secondary Fill Status 03 Jun 2024_AAA.xlsx", 10)]
RESENT_LINES = FIRST_LINES + [(4, "ALPHA", "P1", 10, 2), (4, "BETA", "P1", 10, 5)]


@pytest.fixture()
def folders(spark, tmp_path):
    before, after = str(tmp_path / "before"), str(tmp_path / "after")
    write_folder(spark, before, FIRST_MAIL, FIRST_LINES)
    write_folder(spark, after, RESENT_MAIL, RESENT_LINES)
    return before, after, str(tmp_path / "store")


def frame_rows(rs, period):
    df = rs.read("sccf", "frames").where(F.col("period") == period)
    return {(r["basepack"], r["town"]): r["inv_qty"] for r in df.collect()}


def test_replayed_month_matches_single_run(spark, folders):
    _, after, store = folders
    days = [dt.date(2024, 6, d) for d in range(1, 8)]
    rs = jobs.replay_daily_runs(spark, after, SCCF, days, store)
    rolling = rs.read("sccf", "frames").where(F.length("period") != 10).drop("month", "below")
    fresh = frames.period_frames(spark, after, SCCF, dt.date(2024, 6, 7))
    fresh = frames.typed(fresh.where(F.length("period") != 10).select(*rolling.columns))
    assert normalized(rolling.collect()) == normalized(fresh.collect())
    # 3 June was first stored from the original copy (run of 4 June) and kept.
    assert frame_rows(rs, "2024-06-03")[("P1", "ALPHA")] == Decimal("9.00")


def test_fill_facts_merge_is_batch_independent(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    tables = Tables(spark, folder)
    expected = normalized(ingest.load_fulfilment(spark, folder, out=str(tmp_path / "direct")).collect())
    weekly = [dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(1, 29)]
    for name, bounds in [("fortnightly", weekly[1::2] + [None]), ("once", [None])]:
        table, prev = incremental.fill_fact_table(spark, str(tmp_path / name)), None
        for b in bounds:
            table.merge(tables, prev, b)
            prev = b
        assert normalized(table.facts().collect()) == expected


def test_replayed_batch_counts_once(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    tables = Tables(spark, folder)
    table = incremental.replenishment_fact_table(spark, str(tmp_path / "rpl"))
    prev = None
    for i, b in enumerate([dt.datetime(2024, m, 1) for m in (3, 5, 6)] + [None]):
        table.merge(tables, prev, b)
        if i == 2:
            table.merge(tables, prev, b)  # the same batch again
        prev = b
    expected = ingest.load_replenishment(spark, folder, out=str(tmp_path / "direct"))
    assert normalized(table.facts().select(*expected.columns).collect()) == normalized(expected.collect())


def test_load_stopped_before_its_log_entry_is_made_up_for(spark, folders, monkeypatch):
    before, after, curated = folders
    table = incremental.fill_fact_table(spark, curated)
    log = incremental.IncrementalFacts.log

    def stop(*args):
        raise RuntimeError("stopped")

    for folder, lines in ((before, 3), (after, 3)):
        known = table.facts().count()
        monkeypatch.setattr(incremental.IncrementalFacts, "log", stop)
        with pytest.raises(RuntimeError):
            table.merge(Tables(spark, folder))
        assert table.facts().count() == known
        monkeypatch.setattr(incremental.IncrementalFacts, "log", log)
        table.merge(Tables(spark, folder))
        assert table.facts().count() == lines
    assert {r["attachment_id"] for r in table.facts().collect()} == {2, 4}


def test_resent_sheet_without_lines_clears_its_day(spark, tmp_path):
    before, after = str(tmp_path / "before"), str(tmp_path / "after")
    write_folder(spark, before, FIRST_MAIL, FIRST_LINES)
    write_folder(spark, after, RESENT_MAIL, FIRST_LINES)
    for folder, days in ((before, {3, 4}), (after, {4})):
        facts = incremental.upsert_fill_facts(spark, folder, str(tmp_path / "curated"))
        assert {r["day"].day for r in facts.collect()} == days


def test_one_plan_backfill_equals_daily_reruns(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    days = [dt.date(2024, 6, d) for d in range(1, 31)]
    looped = jobs.replay_daily_runs(spark, folder, SCCF, days, str(tmp_path / "loop"))
    daily = F.length("period") == 10
    want = looped.read("sccf", "frames").where(daily).drop("below", "month")
    got = jobs.refresh_daily_store(spark, folder, store=str(tmp_path / "plan"))
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())
    rolling = jobs.replace_rolling_reports(spark, folder, store=str(tmp_path / "plan2"))
    want_rolling = looped.read("sccf", "frames").where(~daily).drop("below", "month")
    assert normalized(rolling.select(*want_rolling.columns).collect()) == normalized(want_rolling.collect())
