"""Laws of the stock transfer plan, and lines that the scan skips (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplygrid.functions import month_end
from supplygrid.plans import supply
from supplygrid.sources.facts import load_fulfilment
from supplygrid.sources.joins import join_attachments
from supplygrid.sources.tables import MissingColumnError, Tables, conform


def test_transfers_meet_all_needs_that_stock_allows(spark, monkeypatch):
    rnd, day, rows, over = random.Random(1), dt.date(2024, 6, 5), [], defaultdict(dict)
    for product in range(12):
        for town in range(rnd.choice([1, 2, 9, 30])):
            stock, norm = (Decimal(rnd.choice([0, 5, 10, rnd.randrange(9999)])) / 100 for _ in "ab")
            rows += [(day, f"P{product}", f"T{town} ", stock, norm), (day - dt.timedelta(days=1), f"P{product}", f"T{town}", Decimal(999), Decimal(1))]
            over[f"P{product}"][f"T{town}"] = stock - norm
    rows += [(day, None, "T1", Decimal(5), Decimal(1)), (day, "P1", " ", Decimal(5), Decimal(1)), (day, "P1", "T1", None, Decimal(1))]
    facts = spark.createDataFrame(rows, "day date, basepack string, town string, stock decimal(18,2), norm_qty decimal(18,2)")
    monkeypatch.setattr(supply, "rpl_facts", lambda *args: facts)
    plan = defaultdict(list)
    for r in supply.stock_transfer_plan(spark, "").collect():
        plan[r["basepack"]].append(r)
    for product, towns in over.items():
        spare, need = ({t: abs(v) for t, v in towns.items() if v * sign > 0} for sign in (1, -1))
        gives, gets = defaultdict(Decimal), defaultdict(Decimal)
        for r in plan[product]:
            assert r["qty"] > 0 and (r["from_spare"], r["to_need"]) == (spare[r["from_town"]], need[r["to_town"]])
            gives[r["from_town"]] += r["qty"]
            gets[r["to_town"]] += r["qty"]
        assert all(q <= spare[t] for t, q in gives.items()) and all(q <= need[t] for t, q in gets.items())
        assert sum(gives.values()) == min(sum(spare.values()), sum(need.values()))
        assert not plan[product] or len(plan[product]) < len(gives) + len(gets)


@pytest.mark.parametrize("end", [dt.date(2024, 4, 20), dt.date(2024, 6, 20)])
def test_outlook_beats_the_month_so_far(spark, sf001, end):
    rows = {(r["basepack"], r["town"]): r for r in supply.month_end_outlook(spark, sf001, end).collect()}
    facts = load_fulfilment(Tables(spark, sf001), end.replace(day=1), month_end(end))
    actual = {(r["basepack"], r["town"]): float(r["q"] or 0) for r in facts.groupBy("basepack", "town").agg(F.sum("inv_qty").alias("q")).collect()}

    def error(guess) -> float:
        return sum((guess(r) - actual.get(cell, 0.0)) ** 2 for cell, r in rows.items())

    so_far = error(lambda r: float(r["inv_to_date"]) * month_end(end).day / end.day)
    assert rows and error(lambda r: r["expected_inv"]) <= 0.9 * so_far


def test_scan_gets_the_range_of_chosen_sheets(spark, tmp_path):
    spark.range(1000).withColumnRenamed("id", "attachment_id").write.parquet(f"{tmp_path}/lines")
    lines, chosen = spark.read.parquet(f"{tmp_path}/lines"), spark.createDataFrame([(7,), (9,), (None,)], "attachment_id long")
    for limit in (10, 0):  # broadcast, and sorted on both sides
        joined = join_attachments(lines, chosen, max_rows=limit)
        assert sorted(r[0] for r in joined.collect()) == [7, 9]
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(attachment_id,7), LessThanOrEqual(attachment_id,9)" in plan
    assert join_attachments(lines, chosen.limit(0)).count() == 0


def test_missing_source_column_is_named(spark):
    with pytest.raises(MissingColumnError, match="cs_1"):
        conform(spark.range(1).toDF("cs"), ["cs", "cs_1"], "fill_sheet_rows")
