"""Plan shape: the frame plans stay in the JVM, prune and push down, and do not grow with days."""

from __future__ import annotations

import datetime as dt

from supplygrid.operators import months
from supplygrid.operators.kpi import SCCF
from supplygrid.plans import frames, trends

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frames_and_trends_run_without_python(spark, sf001):
    for df in (frames.sccf_period_reports(spark, sf001), frames.qmix_matrix(spark, sf001),
               trends.sccf_trend(spark, sf001), trends.streak_alerts(spark, sf001),
               frames.town_kpi_scorecard(spark, sf001)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_scans_are_pruned_and_filtered(spark, sf001):
    from supplygrid.plans import ingest

    lag = plan_text(ingest.replenishment_arrival_lag(spark, sf001))
    rpl_scan = [line for line in lag.splitlines() if "rpl_sheet_rows" in line]
    assert rpl_scan and all("ReadSchema: struct<attachment_id:bigint,report_date:string>" in line for line in rpl_scan)
    matrix = plan_text(frames.sccf_matrix(spark, sf001))
    target_scans = [line for line in matrix.splitlines() if "town_sku_targets" in line]
    assert target_scans and all("EqualTo(target_month,2024-06-01)" in line for line in target_scans)


def test_period_count_does_not_add_jobs(spark, sf001):
    sc = spark.sparkContext

    def jobs_for(as_of):
        group = f"jobs-{as_of}"
        sc.setJobGroup(group, group)
        frames.period_frames(spark, sf001, SCCF, as_of).write.format("noop").mode("overwrite").save()
        sc.setJobGroup("", "")
        return len(sc.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(dt.date(2024, 6, 30)) <= jobs_for(dt.date(2024, 6, 5))  # 25 periods more


def test_target_sums_come_to_the_cells(spark, sf001):
    assert "FullOuter" not in plan_text(frames.period_frames(spark, sf001, SCCF))


def test_target_sums_of_all_months_come_to_the_cells(spark):
    daily = spark.createDataFrame([(dt.date(2024, 6, 1), "A", "T", 2, 1)], "day date, basepack string, town string, ord_qty long, inv_qty long")
    targets = spark.createDataFrame([(dt.date(2024, 6, 1), "C", "U", "B", 1, 1)],
                                    "target_month date, category string, town string, basepack string, tgt_cs long, tgt_cr long")
    rows = months.frames_of_months(daily, months.monthly_targets(targets), SCCF)
    assert "FullOuter" not in plan_text(rows)
    found = {(r["basepack"], r["town"]) for r in rows.where("period = '2024-06-MTD'").collect()}
    assert found == {("A", "T"), ("B", "unspecified"), ("unspecified", "U")}
