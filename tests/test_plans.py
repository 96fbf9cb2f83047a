"""Physical-plan checks for the properties the jobs rely on at scale."""

import datetime as dt
import os
from settlecast.operators import metrics as mt
from settlecast.plans import baseline
from settlecast.plans.common import state

AS_OF = dt.date(2026, 7, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bounds_and_columns_reach_the_scan(spark, small):
    plan = _plan(mt.rate_series(state(spark, small), AS_OF, 3, 120))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(date,2026-02-28)" in scan and "LessThan(date,2026-06-28)" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "demo_age" not in read_schema and "sold_impressions" not in read_schema


def test_current_state_combines_map_side(spark, small):
    plan = _plan(state(spark, small))
    assert "partial_max_by" in plan and "SortAggregate" not in plan


def test_report_reads_the_delivery_log_once(spark, small):
    plan = _plan(baseline.baseline_revenue_report(spark, small))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and
             os.path.join(small, "daily_metrics.parquet") in line]
    assert len(scans) == 0, "the checkpointed state replaces every scan of the log"
