import pytest

from settlecast.plans import baseline as bl
from tests.oracle import assert_same
from tests.test_ingest import folders

CASES = [
    (bl.drift_forecast, bl.DRIFT_FORECAST_SQL),
    (bl.rate_spine, bl.RATE_SPINE_SQL),
    (bl.naive_forecast_errors, bl.DRIFT_BACKTEST_ERRORS_SQL),
    (bl.forecast_error_summary, bl.ERROR_SUMMARY_SQL),
    (bl.backtest_horizon_errors, bl.HORIZON_ERRORS_SQL),
    (bl.direct_estimate_baseline, bl.DIRECT_ESTIMATE_SQL),
    (bl.holdout_metrics, bl.HOLDOUT_METRICS_SQL),
    (bl.imputed_share_check, bl.IMPUTED_SHARE_SQL),
    (bl.feature_revenue_correlation, bl.FEATURE_CORRELATION_SQL),
    (bl.reconcile_estimates, bl.RECONCILED_STANDIN_SQL),
    (bl.baseline_revenue_report, bl.BASELINE_REPORT_SQL),
    (bl.estimated_daily_totals, bl.DAILY_TOTALS_SQL),
    (bl.baseline_nowcast_accuracy, bl.NOWCAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, job, sql):
    for folder in folders(data_root):
        assert_same(job(spark, folder), folder, sql)


def test_report_is_newest_first(spark, small):
    dates = [r.date for r in bl.baseline_revenue_report(spark, small).collect()]
    assert dates == sorted(dates, reverse=True)


def test_errors_are_ordered_by_mae_with_nulls_last(spark, small):
    maes = [r.mae for r in bl.naive_forecast_errors(spark, small).collect()]
    present = [m for m in maes if m is not None]
    assert present == sorted(present) and maes[:len(present)] == present


def test_spine_keys_are_unique(spark, small):
    spine = bl.rate_spine(spark, small)
    assert spine.count() == spine.select("publisher_name", "date").distinct().count()
