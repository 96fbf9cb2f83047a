import os

import pytest

from settlecast.plans import ingest
from tests.oracle import assert_same

CASES = [
    (lambda s, d: ingest.metrics_ingest(s, d, write=False), ingest.CURRENT_METRICS_WITH_DELIVERIES_SQL),
    (ingest.metrics_as_known_at, ingest.METRICS_KNOWN_AT_SQL),
    (ingest.metrics_quality_checks, ingest.DELIVERY_QUALITY_SQL),
    (ingest.settlement_lag_profile, ingest.SETTLEMENT_LAG_SQL),
    (ingest.revenue_restatements, ingest.RESTATEMENTS_SQL),
    (lambda s, d: ingest.overdue_settlement_rows(ingest.state(s, d)), ingest.OVERDUE_SETTLEMENT_SQL),
    (ingest.daily_rates, ingest.RATES_SQL),
    (ingest.guarded_rate_series, ingest.GUARDED_RATE_SERIES_SQL),
    (ingest.regression_training_rows, ingest.TRAINING_ROWS_SQL),
    (ingest.enriched_daily_metrics, ingest.ENRICHED_METRICS_SQL),
    (ingest.join_key_audit, ingest.JOIN_KEY_AUDIT_SQL),
    (ingest.series_coverage, ingest.SERIES_COVERAGE_SQL),
]


def folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(os.path.normpath(data_root)), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1][:0] or str(i) for i, c in enumerate(CASES)])
def test_matches_duckdb(spark, data_root, job, sql):
    for folder in folders(data_root):
        assert_same(job(spark, folder), folder, sql)
