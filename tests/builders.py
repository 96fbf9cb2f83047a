"""Small hand-built inputs for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from settlecast.sources.tables import (
    DAILY_METRICS_SCHEMA, EXCHANGE_RATES_SCHEMA, PUBLISHER_PROFILE_SCHEMA, REVENUE_SHARE_SCHEMA, Tables,
)

LOADED = dt.datetime(2026, 6, 30, 12, 0, tzinfo=dt.timezone.utc)


def metric_row(publisher, day, views=10000, revenue=30.0, loaded_at=LOADED, young=100, buckets=(10, 20, 100, 50, 5),
               time_viewed=5000, impressions=100):
    b = list(buckets)
    b[2] = young
    return (day, publisher, views, revenue, impressions, time_viewed, *b, loaded_at)


def tables_from(spark, metrics, profile=(), share=(), rates=()):
    frames = {
        "daily_metrics": spark.createDataFrame(list(metrics), DAILY_METRICS_SCHEMA),
        "publisher_profile": spark.createDataFrame(list(profile), PUBLISHER_PROFILE_SCHEMA),
        "revenue_share": spark.createDataFrame(list(share), REVENUE_SHARE_SCHEMA),
        "exchange_rates": spark.createDataFrame(list(rates), EXCHANGE_RATES_SCHEMA),
    }
    return Tables(spark, frames=frames)


def series_rows(publisher, start, values, views=10000):
    """Metric rows whose guarded rate equals ``values`` (None gives an invalid day)."""
    rows = []
    for i, v in enumerate(values):
        day = start + dt.timedelta(days=i)
        revenue = None if v is None else float(v) * views / 10000 / 0.5
        rows.append(metric_row(publisher, day, views=views, revenue=revenue))
    return rows
