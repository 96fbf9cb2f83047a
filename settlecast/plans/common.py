"""Shared plumbing for the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.functions.rates import AS_OF
from settlecast.operators.deliveries import current_state
from settlecast.sources.store import Store
from settlecast.sources.tables import Tables

EXCLUDED = ("Evergreen Daily Network",)   # publisher kept out of the third reconciliation arm
KNOWN_AT = dt.datetime(2026, 6, 20, 9, 0, tzinfo=dt.timezone.utc)   # default replay instant


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value or AS_OF


def tables(spark: SparkSession, source) -> Tables:
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)


def state(spark: SparkSession, source) -> DataFrame:
    return current_state(tables(spark, source).daily_metrics())


def shared_state(spark: SparkSession, source, store: Store | None = None, since: dt.date | None = None,
                 values: list[str] | None = None) -> DataFrame:
    """The current state computed once and checkpointed, for jobs that read
    it several times.

    Column pruning gives each consumer of a lazy state a different
    aggregate, so Spark could not reuse the shuffle and would scan and
    aggregate the delivery log once per consumer.  The checkpoint goes to the
    session's checkpoint folder (one is named under the store only when the
    session has none) and also cuts the lineage.  ``since`` and ``values``
    limit it to the days and columns that the job reads.
    """
    if store is None:
        store = Store.for_source(spark, source.name if isinstance(source, Tables) else source)
    store.ensure_checkpoint_dir()
    log = tables(spark, source).daily_metrics()
    if since is not None:
        log = log.where(F.col("date") >= F.lit(since))
    return current_state(log, values=values).checkpoint(eager=True)


def store_for(spark: SparkSession, source, as_of=None, store: Store | None = None) -> Store:
    """The given store, or the one of the source; with ``as_of`` the part of it for that day."""
    if store is None:
        store = Store.for_source(spark, source.name if isinstance(source, Tables) else source)
    return store if as_of is None else store.for_day(as_date(as_of))


# The current state written for DuckDB: one row per key, the latest delivery.
CURRENT_STATE_CTE = """current_state AS (
  SELECT date, publisher_name, topsnap_views, revenue_cad, sold_impressions, total_time_viewed,
         demo_age_18_to_17, demo_age_18_to_24, demo_age_25_to_34, demo_age_35_plus,
         demo_age_unknown, loaded_at
  FROM daily_metrics
  QUALIFY row_number() OVER (PARTITION BY date, publisher_name ORDER BY loaded_at DESC) = 1
)"""

# Exact half-up share of the two mature buckets, in integer arithmetic.
MATURE_AUDIENCE_SQL = """CASE WHEN (demo_age_18_to_17 + demo_age_18_to_24 + demo_age_25_to_34 + demo_age_35_plus + demo_age_unknown) <> 0
       THEN ((20000 * (demo_age_25_to_34 + demo_age_35_plus)
              + (demo_age_18_to_17 + demo_age_18_to_24 + demo_age_25_to_34 + demo_age_35_plus + demo_age_unknown))
             // (2 * (demo_age_18_to_17 + demo_age_18_to_24 + demo_age_25_to_34 + demo_age_35_plus + demo_age_unknown)))
            / CAST(10000 AS DOUBLE) END"""
