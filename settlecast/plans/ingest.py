"""Jobs over the delivery log and the current state it implies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.functions.rates import AS_OF, days_before, lagged_window
from settlecast.operators import deliveries as dl
from settlecast.operators import metrics as mt
from settlecast.operators.report import join_key_audit as audit_keys
from settlecast.plans.common import (
    CURRENT_STATE_CTE, KNOWN_AT, MATURE_AUDIENCE_SQL, shared_state, state, store_for, tables,
)


def metrics_ingest(spark: SparkSession, source, store=None, write: bool = True) -> DataFrame:
    """Current state of the delivery log, replacing the stored table whole."""
    out = dl.ingest(tables(spark, source).daily_metrics())
    if not write:
        return out
    return store_for(spark, source, store=store).replace_table(out, "current_metrics")


CURRENT_METRICS_WITH_DELIVERIES_SQL = f"""
WITH {CURRENT_STATE_CTE},
counts AS (SELECT date, publisher_name, count(DISTINCT loaded_at) AS deliveries
           FROM daily_metrics GROUP BY date, publisher_name)
SELECT c.*, n.deliveries FROM current_state c JOIN counts n USING (date, publisher_name)
"""


def metrics_as_known_at(spark: SparkSession, source, known_at: dt.datetime = KNOWN_AT) -> DataFrame:
    """The current state as it was known at ``known_at``, for honest replays."""
    return dl.as_known_at(tables(spark, source).daily_metrics(), known_at)


METRICS_KNOWN_AT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY date, publisher_name ORDER BY loaded_at DESC) AS rn
  FROM daily_metrics WHERE loaded_at < TIMESTAMPTZ '2026-06-20 09:00:00+00')
WHERE rn = 1
"""


def metrics_quality_checks(spark: SparkSession, source) -> DataFrame:
    return dl.quality_profile(tables(spark, source).daily_metrics())


DELIVERY_QUALITY_SQL = f"""
WITH {CURRENT_STATE_CTE},
per_day AS (
  SELECT publisher_name, date, count(*) AS deliveries, count(DISTINCT loaded_at) AS distinct_rows
  FROM daily_metrics GROUP BY publisher_name, date)
SELECT p.publisher_name,
       sum(p.deliveries) AS deliveries,
       sum(p.deliveries) - sum(p.distinct_rows) AS repeated_rows,
       count(*) AS publisher_days,
       date_diff('day', min(p.date), max(p.date)) + 1 - count(*) AS missing_days,
       count(*) FILTER (WHERE c.topsnap_views = 0) AS zero_view_days,
       count(*) FILTER (WHERE c.topsnap_views IS NULL) AS null_view_days,
       count(*) FILTER (WHERE c.revenue_cad < 0) AS negative_revenue_days,
       count(*) FILTER (WHERE c.demo_age_25_to_34 = 0) AS zero_young_days,
       count(*) FILTER (WHERE c.demo_age_18_to_17 IS NULL OR c.demo_age_18_to_24 IS NULL
                        OR c.demo_age_25_to_34 IS NULL OR c.demo_age_35_plus IS NULL
                        OR c.demo_age_unknown IS NULL) AS null_demo_days
FROM per_day p JOIN current_state c USING (publisher_name, date)
GROUP BY p.publisher_name
"""


def settlement_lag_profile(spark: SparkSession, source, lag: int = 3) -> DataFrame:
    return dl.settlement_lag_profile(tables(spark, source).daily_metrics(), lag)


SETTLEMENT_LAG_SQL = """
WITH per_day AS (
  SELECT publisher_name, date,
         min(loaded_at) FILTER (WHERE revenue_cad IS NOT NULL AND revenue_cad <> 0) AS settled_at
  FROM daily_metrics GROUP BY publisher_name, date),
lagged AS (
  SELECT *, date_diff('day', date, CAST(timezone('UTC', settled_at) AS DATE)) AS lag_days FROM per_day)
SELECT publisher_name, count(*) AS publisher_days, count(settled_at) AS settled_days,
       avg(lag_days) AS mean_lag_days, CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 3) AS days_over_3
FROM lagged GROUP BY publisher_name
"""


def revenue_restatements(spark: SparkSession, source) -> DataFrame:
    return dl.restatements(tables(spark, source).daily_metrics())


RESTATEMENTS_SQL = """
WITH s AS (SELECT * FROM daily_metrics WHERE revenue_cad IS NOT NULL AND revenue_cad <> 0),
k AS (
  SELECT date, publisher_name,
         arg_min(revenue_cad, loaded_at) AS first_revenue_cad,
         arg_max(revenue_cad, loaded_at) AS last_revenue_cad,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM s GROUP BY date, publisher_name)
SELECT *, last_revenue_cad - first_revenue_cad AS change_cad
FROM k WHERE first_revenue_cad <> last_revenue_cad
"""


def overdue_settlement_rows(state_df: DataFrame, as_of=AS_OF, lag: int = 3) -> DataFrame:
    """Current rows older than the settlement lag whose revenue is NULL or 0."""
    origin = days_before(as_of, lag)
    return (state_df.where(lagged_window("date", as_of, lag)
                           & (F.col("revenue_cad").isNull() | (F.col("revenue_cad") == 0)))
            .select("publisher_name", "date", "revenue_cad", "loaded_at",
                    F.datediff(origin, F.col("date")).cast("int").alias("days_overdue")))


OVERDUE_SETTLEMENT_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT publisher_name, date, revenue_cad, loaded_at,
       CAST(date_diff('day', date, DATE '2026-06-28') AS INTEGER) AS days_overdue
FROM current_state
WHERE date < DATE '2026-06-28' AND (revenue_cad IS NULL OR revenue_cad = 0)
"""


def daily_rates(spark: SparkSession, source) -> DataFrame:
    return mt.daily_rates(state(spark, source))


RATES_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT date, publisher_name, revenue_cad * 0.5 AS post_snap_revenue_cad,
       CASE WHEN topsnap_views > 0 AND revenue_cad > 0 THEN revenue_cad * 0.5 / topsnap_views * 10000 END AS tvv_guarded,
       CASE WHEN topsnap_views <> 0 THEN revenue_cad * 0.5 / topsnap_views * 10000 END AS tvv_plain,
       {MATURE_AUDIENCE_SQL} AS mature_audience
FROM current_state
"""


def guarded_rate_series(spark: SparkSession, source, as_of=AS_OF, lag: int = 3, days: int = 120) -> DataFrame:
    return mt.rate_series(state(spark, source), as_of, lag, days)


GUARDED_RATE_SERIES_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT date, publisher_name,
       CASE WHEN topsnap_views > 0 AND revenue_cad > 0 THEN revenue_cad * 0.5 / topsnap_views * 10000 END AS tvv
FROM current_state
WHERE date >= DATE '2026-07-01' - 123 AND date < DATE '2026-07-01' - 3
"""


def regression_training_rows(spark: SparkSession, source, as_of=AS_OF, lag: int = 3, days: int = 60) -> DataFrame:
    return mt.training_rows(state(spark, source), as_of, lag, days)


TRAINING_ROWS_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT date, publisher_name, topsnap_views, demo_age_25_to_34,
       revenue_cad * 0.5 AS post_snap_revenue_cad, total_time_viewed,
       {MATURE_AUDIENCE_SQL} AS mature_audience,
       revenue_cad * 0.5 / topsnap_views * 10000 AS tvv
FROM current_state
WHERE date >= DATE '2026-07-01' - 63 AND date < DATE '2026-07-01' - 3
  AND topsnap_views > 0 AND demo_age_25_to_34 > 0 AND revenue_cad > 0
"""


def enriched_frame(spark: SparkSession, source, state_df: DataFrame | None = None) -> DataFrame:
    t = tables(spark, source)
    st = state_df if state_df is not None else state(spark, source)
    return mt.enriched(st, t.publisher_profile(), t.revenue_share(), t.exchange_rates())


def enriched_daily_metrics(spark: SparkSession, source) -> DataFrame:
    return enriched_frame(spark, source)


ENRICHED_SQL_BODY = f"""
  SELECT s.date, s.publisher_name, s.topsnap_views, s.demo_age_25_to_34,
         s.revenue_cad * 0.5 AS post_snap_revenue_cad, s.total_time_viewed,
         {MATURE_AUDIENCE_SQL} AS mature_audience,
         p.general_show_split, r.net_proceeds, r.net_proceeds * x.cad AS net_proceeds_cad
  FROM current_state s
  LEFT JOIN publisher_profile p ON s.publisher_name = p.publisher_name
  LEFT JOIN revenue_share r ON s.date = r.date AND s.publisher_name = r.page_name
  LEFT JOIN exchange_rates x ON s.date = x.date
  WHERE s.topsnap_views > 0 AND s.demo_age_25_to_34 > 0
"""

ENRICHED_METRICS_SQL = f"WITH {CURRENT_STATE_CTE}\n{ENRICHED_SQL_BODY}"


def join_key_audit(spark: SparkSession, source, as_of=AS_OF, lag: int = 3) -> DataFrame:
    t = tables(spark, source)
    return audit_keys(shared_state(spark, source), t.daily_metrics(), t.publisher_profile(), t.revenue_share(),
                      t.exchange_rates(), as_of, lag)


JOIN_KEY_AUDIT_SQL = f"""
WITH {CURRENT_STATE_CTE},
names AS (SELECT DISTINCT publisher_name FROM current_state)
SELECT 'publishers_without_profile' AS check_name,
       (SELECT count(*) FROM names WHERE publisher_name NOT IN (SELECT publisher_name FROM publisher_profile)) AS value
UNION ALL
SELECT 'profiles_without_metrics',
       (SELECT count(DISTINCT publisher_name) FROM publisher_profile
        WHERE publisher_name NOT IN (SELECT publisher_name FROM daily_metrics))
UNION ALL
SELECT 'share_repeated_keys',
       (SELECT count(*) FROM (SELECT date, page_name FROM revenue_share GROUP BY ALL HAVING count(*) > 1))
UNION ALL
SELECT 'share_rows_unmatched',
       (SELECT count(*) FROM revenue_share r WHERE NOT EXISTS (
          SELECT 1 FROM current_state c WHERE c.date = r.date AND c.publisher_name = r.page_name))
UNION ALL
SELECT 'settled_days_without_share',
       (SELECT count(*) FROM current_state c WHERE c.date < DATE '2026-06-28' AND NOT EXISTS (
          SELECT 1 FROM revenue_share r WHERE c.date = r.date AND c.publisher_name = r.page_name))
UNION ALL
SELECT 'days_without_rate',
       (SELECT count(*) FROM (SELECT DISTINCT date FROM daily_metrics) d WHERE NOT EXISTS (
          SELECT 1 FROM exchange_rates x WHERE x.date = d.date AND x.cad IS NOT NULL))
"""


def approx_rate_percentiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each publisher's guarded rate.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    summaries map-side, so a publisher of any size costs the same memory; its
    rank error is at most ``1 / accuracy`` of the group size.
    """
    rates = mt.daily_rates(state(spark, source)).where(F.col("tvv_guarded").isNotNull())
    q = F.percentile_approx("tvv_guarded", [0.05, 0.5, 0.95], accuracy)
    return (rates.groupBy("publisher_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("publisher_name", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def series_coverage(spark: SparkSession, source, as_of=AS_OF, lag: int = 3, days: int = 120) -> DataFrame:
    series = mt.rate_series(state(spark, source), as_of, lag, days)
    valid = F.when(F.col("tvv").isNotNull(), F.col("date"))
    return (series.groupBy("publisher_name").agg(
        F.count(F.lit(1)).alias("window_rows"), F.count("tvv").alias("valid_points"),
        F.min(valid).alias("first_valid_date"), F.max(valid).alias("last_valid_date"))
        .withColumn("stops_early", F.col("last_valid_date") < days_before(as_of, lag + 1)))


SERIES_COVERAGE_SQL = f"""
WITH {CURRENT_STATE_CTE},
s AS (SELECT date, publisher_name,
             CASE WHEN topsnap_views > 0 AND revenue_cad > 0 THEN revenue_cad * 0.5 / topsnap_views * 10000 END AS tvv
      FROM current_state WHERE date >= DATE '2026-07-01' - 123 AND date < DATE '2026-07-01' - 3)
SELECT publisher_name, count(*) AS window_rows, count(tvv) AS valid_points,
       min(date) FILTER (WHERE tvv IS NOT NULL) AS first_valid_date,
       max(date) FILTER (WHERE tvv IS NOT NULL) AS last_valid_date,
       max(date) FILTER (WHERE tvv IS NOT NULL) < DATE '2026-06-27' AS stops_early
FROM s GROUP BY publisher_name
"""
