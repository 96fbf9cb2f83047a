"""Jobs built on the closed-form drift forecaster and the direct estimate.

They need no fitted model, so they double as a transparent baseline for the
ARIMA and forest path and as a fallback when fitting is not possible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.functions.rates import AS_OF, days_before, lagged_window, net_revenue
from settlecast.operators import deliveries as dl
from settlecast.operators import evaluation as ev
from settlecast.operators import metrics as mt
from settlecast.operators import report as rp
from settlecast.operators.drift import drift_forecast as drift_frame
from settlecast.plans.common import (
    CURRENT_STATE_CTE, EXCLUDED, KNOWN_AT, MATURE_AUDIENCE_SQL, as_date, shared_state, state, tables,
)
from settlecast.plans.ingest import ENRICHED_SQL_BODY, enriched_frame


def drift_forecast(spark: SparkSession, source, as_of=AS_OF, lag: int = 3, days: int = 120,
                   cap: int = 90, horizon: int = 3) -> DataFrame:
    return drift_frame(state(spark, source), as_of, lag, days, cap, horizon)


def drift_sql(lag: int, as_of: str = "2026-07-01", source: str = "current_state") -> str:
    return f"""drift_valid AS (
  SELECT publisher_name, date, revenue_cad * 0.5 / topsnap_views * 10000 AS tvv FROM {source}
  WHERE date >= DATE '{as_of}' - {lag + 120} AND date < DATE '{as_of}' - {lag}
    AND topsnap_views > 0 AND revenue_cad > 0),
drift_kept AS (
  SELECT * FROM drift_valid
  QUALIFY row_number() OVER (PARTITION BY publisher_name ORDER BY date DESC) <= 90),
drift_ends AS (
  SELECT publisher_name, max(date) AS l, arg_max(tvv, date) AS yl, min(date) AS f, arg_min(tvv, date) AS yf
  FROM drift_kept GROUP BY publisher_name),
drift AS (
  SELECT publisher_name, CAST(DATE '{as_of}' - {lag} + CAST(h AS INTEGER) AS DATE) AS forecast_date,
         yl + (CASE WHEN l > f THEN (yl - yf) / date_diff('day', f, l) ELSE 0.0 END)
              * date_diff('day', l, CAST(DATE '{as_of}' - {lag} + CAST(h AS INTEGER) AS DATE)) AS forecast_value
  FROM drift_ends, range(3) AS t(h))"""


DRIFT_FORECAST_SQL = f"WITH {CURRENT_STATE_CTE},\n{drift_sql(3)}\nSELECT * FROM drift"


def rate_spine_frame(spark: SparkSession, source, as_of=AS_OF, lag: int = 3, state_df=None) -> DataFrame:
    st = state_df if state_df is not None else shared_state(spark, source)
    fc = drift_frame(st, as_of, lag).select("publisher_name", F.col("forecast_date").alias("date"),
                                            F.col("forecast_value").alias("tvv"))
    return rp.rate_spine(fc, st, as_of, lag)


def rate_spine(spark: SparkSession, source, as_of=AS_OF, lag: int = 3) -> DataFrame:
    return rate_spine_frame(spark, source, as_of, lag)


SPINE_SQL_BODY = """spine AS (
  SELECT publisher_name, forecast_date AS date, forecast_value AS tvv, TRUE AS is_forecast FROM drift
  UNION ALL
  SELECT publisher_name, date, revenue_cad * 0.5 / topsnap_views * 10000, FALSE
  FROM current_state WHERE date < DATE '2026-06-28' AND topsnap_views > 0)"""

RATE_SPINE_SQL = f"WITH {CURRENT_STATE_CTE},\n{drift_sql(3)},\n{SPINE_SQL_BODY}\nSELECT * FROM spine"


def backtest_pairs(st: DataFrame, as_of=AS_OF, lag: int = 6, actual_lag: int = 3, actual_days: int = 27) -> DataFrame:
    """Drift forecasts for the held-out days left-joined to observed plain rates."""
    fc = drift_frame(st, as_of, lag)
    actual = mt.plain_rate_rows(st, as_of, actual_lag, actual_days).select(
        "publisher_name", F.col("date").alias("forecast_date"), F.col("tvv").alias("actual"))
    origin = days_before(as_of, lag)
    return (fc.join(actual, ["publisher_name", "forecast_date"], "left")
            .withColumn("horizon", (F.datediff("forecast_date", origin) + 1).cast("int")))


def recent_rates(spark: SparkSession, source, as_of=AS_OF, days: int = 126) -> DataFrame:
    """Views and revenue of the days that a backtest reads: the fit window and the lag before it."""
    return shared_state(spark, source, since=as_date(as_of) - dt.timedelta(days=days), values=["topsnap_views", "revenue_cad"])


def naive_forecast_frame(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    pairs = backtest_pairs(recent_rates(spark, source, as_of), as_of)
    return ev.forecast_errors(pairs)


def naive_forecast_errors(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    return naive_forecast_frame(spark, source, as_of).orderBy(F.col("mae").asc_nulls_last(), "publisher_name")


BACKTEST_PAIRS_SQL_BODY = """pairs AS (
  SELECT d.publisher_name, d.forecast_date, d.forecast_value,
         CASE WHEN c.topsnap_views <> 0 THEN c.revenue_cad * 0.5 / c.topsnap_views * 10000 END AS actual,
         CAST(date_diff('day', DATE '2026-06-25', d.forecast_date) + 1 AS INTEGER) AS horizon
  FROM drift d LEFT JOIN current_state c
    ON c.publisher_name = d.publisher_name AND c.date = d.forecast_date
   AND c.date >= DATE '2026-07-01' - 30 AND c.date < DATE '2026-07-01' - 3)"""

NAIVE_ERRORS_SQL_BODY = """errors AS (
  SELECT publisher_name, avg(abs(forecast_value - actual)) AS mae,
         avg((forecast_value - actual) * (forecast_value - actual)) AS mse,
         sqrt(avg((forecast_value - actual) * (forecast_value - actual))) AS rmse
  FROM pairs GROUP BY publisher_name)"""

DRIFT_BACKTEST_ERRORS_SQL = (f"WITH {CURRENT_STATE_CTE},\n{drift_sql(6)},\n{BACKTEST_PAIRS_SQL_BODY},\n"
                             f"{NAIVE_ERRORS_SQL_BODY}\nSELECT * FROM errors")


def forecast_error_summary(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    return ev.error_summary(naive_forecast_frame(spark, source, as_of))


ERROR_SUMMARY_SQL = (f"WITH {CURRENT_STATE_CTE},\n{drift_sql(6)},\n{BACKTEST_PAIRS_SQL_BODY},\n"
                     f"{NAIVE_ERRORS_SQL_BODY}\n"
                     "SELECT count(mae) AS publishers, avg(mae) AS mean_mae, median(mae) AS median_mae,\n"
                     "       avg(rmse) AS mean_rmse, median(rmse) AS median_rmse FROM errors WHERE mae IS NOT NULL")


def backtest_horizon_errors(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    return ev.horizon_errors(backtest_pairs(recent_rates(spark, source, as_of), as_of))


HORIZON_ERRORS_SQL = (f"WITH {CURRENT_STATE_CTE},\n{drift_sql(6)},\n{BACKTEST_PAIRS_SQL_BODY}\n"
                      "SELECT horizon, count(*) AS forecasts, count(actual) AS pairs_with_actual,\n"
                      "       avg(abs(forecast_value - actual)) AS mae,\n"
                      "       sqrt(avg((forecast_value - actual) * (forecast_value - actual))) AS rmse\n"
                      "FROM pairs GROUP BY horizon")


def direct_estimate_baseline(spark: SparkSession, source, as_of=AS_OF, lag: int = 3) -> DataFrame:
    st = recent_rates(spark, source, as_of)
    fc = drift_frame(st, as_of, lag).select("publisher_name", F.col("forecast_date").alias("date"),
                                            F.col("forecast_value").alias("forecast_tvv"))
    rows = st.where((F.col("date") >= days_before(as_of, lag)) & (F.col("date") < F.lit(as_date(as_of)))
                    & F.col("topsnap_views").isNotNull()).select("publisher_name", "date", "topsnap_views")
    return (rows.join(fc, ["publisher_name", "date"], "inner")
            .withColumn("direct_estimate_cad", rp.direct_prediction("forecast_tvv")))


DIRECT_ESTIMATE_SQL = f"""WITH {CURRENT_STATE_CTE},
{drift_sql(3)}
SELECT c.publisher_name, c.date, c.topsnap_views, d.forecast_value AS forecast_tvv,
       d.forecast_value * c.topsnap_views / 10000 AS direct_estimate_cad
FROM current_state c JOIN drift d ON c.publisher_name = d.publisher_name AND c.date = d.forecast_date
WHERE c.date >= DATE '2026-06-28' AND c.date < DATE '2026-07-01' AND c.topsnap_views IS NOT NULL"""


def holdout_metrics(spark: SparkSession, source, as_of=AS_OF, lag: int = 6, settle_lag: int = 3) -> DataFrame:
    """The direct estimate on the backtest days, scored against settled revenue."""
    st = recent_rates(spark, source, as_of)
    fc = drift_frame(st, as_of, lag).select("publisher_name", F.col("forecast_date").alias("date"),
                                            "forecast_value")
    rows = st.where(lagged_window("date", as_of, settle_lag, lag - settle_lag)
                    & mt.positive("topsnap_views", "revenue_cad"))
    scored = (rows.join(fc, ["publisher_name", "date"], "inner")
              .select(net_revenue().alias("y"), rp.direct_prediction("forecast_value").alias("p")))
    return ev.regression_metrics(scored, "y", "p").select(
        "rows", "mean_absolute_error", "mean_squared_error", "rmse", "r2_score")


HOLDOUT_METRICS_SQL = f"""WITH {CURRENT_STATE_CTE},
{drift_sql(6)},
scored AS (
  SELECT c.revenue_cad * 0.5 AS y, d.forecast_value * c.topsnap_views / 10000 AS p
  FROM current_state c JOIN drift d ON c.publisher_name = d.publisher_name AND c.date = d.forecast_date
  WHERE c.date >= DATE '2026-06-25' AND c.date < DATE '2026-06-28' AND c.topsnap_views > 0 AND c.revenue_cad > 0)
SELECT count(*) AS rows, avg(abs(p - y)) AS mean_absolute_error, avg((p - y) * (p - y)) AS mean_squared_error,
       sqrt(avg((p - y) * (p - y))) AS rmse,
       CASE WHEN sum((y - (SELECT avg(y) FROM scored)) * (y - (SELECT avg(y) FROM scored))) <> 0
            THEN 1 - sum((p - y) * (p - y)) / sum((y - (SELECT avg(y) FROM scored)) * (y - (SELECT avg(y) FROM scored))) END AS r2_score
FROM scored"""


def imputed_share_check(spark: SparkSession, source, as_of=AS_OF, limit: float = 0.05) -> DataFrame:
    return rp.imputed_share(rate_spine_frame(spark, source, as_of), limit)


IMPUTED_SHARE_SQL = f"""WITH {CURRENT_STATE_CTE},
{drift_sql(3)},
{SPINE_SQL_BODY}
SELECT publisher_name, count(*) AS spine_rows, count(*) FILTER (WHERE is_forecast) AS forecast_rows,
       CAST(count(*) FILTER (WHERE is_forecast) AS DOUBLE) / count(*) AS imputed_share,
       CAST(count(*) FILTER (WHERE is_forecast) AS DOUBLE) / count(*) <= 0.05 AS within_limit
FROM spine GROUP BY publisher_name"""

CORRELATION_FEATURES = ["topsnap_views", "demo_age_25_to_34", "total_time_viewed", "mature_audience", "tvv"]


def feature_revenue_correlation(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    rows = mt.training_rows(state(spark, source), as_of)
    return rp.feature_correlation(rows, CORRELATION_FEATURES)


def _correlation_sql() -> str:
    parts = []
    for f in CORRELATION_FEATURES:
        parts.append(
            f"SELECT '{f}' AS feature, CASE WHEN count(*) >= 2 AND var_pop(CAST({f} AS DOUBLE)) > 0 "
            f"AND var_pop(post_snap_revenue_cad) > 0 THEN corr(CAST({f} AS DOUBLE), post_snap_revenue_cad) END "
            f"AS correlation, count(*) AS rows FROM t WHERE {f} IS NOT NULL AND post_snap_revenue_cad IS NOT NULL")
    body = "\nUNION ALL\n".join(parts)
    return f"""WITH {CURRENT_STATE_CTE},
t AS (
  SELECT topsnap_views, demo_age_25_to_34, revenue_cad * 0.5 AS post_snap_revenue_cad, total_time_viewed,
         {MATURE_AUDIENCE_SQL} AS mature_audience, revenue_cad * 0.5 / topsnap_views * 10000 AS tvv
  FROM current_state
  WHERE date >= DATE '2026-07-01' - 63 AND date < DATE '2026-07-01' - 3
    AND topsnap_views > 0 AND demo_age_25_to_34 > 0 AND revenue_cad > 0)
{body}"""


FEATURE_CORRELATION_SQL = _correlation_sql()


def reconcile_estimates(spark: SparkSession, source, as_of=AS_OF, excluded=EXCLUDED,
                        views_per_unit: float = 2500.0) -> DataFrame:
    """The reconciliation rule over the enriched actuals with a fixed stand-in
    prediction (views / 2500) per row."""
    rows = enriched_frame(spark, source).select(
        "publisher_name", "date", F.col(mt.LABEL).alias("actual_ps_revenue_cad"),
        (F.col("topsnap_views") / F.lit(views_per_unit)).alias("predicted_post_snap_revenue_cad"),
        F.col("net_proceeds_cad").alias("actual_np_cad"), "general_show_split")
    out = rp.reconcile(rows, as_of, excluded=excluded)
    return out.select("publisher_name", "date", "actual_ps_revenue_cad", "predicted_post_snap_revenue_cad",
                      "estimated_revenue_cad", "actual_np_cad", "predicted_np_cad",
                      "estimated_net_proceeds_cad")


_RULE = """(date >= DATE '2026-06-28'
        OR date >= DATE '2026-06-24' AND actual_ps_revenue_cad <= 0
        OR actual_ps_revenue_cad <= 0 AND publisher_name NOT IN ('Evergreen Daily Network'))"""

RECONCILED_STANDIN_SQL = f"""WITH {CURRENT_STATE_CTE},
e AS ({ENRICHED_SQL_BODY}),
r AS (SELECT publisher_name, date, post_snap_revenue_cad AS actual_ps_revenue_cad,
             topsnap_views / 2500 AS predicted_post_snap_revenue_cad,
             net_proceeds_cad AS actual_np_cad, general_show_split FROM e)
SELECT publisher_name, date, actual_ps_revenue_cad, predicted_post_snap_revenue_cad,
       CASE WHEN {_RULE} THEN predicted_post_snap_revenue_cad ELSE actual_ps_revenue_cad END AS estimated_revenue_cad,
       actual_np_cad, predicted_post_snap_revenue_cad * general_show_split AS predicted_np_cad,
       CASE WHEN {_RULE} THEN predicted_post_snap_revenue_cad * general_show_split ELSE actual_np_cad END
         AS estimated_net_proceeds_cad
FROM r"""


def baseline_report_frame(spark: SparkSession, source, as_of=AS_OF, excluded=EXCLUDED, lag: int = 3) -> DataFrame:
    st = shared_state(spark, source)
    spine = rate_spine_frame(spark, source, as_of, lag, state_df=st)
    scored = rp.attach_actuals(spine, enriched_frame(spark, source, st))
    scored = scored.withColumn("predicted_post_snap_revenue_cad", rp.direct_prediction("tvv"))
    return rp.report_rows(scored, as_of, lag, excluded=excluded)


def baseline_revenue_report(spark: SparkSession, source, as_of=AS_OF, excluded=EXCLUDED) -> DataFrame:
    report = baseline_report_frame(spark, source, as_of, excluded)
    return report.orderBy(F.col("date").desc(), "publisher_name")


BASELINE_REPORT_SQL_BODY = f"""e AS ({ENRICHED_SQL_BODY}),
j AS (
  SELECT s.publisher_name, s.date, e.post_snap_revenue_cad AS actual_ps_revenue_cad,
         s.tvv * e.topsnap_views / 10000 AS predicted_post_snap_revenue_cad,
         e.net_proceeds_cad AS actual_np_cad, e.general_show_split, e.topsnap_views, s.tvv AS predicted_tvv
  FROM spine s LEFT JOIN e ON s.date = e.date AND s.publisher_name = e.publisher_name),
report AS (
  SELECT publisher_name, date, actual_ps_revenue_cad, predicted_post_snap_revenue_cad,
         CASE WHEN {_RULE} THEN predicted_post_snap_revenue_cad ELSE actual_ps_revenue_cad END AS estimated_revenue_cad,
         actual_np_cad, predicted_post_snap_revenue_cad * general_show_split AS predicted_np_cad,
         CASE WHEN {_RULE} THEN predicted_post_snap_revenue_cad * general_show_split ELSE actual_np_cad END
           AS estimated_net_proceeds_cad,
         topsnap_views, predicted_tvv,
         CASE WHEN topsnap_views <> 0 THEN actual_ps_revenue_cad / topsnap_views * 10000 END AS actual_tvv
  FROM j)"""

BASELINE_REPORT_SQL = (f"WITH {CURRENT_STATE_CTE},\n{drift_sql(3)},\n{SPINE_SQL_BODY},\n"
                       f"{BASELINE_REPORT_SQL_BODY}\nSELECT * FROM report")


def estimated_daily_totals(spark: SparkSession, source, as_of=AS_OF, excluded=EXCLUDED) -> DataFrame:
    return rp.daily_totals(baseline_report_frame(spark, source, as_of, excluded))


DAILY_TOTALS_SQL = (f"WITH {CURRENT_STATE_CTE},\n{drift_sql(3)},\n{SPINE_SQL_BODY},\n"
                    f"{BASELINE_REPORT_SQL_BODY}\n"
                    "SELECT date, count(*) AS rows, count(DISTINCT publisher_name) AS publishers,\n"
                    "       sum(estimated_revenue_cad) AS total_estimated_revenue_cad,\n"
                    "       sum(actual_ps_revenue_cad) AS total_actual_revenue_cad,\n"
                    "       sum(estimated_net_proceeds_cad) AS total_estimated_net_proceeds_cad\n"
                    "FROM report GROUP BY date")


def baseline_nowcast_accuracy(spark: SparkSession, source, known_at: dt.datetime = KNOWN_AT,
                              lag: int = 3) -> DataFrame:
    """The drift nowcast as it would have been made at ``known_at`` (from the
    deliveries known then), judged against revenue that has since settled."""
    raw = tables(spark, source).daily_metrics()
    past = dl.as_known_at(raw, known_at)
    as_of = known_at.date()
    fc = drift_frame(past, as_of, lag).select("publisher_name", F.col("forecast_date").alias("date"),
                                              "forecast_value")
    est = (fc.join(past.select("publisher_name", "date", "topsnap_views"), ["publisher_name", "date"], "inner")
           .where(F.col("topsnap_views").isNotNull())
           .select("publisher_name", "date", rp.direct_prediction("forecast_value").alias("estimate_cad")))
    now = dl.current_state(raw).select(
        "publisher_name", "date",
        F.when(F.col("revenue_cad") > 0, net_revenue()).alias("settled_cad"))
    return (est.join(now, ["publisher_name", "date"], "left")
            .withColumn("abs_error", F.abs(F.col("estimate_cad") - F.col("settled_cad"))))


NOWCAST_ACCURACY_SQL = f"""WITH {CURRENT_STATE_CTE},
past AS (
  SELECT * FROM daily_metrics WHERE loaded_at < TIMESTAMPTZ '2026-06-20 09:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY date, publisher_name ORDER BY loaded_at DESC) = 1),
{drift_sql(3, as_of="2026-06-20", source="past")},
est AS (
  SELECT d.publisher_name, d.forecast_date AS date, d.forecast_value * p.topsnap_views / 10000 AS estimate_cad
  FROM drift d JOIN past p ON p.publisher_name = d.publisher_name AND p.date = d.forecast_date
  WHERE p.topsnap_views IS NOT NULL)
SELECT e.publisher_name, e.date, e.estimate_cad,
       CASE WHEN c.revenue_cad > 0 THEN c.revenue_cad * 0.5 END AS settled_cad,
       abs(e.estimate_cad - CASE WHEN c.revenue_cad > 0 THEN c.revenue_cad * 0.5 END) AS abs_error
FROM est e LEFT JOIN current_state c ON c.publisher_name = e.publisher_name AND c.date = e.date"""

