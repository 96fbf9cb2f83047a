"""Jobs exposing each step of the forecaster's series preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.functions.rates import AS_OF
from settlecast.operators import metrics as mt
from settlecast.operators import series as sr
from settlecast.plans.common import CURRENT_STATE_CTE, state


def gridded(spark, source, as_of=AS_OF, lag: int = 3, days: int = 120) -> DataFrame:
    return sr.grid_fill(mt.rate_series(state(spark, source), as_of, lag, days))


def daily_grid_fill(spark: SparkSession, source, as_of=AS_OF, lag: int = 3, days: int = 120) -> DataFrame:
    return gridded(spark, source, as_of, lag, days)


def capped(spark, source, as_of=AS_OF, lag: int = 3, days: int = 120, n: int = 90) -> DataFrame:
    return sr.cap_history(gridded(spark, source, as_of, lag, days), n)


def history_cap(spark: SparkSession, source, as_of=AS_OF, n: int = 90) -> DataFrame:
    return capped(spark, source, as_of, n=n)


def spike_cleaning(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    out = sr.clean_spikes(capped(spark, source, as_of))
    return out.select("publisher_name", "date", "tvv", "tvv_clean", "replaced")


def trend_smoothing(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    return sr.smooth_trend(capped(spark, source, as_of)).select("publisher_name", "date", "tvv", "tvv_trend")


def step_adjustment(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Level shifts found in the spike-cleaned capped series."""
    cleaned = sr.clean_spikes(capped(spark, source, as_of)).select(
        "publisher_name", "date", F.col("tvv_clean").alias("tvv"))
    return sr.adjust_steps(cleaned).select("publisher_name", "date", "tvv", "step_change", "tvv_adjusted")


def seasonal_adjustment(spark: SparkSession, source, as_of=AS_OF, period: int | None = None,
                        days: int = 36_500) -> DataFrame:
    """Each rate less its seasonal component, and the rate restored from both.

    Off unless ``period`` is given: then the component is 0.  A quarter is 91
    days; it is estimated over the whole history, since two full cycles exceed
    the 90-day cap."""
    adjusted = sr.seasonal_adjust(gridded(spark, source, as_of, 3, days), period)
    return adjusted.select("publisher_name", "date", "tvv", "seasonal", "tvv_adjusted",
                           (F.col("tvv_adjusted") + F.col("seasonal")).alias("tvv_restored"))


_GRID_SQL = f"""{CURRENT_STATE_CTE},
s AS (SELECT date, publisher_name,
             CASE WHEN topsnap_views > 0 AND revenue_cad > 0 THEN revenue_cad * 0.5 / topsnap_views * 10000 END AS tvv
      FROM current_state WHERE date >= DATE '2026-07-01' - 123 AND date < DATE '2026-07-01' - 3),
v AS (SELECT * FROM s WHERE tvv IS NOT NULL),
b AS (SELECT publisher_name, min(date) AS f, max(date) AS l FROM v GROUP BY publisher_name),
g AS (SELECT b.publisher_name, CAST(unnest(generate_series(b.f, b.l, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
j AS (
  SELECT g.publisher_name, g.date, v.tvv AS v,
         last_value(CASE WHEN v.tvv IS NOT NULL THEN g.date END IGNORE NULLS) OVER w1 AS pd,
         last_value(v.tvv IGNORE NULLS) OVER w1 AS pv,
         first_value(CASE WHEN v.tvv IS NOT NULL THEN g.date END IGNORE NULLS) OVER w2 AS nd,
         first_value(v.tvv IGNORE NULLS) OVER w2 AS nv
  FROM g LEFT JOIN v ON g.publisher_name = v.publisher_name AND g.date = v.date
  WINDOW w1 AS (PARTITION BY g.publisher_name ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY g.publisher_name ORDER BY g.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
grid AS (
  SELECT publisher_name, date,
         CASE WHEN v IS NOT NULL THEN v
              ELSE pv + (nv - pv) * date_diff('day', pd, date) / date_diff('day', pd, nd) END AS tvv,
         v IS NULL AS filled
  FROM j),
capped AS (
  SELECT * FROM grid QUALIFY row_number() OVER (PARTITION BY publisher_name ORDER BY date DESC) <= 90)"""

GRID_FILL_SQL = f"WITH {_GRID_SQL}\nSELECT * FROM grid"
HISTORY_CAP_SQL = f"WITH {_GRID_SQL}\nSELECT * FROM capped"
TREND_SMOOTHING_SQL = f"""WITH {_GRID_SQL}
SELECT publisher_name, date, tvv,
       avg(tvv) OVER (PARTITION BY publisher_name ORDER BY date RANGE BETWEEN INTERVAL 1 DAY PRECEDING
                      AND INTERVAL 1 DAY FOLLOWING) AS tvv_trend
FROM capped"""
SPIKE_CLEANING_SQL = f"""WITH {_GRID_SQL},
w AS (
  SELECT publisher_name, date, tvv,
         list(tvv) OVER (PARTITION BY publisher_name ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS vals
  FROM capped),
m AS (SELECT *, list_median(vals) AS med FROM w),
d AS (SELECT *, list_median(list_transform(vals, lambda x: abs(x - med))) AS mad FROM m)
SELECT publisher_name, date, tvv,
       CASE WHEN abs(tvv - med) > CAST(3 AS DOUBLE) * CAST(1.4826 AS DOUBLE) * mad THEN med ELSE tvv END AS tvv_clean,
       coalesce(abs(tvv - med) > CAST(3 AS DOUBLE) * CAST(1.4826 AS DOUBLE) * mad, FALSE) AS replaced
FROM d"""


def rate_level_shifts(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """The lasting level shifts the forecaster corrects: one row per detected
    step with its size and the rates around it, for review."""
    steps = step_adjustment(spark, source, as_of)
    return (steps.where(F.col("step_change") != 0)
            .select("publisher_name", "date", "step_change", "tvv", "tvv_adjusted")
            .orderBy(F.abs("step_change").desc(), "publisher_name", "date"))
