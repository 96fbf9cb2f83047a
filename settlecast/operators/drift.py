"""The closed-form stand-in forecaster: a random walk with drift.

Per publisher it keeps the newest ``cap`` valid rates, draws the line through
the earliest and latest kept points and continues it for ``horizon`` days
from the forecast origin ``as_of - lag``, however long ago the last valid
point was.  It is a window plus one aggregation, so it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlecast.functions.rates import AS_OF, days_before
from settlecast.operators.metrics import rate_series


def newest_points(series: DataFrame, cap: int, value: str = "tvv") -> DataFrame:
    """The newest ``cap`` rows per publisher among rows with a non-NULL value.

    A publisher's series holds at most one row per day of the window, so each
    window partition is bounded by the window length, not by the data size.
    """
    w = Window.partitionBy("publisher_name").orderBy(F.col("date").desc())
    return (series.where(F.col(value).isNotNull())
            .withColumn("_newest", F.row_number().over(w))
            .where(F.col("_newest") <= cap).drop("_newest"))


def drift_forecast(state: DataFrame, as_of=AS_OF, lag: int = 3, days: int = 120,
                   cap: int = 90, horizon: int = 3) -> DataFrame:
    kept = newest_points(rate_series(state, as_of, lag, days), cap)
    ends = kept.groupBy("publisher_name").agg(
        F.max("date").alias("last_date"), F.max_by("tvv", "date").alias("last_value"),
        F.min("date").alias("first_date"), F.min_by("tvv", "date").alias("first_value"))
    span = F.datediff("last_date", "first_date")
    drift = F.when(span > 0, (F.col("last_value") - F.col("first_value")) / span).otherwise(F.lit(0.0))
    origin = days_before(as_of, lag)
    steps = F.sequence(origin, F.date_add(origin, horizon - 1))
    return (ends.withColumn("drift", drift)
            .withColumn("forecast_date", F.explode(steps))
            .select("publisher_name", "forecast_date",
                    (F.col("last_value") + F.col("drift") * F.datediff("forecast_date", "last_date"))
                    .alias("forecast_value")))
