"""Replays of past nowcasts: what each day's report would have said, from the deliveries known then."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlecast.functions.rates import PER_VIEWS, guarded_rate, net_revenue
from settlecast.operators.metrics import positive

LINES = "publisher_name string, as_of date, lag int, last_date date, last_value double, slope double"


def drift_lines(versions: DataFrame, as_of: dt.date, lags: tuple[int, ...] = (3,), days: int = 120, cap: int = 90) -> DataFrame:
    """The drift forecaster's line for every past day up to ``as_of`` and each settlement lag.

    A line runs through the earliest and the latest of the newest ``cap`` valid
    rates of the ``days`` before the lag, as known on that day; see
    ``drift_rate``.  One task replays a publisher from its first day on, so each
    version of a rate is read once instead of once per day of its window.  A
    publisher has at most one row per reporting day and day of arrival."""
    rates = versions.select("publisher_name", "date", "seen_on", guarded_rate(net_revenue()).alias("tvv"))

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seen_on")
        day, seen = (pd.to_datetime(pdf[c]).to_numpy("datetime64[D]") for c in ("date", "seen_on"))
        zero, tvv = day.min(), pdf["tvv"].to_numpy(float)
        day, seen = (day - zero).astype(int), (seen - zero).astype(int)
        last = int((np.datetime64(as_of) - zero).astype(int))
        known = np.full(max(int(day.max()), last) + 1, np.nan)
        done, found = 0, []
        for now in range(int(seen.min()), last + 1):
            until = int(np.searchsorted(seen, now, side="right"))
            known[day[done:until]] = tvv[done:until]
            done = until
            for lag in lags:
                low = max(now - lag - days, 0)
                valid = low + np.flatnonzero(~np.isnan(known[low:max(now - lag, 0)]))[-cap:]
                if len(valid):
                    a, b = valid[0], valid[-1]
                    found.append((now, lag, b, known[b], (known[b] - known[a]) / (b - a) if b > a else 0.0))
        now, lag, at, value, slope = map(np.array, zip(*found)) if found else [np.zeros(0, dtype=int)] * 5
        return pd.DataFrame({"publisher_name": pdf["publisher_name"].iloc[0], "as_of": zero + now, "lag": lag,
                             "last_date": zero + at, "last_value": value, "slope": slope})

    return rates.groupBy("publisher_name").applyInPandas(replay, LINES)


def drift_rate(date: str = "date"):
    """The rate that a line gives for a day."""
    return F.col("last_value") + F.col("slope") * F.datediff(date, "last_date")


def accuracy_by_lag(versions: DataFrame, as_of: dt.date, lags: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7), settle_lag: int = 3) -> DataFrame:
    """Per publisher and days since the reporting day: how far the estimate, and
    the revenue known by then, were from what has settled since."""
    # taken from the current version before the days are listed, so that each version is shuffled once
    current = F.when(F.col("replaced_on").isNull() & (F.col("revenue_cad") > 0), net_revenue())
    settled = versions.withColumn("settled", F.max(current).over(Window.partitionBy("publisher_name", "date"))).where("settled IS NOT NULL")
    first = F.greatest(F.lit(min(lags)), F.datediff("seen_on", "date"))
    last = F.least(F.lit(max(lags)), F.datediff("replaced_on", "date") - 1, F.datediff(F.lit(as_of), "date"))
    known = (settled.where(first <= last).withColumn("lag_days", F.explode(F.sequence(first, last)))
             .select("publisher_name", "lag_days", "topsnap_views", "settled", F.when(F.col("revenue_cad") > 0, net_revenue()).alias("known"),
                     F.date_add("date", F.col("lag_days")).alias("as_of"), F.greatest("lag_days", F.lit(settle_lag)).alias("lag")))
    lines = drift_lines(versions, as_of, tuple(sorted({max(lag, settle_lag) for lag in lags})))
    pairs = known.join(lines, ["publisher_name", "as_of", "lag"]).withColumn("date", F.date_sub("as_of", F.col("lag_days")))
    pairs = pairs.withColumn("estimate", drift_rate() * F.col("topsnap_views") / PER_VIEWS).where("estimate IS NOT NULL")
    error = F.abs(F.col("estimate") - F.col("settled"))
    return pairs.groupBy("publisher_name", "lag_days").agg(
        F.count(F.lit(1)).alias("nowcasts"), F.avg(error).alias("estimate_mae"),
        (F.sum(error) / F.sum("settled")).alias("estimate_relative_error"), F.count("known").alias("known_days"),
        F.avg(F.abs(F.col("known") - F.col("settled"))).alias("known_mae"))


def estimate_changes(versions: DataFrame, as_of: dt.date, lag: int = 3, least: float = 0.001) -> DataFrame:
    """Every change of a publisher-day's published estimate, with the day of the report that made it.

    A day's estimate can change on each day until its revenue counts as settled,
    and later only when a new version arrives, so only those reports are compared."""
    settles = F.date_add("date", lag + 1)
    until = F.coalesce(F.date_sub("replaced_on", 1), F.lit(as_of))
    daily = F.sequence(F.greatest("seen_on", F.date_add("date", 1)), F.least(until, settles))
    held = F.when(F.greatest("seen_on", F.date_add("date", 1)) <= F.least(until, settles), daily).otherwise(F.array("seen_on"))
    reports = versions.withColumn("as_of", F.explode(held)).where((F.col("as_of") <= F.lit(as_of)) & (F.col("as_of") > F.col("date")))
    lines = drift_lines(versions, as_of, (lag,)).drop("lag")
    forecast = F.datediff("as_of", "date") <= lag
    counted = positive("topsnap_views", "demo_age_25_to_34")
    value = F.when(counted, F.when(forecast, drift_rate() * F.col("topsnap_views") / PER_VIEWS).otherwise(net_revenue()))
    values = reports.join(lines, ["publisher_name", "as_of"], "left").select(
        "publisher_name", "date", "as_of", value.alias("estimated_revenue_cad"), forecast.alias("is_forecast"))
    before = F.lag("estimated_revenue_cad").over(Window.partitionBy("publisher_name", "date").orderBy("as_of"))
    changed = F.coalesce(F.abs(F.col("estimated_revenue_cad") - F.col("previous_estimate_cad")) > least,
                         F.col("estimated_revenue_cad").isNull() != F.col("previous_estimate_cad").isNull())
    return values.withColumn("previous_estimate_cad", before).where(changed).select(
        "publisher_name", "date", "as_of", "estimated_revenue_cad", "previous_estimate_cad", "is_forecast")
