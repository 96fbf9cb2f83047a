"""From the delivery log to the current state, and what the log tells about
settlement.

A publisher-day is delivered several times: once early with audience metrics
and unsettled revenue, again when revenue settles, and sometimes later with a
restated amount.  The latest delivery by ``loaded_at`` is the current state.

Every operator here is a keyed aggregation.  Spark aggregates map-side before
the shuffle, so a publisher that is re-delivered thousands of times a day
still ships one partial row per key and map task; no key's deliveries are
ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlecast.functions.rates import utc_day
from settlecast.sources.tables import AGE_BUCKETS, DAILY_METRICS_SCHEMA

KEY = ["date", "publisher_name"]
VALUE_COLUMNS = [f for f in DAILY_METRICS_SCHEMA.fieldNames() if f not in KEY + ["loaded_at"]]
METRIC_COLUMNS = DAILY_METRICS_SCHEMA.fieldNames()


def current_state(deliveries: DataFrame, key=KEY, order: str = "loaded_at",
                  values=None) -> DataFrame:
    """One row per key carrying every column of the delivery with the latest
    ``order``; NULLs are taken as delivered, never filled from older rows.

    Each value is a ``max_by`` over fixed-width buffers, which keeps the
    aggregation hash-based with a map-side partial step.
    """
    values = [c for c in (values or VALUE_COLUMNS) if c in deliveries.columns]
    aggs = [F.max_by(c, order).alias(c) for c in values] + [F.max(order).alias(order)]
    out = deliveries.groupBy(*key).agg(*aggs)
    cols = [c for c in METRIC_COLUMNS if c in out.columns] + [c for c in out.columns if c not in METRIC_COLUMNS]
    return out.select(*cols)


def ingest(deliveries: DataFrame) -> DataFrame:
    """The current state plus ``deliveries``, the distinct delivery instants per key.

    Exact repeats collapse in the first, map-side combined aggregation, so
    they can change neither the state nor the count.
    """
    firsts = [F.first(c, ignorenulls=False).alias(c) for c in VALUE_COLUMNS]
    distinct_deliveries = deliveries.groupBy(*KEY, "loaded_at").agg(*firsts)
    state = distinct_deliveries.groupBy(*KEY).agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in VALUE_COLUMNS],
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return state.select(*METRIC_COLUMNS, "deliveries")


def as_known_at(deliveries: DataFrame, known_at: dt.datetime) -> DataFrame:
    """The current state rebuilt from deliveries loaded strictly before ``known_at``."""
    if known_at.tzinfo is None:
        known_at = known_at.replace(tzinfo=dt.timezone.utc)
    return current_state(deliveries.where(F.col("loaded_at") < F.lit(known_at)))


def _settled(revenue: str = "revenue_cad"):
    return F.col(revenue).isNotNull() & (F.col(revenue) != 0)


def settlement_lag_profile(deliveries: DataFrame, lag: int = 3) -> DataFrame:
    """Per publisher: how many days after the activity revenue first settled."""
    per_day = deliveries.groupBy("publisher_name", "date").agg(
        F.min(F.when(_settled(), F.col("loaded_at"))).alias("settled_at"))
    per_day = per_day.withColumn(
        "lag_days", F.when(F.col("settled_at").isNotNull(),
                           F.datediff(utc_day("settled_at"), F.col("date"))))
    return per_day.groupBy("publisher_name").agg(
        F.count(F.lit(1)).alias("publisher_days"),
        F.count("settled_at").alias("settled_days"),
        F.avg("lag_days").cast("double").alias("mean_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag_days") > lag, 1)).alias(f"days_over_{lag}"),
    )


def restatements(deliveries: DataFrame) -> DataFrame:
    """Publisher-days whose first and latest settled amounts differ."""
    settled = deliveries.where(_settled())
    per_key = settled.groupBy(*KEY).agg(
        F.min_by("revenue_cad", "loaded_at").alias("first_revenue_cad"),
        F.max_by("revenue_cad", "loaded_at").alias("last_revenue_cad"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (per_key.where(F.col("first_revenue_cad") != F.col("last_revenue_cad"))
            .withColumn("change_cad", F.col("last_revenue_cad") - F.col("first_revenue_cad")))


def quality_profile(deliveries: DataFrame) -> DataFrame:
    """Per publisher: repeats, gaps, outages and the NULL or negative values
    the rate guards and filters act on, counted over current rows."""
    any_bucket_null = F.greatest(*[F.col(c).isNull() for c in AGE_BUCKETS])
    flags = {
        "views": F.col("topsnap_views"),
        "revenue": F.col("revenue_cad"),
        "young": F.col("demo_age_25_to_34"),
        "bucket_null": any_bucket_null,
    }
    per_instant = deliveries.groupBy("publisher_name", "date", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(v).alias(k) for k, v in flags.items()])
    per_day = per_instant.groupBy("publisher_name", "date").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.max_by(k, "loaded_at").alias(k) for k in flags],
    )
    return per_day.groupBy("publisher_name").agg(
        F.sum("deliveries").alias("deliveries"),
        (F.sum("deliveries") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("publisher_days"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_days"),
        F.count(F.when(F.col("views") == 0, 1)).alias("zero_view_days"),
        F.count(F.when(F.col("views").isNull(), 1)).alias("null_view_days"),
        F.count(F.when(F.col("revenue") < 0, 1)).alias("negative_revenue_days"),
        F.count(F.when(F.col("young") == 0, 1)).alias("zero_young_days"),
        F.count(F.when(F.col("bucket_null"), 1)).alias("null_demo_days"),
    )


# ------------------------------------------------------------------ past states
REPORT_HOUR = 9      # the hour (UTC) at which a day's reports read the log


def daily_versions(deliveries: DataFrame, hour: int = REPORT_HOUR, values=None) -> DataFrame:
    """What the log said about each publisher-day from day to day.

    Every delivery is first read by the report of the day ``seen_on``; of those
    that one report reads together the latest counts.  A version holds until the
    day before ``replaced_on``, which is NULL for the current one.  All
    re-deliveries of a day are combined before the shuffle."""
    seen_on = F.date_add(utc_day(F.col("loaded_at") - F.make_dt_interval(hours=F.lit(hour))), 1)
    versions = current_state(deliveries.withColumn("seen_on", seen_on), [*KEY, "seen_on"], values=values)
    later = F.lead("seen_on").over(Window.partitionBy(*KEY).orderBy("seen_on"))
    return versions.withColumn("replaced_on", later)


def states_on(versions: DataFrame, days: list[dt.date]) -> DataFrame:
    """The current state as the reports of some ``days`` read it, each row with its ``as_of``.

    One pass for all days: every version goes to the days on which it held."""
    held = F.filter(F.lit(days), lambda day: (day >= F.col("seen_on")) & (F.col("replaced_on").isNull() | (day < F.col("replaced_on"))))
    return versions.withColumn("as_of", F.explode(held)).drop("seen_on", "replaced_on")
