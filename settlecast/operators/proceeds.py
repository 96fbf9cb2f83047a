"""From the payments system's statements to one amount per publisher-day.

Statements spell publisher names their own way, repeat, sometimes disagree, and
are in USD, while exchange rates exist for business days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlecast.functions.rates import convert_currency

UNMATCHED, CONFLICT = "unknown publisher", "conflicting amounts"


def name_key(name: str):
    """What spellings of one name have in common: case and outer spaces do not count."""
    return F.lower(F.trim(F.col(name)))


def usual_names(deliveries: DataFrame) -> DataFrame:
    """``key, publisher_name``: of each name's spellings the one delivered most often, ties to the first in order."""
    spellings = deliveries.groupBy("publisher_name").agg(F.count(F.lit(1)).alias("rows"))
    return spellings.groupBy(name_key("publisher_name").alias("key")).agg(
        F.min_by("publisher_name", F.struct(-F.col("rows"), F.col("publisher_name"))).alias("publisher_name"))


def latest_rates(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``date, rate_date, cad`` for each of ``days``: the latest known rate up to that day.

    An as-of join: days and rates in one line, each day looks back.  The line
    has two entries per calendar day, however many statements there are."""
    known = rates.where("cad IS NOT NULL").select("date", F.struct("date", "cad").alias("rate"), F.lit(0).alias("asks"))
    line = known.unionByName(days.select("date").distinct().withColumn("asks", F.lit(1)), allowMissingColumns=True)
    latest = F.last("rate", ignorenulls=True).over(Window.orderBy("date", "asks"))
    return (line.withColumn("latest", latest).where("asks = 1")
            .select("date", F.col("latest.date").alias("rate_date"), F.col("latest.cad").alias("cad")))


def named_statements(share: DataFrame, deliveries: DataFrame) -> DataFrame:
    """All statements with ``publisher_name`` as it is delivered, NULL if no delivery has the name."""
    keyed = share.withColumn("key", name_key("page_name"))
    return keyed.join(usual_names(deliveries), "key", "left").drop("key")


def ledger(statements: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per publisher-day with a statement, from ``named_statements``.

    ``status`` is ``ok`` if the day's statements agree on an amount, ``missing``
    if none has one and ``conflict`` if they differ."""
    low, high = F.min("net_proceeds"), F.max("net_proceeds")
    per_day = statements.where("publisher_name IS NOT NULL").groupBy("publisher_name", "date").agg(
        F.when(low == high, low).alias("net_proceeds"),
        F.when(low.isNull(), "missing").when(low == high, "ok").otherwise("conflict").alias("status"))
    known = latest_rates(statements, rates)
    return (per_day.join(F.broadcast(known), "date", "left")     # one row per calendar day
            .select("publisher_name", "date", "net_proceeds", "rate_date", convert_currency().alias("net_proceeds_cad"), "status"))


def set_aside(statements: DataFrame, booked: DataFrame) -> DataFrame:
    """The statements that the ledger leaves out, with the reason."""
    conflicts = booked.where("status = 'conflict'").select("publisher_name", "date", F.lit(CONFLICT).alias("reason"))
    out = statements.join(conflicts, ["publisher_name", "date"], "left").withColumn(
        "reason", F.when(F.col("publisher_name").isNull(), UNMATCHED).otherwise(F.col("reason")))
    return out.where("reason IS NOT NULL").select("date", "page_name", "publisher_name", "net_proceeds", "reason")


def monthly_accrual(booked: DataFrame, estimates: DataFrame, profile: DataFrame) -> DataFrame:
    """Per publisher and month: stated proceeds, and an accrual for days without a usable statement.

    ``estimates`` has one ``estimated_revenue_cad`` per publisher-day; the
    publisher's contractual share of it is accrued."""
    days = (booked.select("publisher_name", "date", "net_proceeds_cad")
            .join(estimates, ["publisher_name", "date"], "full")
            .join(profile.select("publisher_name", "general_show_split"), "publisher_name", "left"))
    stated = F.col("net_proceeds_cad")
    accrued = F.when(stated.isNull(), F.col("estimated_revenue_cad") * F.col("general_show_split"))
    totals = days.select("publisher_name", F.trunc("date", "month").alias("month"), stated.alias("stated"), accrued.alias("accrued"))
    zero = F.lit(0.0)
    return totals.groupBy("publisher_name", "month").agg(
        F.coalesce(F.sum("stated"), zero).alias("statement_cad"), F.coalesce(F.sum("accrued"), zero).alias("accrued_cad"),
        (F.coalesce(F.sum("stated"), zero) + F.coalesce(F.sum("accrued"), zero)).alias("total_cad"),
        F.count("stated").alias("statement_days"), F.count("accrued").alias("accrued_days"),
        F.count(F.when(F.col("stated").isNull() & F.col("accrued").isNull(), 1)).alias("open_days"))


def weekly_drivers(estimates: DataFrame, as_of, lag: int = 3) -> DataFrame:
    """Per publisher and week: revenue, views, and how much of the change since
    the week before comes from views and how much from the rate.

    Weeks are blocks of seven days counted back from ``as_of``.  ``estimates``
    has one row per publisher-day with ``estimated_revenue_cad`` and ``topsnap_views``."""
    age = F.datediff(F.lit(as_of), F.col("date"))
    days = estimates.where("estimated_revenue_cad IS NOT NULL AND topsnap_views IS NOT NULL")
    weeks = days.groupBy("publisher_name", F.date_sub(F.lit(as_of), (F.ceil(age / 7) * 7).cast("int")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"), F.count(F.when(age <= lag, 1)).alias("forecast_days"),
        F.sum("estimated_revenue_cad").alias("revenue_cad"), F.sum("topsnap_views").alias("views"))
    order = Window.partitionBy("publisher_name").orderBy("week_start")      # one row per week, so a partition stays small
    before = F.lag(F.struct("week_start", "revenue_cad", "views")).over(order)
    weeks = weeks.withColumn("before", before)
    weeks = weeks.withColumn("before", F.when(F.datediff("week_start", "before.week_start") == 7, F.col("before")))
    r, v, r0, v0 = (F.col(c) for c in ("revenue_cad", "views", "before.revenue_cad", "before.views"))
    return weeks.select("publisher_name", "week_start", "days", "forecast_days", "revenue_cad", "views",
                        (r - r0).alias("change_cad"), ((v - v0) * F.try_divide(r0, v0)).alias("views_effect_cad"),
                        (v * (F.try_divide(r, v) - F.try_divide(r0, v0))).alias("rate_effect_cad"))
