"""Per publisher-day derivations over the current state: rates, the forest's
feature rows and the actuals side of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlecast.functions.rates import (
    AS_OF, audience_share, convert_currency, guarded_rate, lagged_window,
    net_revenue, plain_rate,
)

FEATURES = ["date", "publisher_name", "topsnap_views", "demo_age_25_to_34",
            "total_time_viewed", "mature_audience", "tvv"]
LABEL = "post_snap_revenue_cad"
TRAINING_COLUMNS = ["date", "publisher_name", "topsnap_views", "demo_age_25_to_34",
                    LABEL, "total_time_viewed", "mature_audience", "tvv"]


def daily_rates(state: DataFrame) -> DataFrame:
    net = net_revenue()
    return state.select(
        "date", "publisher_name",
        net.alias("post_snap_revenue_cad"),
        guarded_rate(net).alias("tvv_guarded"),
        plain_rate(net).alias("tvv_plain"),
        audience_share().alias("mature_audience"),
    )


def rate_series(state: DataFrame, as_of=AS_OF, lag: int = 3, days: int = 120) -> DataFrame:
    """The forecaster's input: the guarded rate over a lagged day window.

    Rows failing the guard stay, with a NULL rate, so gaps and invalid days
    are told apart only by the later grid fill.
    """
    return (state.where(lagged_window("date", as_of, lag, days))
            .select("date", "publisher_name", guarded_rate(net_revenue()).alias("tvv")))


def plain_rate_rows(state: DataFrame, as_of=AS_OF, lag: int = 3, days: int | None = None) -> DataFrame:
    """Observed plain rates in a lagged window (the actuals of a backtest)."""
    return (state.where(lagged_window("date", as_of, lag, days))
            .select("date", "publisher_name", plain_rate(net_revenue()).alias("tvv")))


def rates_and_actuals(state: DataFrame) -> DataFrame:
    """What a forecaster learns from, ``tvv``, beside what its forecasts are held against, ``actual``."""
    net = net_revenue()
    return state.select("date", "publisher_name", guarded_rate(net).alias("tvv"), plain_rate(net).alias("actual"))


def positive(*cols):
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return cond


def training_rows(state: DataFrame, as_of=AS_OF, lag: int = 3, days: int = 60) -> DataFrame:
    """Settled, clean publisher-days with the seven features and the label."""
    net = net_revenue()
    return (state.where(lagged_window("date", as_of, lag, days)
                        & positive("topsnap_views", "demo_age_25_to_34", "revenue_cad"))
            .select("date", "publisher_name", "topsnap_views", "demo_age_25_to_34",
                    net.alias(LABEL), "total_time_viewed",
                    audience_share().alias("mature_audience"),
                    plain_rate(net).alias("tvv"))
            .where(F.col("tvv").isNotNull()))


def enriched(state: DataFrame, profile: DataFrame, share: DataFrame, rates: DataFrame) -> DataFrame:
    """Current rows with positive views and 25-34 audience, joined left to the
    publisher split, the day's net proceeds and the day's CAD rate.

    Exact string keys, no carry-forward; a repeated statement repeats its row.
    The metrics side is already hash partitioned on (date, publisher_name) by
    the current-state aggregation, so the statement join shuffles only the
    statements.  The rate table has one row per calendar day, a size fixed by
    the date range, and is broadcast; the profile table grows with publishers
    and is left to Spark's size-checked broadcast threshold.
    """
    base = state.where(positive("topsnap_views", "demo_age_25_to_34")).select(
        "date", "publisher_name", "topsnap_views", "demo_age_25_to_34",
        net_revenue().alias(LABEL), "total_time_viewed",
        audience_share().alias("mature_audience"))
    share = share.select("date", F.col("page_name").alias("publisher_name"), "net_proceeds")
    out = (base.join(share, ["date", "publisher_name"], "left")
           .join(profile.select("publisher_name", "general_show_split"), "publisher_name", "left")
           .join(F.broadcast(rates.select("date", "cad")), "date", "left"))
    return out.select(
        "date", "publisher_name", "topsnap_views", "demo_age_25_to_34", LABEL,
        "total_time_viewed", "mature_audience", "general_show_split", "net_proceeds",
        convert_currency().alias("net_proceeds_cad"))
