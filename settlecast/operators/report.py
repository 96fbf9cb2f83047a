"""The reconciled report and the checks around it.

The spine is the rate series the regressor scores: forecast rates on the
unsettled days appended to observed rates on every settled day.  Each spine
row is joined to its actuals, scored, and the reconciliation rule picks the
estimate or the actual for revenue and for net proceeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlecast.functions.rates import (
    AS_OF, PER_VIEWS, days_before, lagged_window, net_revenue, plain_rate, predicted_proceeds,
)
from settlecast.functions.reconcile import estimate_rule, reconcile_value
from settlecast.operators.metrics import LABEL

REPORT_COLUMNS = ["publisher_name", "date", "actual_ps_revenue_cad", "predicted_post_snap_revenue_cad",
                  "estimated_revenue_cad", "actual_np_cad", "predicted_np_cad",
                  "estimated_net_proceeds_cad", "topsnap_views", "predicted_tvv", "actual_tvv"]


def rate_spine(forecasts: DataFrame, state: DataFrame, as_of=AS_OF, lag: int = 3) -> DataFrame:
    """Forecast rows (``publisher_name, date, tvv``) appended to observed plain
    rates of all days before ``as_of - lag`` with positive views.  Nothing is
    deduplicated; the two date ranges do not overlap."""
    observed = (state.where(lagged_window("date", as_of, lag) & (F.col("topsnap_views") > 0))
                .select("publisher_name", "date", plain_rate(net_revenue()).alias("tvv"),
                        F.lit(False).alias("is_forecast")))
    fc = forecasts.select("publisher_name", "date", F.col("tvv").cast("double"),
                          F.lit(True).alias("is_forecast"))
    return fc.unionByName(observed)


def attach_actuals(spine: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join of the spine to the enriched actuals on (date, publisher_name);
    several matches give several rows, none gives NULL actuals."""
    return spine.join(actuals, ["date", "publisher_name"], "left")


def reconcile(df: DataFrame, as_of=AS_OF, lag: int = 3, grace: int = 7, excluded=(),
              prediction: str = "predicted_post_snap_revenue_cad") -> DataFrame:
    """Apply the reconciliation rule to revenue and proceeds.

    Expects ``actual_ps_revenue_cad``, ``actual_np_cad``, ``general_show_split``
    and the prediction; the proceeds choice reuses the revenue-based test.
    """
    rule = estimate_rule("date", "actual_ps_revenue_cad", "publisher_name", as_of, lag, grace, excluded)
    predicted_np = predicted_proceeds(prediction)
    return (df.withColumn("predicted_np_cad", predicted_np)
            .withColumn("_use_estimate", rule)
            .withColumn("estimated_revenue_cad", reconcile_value(F.col("_use_estimate"), prediction,
                                                                 "actual_ps_revenue_cad"))
            .withColumn("estimated_net_proceeds_cad", reconcile_value(F.col("_use_estimate"),
                                                                      "predicted_np_cad", "actual_np_cad"))
            .drop("_use_estimate"))


def report_rows(scored: DataFrame, as_of=AS_OF, lag: int = 3, grace: int = 7, excluded=(),
                prediction: str = "predicted_post_snap_revenue_cad") -> DataFrame:
    """The published report from scored spine rows (spine tvv, joined actuals
    and a prediction)."""
    base = scored.select(
        "publisher_name", "date", F.col(LABEL).alias("actual_ps_revenue_cad"),
        F.col(prediction).alias("predicted_post_snap_revenue_cad"),
        F.col("net_proceeds_cad").alias("actual_np_cad"), "general_show_split",
        "topsnap_views", F.col("tvv").alias("predicted_tvv"))
    out = reconcile(base, as_of, lag, grace, excluded)
    out = out.withColumn("actual_tvv", plain_rate("actual_ps_revenue_cad"))
    return out.select(*REPORT_COLUMNS)


def direct_prediction(rate="tvv", views="topsnap_views", per: int = PER_VIEWS):
    r = F.col(rate) if isinstance(rate, str) else rate
    v = F.col(views) if isinstance(views, str) else views
    return r * v / F.lit(per)


def daily_totals(report: DataFrame) -> DataFrame:
    return report.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("publisher_name").alias("publishers"),
        F.sum("estimated_revenue_cad").alias("total_estimated_revenue_cad"),
        F.sum("actual_ps_revenue_cad").alias("total_actual_revenue_cad"),
        F.sum("estimated_net_proceeds_cad").alias("total_estimated_net_proceeds_cad"))


def imputed_share(spine: DataFrame, limit: float = 0.05) -> DataFrame:
    n = F.count(F.lit(1))
    fc = F.count(F.when(F.col("is_forecast"), 1))
    return (spine.groupBy("publisher_name")
            .agg(n.alias("spine_rows"), fc.alias("forecast_rows"))
            .withColumn("imputed_share", F.col("forecast_rows").cast("double") / F.col("spine_rows"))
            .withColumn("within_limit", F.col("imputed_share") <= F.lit(limit)))


def feature_correlation(rows: DataFrame, features, label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label over rows where both
    are present; NULL with fewer than two rows or no variance on either side."""
    aggs = []
    for f in features:
        both = F.col(f).isNotNull() & F.col(label).isNotNull()
        x, y = F.when(both, F.col(f).cast("double")), F.when(both, F.col(label))
        n = F.count(x)
        ok = (n >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
        # covariance over the product of deviations; try_divide keeps a zero
        # variance from raising under ANSI arithmetic
        corr = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        aggs.append(F.struct(F.lit(f).alias("feature"), F.when(ok, corr).alias("correlation"),
                             n.alias("rows")).alias(f))
    wide = rows.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(f) for f in features])).alias("r")).select("r.*")


def join_key_audit(state: DataFrame, deliveries: DataFrame, profile: DataFrame, share: DataFrame,
                   rates: DataFrame, as_of=AS_OF, lag: int = 3) -> DataFrame:
    """Key gaps and repeats behind the report's left joins, one row per check."""
    names = state.select("publisher_name").distinct()
    prof = profile.select("publisher_name").distinct()
    all_names = deliveries.select("publisher_name").distinct()
    keys = state.select("date", "publisher_name")
    share_keys = share.select("date", F.col("page_name").alias("publisher_name"))
    share_counts = share_keys.groupBy("date", "publisher_name").count()
    days = deliveries.select("date").distinct()
    good_rates = rates.where(F.col("cad").isNotNull()).select("date").distinct()

    checks = {
        "publishers_without_profile": names.join(prof, "publisher_name", "left_anti"),
        "profiles_without_metrics": prof.join(all_names, "publisher_name", "left_anti"),
        "share_repeated_keys": share_counts.where(F.col("count") > 1),
        "share_rows_unmatched": share_keys.join(keys, ["date", "publisher_name"], "left_anti"),
        "settled_days_without_share": keys.where(F.col("date") < days_before(as_of, lag))
        .join(share_keys.distinct(), ["date", "publisher_name"], "left_anti"),
        "days_without_rate": days.join(F.broadcast(good_rates), "date", "left_anti"),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("check_name"), "value")
             for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
