"""Column expressions: rates, shares, currency, date windows, the uniform
draw and the reconciliation rule.  All are built-in Spark expressions, so they
run inside whole-stage code generation."""

from settlecast.functions.rates import (
    AS_OF, PER_VIEWS, REVENUE_SHARE, audience_share, convert_currency, days_before,
    guarded_rate, lagged_window, net_revenue, plain_rate, predicted_proceeds,
    uniform_draw, utc_day,
)

__all__ = [
    "AS_OF", "PER_VIEWS", "REVENUE_SHARE", "audience_share", "convert_currency",
    "days_before", "guarded_rate", "lagged_window", "net_revenue",
    "plain_rate", "predicted_proceeds", "uniform_draw", "utc_day",
]
