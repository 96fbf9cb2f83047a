"""Revenue rates, audience share and the other per-row derivations.

``tvv`` is net revenue per 10,000 views.  Net revenue is half of gross
(``REVENUE_SHARE``).  Expressions keep the source's operation order
(``revenue * 0.5 / views * 10000``) so results are bit-identical to the same
arithmetic written in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlecast.sources.tables import AGE_BUCKETS, MATURE_BUCKETS

AS_OF = dt.date(2026, 7, 1)   # natural reporting day of the shipped extract
REVENUE_SHARE = 0.5           # share of gross revenue that is net revenue
PER_VIEWS = 10000             # rates are per 10,000 views


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_before(as_of, days: int) -> Column:
    """``as_of - days`` as a date column."""
    return F.date_sub(as_date(as_of), int(days))


def lagged_window(date_col, as_of, lag: int, days: int | None = None) -> Column:
    """Half-open day window ``[as_of - lag - days, as_of - lag)``; no lower
    bound when ``days`` is None.  Pass literal dates so the bounds push down
    to the scan."""
    d = _col(date_col)
    cond = d < days_before(as_of, lag)
    if days is not None:
        cond = cond & (d >= days_before(as_of, lag + days))
    return cond


def net_revenue(gross="revenue_cad", share: float = REVENUE_SHARE) -> Column:
    return _col(gross) * F.lit(share)


def plain_rate(net, views="topsnap_views", per: int = PER_VIEWS) -> Column:
    """Net revenue per ``per`` views; zero and negative revenue give zero and
    negative rates; NULL when views are 0 or NULL or revenue is NULL."""
    v = _col(views)
    return F.when(v != 0, _col(net) / v * F.lit(per))


def guarded_rate(net, views="topsnap_views", per: int = PER_VIEWS) -> Column:
    """The rate fed to the forecaster: NULL unless views and revenue are both positive."""
    v, n = _col(views), _col(net)
    return F.when((v > 0) & (n > 0), n / v * F.lit(per))


def audience_share(part_cols=MATURE_BUCKETS, all_cols=AGE_BUCKETS, scale: int = 4) -> Column:
    """``sum(part) / sum(all)`` rounded half up to ``scale`` places, computed
    exactly in integers: NULL when any bucket is NULL or the total is 0.

    With ``k = 10**scale`` the half-up quotient of non-negative ``a / b`` is
    ``floor((2*k*a + b) / (2*b)) / k``; the sign is applied separately so
    negative inputs round half away from zero as well.
    """
    part = sum((_col(c) for c in part_cols[1:]), _col(part_cols[0]))
    total = sum((_col(c) for c in all_cols[1:]), _col(all_cols[0]))
    k = 10 ** scale
    a, b = F.abs(part), F.abs(total)
    num, den = F.lit(2 * k) * a + b, F.lit(2) * b
    # (num - num % den) is an exact multiple of den, so the decimal quotient is exact.
    steps = ((num - num % den).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("double")
    sign = F.when((part < 0) != (total < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(total != 0, sign * steps / F.lit(float(k)))


def convert_currency(amount="net_proceeds", rate="cad") -> Column:
    return _col(amount) * _col(rate)


def predicted_proceeds(prediction, split="general_show_split") -> Column:
    return _col(prediction) * _col(split)


def uniform_draw(seed: int, *key_cols) -> Column:
    """A reproducible draw in [0, 1) per row from an MD5 hash of the seed and
    the row key.  It does not depend on partitioning or row order, unlike
    ``rand(seed)``, so a split made from it is the same on every run."""
    parts = [F.lit(str(seed))] + [_col(c).cast("string") for c in key_cols]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86400000000)).cast("int"))
