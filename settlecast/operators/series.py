"""Per-publisher rate series preparation, all as Spark window functions.

Every window here is partitioned by publisher and runs over that publisher's
gridded series, which holds at most one row per day of the training window
(120 by default), so no partition grows with the data volume.  Only the
number of partitions does, and Spark spreads those across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = "publisher_name"
MAD_SCALE = 1.4826      # MAD to standard deviation under normal noise
SPIKE_SIGMAS = 3.0      # Hampel threshold in robust standard deviations
NEWEST_STEP = 4         # days that a shift at the end of a series must have lasted


def _ordered(id_col: str = SERIES):
    return Window.partitionBy(id_col).orderBy("date")


def grid_fill(series: DataFrame, value: str = "tvv", id_col: str = SERIES) -> DataFrame:
    """Put each series on a daily grid from its first to its last valid day.

    Valid days keep their value (``filled`` false); every other day, a NULL
    value or a missing row, gets the straight line between the nearest valid
    days before and after, weighted by day distance (``filled`` true).  The
    input holds at most one row per series and day, as the current state does.
    """
    valid = series.where(F.col(value).isNotNull()).select(id_col, F.col("date").alias("_pd"), F.col(value).alias("_pv"))
    w = Window.partitionBy(id_col).orderBy("_pd")
    spans = valid.withColumn("_nd", F.lead("_pd").over(w)).withColumn("_nv", F.lead("_pv").over(w))
    last = F.coalesce(F.date_sub("_nd", 1), F.col("_pd"))
    days = spans.select("*", F.explode(F.sequence("_pd", last)).alias("date"))
    filled = F.col("date") > F.col("_pd")
    line = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * F.datediff("date", "_pd") / F.datediff("_nd", "_pd")
    return days.select(id_col, "date", F.when(filled, line).otherwise(F.col("_pv")).alias(value), filled.alias("filled"))


def cap_history(series: DataFrame, n: int = 90, id_col: str = SERIES) -> DataFrame:
    """Keep each series' newest ``n`` rows."""
    w = Window.partitionBy(id_col).orderBy(F.col("date").desc())
    return series.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def _median(sorted_arr):
    k = F.size(sorted_arr)
    mid_hi = F.element_at(sorted_arr, (k / 2 + 1).cast("int"))
    mid_lo = F.element_at(sorted_arr, (k / 2).cast("int"))
    odd = F.element_at(sorted_arr, ((k + 1) / 2).cast("int"))
    return F.when(k % 2 == 1, odd).otherwise((mid_lo + mid_hi) / 2)


def clean_spikes(series: DataFrame, value: str = "tvv", half_window: int = 3,
                 sigmas: float = SPIKE_SIGMAS, id_col: str = SERIES) -> DataFrame:
    """Hampel filter: a point further than ``sigmas * 1.4826 * MAD`` from its
    window median is replaced by that median.  Windows read the input values,
    never already-cleaned ones; the window is the point and up to
    ``half_window`` rows on each side."""
    w = _ordered(id_col).rowsBetween(-half_window, half_window)
    vals = F.collect_list(value).over(w)
    out = series.withColumn("_vals", vals).withColumn("_m", _median(F.sort_array("_vals")))
    devs = F.sort_array(F.transform("_vals", lambda x: F.abs(x - F.col("_m"))))
    out = out.withColumn("_mad", _median(devs))
    spike = F.abs(F.col(value) - F.col("_m")) > F.lit(sigmas * MAD_SCALE) * F.col("_mad")
    return (out.withColumn("replaced", F.coalesce(spike, F.lit(False)))
            .withColumn(f"{value}_clean", F.when(F.col("replaced"), F.col("_m")).otherwise(F.col(value)))
            .drop("_vals", "_m", "_mad"))


def adjust_steps(series: DataFrame, value: str = "tvv", span: int = 7, sigmas: float = 5.0,
                 id_col: str = SERIES) -> DataFrame:
    """Detect lasting level shifts and move older points to the latest level.

    At each day the mean of the ``span`` rows before it is compared with the
    mean of the ``span`` rows from it on, less what the local trend (the mean
    change of the other days around) explains.  A day is a step when that jump is the largest
    within ``span`` rows either side and exceeds ``sigmas`` standard errors of
    a difference of two such means, and when the change on the day itself
    stands out from normal daily changes.  So a steady trend has no steps.
    At the end of a series, where fewer than ``span`` rows follow, the mean of
    at least ``NEWEST_STEP`` rows is held against a threshold that is higher
    the fewer they are, and no row before may
    reach the rows after, so that a short spike is not taken for a new level.
    ``step_change`` holds the jump on step days; every earlier point is shifted
    by the sum of the jumps after it, so the series ends at its latest level.
    """
    w = _ordered(id_col)
    near, before, after = w.rowsBetween(-span, span), w.rowsBetween(-span, -1), w.rowsBetween(0, span - 1)
    whole = Window.partitionBy(id_col)
    out = (series
           .withColumn("_b", F.avg(value).over(before)).withColumn("_nb", F.count(value).over(before))
           .withColumn("_a", F.avg(value).over(after)).withColumn("_na", F.count(value).over(after))
           .withColumn("_up", F.min(value).over(after) - F.max(value).over(before))
           .withColumn("_down", F.min(value).over(before) - F.max(value).over(after))
           .withColumn("_change", F.col(value) - F.lag(value).over(w)))
    others = F.count("_change").over(near) - 1
    out = out.withColumn("_slope", F.when(others > 0, (F.sum("_change").over(near) - F.col("_change")) / others))
    out = out.withColumn("_own", F.abs(F.col("_change") - F.col("_slope")))
    out = out.withColumn("_noise", F.percentile("_own", 0.5).over(whole) * F.lit(MAD_SCALE))
    apart = F.greatest("_up", "_down") > 0
    seen = (F.col("_nb") == span) & ((F.col("_na") == span) | ((F.col("_na") >= NEWEST_STEP) & apart))
    between = (F.col("_na") + span) / 2      # rows from the middle of those before to the middle of those after
    out = out.withColumn("_jump", F.when(seen, F.col("_a") - F.col("_b") - between * F.col("_slope")))
    rounding = F.lit(1e-9) * F.greatest(F.abs("_a"), F.abs("_b"))
    threshold = F.lit(sigmas) / F.sqrt("_na") * F.col("_noise") + rounding
    stands_out = F.col("_own") > F.lit(3.0) * F.col("_noise") + rounding
    out = out.withColumn("_size", F.when(stands_out, F.abs("_jump")))
    is_step = (F.col("_size") == F.max("_size").over(near)) & (F.col("_size") > threshold)
    out = out.withColumn("step_change", F.when(is_step, F.col("_jump")).otherwise(F.lit(0.0)))
    later = w.rowsBetween(1, Window.unboundedFollowing)
    shift = F.coalesce(F.sum("step_change").over(later), F.lit(0.0))
    return (out.withColumn(f"{value}_adjusted", F.col(value) + shift)
            .drop("_b", "_nb", "_a", "_na", "_up", "_down", "_change", "_slope", "_own", "_noise", "_jump", "_size"))


def smooth_trend(series: DataFrame, value: str = "tvv", id_col: str = SERIES) -> DataFrame:
    """Centred three-day mean over the days present (a range frame on the
    day number, so a missing neighbour is simply absent)."""
    w = Window.partitionBy(id_col).orderBy(F.unix_date("date")).rangeBetween(-1, 1)
    return series.withColumn(f"{value}_trend", F.avg(value).over(w))


def seasonal_components(series: DataFrame, period: int, value: str = "tvv",
                        id_col: str = SERIES) -> DataFrame:
    """Classical additive seasonal component per series and phase.

    The trend is a centred moving mean over one period; the component of a
    phase (day number modulo ``period``) is the mean detrended value of that
    phase, centred to sum to zero.  Series with fewer than two full periods of
    detrended values get a zero component.
    """
    half = period // 2
    w = _ordered(id_col).rowsBetween(-half, half)
    out = (series.withColumn("_trend", F.avg(value).over(w))
           .withColumn("_n", F.count(value).over(w))
           .withColumn("phase", (F.unix_date("date") % period).cast("int")))
    detr = out.where(F.col("_n") == 2 * half + 1).withColumn("_d", F.col(value) - F.col("_trend"))
    per_phase = detr.groupBy(id_col, "phase").agg(F.avg("_d").alias("_s"), F.count("_d").alias("_k"))
    whole = Window.partitionBy(id_col)
    per_phase = (per_phase.withColumn("_center", F.avg("_s").over(whole))
                 .withColumn("_cycles", F.min("_k").over(whole))
                 .withColumn("_phases", F.count("_s").over(whole)))
    enough = (F.col("_cycles") >= 2) & (F.col("_phases") == period)
    return per_phase.select(id_col, "phase",
                            F.when(enough, F.col("_s") - F.col("_center")).otherwise(F.lit(0.0)).alias("seasonal"))


def seasonal_adjust(series: DataFrame, period: int | None = None, value: str = "tvv",
                    id_col: str = SERIES) -> DataFrame:
    """Subtract the seasonal component; identity (component 0) when ``period`` is None."""
    if not period:
        return series.withColumn("seasonal", F.lit(0.0)).withColumn(f"{value}_adjusted", F.col(value))
    comps = seasonal_components(series, period, value, id_col)
    out = series.withColumn("phase", (F.unix_date("date") % period).cast("int"))
    out = out.join(comps, [id_col, "phase"], "left").withColumn("seasonal", F.coalesce("seasonal", F.lit(0.0)))
    return out.withColumn(f"{value}_adjusted", F.col(value) - F.col("seasonal")).drop("phase")
