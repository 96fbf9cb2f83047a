import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlecast.operators import series as sr
from settlecast.plans import series as ps
from tests.oracle import assert_same
from tests.test_ingest import folders

CASES = [
    (ps.daily_grid_fill, ps.GRID_FILL_SQL),
    (ps.history_cap, ps.HISTORY_CAP_SQL),
    (ps.trend_smoothing, ps.TREND_SMOOTHING_SQL),
    (ps.spike_cleaning, ps.SPIKE_CLEANING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, job, sql):
    for folder in folders(data_root):
        assert_same(job(spark, folder), folder, sql)


def _series(spark, values, start=dt.date(2026, 1, 1), name="a"):
    rows = [(name, start + dt.timedelta(days=i), v) for i, v in enumerate(values) if v != "skip"]
    return spark.createDataFrame(rows, "publisher_name string, date date, tvv double")


def test_grid_fill_interpolates_nulls_and_missing_days(spark):
    df = _series(spark, [10.0, None, "skip", 16.0])
    out = sr.grid_fill(df).orderBy("date").collect()
    assert [r.tvv for r in out] == [10.0, 12.0, 14.0, 16.0]
    assert [r.filled for r in out] == [False, True, True, False]


def test_grid_fill_drops_series_without_valid_points(spark):
    df = _series(spark, [None, None], name="empty").unionByName(_series(spark, [1.0]))
    assert {r.publisher_name for r in sr.grid_fill(df).collect()} == {"a"}


def test_cap_keeps_newest(spark):
    df = _series(spark, [float(i) for i in range(120)])
    out = sr.cap_history(df, 90).collect()
    assert len(out) == 90 and min(r.tvv for r in out) == 30.0


def test_spike_is_replaced_and_level_kept(spark):
    vals = [10.0 + 0.1 * ((i * 7) % 5 - 2) for i in range(30)]
    vals[15] = 100.0
    out = sr.clean_spikes(_series(spark, vals)).orderBy("date").collect()
    assert [r.replaced for r in out].count(True) == 1 and out[15].replaced
    assert abs(out[15].tvv_clean - 10.0) < 0.5


def test_step_moves_history_to_latest_level(spark):
    vals = [10.0 + 0.05 * ((i * 3) % 7 - 3) for i in range(45)] + [20.0 + 0.05 * ((i * 5) % 7 - 3) for i in range(45)]
    out = sr.adjust_steps(_series(spark, vals)).orderBy("date").collect()
    steps = [r for r in out if r.step_change != 0]
    assert len(steps) == 1 and steps[0].date == dt.date(2026, 1, 1) + dt.timedelta(days=45)
    assert abs(out[0].tvv_adjusted - 20.0) < 0.5


def test_smoothing_keeps_lines(spark):
    out = sr.smooth_trend(_series(spark, [1.0, 2.0, 3.0, 4.0])).orderBy("date").collect()
    assert [r.tvv_trend for r in out] == [1.5, 2.0, 3.0, 3.5]


def test_seasonal_component_recovers_weekly_pattern(spark):
    pattern = [3.0, -1.0, -1.0, -1.0, 0.0, 0.0, 0.0]
    vals = [10.0 + pattern[i % 7] for i in range(70)]
    df = _series(spark, vals)
    out = sr.seasonal_adjust(df, 7).collect()
    spread = max(r.tvv_adjusted for r in out) - min(r.tvv_adjusted for r in out)
    assert spread < 1e-9
    assert sr.seasonal_adjust(df, None).where(F.col("seasonal") != 0).count() == 0


def _line_with(spark, jump):
    day = dt.date(2026, 1, 1)
    rows = [("p", day + dt.timedelta(days=i), 2.0 + 0.5 * i + (jump if i >= 40 else 0.0)) for i in range(90)]
    return spark.createDataFrame(rows, "publisher_name string, date date, tvv double")


def test_a_shift_on_a_trend_is_one_step(spark):
    steps = sr.adjust_steps(_line_with(spark, 20.0)).where("step_change <> 0").collect()
    assert [(r.date, round(r.step_change, 6)) for r in steps] == [(dt.date(2026, 2, 10), 20.0)]


def _newest(spark, tail):
    level = [3.0 + 0.05 * ((i * 3) % 7 - 3) for i in range(90)]
    return _series(spark, level[:-len(tail)] + tail)
