import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from settlecast.operators.deliveries import current_state
from settlecast.operators.drift import drift_forecast
from tests.builders import series_rows, tables_from

AS_OF = dt.date(2026, 7, 1)
START = AS_OF - dt.timedelta(days=123)


def _tables(spark, extra_rows=()):
    rng = np.random.default_rng(11)
    rows = series_rows("steady", START, list(3 + 0.1 * rng.normal(size=120)))
    rows += series_rows("flat", START, [4.0] * 120)
    # "early" stops ten days before the forecast origin
    rows += series_rows("early", START, list(2 + 0.05 * rng.normal(size=110)))
    rows += series_rows("empty", START, [None] * 40)
    return tables_from(spark, rows + list(extra_rows))


def test_drift_forecast_closed_form(spark):
    rows = series_rows("line", START, [2 + 0.5 * i for i in range(120)])
    t = tables_from(spark, rows)
    out = drift_forecast(current_state(t.daily_metrics()), AS_OF, 3).orderBy("forecast_date").collect()
    # valid points are the newest 90 of the window; the line continues through them
    assert [round(r.forecast_value, 9) for r in out] == [62.0, 62.5, 63.0]
    assert out[0].forecast_date == dt.date(2026, 6, 28)


def test_drift_single_point_is_flat(spark):
    t = tables_from(spark, series_rows("one", AS_OF - dt.timedelta(days=20), [7.0]))
    out = drift_forecast(current_state(t.daily_metrics()), AS_OF, 3).collect()
    assert [r.forecast_value for r in out] == [7.0, 7.0, 7.0]
    assert F is not None
