"""Replays of past reports, against DuckDB and against the state rebuilt for one instant."""

import datetime as dt

import pytest

from settlecast.operators import deliveries as dl
from settlecast.plans.common import tables
from tests.oracle import canon

UTC = dt.timezone.utc


def test_month_starts_equal_the_state_known_then(spark, small):
    log = tables(spark, small).daily_metrics()
    months = [dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(7, 31)]
    states = dl.states_on(dl.daily_versions(log), months).drop("loaded_at")
    found = {day: [] for day in months}
    for row in states.collect():
        found[row.as_of].append(tuple(row)[:-1])
    assert len(months) == 24
    for day in months[::5] + months[-1:]:
        expected = dl.as_known_at(log, dt.datetime(day.year, day.month, day.day, 9, tzinfo=UTC)).drop("loaded_at")
        assert canon(found[day]) == canon([tuple(r) for r in expected.select(*states.columns[:-1]).collect()])
