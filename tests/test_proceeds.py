"""The ledger and the jobs on it, against DuckDB and on small made-up statements."""

import datetime as dt

import pytest

from settlecast.operators import proceeds as pr
from settlecast.plans import proceeds as plans
from settlecast.sources.store import Store
from tests.builders import metric_row, tables_from
from tests.oracle import assert_same
from tests.test_ingest import folders

CASES = [(plans.net_proceeds_ledger, plans.NET_PROCEEDS_LEDGER_SQL), (plans.monthly_proceeds_accrual, plans.MONTHLY_ACCRUAL_SQL),
         (plans.weekly_revenue_drivers, plans.WEEKLY_DRIVERS_SQL)]
DAY = dt.date(2026, 5, 8)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, job, sql):
    for folder in folders(data_root):
        assert_same(job(spark, folder), folder, sql)


def test_statements_are_named_joined_and_set_aside(spark):
    metrics = [metric_row("Café One", DAY), metric_row("Café One", DAY), metric_row("CAFÉ ONE ", DAY), metric_row("B", DAY), metric_row("b", DAY)]
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    share = [(days[0], " café one", 5.0), (days[0], "Café One", 5.0), (days[0], "Café One", None), (days[1], "café one ", None),
             (days[2], "CAFÉ ONE", 1.0), (days[2], "Café One", 2.0), (days[3], "b", -3.0), (days[0], "Cafe One", 9.0)]
    rates = [(days[1], 1.5), (days[2], None)]
    source, store = tables_from(spark, metrics, share=share, rates=rates), Store(spark, "ledger_test")
    found = {(r.publisher_name, r.date): tuple(r)[2:] for r in plans.net_proceeds_ledger(spark, source, store).collect()}
    assert found == {
        ("Café One", days[0]): (5.0, None, None, "ok"), ("Café One", days[1]): (None, days[1], None, "missing"),
        ("Café One", days[2]): (None, days[1], None, "conflict"), ("B", days[3]): (-3.0, days[1], -4.5, "ok")}
    aside = sorted((r.page_name, r.reason) for r in store.read_table("net_proceeds_set_aside").collect())
    assert aside == [("CAFÉ ONE", pr.CONFLICT), ("Cafe One", pr.UNMATCHED), ("Café One", pr.CONFLICT)]


def test_effects_add_up_and_skip_missing_weeks(spark):
    rows = [("p", DAY - dt.timedelta(days=i), 10.0 * i + 1, 100 * i + 7) for i in range(1, 40) if not 15 <= i <= 21]
    estimates = spark.createDataFrame(rows, "publisher_name string, date date, estimated_revenue_cad double, topsnap_views bigint")
    weeks = {(DAY - r.week_start).days: r for r in pr.weekly_drivers(estimates, DAY).collect()}
    assert sorted(weeks) == [7, 14, 28, 35, 42] and [w for w in weeks if weeks[w].change_cad is None] and weeks[14].change_cad is None
    assert weeks[7].forecast_days == 3 and weeks[14].forecast_days == 0
    for week in (7, 28, 35):
        assert weeks[week].views_effect_cad + weeks[week].rate_effect_cad == pytest.approx(weeks[week].change_cad)
