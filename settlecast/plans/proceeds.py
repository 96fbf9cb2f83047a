"""Jobs around the proceeds statements: the ledger, the monthly close, and what moved revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.functions.rates import AS_OF
from settlecast.operators import proceeds as pr
from settlecast.plans.baseline import BASELINE_REPORT_SQL_BODY, SPINE_SQL_BODY, baseline_report_frame, drift_sql
from settlecast.plans.common import CURRENT_STATE_CTE, as_date, store_for, tables


def net_proceeds_ledger(spark: SparkSession, source, store=None) -> DataFrame:
    """One CAD amount per publisher-day with a statement.

    Replaces the ledger table, and beside it the table of statements that were
    set aside because their publisher is unknown or their amounts disagree."""
    st, data = store_for(spark, source, store=store), tables(spark, source)
    statements = pr.named_statements(data.revenue_share(), data.daily_metrics())
    booked = st.replace_table(pr.ledger(statements, data.exchange_rates()), "net_proceeds_ledger")
    st.replace_table(pr.set_aside(statements, booked), "net_proceeds_set_aside")
    return booked


LEDGER_SQL_BODY = """spellings AS (SELECT publisher_name, count(*) AS n FROM daily_metrics GROUP BY 1),
names AS (
  SELECT lower(trim(publisher_name)) AS key, publisher_name FROM spellings
  QUALIFY row_number() OVER (PARTITION BY lower(trim(publisher_name)) ORDER BY n DESC, publisher_name) = 1),
statement_days AS (
  SELECT n.publisher_name, s.date, count(DISTINCT s.net_proceeds) AS amounts, min(s.net_proceeds) AS amount
  FROM revenue_share s JOIN names n ON n.key = lower(trim(s.page_name)) GROUP BY 1, 2),
ledger AS (
  SELECT d.publisher_name, d.date, CASE WHEN amounts = 1 THEN amount END AS net_proceeds, r.date AS rate_date,
         CASE WHEN amounts = 1 THEN amount END * r.cad AS net_proceeds_cad,
         CASE amounts WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'conflict' END AS status
  FROM statement_days d ASOF LEFT JOIN (SELECT * FROM exchange_rates WHERE cad IS NOT NULL) r ON d.date >= r.date)"""

NET_PROCEEDS_LEDGER_SQL = f"WITH {LEDGER_SQL_BODY}\nSELECT * FROM ledger"


def daily_estimates(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """The closed-form report's estimate and views, one row per publisher-day with views.

    Repeated statements repeat report rows, which agree in these columns."""
    report = baseline_report_frame(spark, source, as_of).where("topsnap_views IS NOT NULL")
    return report.groupBy("publisher_name", "date").agg(
        F.max("estimated_revenue_cad").alias("estimated_revenue_cad"), F.max("topsnap_views").alias("topsnap_views"))


ESTIMATES_SQL_BODY = f"""{CURRENT_STATE_CTE},
{drift_sql(3)},
{SPINE_SQL_BODY},
{BASELINE_REPORT_SQL_BODY},
estimates AS (
  SELECT DISTINCT publisher_name, date, estimated_revenue_cad, topsnap_views FROM report WHERE topsnap_views IS NOT NULL)"""


def monthly_proceeds_accrual(spark: SparkSession, source, as_of=AS_OF, store=None) -> DataFrame:
    """Close each month per publisher: stated proceeds, and accruals for days without a usable statement."""
    booked = net_proceeds_ledger(spark, source, store)
    estimates = daily_estimates(spark, source, as_of).drop("topsnap_views")
    return pr.monthly_accrual(booked, estimates, tables(spark, source).publisher_profile())


MONTHLY_ACCRUAL_SQL = f"""WITH {LEDGER_SQL_BODY},
{ESTIMATES_SQL_BODY},
days AS (
  SELECT publisher_name, date, l.net_proceeds_cad AS stated,
         CASE WHEN l.net_proceeds_cad IS NULL THEN e.estimated_revenue_cad * p.general_show_split END AS accrued
  FROM ledger l FULL JOIN estimates e USING (publisher_name, date) LEFT JOIN publisher_profile p USING (publisher_name))
SELECT publisher_name, CAST(date_trunc('month', date) AS DATE) AS month,
       coalesce(sum(stated), 0) AS statement_cad, coalesce(sum(accrued), 0) AS accrued_cad,
       coalesce(sum(stated), 0) + coalesce(sum(accrued), 0) AS total_cad,
       count(stated) AS statement_days, count(accrued) AS accrued_days,
       count(*) FILTER (WHERE stated IS NULL AND accrued IS NULL) AS open_days
FROM days GROUP BY 1, 2"""


def weekly_revenue_drivers(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Each publisher's weekly revenue, and what views and rate contributed to its change."""
    return pr.weekly_drivers(daily_estimates(spark, source, as_of), as_date(as_of))


WEEKLY_DRIVERS_SQL = f"""WITH {ESTIMATES_SQL_BODY},
weeks AS (
  SELECT publisher_name, CAST(DATE '2026-07-01' - 7 * CAST(ceil(date_diff('day', date, DATE '2026-07-01') / 7.0) AS INTEGER) AS DATE) AS week_start,
         count(*) AS days, count(*) FILTER (WHERE date >= DATE '2026-06-28') AS forecast_days,
         sum(estimated_revenue_cad) AS revenue_cad, CAST(sum(topsnap_views) AS BIGINT) AS views
  FROM estimates WHERE estimated_revenue_cad IS NOT NULL GROUP BY 1, 2)
SELECT w.*, w.revenue_cad - b.revenue_cad AS change_cad,
       (w.views - b.views) * (b.revenue_cad / b.views) AS views_effect_cad,
       w.views * (w.revenue_cad / w.views - b.revenue_cad / b.views) AS rate_effect_cad
FROM weeks w LEFT JOIN weeks b ON b.publisher_name = w.publisher_name AND b.week_start = w.week_start - 7"""
