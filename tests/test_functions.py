import datetime as dt

from pyspark.sql import functions as F

from settlecast.functions.rates import audience_share, guarded_rate, net_revenue, plain_rate
from settlecast.operators import report as rp

AS_OF = dt.date(2026, 7, 1)


def test_rate_truth_table(spark):
    rows = [(30.0, 10000), (0.0, 10000), (-2.0, 10000), (30.0, 0), (None, 10000)]
    df = spark.createDataFrame(rows, "revenue_cad double, topsnap_views bigint")
    out = df.select(guarded_rate(net_revenue()).alias("g"), plain_rate(net_revenue()).alias("p")).collect()
    assert [(r.g, r.p) for r in out] == [(15.0, 15.0), (None, 0.0), (None, -1.0), (None, None), (None, None)]


def test_audience_share_rounds_ties_up(spark):
    df = spark.createDataFrame([(7, 0, 50, 7, 736), (0, 0, 0, 0, 0), (1, None, 1, 1, 1)],
                               "a long, b long, c long, d long, e long")
    out = df.select(audience_share(["c", "d"], ["a", "b", "c", "d", "e"]).alias("s")).collect()
    assert [r.s for r in out] == [0.0713, None, None]


def test_reconciliation_truth_table(spark):
    cases = [  # age, publisher, actual, expected revenue, expected proceeds
        (1, "A", 0.0, 100.0, 50.0), (2, "A", None, 100.0, 50.0), (3, "A", 40.0, 100.0, 50.0),
        (4, "A", 40.0, 40.0, 7.0), (4, "X", 0.0, 100.0, 50.0), (5, "A", None, None, 7.0),
        (7, "X", 0.0, 100.0, 50.0), (8, "X", 0.0, 0.0, 7.0), (8, "A", 0.0, 100.0, 50.0),
        (8, "A", -5.0, 100.0, 50.0),
    ]
    rows = [(p, AS_OF - dt.timedelta(days=age), a, 100.0, 7.0, 0.5) for age, p, a, _, _ in cases]
    df = spark.createDataFrame(rows, "publisher_name string, date date, actual_ps_revenue_cad double, "
                                     "predicted_post_snap_revenue_cad double, actual_np_cad double, "
                                     "general_show_split double")
    out = rp.reconcile(df, AS_OF, excluded=["X"]).collect()
    for row, case in zip(out, cases):
        assert (row.estimated_revenue_cad, row.estimated_net_proceeds_cad) == (case[3], case[4]), case


def test_reconcile_rejects_null_exclusions(spark):
    df = spark.createDataFrame([("A", AS_OF, 1.0, 1.0, 1.0, 1.0)],
                               "publisher_name string, date date, actual_ps_revenue_cad double, "
                               "predicted_post_snap_revenue_cad double, actual_np_cad double, "
                               "general_show_split double")
    try:
        rp.reconcile(df, AS_OF, excluded=[None])
    except ValueError:
        return
    raise AssertionError("NULL in the exclusion list was accepted")


def test_correlation_is_null_without_variance(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "x double, post_snap_revenue_cad double")
    out = rp.feature_correlation(df, ["x"]).collect()[0]
    assert out.correlation is None and out.rows == 2
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "x double, post_snap_revenue_cad double")
    c1 = rp.feature_correlation(df2, ["x"]).collect()[0].correlation
    c2 = rp.feature_correlation(df2.withColumn("x", F.col("x") * 3), ["x"]).collect()[0].correlation
    assert abs(c1 - c2) < 1e-12
