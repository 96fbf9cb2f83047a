import datetime as dt
import os
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from settlecast.functions.rates import audience_share
from settlecast.operators import deliveries as dl
from settlecast.operators import report as rp
from settlecast.plans import ingest
from settlecast.sources.tables import DAILY_METRICS_SCHEMA, read_declared
from tests.oracle import canon

AS_OF = dt.date(2026, 7, 1)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _half_up(part, total):
    q = Fraction(part, total) * 10000
    return float(int(q + Fraction(1, 2))) / 10000


@SLOW
@given(st.lists(st.tuples(*[st.integers(0, 10 ** 7)] * 5), min_size=1, max_size=30))
def test_audience_share_matches_exact_fractions(spark, buckets):
    df = spark.createDataFrame(buckets, "a long, b long, c long, d long, e long")
    got = [r.s for r in df.select(audience_share(["c", "d"], ["a", "b", "c", "d", "e"]).alias("s")).collect()]
    want = [None if sum(b) == 0 else _half_up(b[2] + b[3], sum(b)) for b in buckets]
    assert got == want


def _rule(age, publisher, actual, excluded):
    if age <= 3:
        return True
    if actual is None:
        return False
    return (age <= 7 and actual <= 0) or (actual <= 0 and publisher not in excluded)


@SLOW
@given(st.lists(st.tuples(st.integers(1, 12), st.sampled_from(["A", "B", "X"]),
                          st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))), min_size=1, max_size=40))
def test_reconciliation_matches_a_direct_reading_of_the_rule(spark, rows):
    data = [(p, AS_OF - dt.timedelta(days=age), a, 100.0, 7.0, 0.5) for age, p, a in rows]
    df = spark.createDataFrame(data, "publisher_name string, date date, actual_ps_revenue_cad double, "
                                     "predicted_post_snap_revenue_cad double, actual_np_cad double, "
                                     "general_show_split double")
    out = rp.reconcile(df, AS_OF, excluded=["X"]).collect()
    for (age, p, a), r in zip(rows, out):
        use = _rule(age, p, a, {"X"})
        assert r.estimated_revenue_cad == (100.0 if use else a)
        assert r.estimated_net_proceeds_cad == (50.0 if use else 7.0)


def _odd(data_root):
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


def test_ingest_ignores_repeats_and_is_idempotent(spark, data_root):
    raw = read_declared(spark, os.path.join(_odd(data_root), "daily_metrics.parquet"), DAILY_METRICS_SCHEMA)
    once = canon([tuple(r) for r in dl.ingest(raw).collect()])
    assert once == canon([tuple(r) for r in dl.ingest(raw.distinct()).collect()])
    assert once == canon([tuple(r) for r in dl.ingest(raw.unionByName(raw)).collect()])


def test_known_at_after_everything_is_the_current_state(spark, data_root):
    folder = _odd(data_root)
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    a = canon([tuple(r) for r in ingest.metrics_as_known_at(spark, folder, late).collect()])
    b = canon([tuple(r) for r in ingest.metrics_ingest(spark, folder, write=False).drop("deliveries").collect()])
    assert a == b
    early = ingest.metrics_as_known_at(spark, folder, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    later = ingest.metrics_as_known_at(spark, folder, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert early.select("date", "publisher_name").subtract(later.select("date", "publisher_name")).count() == 0


def test_approximate_percentiles_are_within_rank_tolerance(spark, data_root):
    folder = _odd(data_root)
    approx = {r.publisher_name: r for r in ingest.approx_rate_percentiles(spark, folder).collect()}
    values = (ingest.daily_rates(spark, folder).where(F.col("tvv_guarded").isNotNull())
              .groupBy("publisher_name").agg(F.sort_array(F.collect_list("tvv_guarded")).alias("v")).collect())
    for row in values:
        v, a = row.v, approx[row.publisher_name]
        n = len(v)
        assert a.n == n and a.p05 <= a.p50 <= a.p95
        for q, got in ((0.05, a.p05), (0.5, a.p50), (0.95, a.p95)):
            exact_rank = max(1, -(-int(q * n * 1000000) // 1000000))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
