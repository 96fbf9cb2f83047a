import os
import tempfile

import pytest
from pyspark.sql import functions as F

from settlecast.sources.store import Store
from settlecast.sources.tables import (
    DAILY_METRICS_SCHEMA, SchemaMismatch, Tables, check_schema, external_query, read_declared,
)


def test_declared_read_rejects_a_retyped_column(spark, small):
    good = read_declared(spark, os.path.join(small, "daily_metrics.parquet"), DAILY_METRICS_SCHEMA)
    assert good.schema.fieldNames() == DAILY_METRICS_SCHEMA.fieldNames()
    # a deliberately retyped copy, made up for the test
    bad_path = os.path.join(tempfile.mkdtemp(prefix="schema-test-"), "bad")
    good.withColumn("topsnap_views", F.col("topsnap_views").cast("string")).limit(5).write.parquet(bad_path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, bad_path, DAILY_METRICS_SCHEMA)
    with pytest.raises(SchemaMismatch):
        check_schema(good.drop("loaded_at").schema, DAILY_METRICS_SCHEMA, "frame")


def test_external_query_reads_in_parallel_ranges(spark, small):
    # an in-process Derby database: no server and no port
    url = "jdbc:derby:memory:settlecast_test;create=true"
    rates = Tables(spark, small).exchange_rates().withColumn("day_no", F.unix_date("date"))
    rates.write.format("jdbc").option("url", url).option("dbtable", "rates").mode("overwrite").save()
    # Spark's writer creates quoted lower-case column names
    sql = 'SELECT * FROM rates WHERE "cad" IS NOT NULL'
    plain = external_query(spark, url, sql)
    lo, hi = rates.agg(F.min("day_no"), F.max("day_no")).collect()[0]
    split = external_query(spark, url, sql, partition_column="day_no",
                           lower_bound=lo, upper_bound=hi, num_partitions=4)
    assert split.rdd.getNumPartitions() == 4
    assert plain.count() == split.count() == rates.where("cad IS NOT NULL").count()


def test_store_replaces_tables_whole_and_publishes(spark):
    store = Store(spark, "store_test")
    first = spark.range(5).withColumnRenamed("id", "x")
    store.replace_table(first, "t")
    store.replace_table(first.where("x < 2"), "t")
    assert store.read_table("t").count() == 2
    published = store.publish(first, "report")
    assert published.count() == 5
    other = spark.newSession()
    assert other.table(store.table_name("report")).count() == 5
    store.publish(first.where("x < 3"), "report")
    assert spark.newSession().table(store.table_name("report")).count() == 3
    assert store.exists("tables", "t") and not store.exists("tables", "missing")


def test_tables_from_a_database_feed_the_jobs(spark, small):
    from settlecast.operators.deliveries import current_state
    from tests.oracle import canon

    # an in-process Derby database: no server and no port
    url = "jdbc:derby:memory:settlecast_tables;create=true"
    files = Tables(spark, small)
    for name in ("daily_metrics", "publisher_profile", "revenue_share", "exchange_rates"):
        files.table(name).write.format("jdbc").option("url", url).option("dbtable", name).mode("overwrite").save()
    quoted = {name: "SELECT " + ", ".join(f'"{c}" AS "{c}"' for c in files.table(name).columns) + f" FROM {name}"
              for name in ("daily_metrics", "publisher_profile", "revenue_share", "exchange_rates")}
    db = Tables.from_database(spark, url, queries=quoted)
    a = canon([tuple(r) for r in current_state(db.daily_metrics()).collect()])
    b = canon([tuple(r) for r in current_state(files.daily_metrics()).collect()])
    assert a == b
    assert db.exchange_rates().count() == files.exchange_rates().count()


def test_writers_of_one_object_do_not_disturb_each_other(spark):
    from concurrent.futures import ThreadPoolExecutor

    store = Store(spark, "shared_writes_test")

    def write(i):
        store.write_json("state", {"i": i})
        return store.replace_table(spark.range(i + 1), "t").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(write, range(12))) == list(range(1, 13))
    assert store.read_json("state")["i"] in range(12) and 1 <= store.read_table("t").count() <= 12


def test_a_later_day_keeps_the_report_name(spark):
    from settlecast.plans.common import store_for

    days = [store_for(spark, "/data/nowcast", day) for day in ("2026-07-01", "2026-07-02")]
    published = [store.publish(spark.range(n), "report").count() for n, store in enumerate(days, 1)]
    assert published == [1, 2] and spark.table(days[0].table_name("report")).count() == 2
