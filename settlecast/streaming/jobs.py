"""Streaming jobs as named entry points: run the stream over everything that
has arrived (``availableNow``) and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.functions.rates import AS_OF, days_before
from settlecast.operators.deliveries import METRIC_COLUMNS
from settlecast.plans.common import as_date, store_for, tables
from settlecast.plans.reporting import revenue_report_frame
from settlecast.streaming.upsert import (
    delivery_stream, latest_per_key, log_rows, maybe_snapshot, read_current, start_upsert,
)


def _paths(spark, source, name, as_of=AS_OF, store=None):
    st = store_for(spark, source, as_of, store)
    base = st.path("streams", name)
    return st, f"{base}/table", f"{base}/checkpoint"


def metrics_stream_upsert(spark: SparkSession, source, as_of=AS_OF, store=None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the delivery log into the current-state table and return it."""
    _, table, checkpoint = _paths(spark, source, "current_metrics", as_of, store)
    query = start_upsert(spark, tables(spark, source).path("daily_metrics"), table, checkpoint,
                         max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_current(spark, table)


WATCH_COLUMNS = ["revenue_cad", "unsettled"]


def _latest_watch(rows: DataFrame) -> DataFrame:
    order = F.struct("loaded_at", "batch_id")
    return rows.groupBy("publisher_name", "date").agg(
        *[F.max_by(c, order).alias(c) for c in WATCH_COLUMNS], F.max("loaded_at").alias("loaded_at"),
        F.max("batch_id").alias("batch_id"))


def _settlement_sink(path: str, compact_every: int = 20):
    def sink(batch: DataFrame, batch_id: int) -> None:
        unsettled = F.col("revenue_cad").isNull() | (F.col("revenue_cad") == 0)
        flagged = batch.select(
            "publisher_name", "date", "revenue_cad", "loaded_at", unsettled.alias("unsettled"))
        flagged.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        maybe_snapshot(batch.sparkSession, path, batch_id, compact_every, _latest_watch)
    return sink


def overdue_settlement_watch(spark: SparkSession, source, as_of=AS_OF, lag: int = 3, store=None,
                             max_files_per_trigger: int | None = None, compact_every: int = 20,
                             stream_path: str | None = None) -> DataFrame:
    """Publisher-days past the settlement lag whose latest delivery is still
    unsettled, maintained as deliveries stream in.  Each batch records the
    touched keys and whether they are settled; a key is on the list when its
    latest record is unsettled and, on the day of reading, past the lag.  A later
    day's run reads only what has arrived since."""
    as_of = as_date(as_of)
    _, table, checkpoint = _paths(spark, source, "settlement_watch", as_of, store)
    path = stream_path or tables(spark, source).path("daily_metrics")
    stream = latest_per_key(delivery_stream(spark, path, max_files_per_trigger))
    query = (stream.writeStream.outputMode("update").foreachBatch(_settlement_sink(table, compact_every))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    latest = _latest_watch(log_rows(spark, table))
    origin = days_before(as_of, lag)
    return latest.where(F.col("unsettled") & (F.col("date") < origin)).select(
        "publisher_name", "date", "revenue_cad", "loaded_at", F.datediff(origin, F.col("date")).cast("int").alias("days_overdue"))


def report_stream_refresh(spark: SparkSession, source, as_of=AS_OF, excluded=(), store=None,
                          max_files_per_trigger: int | None = None, stream_path: str | None = None,
                          compact_every: int = 20) -> DataFrame:
    """The reconciled report kept current from the stream of deliveries.

    The stream maintains the latest delivery per publisher-day and knows no
    reporting day, so it runs on over midnight: each refresh, on the same or a
    later day, reads only the files that came since the one before.  The day's
    window, models, statements and reconciliation are applied on reading."""
    st, table, checkpoint = _paths(spark, source, "report_metrics", as_of, store)
    query = start_upsert(spark, stream_path or tables(spark, source).path("daily_metrics"), table, checkpoint,
                         max_files_per_trigger=max_files_per_trigger, compact_every=compact_every)
    query.awaitTermination()
    st.ensure_checkpoint_dir()
    current = read_current(spark, table).checkpoint()
    report = revenue_report_frame(spark, source, as_of, excluded, st, current)
    return report.orderBy(F.col("date").desc(), "publisher_name")


# The upserted table equals the batch latest-delivery state.
STREAMED_CURRENT_STATE_SQL = """
SELECT date, publisher_name, topsnap_views, revenue_cad, sold_impressions, total_time_viewed,
       demo_age_18_to_17, demo_age_18_to_24, demo_age_25_to_34, demo_age_35_plus, demo_age_unknown, loaded_at
FROM daily_metrics
QUALIFY row_number() OVER (PARTITION BY date, publisher_name ORDER BY loaded_at DESC) = 1
"""
