"""Streaming upsert of the current-state metrics.

Deliveries are read as an append-only file stream.  A streaming aggregation
keyed by (date, publisher_name) keeps, per key, every column of the delivery
with the greatest ``loaded_at`` in the state store, so an older or equal
delivery arriving late changes nothing and the result does not depend on
arrival order or batching.  In update mode each micro-batch emits the current
rows of the keys it touched; the sink writes them under ``batch_id=<id>``,
replacing that folder if the batch is replayed after a failure, and every few
batches a snapshot of the whole state.  The table is read back as the latest
row per key over the newest snapshot and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.operators.deliveries import KEY, METRIC_COLUMNS, VALUE_COLUMNS
from settlecast.sources.tables import DAILY_METRICS_SCHEMA


def delivery_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as a stream of Parquet files with the declared schema.

    ``path`` is a folder that deliveries land in, or a file pattern.
    """
    reader = spark.readStream.schema(DAILY_METRICS_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        path = path + "*"
    return reader.load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any Hadoop-compatible storage."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def latest_per_key(deliveries: DataFrame) -> DataFrame:
    """The stateful part: per key, the columns of the latest delivery."""
    return deliveries.groupBy(*KEY).agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in VALUE_COLUMNS], F.max("loaded_at").alias("loaded_at"))


SNAPSHOTS = "_snapshots"   # hidden from readers of the batch folders


def _children(spark, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath().toString() + "/_SUCCESS"))]


def latest_snapshot(spark, table_path: str) -> int | None:
    ids = [int(n.split("=", 1)[1]) for n in _children(spark, f"{table_path}/{SNAPSHOTS}") if n.startswith("upto=")]
    return max(ids) if ids else None


def log_rows(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """The rows of a batch log with their ``batch_id``: the newest snapshot
    (at or before ``upto``) plus the batches written after it."""
    log = spark.read.parquet(path)
    snap = latest_snapshot(spark, path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
        if snap is not None and snap > upto:
            snap = None
    if snap is None:
        return log
    return log.where(F.col("batch_id") > snap).unionByName(spark.read.parquet(f"{path}/{SNAPSHOTS}/upto={snap}"))


def maybe_snapshot(spark: SparkSession, path: str, batch_id: int, every: int, reduce) -> None:
    """Every ``every`` batches, write ``reduce`` of the log so far as a snapshot."""
    if every and batch_id > 0 and batch_id % every == 0:
        reduce(log_rows(spark, path, upto=batch_id)).write.mode("overwrite").parquet(
            f"{path}/{SNAPSHOTS}/upto={batch_id}")


def _latest_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(
        *[F.max_by(c, F.struct("loaded_at", "batch_id")).alias(c) for c in VALUE_COLUMNS],
        F.max("loaded_at").alias("loaded_at"), F.max("batch_id").alias("batch_id"))


def write_batch(path: str, compact_every: int = 20):
    """The sink: the batch's current rows under ``batch_id=<id>``, replaced if
    the batch is replayed; every ``compact_every`` batches also a snapshot of
    the whole state, so readers only merge the batches written since."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(*METRIC_COLUMNS).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        maybe_snapshot(batch.sparkSession, path, batch_id, compact_every, _latest_state)
    return sink


def start_upsert(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str | None = None, compact_every: int = 20):
    """Start the upsert query; with ``available_now`` it processes everything
    present and stops."""
    stream = latest_per_key(delivery_stream(spark, source_path, max_files_per_trigger))
    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch(table_path, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-state table: for each key the row with the latest delivery,
    from the newest snapshot plus the batches written after it."""
    return _latest_state(log_rows(spark, table_path)).select(*METRIC_COLUMNS)
