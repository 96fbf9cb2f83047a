import os
import shutil
import tempfile

from pyspark.sql import functions as F

from settlecast.operators.deliveries import current_state
from settlecast.sources.tables import DAILY_METRICS_SCHEMA, read_declared
from settlecast.streaming.upsert import read_current, start_upsert
from tests.oracle import canon


def _batches(spark, small, parts=4):
    raw = read_declared(spark, os.path.join(small, "daily_metrics.parquet"), DAILY_METRICS_SCHEMA)
    # repeat some deliveries so exact copies also arrive late
    raw = raw.unionByName(raw.where(F.col("revenue_cad") > 100))
    bucket = F.abs(F.hash("publisher_name", "loaded_at")) % parts
    return raw, [raw.where(bucket == i) for i in range(parts)]


def test_stream_upsert_matches_batch_state_across_restarts(spark, small):
    raw, parts = _batches(spark, small)
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    staging = os.path.join(scratch, "staging")
    # newest deliveries arrive first, to show that order does not matter
    for i, part in enumerate(reversed(parts)):
        part.coalesce(1).write.parquet(os.path.join(staging, str(i)))
        for f in os.listdir(os.path.join(staging, str(i))):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staging, str(i), f), os.path.join(landing, f"part-{i}.parquet"))
        if i == 1:
            start_upsert(spark, landing, table, checkpoint, max_files_per_trigger=1,
                         compact_every=2).awaitTermination()
    # restart: resumes after the files already applied
    start_upsert(spark, landing, table, checkpoint, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(table, "_snapshots"))
    got = canon([tuple(r) for r in read_current(spark, table).collect()])
    want = canon([tuple(r) for r in current_state(raw).collect()])
    assert got == want
    # a second restart with nothing new changes nothing
    start_upsert(spark, landing, table, checkpoint).awaitTermination()
    assert canon([tuple(r) for r in read_current(spark, table).collect()]) == want


def test_watch_list_follows_settlements_across_batches(spark, small):
    from settlecast.plans import ingest
    from settlecast.sources.store import Store
    from settlecast.streaming.jobs import overdue_settlement_watch

    raw, parts = _batches(spark, small, parts=3)
    scratch = tempfile.mkdtemp(prefix="watch-stream-test-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, part in enumerate(parts):
        folder = os.path.join(scratch, "staging", str(i))
        part.coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(folder, f), os.path.join(landing, f"{i}.parquet"))
    got = overdue_settlement_watch(spark, small, store=Store(spark, "watch_test"), stream_path=landing,
                                   compact_every=1)
    want = ingest.overdue_settlement_rows(current_state(raw))
    assert canon([tuple(r) for r in got.collect()]) == canon([tuple(r) for r in want.collect()])
