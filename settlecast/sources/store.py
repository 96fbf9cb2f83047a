"""Where the nowcast keeps what it writes: tables, models and stream state.

The root comes from the session: ``spark.settlecast.store`` when set, else a
``settlecast`` folder under ``spark.sql.warehouse.dir``.  On a cluster both
point at shared storage, so every executor and later session sees the same
files.  A store is split into namespaces, one per input source, so runs over
different inputs never read each other's models, and a later day's run replaces
what an earlier one stored.

Every write of an object is a new version in a folder of its own, marked once
it is complete; readers take the newest complete one.  Jobs that write the same
object at the same time therefore do not disturb each other or their readers.
Older versions stay until the storage's own retention removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import time
import uuid
from copy import copy

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.settlecast.store"
COMPLETE = "_COMPLETE"


class Store:
    def __init__(self, spark: SparkSession, namespace: str = "default", root: str | None = None):
        self.spark = spark
        if root is None:
            root = spark.conf.get(STORE_CONF, None)
        if root is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = warehouse.rstrip("/") + "/settlecast"
        self.root = root.rstrip("/")
        self.day: dt.date | None = None        # the reporting day it was asked for, see for_day
        self.namespace = re.sub(r"[^A-Za-z0-9_]+", "_", namespace).strip("_") or "default"

    def for_day(self, day: dt.date) -> "Store":
        """The store that a job for ``day`` reads and writes.

        The newest day that ever asked is production's.  An earlier one gets a
        namespace of its own, so a report for last month neither replaces
        today's report and models nor uses models that have seen later days."""
        if self.day is not None:
            return self
        newest = (self.read_json("production_day") or {}).get("day", "")
        if day.isoformat() > newest:
            self.write_json("production_day", {"day": day.isoformat()})
        own = copy(self)
        own.day = day
        if day.isoformat() < newest:
            own.namespace = f"{self.namespace}_{day:%Y%m%d}"
        return own

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, *parts) -> "Store":
        """A namespace derived from a source location, the library version
        (so stored models are only read by the code that wrote them) and run
        parameters."""
        from settlecast import __version__

        label = os.path.basename(os.path.normpath(source)) if source else "frames"
        key = "|".join([str(source), __version__, *map(str, parts)])
        digest = hashlib.sha1(key.encode()).hexdigest()[:10]
        return cls(spark, f"{label}_{digest}")

    # -- locations -----------------------------------------------------
    def path(self, kind: str, name: str) -> str:
        return f"{self.root}/{self.namespace}/{kind}/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.namespace}__{name}"

    def _files(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def new_version(self, kind: str, name: str) -> str:
        """A folder for the next version of an object; ``complete`` makes it the current one."""
        return f"{self.path(kind, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def complete(self, version: str) -> str:
        marker, fs = self._files(f"{version}/{COMPLETE}")
        fs.create(marker).close()
        return version

    def current(self, kind: str, name: str) -> str | None:
        """The newest complete version of an object, if any."""
        folder, fs = self._files(self.path(kind, name))
        if not fs.exists(folder):
            return None
        versions = sorted((status.getPath().toString() for status in fs.listStatus(folder)), reverse=True)
        return next((v for v in versions if fs.exists(self._files(f"{v}/{COMPLETE}")[0])), None)

    def exists(self, kind: str, name: str) -> bool:
        return self.current(kind, name) is not None

    # -- tables ----------------------------------------------------------
    def replace_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                      kind: str = "tables") -> DataFrame:
        """Write ``df`` whole in place of the previous version and return the stored copy."""
        path = self.new_version(kind, name)
        df.write.partitionBy(*partition_by or []).parquet(path)
        return self.spark.read.parquet(self.complete(path))

    def read_table(self, name: str, kind: str = "tables") -> DataFrame:
        return self.spark.read.parquet(self.current(kind, name) or self.path(kind, name))

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` as a catalog table that other sessions can read.

        The name stays the same from run to run; the table points at the
        newest version, which is also registered as a temporary view."""
        stored = self.replace_table(df, name)
        table, location = self.table_name(name), self.current("tables", name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` USING parquet LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE `{table}` SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(table)
        stored.createOrReplaceTempView(name)
        return self.spark.table(table)

    # -- logs --------------------------------------------------------------
    def _log_parts(self, name: str) -> list[tuple[str, str]]:
        """The last entry and the folder of each part of a log, in order.

        A part is named for the entry that it follows and for its own last one.
        If two jobs appended the same entries, the part that reaches less far, or
        comes second by name, is left out."""
        folder, fs = self._files(self.path("logs", name))
        paths = [status.getPath().toString() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        parts, after = [], "start"
        found = sorted((path.rsplit("/", 1)[1].split("_")[:2], path) for path in paths if fs.exists(self._files(f"{path}/{COMPLETE}")[0]))
        while following := [(last, path) for (first, last), path in found if first == after]:
            after = max(last for last, _ in following)
            parts.append(next(part for part in following if part[0] == after))
        return parts

    def logged_until(self, name: str) -> str | None:
        """The last entry (such as an ISO date) that a log covers."""
        parts = self._log_parts(name)
        return parts[-1][0] if parts else None

    def append_log(self, df: DataFrame, name: str, after: str | None, last: str) -> None:
        """Add a part to a log: the entries after ``after`` up to ``last``.  A part whose writing failed never counts."""
        path = f"{self.path('logs', name)}/{after or 'start'}_{last}_{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self.complete(path)

    def read_log(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[path for _, path in self._log_parts(name)])

    # -- small JSON documents (run metadata) ---------------------------
    def write_json(self, name: str, payload: dict) -> None:
        path = self.new_version("meta", name)
        text = json.dumps(payload, sort_keys=True, default=str)
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
        self.complete(path)

    def read_json(self, name: str) -> dict | None:
        path = self.current("meta", name)
        return json.loads(self.spark.read.text(path).first()[0]) if path else None

    # -- checkpoints -----------------------------------------------------
    def ensure_checkpoint_dir(self) -> str:
        """Return the session's checkpoint folder, naming one under the store if unset."""
        sc = self.spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        target = conf_dir or f"{self.root}/checkpoints"
        sc.setCheckpointDir(target)
        return sc.getCheckpointDir() or target
