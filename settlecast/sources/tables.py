"""Source tables with declared schemas.

The four inputs are read from Parquet (or any Spark source) with the schema
declared here.  A file whose columns or types differ is rejected before any
job runs, so a silently renamed or retyped column can never turn into NULLs
downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """Raised when a source does not carry the declared columns and types."""


DAILY_METRICS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("publisher_name", T.StringType()),
    T.StructField("topsnap_views", T.LongType()),
    T.StructField("revenue_cad", T.DoubleType()),
    T.StructField("sold_impressions", T.LongType()),
    T.StructField("total_time_viewed", T.LongType()),
    T.StructField("demo_age_18_to_17", T.LongType()),
    T.StructField("demo_age_18_to_24", T.LongType()),
    T.StructField("demo_age_25_to_34", T.LongType()),
    T.StructField("demo_age_35_plus", T.LongType()),
    T.StructField("demo_age_unknown", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PUBLISHER_PROFILE_SCHEMA = T.StructType([
    T.StructField("publisher_name", T.StringType()),
    T.StructField("general_show_split", T.DoubleType()),
])

REVENUE_SHARE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("page_name", T.StringType()),
    T.StructField("net_proceeds", T.DoubleType()),
])

EXCHANGE_RATES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("cad", T.DoubleType()),
])

SCHEMAS = {
    "daily_metrics": DAILY_METRICS_SCHEMA,
    "publisher_profile": PUBLISHER_PROFILE_SCHEMA,
    "revenue_share": REVENUE_SHARE_SCHEMA,
    "exchange_rates": EXCHANGE_RATES_SCHEMA,
}

# The five audience buckets, in source order; the youngest keeps the source's name.
AGE_BUCKETS = ["demo_age_18_to_17", "demo_age_18_to_24", "demo_age_25_to_34",
               "demo_age_35_plus", "demo_age_unknown"]
MATURE_BUCKETS = ["demo_age_25_to_34", "demo_age_35_plus"]


def _same_type(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.TimestampType):
        return isinstance(found, T.TimestampType)
    return found == wanted


def check_schema(found: T.StructType, wanted: T.StructType, what: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` after checking the file's own schema.

    Only the footer is inspected for the check; the read itself uses the
    declared schema, so column pruning and filter pushdown still apply.
    """
    found = spark.read.format(fmt).load(path).schema
    check_schema(found, schema, path)
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


class Tables:
    """The four inputs of the nowcast, found as ``<root>/<name>.parquet``.

    Each accessor returns a fresh lazy DataFrame; nothing is read until an
    action runs.  ``frames`` lets callers (tests, JDBC or streaming sources)
    supply DataFrames directly instead of a folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None, fmt: str = "parquet", name: str | None = None):
        self.spark = spark
        self.root = root
        self.frames = dict(frames or {})
        self.fmt = fmt
        # identifies the source when there is no folder (store namespaces use it)
        self.name = name or root or "frames"

    @classmethod
    def from_database(cls, spark: SparkSession, url: str, queries: dict[str, str] | None = None,
                      properties: dict | None = None, partitioning: dict[str, dict] | None = None) -> "Tables":
        """The four inputs read from a database over JDBC.

        ``queries`` maps a table name to the SQL that produces it (by default
        ``SELECT <declared columns> FROM <name>``); ``partitioning`` maps a
        name to ``external_query`` partition options for a parallel read.
        """
        frames = {}
        for name, schema in SCHEMAS.items():
            sql = (queries or {}).get(name) or f"SELECT {', '.join(schema.fieldNames())} FROM {name}"
            df = external_query(spark, url, sql, properties, **(partitioning or {}).get(name, {}))
            frames[name] = df.select(*[df[c].cast(f.dataType).alias(c) for c, f in
                                       zip(schema.fieldNames(), schema.fields)])
        return cls(spark, frames=frames, name=url)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"no folder given for table {name}")
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            df = self.frames[name]
            check_schema(df.schema, SCHEMAS[name], name)
            return df.select(*SCHEMAS[name].fieldNames())
        return read_declared(self.spark, self.path(name), SCHEMAS[name], self.fmt)

    def daily_metrics(self) -> DataFrame:
        return self.table("daily_metrics")

    def publisher_profile(self) -> DataFrame:
        return self.table("publisher_profile")

    def revenue_share(self) -> DataFrame:
        return self.table("revenue_share")

    def exchange_rates(self) -> DataFrame:
        return self.table("exchange_rates")


def external_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None,
                   partition_column: str | None = None, lower_bound=None, upper_bound=None,
                   num_partitions: int | None = None) -> DataFrame:
    """Run ``sql`` on a remote database through JDBC and return the relation.

    With ``partition_column`` the query is wrapped as a ``dbtable`` subquery so
    Spark can split the read into ``num_partitions`` parallel range scans; a
    plain ``query`` option cannot be combined with partitioning.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", sql).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs bounds and a partition count")
    return (reader.option("dbtable", f"({sql}) AS external_rows")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
            .load())
