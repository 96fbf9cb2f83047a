"""Readers and writers: declared-schema Parquet and JDBC sources, table,
view and model sinks."""

from settlecast.sources.store import Store
from settlecast.sources.tables import (
    DAILY_METRICS_SCHEMA, EXCHANGE_RATES_SCHEMA, PUBLISHER_PROFILE_SCHEMA,
    REVENUE_SHARE_SCHEMA, SchemaMismatch, Tables, external_query, read_declared,
)

__all__ = [
    "DAILY_METRICS_SCHEMA", "EXCHANGE_RATES_SCHEMA", "PUBLISHER_PROFILE_SCHEMA",
    "REVENUE_SHARE_SCHEMA", "SchemaMismatch", "Store", "Tables", "external_query",
    "read_declared",
]
