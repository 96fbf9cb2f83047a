"""Structured Streaming jobs over the delivery log: the upserted current
state, the overdue-settlement watch list and an incrementally refreshed
report.  Each keeps its progress and state in a checkpoint folder and writes
every micro-batch idempotently under its batch id, so a restarted query
neither loses nor double-applies deliveries."""
