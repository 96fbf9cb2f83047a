"""Interleave sources at target weights with a fair slot schedule.

Each source's documents are cut into blocks of about equal size.  A source
that should fill ``a`` of every ``period`` slots has, for its block ``i``, a
release slot ``floor(i * period / a)`` and a deadline ``ceil((i + 1) * period
/ a)``.  Giving each slot to the released block with the earliest deadline
meets every deadline, so after any number of slots each source is less than
one block away from its share.  The schedule repeats with the period, so one
period is worked out from the weights alone and every block finds its slot in
it by its number.

Once a source runs out, its slots stay empty and the others go on in their own
proportion: no document is dropped or repeated.  ``balanced`` marks the
documents that stand before the first such gap.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlecast.llm.common import small_table

BLOCK_CHARS = 50_000
PERIOD = 1_000
MAX_SOURCES = 10_000      # bounds the schedule, which is broadcast
CHUNK_ROWS = 10_000       # rows of a source that one running sum covers


def tempered_parts(sizes: dict[str, int], exponent: float = 0.5, period: int = PERIOD) -> dict[str, int]:
    """Slots per period for each source, in proportion to ``size ** exponent``:
    1 keeps the natural mix, 0 gives every source the same.  Each source gets
    at least one slot, so the real period is the sum of the parts."""
    powers = {source: max(size, 1) ** exponent for source, size in sizes.items()}
    total = sum(powers.values())
    return {source: max(1, round(period * power / total)) for source, power in sorted(powers.items())}


def slot_schedule(parts: dict[str, int]) -> list[tuple[int, str, int, int, int]]:
    """``(slot, source, block, release, deadline)`` for one period, earliest deadline first."""
    period = sum(parts.values())
    waiting = sorted((i * period // a, -(-(i + 1) * period // a), source, i)
                     for source, a in parts.items() for i in range(a))
    ready, schedule, upcoming = [], [], 0
    for slot in range(period):
        while upcoming < period and waiting[upcoming][0] <= slot:
            release, deadline, source, i = waiting[upcoming]
            heapq.heappush(ready, (deadline, source, i, release))
            upcoming += 1
        deadline, source, i, release = heapq.heappop(ready)
        schedule.append((slot, source, i, release, deadline))
    return schedule


def mixed(docs: DataFrame, parts: dict[str, int] | None = None, id_col: str = "doc_id", source_col: str = "source",
          text_col: str = "text", size_col: str | None = None, block_chars: int = BLOCK_CHARS, prefix: str = "mix_") -> DataFrame:
    """``docs`` with its place in the mix: ``mix_slot``, ``mix_order`` within the
    slot, ``mix_block``, ``mix_release``, ``mix_deadline`` and ``mix_balanced``.

    ``parts`` gives the slots per period of each source; without it they follow
    the square root of the sources' sizes.  A source that ``parts`` leaves out
    is an error.  Sizes are the texts' lengths, or ``size_col`` where given, so
    that texts need not travel.  A null source counts as ``''``; null and empty texts take one
    character.  A text longer than a block takes the following blocks' slots
    too.  Repeated rows are placed one after the other.  Columns of ``docs``
    that carry one of the new names are replaced."""
    spark = docs.sparkSession
    names = [prefix + n for n in ("slot", "order", "block", "release", "deadline", "balanced")]
    docs = docs.drop(*names)
    source = F.coalesce(F.col(source_col), F.lit(""))
    size = F.col(size_col) if size_col else F.length(text_col)
    size = F.greatest(F.coalesce(size, F.lit(0)), F.lit(1)).cast("long")
    totals = (docs.groupBy(source.alias("source")).agg(F.sum(size).alias("size"), F.count("*").alias("rows"))
              .limit(MAX_SOURCES + 1).collect())
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    sizes = {row["source"]: row["size"] for row in totals}
    parts = tempered_parts(sizes) if parts is None else parts
    if missing := sorted(set(sizes) - set(parts)):
        raise ValueError(f"sources without a target weight: {missing[:5]}")
    schedule, period = slot_schedule(parts), sum(parts.values())
    place = {(name, i): slot for slot, name, i, _, _ in schedule}
    full = {name: math.ceil(size / block_chars) for name, size in sizes.items()}
    first_gap = min((full[s] // parts[s] * period + place[s, full[s] % parts[s]] for s in sizes), default=0)
    template = small_table(spark, [{"_source": s, "_turn": i, "_slot": slot, "_release": r, "_deadline": d}
                                   for slot, s, i, r, d in schedule],
                           "_source string, _turn bigint, _slot bigint, _release bigint, _deadline bigint")

    chunks = max(1, -(-sum(row["rows"] for row in totals) // CHUNK_ROWS))
    key = F.xxhash64(F.lit("mix"), F.col(id_col))
    rows = docs.select(F.struct("*").alias("_row"), source.alias("_source"), size.alias("_size"), key.alias("_key"),
                       F.col(id_col).alias("_id"), F.pmod(key, F.lit(chunks)).alias("_chunk"))
    before = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_source", "_chunk").agg(F.sum("_size").alias("_held"))
              .select("_source", "_chunk", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy("_source", "_chunk").orderBy("_key", "_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    rows = rows.join(starts, ["_source", "_chunk"]).withColumn("_at", F.col("_start") + F.col("_before"))
    rows = rows.withColumn("_block", F.floor(F.col("_at") / block_chars))
    share = small_table(spark, [{"_source": s, "_parts": a} for s, a in parts.items()], "_source string, _parts bigint")
    rows = rows.join(F.broadcast(share), "_source").withColumn("_turn", F.col("_block") % F.col("_parts"))
    rows = rows.join(F.broadcast(template), ["_source", "_turn"])
    base = F.floor(F.col("_block") / F.col("_parts")) * period
    slot = base + F.col("_slot")
    return rows.select("_row.*", slot.alias(names[0]), F.col("_at").alias(names[1]),
                       F.col("_block").alias(names[2]), (base + F.col("_release")).alias(names[3]),
                       (base + F.col("_deadline")).alias(names[4]), (slot < first_gap).alias(names[5]))
