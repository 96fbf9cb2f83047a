"""The prefix trie of a table of conversations: which beginnings they share, and how much text that saves.

Conversations become sequences of turn digests.  The different sequences are
sorted, and each knows how many first turns it shares with the one before it.
In that order the conversations with a common beginning stand side by side, so
every prefix is an interval: from its first sequence, a binary search in each
direction finds how far the shared beginning reaches.  A sparse table of minima
answers each of its steps at once, and sums over the interval come from running
totals, so no prefix waits for another and no stack is kept.

The sorted sequences are cut into ranges of similar size, however many of them
begin alike.  A prefix that reaches beyond its range is counted in each range,
and the parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlecast.llm.common import materialised

TURNS_PER_TASK = 500_000     # turns of different sequences that one task sorts and searches, about
BROADCAST_NODES = 100_000    # prefixes across ranges that are sent to every task; more are joined by a shuffle
KEY = 16                     # bytes of a turn's digest

NODES = ("key binary, conv_id bigint, depth bigint, parent_key binary, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_chars bigint, sequence binary")


class Trie(NamedTuple):
    """``nodes``: one row per different prefix, known by its smallest
    ``conv_id`` and its ``depth`` (0 for the root, which all conversations
    share), with ``parent_conv_id``, the numbers of conversations that start
    with it, of its children and of the childless nodes below it (or itself),
    ``saved_chars``, what its subtree would save if each node's text were kept
    once, and ``sequence``, if conversations end there.

    ``ends``: every ``conv_id`` with its ``sequence``."""
    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations, one row of ``turns`` per turn.

    Two turns are equal if their role and text are; null counts as empty.
    Turns are ordered by ``turn_col``, null first; rows with the same number are
    all kept, in an order that depends on their content only.  ``conversations``
    may name more ids, which count as conversations without turns.  Rows
    without an id take no part.  No conversations give no nodes.  A
    conversation's digests and text lengths (not its texts) are held together
    by one task."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.length(text).alias("chars"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    told = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join("turns.digest", ""))
    told = materialised(told.select("conv_id", path.alias("path"), F.unhex(F.md5(path)).alias("sequence"), F.col("turns.chars").alias("chars")))
    different = told.groupBy("sequence").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"),
                                             F.any_value("path").alias("path"), F.any_value("chars").alias("chars"))
    different = materialised(different)
    size = different.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = different.repartitionByRange(max(1, -(-size // TURNS_PER_TASK)), "path").sortWithinPartitions("path")
    ranges = materialised(ranges.withColumn("range", F.spark_partition_id()))
    shared = _shared_at_borders(ranges)
    found = materialised(ranges.select("range", "sequence", "conv_id", "copies", "path", "chars").mapInArrow(_searching(shared), NODES))
    return Trie(_whole(found, sum(turns + 1 for turns in shared.values())), told.select("conv_id", "sequence"))


def _shared_at_borders(ranges: DataFrame) -> dict[int, int]:
    """For each range but the first, how many first turns it shares with the one before: one number per range."""
    ends = ranges.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high"))

    @F.pandas_udf("int")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_common_turns(x, y) for x, y in zip(a, b)], dtype="int32")

    before = ends.select("range", "low", F.lag("high").over(Window.orderBy("range")).alias("before")).where("before IS NOT NULL")
    return {row[0]: row[1] for row in before.select("range", common("before", "low")).collect()}


def _common_turns(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b)) // KEY
    differs = np.frombuffer(a, "V16", size) != np.frombuffer(b, "V16", size)
    return int(differs.argmax()) if differs.any() else size


def _whole(found: DataFrame, across: int) -> DataFrame:
    """Add up the prefixes that lie in several ranges, and tell their children who they are.

    ``across`` bounds their number."""
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "sequence"]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    joined = materialised(found.where("key IS NOT NULL").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"), *sums,
        F.max("sequence").alias("sequence")))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    if across <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    nodes = found.where("key IS NULL").unionByName(joined, allowMissingColumns=True).join(parents, "parent_key", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")).select(*columns)


class Minima:
    """A sparse table: the minima of all runs of values whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each run of values, both ends included."""
        low = np.empty(len(first), dtype=self.levels[0].dtype)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            own = level == k
            low[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] + 1 - (1 << int(k))])
        return low

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last position up to which all values after ``start`` are at least ``least``."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            inside = at + 1 < len(values)
            on = inside & (values[np.where(inside, at + 1, 0)] >= least)
            at[on] += 1 << k
        return at

    def reach_left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first position from which all values behind it up to ``start`` are at least ``least``."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            first = at + 1 - (1 << k)
            on = (first > 0) & (self.levels[k][np.maximum(first, 0)] >= least)
            at[on] -= 1 << k
        return at


def _searching(shared: dict[int, int]) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            held = pa.Table.from_batches(filled)
            own = held["range"][0].as_py()
            after = min((r for r in shared if r > own), default=None)
            yield from prefixes(held, shared.get(own, -1), -1 if after is None else shared[after]).to_batches()
    return search


def prefixes(held: pa.Table, before: int, after: int) -> pa.Table:
    """All prefixes of a range of sorted sequences, which shares its first
    ``before`` turns with the range in front and ``after`` with the next (-1: there is none)."""
    paths = held["path"].to_pylist()
    lengths = np.array([len(path) // KEY for path in paths])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    keys = np.frombuffer(b"".join(paths), dtype="<u8").reshape(-1, 2)
    chars = np.concatenate([[0], np.cumsum(held["chars"].combine_chunks().flatten().to_numpy().astype(np.int64))])
    copies, conv_ids = held["copies"].to_numpy(), held["conv_id"].to_numpy()
    size = len(paths)
    common = shared_turns(keys, starts, lengths)
    common[0] = before
    total = chars[starts[1:]] - chars[starts[:-1]]

    # Candidates: each sequence brings the prefixes that the one before it lacks; the first one brings all.
    known = np.where(np.arange(size) == 0, -1, common)
    counts = lengths - known
    first_node = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(np.arange(size), counts)
    depth = np.arange(first_node[-1]) - first_node[at] + known[at] + 1

    minima = Minima(common)
    last = minima.reach_right(at, depth)
    begun = (at == 0) & (depth <= before)                       # counted as new in an earlier range
    across = begun | ((last == size - 1) & (depth <= after))

    following = np.append(common[1:], after)
    leaves = np.concatenate([[0], np.cumsum(following < lengths)])
    members = np.concatenate([[0], np.cumsum(copies)])
    weighed = np.concatenate([[0], np.cumsum(copies * total)])
    fresh = np.concatenate([[0], np.cumsum(total - (chars[starts[:-1] + np.maximum(common, 0)] - chars[starts[:-1]]))])
    above = chars[starts[at] + np.maximum(depth - 1, 0)] - chars[starts[at]]
    own_fresh = total[at] - (chars[starts[at] + np.maximum(np.where(begun, before, depth - 1), 0)] - chars[starts[at]])
    n_convs = members[last + 1] - members[at]
    saved = weighed[last + 1] - weighed[at] - n_convs * above - (fresh[last + 1] - fresh[at + 1] + own_fresh)

    below = np.flatnonzero(depth > 0)
    parent = np.full(len(at), -1)
    top = minima.reach_left(at[below], depth[below] - 1)
    parent[below] = first_node[top] + depth[below] - 1 - known[top] - 1
    children = np.bincount(parent[below[~begun[below]]], minlength=len(at))
    smallest = Minima(conv_ids).between(at, last)

    digests = _prefix_digests(paths[0], before), _prefix_digests(paths[-1], after)
    names = np.full(len(at), None, dtype=object)
    for node in np.flatnonzero(across):
        names[node] = digests[0 if begun[node] else 1][depth[node]]
    outside = (parent >= 0) & across[parent]
    parent_key = np.where(outside, names[parent], None)
    ends = np.where(depth == lengths[at], at, -1)
    columns = {
        "key": pa.array(names, pa.binary()), "conv_id": smallest, "depth": depth, "parent_key": pa.array(parent_key, pa.binary()),
        "parent_conv_id": pa.array(smallest[parent], mask=(parent < 0) | outside), "n_convs": n_convs, "n_children": children,
        "n_leaves": leaves[last + 1] - leaves[at], "saved_chars": saved,
        "sequence": held["sequence"].combine_chunks().take(pa.array(ends, mask=ends < 0))}
    return pa.table(columns)


def shared_turns(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the one before it; 0 for the first."""
    common = np.zeros(len(lengths), dtype=np.int64)
    both = np.minimum(lengths[1:], lengths[:-1])
    filled = np.flatnonzero(both)
    if len(filled):
        sizes = both[filled]
        begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        step = np.arange(sizes.sum()) - np.repeat(begin, sizes)
        left, right = np.repeat(starts[filled], sizes) + step, np.repeat(starts[filled + 1], sizes) + step
        same = (keys[left] == keys[right]).all(axis=1)
        common[filled + 1] = np.minimum.reduceat(np.where(same, np.repeat(sizes, sizes), step), begin)
    return common


def _prefix_digests(path: bytes, turns: int) -> list[bytes]:
    """A digest of each prefix of up to ``turns`` turns."""
    running, found = hashlib.md5(), []
    for depth in range(turns + 1):
        if depth:
            running.update(path[KEY * (depth - 1):KEY * depth])
        found.append(running.digest())
    return found
