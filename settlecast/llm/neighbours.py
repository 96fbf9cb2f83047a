"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after rotations learned so that the
signs lose as little as possible.  Every block of vectors indexes its codes by
each of their substrings.  If two codes differ in at most ``radius`` bits, some
substring differs in at most ``radius // substrings`` of them, so looking up
all substrings that close retrieves every code within the radius.  Those
candidates are ranked by their distance in the original vectors.

The radius is measured on a sample so that it holds the wanted share of true
neighbours; a query that finds too few widens it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlecast.llm.common import materialised

ROTATIONS = 4            # codes have this many bits for every dimension
SUBSTRING_BITS = 8
SAMPLE_ROWS = 4_000      # vectors that learning reads, about
RECALL = 0.98            # of a sample's true neighbours, the share within the radius
BLOCK_ROWS = 32_768      # vectors that one task indexes, about
BLOCK_QUERIES = 4_096    # queries that one task answers, about


class Codes(NamedTuple):
    mean: np.ndarray
    rotation: np.ndarray     # dimensions x bits
    radius: int


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` nearest vectors found for each query, nearest first.

    The score is the Euclidean distance in double precision; ties go to the
    smaller id, and a query's own id is left out.  Vectors that are null, zero,
    or hold a null or a non-finite component take no part; neither do vectors
    of another length than the most common one.  Fewer than ``k`` candidates
    give as many rows.  Rows that repeat an id count once."""
    vectors, queries = (_usable(df, id_col, vector_col) for df in (vectors, queries))
    widths = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    total, width = widths["count"], widths["width"]
    vectors, queries = vectors.where(F.size("v") == width), queries.where(F.size("v") == width)
    draw = F.pmod(F.xxhash64(F.lit("codes"), "id"), F.lit(1_000_000)) / 1_000_000
    sample = vectors.where(draw < SAMPLE_ROWS / total).orderBy("id").toPandas()
    codes = learned_codes(np.stack(sample.v.to_list()) if len(sample) else np.eye(width), k)
    row_blocks, query_blocks = -(-total // BLOCK_ROWS), max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int").alias("rows")
    stored = vectors.select("id", "v", block, F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("asked"))
    block = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("asked")
    asked = queries.select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("rows"), block)
    found = asked.groupBy("rows", "asked").cogroup(stored.groupBy("rows", "asked")).applyInArrow(
        _answering(codes, k), "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), F.col("found.score").alias("score"))


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return materialised(rows.where(sound & F.exists("v", lambda x: x != 0)).dropDuplicates(["id"]))


def learned_codes(sample: np.ndarray, k: int, steps: int = 30) -> Codes:
    """Rotations that bring the sample close to the corners of the cube, each from another start, and the radius."""
    draw = np.random.default_rng(5)
    mean = sample.mean(0)
    centred = sample - mean
    rotations = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(draw.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    rotation = np.hstack(rotations)
    bits = encoded(sample, Codes(mean, rotation, 0))
    some = np.arange(0, len(sample), max(1, len(sample) // 200))
    apart = ((sample[some, None] - sample[None]) ** 2).sum(-1) if len(sample) * len(some) * sample.shape[1] < 1e8 else (
        (sample[some] ** 2).sum(1)[:, None] + (sample ** 2).sum(1) - 2 * sample[some] @ sample.T)
    true = np.argsort(apart, axis=1)[:, 1:k + 1]
    distances = np.bitwise_count(bits[some][:, None] ^ bits[true]).sum(-1)
    return Codes(mean, rotation, int(np.quantile(distances, RECALL)) if distances.size else rotation.shape[1])


def encoded(vectors: np.ndarray, codes: Codes) -> np.ndarray:
    """One byte per substring."""
    return np.packbits((vectors - codes.mean) @ codes.rotation > 0, axis=1)


class SubstringIndex:
    """Codes by the value of each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.first = np.stack([np.searchsorted(codes[order, s], np.arange(257)) for s, order in enumerate(self.order.T)])
        self.apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows whose codes differ from ``code`` in at most ``radius`` bits."""
        near, seen = radius // len(code), np.zeros(len(self.codes), dtype=bool)
        for s, value in enumerate(code):
            for close in np.flatnonzero(self.apart[value] <= near):
                seen[self.order[self.first[s, close]:self.first[s, close + 1], s]] = True
            if seen.all():
                break
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def _answering(codes: Codes, k: int) -> Callable:
    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        queries, rows = [], []
        if len(asked) and len(stored):
            stored = stored.sort_by("id")
            ids, vectors = stored["id"].to_numpy(), _matrix(stored)
            index = SubstringIndex(encoded(vectors, codes))
            wanted = _matrix(asked)
            for query, vector, code in zip(asked["id"].to_pylist(), wanted, encoded(wanted, codes)):
                radius, others = codes.radius, np.zeros(0, dtype=np.int64)
                while True:
                    others = index.within(code, radius)
                    others = others[ids[others] != query]
                    if len(others) >= k or radius >= 8 * len(code):
                        break
                    radius += len(code)
                scores = np.sqrt(((vectors[others] - vector) ** 2).sum(1))
                best = np.argsort(scores, kind="stable")[:k]          # rows are in order of their ids
                queries += [query] * len(best)
                rows += zip(ids[others[best]].tolist(), scores[best].tolist())
        found = list(zip(*rows)) or [(), ()]
        return pa.table({"query_id": pa.array(queries, pa.int64()), "vec_id": pa.array(found[0], pa.int64()),
                         "score": pa.array(found[1], pa.float64())})
    return answer


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["v"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
