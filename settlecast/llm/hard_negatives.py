"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products.  Every vector is cut into segments, and each segment
is stored as its mean and its deviation (the length of what is left without the
mean).  For two vectors the product of the means, plus or minus the product of
the deviations, summed over the segments, bounds the score from both sides.
Rows whose bounds cannot reach a result are dropped on few wide segments first,
then on more and narrower ones; what is left is scored exactly.

Scores are whole numbers of components in steps of ``1 / scale``, so they do
not depend on the order of additions, and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlecast.llm.common import materialised

SCALE = 256
SEGMENTS = (4, 16)           # segments per vector, from coarse to fine
BLOCK_ROWS = 16_384          # vectors that one task searches, about
BLOCK_ANCHORS = 1_024        # anchors that one task answers, about
STEP_ROWS = 2_048            # vectors that are compared at once
EXACT = float(1 << 53)       # whole numbers up to here are exact as doubles


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                   scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the other rows of its label with the highest
    scores.  For each of them the result lists the rows of other labels with the
    highest scores from ``low_percent`` percent of the positive's score up to
    that score, best first; ties go to the smaller id.  Fewer candidates give
    fewer rows.  Rows without an id or a label, and vectors that are null or
    hold a null or non-finite component, take no part; neither do vectors of
    another length than the most common one.  Of rows that repeat an id one
    counts."""
    vectors, anchors = (_usable(df, id_col, vector_col, label_col, scale) for df in (vectors, anchors))
    common = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, total = (common["width"], common["count"]) if common else (0, 0)
    vectors, anchors = vectors.where(F.size("v") == width), anchors.where(F.size("v") == width)
    blocks = max(1, -(-total // BLOCK_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))
    found = _searched(vectors, anchors.withColumn("bounds", F.lit(None).cast("array<struct<id:bigint,score:bigint>>")), blocks,
                      _positives(positives), "anchor_id bigint, id bigint, score bigint")
    found = materialised(_best(found, ["anchor_id"], positives))
    asked = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("bounds"))
    asked = anchors.join(asked.withColumnRenamed("anchor_id", "id"), "id")
    mined = _searched(vectors, asked, blocks, _negatives(negatives, low_percent),
                      "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    return _best(mined, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _usable(df: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                     F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    return materialised(rows.select("id", "row.label", F.transform("row.v", lambda x: F.floor(x * scale)).alias("v")))


def _searched(vectors: DataFrame, anchors: DataFrame, blocks: tuple[int, int], answer: Callable, schema: str) -> DataFrame:
    """Every block of vectors meets every block of anchors in a task of its own."""
    def block(count):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    stored = vectors.select("id", "label", "v", block(blocks[0]).alias("rows"), every(blocks[1]).alias("asked"))
    asked = anchors.select("id", "label", "v", "bounds", every(blocks[0]).alias("rows"), block(blocks[1]).alias("asked"))

    names = [part.split()[0] for part in schema.split(", ")]

    def run(asking: pa.Table, held: pa.Table) -> pa.Table:
        columns = [np.zeros(0, dtype=np.int64)] * len(names)
        if len(asking) and len(held):
            asking, held = (table.sort_by("id").combine_chunks() for table in (asking, held))
            labels = pa.chunked_array([*asking["label"].chunks, *held["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            columns = answer(Block(asking, labels[:len(asking)]), Block(held, labels[len(asking):]), asking["bounds"].combine_chunks())
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    return asked.groupBy("rows", "asked").cogroup(stored.groupBy("rows", "asked")).applyInArrow(run, schema)


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


class Summary(NamedTuple):
    """Means and deviations of some vectors' segments, each weighed so that products add up to scores."""
    means: np.ndarray
    deviations: np.ndarray


class Block:
    """Vectors in order of their ids, with segment summaries from coarse to fine."""

    def __init__(self, table: pa.Table, labels: np.ndarray):
        self.ids, self.labels = table["id"].to_numpy(), labels
        self.vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        self.summaries = [summary(self.vectors.astype(float), count) for count in SEGMENTS]


def summary(vectors: np.ndarray, segments: int) -> Summary:
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    means = np.stack([part.mean(axis=1) if part.shape[1] else np.zeros(len(part)) for part in parts], axis=1)
    left = np.stack([np.linalg.norm(part - mean[:, None], axis=1) for part, mean in zip(parts, means.T)], axis=1)
    return Summary(means * np.sqrt([part.shape[1] for part in parts]), left)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, on doubles where these are exact."""
    if np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def within(anchors: Block, rows: Block, step: slice, alive: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the ``alive`` pairs of an anchor and a row of the step can score from ``low`` to ``high`` of the anchor."""
    for own, theirs in zip(anchors.summaries, rows.summaries):
        kept = np.flatnonzero(alive.any(axis=0))
        if not len(kept):
            break
        centre = own.means @ theirs.means[step][kept].T
        spread = own.deviations @ theirs.deviations[step][kept].T
        spread += 1e-9 * (np.abs(centre) + spread) + 1e-6          # rounding never drops a pair
        alive[:, kept] &= (centre + spread >= low[:, None]) & (centre - spread <= high[:, None])
    return alive


def candidates(anchors: Block, rows: Block, alive: Callable, low: Callable, high: np.ndarray) -> Iterator[tuple]:
    """The pairs that the bounds leave, step by step: positions of anchors and of rows, and exact scores.

    ``low`` is asked again at each step, since it rises with every result found."""
    for start in range(0, len(rows.ids), STEP_ROWS):
        step = slice(start, start + STEP_ROWS)
        least = low()
        pairs = within(anchors, rows, step, alive(step), least, high)
        kept = np.flatnonzero(pairs.any(axis=0))
        scores = exact_scores(anchors.vectors, rows.vectors[step][kept])
        anchor, column = np.nonzero(pairs[:, kept] & (scores >= least[:, None]) & (scores <= high[:, None]))
        yield anchor, start + kept[column], scores[anchor, column]


class Leaders:
    """The rows with the highest scores in each of several lists; of equal scores, those that came first."""

    def __init__(self, least: np.ndarray, count: int):
        self.count, self.least = count, least        # the score that a row needs to enter each list
        self.owner, self.row, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, owner: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        owner, row, score = (np.concatenate(both) for both in ((self.owner, owner), (self.row, row), (self.score, score)))
        order = np.lexsort((row, -score, owner))
        owner, row, score = owner[order], row[order], score[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = place < self.count
        self.owner, self.row, self.score = owner[kept], row[kept], score[kept]
        full = place[kept] == self.count - 1
        self.least[self.owner[full]] = self.score[full] + 1


def _positives(count: int) -> Callable:
    def answer(anchors: Block, rows: Block, _) -> list[np.ndarray]:
        leaders = Leaders(np.full(len(anchors.ids), -np.inf), count)

        def alive(step: slice) -> np.ndarray:
            return (anchors.labels[:, None] == rows.labels[None, step]) & (anchors.ids[:, None] != rows.ids[None, step])

        for found in candidates(anchors, rows, alive, lambda: leaders.least, np.full(len(anchors.ids), np.inf)):
            leaders.add(*found)
        return [anchors.ids[leaders.owner], rows.ids[leaders.row], leaders.score]
    return answer


def _negatives(count: int, low_percent: int) -> Callable:
    def answer(anchors: Block, rows: Block, bounds: pa.ListArray) -> list[np.ndarray]:
        sizes, told = bounds.value_lengths().to_numpy(), bounds.flatten()
        positive, high = (told.field(name).to_numpy() for name in ("id", "score"))
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])       # every anchor here has a positive
        leaders = Leaders(-(-low_percent * high // 100).astype(float), count)

        def alive(step: slice) -> np.ndarray:
            return anchors.labels[:, None] != rows.labels[None, step]

        for anchor, row, score in candidates(anchors, rows, alive, lambda: np.minimum.reduceat(leaders.least, first),
                                             np.maximum.reduceat(high, first)):
            pair = np.repeat(np.arange(len(anchor)), sizes[anchor])
            owner = first[anchor][pair] + np.arange(len(pair)) - np.searchsorted(pair, pair)
            fits = (score[pair] >= leaders.least[owner]) & (score[pair] <= high[owner])
            leaders.add(owner[fits], row[pair][fits], score[pair][fits])
        anchor = np.repeat(anchors.ids, sizes)
        return [anchor[leaders.owner], positive[leaders.owner], high[leaders.owner], rows.ids[leaders.row], leaders.score]
    return answer
