"""Join texts whose word shingles overlap, and group them.

Each text is the set of its runs of five words, and its signature has a few
MinHash values for each of several prefix trees (an LSH forest).  In each tree
texts with the same prefix meet.  Prefixes start at full length and are shortened
until a pair at the threshold meets in some tree with the target recall.  All
texts that share such a prefix meet; where they do not fit one comparison, they
are dealt into blocks, and every two blocks meet in a comparison of their own.

Texts that meet are compared by their whole signatures first.  Those that may be
similar form groups, and inside a group every pair is compared exactly on its
shingles.  Texts of one template that are no near copies form no groups.

Texts with the same words in the same order are one text from the start, with
a count.  Groups beyond ``BLOCK`` texts are compared in blocks, each pair of
blocks by a task of its own, and only counts and group links leave a task,
never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlecast.llm.common import connected_components, materialised
from settlecast.llm.text import mix, shingles, text_slices, words

SHINGLE = 5
THRESHOLD = 0.8
TREES = 25
LONGEST_PREFIX = 10
MEETING = 64           # texts that share a prefix and are compared beside other such groups in one task
CROWD = 512            # texts of a larger such group that one side of a comparison holds
DOUBT = 0.12           # how far below the threshold two signatures may agree and still be compared exactly
RECALL = 0.999
BLOCK = 512            # texts of a group that one side of a comparison holds
GROUPED_TEXTS = 1024   # texts of small groups that one task compares, about


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix at which a pair at the threshold meets in some tree with the target recall."""
    for length in range(LONGEST_PREFIX, 1, -1):
        if 1 - (1 - threshold ** length) ** trees >= recall:
            return length
    return 1


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    shingle: int = SHINGLE) -> DataFrame:
    """One row per row of ``docs``: ``class_id``, the smallest id of its group,
    and ``n_links``, the number of other rows whose text has a Jaccard
    similarity of at least ``threshold`` with this one's.

    Groups are the connected components of these links.  A text of fewer than
    ``shingle`` words is one shingle; a null or wordless text has no links and
    is its own class.  Repeated rows are links of each other."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    labels = materialised(texts.mapInArrow(_labels(shingle), "id bigint, same bigint, signature binary"))
    distinct = labels.where("same IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature"))
    distinct = materialised(distinct)
    groups = materialised(connected_components(_met(distinct, prefix_length(threshold), threshold)))
    linked = materialised(_compared(texts, distinct, groups, threshold, shingle))
    classes = connected_components(linked.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    found = (distinct.select("same", "id", "copies").join(counts, "id", "left")
             .join(classes.withColumnRenamed("node", "id"), "id", "left")
             .select("same", "copies", F.coalesce("root", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
    return labels.select("id", "same").join(found, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"))


def _labels(shingle: int) -> Callable:
    """Per text, a hash of its words in order and its signature: one byte of each MinHash value, tree after tree."""
    draw = np.random.default_rng(20240917)
    factors = draw.integers(1 << 20, 1 << 32, TREES * LONGEST_PREFIX, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, TREES * LONGEST_PREFIX, dtype=np.uint32)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch["text"]):
                found = words(piece)
                hashes, per_doc = shingles(found, shingle)
                filled = np.flatnonzero(np.diff(per_doc))
                same = np.zeros(len(per_doc) - 1, dtype=np.uint64)
                signatures = np.zeros((len(same), len(factors)), dtype=np.uint8)
                if len(filled):
                    starts = per_doc[filled]
                    order = np.arange(len(found.hashes)) - np.repeat(found.per_doc[:-1], np.diff(found.per_doc))
                    placed = mix(found.hashes + order.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    same[filled] = mix(np.add.reduceat(placed, found.per_doc[filled]))
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for k, (factor, shift) in enumerate(zip(factors, shifts)):
                        lowest = np.minimum.reduceat(short * factor + shift, starts)
                        signatures[filled, k] = lowest * np.uint32(0x9E3779B1) >> np.uint32(24)
                none = np.ones(len(same), dtype=bool)
                none[filled] = False
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(piece.first, len(same)), pa.array(same.view(np.int64), mask=none),
                     pa.array([own.tobytes() for own in signatures], pa.binary())], ["id", "same", "signature"])
    return label


def _met(distinct: DataFrame, length: int, threshold: float) -> DataFrame:
    """Links ``a, b`` between texts that meet in a tree and whose signatures agree well enough."""
    trees = F.sequence(F.lit(0), F.lit(TREES - 1))
    rows = distinct.select("id", "signature", F.explode(trees).alias("tree"))
    prefix = F.substring("signature", F.col("tree") * LONGEST_PREFIX + 1, F.lit(length))
    rows = rows.select("id", "tree", prefix.alias("prefix"))
    shared = rows.groupBy("tree", "prefix").agg(F.count("*").alias("n")).where("n > 1")
    placed = materialised(rows.join(shared, ["tree", "prefix"]))
    meetings = placed.where(F.col("n") <= MEETING).groupBy("tree", "prefix").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    meetings = meetings.select("ids").distinct()
    members = meetings.select(F.xxhash64("ids").alias("meeting"), F.explode("ids").alias("id")).join(distinct.select("id", "signature"), "id")
    members = members.groupBy("meeting").agg(F.collect_list(F.struct("id", "signature")).alias("own"))
    members = members.select(F.col("own.id").alias("ids"), F.col("own.signature").alias("signatures"))
    met = members.mapInArrow(_agreeing(threshold - DOUBT), "a bigint, b bigint")
    return met.union(_met_in_crowds(placed.where(F.col("n") > MEETING), distinct, threshold))


def _met_in_crowds(placed: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """The same links for prefixes that many texts share: every two blocks of such texts are a meeting of their own."""
    blocks = F.ceil(F.col("n") / CROWD).cast("int")
    placed = placed.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE array_remove(sequence(0, blocks - 1), block) END")
    seats = placed.withColumn("other", F.explode(others)).select(
        "id", "tree", "prefix", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        a, b = _links(table["id"].to_numpy(), table["signature"].to_pylist(), threshold - DOUBT).T
        return pa.table({"a": a, "b": b})

    return seats.join(distinct.select("id", "signature"), "id").groupBy("tree", "prefix", "low", "high").applyInArrow(link, "a bigint, b bigint")


def _agreeing(least: float) -> Callable:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.zeros((0, 2), dtype=np.int64)]
            links += [_links(np.array(ids.as_py()), own.as_py(), least) for ids, own in zip(batch["ids"], batch["signatures"])]
            a, b = np.concatenate(links).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return link


def _links(ids: np.ndarray, signatures: list[bytes], least: float) -> np.ndarray:
    """Each text that agrees with a smaller one, and the smallest id that such links lead to."""
    values = np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(ids), -1)
    agree = np.zeros((len(ids), len(ids)), dtype=np.uint8)        # a signature has fewer than 256 values
    for column in np.ascontiguousarray(values.T):
        agree += column[:, None] == column
    low = _smallest_reached(agree >= least * values.shape[1], ids)
    return np.stack([ids, low], axis=1)[low != ids]


def _compared(texts: DataFrame, distinct: DataFrame, groups: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """``id, low, links`` for texts with links: a smaller id of the same group, or the own one, and the linked rows."""
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    tasks = max(1, -(-groups.count() // GROUPED_TEXTS))
    members = (groups.join(sizes, "root").join(distinct.select("id", "copies"), F.col("node") == F.col("id"))
               .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    # Every pair of blocks, a block with itself too, is one comparison; small groups have one block and share tasks.
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    members = members.select(
        "id", "copies", "root", "block", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.lit(-1)).alias("bin"))
    members = members.withColumn("split_root", F.when(F.col("bin") < 0, F.col("root")))
    held = members.join(texts, "id")
    return held.groupBy("bin", "split_root", "low_block", "high_block").applyInArrow(
        _comparing(threshold, shingle), "id bigint, low bigint, links bigint")


def _comparing(threshold: float, shingle: int) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, roots = table["id"].to_numpy(), table["root"].to_numpy()
        copies, blocks = table["copies"].to_numpy(), table["block"].to_numpy()
        sets = []
        for piece in text_slices(table["text"]):
            hashes, per_doc = shingles(words(piece), shingle)
            sets += [np.unique(hashes[a:b]) for a, b in zip(per_doc[:-1], per_doc[1:])]
        low, links = ids.copy(), np.zeros(len(ids), dtype=np.int64)
        bounds = np.flatnonzero(np.diff(roots, prepend=roots[0] - 1, append=roots[-1] + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            similar = similar_pairs(sets[a:b], threshold)
            if len(set(blocks[a:b])) > 1:       # pairs inside a block are counted where it meets itself
                similar &= blocks[a:b, None] != blocks[None, a:b]
            links[a:b] = similar @ copies[a:b]
            low[a:b] = _smallest_reached(similar, ids[a:b])
        told = links > 0
        return pa.table({"id": ids[told], "low": low[told], "links": links[told]})
    return compare


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """A matrix that marks the pairs of different sets with a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(own) for own in sets])
    values, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(which) > 1             # a shingle of one text is in no intersection
    column = np.cumsum(shared) - 1
    told = shared[which]
    owner, which = owner[told], column[which[told]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    total = int(shared.sum())
    for start in range(0, total, width):
        a, b = np.searchsorted(which, [start, start + width])
        held = np.zeros((len(sets), min(width, total - start)), dtype=np.float32)
        held[owner[a:b], which[a:b] - start] = 1
        common += held @ held.T
    either = sizes[:, None] + sizes[None, :] - common
    similar = common >= threshold * either - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _smallest_reached(similar: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each text the smallest id that links lead to."""
    low = ids.copy()
    while True:
        reached = np.where(similar, low[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        after = np.minimum(low, reached)
        if (after == low).all():
            return low
        low = after
