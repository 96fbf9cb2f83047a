"""Delete passages that repeat an earlier place in the corpus.

A passage repeats if ``sure_words`` words in a row stand at an earlier place;
it may begin and end inside a line.  Such a stretch of words is found through
its anchor: of the runs of ``run_words`` words in it, the one with the smallest
hash.  Equal stretches have equal anchors, so only places whose anchor occurs
again are looked at.

Neighbouring stretches mostly share their anchor, and together they are its
context.  Where a whole context repeats, which is the inside of every long
copy, one row settles it.  Only contexts that differ around the same anchor,
as at the ends of a copy, are compared stretch by stretch.  Each place is held
against the first one with the same words, so a very common passage costs a
bounded number of rows per occurrence, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlecast.llm.common import materialised
from settlecast.llm.text import span_hashes, text_slices, words

RUN_WORDS = 25
SURE_WORDS = 50
DOC = "doc struct<id:bigint,version:bigint>"


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_words: int = RUN_WORDS,
                          sure_words: int = SURE_WORDS) -> DataFrame:
    """One row per row of ``docs``: the text without its repeated passages, how
    many whole lines and how many words went, and the ids of the documents that
    have them first.

    Every word goes that lies in ``sure_words`` words which an earlier place
    has too, and no other; a place that overlaps the first one is not a repeat.
    Places are ordered by document id, then position.  Words are equal without
    regard to ASCII letter case, and what stands between them does not count.
    A line goes as a whole with its last word; lines without words stay.  Null
    counts as empty.  Rows that repeat an id and its text count as one document."""
    text = F.col(text_col).cast("string")
    texts = docs.select(F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version")).alias("doc"), text.alias("text"))
    anchors = materialised(texts.mapInArrow(
        _anchors(run_words, sure_words), f"{DOC}, starts array<int>, sizes array<int>, anchors array<bigint>, contexts array<bigint>"))
    anchors = anchors.select("doc", F.inline(F.arrays_zip("starts", "sizes", "anchors", "contexts")).alias("start", "size", "anchor", "context"))
    again = anchors.groupBy("anchor").agg(F.count("*").alias("anchored")).where("anchored > 1")
    anchors = materialised(anchors.join(again, "anchor").select("doc", "start", "size", "context", "anchored"))
    anchors = materialised(_beside_first(anchors, "context", sure_words))
    differing = anchors.where("NOT repeated AND alike < anchored").groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    # Not materialised: in one query with the last join, the texts are shuffled once for both.
    stretches = differing.join(texts, "doc").mapInArrow(_stretches(sure_words), f"{DOC}, start int, size int, stretch bigint")
    gone = anchors.select("doc", "start", "size", "source", "repeated").union(
        _beside_first(stretches, "stretch", sure_words).select("doc", "start", "size", "source", "repeated"))
    gone = gone.where("repeated").groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("gone"),
                                                     F.array_sort(F.collect_set("source")).alias("kept_in"))
    return texts.join(gone, "doc", "left").mapInArrow(
        _cut, f"`{id_col}` bigint, text string, removed_lines int, removed_words int, kept_in array<bigint>")


def _beside_first(places: DataFrame, key: str, sure_words: int) -> DataFrame:
    """Places with the number of those ``alike``, the document of the first one, and whether they repeat it."""
    first = places.groupBy(key).agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("alike"))
    overlaps = (F.col("doc") == F.col("first.doc")) & (F.col("start") - F.col("first.start") < sure_words)
    return places.join(first, key).withColumn("repeated", ~overlaps).withColumn("source", F.col("first.doc.id")).drop("first", key)


def anchored(hashes: np.ndarray, per_doc: np.ndarray, run_words: int, sure_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each anchor of the documents' words: its hash, and where its context begins and ends."""
    none = np.zeros(0, dtype=np.int64)
    if len(hashes) < sure_words:
        return none.astype(np.uint64), none, none
    at = np.arange(len(hashes) - run_words + 1)
    runs = span_hashes(hashes, at, at + run_words)
    best, width, full = at, 1, sure_words - run_words + 1
    while width < full:                      # the first smallest run among ``width`` in a row, for every place
        step = min(width, full - width)
        one, other = best[:-step], best[step:]
        best, width = np.where(runs[other] < runs[one], other, one), width + step
    doc_end = np.repeat(per_doc[1:], np.diff(per_doc))
    starts = np.flatnonzero(np.arange(len(best)) + sure_words <= doc_end[:len(best)])
    chosen = best[starts]
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(new[1:], len(chosen))[:len(new)] - 1
    return runs[chosen[new]], starts[new], starts[last] + sure_words


def _anchors(run_words: int, sure_words: int) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch["text"]):
                found = words(piece)
                hashes, starts, ends = anchored(found.hashes, found.per_doc, run_words, sure_words)
                contexts = span_hashes(found.hashes, starts, ends)
                own = np.searchsorted(starts, found.per_doc)
                begins = np.repeat(found.per_doc[:-1], np.diff(own))
                columns = [(starts - begins).astype(np.int32), (ends - starts).astype(np.int32), hashes.view(np.int64), contexts.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(piece.first, len(own) - 1), *[_lists(own, values) for values in columns]],
                    ["doc", "starts", "sizes", "anchors", "contexts"])
    return describe


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _spans(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
    spans = column[row].values
    return spans.field("start").to_numpy().astype(np.int64), spans.field("size").to_numpy().astype(np.int64)


def _stretches(sure_words: int) -> Callable:
    """Every stretch of words inside the spans, with its hash."""
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch["text"]):
                found = words(piece)
                rows, places = [], []
                for row, begin in enumerate(found.per_doc[:-1]):
                    starts, sizes = _spans(batch["spans"], piece.first + row)
                    counts = sizes - sure_words + 1
                    own = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    rows.append(np.full(len(own), piece.first + row))
                    places.append(own + begin)
                rows, places = np.concatenate(rows), np.concatenate(places)
                hashes = span_hashes(found.hashes, places, places + sure_words)
                starts = places - found.per_doc[rows - piece.first]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(pa.array(rows)), pa.array(starts.astype(np.int32)),
                     pa.array(np.full(len(rows), sure_words, dtype=np.int32)), pa.array(hashes.view(np.int64))],
                    ["doc", "start", "size", "stretch"])
    return cut_up


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        lines, counts = [0] * len(texts), [0] * len(texts)
        for row in np.flatnonzero(batch["gone"].is_valid().to_numpy(zero_copy_only=False)):
            texts[row], lines[row], counts[row] = without_words(texts[row], *_spans(batch["gone"], int(row)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc"].field("id"), pa.array([text or "" for text in texts], pa.string()), pa.array(lines, pa.int32()),
             pa.array(counts, pa.int32()), batch["kept_in"]], ["id", "text", "removed_lines", "removed_words", "kept_in"])


def without_words(text: str, starts: np.ndarray, sizes: np.ndarray) -> tuple[str, int, int]:
    """The text without the spans of words and what follows each word on its line; the whole lines and words that went."""
    (piece,) = text_slices(pa.array([text]))
    found = words(piece)
    gone = _covered(starts, starts + sizes, len(found.starts))
    feeds = np.append(np.flatnonzero(piece.data == 10), len(piece.data))
    line = np.searchsorted(feeds, found.starts)
    ends = np.minimum(np.append(found.starts[1:], len(piece.data)), feeds[line])
    dropped = _covered(found.starts[gone], ends[gone], len(piece.data))
    emptied = np.setdiff1d(line[gone], line[~gone])
    stay = np.ones(len(feeds), dtype=bool)
    stay[emptied] = False
    begins = np.append(0, feeds[:-1] + 1)
    kept = [piece.data[a:b][~dropped[a:b]].tobytes() for a, b in zip(begins[stay], feeds[stay])]
    return b"\n".join(kept).decode("utf-8"), len(emptied), int(gone.sum())


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0
