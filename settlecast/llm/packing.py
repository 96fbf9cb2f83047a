"""Pack documents into training windows beside lexically similar ones.

Documents become token ids, and each is sent to the shard of its most telling
token, so related documents meet.  A shard holds an inverted index of its
documents with BM25 weights; the document statistics behind the weights cover
the whole corpus.  A window starts with a seed document, asks the index for the
unused documents most like it, and takes them in that order until it is full.
The document that crosses the end is cut, and its rest seeds the next window.

Documents that come in a given order, such as a mix of sources, keep it from
stretch to stretch: each stretch of the order is packed by itself, and only
inside it do related documents move together.

Every id lands in exactly one window.  Only the last tokens of a shard do not
fill a window; they are cut into lengths that are powers of two, which need no
padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlecast.llm.common import materialised
from settlecast.llm.text import text_slices
from settlecast.llm.token_ids import END_ID, vocabulary_text, word_ids

WINDOW = 4096
SHARD_TOKENS = 500_000       # tokens that one inverted index covers
TASK_TOKENS = 8_000_000      # tokens that one task packs
STRETCH_TOKENS = 2_000_000   # tokens of a given order that are packed together
K1, B = 1.2, 0.75
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def packed(docs: DataFrame, vocabulary_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           window: int = WINDOW, end_id: int = END_ID, order_cols: tuple[str, ...] = (),
           stretch_tokens: int = STRETCH_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids,
    its length and checksum, the document's number of ids, and its sequence
    and offset there.

    ``vocabulary_file`` is a ``tokenizers`` file; without it,
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.  Each
    document ends with ``end_id``, so a null or empty text has one id.  Long
    texts run through as many windows as they need.  Rows that repeat a
    document id are packed one by one.  No documents give no pieces.

    ``order_cols`` are whole numbers that order the documents.  Sequences then
    follow that order in stretches of about ``stretch_tokens``; without them,
    related documents come together from the whole corpus."""
    vocabulary = vocabulary_text(vocabulary_file)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        F.array(*[F.col(c) for c in order_cols]).cast("array<bigint>").alias("place"))
    tokens = materialised(texts.mapInArrow(_tokenizing(vocabulary, end_id), "doc_id bigint, place array<bigint>, ids binary"))
    counted = tokens.mapInArrow(_document_counts, "token bigint, docs bigint, ids bigint")
    counts = counted.groupBy("token").agg(F.sum("docs").alias("docs"), F.sum("ids").alias("ids")).toPandas()
    if counts.empty:
        return docs.sparkSession.createDataFrame([], PIECES)
    total_docs = int(counts.docs[counts.token == -1].iloc[0])        # token -1 stands for any token
    total_ids = int(counts.ids[counts.token == -1].iloc[0])
    counts = counts[counts.token >= 0]
    frequency = np.zeros(int(counts.token.max()) + 1)
    frequency[counts.token] = counts.docs
    idf = np.maximum(np.log((total_docs - frequency + 0.5) / (frequency + 0.5)), 0).astype(np.float32)
    shard_docs = max(2.0, SHARD_TOKENS * total_docs / total_ids)
    telling = np.argsort(np.argsort(-np.abs(np.log(np.maximum(frequency, 0.5) / shard_docs)), kind="stable"))
    keyed = tokens.mapInArrow(_telling_tokens(telling), "topic bigint, doc_id bigint, place array<bigint>, ids binary")
    order = ("place", "doc_id") if order_cols else ("topic", "doc_id")
    shards = keyed.repartitionByRange(max(1, -(-total_ids // TASK_TOKENS)), *order)
    shards = shards.sortWithinPartitions(*order, "ids")
    return shards.mapInArrow(_packing(idf, total_ids / total_docs, window, stretch_tokens if order_cols else None), PIECES)


def _tokenizing(vocabulary: str, end_id: int) -> Callable:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(vocabulary)
        for batch in batches:
            for piece in text_slices(batch["text"]):
                ids, per_doc = known.encode(piece)
                closed = np.insert(ids, per_doc[1:], end_id).astype("<u4")
                data, ends = closed.tobytes(), 4 * (per_doc + np.arange(len(per_doc)))
                rows = [_stored(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                own, place = (batch[name].slice(piece.first, len(rows)) for name in ("doc_id", "place"))
                yield pa.RecordBatch.from_arrays([own, place, pa.array(rows, pa.binary())], ["doc_id", "place", "ids"])
    return tokenize


def _stored(ids: bytes) -> bytes:
    """Little-endian 32-bit ids, as 16-bit ones behind a mark byte if they all fit."""
    wide = np.frombuffer(ids, dtype="<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\x04" + ids


def _ids(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype=f"<u{stored[0]}", offset=1)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each token of a task's documents, how many of them have it; token -1 counts documents and ids."""
    counts, docs, ids = np.zeros(1 << 16, dtype=np.int64), 0, 0
    for batch in batches:
        for stored in batch["ids"].to_pylist():
            own = _ids(stored)
            if own.max() >= len(counts):
                counts = np.concatenate([counts, np.zeros(int(own.max()) + 1 - len(counts), dtype=np.int64)])
            seen = np.unique(own)
            counts[seen] += 1
            docs, ids = docs + 1, ids + len(own)
    if docs:
        used = np.flatnonzero(counts)
        columns = [np.append(used, -1), np.append(counts[used], docs), np.append(np.zeros(len(used), np.int64), ids)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["token", "docs", "ids"])


def _telling_tokens(rank: np.ndarray) -> Callable:
    """Each document with its token of the highest rank: the one shared by about a shard's worth of documents."""
    token_of = np.argsort(rank)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = [int(token_of[rank[_ids(stored)].max()]) for stored in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(topics, pa.int64()), batch["doc_id"], batch["place"], batch["ids"]],
                                             ["topic", "doc_id", "place", "ids"])
    return tell


class Shard:
    """An inverted index of some documents' tokens with BM25 weights."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(ids) for ids in docs])
        owner = np.repeat(np.arange(len(docs)), lengths)
        pairs, tf = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
        token, doc = pairs // len(docs), pairs % len(docs)
        weight = idf[token] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[doc] / mean_length))
        told = weight > 0
        self.token, self.doc, self.weight, self.size = token[told], doc[told], weight[told], len(docs)
        self.tokens, self.first = np.unique(self.token, return_index=True)
        self.first = np.append(self.first, len(self.token))

    def nearest(self, ids: np.ndarray, free: np.ndarray) -> np.ndarray:
        """The free documents, the best match for ``ids`` first."""
        at = np.searchsorted(self.tokens, np.unique(ids))
        at = at[at < len(self.tokens)]
        at = at[np.isin(self.tokens[at], ids)]
        starts, counts = self.first[at], self.first[at + 1] - self.first[at]
        ends = np.cumsum(counts)
        postings = np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        scores = np.bincount(self.doc[postings], weights=self.weight[postings], minlength=self.size)
        candidates = np.flatnonzero(free)
        return candidates[np.argsort(-scores[candidates], kind="stable")]


class Windows:
    """Sequences being filled, and the pieces that landed in them."""

    def __init__(self, task: int, window: int):
        self.window, self.sequence, self.filled = window, task << 40, 0
        self.pieces: list[tuple] = []
        self.open: list[tuple] = []        # of the current sequence: (document id, all its ids, start, length)

    def place(self, doc_id: int, ids: np.ndarray) -> bool:
        """Append a document; true if it closed a window."""
        start, closed = 0, False
        while start < len(ids):
            length = min(len(ids) - start, self.window - self.filled)
            self.open.append((doc_id, ids, start, length))
            start, self.filled = start + length, self.filled + length
            if self.filled == self.window:
                self.close()
                closed = True
        return closed

    def close(self) -> None:
        offset = 0
        for doc_id, ids, start, length in self.open:
            checksum = zlib.crc32(ids[start:start + length].astype("<u4").tobytes())
            self.pieces.append((doc_id, start, length, checksum, len(ids), self.sequence, offset))
            offset += length
        self.sequence, self.filled, self.open = self.sequence + 1, 0, []

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two."""
        rest, left = self.open, self.filled
        self.open, self.filled = [], 0
        for doc_id, ids, start, length in rest:
            while length:
                room = (1 << (left.bit_length() - 1)) - self.filled
                part = min(length, room)
                self.open.append((doc_id, ids, start, part))
                start, length, self.filled = start + part, length - part, self.filled + part
                if part == room:
                    left -= self.filled
                    self.close()

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.pieces)) or [()] * 7
        self.pieces = []
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _packing(idf: np.ndarray, mean_length: float, window: int, stretch_tokens: int | None) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(TaskContext.get().partitionId(), window)
        rows = _rows(batches)
        for stretch in _stretches(rows, stretch_tokens) if stretch_tokens else [rows]:
            for doc_ids, docs in _shards(stretch):
                fill(windows, doc_ids, docs, Shard(docs, idf, mean_length))
                yield windows.taken()
        windows.finish()
        yield windows.taken()
    return pack


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for topic, doc_id, stored in zip(batch["topic"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"]):
            yield topic, doc_id, _ids(stored.as_py())


def _stretches(rows: Iterator[tuple], stretch_tokens: int) -> Iterator[list[tuple]]:
    """Consecutive rows of about ``stretch_tokens`` ids, by topic within each stretch."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[2])
        if size >= stretch_tokens:
            yield sorted(held, key=itemgetter(0))
            held, size = [], 0
    yield sorted(held, key=itemgetter(0))


def _shards(rows: Iterable[tuple]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    doc_ids, docs, size = [], [], 0
    for _, doc_id, ids in rows:
        doc_ids.append(doc_id)
        docs.append(ids)
        size += len(ids)
        if size >= SHARD_TOKENS:
            yield doc_ids, docs
            doc_ids, docs, size = [], [], 0
    if docs:
        yield doc_ids, docs


def fill(windows: Windows, doc_ids: list[int], docs: list[np.ndarray], shard: Shard) -> None:
    """Place every document of a shard: each new window is filled with the unused neighbours of the last document."""
    free = np.ones(len(docs), dtype=bool)
    free[0] = False
    windows.place(doc_ids[0], docs[0])
    seed = 0
    while free.any():
        for doc in shard.nearest(docs[seed], free):
            free[doc] = False
            if windows.place(doc_ids[doc], docs[doc]):
                seed = doc
                break
