"""Token ids of a corpus in compressed files that can be read from any place.

Documents are written in ascending order of their ids, in shards.  Each shard
is compressed by its own grammar (Re-Pair): the most frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, until no
pair is frequent.  Every round replaces many pairs at once; where two of them
overlap, the more frequent one goes first.  Pairs never cross documents, so
each document begins at a symbol.

A shard is one row of a Parquet file:

* ``part, start, n_ids``: the part of the corpus, how many ids of it come
  before the shard, and how many the shard has;
* ``doc_ids, doc_starts``: its documents, and where each begins among the ids;
* ``terminals``: the token id of each of the first symbols;
* ``rules``: for every further symbol the two symbols that it stands for;
* ``lengths``: how many ids each symbol stands for;
* ``symbols``: the compressed shard, each symbol in ``width`` bytes, as in the rules.

With the lengths, the symbol that holds any id is found without decoding those
before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlecast.llm.text import text_slices
from settlecast.llm.token_ids import END_ID, vocabulary_text, word_ids

PART_BYTES = 64 << 20        # text that one task writes, about
SHARD_IDS = 1 << 20          # ids that one grammar compresses, about
SYMBOLS = 1 << 16            # symbols of a grammar that two bytes each hold; one with more token ids takes four
USES = 4                     # how often a pair must occur to be replaced
PAIRS = 4_096                # pairs that one round replaces
PROGRESS = 0.01              # share of the symbols that a round must save for another one

FILES = ("part int, start bigint, n_ids bigint, doc_ids array<bigint>, doc_starts array<bigint>, "
         "width int, terminals binary, rules binary, lengths binary, symbols binary")


def write_token_files(docs: DataFrame, folder: str, vocabulary_file: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Tokenize every whole text and write its ids and ``end_id`` to ``folder``, which must not exist yet.

    A null or empty text has only ``end_id``.  Rows without a document id come
    first; rows that repeat one follow each other in the order of their texts.
    ``vocabulary_file`` is as for ``vocabulary_text``."""
    vocabulary = vocabulary_text(vocabulary_file)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parts = texts.repartitionByRange(max(1, -(-size // PART_BYTES)), "doc_id").sortWithinPartitions("doc_id", "text")
    parts.mapInArrow(_writing(vocabulary, end_id), FILES).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from its file.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the ids as little-endian 32-bit numbers."""
    files = spark.read.schema(FILES).parquet(folder)
    return files.mapInArrow(_reading(part_starts(files)), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_token_ranges(spark: SparkSession, folder: str, ranges: DataFrame) -> DataFrame:
    """``doc_id, first, count, ids`` for parts of documents: ``ranges`` has ``doc_id``, the position ``first``
    of the first wanted id in its document, and their ``count``.

    Only the symbols that hold the wanted ids are decoded.  A range ends with
    its document; one of an unknown document gives no row."""
    files = spark.read.schema(FILES).parquet(folder)
    places = files.select(F.col("part").alias("of_part"), F.col("start").alias("of_start"), F.posexplode("doc_ids").alias("place", "doc_id"))
    asked = ranges.select(F.col("doc_id").cast("long"), F.col("first").cast("long"), F.col("count").cast("long")).join(places, "doc_id")

    def decode(wanted: pa.Table, shards: pa.Table) -> pa.Table:
        ids = []
        for row in shards.to_pylist() if len(wanted) else []:
            shard, ends = stored_shard(row), [*row["doc_starts"], row["n_ids"]]
            for place, first, count in zip(*(wanted[name].to_pylist() for name in ("place", "first", "count"))):
                begin = ends[place] + first
                ids.append(shard.ids(begin, max(0, min(count, ends[place + 1] - begin))).tolist())
        return pa.table([wanted["doc_id"], wanted["first"], wanted["count"], pa.array(ids, pa.list_(pa.int64()))], ["doc_id", "first", "count", "ids"])

    return asked.groupBy("of_part", "of_start").cogroup(files.groupBy("part", "start")).applyInArrow(
        decode, "doc_id bigint, first bigint, count bigint, ids array<bigint>")


def part_starts(files: DataFrame) -> list[int]:
    """For each part of the corpus how many ids come before it: one number per written file."""
    sizes = {row["part"]: row["ids"] for row in files.groupBy("part").agg(F.sum("n_ids").alias("ids")).collect()}
    counts = [sizes.get(part, 0) for part in range(max(sizes, default=-1) + 1)]
    return [0, *np.cumsum(counts).tolist()][:-1] if counts else []


def _reading(starts: list[int]) -> Callable:
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, begin = stored_shard(row).ids().tobytes(), np.array(row["doc_starts"])
                ends = np.append(begin[1:], row["n_ids"])
                checks = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), ends.tolist())]
                columns = [row["doc_ids"], begin + row["start"] + starts[row["part"]], ends - begin, checks]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])
    return documents


def _writing(vocabulary: str, end_id: int, shard_ids: int = SHARD_IDS) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, start = word_ids(vocabulary), TaskContext.get().partitionId(), 0
        held, size = [], 0
        for batch in batches:
            for piece in text_slices(batch["text"]):
                ids, per_doc = known.encode(piece)
                held.append((batch["doc_id"].slice(piece.first, len(per_doc) - 1).to_pylist(), np.insert(ids, per_doc[1:], end_id), np.diff(per_doc) + 1))
                size += len(held[-1][1])
                if size >= shard_ids:
                    yield _shard_row(held, part, start)
                    held, start, size = [], start + size, 0
        if held:
            yield _shard_row(held, part, start)
    return write


def _shard_row(held: list[tuple], part: int, start: int) -> pa.RecordBatch:
    doc_ids, ids, lengths = zip(*held)
    ids, starts = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])[:-1]
    shard = compressed(ids, starts)
    values = [part, start, len(ids), [doc_id for own in doc_ids for doc_id in own], starts, shard.symbols.itemsize,
              shard.terminals.tobytes(), shard.rules.tobytes(), shard.lengths.tobytes(), shard.symbols.tobytes()]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, kinds)],
                                      [field.split()[0] for field in FILES.split(", ")])


class Shard(NamedTuple):
    """A grammar and the symbols it left: token ids of the first symbols, two symbols for each further one, and how many ids each has."""
    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def ids(self, first: int = 0, count: int | None = None) -> np.ndarray:
        """The ids from position ``first`` on."""
        sizes = self.lengths[self.symbols]
        ends = np.cumsum(sizes, dtype=np.int64)
        if count is None:                       # every symbol is expanded once, then copied
            told = self.terminals[expanded(np.arange(len(self.lengths)), self.rules, len(self.terminals))]
            begin = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
            return told[np.repeat(begin[self.symbols] - ends + sizes, sizes) + np.arange(ends[-1])]
        low, high = np.searchsorted(ends, [first, first + count - 1], side="right")
        skipped = first - (int(ends[low - 1]) if low else 0)
        return self.terminals[expanded(self.symbols[low:high + 1], self.rules, len(self.terminals))][skipped:skipped + count]


def stored_shard(row: dict) -> Shard:
    symbol = f"<u{row['width']}"
    return Shard(np.frombuffer(row["terminals"], "<u4"), np.frombuffer(row["rules"], symbol).reshape(-1, 2),
                 np.frombuffer(row["lengths"], "<u4"), np.frombuffer(row["symbols"], symbol))


def compressed(ids: np.ndarray, starts: np.ndarray) -> Shard:
    """The grammar of a shard whose documents begin at ``starts``."""
    present = np.bincount(ids) > 0
    terminals = np.flatnonzero(present)
    narrow = len(terminals) <= SYMBOLS // 2
    limit, bits, kind = (SYMBOLS, 16, np.uint32) if narrow else (SYMBOLS ** 2, 32, np.uint64)
    symbols = (np.cumsum(present) - 1)[ids].astype(kind)
    begins = np.zeros(len(ids), dtype=bool)
    begins[starts] = True
    rules, lengths = [np.zeros((0, 2), dtype=kind)], np.ones(len(terminals), dtype=np.uint32)
    while len(lengths) < limit:
        pairs = symbols[:-1] << kind(bits) | symbols[1:]
        chosen, places = frequent_pairs(pairs, begins[1:], min(PAIRS, limit - len(lengths)))
        if len(places) <= PROGRESS * len(symbols):
            break
        rules.append(np.stack([chosen >> kind(bits), chosen & kind((1 << bits) - 1)], axis=1))
        symbols[places] = len(lengths) + np.searchsorted(chosen, pairs[places])
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)])
        kept = np.ones(len(symbols), dtype=bool)
        kept[places + 1] = False
        symbols, begins = symbols[kept], begins[kept]
    stored = f"<u{bits // 8}"
    return Shard(terminals.astype("<u4"), np.concatenate(rules).astype(stored), lengths.astype("<u4"), symbols.astype(stored))


def frequent_pairs(pairs: np.ndarray, closed: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs to replace, in ascending order, and where; no two places overlap, and ``closed`` ones are left out."""
    ordered = np.sort(pairs[~closed])
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    counts = np.diff(np.append(first, len(ordered)))
    often = np.flatnonzero(counts >= USES)
    often = np.sort(often[np.argsort(-counts[often], kind="stable")[:limit]])
    chosen = ordered[first[often]]
    if not len(chosen):
        return chosen, often
    rank = np.empty(len(often), dtype=np.int32)
    rank[np.argsort(-counts[often], kind="stable")] = np.arange(len(often))
    slots = np.zeros(1 << 16, dtype=np.int32)                   # of pairs that share a slot, one waits for the next round
    slots[_slot(chosen)] = np.arange(len(chosen))
    which = slots[_slot(pairs)]
    places = np.flatnonzero((chosen[which] == pairs) & ~closed)
    which = which[places]

    # Of overlapping places the one whose pair is most frequent wins; in a run of one symbol every other place does.
    order = rank[which]
    touches = np.diff(places) == 1
    begins = np.append(True, ~touches | (order[1:] != order[:-1]))
    index = np.arange(len(places))
    order = 2 * order + (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2
    wins = np.append(True, ~touches | (order[1:] < order[:-1])) & np.append(~touches | (order[:-1] < order[1:]), True)
    used = np.bincount(which[wins], minlength=len(chosen)) >= USES
    return chosen[used], places[wins & used[which]]


def _slot(pairs: np.ndarray) -> np.ndarray:
    if pairs.itemsize == 8:
        pairs = pairs ^ pairs >> np.uint64(29)
    return (pairs.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def expanded(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The first symbols that all symbols stand for."""
    while True:
        ruled = symbols >= terminals
        if not ruled.any():
            return symbols
        ends = np.cumsum(1 + ruled)
        wide = np.repeat(symbols, 1 + ruled)
        pair = rules[symbols[ruled] - terminals]
        wide[ends[ruled] - 2], wide[ends[ruled] - 1] = pair[:, 0], pair[:, 1]
        symbols = wide
