"""Score text quality with a factorisation machine.

A text is described by its hashed words and by statistics of its structure and
size.  The machine adds a weight for every feature and a low-rank interaction
for every pair of features, such as many symbols together with short lines.
All pairs are summed in linear time: half of the squared sum of the factors
less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlecast.llm.text import Slice, text_slices, words

WORD_FEATURES = 1 << 14
STATISTICS = ("chars", "words", "lines", "word_length", "line_words", "symbols", "stops", "digits", "capitals", "non_ascii",
              "repeated_words", "repeated_symbols", "symbol_ends")
FACTORS = 8
SAMPLE_ROWS = 6_000      # labelled texts that training reads, about
LIKELY = 0.3             # score from which a text counts as good


class Features(NamedTuple):
    """Non-zero features of some texts: those of text ``d`` are ``per_doc[d]`` to ``per_doc[d + 1]``."""
    index: np.ndarray
    value: np.ndarray
    per_doc: np.ndarray


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
                sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on about ``sample_rows`` texts, drawn by a hash of their id.  Rows with a null label are left out."""
    labelled = labelled.where(F.col(label_col).isNotNull())
    total = labelled.count()
    draw = F.pmod(F.xxhash64(F.lit("quality"), F.col(id_col)), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < sample_rows / max(total, 1))
    sample = sample.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("double").alias("label"))
    rows = sample.mapInArrow(_described, "id string, label double, index binary, value binary").toPandas()
    rows = rows.sort_values(["id", "index"]).reset_index(drop=True)
    counts = rows["index"].map(len).to_numpy(dtype=np.int64) // 8
    described = Features(np.frombuffer(b"".join(rows["index"]), dtype=np.int64), np.frombuffer(b"".join(rows["value"])),
                         np.concatenate([[0], np.cumsum(counts)]))
    return trained(described, rows["label"].to_numpy())


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                   carried: tuple[str, ...] = (), likely: float = LIKELY) -> DataFrame:
    """One row per row of ``docs``: id, the ``carried`` columns, the chance
    that the text is good and whether it reaches ``likely``.

    Null counts as empty; an empty text is scored by its statistics alone."""
    rows = docs.select(F.col(id_col), *carried, F.col(text_col).cast("string").alias("_text"))
    schema = StructType(rows.schema.fields[:-1]).add("score", "double").add("predicted", "integer")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chances(model, features(piece)) for piece in text_slices(batch["_text"])]
            found = np.concatenate(found or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found), pa.array((found >= likely).astype(np.int32))],
                [*batch.schema.names[:-1], "score", "predicted"])

    return rows.mapInArrow(score, schema)


def features(piece: Slice) -> Features:
    """Statistics first, then one feature per different hashed word, weighted so that texts of any length compare."""
    found, data, docs = words(piece), piece.data, len(piece.offsets) - 1
    counts = np.diff(found.per_doc)

    def each(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[piece.offsets[1:]] - sums[piece.offsets[:-1]]

    owner = np.repeat(np.arange(docs), counts)
    bucket = (found.hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    pairs, times = np.unique(owner * WORD_FEATURES + bucket, return_counts=True)
    owner, bucket = pairs // WORD_FEATURES, pairs % WORD_FEATURES
    value = np.log1p(times)
    norm = np.sqrt(np.bincount(owner, value ** 2, minlength=docs))
    value = value / norm[owner]

    size, n = np.maximum(np.diff(piece.offsets), 1), np.maximum(counts, 1)
    lines = each(data == 10) + 1
    letters = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    digits = (data >= 48) & (data <= 57)
    stops = np.isin(data, np.frombuffer(b".,;:!?'\"-()", dtype=np.uint8))
    symbols = ~(letters | digits | stops | (data <= 32))
    again = np.zeros(len(data), dtype=bool)
    again[1:] = symbols[1:] & (data[1:] == data[:-1])
    closing = np.zeros(len(data), dtype=bool)
    closing[1:] = symbols[1:] & letters[:-1]
    told = [np.log1p(size), np.log1p(counts), np.log1p(lines), each(letters) / n, np.log1p(counts / lines), each(symbols) / size,
            each(stops) / n, each(digits) / size, each((data >= 65) & (data <= 90)) / n, each(data >= 128) / size,
            np.bincount(owner, minlength=docs) / n, each(again) / n, each(closing) / n]
    statistics = np.stack(told, axis=1)

    k, per_doc = len(STATISTICS), np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=docs) + len(STATISTICS))])
    index, values = np.empty(per_doc[-1], dtype=np.int64), np.empty(per_doc[-1])
    at = per_doc[:-1, None] + np.arange(k)
    index[at], values[at] = np.arange(k), statistics
    rest = np.ones(per_doc[-1], dtype=bool)
    rest[at] = False
    index[rest], values[rest] = bucket + k, value
    return Features(index, values, per_doc)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch["text"]):
            found = features(piece)
            cuts = list(zip(found.per_doc[:-1], found.per_doc[1:]))
            own = batch.slice(piece.first, len(cuts))
            yield pa.RecordBatch.from_arrays(
                [own["id"].cast(pa.string()), own["label"], pa.array([found.index[a:b].tobytes() for a, b in cuts], pa.binary()),
                 pa.array([found.value[a:b].tobytes() for a, b in cuts], pa.binary())], ["id", "label", "index", "value"])


def _standardised(found: Features, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    statistic = found.index < len(STATISTICS)
    value = found.value.copy()
    own = found.index[statistic]
    value[statistic] = np.clip((value[statistic] - mean[own]) / scale[own], -5, 5) / np.sqrt(len(STATISTICS))
    return value


def _sums(model_factors: np.ndarray, weights: np.ndarray, index: np.ndarray, value: np.ndarray, starts: np.ndarray):
    """Per text the linear part, the summed factors, and the summed squares of the factors."""
    scaled = model_factors[index] * value[:, None]
    return (np.add.reduceat(weights[index] * value, starts), np.add.reduceat(scaled, starts, axis=0),
            np.add.reduceat((scaled ** 2).sum(1), starts), scaled)


def chances(model: QualityModel, found: Features) -> np.ndarray:
    value = _standardised(found, model.mean, model.scale)
    linear, summed, squares, _ = _sums(model.factors, model.weights, found.index, value, found.per_doc[:-1])
    raw = model.bias + linear + 0.5 * ((summed ** 2).sum(1) - squares)
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def trained(found: Features, labels: np.ndarray, epochs: int = 25, batch: int = 128, rate: float = 0.4,
            penalty: float = 1e-4) -> QualityModel:
    """Logistic loss, minimised by gradient steps that shrink per parameter; without rows, every text has an even chance."""
    k, size = len(STATISTICS), len(STATISTICS) + WORD_FEATURES
    draw = np.random.default_rng(11)
    weights, factors = np.zeros(size), draw.normal(0, 0.05, (size, FACTORS))
    if not len(labels):
        return QualityModel(0.0, weights, 0 * factors, np.zeros(k), np.ones(k))
    statistics = found.value[found.per_doc[:-1, None] + np.arange(k)]
    mean, scale = statistics.mean(0), statistics.std(0) + 1e-6
    value = _standardised(found, mean, scale)
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias = float(np.log(share / (1 - share)))
    seen_weights, seen_factors, seen_bias = np.full(size, 1e-3), np.full((size, FACTORS), 1e-3), 1e-3
    for _ in range(epochs):
        order = draw.permutation(len(labels))
        for first in range(0, len(order), batch):
            docs = order[first:first + batch]
            counts = found.per_doc[docs + 1] - found.per_doc[docs]
            ends = np.cumsum(counts)
            at = np.repeat(found.per_doc[docs] - ends + counts, counts) + np.arange(ends[-1])
            index, x = found.index[at], value[at]
            linear, summed, squares, scaled = _sums(factors, weights, index, x, ends - counts)
            raw = bias + linear + 0.5 * ((summed ** 2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[docs]) / len(docs)
            push = np.repeat(error, counts) * x
            used, which = np.unique(index, return_inverse=True)
            step = np.bincount(which, push) + penalty * weights[used]
            pull = push[:, None] * (np.repeat(summed, counts, axis=0) - scaled)
            turn = np.stack([np.bincount(which, pull[:, f]) for f in range(FACTORS)], axis=1) + penalty * factors[used]
            seen_weights[used] += step ** 2
            seen_factors[used] += turn ** 2
            seen_bias += error.sum() ** 2
            weights[used] -= rate * step / np.sqrt(seen_weights[used])
            factors[used] -= rate * turn / np.sqrt(seen_factors[used]) / 2
            bias -= rate * error.sum() / np.sqrt(seen_bias)
    return QualityModel(bias, weights, factors, mean, scale)
