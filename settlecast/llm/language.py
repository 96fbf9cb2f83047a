"""Identify languages in two steps: first the family, then the language within it.

Both steps use linear support vector machines, one for each pair of families
and one for each pair of related languages, so the machines that separate close
relatives are not disturbed by the rest.  A text is its relative frequencies of
hashed letter trigrams; the score of a machine is then a mean over the text's
trigrams, which takes whole texts of any length in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlecast.llm.text import LOWER, WORD, Slice, text_slices

# Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ca es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt ug uz",
    "iranian": "fa ku ps tg",
    "indo-aryan": "as bn gu hi mr ne or pa sa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "sinitic": "zh",
    "malayo-polynesian": "id jv mg mi ms su tl",
}
UNKNOWN = "und"
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 500     # labelled texts that training reads of each language, about
MAX_LANGUAGES = 500


class Machine(NamedTuple):
    """A separating plane: positive for ``left``, negative for ``right``."""
    left: str
    right: str
    weights: np.ndarray
    bias: float


class LanguageModel(NamedTuple):
    """``languages`` lists the languages of each family."""
    languages: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]


def family_of(language: str) -> str:
    code = language.lower().split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), language)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` texts of each language, drawn by a hash of their id.

    Rows with a null text or language are left out."""
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = labelled.groupBy(F.col(lang_col).alias("lang")).count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel({}, [], {})
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])])
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(id_col)), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = sample.mapInArrow(_frequencies, "lang string, features binary").toPandas().sort_values(["lang", "features"])
    if rows.empty:
        return LanguageModel({}, [], {})
    features = np.frombuffer(b"".join(rows.features), dtype=np.float32).reshape(len(rows), FEATURES)
    langs = rows.lang.to_numpy()
    families = np.array([family_of(lang) for lang in langs])
    languages = {str(f): sorted(set(langs[families == f])) for f in sorted(set(families))}
    return LanguageModel(languages, _machines(features, families),
                         {f: _machines(features[families == f], langs[families == f]) for f in languages})


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                        carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: id, the ``carried`` columns, ``lang_pred`` and ``score``.

    The score is the confidence of the closest decisions, family and language,
    multiplied.  A null text, or one without a letter, is ``und`` with score 0;
    so is every text if the model knows no language."""
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col), *carried, F.col(text_col).cast("string").alias("_text"), lettered.alias("_lettered"))
    schema = StructType(rows.schema.fields[:-2]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predicting(model), schema)


def _trigrams(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """A feature for every byte of the slice (``FEATURES`` where no letter stands) and the letters of each document."""
    data = np.where(WORD[piece.data] & ~((piece.data >= 48) & (piece.data < 58)), LOWER[piece.data], 32).astype(np.uint32)
    before, after = np.roll(data, 1), np.roll(data, -1)
    begins, ends = piece.offsets[:-1], piece.offsets[1:]
    filled = ends > begins
    before[begins[filled]] = 32
    after[ends[filled] - 1] = 32
    codes = ((before << np.uint32(16)) | (data << np.uint32(8)) | after) * np.uint32(2654435761)
    letter = data != 32
    found = np.where(letter, codes >> np.uint32(32 - 12), FEATURES)
    sums = np.concatenate([[0], np.cumsum(letter)])
    return found, sums[ends] - sums[begins]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch["text"]):
            found, letters = _trigrams(piece)
            rows = []
            for a, b, n in zip(piece.offsets[:-1], piece.offsets[1:], letters):
                counts = np.bincount(found[a:b], minlength=FEATURES + 1)[:FEATURES]
                rows.append((counts / max(n, 1)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(piece.first, len(rows)), pa.array(rows, pa.binary())],
                                             ["lang", "features"])


def _machines(features: np.ndarray, labels: np.ndarray) -> list[Machine]:
    fitted = []
    for left, right in combinations(sorted(set(labels)), 2):
        own = (labels == left) | (labels == right)
        weights, bias = support_vector_plane(features[own], np.where(labels[own] == left, 1.0, -1.0))
        fitted.append(Machine(str(left), str(right), weights, bias))
    return fitted


def support_vector_plane(features: np.ndarray, sides: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of the plane with the least squared hinge loss, both sides counting the same."""
    mean, scale = features.mean(0), np.sqrt(features.std(0) + 1e-4)
    scaled = np.hstack([(features - mean) / scale, np.full((len(features), 1), 0.1)]).astype(np.float64)
    share = np.where(sides > 0, 0.5 / max((sides > 0).sum(), 1), 0.5 / max((sides < 0).sum(), 1))
    direction = np.ones(scaled.shape[1])
    for _ in range(20):
        direction = scaled.T @ (share * (scaled @ direction))
        curvature = np.linalg.norm(direction)
        direction /= curvature
    weights = ahead = np.zeros(scaled.shape[1])
    for step in range(steps):
        slack = np.maximum(1 - sides * (scaled @ ahead), 0)
        gradient = penalty * ahead - 2 * scaled.T @ (share * slack * sides)
        after = ahead - gradient / (2.2 * curvature + penalty)
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    plane = weights[:-1] / scale
    return plane, float(0.1 * weights[-1] - plane @ mean)


def _predicting(model: LanguageModel) -> Callable:
    machines = [*model.between, *(m for own in model.within.values() for m in own)]
    planes = [np.append(m.weights, 0).astype(np.float32) for m in machines]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for piece in text_slices(batch["_text"]):
                found, letters = _trigrams(piece)
                filled = np.flatnonzero(np.diff(piece.offsets))
                margins = np.zeros((len(letters), len(machines)))
                for k, plane in enumerate(planes):
                    if len(filled):
                        margins[filled, k] = np.add.reduceat(plane[found], piece.offsets[filled], dtype=np.float64)
                margins = margins / np.maximum(letters, 1)[:, None] + [m.bias for m in machines]
                lang, score = decided(model, margins)
                langs.append(lang)
                scores.append(score)
            lang, score = np.concatenate(langs or [[]]).astype(object), np.concatenate(scores or [[]])
            unknown = ~batch["_lettered"].to_numpy(zero_copy_only=False) | (not model.languages)
            lang[unknown], score[unknown] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             [*batch.schema.names[:-2], "lang_pred", "score"])
    return predict


def decided(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language with the most wins within the family with the most wins, and the confidence."""
    families = list(model.languages)
    between = len(model.between)
    family, score = _winners(families, model.between, margins[:, :between])
    lang = np.full(len(margins), UNKNOWN, dtype=object)
    at = between
    for f, name in enumerate(families):
        machines, own = model.within[name], family == f
        best, sure = _winners(model.languages[name], machines, margins[own, at:at + len(machines)])
        lang[own] = np.array(model.languages[name], dtype=object)[best]
        score[own] *= sure
        at += len(machines)
    return lang, score


def _winners(names: list[str], machines: list[Machine], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's class with the most won pairs, ties to the larger margins, and its least confidence in any pair."""
    chance = 1 / (1 + np.exp(-np.clip(3 * margins, -30, 30)))
    wins, least = np.zeros((len(margins), max(len(names), 1))), np.ones((len(margins), max(len(names), 1)))
    for k, machine in enumerate(machines):
        for name, own in ((machine.left, chance[:, k]), (machine.right, 1 - chance[:, k])):
            i = names.index(name)
            wins[:, i] += (own > 0.5) + own / (2 * len(machines))
            least[:, i] = np.minimum(least[:, i], own)
    best = wins.argmax(1)
    return best, least[np.arange(len(best)), best]
