"""Mined negatives of made-up vectors, against all scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlecast.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, is_anchor):
    sound = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in filter(is_anchor, sound):
        vector, label = sound[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (other, _) in sound.items() if i != anchor)
        for low, positive in [s for s in scored if sound[s[1]][1] == label][:5]:
            fits = [(-s, i) for s, i in scored if sound[i][1] != label and -80 * low <= -100 * s <= -100 * low][:5]
            out |= {(anchor, positive, rank + 1, i, -low, s) for rank, (s, i) in enumerate(fits)}
    return out


def made_up_rows():
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + draw.normal(size=16) / 4).tolist(), int(draw.integers(3))) for i in range(300)]
    same = rows[7][1]                                   # one very common vector, with ties of both labels
    rows += [(i, same, i % 2) for i in range(300, 400)]
    return rows + [(400, None, 1), (401, [float("nan")] * 16, 1), (402, same, None), (403, [None] + same[1:], 1), (404, [0.0] * 16, 1), (None, same, 1)]


@pytest.mark.parametrize("rows_per_block, step", [(16_384, 2_048), (60, 16)])
def test_all_scores_agree(spark, monkeypatch, rows_per_block, step):
    monkeypatch.setattr(hn, "BLOCK_ROWS", rows_per_block)
    monkeypatch.setattr(hn, "STEP_ROWS", step)
    rows = made_up_rows()
    vectors = spark.createDataFrame([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows], SCHEMA)
    rows = [tuple(r) for r in vectors.collect()]
    vectors = vectors.union(vectors.where("vec_id = 8")).withColumns({name: F.lit(1) for name in ("id", "v", "rows", "asked", "bounds", "rank")})
    found = hn.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    assert len(found) == len(set(found)) > 0
    assert {tuple(row) for row in found} == expected(rows, lambda i: i % 10 == 0)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(none, none).count() == 0


def test_bounds_hold_and_tighten():
    draw = np.random.default_rng(2)
    a, b = draw.normal(size=(40, 32)).cumsum(axis=1), draw.normal(size=(50, 32)).cumsum(axis=1)
    widths = []
    for segments in (1, 4, 16):
        own, theirs = hn.summary(a, segments), hn.summary(b, segments)
        centre, spread = own.means @ theirs.means.T, own.deviations @ theirs.deviations.T
        assert (np.abs(a @ b.T - centre) <= spread + 1e-9).all()
        widths.append(spread.mean())
    assert widths[0] > widths[1] > widths[2]


def test_large_components_stay_exact():
    a = np.array([[1 << 30, 3]])
    assert hn.exact_scores(a, a)[0, 0] == (1 << 60) + 9
