"""Token ids of made-up texts, written compressed and read back."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from settlecast.llm import token_files as tf
from settlecast.llm.token_ids import words_stand_alone

SCHEMA = "doc_id long, text string"


def made_up_texts():
    words = ["Alpha", "beta,", "gamma", "ÉTÉ", "don't", "<|x|>", "12345", "漢字", "end."]
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(words, draw.integers(1, 60))) for _ in range(60)]
    return [None, "", " \n", "a" * 3000, "the same line\n" * 900, *texts, *texts[:20]]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("shard_ids, part_bytes", [(1 << 20, 64 << 20), (300, 4000)])
def test_files_hold_every_id(spark, monkeypatch, vocabulary, shard_ids, part_bytes):
    monkeypatch.setattr(tf, "PART_BYTES", part_bytes)
    # Python workers import the module anew, so the shard size travels with a copy of the writing function
    writing = tf._writing
    monkeypatch.setattr(tf, "_writing", lambda *args: writing(*args, shard_ids=shard_ids))
    file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = made_up_texts()
    docs = spark.createDataFrame([(3 * i - 20, text) for i, text in enumerate(texts)], SCHEMA).orderBy(F.rand(1))
    folder = tempfile.mkdtemp(prefix="token-files-") + "/files"
    tf.write_token_files(docs.withColumn("part", F.lit(1)), folder, file)
    tokenizer, start, expected, ids = Tokenizer.from_file(file), 0, {}, {}
    for i, text in enumerate(texts):
        own = ids[3 * i - 20] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[3 * i - 20] = (start, len(own), zlib.crc32(np.array(own, dtype="<u4").tobytes()))
        start += len(own)
    assert {row[0]: tuple(row[1:]) for row in tf.read_token_files(spark, folder).collect()} == expected

    asked = [(-20, 0, 5), (-11, 700, 9), (-8, 2000, 50), (10, 3, 4), (10, 0, 10_000), (10, 99_999, 2), (12_345, 0, 1)]
    found = tf.read_token_ranges(spark, folder, spark.createDataFrame(asked, "doc_id long, first long, count long")).collect()
    assert {(r.doc_id, r.first, r["count"]): r.ids for r in found} == {a: ids[a[0]][a[1]:a[1] + a[2]] for a in asked if a[0] in ids}


def test_no_documents_and_repeated_ids(spark):
    for rows in ([], [(None, "b"), (1, "b"), (1, "a a"), (1, "a a")]):
        folder = tempfile.mkdtemp(prefix="token-files-") + "/files"
        tf.write_token_files(spark.createDataFrame(rows, SCHEMA), folder)
        found = sorted((row.start, row.doc_id, row.n_tokens) for row in tf.read_token_files(spark, folder).collect())
        assert found == ([(0, None, 2), (2, 1, 3), (5, 1, 3), (8, 1, 2)] if rows else [])


@pytest.mark.parametrize("kinds", [3, 500, 40_000])
def test_grammar_round_trip(kinds):
    draw = np.random.default_rng(kinds)
    ids = np.tile(draw.integers(0, kinds, 25_000), 6).astype(np.uint32)
    ids[:2000] = 1
    starts = np.unique(np.append(0, draw.integers(0, len(ids), 200)))
    shard = tf.compressed(ids, starts)
    assert (shard.ids() == ids).all() and len(shard.symbols) < 0.8 * len(ids)
    for first, count in ((0, 1), (77, 500), (len(ids) - 3, 3), (5, 0)):
        assert (shard.ids(first, count) == ids[first:first + count]).all()
    begin = np.cumsum(shard.lengths[shard.symbols]) - shard.lengths[shard.symbols]
    assert np.isin(starts, begin).all()


def test_vocabularies_that_ignore_case_and_space():
    folder = os.environ["TOKENIZER_DIR"]
    told = {name: words_stand_alone(open(os.path.join(folder, name), encoding="utf-8").read()) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}
    assert told == {"word_bpe_49k.json": True, "byte_bpe_50k.json": False}
