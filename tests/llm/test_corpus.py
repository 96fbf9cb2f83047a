"""Corpus jobs on small made-up rows, against plain Python versions of what they promise."""

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from settlecast.llm import (exact_dedup, language, licenses, mixing, near_duplicates, neighbours, packing, quality,
                            repeated_lines, url_lists)
from settlecast.llm.common import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed, n, alphabet="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(2, 7))) for _ in range(n))


def odd_documents(spark):
    """Made-up texts with nulls, blanks, a very long text, copies and repeated rows."""
    base, long = prose(1, 120), prose(2, 60_000)
    texts = [None, "", "  \n\t", "...", "a", base, base, base.replace(" ", "\n", 5), base + " more", prose(3, 80), long, long + " end"]
    rows = [(i, text, "en", "web" if i % 3 else None, 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


def columns_that_clash(docs):
    names = ["id", "digest", "body", "bucket", "size", "score", "_text", "_source", "mix_slot", "words", "same", "root", "lang_pred"]
    return docs.withColumns({name: F.lit(name) for name in names})


def test_exact_copies_by_normalised_text(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    expected = Counter((i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                       for text, ids in groups.items() for i in ids)
    for bucket_bytes in (1 << 26, 100):
        found = exact_dedup.exact_duplicates(columns_that_clash(docs), bucket_bytes=bucket_bytes, max_depth=8)
        assert Counter(tuple(row)[:5] for row in found.collect()) == expected
    assert found.select("bucket").distinct().count() > 1
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    draw, texts = random.Random(4), []
    for seed in range(12):
        base = prose(seed, 60).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [None, "", "...", "one two", "One, two!", "one two"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    links = {i: {j for j, b in enumerate(sets) if j != i and a and b and len(a & b) / len(a | b) >= 0.8} for i, a in enumerate(sets)}
    result = {row.doc_id: row for row in near_duplicates.near_duplicates(columns_that_clash(docs)).collect()}
    assert {i: row.n_links for i, row in result.items()} == {i: len(own) for i, own in links.items()}
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert result[i].class_id == min(reached)


def test_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = prose(9, 200).split()
    texts = [" ".join(base[:i] + ["x"] + base[i + 1:]) for i in range(0, 30)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {(row.class_id, row.n_links) for row in near_duplicates.near_duplicates(docs).collect()} == {(0, 29)}


def test_near_duplicates_of_odd_and_no_rows(spark):
    found = near_duplicates.near_duplicates(odd_documents(spark)).collect()
    assert len(found) == 13 and {row.class_id for row in found if row.doc_id in (10, 11)} == {10}
    assert near_duplicates.near_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_pages_of_one_template_are_not_compared(spark, monkeypatch):
    template = prose(5, 150).split()
    pages = [" ".join(template + prose(1000 + i, 62).split()) for i in range(700)]      # similarity 0.55 to each other
    pages[100] = pages[600].replace(pages[600].split()[-9], "new")
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(pages)], SCHEMA)
    compared = []
    comparing = near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda texts, distinct, groups, *a: compared.append(groups.count()) or comparing(texts, distinct, groups, *a))
    found = {row.doc_id: (row.class_id, row.n_links) for row in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (i, 0) for i in range(700)} | {100: (100, 1), 600: (100, 1)}
    assert 2 <= compared[0] < 40


def test_near_copies_are_found_in_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEETING", 8)
    template, texts = prose(5, 100).split(), []
    for i in range(150):
        own = template + prose(2000 + i, 100).split()
        copy = list(own)
        for place in (20, 70, 130):
            copy[place] = "new"                 # 15 of 196 shingles change: a similarity of 0.86
        texts += [" ".join(own), " ".join(copy)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    linked = sum(row.n_links == 1 and row.class_id == row.doc_id - row.doc_id % 2 for row in near_duplicates.near_duplicates(docs).collect())
    assert linked >= 0.97 * len(texts)


def test_all_texts_of_a_crowded_prefix_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEETING", 8)
    monkeypatch.setattr(near_duplicates, "CROWD", 16)
    draw = np.random.default_rng(3)
    # made-up signatures that all begin alike in every tree; only texts i and i + 100 agree in the other values
    own = draw.integers(0, 256, (100, near_duplicates.TREES, near_duplicates.LONGEST_PREFIX), dtype=np.uint8)
    own[:, :, :2] = 7
    both = np.concatenate([own, own])
    both[100:, :, 2] += 1                                   # sorted by their values, they are far apart
    both[:100, :, 2] = draw.integers(0, 256, (100, near_duplicates.TREES))
    rows = [(i, values.tobytes()) for i, values in enumerate(both)]
    met = near_duplicates._met(spark.createDataFrame(rows, "id long, signature binary"), 2, 0.8)
    assert {tuple(row) for row in met.collect()} == {(i + 100, i) for i in range(100)}


def test_prefix_shortens_until_recall():
    lengths = [near_duplicates.prefix_length(recall=recall) for recall in (0.5, 0.99, 0.999, 0.99999)]
    assert lengths == sorted(lengths, reverse=True) and lengths[0] == near_duplicates.LONGEST_PREFIX
    assert 1 - (1 - 0.8 ** lengths[2]) ** near_duplicates.TREES >= 0.999


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {row.node: row.root for row in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_mixing_stays_within_a_block():
    parts = {"a": 50, "b": 31, "c": 17, "d": 2}
    done, period = Counter(), sum(parts.values())
    for slot, source, block, release, deadline in mixing.slot_schedule(parts):
        assert release <= slot < deadline and block == done[source]
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * a / period) < 1 for s, a in parts.items())
    assert done == parts


def test_mixing_keeps_every_document(spark):
    docs = odd_documents(spark)
    placed = mixing.mixed(columns_that_clash(docs), block_chars=100)
    assert sorted(row.doc_id for row in placed.collect()) == sorted(row.doc_id for row in docs.collect())
    rows = placed.collect()
    assert all(row.mix_release <= row.mix_slot < row.mix_deadline for row in rows)
    assert mixing.mixed(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mixed(docs, parts={"web": 1})


def test_packing_round_trip(spark):
    docs = odd_documents(spark)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.packed(columns_that_clash(docs)).toPandas()
    texts = {row.doc_id: row.text for row in docs.collect()}
    for doc_id, own in pieces[pieces.doc_id != 5].groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        own = own.sort_values("start")
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes())
            assert piece.doc_tokens == len(ids)
    lengths = pieces.groupby("sequence_id").length.sum()
    assert ((lengths & (lengths - 1)) == 0).all() and lengths.max() == packing.WINDOW
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert packing.packed(docs.limit(0)).count() == 0


def test_windows_keep_the_mix_of_sources(spark, monkeypatch):
    """Sources with words of their own, so that topics alone would part them."""
    monkeypatch.setattr(packing.packed, "__defaults__", tuple(
        30_000 if value == packing.STRETCH_TOKENS else value for value in packing.packed.__defaults__))
    monkeypatch.setattr(mixing.mixed, "__defaults__", tuple(
        2_000 if value == mixing.BLOCK_CHARS else value for value in mixing.mixed.__defaults__))
    rows = [(i, prose(i, 60, "abcd" if i % 5 else "wxyz"), None, "large" if i % 5 else "small", 0) for i in range(3000)]
    mix = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    pieces = corpus_pipeline.packed_windows(spark, mix, "").toPandas().sort_values(["sequence_id", "offset"])
    assert pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum() and pieces.doc_id.nunique() == 3000
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(text)
    parts = mixing.tempered_parts(sizes)
    chars = pieces.doc_id.map(lambda i: len(rows[i][1])) * pieces.length / pieces.doc_tokens
    small = chars.where(pieces.doc_id % 5 == 0, 0)
    stretch = pieces.length.cumsum() // 60_000
    shares = (small.groupby(stretch).sum() / chars.groupby(stretch).sum()).tolist()
    balanced = int(len(shares) * sizes["small"] / parts["small"] * sum(parts.values()) / sum(sizes.values()))
    assert balanced >= 3
    assert all(abs(share - parts["small"] / sum(parts.values())) < 0.1 for share in shares[:balanced])


def test_shard_returns_the_most_similar_first():
    docs = [np.array([1, 2, 3]), np.array([7, 8, 9]), np.array([2, 3, 4]), np.array([3, 9, 9])]
    shard = packing.Shard(docs, np.ones(10, dtype=np.float32), 3.0)
    assert shard.nearest(docs[0], np.array([False, True, True, True])).tolist() == [2, 3, 1]


def test_languages_by_family(spark):
    letters = {"de": "aeßüzkw", "en": "aethowr", "es": "aeñoíl", "fr": "aeèçux"}
    rows = [(i, prose(i, 40, letters[lang]), lang, None, 0) for i in range(240) for lang in [sorted(letters)[i % 4]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_languages(docs.where("doc_id < 160"))
    assert model.languages == {"germanic": ["de", "en"], "romance": ["es", "fr"]} and len(model.between) == 1
    found = language.predicted_languages(docs.where("doc_id >= 160"), model, carried=("lang",)).collect()
    assert np.mean([row.lang == row.lang_pred for row in found]) > 0.95 and all(0 <= row.score <= 1 for row in found)
    odd = {row.doc_id: row.lang_pred for row in language.predicted_languages(columns_that_clash(odd_documents(spark)), model).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {0, 1, 2, 3}
    untaught = language.fit_languages(docs.limit(0))
    assert {row.lang_pred for row in language.predicted_languages(docs, untaught).collect()} == {"und"}


def test_texts_stay_if_no_language_is_known(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [4, 5, 5, 6, 7, 8, 9, 10, 11] and kept.columns == docs.columns


def test_quality_of_held_out_texts(spark):
    rows = [(i, prose(i, 50) if i % 3 else prose(i, 50).replace(" ", "%%% "), float(bool(i % 3))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    model = quality.fit_quality(docs.where("doc_id < 200"))
    found = quality.quality_scores(docs.where("doc_id >= 200"), model, carried=("quality",)).collect()
    assert np.mean([row.predicted == row.quality for row in found]) > 0.95
    odd = quality.quality_scores(columns_that_clash(odd_documents(spark)), model).collect()
    assert len(odd) == 13 and all(0 <= row.score <= 1 for row in odd)
    assert quality.quality_scores(docs, quality.fit_quality(docs.limit(0))).first().score == 0.5


def test_interactions_equal_the_sum_over_pairs():
    draw = np.random.default_rng(0)
    size = len(quality.STATISTICS) + quality.WORD_FEATURES
    model = quality.QualityModel(0.1, draw.normal(size=size), draw.normal(size=(size, 8)) / 4, np.zeros(13), np.ones(13))
    index, value = np.array([20, 300, 4000]), np.array([0.5, 0.2, 0.3])
    raw = 0.1 + model.weights[index] @ value + sum(
        model.factors[index[a]] @ model.factors[index[b]] * value[a] * value[b] for a in range(3) for b in range(a))
    found = quality.chances(model, quality.Features(index, value, np.array([0, 3])))
    assert found[0] == pytest.approx(1 / (1 + np.exp(-raw)))


def test_license_statements(spark):
    texts = [None, "", "Released under the MIT License.", "mit LICENSE; mit license", "GNU Lesser General Public License v2.1",
             "Licensed under the Apache License, Version 2.0.", "summit licensed", "SPDX-License-Identifier: Apache-2.0 Apache License 2.0",
             "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    rows = [tuple(row) for row in licenses.license_scan(columns_that_clash(docs)).orderBy("doc_id").collect()]
    assert rows[0][:8] == (0, 0, 0, None, None, "", "", 0.0) and rows[1][1:8] == rows[0][1:8]
    assert rows[2][1:7] == (5, 1, 3, 3, "mit", "mit")
    assert rows[3][1:7] == (4, 2, 0, 2, "mit", "mit")
    assert rows[4][5:7] == ("gpl", "gpl,lgpl-2.1")
    assert rows[5][5:7] == ("apache", "apache,apache-2.0")
    assert rows[6][2:8] == (0, None, None, "", "", 0.0)
    assert rows[8][5:7] == ("gpl", "gpl,gpl-3.0")
    assert len(licenses.signature_rules()) > 300
    assert licenses.license_scan(odd_documents(spark)).count() == 13 and licenses.license_scan(docs.limit(0)).count() == 0


def accepted(tree):
    """Every text that a parsed expression of literals, choices and optional parts accepts."""
    texts = [""]
    for kind, value in tree:
        if str(kind) == "LITERAL":
            own = [chr(value)]
        elif str(kind) == "IN":
            own = [chr(code) for _, code in value]
        elif str(kind) == "BRANCH":
            own = [text for branch in value[1] for text in accepted(branch)]
        elif str(kind) == "SUBPATTERN":
            own = accepted(value[3])
        else:
            assert str(kind) == "MAX_REPEAT" and value[:2] == (0, 1)
            own = ["", *accepted(value[2])]
        texts = [text + part for text in texts for part in own]
    return texts


def test_license_keywords_let_every_accepted_text_pass(spark):
    for label, keyword, pattern in licenses._lines(licenses.NAMES) + licenses._lines(licenses.STATEMENTS):
        for text in accepted(re._parser.parse(pattern)):
            assert keyword in text and any(gate in f" {text} " for gate in licenses.GATES), (label, text)
    texts = ["GNU Library General Public License version 2", "MIT No Attribution", "Zero-Clause BSD"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {row.doc_id: row.labels for row in licenses.license_scan(docs).collect()}
    assert found == {0: "gpl,lgpl-2.0", 1: "mit-0", 2: "bsd-0-clause"}


def test_captures_meet_the_entries_in_force(spark):
    entries = spark.createDataFrame(
        [("Example.com/", "block", 10), ("example.com", "withdraw", 20), ("example.com", "block", 30), ("example.com/news", "allow", 32),
         ("other.org", "allow", 5), ("other.org", "block", 5), (None, "block", 1), ("odd.org", "unknown", 1)],
        "pattern string, verdict string, day int").selectExpr("pattern", "verdict", "timestamp_seconds(day) AS listed_at")
    urls = [("http://www.example.com/a?x=/b", 9), ("http://www.example.com/a", 10), ("https://example.com", 20), ("https://example.com:80/x", 31),
            ("https://example.com/news/1", 31), ("https://example.com/news/1", 32), ("https://notexample.com/", 31),
            ("ftp://other.org/", 6), (None, 6), ("http://odd.org", 6), ("http://example.com", None)]
    captures = spark.createDataFrame([(i, *row) for i, row in enumerate(urls)], "page_id long, url string, at int")
    captures = captures.selectExpr("page_id", "url", "timestamp_seconds(at) AS fetched_at", "'x' AS pattern", "'y' AS verdict")
    found = {row.page_id: row.blocked for row in url_lists.judged_captures(captures, entries).collect()}
    assert {i for i, blocked in found.items() if blocked} == {1, 3, 4, 7} and len(found) == len(urls)
    assert url_lists.judged_captures(captures.limit(0), entries).count() == 0
    assert url_lists.judged_captures(captures, entries.limit(0)).where("blocked").count() == 0


def test_repeated_passages_go_once(spark):
    passage, lines = prose(50, 55), [prose(60 + i, 12) for i in range(6)]
    texts = ["start here\n" + passage + "\nown end", "other start\n\n" + passage + "\nclean line", "\n".join(lines),
             "before\n" + "\n".join(lines) + "\nafter", prose(70, 80), "short\nown end", None, "..."]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {row.doc_id: row for row in repeated_lines.without_repeated_runs(columns_that_clash(docs)).collect()}
    assert found[1].text == "other start\n\nclean line" and found[1].kept_in == [0] and found[1].removed_words == 55
    assert found[3].text == "before\nafter" and found[3].removed_lines == 6
    assert all(found[i].text == (texts[i] or "") and not found[i].removed_lines for i in (0, 2, 4, 5, 6, 7))
    assert repeated_lines.without_repeated_runs(odd_documents(spark)).count() == 13
    assert repeated_lines.without_repeated_runs(docs.limit(0)).count() == 0


def test_repeated_passages_inside_lines(spark):
    """Every word in 50 words that an earlier place has, found by comparing all places."""
    draw, passages = random.Random(8), [prose(80 + i, 70).split() for i in range(6)]
    texts = []
    for i in range(40):
        own = prose(200 + i, 30).split()
        for _ in range(3):
            passage = draw.choice(passages)
            begin = draw.randint(0, 25)
            own += passage[begin:begin + draw.randint(20, 70)] + prose(draw.random(), 5).split()
        texts.append("".join(word + draw.choice(["  ", " ", ", ", "\n"]) for word in own))
    texts += ["again " * 300, texts[3], None]
    first, expected = {}, []
    for i, text in enumerate(texts):
        own, gone = (text or "").replace(",", " ").split(), set()
        for at in range(len(own) - 49):
            doc, start = first.setdefault(tuple(own[at:at + 50]), (i, at))
            if doc != i or at - start >= 50:
                gone.update(range(at, at + 50))
        expected.append([word for at, word in enumerate(own) if at not in gone])
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {row.doc_id: row for row in repeated_lines.without_repeated_runs(docs).collect()}
    assert [found[i].text.replace(",", " ").split() for i in range(len(texts))] == expected
    assert sum(row.removed_words > 0 for row in found.values()) > 20 and len(expected[40]) == 50 and not expected[41]


def test_repeats_go_whole_if_a_part_stands_earlier(spark):
    part, rest = prose(300, 30), [prose(310 + i, 40) for i in range(20)]
    texts = [part] + [f"{part}\n{own}" for own in rest for _ in range(2)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {row.doc_id: row.text for row in repeated_lines.without_repeated_runs(docs).collect()}
    assert all(found[i] == (texts[i] if i % 2 or not i else "") for i in found)


def test_neighbours_against_all_distances(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 16))
    vectors[7] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4003, [None] * 16), (4004, [1.0]), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit(1))
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 5 OR vec_id >= 4000")).collect()
    hits = 0
    for query in range(5, 3000, 100):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, 11))
        assert all(row.score == pytest.approx(apart[row.vec_id], abs=1e-12) for row in own)
        hits += len({row.vec_id for row in own} & set(np.argsort(apart, kind="stable")[:10].tolist()))
    assert len(found) == 300 and hits >= 0.9 * 300
    few = neighbours.nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id = 0")).collect()
    assert len(few) == 3 and neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_pipeline_keeps_rows_without_ids_and_one_of_repeated_rows(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    texts = {name: prose(seed, 90) for seed, name in enumerate("abcdef")}
    near = texts["a"].split()
    near[40] = "new"
    rows = [(None, texts["b"]), (None, texts["c"]), (1, texts["a"]), (1, texts["a"]), (2, texts["a"]), (3, " ".join(near)), (4, texts["d"]),
            (4, texts["e"]), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en" if n % 2 else None, "web" if n % 3 else None, None) for n, (i, t) in enumerate(rows)], SCHEMA)
    docs.withColumn("row", F.lit("extra")).write.parquet(f"{folder}/documents.parquet")
    exact = corpus_pipeline.one_of_each_text(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert exact.columns == [*docs.columns, "row"]
    assert Counter(row.text for row in exact.where("text > ''").collect()) == Counter([*(texts[name] for name in "abcde"), " ".join(near)])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert Counter(row.doc_id for row in packed if row.start == 0 and row.doc_id != 3 and row.doc_id != 1) == Counter([None, None, 4, 4])
    assert len({row.doc_id for row in packed} & {1, 3}) == 1


def test_pipeline_of_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_repeated_rows_get_the_license_labels_of_their_own_text(spark):
    mpl, gpl = "Mozilla Public License 2.0", "GNU General Public License version 2"
    docs = spark.createDataFrame([(1, mpl), (1, mpl), (1, gpl), (2, mpl), (None, mpl), (None, None)], "doc_id int, text string")
    alone = {text: licenses.license_scan(docs.where(F.col("text") == text).limit(1)).first().labels for text in (mpl, gpl)}
    found = [(row.doc_id, row.labels) for row in licenses.license_scan(docs).collect()]
    assert alone[mpl] == "mpl-2.0"
    assert sorted(found, key=str) == sorted([(1, alone[mpl]), (1, alone[mpl]), (1, alone[gpl]), (2, alone[mpl]),
                                            (None, alone[mpl]), (None, "")], key=str)
    places = licenses.license_detections(docs).groupBy("doc_id", "label", "first_word").count().collect()
    assert {(row.doc_id, row.label): row["count"] for row in places}[1, "mpl-2.0"] == 2 and None not in {r.doc_id for r in places}
