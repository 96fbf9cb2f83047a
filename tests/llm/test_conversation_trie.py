"""The trie of made-up conversations, against every prefix counted in plain Python."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlecast.llm.conversation_trie import Minima, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def all_prefixes(conversations):
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node])
            for node, own in members.items()}


def found_nodes(trie):
    rows = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()
    assert len(rows) == len(set(rows))
    return {tuple(row) for row in rows}


@pytest.mark.parametrize("turns_per_task", [500_000, 30])
def test_nodes_equal_all_prefixes(spark, monkeypatch, turns_per_task):
    monkeypatch.setattr("settlecast.llm.conversation_trie.TURNS_PER_TASK", turns_per_task)
    draw = np.random.default_rng(3)
    first, many = ("system", "be brief"), {}
    for conv_id in range(120):        # most begin alike, and a third are copies of one conversation
        turns = [("user", f"question {draw.integers(3)}" + "é" * int(draw.integers(2))) for _ in range(draw.integers(6))]
        many[conv_id] = (first, ("user", "hello"), ("assistant", "hi")) if conv_id % 3 == 0 else tuple([first, *turns][:draw.integers(7)])
    rows = [(c, i, role, text) for c, turns in many.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit(name) for name in ("range", "path", "key", "sequence", "digest")})
    trie = conversation_trie(turns, spark.range(120).withColumnRenamed("id", "conv_id"))
    assert found_nodes(trie) == all_prefixes(many)
    ends = defaultdict(set)
    for row in trie.ends.collect():
        ends[bytes(row.sequence)].add(row.conv_id)
    told = defaultdict(set)
    for conv_id, turns in many.items():
        told[turns].add(conv_id)
    assert sorted(map(sorted, ends.values())) == sorted(map(sorted, told.values()))


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, -5, "user", "a"), (2, 0, "", ""), (None, 0, "user", "a"),
            (3, 0, "user", "a"), (3, 0, "user", "a")]
    user, blank = ("user", "a"), ("", "")
    expected = all_prefixes({1: (user, blank), 2: (user, blank), 3: (user, user)})
    assert found_nodes(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == expected


def test_no_conversations_and_very_long_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found_nodes(conversation_trie(none)) == set()
    assert found_nodes(conversation_trie(none, spark.range(2).withColumnRenamed("id", "conv_id"))) == {(0, 0, None, 2, 0, 1, 0)}
    rows = [(c, i, "user", "x") for c, size in ((1, 3000), (2, 2999)) for i in range(size)]
    nodes = found_nodes(conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    assert len(nodes) == 3001 and (1, 3000, 1, 1, 0, 1, 0) in nodes and (1, 0, None, 2, 1, 1, 2999) in nodes


def test_reach_equals_a_scan():
    values = np.random.default_rng(1).integers(0, 5, 77)
    minima = Minima(values)
    for start in range(len(values)):
        for least in range(6):
            right = start
            while right + 1 < len(values) and values[right + 1] >= least:
                right += 1
            left = start
            while left > 0 and values[left] >= least:
                left -= 1
            asked = np.array([start]), np.array([least])
            assert (minima.reach_right(*asked)[0], minima.reach_left(*asked)[0]) == (right, left)
