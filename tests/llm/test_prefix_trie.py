"""Tests for the prefix trie against a reference implementation, and for its underlying scan operations."""

import random
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shiftbook.llm import prefix_trie
from shiftbook.llm.prefix_trie import build_trie, order_turns
from shiftbook.llm.queries import describe_trie
from shiftbook.llm.scans import (
    MAX_SEQUENTIAL_NODES,
    hash_group_members,
    rank_linked_list,
)
from shiftbook.llm.tasks import storing
from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import create_df_with_conflicting_columns

# All chat turns in this module are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("size", "max_walk"), [(1, MAX_SEQUENTIAL_NODES), (3000, 10)])
def test_ranks_shuffled_linked_list(spark, size, max_walk):
    rng = random.Random(size)
    ids = rng.sample(range(-(10**6), 10**6), size)
    gaps = rng.choices(range(5), k=size)
    nodes_df = spark.createDataFrame(
        sorted(zip(ids, [None, *ids], gaps)), "id long, previous long, gap long"
    )
    with storing(spark) as persist:
        assert collect_sorted_rows(
            rank_linked_list(nodes_df, size, persist, max_walk)
        ) == sorted(zip(ids, accumulate(gaps)))


def test_hashes_large_group_in_numeric_order(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    members = range(-3000, 90_000)
    members_df = spark.range(members.start, members.stop).withColumn(
        "owner", F.col("id") % 1000 == 0
    )
    texts = {
        group_key: ",".join(str(n) for n in members if (n % 1000 == 0) == group_key)
        for group_key in (False, True)
    }
    expected = [
        (group_key, sha256(text.encode()).hexdigest())
        for group_key, text in texts.items()
    ]
    assert (
        collect_sorted_rows(hash_group_members(members_df, ["owner"], "id")) == expected
    )


def test_small_trie_matches_hand_computed_result(spark):
    rows = [
        *make_conversation(7, "hi", "héllo", "bye"),
        *make_conversation(3, "hi", "héllo"),
        *make_conversation(5, "hi", "no"),
        *make_conversation(9, "yo"),
    ]
    trie = build_trie(
        order_turns(create_df_with_conflicting_columns(spark, rows, SCHEMA)),
        spark.range(3, 5).toDF("conv_id"),
    )
    assert collect_sorted_rows(trie.nodes) == [
        (3, 0, None, 5, 2, 3, 2 * 2 + 5),
        (3, 1, 3, 3, 2, 2, 2 * 2 + 5),
        (3, 2, 3, 2, 1, 1, 5),
        (5, 2, 3, 1, 0, 1, 0),
        (7, 3, 3, 1, 0, 1, 0),
        (9, 1, 3, 1, 0, 1, 0),
    ]
    assert collect_sorted_rows(trie.ends) == [
        (3, 3, 2),
        (4, 3, 0),
        (5, 5, 2),
        (7, 7, 3),
        (9, 9, 1),
    ]


def test_trie_matches_reference_for_wide_deep_and_edge_case_conversations(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 16)
    rng = random.Random(0)
    rows = [
        row
        for n in range(-20, 200)
        for row in make_conversation(n, *rng.choices(["a", "bb"], k=1 + n % 6))
    ]
    rows += [
        row
        for conv_id in range(200, 500)
        for row in make_conversation(conv_id, "a", f"own {conv_id}")
    ]
    rows += [
        *make_conversation(600, *["on"] * 300),
        *make_conversation(601, *["on"] * 250, "off"),
        *make_conversation(602, "bb") * 40,
    ]
    rows += [
        *make_conversation(603, "\U0001f600" * 400_000, "x"),
        *make_conversation(604, "\U0001f600" * 400_000),
        *make_conversation(None, "a"),
    ]
    rows += [
        (700, None, None, None),
        (700, -5, "user", "a"),
        (701, 9, "", ""),
        (702, 0, "use", "ra"),
    ]
    rows += [
        (703, 1, "user", "bb"),
        (703, 1, "user", "a"),
        (703, 1, "assistant", "z"),
        (703, 2**62, None, "late"),
    ]
    trie = build_trie(
        order_turns(
            create_df_with_conflicting_columns(
                spark, rng.sample(rows, len(rows)), SCHEMA
            )
        )
    )
    assert collect_sorted_rows(describe_trie(trie)) == plain.trie_nodes(
        plain.conversations(rows)
    )
