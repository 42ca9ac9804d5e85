"""Tests for near-duplicate grouping against an all-pairs comparison in pure Python."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shiftbook.llm import near_duplicates
from shiftbook.llm.minhash import MinHashConfig
from shiftbook.llm.near_duplicates import find_near_duplicate_groups
from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    make_ignored_rows,
)


def make_numbered_text(start, end, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def assert_groups(spark, texts, threshold_percent, **options):
    components = plain.connected_components(texts, threshold_percent)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts, make_ignored_rows(texts)),
        MinHashConfig(threshold_percent),
        **options,
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, len(plain.shingles(texts[doc_id])), component, doc_id == component)
        for doc_id, component in sorted(components.items())
    ]
    return components


def test_minhash_signatures_estimate_jaccard_similarity():
    config = MinHashConfig(bands=200)
    for shift, jaccard in [(0, 1), (100, 0.8), (300, 0.5), (900, 0)]:
        shingle_sets = config.shingle_sets(
            pa.array(
                [make_numbered_text(0, 904), make_numbered_text(shift, 904 + shift)]
            )
        )
        assert np.mean(np.equal(*map(config.signature, shingle_sets))) == pytest.approx(
            jaccard, abs=0.05
        )


def test_grouping_handles_threshold_transitivity_casing_and_edge_cases(spark):
    cases = [
        *[make_numbered_text(0, 24, "at"), make_numbered_text(0, 21, "at")],
        *[make_numbered_text(0, 104, "below"), make_numbered_text(0, 88, "below")],
        *["One TWO", "one\ttwo\n", "one two three", "É", "é", "one\xa0two"],
        *[make_numbered_text(shift, 104 + shift) for shift in (35, 0, 21, 7, 28, 14)],
        *[
            generate_text(0, 30_000),
            generate_text(0, 29_000),
            generate_text(0, 15_000) + generate_text(1, 15_000),
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    components = assert_groups(spark, dict(enumerate(cases)), 85)
    assert list(components.values())[:19] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        *[10] * 6,
        16,
        16,
        18,
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_tiling_large_buckets_preserves_connected_components(spark, percent):
    rng = random.Random(percent)
    original = generate_text(1, 150)
    footer = generate_text(2, 80)
    variants = [
        replace_words(original, rng.sample(range(150), seed % 6), f"e{seed}")
        for seed in range(120)
    ]
    derived_variants = [
        replace_words(text, [rng.randrange(150)], "again") for text in variants[::3]
    ]
    texts_with_footer = [
        f"{generate_text(seed, rng.randint(5, 40))} {footer}" for seed in range(10, 90)
    ]
    texts = [*variants, *derived_variants, *texts_with_footer]
    rng.shuffle(texts)
    components = assert_groups(spark, dict(enumerate(texts)), percent, tile_size=8)
    assert 20 < len(set(components.values())) < 200


def test_shared_footer_and_large_duplicate_group_need_no_second_comparison(
    spark, monkeypatch
):
    link_tiles = near_duplicates._link_tiles
    tile_counts = []

    def count_and_link(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return link_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_tiles", count_and_link)
    original = generate_text(1, 150)
    footer = generate_text(2, 150)
    variants = [replace_words(original, [seed], f"e{seed}") for seed in range(100)]
    texts_with_footer = [
        f"{generate_text(seed, 30)} {footer}" for seed in range(10, 210)
    ]
    assert (
        len(
            set(
                assert_groups(
                    spark,
                    dict(enumerate(variants + texts_with_footer)),
                    85,
                    tile_size=8,
                ).values()
            )
        )
        == 201
    )
    assert tile_counts[1] == 0
