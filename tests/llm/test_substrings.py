"""Tests for the difference cover, and for word-level passage deduplication against brute force."""

import random

import pytest

from shiftbook.llm.substrings import (
    AnchorScheme,
    difference_cover,
    remove_duplicate_passages,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_ignored_rows,
)


def removed(spark, texts, window=13, also=(), **options):
    rows = remove_duplicate_passages(
        documents(spark, texts, also), window, **options
    ).collect()
    assert len(rows) == len(texts)
    return {
        row.doc_id: (row.n_words, list(map(tuple, row.spans)), row.kept) for row in rows
    }


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 25, 64])
def test_difference_cover_has_common_shift_for_every_position_pair(period):
    cover = set(difference_cover(period))
    assert len(cover) <= 2 * period**0.5
    for i in range(period):
        for j in range(period):
            assert any(
                {(i + shift) % period, (j + shift) % period} <= cover
                for shift in range(period)
            )


def test_13_word_window_uses_3_anchors_per_7_positions():
    scheme = AnchorScheme(13)
    assert (difference_cover(scheme.period), scheme.period, scheme.length) == (
        [0, 1, 3],
        7,
        7,
    )


def test_detects_full_window_at_every_offset_pair_and_ignores_shorter_matches(spark):
    texts = {}
    for case in range(2 * 49):
        length, (first_offset, second_offset) = 12 + case // 49, divmod(case % 49, 7)
        shared_words = [f"s{case}w{pos}" for pos in range(length)]
        texts[2 * case] = " ".join(
            ["early"] * first_offset + shared_words + ["on"] * (case % 3)
        )
        texts[2 * case + 1] = "\n\t".join(
            ["late"] * second_offset + shared_words + ["off"] * (case % 2)
        )
    actual = removed(spark, texts)
    assert actual == plain.remove_repeated_word_spans(texts, 13)
    assert [
        doc_id for doc_id, (_, spans, _) in sorted(actual.items()) if spans
    ] == list(range(99, 196, 2))


def test_handles_edge_case_rows_and_very_long_text(spark):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 300_000)
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2, -5)) | {
        20: f"{passage} {passage}",
        21: f"{long_text} {passage}",
        22: passage.upper(),
        23: passage.replace(" ", "\u00a0"),
        24: long_text[-200_000:],
        2**62: passage.replace(" ", " \x0b\x0c\r"),
    }
    actual = removed(spark, texts, also=make_ignored_rows(texts))
    assert actual == plain.remove_repeated_word_spans(texts, 13)
    assert [actual[doc_id][1] for doc_id in (20, 21, 22, 2**62)] == [
        [],
        [(300_000, 300_040)],
        [],
        [(0, 40)],
    ]


@pytest.mark.parametrize(("window", "crowd"), [(13, 5), (4, 1), (2, 50)])
def test_splitting_skewed_anchors_does_not_change_result(spark, window, crowd):
    rng = random.Random(window)
    letters = "ab" if window == 13 else "abcdefghij"
    texts = {
        doc_id: " ".join(rng.choices(letters, k=rng.randrange(60)))
        for doc_id in range(150)
    }
    assert removed(
        spark, texts, window, crowd=crowd
    ) == plain.remove_repeated_word_spans(texts, window)


def test_anchor_spanning_multiple_slices_preserves_first_document(spark):
    texts = {1: "again " * 60_000, 2: "again " * 60_000 + "end", 3: "again " * 12}
    actual = removed(spark, texts, crowd=10**6)
    assert [actual[doc_id][1] for doc_id in texts] == [[], [(0, 60_000)], []]
