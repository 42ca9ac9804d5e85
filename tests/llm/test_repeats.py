"""Tests for suffix sorting against Python's sort, and for substring deduplication against brute force."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from shiftbook.llm.arrays import lengths_to_offsets, concat_ranges
from shiftbook.llm.repeats import (
    WINDOWS_PER_BLOCK,
    find_segments,
    remove_repeated_spans,
    deduplicate_substrings,
)
from shiftbook.llm.suffix_sort import sort_suffixes
from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    make_ignored_rows,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 30]), max_size=40
).map(b"".join)


@trials(deadline=None, derandomize=True, max_examples=150)
@given(
    text=REPETITIVE_BYTES,
    depth=st.sampled_from([1, 8, 9, 17, 40]),
    shallow=st.sampled_from([0, 8, 16]),
)
def test_sorts_suffixes_in_byte_order_within_each_bucket(text, depth, shallow):
    text += b"z" * (depth + 1)
    starts = np.arange(len(text) - depth + 1)
    buckets = np.array_split(starts, 2)
    bucket_sizes = np.array([len(bucket) for bucket in buckets])
    suffixes, run_offsets = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, bucket_sizes, depth, shallow
    )

    expected = sorted(
        (bucket_id, text[pos : pos + depth])
        for bucket_id, bucket in enumerate(buckets)
        for pos in bucket
    )
    assert sorted(suffixes) == starts.tolist()
    assert [
        (pos >= bucket_sizes[0], text[pos : pos + depth]) for pos in suffixes
    ] == expected
    assert np.diff(run_offsets).tolist() == [
        len(list(run)) for _, run in groupby(expected)
    ]


@trials(deadline=None, derandomize=True)
@given(
    texts=st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    window=st.sampled_from([1, 5, 8, 30, 100]),
)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window
):
    texts = [text.ljust(window, b"c") for text in texts]
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    starts, window_counts, anchors = find_segments(
        np.frombuffer(data, np.uint8), offsets, window
    )

    covered_positions = concat_ranges(starts, window_counts).tolist()
    anchor_by_window = {}
    assert (
        covered_positions
        == concat_ranges(offsets[:-1], np.diff(offsets) - window + 1).tolist()
    )
    for pos, anchor in zip(covered_positions, np.repeat(anchors, window_counts)):
        assert anchor_by_window.setdefault(data[pos : pos + window], anchor) == anchor


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    passage = generate_text(1, 60)
    line = generate_text(2, 12)
    long_text = generate_text(3, WINDOWS_PER_BLOCK // 2)
    window_text = "".join(rng.choices("ABCDEFGH", k=100))
    cases = [
        *EDGE_CASE_TEXTS * 2,
        *[
            window_text[:50],
            window_text[50:],
            f"1{window_text}2",
            f"3{window_text}4",
            f"5{window_text[:99]}6",
            window_text,
        ],
        *[
            f"{generate_text(seed, 9)} {passage} {generate_text(-seed, 9)}"
            for seed in range(10, 30)
        ],
        *[
            f"{generate_text(seed % 7, 6)} {line} {generate_text(seed % 11, 6)}"
            for seed in range(90)
        ],
        *[replace_words(passage, [seed], "e") for seed in range(0, 60, 3)],
        *[
            long_text,
            replace_words(long_text, range(0, 4000, 500), "e"),
            generate_text(4, 40) * 3,
            *[generate_text(5, 50)] * 40,
        ],
    ]
    return dict(zip(rng.sample(range(-500, 1 << 40), len(cases)), cases))


@pytest.mark.parametrize(
    ("window", "crowd", "batch_rows"),
    [(100, 4096, 10_000), (100, 5, 37), (20, 5, 10_000)],
)
def test_span_removal_matches_brute_force_regardless_of_partitioning(
    spark, settings, texts, window, crowd, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    actual = remove_repeated_spans(
        documents(spark, texts, make_ignored_rows(texts)), window, crowd
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (doc_id, len((text or "").encode())) for doc_id, text in texts.items()
    )
    assert {row.doc_id: (row.spans, row.kept) for row in actual} == plain.repeats(
        texts, window
    )


def test_deduplication_removes_whole_characters_and_preserves_columns(spark):
    # The multi-byte characters around the repeated digits each share a UTF-8 byte with those in the first text.
    texts = {1: "ä0123456789é", 2: "<Ĥ0123456789è>", 3: "0123456789", 4: None}
    docs_df = documents(spark, texts, make_ignored_rows(texts))
    deduplicated_df = deduplicate_substrings(docs_df, window=10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "spans") == [
        (1, texts[1], "other"),
        (2, "<>", "other"),
        (3, "", "other"),
        (4, None, "other"),
    ]
