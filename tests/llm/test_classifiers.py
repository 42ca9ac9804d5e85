"""Tests for the quality and toxicity classifiers: numerical correctness and edge-case rows."""

import math
from collections import Counter
from dataclasses import asdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftbook.llm import corpus
from shiftbook.llm.arrays import lengths_to_offsets
from shiftbook.llm.block_max import BlockMaxIndex, SparseRows
from shiftbook.llm.corpus import sample_labelled_documents
from shiftbook.llm.quality import FtrlOptimizer, HashedNgrams, fit_quality_model
from shiftbook.llm.toxicity import (
    NUM_FOLDS,
    PASSAGE_WORDS,
    calibrate,
    fit_toxicity_model,
)
from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_ignored_rows,
)

INSULTS = ["grubnik", "snorfle", "dweck"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def apply(spark, column, texts):
    """Evaluate a column expression on each text and return the values in input order."""
    rows = documents(spark, dict(enumerate(texts))).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    texts = {doc_id: f"text {doc_id}" for doc_id in range(6)} | {6: None}
    docs_df = documents(spark, texts, make_ignored_rows(texts))
    labels_df = create_labels_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (6, 0), (9, 1), (None, 1)],
    )
    assert collect_sorted_rows(sample_labelled_documents(docs_df, labels_df, 10)) == [
        (0, 1, "text 0"),
        (6, 0, ""),
    ]
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1


def test_ngrams_respect_text_boundaries_and_are_l2_normalised():
    ngrams = HashedNgrams(longest=3)
    text_indices, features, values = ngrams.of(
        pa.array(["One two!!", "", "three", "ONE   TWO !!"])
    )
    assert np.bincount(text_indices).tolist() == [3 + 2 + 1 + 1, 1, 2, 7]
    assert features[text_indices == 0].tolist() == features[text_indices == 3].tolist()
    assert np.bincount(text_indices, values**2) == pytest.approx([2, 1, 2, 2])


def test_repetition_features_are_shared_across_different_words():
    text_indices, features, _ = HashedNgrams().of(
        pa.array(["ka ka ka ka", "lo lo lo lo", "lo", "mi nu"])
    )
    first, second, single_word, no_repeats = (
        set(features[text_indices == index]) for index in range(4)
    )
    assert [len(first & other) for other in (second, single_word, no_repeats)] == [
        3,
        1,
        1,
    ]


def test_single_ftrl_step_matches_hand_computed_weights():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.1, l2=2, epochs=1)
    weights = optimizer.fit(
        [(np.array([0, 2]), np.array([1.0, 0.1]))], np.array([1]), 3
    )
    # The gradients are -0.5 and -0.05. The second is within the L1 threshold, so its weight stays zero.
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2), 0, 0]
    )


def test_quality_model_trains_across_shards_and_scores_full_texts(spark):
    def make_text(seed, num_words=40):
        return (
            generate_text(seed, num_words)
            if seed % 3
            else generate_text(seed, num_words).replace(" ", "$$$ ")
        )

    texts = {seed: make_text(seed) for seed in range(150)} | dict(
        enumerate(EDGE_CASE_TEXTS, 150)
    )
    labels_df = create_labels_df(spark, [(seed, int(seed % 3 > 0)) for seed in texts])
    model = fit_quality_model(
        documents(spark, texts, make_ignored_rows(texts)), labels_df, shard_bytes=15_000
    )

    bad_suffix_text = make_text(1001, 500) + " " + make_text(1002, 200_000)
    good_score, bad_score, bad_suffix_score, *edge_case_scores = apply(
        spark,
        model.score("text"),
        [make_text(1001), make_text(1002), bad_suffix_text, *EDGE_CASE_TEXTS],
    )
    assert good_score > 0.8 and bad_score < 0.3 and bad_suffix_score < good_score
    assert edge_case_scores[:3] == pytest.approx(
        [1 / (1 + math.exp(-model.weights[-1]))] * 3
    )
    assert all(0 <= score <= 1 for score in edge_case_scores)


def test_quality_scores_match_reference_on_unhashed_ngrams(spark):
    def extract_features(text):
        words = text.lower().split()
        values = {
            ngram: 1 + math.log(count)
            for ngram, count in Counter([*words, *pairwise(words)]).items()
        }
        return {
            ngram: value / math.hypot(*values.values())
            for ngram, value in values.items()
        } | {None: 1}

    # No n-gram repeats consecutively, and there are few enough n-grams to avoid hash collisions.
    texts = [
        "Ka lo mi ka",
        "ka $$$ nu $$$",
        "lo mi nu pe",
        "$$$ pe ra",
        "ra ka lo",
        "mi $$$ lo",
        "",
        "nu ra vo",
    ]
    labels = [1, 0, 1, 0, 1, 0]
    optimizer = FtrlOptimizer()
    model = fit_quality_model(
        documents(spark, dict(enumerate(texts))),
        create_labels_df(spark, enumerate(labels)),
    )
    weights = plain.ftrl_weights(
        [extract_features(text) for text in texts[:6]], labels, **asdict(optimizer)
    )
    margins = [
        sum(
            weights.get(ngram, 0) * value
            for ngram, value in extract_features(text).items()
        )
        for text in texts
    ]
    assert apply(spark, model.score("text"), texts) == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )


def to_sparse_rows(matrix):
    row_indices, terms = np.nonzero(matrix)
    return SparseRows(
        lengths_to_offsets(np.bincount(row_indices, minlength=len(matrix))),
        terms,
        matrix[row_indices, terms],
    )


@pytest.mark.parametrize(("rows", "block_size"), [(0, 4), (3, 64), (400, 1), (400, 16)])
def test_block_max_index_matches_full_scan(rows, block_size):
    rng = np.random.default_rng(rows)
    examples, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) for n in (rows, 300)
    )
    neighbours, scores = BlockMaxIndex(
        to_sparse_rows(examples), 30, block_size, dense_lists=8
    ).nearest(to_sparse_rows(queries), 5)
    for products, query_neighbours, query_scores in zip(
        queries @ examples.T, neighbours, scores
    ):
        top_k = sorted(
            (-product, row) for row, product in enumerate(products) if product
        )[:5]
        assert list(zip(-query_scores, query_neighbours)) == top_k + [(0, -1)] * (
            5 - len(top_k)
        )


def test_block_max_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    examples = np.tile(np.eye(10) + 0.01, (16, 1))
    index = BlockMaxIndex(to_sparse_rows(examples), 10, 16)
    calls = []
    score_block = index.score_block
    monkeypatch.setattr(
        index, "score_block", lambda *args: calls.append(args) or score_block(*args)
    )
    assert index.nearest(to_sparse_rows(examples[3:4]), 2)[0].tolist() == [[3, 13]]
    assert len(calls) == 1


def test_calibration_recovers_known_logistic_curve():
    rng = np.random.default_rng(0)
    vote_shares = rng.random(20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(3 - 6 * vote_shares))).astype(int)
    assert calibrate(vote_shares, labels)[1:] == pytest.approx((6, -3), abs=0.2)


def test_toxicity_scores_match_reference_knn_vote_over_all_words(spark):
    def make_text(seed):
        insults = [INSULTS[seed % 3]] * (1 + seed % 2) + [INSULTS[seed % 7 % 3]]
        return " ".join([generate_text(seed, 30), *insults * (seed % 5 == 0)])

    toxic_suffix_text = generate_text(1, 200_000, ["zu", "xi"]) + " Grubnik, DWECK!"
    texts = {seed: make_text(seed) for seed in range(202)} | dict(
        enumerate([toxic_suffix_text, *EDGE_CASE_TEXTS], 202)
    )
    examples = [(seed, int(seed % 5 == 0), texts[seed]) for seed in range(200)]
    docs_df = documents(spark, texts)
    all_texts = list(texts.values())
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, [example[:2] for example in examples])
    )
    predictions = sorted(model.judge_rows(docs_df, F.col("doc_id")).collect())

    vote_shares, true_labels = [], []
    for fold in range(NUM_FOLDS):
        held_out = [
            example
            for example in examples
            if crc32(example[2].encode()) % NUM_FOLDS == fold
        ]
        train_examples = [example for example in examples if example not in held_out]
        vote_shares += map(
            plain.toxic_share,
            plain.toxicity_votes(
                all_texts, train_examples, [example[2] for example in held_out]
            ),
        )
        true_labels += [example[1] for example in held_out]
    _, slope, intercept = calibrate(np.array(vote_shares), np.array(true_labels))
    for row, votes in zip(
        predictions, plain.toxicity_votes(all_texts, examples, all_texts), strict=True
    ):
        assert row.evidence == [
            (doc_id, label, pytest.approx(cosine)) for doc_id, label, cosine in votes
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-slope * plain.toxic_share(votes) - intercept)), abs=1e-6
        )
    assert apply(spark, model.score("text"), all_texts) == pytest.approx(
        [row.score for row in predictions]
    )

    toxic, clean, toxic_suffix, *edge_cases = predictions[200:]
    assert min(toxic.score, toxic_suffix.score) > 0.7 and clean.score < 0.1
    assert (toxic_suffix.terms, toxic_suffix.passage_start) == (
        ["grubnik", "dweck"],
        200_002 - PASSAGE_WORDS,
    )
    assert all(
        prediction.score < 0.1 and prediction.evidence == prediction.terms == []
        for prediction in edge_cases
    )


def test_detects_toxic_passage_at_any_position_in_long_clean_text(spark):
    # The insults are made up for the test.
    texts = {
        seed: " ".join([generate_text(seed, 30), *INSULTS * (seed % 5 == 0)])
        for seed in range(600)
    }
    labels_df = create_labels_df(spark, [(seed, int(seed % 5 == 0)) for seed in texts])
    model = fit_toxicity_model(documents(spark, texts), labels_df, max_per_label=100)
    assert np.bincount(model.jury.labels).tolist() == [100, 100]

    words = generate_text(-1, 20_000).split()
    positions = (0, 199, 9_998, 20_000)
    long_texts = [
        " ".join(words),
        *(" ".join([*words[:pos], *INSULTS, *words[pos:]]) for pos in positions),
    ]
    clean, *toxic = sorted(
        model.judge_rows(
            documents(spark, dict(enumerate(long_texts))), F.col("doc_id")
        ).collect()
    )
    assert (
        max(clean.score, clean.passage_score)
        < 0.7
        < min(row.passage_score for row in toxic)
    )
    assert all(
        pos + 3 - PASSAGE_WORDS <= row.passage_start <= pos
        for pos, row in zip(positions, toxic)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_excludes_rejected_texts_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(
        spark, {0: "stays", 1: "goes", 2: None, 3: "", 4: "goes"}, [(None, "stays")]
    )
    remaining_df = corpus.exclude_by_fingerprint(
        docs_df, docs_df.where("doc_id IN (1, 2)").select(corpus.text_fingerprint())
    )
    assert (remaining_df.columns, collect_sorted_rows(remaining_df, "doc_id")) == (
        docs_df.columns,
        [(None,), (0,)],
    )


def test_classifiers_return_neutral_score_without_training_data(spark):
    empty_df = documents(spark, {})
    labels_df = create_labels_df(spark, [])
    scores_col = F.struct(
        fit_quality_model(empty_df, labels_df).score("text"),
        fit_toxicity_model(empty_df, labels_df).score("text"),
    )
    assert apply(spark, scores_col, ["some words"]) == [(0.5, 0.5)]
    assert apply(spark, scores_col, []) == []
