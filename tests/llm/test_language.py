"""Tests for language identification against a reference implementation, with in-memory and table-backed models."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from shiftbook.llm.language import fit_language_model
from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df_with_conflicting_columns,
)


def identify_languages(spark, model, texts):
    return [
        row[1:]
        for row in collect_sorted_rows(
            model.identify_rows(
                documents(spark, dict(enumerate(texts))), F.col("doc_id")
            )
        )
    ]


def test_prefers_known_words_and_falls_back_to_ngrams_for_unseen_words(spark):
    north_syllables = ["sk", "jo", "år", "gg"]
    south_syllables = ["la", "mi", "ñe", "tu"]
    rows = [(generate_text(seed, 50, north_syllables), "north") for seed in range(30)]
    rows += [
        (generate_text(seed, 50, south_syllables), "south") for seed in range(20)
    ] + [("skskskskskjo", "south")]
    rows += [(text, "north") for text in EDGE_CASE_TEXTS[:4]] + [("qqq", None)]
    model = fit_language_model(
        create_df_with_conflicting_columns(spark, rows, "text string, lang string")
    )

    south_suffix_text = (
        generate_text(1, 300, north_syllables)
        + " "
        + generate_text(2, 200_000, south_syllables)
    )
    texts = [
        "Skskskskskjo",
        "skskskskskskjo",
        "lamilamilami",
        "qñq",
        south_suffix_text,
        "漢字",
        "\u0301",
        *EDGE_CASE_TEXTS[:4],
    ]
    predictions = identify_languages(spark, model, texts)
    langs, scores, _ = map(list, zip(*predictions))
    assert langs == ["south", "north", "south", "south", "south", "north"] + ["und"] * 5
    assert min(scores[:5]) > 0.5 and scores[5:] == [0.5] + [0] * 5
    assert predictions == [
        pytest.approx(expected) for expected in plain.languages(rows, texts)
    ]


@pytest.mark.parametrize("max_common", [0, 30])
def test_rare_word_and_ngram_scores_match_full_in_memory_model(spark, max_common):
    rows = [
        ("skjo " * 600_000 + "lamitu þð mi", "north"),
        (generate_text(0, 200, ["la", "mi"]) + " mi tu", "south"),
    ]
    texts = [
        "lamitu",
        "þðþ",
        "lamitu mi Lamitu",
        "mi",
        "mi",
        *EDGE_CASE_TEXTS,
        generate_text(3, 100_000),
        "lamiþ" * 20_000,
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), max_common=max_common
    )
    assert len(model.scorer.common.gains) <= max_common
    predictions = [row[:2] for row in identify_languages(spark, model, texts)]
    assert [lang for lang, _ in predictions[:5]] == ["north"] * 2 + ["south"] * 3
    assert predictions == [
        pytest.approx(expected[:2]) for expected in plain.languages(rows, texts)
    ]


def test_supports_large_number_of_languages(spark):
    langs = ["".join(letters) for letters in product("abcdefghi", repeat=3)]
    model = fit_language_model(
        spark.createDataFrame(
            [(lang, lang) for lang in langs], "text string, lang string"
        )
    )
    assert collect_sorted_rows(
        model.identify_rows(documents(spark, {None: "Hic, hic!"}), F.col("doc_id")),
        "kept",
        "lang",
    ) == [(None, "hic")]


def test_returns_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, {}).withColumn("lang", F.lit("north")))
    assert identify_languages(spark, model, ["some words"]) == [("und", 0, 0)]
