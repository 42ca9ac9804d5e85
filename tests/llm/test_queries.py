"""End-to-end tests for the queries and the pipeline on realistic, handcrafted and empty datasets."""

import random
import subprocess
import sys
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from statistics import mean
from string import ascii_lowercase
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftbook.llm import queries
from shiftbook.llm.tables import read_input
from shiftbook.statements import load_statement
from tests.builders import collect_multiset, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    replace_words,
    generate_text,
    create_df_with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}

QUERIES = [
    queries.quality_scores,
    queries.approximate_neighbours,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.predicted_languages,
    queries.near_duplicates,
    queries.packed_sequences,
    queries.repeated_passages,
    queries.exact_neighbours,
    queries.stored_tokens,
    queries.copied_words,
    queries.shared_prefixes,
    queries.aligned_tokens,
    corpus_pipeline.run,
]


def column(data_dir, table, column_name):
    """Read one column of a table into a dict, keyed and sorted by the table's ID column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))
    )


def write_folder(spark, folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        create_df_with_conflicting_columns(
            spark, rows_by_table.get(name, []), schema
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts(small_dir):
    return column(small_dir, "documents", "text")


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("empty_corpus"))


def test_cli_help_lists_every_query():
    command = [sys.executable, "-m", "shiftbook.llm", "--help"]
    repo_root = Path(corpus_pipeline.__file__).parent
    help_text = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, check=True
    ).stdout
    assert all(query.__name__ in help_text for query in QUERIES[:-1])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents_without_leakage(
    spark, medium_dir, tmp_path, query, label, folds, fold, threshold
):
    true_labels = column(medium_dir, "labels", label)
    rows = collect_sorted_rows(
        query(spark, medium_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert [row[:2] for row in rows] == [
        (doc_id, crc32(str(doc_id).encode()) % folds == fold)
        for doc_id in column(medium_dir, "documents", "lang")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in rows
    )
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in rows
        if is_held_out and doc_id in true_labels
    }
    for class_label in (0, 1):
        assert (
            mean(
                predicted == class_label
                for doc_id, predicted in held_out.items()
                if true_labels[doc_id] == class_label
            )
            > 0.7
        )
    assert (
        mean(predicted == true_labels[doc_id] for doc_id, predicted in held_out.items())
        > 0.93
    )

    flipped_labels = [
        (doc_id, value ^ (doc_id in held_out)) for doc_id, value in true_labels.items()
    ]
    spark.createDataFrame(flipped_labels, ["doc_id", label]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_only_df = read_input(spark, medium_dir, "documents").select("doc_id", "text")
    text_only_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_rows = collect_sorted_rows(query(spark, str(tmp_path)), "doc_id", "score")
    assert [score for _, score in rerun_rows] == pytest.approx([row[2] for row in rows])


def test_predicts_languages_of_held_out_documents_without_leakage(
    spark, small_dir, tmp_path
):
    true_langs = column(small_dir, "documents", "lang")
    rows = collect_sorted_rows(queries.predicted_languages(spark, small_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, crc32(str(doc_id).encode()) % 4 == 2) for doc_id in true_langs
    ]
    assert (
        mean(
            lang == true_langs[doc_id]
            for doc_id, held_out, lang, *_ in rows
            if held_out
        )
        > 0.97
    )
    assert all(0 <= row[3] <= 1 for row in rows)

    masked_lang = F.when(
        F.col("doc_id").isin([row[0] for row in rows if row[1]]), "leak"
    ).otherwise(F.col("lang"))
    read_input(spark, small_dir, "documents").withColumn(
        "lang", masked_lang
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.predicted_languages(spark, str(tmp_path))) == [
        pytest.approx(row) for row in rows
    ]


def test_language_stage_drops_gibberish_and_unseen_language(
    spark, medium_dir, tmp_path
):
    docs_df = read_input(spark, medium_dir, "documents").select("text", "lang")
    rng = random.Random(0)
    docs_df.where("lang != 'es'").write.parquet(f"{tmp_path}/documents.parquet")
    # Synthetic texts made of random letters.
    gibberish = [
        ("".join(rng.choices(ascii_lowercase + "     ", k=30 + 9 * n)), "none")
        for n in range(100)
    ]
    docs_df = docs_df.union(spark.createDataFrame(gibberish, docs_df.schema))

    counts_before = collect_multiset(docs_df, "lang")
    counts_after = collect_multiset(
        corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path)), "lang"
    )
    retention_rates = {
        lang: counts_after[lang,] / count for (lang,), count in counts_before.items()
    }
    assert (
        retention_rates.pop("none") == 0
        and retention_rates.pop("es") < 0.03
        and min(retention_rates.values()) >= 0.99
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.repeated_passages,
        queries.exact_neighbours,
        queries.copied_words,
    ],
)
def test_query_matches_reference_sql_in_duckdb(spark, small_dir, query):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = conn.execute(load_statement(query.__name__))
        result_df = query(spark, small_dir)
        assert result_df.columns == [name for name, *_ in expected.description]
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())


def test_approximate_search_has_high_recall(spark, small_dir):
    vectors = column(small_dir, "embeddings", "embedding")
    expected = {
        row[::2]
        for row in plain.nearest_neighbours(
            vectors, range(0, len(vectors), 50), plain.cosine, 5
        )
    }
    actual = collect_sorted_rows(
        queries.approximate_neighbours(spark, small_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_bpe_round_trip_digests_match_reference(spark, small_dir, texts):
    tokens_by_doc = {
        doc_id: plain.reference_token_ids("byte_bpe_multi_50k.tiktoken", text)
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(token_ids),
            sha256(plain.pack_ids(token_ids)).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, token_ids in tokens_by_doc.items()
    ]


def test_stored_token_checksums_match_reference(spark, small_dir, texts):
    encoded_docs = [
        [*plain.reference_token_ids("byte_bpe_50k.json", text), 0]
        for text in texts.values()
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, small_dir)) == [
        (doc_id, start, len(token_ids), crc32(plain.pack_ids(token_ids)))
        for doc_id, start, token_ids in zip(
            texts, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


def test_packed_sequence_checksums_match_reference(spark, small_dir, texts):
    tokens_by_doc = {
        doc_id: [*plain.reference_token_ids("word_bpe_49k.json", text), 2]
        for doc_id, text in texts.items()
    }
    chunks = sorted(queries.packed_sequences(spark, small_dir).collect())
    tokens_covered = defaultdict(int)
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens, chunk.offset) == (
            tokens_covered[chunk.doc_id],
            len(token_ids),
            0,
        )
        assert chunk.length == 4096 >> chunk.bucket
        assert chunk.ids_crc32 == crc32(
            plain.pack_ids(token_ids[chunk.start :][: chunk.length])
        )
        tokens_covered[chunk.doc_id] += chunk.length
    assert tokens_covered == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))


def test_aligned_token_digests_match_reference(spark, small_dir, texts):
    def hash_groups(groups):
        serialised = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        return serialised and sha256(serialised.encode()).hexdigest()

    expected = [
        (*row[:-1], hash_groups(row[-1]))
        for row in plain.compute_alignment(texts.items())[0]
    ]
    assert collect_sorted_rows(queries.aligned_tokens(spark, small_dir)) == expected


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    passage = generate_text(-1, 60).upper()
    clean = {seed: generate_text(seed + 2, 60) for seed in range(60)} | {
        60: f"one {passage}",
        61: generate_text(99, 100_000),
    }
    # The insults are made up for the test.
    toxic = {
        seed: f"{generate_text(seed, 60)} grubnik snorfle" for seed in range(100, 130)
    }
    no_words = {200: None, 201: "", 202: "12 34 !!"}
    duplicates = {300: clean[0], 301: replace_words(clean[1], [59], "e")}
    texts = (
        clean
        | toxic
        | no_words
        | duplicates
        | {400: f"{generate_text(400, 70)}:{passage}"}
    )
    rows = [
        (doc_id, text, "xx", text and len(text) or 0) for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in [*clean, *toxic] if doc_id % 10
    ]
    data_dir = write_folder(
        spark, tmp_path, documents=[*rows, rows[5], (None, *rows[6][1:])], labels=labels
    )

    docs_df = input_df = read_input(spark, data_dir, "documents")
    remaining_ids = set(texts)
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [no_words, toxic, duplicates, {}]
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df, remaining_ids = spark.read.parquet(
            f"{data_dir}/{name}"
        ), remaining_ids - set(dropped)
        assert docs_df.dtypes == input_df.dtypes
        assert {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")} - {
            None
        } == remaining_ids
    expected_texts = clean | {400: f"{generate_text(400, 70)}:"}
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]

    tokens_by_doc = defaultdict(list)
    for doc_id, _, packed_ids in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] += plain.unpack_ids(packed_ids)
    assert tokens_by_doc == {
        doc_id: [*plain.reference_token_ids("word_bpe_49k.json", text), 2]
        for doc_id, text in expected_texts.items()
    }
