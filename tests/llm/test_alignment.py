"""Test tokenizer alignment against the reference libraries, applied to one text at a time."""

from collections import Counter

import pyarrow as pa
import pytest

from shiftbook.llm.alignment import (
    GROUP_DIGEST_OUTPUT,
    Aligner,
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    align_corpus,
)
from shiftbook.llm.encoding import get_tokenizer_path
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def spellers():
    return ByteLevelTokenizer(
        get_tokenizer_path("byte_bpe_50k.json")
    ), SentencePieceTokenizer(get_tokenizer_path("piece_bpe_32k.model"))


def test_pair_count_is_bounded_by_vocabulary_bytes(spellers):
    assert (
        len(Aligner(*spellers).pairs)
        <= sum(len(token) for tokenizer in spellers for token in tokenizer.token_bytes)
        < 10**6
    )


def test_batch_without_tokens_has_no_groups(spellers):
    aligner = Aligner(*spellers)
    alignment = aligner.align(pa.array(["", "a\u2581b"]))
    assert (alignment.edges.tolist(), len(aligner.links(alignment))) == ([0, 0, 0], 0)
    assert GROUP_DIGEST_OUTPUT.render(alignment).to_pylist() == ["", ""]


def test_edge_case_long_and_duplicate_texts_match_reference(spark, spellers):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a\u2581b",
        "<s> <unk></s> <0x0A>",
        " lead",
        "trail  ",
        generate_text(1, 150_000) + " end",
    ]
    texts = dict(enumerate(edge_cases)) | dict.fromkeys(
        range(100, 400), "The unbelievable 1234 tokenizers."
    )
    extra_rows = [(None, "The tokenizers"), (100, texts[100]), (101, "another text")]
    expected, expected_pairs = plain.compute_alignment([*texts.items(), *extra_rows])

    aligned = align_corpus(documents(spark, texts, extra_rows), Aligner(*spellers))
    actual = [
        (*row[:-1], list(map(tuple, row.groups))) for row in aligned.documents.collect()
    ]
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))
    assert {
        (row.a_id, row.b_id): row.links for row in aligned.pairs.collect()
    } == expected_pairs
    assert sorted(row[0] for row in actual if not row[1]) == [
        0,
        1,
        len(EDGE_CASE_TEXTS),
    ]


def test_each_distinct_text_is_aligned_once(spark, spellers):
    text_count = spark.sparkContext.accumulator(0)

    def count_and_render(alignment):
        text_count.add(len(alignment.edges) - 1)
        return GROUP_DIGEST_OUTPUT.render(alignment)

    docs_df = documents(spark, {doc_id: f"text {doc_id % 3}" for doc_id in range(90)})
    aligned = align_corpus(
        docs_df,
        Aligner(*spellers),
        GROUP_DIGEST_OUTPUT._replace(render=count_and_render),
    )
    assert (aligned.documents.count(), text_count.value) == (90, 3)
