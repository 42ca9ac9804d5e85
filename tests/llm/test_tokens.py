"""Test encoding, decoding, packing and token files against the reference tokenizer libraries."""

import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shiftbook.llm import encoding
from shiftbook.llm.byte_bpe import (
    ByteBpe,
    decode_ids,
    encode_text,
    merge_bytes,
    read_ranks,
    round_trip,
)
from shiftbook.llm.encoding import JsonTokenizer, get_tokenizer_path
from shiftbook.llm.packing import pack_documents
from shiftbook.llm.perfect_hash import PerfectHash
from shiftbook.llm.token_files import TokenFiles, write_token_files
from shiftbook.llm.wavelet import WaveletMatrix, build_planes
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_ignored_rows,
)
from tests.llm.plain import reference_token_ids, pack_ids, unpack_ids

RANKS = "byte_bpe_multi_50k.tiktoken"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r'.,sStZ1é\u0301\u0338<Σİ漢\x85\xa0\x1c\u180e\u2003\u2028\u3000",
        "  ",
        "'ll",
        " the",
    ]
)

TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *[generate_text(seed, seed**2) for seed in range(25)],
            generate_text(0, 9000),
        ],
        -5,
    )
)


@pytest.fixture(scope="module")
def encoders():
    bpe_encoders = {RANKS: ByteBpe(read_ranks(get_tokenizer_path(RANKS)))}
    return bpe_encoders | {
        name: JsonTokenizer(get_tokenizer_path(name)) for name in (BYTES, WORDS)
    }


@pytest.fixture
def many_partitions(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [RANKS, BYTES, WORDS])
@trials(deadline=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join), max_size=6)
)
def test_per_word_encoding_matches_full_text_reference(encoders, name, texts):
    assert encode_texts(encoders[name], texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_encoding_matches_reference_for_assigned_and_unassigned_code_points(encoders):
    characters = map(
        chr, [*range(0x3100), *range(0x3100, 0xD800, 7), *range(0xE000, 0x40000, 23)]
    )
    texts = [f"{character}'s 1{character}1" for character in characters]
    assert encode_texts(encoders[RANKS], texts) == [
        reference_token_ids(RANKS, text) for text in texts
    ]


def test_cache_collisions_and_overflow_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_MEMO_SLOT_BITS", 3)
    monkeypatch.setattr(encoding, "_MEMO_BYTES", 8000)
    encoder = JsonTokenizer(get_tokenizer_path(BYTES))
    for text in (generate_text(seed, 100) for seed in range(10)):
        assert encode_texts(encoder, [text]) == [reference_token_ids(BYTES, text)]


def test_rejects_tokenizer_that_does_not_encode_words_independently(tmp_path):
    definition = json.loads(get_tokenizer_path(BYTES).read_text(encoding="utf-8"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="independently"):
        JsonTokenizer(tmp_path / "prefixing.json")


@trials(deadline=None, derandomize=True)
@given(
    keys=st.sets(st.binary(min_size=1, max_size=3), min_size=1),
    other=st.binary(min_size=4),
)
def test_perfect_hash_is_minimal_and_detects_unknown_keys(keys, other):
    *slots, unknown_slot = PerfectHash(list(keys)).find(
        pa.array([*keys, other], pa.binary())
    )
    assert (sorted(slots), unknown_slot) == (list(range(len(keys))), -1)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3, b"aaab": 4}
    assert [
        merge_bytes(piece, ranks) for piece in (b"b", b"aaa", b"aab", b"baaab")
    ] == [[1], [3, 0], [0, 2], [1, 4]]


def test_rejects_unknown_ids_and_incomplete_vocabularies(encoders):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        encoders[RANKS].decode(pa.array([pack_ids([1, 99_999])]))
    with pytest.raises(ValueError, match="256"):
        ByteBpe({b"a": 0})


def test_encode_decode_round_trips_every_row(spark, encoders):
    texts = TEXTS | {99: "ké" * 40_000}
    vocabulary = encoders[RANKS]
    rows = [*texts.items(), *make_ignored_rows(texts)]
    docs_df = documents(spark, texts, make_ignored_rows(texts))
    expected = [
        (doc_id, pack_ids(reference_token_ids(RANKS, text)), (text or "").encode())
        for doc_id, text in rows
    ]
    assert round_trip(docs_df, vocabulary).collect() == expected

    encoded_df = docs_df.select("doc_id", encode_text("text", vocabulary).alias("ids"))
    assert (
        encoded_df.withColumn("decoded", decode_ids("ids", vocabulary)).collect()
        == expected
    )


def test_packed_chunks_have_power_of_two_lengths_and_ids_in_bucket_order(
    spark, encoders, many_partitions
):
    expected = []
    for doc_id, text in TEXTS.items():
        ids = [*reference_token_ids(WORDS, text), 2]
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (
                    9 - length.bit_length(),
                    doc_id,
                    start,
                    length,
                    len(ids),
                    pack_ids(ids[start:][:length]),
                )
            )
            start += length

    chunks_df = pack_documents(
        documents(spark, TEXTS, make_ignored_rows(TEXTS)),
        encoders[WORDS],
        end_id=2,
        max_length=256,
    )
    actual = collect_sorted_rows(
        chunks_df,
        "sequence_id",
        "bucket",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )
    assert actual == [
        (sequence_id, *chunk) for sequence_id, chunk in enumerate(sorted(expected))
    ]


def test_max_length_must_be_power_of_two(spark, encoders):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, {}), encoders[WORDS], end_id=2, max_length=100)


@pytest.mark.parametrize(
    ("size", "bound"),
    [(0, 1), (1, 1), (511, 2), (512, 256), (3000, 50_000), (70, 1 << 32)],
)
def test_wavelet_matrix_queries_match_numpy(size, bound):
    rng = np.random.default_rng(size)
    values = rng.choice(rng.integers(0, bound, 20), size)
    matrix = WaveletMatrix(build_planes(values), size)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in {*values.tolist(), 0, 3, bound, -1}:
        assert matrix.rank(value, np.arange(size + 1)).tolist() == [
            0,
            *np.cumsum(values == value),
        ]
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()


def test_token_files_return_documents_positions_counts_and_occurrences(
    spark, encoders, tmp_path, many_partitions
):
    ids = {
        doc_id: [*reference_token_ids(BYTES, text), 0] for doc_id, text in TEXTS.items()
    }
    starts = dict(zip(ids, accumulate(map(len, ids.values()), initial=0)))
    corpus = sum(ids.values(), [])
    docs_df = documents(spark, dict(reversed(TEXTS.items())), make_ignored_rows(TEXTS))
    write_token_files(
        docs_df, str(tmp_path), encoders[BYTES], end_id=0, shard_tokens=2000
    )
    files = TokenFiles(spark, str(tmp_path))

    actual = [
        (*row[:3], unpack_ids(row[3])) for row in collect_sorted_rows(files.documents())
    ]
    assert actual == [
        (doc_id, starts[doc_id], len(tokens), tokens) for doc_id, tokens in ids.items()
    ]
    positions = [0, 1, 5000, len(corpus) - 1]
    assert collect_sorted_rows(files.tokens_at([-1, *positions, 1, len(corpus)])) == [
        (pos, corpus[pos]) for pos in positions
    ]
    token = corpus[-2]
    assert collect_sorted_rows(files.count([0, token, 1 << 20])) == [
        (0, len(ids)),
        (token, corpus.count(token)),
        (1 << 20, 0),
    ]
    assert collect_sorted_rows(files.locate(token)) == [
        (starts[doc_id] + pos, doc_id, pos)
        for doc_id, tokens in ids.items()
        for pos in range(len(tokens))
        if tokens[pos] == token
    ]

    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_count, plane_bytes = shards_df.agg(
        F.count("*"), F.sum(F.length("planes"))
    ).first()
    assert len(list(Path(tmp_path, "shards").glob("*.zstd.parquet"))) == shard_count > 3
    assert plane_bytes < 2 * (len(corpus) + 512 * shard_count)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, str(tmp_path), encoders[BYTES], end_id=0)


def test_long_text_is_packed_and_stored_without_truncation(spark, encoders, tmp_path):
    text = generate_text(7, 300_000)
    docs_df = documents(spark, {1: text})
    chunks = sorted(
        pack_documents(docs_df, encoders[WORDS], end_id=2)
        .select("start", "ids")
        .collect()
    )
    assert unpack_ids(b"".join(chunk.ids for chunk in chunks)) == [
        *reference_token_ids(WORDS, text),
        2,
    ]
    [stored] = (
        write_token_files(docs_df, str(tmp_path), encoders[BYTES], end_id=0)
        .documents()
        .collect()
    )
    assert unpack_ids(stored.ids) == [*reference_token_ids(BYTES, text), 0]
