"""Entry points that run each corpus operator on a data directory, as functions of ``(spark, data_dir)``.

The directory contains the tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Classifiers hold
out one fold of the documents so that their accuracy can be measured from the result. Large outputs,
such as token ids and texts, are reported as digests.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.alignment import (
    GROUP_DIGEST_OUTPUT,
    Aligner,
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    align_corpus,
)
from shiftbook.llm.byte_bpe import ByteBpe, read_ranks, round_trip
from shiftbook.llm.encoding import TOKEN_DTYPE, JsonTokenizer, get_tokenizer_path
from shiftbook.llm.exact_search import top_inner_products
from shiftbook.llm.hamming_search import fit_quantizer, find_cosine_neighbours
from shiftbook.llm.language import fit_language_model
from shiftbook.llm.minhash import MinHashConfig
from shiftbook.llm.near_duplicates import find_near_duplicate_groups
from shiftbook.llm.packing import pack_documents
from shiftbook.llm.prefix_trie import NODE_KEYS, PrefixTrie, build_trie, order_turns
from shiftbook.llm.quality import fit_quality_model
from shiftbook.llm.repeats import remove_repeated_spans
from shiftbook.llm.scans import hash_group_members
from shiftbook.llm.substrings import remove_duplicate_passages
from shiftbook.llm.tables import read_documents, read_input, read_labels
from shiftbook.llm.tasks import storing
from shiftbook.llm.token_files import write_token_files
from shiftbook.llm.toxicity import fit_toxicity_model
from shiftbook.sources.folders import create_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

NUM_NEIGHBOURS = 5

# Vectors whose id is a multiple of this are used as search queries.
QUERY_STRIDE = 50

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def _in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership. A null ``doc_id`` gives null, so the row is neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _select_with_holdout_flag(
    docs: DataFrame, held_out: Column, *result_cols: Column | str
) -> DataFrame:
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *result_cols
    )


def _predict_label(score: str, threshold: float) -> Column:
    return (F.col(score) >= threshold).cast("int").alias("predicted")


def _read_search_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors = read_input(spark, data_dir, "embeddings")
    return vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one fifth of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    scored = _select_with_holdout_flag(
        docs, held_out, model.score("text").alias("score")
    )
    return scored.select("*", _predict_label("score", QUALITY_THRESHOLD))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine for every fiftieth vector, using multi-index hashing."""
    queries, vectors = _read_search_tables(spark, data_dir)
    return find_cosine_neighbours(
        queries, vectors, NUM_NEIGHBOURS, fit_quantizer(vectors, NUM_NEIGHBOURS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with evidence, holding out one third of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    scored = model.judge_rows(docs, F.col("doc_id")).withColumnRenamed("kept", "doc_id")
    evidence_cols = "terms", "evidence", "passage_start", "passage_score"
    return _select_with_holdout_flag(
        scored,
        held_out,
        "score",
        _predict_label("score", TOXICITY_THRESHOLD),
        *evidence_cols
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = ByteBpe(
        read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    )
    return round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, holding out one quarter of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    with storing(spark) as materialise:
        predictions = fit_language_model(
            docs.where(~held_out), keep=materialise
        ).identify_rows(docs, F.col("doc_id"))
    renamed = predictions.withColumnsRenamed({"kept": "doc_id", "lang": "lang_pred"})
    return _select_with_holdout_flag(
        renamed, held_out, "lang_pred", "score", "familiarity"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% Jaccard similarity of five-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(percent=85)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split all documents into power-of-two chunks. Each chunk is its own sequence, so its ``offset`` is 0."""
    tokenizer = JsonTokenizer(get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_documents(
        read_documents(spark, data_dir), tokenizer, PACKING_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by a 100-byte window seen earlier, with a digest of the remainder."""
    return remove_repeated_spans(read_documents(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five highest integer inner products for every fiftieth vector, quantized in steps of 1/256."""
    return top_inner_products(
        *_read_search_tables(spark, data_dir), NUM_NEIGHBOURS, scale=256
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum.

    The files are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    tokenizer = JsonTokenizer(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    output_path = output_dir or create_scratch_folder(spark).path
    token_files = write_token_files(
        read_documents(spark, data_dir), output_path, tokenizer, end_id=0
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from an earlier document, with a digest of the remainder."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_passages(read_documents(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the conversations that end at it."""
    terminal_digests = hash_group_members(
        trie.ends, NODE_KEYS, "member"
    ).withColumnRenamed("sha256", "ends_sha256")
    return trie.nodes.join(terminal_digests, NODE_KEYS, "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count, leaf count and savings from sharing."""
    return describe_trie(
        build_trie(order_turns(read_input(spark, data_dir, "conversations")))
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align byte-level and SentencePiece tokens for each document, with a digest of the alignment groups."""
    aligner = Aligner(
        ByteLevelTokenizer(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)),
        SentencePieceTokenizer(
            get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
        ),
    )
    return align_corpus(
        read_input(spark, data_dir, "documents"), aligner, GROUP_DIGEST_OUTPUT
    ).documents
