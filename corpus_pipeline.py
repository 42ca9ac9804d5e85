"""Pipeline from raw documents to training sequences: two filters, two deduplication steps, and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``
and ``labels`` tables. Every stage except the last preserves the input columns of ``docs``.
Both classifiers are trained on the tables in ``sf_dir`` and score every row of ``docs``, including duplicates.
No stage truncates long texts, and empty input always produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.corpus import (
    deduplicate_by_key,
    text_fingerprint,
    exclude_by_fingerprint,
)
from shiftbook.llm.encoding import JsonTokenizer, get_tokenizer_path
from shiftbook.llm.language import fit_language_model
from shiftbook.llm.near_duplicates import find_near_duplicate_groups
from shiftbook.llm.packing import pack_documents
from shiftbook.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, TOXICITY_THRESHOLD
from shiftbook.llm.repeats import deduplicate_substrings
from shiftbook.llm.tables import read_documents, read_labels
from shiftbook.llm.tasks import store, storing
from shiftbook.llm.toxicity import fit_toxicity_model

# A document is kept if its top language is at least as likely as all others combined, and its
# spelling similarity to that language's training text meets the familiarity threshold.
LANGUAGE_THRESHOLD = 0.5
FAMILIARITY_THRESHOLD = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the trained languages, including null texts and texts with no letters.

    Only the fingerprints of rejected texts are materialized, so retained texts are never shuffled or copied.
    """
    is_known = (F.col("score") >= LANGUAGE_THRESHOLD) & (
        F.col("familiarity") >= FAMILIARITY_THRESHOLD
    )
    with storing(spark) as materialize:
        predictions = fit_language_model(
            read_documents(spark, sf_dir), keep=materialize
        ).identify_rows(docs, text_fingerprint(), materialize)
        return exclude_by_fingerprint(
            docs, store(predictions.where(~is_known).select("kept").distinct())
        )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labeled neighbors. Null or empty texts are non-toxic."""
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    toxic_docs = docs.where(model.score("text") >= TOXICITY_THRESHOLD)
    return exclude_by_fingerprint(
        docs, store(toxic_docs.select(text_fingerprint().alias("key")).distinct())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group (80% similarity on five-word shingles).

    Null texts and texts with no words never match. Rows with a null ID are dropped.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        find_near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring, and recompute ``n_chars`` if present.

    Null texts stay null, and fully duplicated texts become empty strings.
    """
    deduplicated = deduplicate_substrings(docs)
    if "n_chars" in deduplicated.columns:
        return deduplicated.withColumn("n_chars", F.length("text").cast("long"))
    return deduplicated


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into sequences with power-of-two lengths of up to 4096 tokens.

    A null or empty text produces one sequence containing only the end token.
    """
    return pack_documents(
        docs, JsonTokenizer(get_tokenizer_path(PACKING_TOKENIZER)), PACKING_END_ID
    )


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with storing(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own result, so it stays valid after the temporary directory is removed.
        return packing_stage(spark, docs, sf_dir)
