"""Small test corpora. All words, including the toxic terms, are synthetic."""

import random
from itertools import count

from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *["block", "bucket", "bytes", "component", "count", "ids", "kept", "label", "part"],
    *["rank", "row", "score", "shard", "spans", "start", "weight"],
    *["anchor", "copies", "deal", "depth", "key", "links", "place", "size"],
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12345 67",
    "x",
    "It's  ÉCOLE's\u00a0 'll \u2003 \n\nΣΑΣ, e\u0301. a.b,c 漢字 \U0001f600\x00\x1c \x85 <|endoftext|> ",
    "\ufdd0\ufdd1 ends\ufdd0 \ufdd1",
    "a" * 3000,
    "ab " * 700,
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "tu", "vo", "wé"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text, positions, prefix):
    """Replace the words at the given positions with unique words that start with ``prefix``."""
    counter = count()
    return " ".join(
        f"{prefix}x{next(counter)}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def create_df_with_conflicting_columns(spark, rows, schema, num_partitions=3):
    """Create a multi-partition DataFrame with extra `CONFLICTING_COLUMNS`, which must not affect results."""
    df = spark.createDataFrame(list(rows), schema).coalesce(num_partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def documents(spark, texts, extra_rows=()):
    """Create a documents DataFrame from an ID-to-text mapping and optional extra rows."""
    return create_df_with_conflicting_columns(
        spark, [*texts.items(), *extra_rows], "doc_id long, text string"
    )


def make_ignored_rows(texts):
    """Return rows that must be ignored: a duplicate, null and truncated texts for an existing ID, and a null ID."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return [(doc_id, text), (doc_id, None), (doc_id, text[:-1]), (None, text)]
