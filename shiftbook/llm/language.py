"""Word-based language identification that backs off to shorter and shorter character n-grams for unseen words.

The method is HeLI (Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification", 2016). A word in any language's vocabulary is scored by its log frequency in each language.
An out-of-vocabulary word gets the mean score of its known n-grams, at the longest length that has any.

These scores only rank the trained languages against each other. To detect text in none of them, the predicted
language's coverage of the text's longest n-grams is compared with its coverage of its own training text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    to_list_array,
    splitmix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from shiftbook.llm.tasks import (
    MAX_SLICE_BYTES,
    Columns,
    map_partitions,
    map_values,
    columns_to_numpy,
    sanitize_utf8,
    split_batches,
    store,
    storing,
)
from shiftbook.llm.words import LETTERS, Words, character_kinds, split_words
from shiftbook.sources.folders import Materialiser

UNDETERMINED = "und"

# A text slice needs one gain per word and language, so the slice size is reduced beyond this many languages.
_LANGUAGES_PER_SLICE = 64

# Ratio between successive candidate frequency thresholds for holding a feature in memory.
_FLOOR_STEP = 1.1

# Sentinel n-gram length for whole-word features.
WHOLE_WORD = 0

# Smoothing: a feature unseen in a language is assumed to be this many times rarer than the rarest known feature.
_UNSEEN_RATIO = 10

_TALLY_SCHEMA = "count double, gains array<double>, familiarity array<double>, rare array<struct<word:string,uses:int>>"


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS)


def _hash_features(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words or their n-grams (space-padded if n > 1), and the word index of each hash."""
    if length == WHOLE_WORD:
        return words.hashes.view(np.int64), np.arange(len(words))
    words = words.padded() if length > 1 else words
    counts = (words.lengths - length + 1).clip(min=0)
    starts = concat_ranges(words.edges[:-1], counts)
    hashes = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        hashes = splitmix64(hashes) + words.points[starts + offset]
    return hashes.view(np.int64), parent_indices(counts)


@dataclass(frozen=True)
class Gains:
    """A sparse feature-by-language matrix of log-frequency gains, in CSR layout.

    Attributes:
        features: the distinct hashes of words and n-grams.
        edges: the offsets of each feature's entries in ``speakers`` and ``gains``.
        speakers: the language index of each entry.
        gains: the log frequency of each entry, minus that of an unseen feature.
    """

    features: np.ndarray
    edges: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "Gains":
        """Build the matrix from distinct rows of ``feature``, ``speaker`` (language index) and ``gain``."""
        features, language_ids, gains = columns_to_numpy(
            entries.sort_by("feature"), "feature", "speaker", "gain"
        )
        offsets = run_offsets(features)
        return cls(features[offsets[:-1]], offsets, language_ids, gains)

    @cached_property
    def _lookup(self) -> pd.Index:
        return pd.Index(self.features)

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature hashes that are missing from the matrix."""
        return self._lookup.get_indexer(hashes) < 0

    def summed(
        self,
        hashes: np.ndarray,
        word_indices: np.ndarray,
        num_words: int,
        num_languages: int,
        counting: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's summed feature gains per language, and its number of features found in the matrix.

        With ``counting``, count the features per language instead of summing their gains.
        """
        feature_indices = self._lookup.get_indexer(hashes)
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        sizes = self.edges[feature_indices + 1] - self.edges[feature_indices]
        entries = concat_ranges(self.edges[feature_indices], sizes)
        flat_indices = (
            np.repeat(word_indices, sizes) * num_languages + self.speakers[entries]
        )
        sums = np.bincount(
            flat_indices,
            None if counting else self.gains[entries],
            num_words * num_languages,
        ).reshape(-1, num_languages)
        return sums, np.bincount(word_indices, minlength=num_words)


@dataclass(frozen=True)
class LanguageScorer:
    """The in-memory part of a model, broadcast to every task.

    Attributes:
        languages: the language names, in descending order of training word count.
        common: the features that are common in any language, with their gains in all languages.
        coverage: per language, the fraction of the longest n-grams in its training text that are common.
    """

    languages: list[str]
    longest_ngram: int
    common: Gains
    coverage: np.ndarray

    def tally(self, texts: pa.Array) -> Columns:
        """Return each text's word ``count``, per-language ``gains`` and ``familiarity``, and ``rare`` words.

        The gains include common words only.
        """
        words = _words(texts)
        num_languages = len(self.languages)
        vocab, word_ids = words.distinct()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    np.bincount(words.owners, column[word_ids], len(texts))
                    for column in values.T
                ]
            )

        gains, is_common = self.common.summed(
            *_hash_features(vocab, WHOLE_WORD), len(vocab), num_languages
        )
        ngrams, word_indices = _hash_features(vocab, self.longest_ngram)
        ngram_hits, _ = self.common.summed(
            ngrams, word_indices, len(vocab), num_languages, counting=True
        )
        has_letter = np.maximum.reduceat(
            character_kinds(r"\p{L}")[vocab.points], vocab.edges[:-1]
        )
        counts, ngram_counts = sum_per_text(
            np.column_stack(
                [has_letter, np.bincount(word_indices, minlength=len(vocab))]
            )
        ).T
        rare_words, rare_ids = words.take(
            np.flatnonzero(is_common[word_ids] == 0)
        ).distinct(within=np.arange(len(texts)))
        rare_strings = pa.array(rare_words.spelled(), pa.string())
        rare_structs = pa.StructArray.from_arrays(
            [rare_strings, np.bincount(rare_ids)], ["word", "uses"]
        )
        return {
            "count": counts,
            "gains": _matrix_to_list_array(sum_per_text(gains)),
            "familiarity": _matrix_to_list_array(
                (sum_per_text(ngram_hits) + 1)
                / (ngram_counts[:, None] * self.coverage + 1)
            ),
            "rare": to_list_array(
                rare_structs,
                np.searchsorted(rare_words.owners, np.arange(len(texts) + 1)),
            ),
        }

    def verdicts(
        self, counts: np.ndarray, total_gains: np.ndarray, familiarity: np.ndarray
    ) -> Columns:
        """Predict each text's ``lang``, ``score`` and ``familiarity`` from its word count and total gains."""
        # The words of a text are not independent, so evidence grows only with the square root of the word count.
        logits = (total_gains - total_gains.max(axis=1, keepdims=True)) / np.sqrt(
            counts.clip(min=1)
        )[:, None]
        predicted = total_gains.argmax(axis=1)
        return {
            "lang": np.where(
                counts > 0, np.array(self.languages, object)[predicted], UNDETERMINED
            ),
            "score": np.where(counts > 0, 1 / np.exp(logits).sum(axis=1), 0),
            "familiarity": np.where(
                counts > 0,
                familiarity[np.arange(len(counts)), predicted].clip(max=1),
                0,
            ),
        }

    def word_gains(self, words: Words, *rare_gains: Gains) -> np.ndarray:
        """Return a word-by-language gain matrix from the common features and any ``rare_gains``, with n-gram backoff."""
        num_languages = len(self.languages)
        gains = np.zeros((len(words), num_languages))
        unscored = np.arange(len(words))
        for length in (WHOLE_WORD, *range(self.longest_ngram, 0, -1)):
            hashes, word_indices = _hash_features(words.take(unscored), length)
            partial_sums = [
                matrix.summed(hashes, word_indices, len(unscored), num_languages)
                for matrix in (self.common, *rare_gains)
            ]
            sums, match_counts = map(sum, zip(*partial_sums))
            gains[unscored] = sums / match_counts.clip(min=1)[:, None]
            unscored = unscored[match_counts == 0]
        return gains


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with common features in memory and rare features in a DataFrame.

    Attributes:
        entries: ``feature``, ``speaker`` (language index) and ``gain`` of the rare features.
    """

    scorer: LanguageScorer
    entries: DataFrame

    def identify_rows(
        self, docs: DataFrame, key_col: Column, keep: Materialiser = store
    ) -> DataFrame:
        """For each row of ``docs``, return the short key ``key_col`` as ``kept`` and the predicted ``lang`` of its ``text``.

        ``score`` is that language's softmax probability. ``familiarity`` is near 1 for text that is spelt like
        the language's training text, and far lower for gibberish or an untrained language. Text that is null
        or has no letters is `UNDETERMINED` with both values 0, as is all text if the model has no languages.
        Ties, such as for an unknown script, go to the language with the most training words. Long texts are
        not truncated, duplicate rows are preserved, and an empty input produces no rows.

        Common words are scored map-side. Every other word is scored once and joined back to its occurrences,
        so no text is shuffled. Only the result, materialised by ``keep``, outlives the call.
        """
        spark = docs.sparkSession
        num_languages = len(self.scorer.languages)
        if not num_languages:
            defaults = {
                "lang": F.lit(UNDETERMINED),
                "score": F.lit(0.0),
                "familiarity": F.lit(0.0),
            }
            return keep(docs.select(key_col.alias("kept")).withColumns(defaults))
        scorer_bc = spark.sparkContext.broadcast(self.scorer)

        def score_common_words(texts: pa.Array) -> Columns:
            return scorer_bc.value.tally(texts)

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                matrices = [
                    batch[name].flatten().to_numpy().reshape(-1, num_languages)
                    for name in ("gains", "familiarity")
                ]
                yield {
                    "kept": batch["kept"],
                    **scorer_bc.value.verdicts(batch["count"].to_numpy(), *matrices),
                }

        slice_bytes = MAX_SLICE_BYTES // math.ceil(num_languages / _LANGUAGES_PER_SLICE)
        stats_col = map_values(
            sanitize_utf8("text"), score_common_words, _TALLY_SCHEMA, slice_bytes
        )
        doc_stats = docs.select(key_col.alias("kept"), stats_col.alias("tally"))
        with storing(spark) as materialise:
            # Materialise so that every later step sees the same row ids.
            doc_stats = materialise(
                doc_stats.select(
                    F.monotonically_increasing_id().alias("row"), "kept", "tally.*"
                )
            )
            occurrences = doc_stats.select("row", F.inline("rare"))
            rare_words = materialise(
                occurrences.select("word")
                .distinct()
                .withColumn("number", F.monotonically_increasing_id())
            )
            gain_sums = F.array(
                *[
                    F.sum(F.col("uses") * F.col("gains")[language_id])
                    for language_id in range(num_languages)
                ]
            )
            scored = occurrences.join(
                materialise(
                    _lookup_rare_word_gains(rare_words, self.entries, scorer_bc)
                ),
                "word",
            )
            rare_gains = scored.groupBy("row").agg(gain_sums.alias("more"))
            gains = F.coalesce(
                F.zip_with("gains", "more", lambda common, rare: common + rare), "gains"
            )
            totals = doc_stats.join(rare_gains, "row", "left").select(
                "kept", "count", gains.alias("gains"), "familiarity"
            )
            schema = f"{totals.select('kept').schema.toDDL()}, lang string, score double, familiarity double"
            return keep(map_partitions(totals, predict, schema))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _lookup_rare_word_gains(
    words: DataFrame, entries: DataFrame, scorer_bc: Broadcast[LanguageScorer]
) -> DataFrame:
    """Return the ``gains`` of each rare ``word``, joining to ``entries`` for features missing from the scorer."""

    def list_missing_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "word"):
            tokens = split_words(batch["word"], LETTERS)
            for length in range(scorer_bc.value.longest_ngram + 1):
                hashes, word_indices = _hash_features(tokens, length)
                is_missing = scorer_bc.value.common.lacks(hashes)
                yield {
                    "number": batch["number"].take(word_indices[is_missing]),
                    "feature": hashes[is_missing],
                }

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "word"):
            batch_entries = pa.Table.from_struct_array(batch["entries"].flatten())
            rare_gains = Gains.of(
                batch_entries.group_by(
                    batch_entries.column_names, use_threads=False
                ).aggregate([])
            )
            gains = scorer_bc.value.word_gains(
                split_words(batch["word"], LETTERS), rare_gains
            )
            yield {"word": batch["word"], "gains": _matrix_to_list_array(gains)}

    # Shuffle word ids instead of strings, because a very long word has as many n-grams as letters.
    matched_entries = map_partitions(
        words, list_missing_features, "number long, feature long"
    ).join(entries, "feature")
    per_word = matched_entries.groupBy("number").agg(
        F.collect_set(F.struct(*entries.columns)).alias("entries")
    )
    return map_partitions(
        words.join(per_word, "number", "left"),
        score_words,
        "word string, gains array<double>",
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each lower-cased ``word`` per ``lang``, as ``uses``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            language_ids = pc.dictionary_encode(batch["lang"]).indices.to_numpy()
            vocab, word_ids = _words(batch["text"]).distinct(within=language_ids)
            lang = batch["lang"].take(vocab.owners)
            yield {"lang": lang, "word": vocab.spelled(), "uses": np.bincount(word_ids)}

    texts = docs.select(
        F.col("lang").cast("string"), sanitize_utf8("text").alias("text")
    ).dropna()
    partial_counts = map_partitions(
        texts, count_words, "lang string, word string, uses long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))


def _count_features(words: DataFrame, longest_ngram: int) -> DataFrame:
    """Count each word and n-gram per language. A word is split into n-grams once, regardless of its frequency."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "word"):
            tokens = split_words(batch["word"], LETTERS)
            for length in range(longest_ngram + 1):
                hashes, word_indices = _hash_features(tokens, length)
                feature_rows = (
                    pa.table(batch.select(["speaker", "uses"]))
                    .take(word_indices)
                    .append_column("feature", [hashes])
                )
                sums = feature_rows.group_by(
                    ["speaker", "feature"], use_threads=False
                ).aggregate([("uses", "sum")])
                language_ids, features, counts = columns_to_numpy(
                    sums, "speaker", "feature", "uses_sum"
                )
                yield {
                    "speaker": language_ids,
                    "length": np.full(len(counts), length),
                    "feature": features,
                    "uses": counts,
                }

    partial_counts = map_partitions(
        words, count_features, "speaker int, length int, feature long, uses long"
    )
    return partial_counts.groupBy("speaker", "length", "feature").agg(
        F.sum("uses").alias("uses")
    )


def _count_language_totals(
    words: DataFrame, longest_ngram: int
) -> list[tuple[str, list[int]]]:
    """Return each language's total count of words and of n-grams of each length, by descending word count."""
    word_length = F.length("word")
    ngram_counts = [
        F.greatest(word_length + 3 - length, F.lit(0))
        for length in range(2, longest_ngram + 1)
    ]
    sums = F.array(
        *[
            F.sum(F.col("uses") * per_word)
            for per_word in (F.lit(1), word_length, *ngram_counts)
        ]
    )
    rows = words.groupBy("lang").agg(sums).collect()
    return sorted(map(tuple, rows), key=lambda row: (-row[1][WHOLE_WORD], row[0]))


def fit_language_model(
    docs: DataFrame,
    longest_ngram: int = 4,
    max_common: int = 400_000,
    keep: Materialiser = store,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all rows with a non-null ``lang`` and ``text``.

    The features with the highest frequency in any language are treated as common, up to ``max_common`` entries
    across all languages, which bounds memory use. Rarer features stay in a DataFrame materialised by
    ``keep``, and contribute equally to ``lang`` and ``score``. Duplicate rows are each counted, other
    columns are ignored, and an empty input produces a model with no languages.
    """
    spark, level = docs.sparkSession, F.col("level")
    with storing(spark) as materialise:
        words = materialise(word_counts(docs))
        totals = _count_language_totals(words, longest_ngram)
        language_rows = [(language_id, *row) for language_id, row in enumerate(totals)]
        languages = F.broadcast(
            spark.createDataFrame(
                language_rows, "speaker int, lang string, totals array<long>"
            )
        )
        counts = _count_features(
            words.join(languages, "lang").select("speaker", "word", "uses"),
            longest_ngram,
        )
        frequency = (F.col("uses") / F.col("totals")[F.col("length")]).alias(
            "frequency"
        )
        features = counts.join(languages, "speaker").select(
            "feature", "speaker", "length", frequency
        )
        max_frequency = F.max("frequency").over(Window.partitionBy("feature"))
        features = keep(
            features.withColumn("level", F.floor(F.log(_FLOOR_STEP, max_frequency)))
        )

    level_stats = sorted(
        features.groupBy(level).agg(F.count("*"), F.min("frequency")).collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(size for _, size, _ in level_stats)
    is_common = level >= min(
        (
            row.level
            for row, size in zip(level_stats, cumulative_sizes)
            if size <= max_common
        ),
        default=1,
    )
    unseen_frequency = (
        min((min_frequency for *_, min_frequency in level_stats), default=1)
        / _UNSEEN_RATIO
    )
    features = features.withColumn(
        "gain", F.log("frequency") - math.log(unseen_frequency)
    )
    common = features.where(is_common).drop("level").toArrow()
    language_ids, lengths, frequencies = columns_to_numpy(
        common, "speaker", "length", "frequency"
    )
    coverage = np.bincount(
        language_ids, frequencies * (lengths == longest_ngram), len(totals)
    )
    scorer = LanguageScorer(
        [lang for lang, _ in totals], longest_ngram, Gains.of(common), coverage
    )
    return LanguageModel(
        scorer, features.where(~is_common).select("feature", "speaker", "gain")
    )
