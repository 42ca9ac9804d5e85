"""Toxicity classification by k-nearest-neighbour voting, using the exact cosine similarity of TF-IDF vectors.

A vector covers every word of its text, with the weight ``(1 + log(count)) * idf * emphasis``. Toxicity
depends on a few words, whereas plain cosine similarity is dominated by topic. So ``emphasis`` boosts terms
that are significantly more frequent in toxic examples (Debole and Sebastiani, "Supervised Term Weighting
for Automated Text Categorization", 2003); no term is dropped. The score is calibrated on out-of-fold votes
(Platt, "Probabilistic Outputs for Support Vector Machines", 1999).

The norm of a text's vector cancels out of its toxic vote share, so scoring only searches a block-max
index and needs no shuffle. Reporting the cosine similarities also requires the out-of-vocabulary (OOV) words.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    counted,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    sigmoid,
)
from shiftbook.llm.block_max import BlockMaxIndex, SparseRows
from shiftbook.llm.corpus import sample_balanced_documents
from shiftbook.llm.tasks import (
    Columns,
    map_partitions,
    map_text,
    columns_to_numpy,
    sanitize_utf8,
    split_batches,
    store,
    storing,
)
from shiftbook.llm.words import LETTERS_AND_DIGITS, Words, split_words

NUM_FOLDS = 4

# Chi-square critical value at p = 0.01, with one degree of freedom.
SIGNIFICANCE_THRESHOLD = 6.63

# Length in words of the passage reported for each text.
PASSAGE_WORDS = 200

_PREDICTION_SCHEMA = """score double, terms array<string>, passage_start long, passage_score double,
    votes array<struct<doc_id:long,label:int,product:double>>, mass double,
    strangers array<struct<term:long,uses:int>>"""


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def _count_terms(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> SparseRows:
    """Count the occurrences of each word in each text. The result's ``terms`` are word hashes."""
    codes, uniques = pd.factorize(hashes.view(np.int64))
    keys, counts = counted(text_indices << 32 | codes)
    return SparseRows(
        np.searchsorted(keys >> 32, np.arange(num_texts + 1)),
        uniques[keys & 0xFFFFFFFF],
        counts,
    )


def emphasis(
    toxic: np.ndarray, clean: np.ndarray, num_toxic: int, num_clean: int
) -> np.ndarray:
    """Compute each term's boost (at least 1) from its document frequencies in toxic and clean examples.

    For a term overrepresented in toxic examples, the boost grows with the log of the amount by which its
    likelihood-ratio chi-square exceeds `SIGNIFICANCE_THRESHOLD`.
    """

    def entropy(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
        return -sum(
            count * np.log(np.maximum(count, 1) / np.maximum(ones + zeros, 1))
            for count in (ones, zeros)
        )

    info_gain = (
        entropy(num_toxic, num_clean)
        - entropy(toxic, clean)
        - entropy(num_toxic - toxic, num_clean - clean)
    )
    return 1 + 2 * np.log1p((2 * info_gain - SIGNIFICANCE_THRESHOLD).clip(min=0)) * (
        toxic * num_clean > clean * num_toxic
    )


@dataclass(frozen=True)
class Jury:
    """A k-NN classifier in which the ``k`` nearest labelled examples sharing a term with a text vote on it.

    Attributes:
        vocabulary: the hashes of all words in the examples. A term id is an index into it.
        counts: the term counts of each example.
    """

    doc_ids: np.ndarray
    labels: np.ndarray
    counts: SparseRows
    vocabulary: pd.Index
    idf: np.ndarray
    k: int

    def only(self, indices: np.ndarray) -> "Jury":
        """Return a classifier restricted to the examples at ``indices``."""
        counts = self.counts.take(indices)
        return replace(
            self,
            doc_ids=self.doc_ids[indices],
            labels=self.labels[indices],
            counts=counts,
        )

    @cached_property
    def emphasis(self) -> np.ndarray:
        """The boost of each term, as computed by the module-level `emphasis` function."""
        is_toxic = self.labels[self.counts.owners] == 1
        terms = self.counts.terms
        toxic, clean = (
            np.bincount(terms[mask], minlength=len(self.idf))
            for mask in (is_toxic, ~is_toxic)
        )
        return emphasis(
            toxic, clean, self.labels.sum(), len(self.labels) - self.labels.sum()
        )

    @cached_property
    def _index(self) -> BlockMaxIndex:
        vectors, sq_norms = self._weighted(self.counts)
        return BlockMaxIndex(
            replace(
                vectors, weights=vectors.weights / np.sqrt(sq_norms)[vectors.owners]
            ),
            len(self.idf),
        )

    def _weighted(self, counts: SparseRows) -> tuple[SparseRows, np.ndarray]:
        weights = (
            (1 + np.log(counts.weights))
            * self.idf[counts.terms]
            * self.emphasis[counts.terms]
        )
        return replace(counts, weights=weights), np.bincount(
            counts.owners, weights**2, len(counts)
        )

    def known(self, hash_counts: SparseRows) -> tuple[SparseRows, SparseRows]:
        """Split word counts into in-vocabulary counts keyed by term id and OOV counts keyed by hash."""
        terms = self.vocabulary.get_indexer(hash_counts.terms)
        return replace(hash_counts, terms=terms).where(terms >= 0), hash_counts.where(
            terms < 0
        )

    def vote(self, counts: SparseRows) -> tuple[np.ndarray, ...]:
        """Return each text's toxic vote share, neighbours, dot products with them, and squared norm.

        A vote at cosine distance ``d`` has weight ``1 - d``. The share is 0 for a text with no neighbours.
        """
        vectors, sq_norms = self._weighted(counts)
        neighbours, products = self._index.nearest(vectors, self.k)
        toxic = (products * np.append(self.labels, 0)[neighbours]).sum(axis=1)
        total = products.sum(axis=1)
        return toxic / np.where(total > 0, total, 1), neighbours, products, sq_norms


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier with Platt scaling from vote shares to probabilities. Each worker builds its own index."""

    jury: Jury
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic, computed the same way for any text length.

        A text that is null, empty or shares no word with any example is scored with a toxic vote share of 0.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)

        def score_toxicity(texts: pa.Array) -> np.ndarray:
            words = _words(texts)
            return model_bc.value._scores(
                _count_terms(words.hashes, words.owners, len(texts))
            )

        return map_text(text, score_toxicity, "double")

    def judge_rows(self, docs_df: DataFrame, passthrough_col: Column) -> DataFrame:
        """Return each row's ``passthrough_col`` (as ``kept``), the `score` of its ``text``, and an explanation.

        ``evidence`` lists the neighbours with their cosine similarities, nearest first and ties broken by
        ``doc_id``. Document frequencies of OOV words are computed from ``docs_df``. ``terms`` holds the text's
        boosted words. The passage with the highest total boost starts at word ``passage_start`` and scores
        ``passage_score`` on its own, which reveals toxic content diluted by a long, otherwise clean text.
        """
        model_bc = docs_df.sparkSession.sparkContext.broadcast(self)
        observation = Observation()

        def explain_toxicity(texts: pa.Array) -> Columns:
            return model_bc.value._findings(texts)

        scored_df = docs_df.select(
            passthrough_col.alias("kept"),
            map_text("text", explain_toxicity, _PREDICTION_SCHEMA).alias("found"),
        )
        indexed_df = scored_df.select(
            F.monotonically_increasing_id().alias("row"), "kept", "found.*"
        )
        # Materialise so that every later step sees the same row ids. The document text is not stored.
        indexed_df = store(indexed_df.observe(observation, F.count("*").alias("rows")))
        oov_df = indexed_df.select("row", F.inline("strangers"))
        weight = (1 + F.log("uses")) * (
            1 + F.log((1 + observation.get["rows"]) / (1 + F.col("count")))
        )
        with storing(docs_df.sparkSession) as store_temp:
            oov_freqs_df = oov_df.join(
                store_temp(oov_df.groupBy("term").count()).hint("merge"), "term"
            )
            sq_norms_df = store(
                oov_freqs_df.groupBy("row").agg(
                    F.sum(weight * weight).alias("strange_mass")
                )
            )

        def with_cosine(vote: Column) -> Column:
            norm = F.sqrt(F.col("mass") + F.zeroifnull("strange_mass"))
            return vote.withField("cosine", vote["product"] / norm).dropFields(
                "product"
            )

        result_df = indexed_df.join(sq_norms_df, "row", "left").withColumn(
            "evidence", F.transform("votes", with_cosine)
        )
        return result_df.select(
            "kept", "score", "terms", "evidence", "passage_start", "passage_score"
        )

    def _scores(self, hash_counts: SparseRows) -> np.ndarray:
        return sigmoid(
            self.slope * self.jury.vote(self.jury.known(hash_counts)[0])[0]
            + self.intercept
        )

    def _findings(self, texts: pa.Array) -> Columns:
        knn, words = self.jury, _words(texts)
        counts, oov_counts = knn.known(
            _count_terms(words.hashes, words.owners, len(texts))
        )
        shares, neighbours, products, sq_norms = knn.vote(counts)
        is_valid = neighbours >= 0
        votes = [
            knn.doc_ids[neighbours[is_valid]],
            knn.labels[neighbours[is_valid]],
            products[is_valid],
        ]

        boosts = np.append(knn.emphasis - 1, 0)[
            knn.vocabulary.get_indexer(words.hashes.view(np.int64))
        ]
        boosted, _ = words.take(np.flatnonzero(boosts)).distinct(
            within=np.arange(len(texts))
        )
        offsets, boosted_offsets = (
            np.searchsorted(w.owners, np.arange(len(texts) + 1))
            for w in (words, boosted)
        )
        # A text that fits in one passage reuses its overall score, which avoids a second index search.
        starts = _find_top_passage_starts(boosts, offsets)
        exceeds_passage = np.diff(offsets) > PASSAGE_WORDS
        passage_idx = concat_ranges(
            offsets[:-1] + starts, exceeds_passage * PASSAGE_WORDS
        )
        passage_scores = self._scores(
            _count_terms(
                words.hashes[passage_idx], words.owners[passage_idx], len(texts)
            )
        )
        scores = sigmoid(self.slope * shares + self.intercept)
        return {
            "score": scores,
            "terms": to_list_array(
                pa.array(boosted.spelled(), pa.string()), boosted_offsets
            ),
            "passage_start": starts,
            "passage_score": np.where(exceeds_passage, passage_scores, scores),
            "votes": _to_struct_list_array(
                votes,
                ["doc_id", "label", "product"],
                lengths_to_offsets(is_valid.sum(axis=1)),
            ),
            "mass": sq_norms,
            "strangers": _to_struct_list_array(
                [oov_counts.terms, oov_counts.weights],
                ["term", "uses"],
                oov_counts.edges,
            ),
        }


def _to_struct_list_array(
    fields: list[np.ndarray], names: list[str], offsets: np.ndarray
) -> pa.Array:
    return to_list_array(pa.StructArray.from_arrays(fields, names), offsets)


def _find_top_passage_starts(boosts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting word index of each text's passage with the highest total boost, earliest on ties."""
    prefix_sums = lengths_to_offsets(np.ceil(1000 * boosts).astype(np.int64))
    window_sums = prefix_sums[PASSAGE_WORDS:] - prefix_sums[:-PASSAGE_WORDS]
    per_text = (
        window_sums[start : max(start, end - PASSAGE_WORDS + 1)]
        for start, end in zip(offsets, offsets[1:])
    )
    return np.array([sums.argmax() if len(sums) else 0 for sums in per_text], np.int64)


def calibrate(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit Platt scaling with a non-negative slope, and return the log loss, slope and intercept."""
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    features = np.column_stack([shares, np.ones(len(shares))])

    def log_loss(params: np.ndarray) -> float:
        logits = features @ params
        return (
            (np.logaddexp(0, logits) - targets * logits).sum()
            if params[0] >= 0
            else np.inf
        )

    params = np.array([0, np.log((num_toxic + 1) / (num_clean + 1))])
    for _ in range(25):
        probs = sigmoid(features @ params)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        params = min(
            (params + step_size * step for step_size in (0, 1, 0.3, 0.1, 0.01)),
            key=log_loss,
        )
    return log_loss(params), *params


def inverse_document_frequencies(
    docs_df: DataFrame, vocabulary: pd.Index
) -> np.ndarray:
    """Compute each term's smoothed IDF, ``1 + log((1 + rows) / (1 + rows with the term))``, over all of ``docs_df``."""
    vocabulary_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    total_idx = len(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = np.zeros(total_idx + 1, np.int64)
        for batch in split_batches(batches, "text"):
            words = _words(batch["text"])
            terms = vocabulary_bc.value.get_indexer(
                _count_terms(words.hashes, words.owners, len(batch)).terms
            )
            doc_counts += np.bincount(terms[terms >= 0], minlength=len(doc_counts))
            doc_counts[total_idx] += len(batch)
        yield {"term": np.flatnonzero(doc_counts), "rows": doc_counts[doc_counts > 0]}

    partial_df = map_partitions(
        docs_df.select(sanitize_utf8("text").alias("text")),
        count_documents,
        "term int, rows long",
    )
    totals = partial_df.groupBy("term").agg(F.sum("rows").alias("rows")).toArrow()
    doc_counts = np.bincount(*columns_to_numpy(totals, "term", "rows"), total_idx + 1)
    return 1 + np.log((1 + doc_counts[total_idx]) / (1 + doc_counts[:total_idx]))


def _collect_examples(sample_df: DataFrame) -> tuple[pa.Table, SparseRows, pd.Index]:
    """Collect the deduplicated examples (id, label and fold), their term counts, and the vocabulary."""

    def count_words(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        counts = _count_terms(words.hashes, words.owners, len(texts))
        return _to_struct_list_array(
            [counts.terms, counts.weights], ["term", "uses"], counts.edges
        )

    counts = map_text("text", count_words, "array<struct<term:long,uses:int>>").alias(
        "counts"
    )
    fold = F.pmod(F.crc32(F.col("text").cast("binary")), F.lit(NUM_FOLDS)).alias("fold")
    deduplicated_df = sample_df.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    examples = (
        deduplicated_df.select("doc_id", "label", fold, counts)
        .toArrow()
        .sort_by("doc_id")
    )
    count_lists = examples["counts"].combine_chunks()
    hashes, term_freqs = (field.to_numpy() for field in count_lists.flatten().flatten())
    terms, vocabulary = pd.factorize(hashes, sort=True)
    counts = SparseRows(
        lengths_to_offsets(count_lists.value_lengths().to_numpy()),
        terms.astype(np.int32),
        term_freqs,
    )
    return examples.drop_columns("counts"), counts, pd.Index(vocabulary)


def _out_of_fold_vote_shares(
    spark: SparkSession, knn: Jury, folds: np.ndarray
) -> np.ndarray:
    """Compute each example's toxic vote share, using only the other folds for neighbours and term boosts."""
    knn_bc = spark.sparkContext.broadcast(knn)

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            held_out = np.flatnonzero(folds == fold)
            fold_knn = knn_bc.value.only(np.flatnonzero(folds != fold))
            yield {
                "example": held_out,
                "share": fold_knn.vote(knn_bc.value.counts.take(held_out))[0],
            }

    shares_df = map_partitions(
        spark.range(NUM_FOLDS, numPartitions=NUM_FOLDS),
        score_folds,
        "example long, share double",
    )
    return shares_df.toArrow().sort_by("example")["share"].to_numpy()


def fit_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, max_per_label: int = 2048, k: int = 30
) -> ToxicityModel:
    """Fit a model on every word of at most ``max_per_label`` documents per label (see `sample_balanced_documents`).

    Sampling bounds how much is collected and broadcast. The intercept is corrected to the true class priors,
    and document frequencies come from all of ``docs_df``. Null ids, null or conflicting labels, and extra
    columns are ignored, and identical examples are deduplicated. With no examples, as for an empty table,
    every text scores 0.5.
    """
    with storing(docs_df.sparkSession) as store_temp:
        sample_df, sampling_rates = sample_balanced_documents(
            docs_df, labels_df, max_per_label, store_temp
        )
        examples, counts, vocabulary = _collect_examples(sample_df)
    doc_ids, labels, folds = columns_to_numpy(examples, "doc_id", "label", "fold")
    knn = Jury(
        doc_ids,
        labels,
        counts,
        vocabulary,
        inverse_document_frequencies(docs_df, vocabulary),
        k,
    )
    _, slope, intercept = calibrate(
        _out_of_fold_vote_shares(docs_df.sparkSession, knn, folds), labels
    )
    return ToxicityModel(
        knn, slope, intercept + np.log(sampling_rates[0] / sampling_rates[1])
    )
