"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learnt binary codes.

Codes are the signs of a rotation learnt by iterative quantisation (Gong and Lazebnik, 2011). Each code
is split into substrings, with one hash table per substring. Two codes within a Hamming radius
are close in at least one substring, so probing the tables finds every such code (Norouzi, Punjani
and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). The candidates are then
reranked using the original vectors.

The hash tables are distributed across the cluster. Postings whose substrings share a prefix form a *cell*,
and a query is routed only to the cells that its probes can reach. Only codes are shuffled to the cells;
full vectors are compared only for candidates within the radius.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from shiftbook.llm.corpus import sample_by_hash
from shiftbook.llm.tasks import (
    Columns,
    map_partitions,
    columns_to_numpy,
    store,
    storing,
    build_and_probe_groups,
)
from shiftbook.llm.vectors import (
    TileSize,
    as_matrix,
    top_k_indices,
    filter_finite_vectors,
    rank_top_k,
    search_in_tiles,
)
from shiftbook.operators.joins import broadcast_or_sort_merge

NUM_HASH_TABLES = 8

# Number of low-order substring bits that a cell spans. A cell holds about 2 ** CELL_BITS postings.
CELL_BITS = 13

_ROTATION_BITS = 64
_ROTATION_ITERATIONS = 30

# Number of sampled rows whose exact neighbours are used to calibrate the radius.
_CALIBRATION_QUERIES = 256


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=-1))


def _cosine_similarities(
    query: np.ndarray, vectors: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities row by row, so duplicate vectors tie exactly regardless of position."""
    return (vectors[:, : len(query)] * query[: vectors.shape[1]]).sum(axis=1) / (
        norms * _l2_norms(query)
    )


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes vectors as one bit per hyperplane in ``planes``, each passing through ``centre``.

    ``radius`` is the Hamming radius that covers most true neighbours.
    """

    centre: np.ndarray
    planes: np.ndarray
    radius: int

    @property
    def substring_bits(self) -> int:
        """The length in bits of each of a code's `NUM_HASH_TABLES` substrings."""
        return self.planes.shape[1] // NUM_HASH_TABLES

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalise the vectors, then zero-pad or truncate them to the quantizer's dimension."""
        normalized = np.zeros((len(vectors), len(self.centre)))
        normalized[:, : vectors.shape[1]] = (vectors / _l2_norms(vectors)[:, None])[
            :, : len(self.centre)
        ]
        return normalized

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of integers, one per substring."""
        bits = (self.directions(vectors) - self.centre) @ self.planes > 0
        return bits.reshape(-1, NUM_HASH_TABLES, self.substring_bits) @ (
            1 << np.arange(self.substring_bits)
        )


def _probe_radii(radius: int) -> np.ndarray:
    """Return the maximum number of bit flips to probe in each hash table.

    ``radius + 1`` is split as evenly as possible across the tables, and each table's radius is its share
    minus one. A code that every table misses must therefore differ in more than ``radius`` bits.
    """
    return (radius - np.arange(NUM_HASH_TABLES)) // NUM_HASH_TABLES


@cache
def _bit_flip_masks(bits: int, most: int) -> np.ndarray:
    """Return every mask of width ``bits`` with no more than ``most`` bits set."""
    if most < 0 or not bits:
        return np.zeros(int(most >= 0), np.int64)
    return np.concatenate(
        [
            _bit_flip_masks(bits - 1, most),
            _bit_flip_masks(bits - 1, most - 1) | 1 << bits - 1,
        ]
    )


def get_probe_cells(
    code: np.ndarray, substring_bits: int, cell_bits: int, radius: int
) -> list[np.ndarray]:
    """For each hash table, return the cells that can hold a substring within its probe radius of ``code``."""
    prefix_bits = max(0, substring_bits - cell_bits)
    return [
        substring >> cell_bits ^ _bit_flip_masks(prefix_bits, max_flips)
        for substring, max_flips in zip(code.tolist(), _probe_radii(radius).tolist())
    ]


class HashTableCell:
    """A hash table partition that maps substrings to codes. Its substrings differ only in their low ``bits`` bits."""

    def __init__(self, codes: np.ndarray, table: int, bits: int):
        self._codes = codes.astype(np.uint32)
        self._table = table
        self._bits = bits
        self._number = int(codes[0, table]) >> bits
        suffixes = codes[:, table] % (1 << bits)
        self._rows = np.argsort(suffixes, kind="stable")
        self._sizes = np.bincount(suffixes, minlength=1 << bits)
        self._starts, self._words = (
            lengths_to_offsets(self._sizes),
            self._codes[self._rows].view(np.uint64).T.copy(),
        )

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of codes within ``radius`` bits of ``code``, excluding those an earlier table finds."""
        probe_radii = _probe_radii(radius)
        code = code.astype(np.uint32)
        prefix, suffix = divmod(int(code[self._table]), 1 << self._bits)
        probes = suffix ^ _bit_flip_masks(
            self._bits,
            int(probe_radii[self._table]) - (prefix ^ self._number).bit_count(),
        )
        postings = concat_ranges(self._starts[probes], self._sizes[probes])
        distances = np.bitwise_count(
            self._words.take(postings, axis=1) ^ code.view(np.uint64)[:, None]
        )
        rows = self._rows[postings[distances.sum(axis=0, dtype=np.int16) <= radius]]
        return rows[
            (np.bitwise_count(self._codes[rows] ^ code) <= probe_radii).argmax(axis=1)
            == self._table
        ]


def _filter_normalizable_vectors(vectors: DataFrame) -> DataFrame:
    """Apply `filter_finite_vectors`, then drop vectors whose squared norm is zero or overflows a double."""
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
    return filter_finite_vectors(vectors).where(F.log(squared_norm) < float("inf"))


def fit_hyperplanes(centred: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return the principal axes, rotated by iterative quantisation (ITQ) to minimise the quantisation error."""
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -_ROTATION_BITS:]
    projected = centred @ axes
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(_ROTATION_BITS,) * 2)
    )[0][: axes.shape[1]]
    for _ in range(_ROTATION_ITERATIONS):
        left, _, right = np.linalg.svd(
            projected.T @ np.sign(projected @ rotation), full_matrices=False
        )
        rotation = left @ right
    return axes @ rotation


def _neighbour_distances(
    vectors: DataFrame, queries: pa.Table, quantizer: BinaryQuantizer, k: int
) -> list[int]:
    """Return the Hamming distances from each calibration query to its exact ``k`` nearest neighbours in ``vectors``."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = as_matrix(queries["embedding"])
    unit_queries = quantizer.directions(query_matrix)
    query_codes = quantizer.encode(query_matrix)

    def find_exact_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids, candidate_matrix = batch["vec_id"].to_numpy(), as_matrix(
                batch["embedding"]
            )
            similarities = unit_queries @ quantizer.directions(candidate_matrix).T
            top_indices = np.array(
                [top_k_indices(ids, scores, k + 1) for scores in similarities]
            )
            yield {
                "query_id": np.repeat(query_ids, top_indices.shape[1]),
                "vec_id": ids[top_indices].ravel(),
                "score": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
                "distance": np.bitwise_count(
                    quantizer.encode(candidate_matrix)[top_indices]
                    ^ query_codes[:, None]
                )
                .sum(axis=2)
                .ravel(),
            }

    neighbours = map_partitions(
        vectors,
        find_exact_neighbours,
        "query_id long, vec_id long, score double, distance int",
    )
    return [
        row.distance
        for row in rank_top_k(
            neighbours.where(F.col("vec_id") != F.col("query_id")), k
        ).collect()
    ]


def fit_quantizer(
    vectors: DataFrame, k: int, recall: float = 0.98, sample_size: int = 8192
) -> BinaryQuantizer:
    """Fit a binary quantizer on at most ``sample_size`` rows, sampled by a hash of their id.

    A substring has about as many possible values as ``vectors`` has rows, so longer codes concatenate several
    rotations. The radius is calibrated to reach ``recall`` on the exact ``k`` nearest neighbours of sampled queries.
    """
    vectors = _filter_normalizable_vectors(vectors)
    bits = NUM_HASH_TABLES * min(max(vectors.count().bit_length(), 8), 32)
    sampled_rows = sample_by_hash(vectors, "vec_id", sample_size).toArrow()
    sample = as_matrix(sampled_rows["embedding"])
    sample = np.unique(sample / _l2_norms(sample)[:, None], axis=0)
    centre = sample.sum(axis=0) / max(len(sample), 1)
    planes = np.hstack(
        [
            fit_hyperplanes(sample - centre, seed)
            for seed in range(math.ceil(bits / _ROTATION_BITS))
        ]
    )
    quantizer = BinaryQuantizer(centre, planes[:, :bits], radius=0)
    distances = _neighbour_distances(
        vectors, sampled_rows[:_CALIBRATION_QUERIES], quantizer, k
    )
    return replace(
        quantizer, radius=int(np.quantile(distances or [0], recall, method="higher"))
    )


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].flatten().to_numpy().reshape(-1, NUM_HASH_TABLES)


def add_binary_codes(vectors: DataFrame, quantizer: BinaryQuantizer) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and the binary ``code`` of each vector. The vectors must be normalisable."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codes = to_list_array(
                quantizer.encode(as_matrix(batch["embedding"])).ravel(),
                NUM_HASH_TABLES * np.arange(len(batch) + 1),
            )
            yield {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "code": codes,
            }

    return map_partitions(
        vectors, encode, "vec_id long, embedding array<double>, code array<long>"
    )


def search_hamming_radius(
    queries: DataFrame,
    indexed: DataFrame,
    quantizer: BinaryQuantizer,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Return the ``ids`` of all indexed codes within the radius, by query ``vec_id`` and ``shard``.

    Cells skewed by clustered vectors are salted, and their queries are replicated to every salt value.
    """

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in (
            batch[start : start + 64]
            for batch in batches
            for start in range(0, len(batch), 64)
        ):
            cells_by_query = [
                get_probe_cells(
                    code, quantizer.substring_bits, cell_bits, quantizer.radius
                )
                for code in _codes(batch)
            ]
            cells = [
                cell_ids
                for cells_by_table in cells_by_query
                for cell_ids in cells_by_table
            ]
            rows, tables = np.divmod(
                parent_indices([len(cell_ids) for cell_ids in cells]), NUM_HASH_TABLES
            )
            query_columns = {
                name: batch[name].take(rows) for name in ("vec_id", "code")
            }
            yield {"table": tables, "cell": np.concatenate(cells), **query_columns}

    def build_cell_index(
        postings: pa.RecordBatch,
    ) -> Callable[[pa.RecordBatch], Columns]:
        cell = HashTableCell(_codes(postings), postings["table"][0].as_py(), cell_bits)
        vec_ids, shards = columns_to_numpy(postings, "vec_id", "shard")

        def probe(query_batch: pa.RecordBatch) -> Columns:
            matches = [
                cell.within(code, quantizer.radius) for code in _codes(query_batch)
            ]
            rows = np.concatenate(matches)
            query_indices = parent_indices(
                [len(matched_rows) for matched_rows in matches]
            )
            rows = rows[np.lexsort((shards[rows], query_indices))]
            offsets = run_offsets(query_indices << 32 | shards[rows])
            ids = to_list_array(vec_ids[rows], offsets)
            starts = offsets[:-1]
            return {
                "vec_id": query_batch["vec_id"].take(query_indices[starts]),
                "shard": shards[rows[starts]],
                "ids": ids,
            }

        return probe

    join_keys = ["table", "cell"]
    num_salts = F.col("deals")
    postings = indexed.select(
        "vec_id", "shard", "code", F.posexplode("code").alias(*join_keys)
    )
    postings = postings.withColumn("cell", F.shiftright("cell", cell_bits))
    salt_counts = postings.groupBy(join_keys).agg(
        F.ceil(F.count("*") / (2 << cell_bits)).alias("deals")
    )
    # Spark estimates the probes to be as small as the queries, and would collect them all for a broadcast join.
    salt_counts = broadcast_or_sort_merge(
        salt_counts, NUM_HASH_TABLES << max(0, quantizer.substring_bits - cell_bits)
    )
    probes = map_partitions(
        queries.drop("embedding"),
        route_queries,
        "table int, cell long, vec_id long, code array<long>",
    )
    return build_and_probe_groups(
        postings.join(salt_counts, join_keys).withColumn(
            "deal", F.pmod(F.xxhash64("vec_id"), num_salts)
        ),
        probes.join(salt_counts, join_keys).withColumn(
            "deal", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
        [*join_keys, "deal"],
        build_cell_index,
        "vec_id long, shard int, ids array<long>",
    )


def _rerank(
    candidates: DataFrame, queries: DataFrame, indexed: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` candidates per shard by exact cosine similarity.

    A query vector is shuffled only to the shards that hold its candidates.
    """

    def build_shard_index(shard: pa.RecordBatch) -> Callable[[pa.RecordBatch], Columns]:
        shard = shard.sort_by("vec_id")
        vec_ids = shard["vec_id"].to_numpy()
        embeddings = as_matrix(shard["embedding"])
        norms = _l2_norms(embeddings)

        def score_candidates(query_batch: pa.RecordBatch) -> Columns:
            result = {"query_id": [], "vec_id": [], "score": []}
            for query_id, query, ids in zip(
                query_batch["vec_id"].to_pylist(),
                as_matrix(query_batch["embedding"]),
                query_batch["ids"],
            ):
                ids = np.setdiff1d(ids.values, [query_id], assume_unique=True)
                rows = np.searchsorted(vec_ids, ids)
                scores = _cosine_similarities(query, embeddings[rows], norms[rows])
                top_indices = top_k_indices(ids, scores, k)
                result["query_id"] += [query_id] * len(top_indices)
                result["vec_id"] += ids[top_indices].tolist()
                result["score"] += scores[top_indices].tolist()
            return result

        return score_candidates

    per_shard = candidates.groupBy("vec_id", "shard").agg(
        F.flatten(F.collect_list("ids")).alias("ids")
    )
    probes = per_shard.join(queries.drop("code"), "vec_id")
    return build_and_probe_groups(
        indexed.drop("code"),
        probes,
        ["shard"],
        build_shard_index,
        "query_id long, vec_id long, score double",
    )


def find_cosine_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    quantizer: BinaryQuantizer,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates among those whose codes are within the quantizer's radius.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and the exact
    cosine similarity as ``score``. Queries with too few matches are retried with a larger radius, so each
    gets ``k`` rows, or all candidates if there are fewer. An empty input produces no rows.

    A query never matches its own id. Ties are broken by the smaller id, so only the lowest ids of a heavily
    duplicated vector can be returned. Zero vectors and those rejected by `filter_finite_vectors` are ignored,
    and shorter vectors are treated as zero-padded.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    eligible = (
        _filter_normalizable_vectors(candidates)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
    )
    with storing(queries.sparkSession) as materialise:

        def materialise_and_count(df: DataFrame) -> tuple[DataFrame, int]:
            observation = Observation()
            return (
                materialise(df.observe(observation, F.count("*").alias("rows"))),
                observation.get["rows"],
            )

        indexed, num_indexed = materialise_and_count(
            add_binary_codes(eligible, quantizer)
        )
        indexed = indexed.withColumn(
            "shard", F.pmod(F.hash("vec_id"), F.lit((num_indexed >> cell_bits) + 1))
        )
        pending, results, radius_step = (
            materialise(
                add_binary_codes(_filter_normalizable_vectors(queries), quantizer)
            ),
            [],
            NUM_HASH_TABLES,
        )
        while True:
            neighbours = materialise(
                rank_top_k(
                    _rerank(
                        search_hamming_radius(pending, indexed, quantizer, cell_bits),
                        pending,
                        indexed,
                        k,
                    ),
                    k,
                )
            )
            completed = neighbours.where(F.col("rank") == k).select(
                F.col("query_id").alias("vec_id")
            )
            pending, num_pending = materialise_and_count(
                pending.join(completed, "vec_id", "left_anti")
            )
            if not num_pending or quantizer.radius >= quantizer.planes.shape[1]:
                return store(reduce(DataFrame.union, results, neighbours))
            results.append(
                neighbours.join(completed.toDF("query_id"), "query_id", "left_semi")
            )
            quantizer, radius_step = (
                replace(quantizer, radius=quantizer.radius + radius_step),
                3 * radius_step,
            )


def measure_recall(
    neighbours: DataFrame, queries: DataFrame, candidates: DataFrame, k: int
) -> float:
    """Return the recall@k of ``neighbours`` against a brute-force search, or 1 if there are no true neighbours."""

    def score_tile(
        query_matrix: np.ndarray, candidate_matrix: np.ndarray, _: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(len(candidate_matrix))
        norms = _l2_norms(candidate_matrix)
        return (
            (rows, _cosine_similarities(query, candidate_matrix, norms))
            for query in query_matrix
        )

    ground_truth = search_in_tiles(
        _filter_normalizable_vectors(queries),
        _filter_normalizable_vectors(candidates),
        score_tile,
        k,
        "double",
        TileSize(),
    )
    hits = neighbours.select("query_id", "vec_id", F.lit(True).alias("hit"))
    num_expected, num_hits = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return num_hits / num_expected if num_expected else 1.0
