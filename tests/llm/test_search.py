"""Tests for exact and approximate vector search against brute force."""

import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from shiftbook.llm.exact_search import VerticalShard, top_inner_products
from shiftbook.llm.hamming_search import (
    NUM_HASH_TABLES,
    BinaryQuantizer,
    HashTableCell,
    search_hamming_radius,
    fit_quantizer,
    fit_hyperplanes,
    measure_recall,
    find_cosine_neighbours,
    get_probe_cells,
    add_binary_codes,
)
from shiftbook.llm.vectors import TileSize
from shiftbook.operators import joins
from shiftbook.sources.folders import materialise
from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import create_df_with_conflicting_columns

SMALL_TILES = TileSize(queries=25, candidates=70)

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def table(spark, vectors, extra_rows=()):
    return create_df_with_conflicting_columns(
        spark, [*vectors.items(), *extra_rows], "vec_id long, embedding array<double>"
    )


@pytest.fixture(scope="module")
def vectors():
    """Return random vectors, a third of them identical, plus one with fewer dimensions."""
    matrix = np.random.default_rng(0).normal(size=(300, 20))
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist())) | {300: [3.0, -1.0]}


def test_exact_search_matches_brute_force(spark, vectors):
    vectors = vectors | {305: [0.0] * 20, 310: [], 315: [9e6, -1e6]}
    vectors_df = table(
        spark, vectors, [*INVALID_VECTOR_ROWS, (5, vectors[5]), (5, None)]
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 5 = 0 OR vec_id > 900"),
        vectors_df,
        5,
        block_size=3,
        tiling=SMALL_TILES,
    )
    assert collect_sorted_rows(result_df) == plain.nearest_neighbours(
        vectors, range(0, 400, 5), plain.quantised_product, 5
    )


def test_exact_search_accepts_any_magnitude_unless_returned_score_overflows(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [2e7, 0.0],
        2: [3.0, 0.0],
        3: [0.0, 1e300],
        4: [-1e300, 0.0],
        5: [2.0, 0.0],
    }
    vectors_df = table(spark, vectors)
    actual = collect_sorted_rows(
        top_inner_products(vectors_df.where("vec_id < 2"), vectors_df, 4)
    )
    assert actual == plain.nearest_neighbours(
        vectors, [0, 1], plain.quantised_product, 4
    )
    assert actual[0] == (0, 1, 1, 1_310_720_000_000)
    with pytest.raises(
        PySparkException, match="the product of 0 and 4 does not fit a long"
    ):
        top_inner_products(vectors_df.where("vec_id = 0"), vectors_df, 5).collect()


def test_pruning_by_bounds_preserves_ties():
    candidates = np.random.default_rng(1).integers(-3, 4, (2000, 12))
    shard = VerticalShard(candidates, block_size=4)
    for query in candidates[:50]:
        products, (rows, scores) = candidates @ query, shard.survivors(query, 5)
        assert (
            rows.tolist() == np.flatnonzero(products >= np.sort(products)[-5]).tolist()
        )
        assert scores.tolist() == products[rows].tolist()


@pytest.mark.parametrize(("substring_bits", "cell_bits"), [(8, 13), (8, 5), (16, 13)])
def test_probing_finds_every_code_within_radius_exactly_once(substring_bits, cell_bits):
    rng = np.random.default_rng(2)
    bit_flips = rng.random((1500, NUM_HASH_TABLES, substring_bits)) < rng.random(
        (1500, 1, 1)
    )
    codes = bit_flips @ (1 << np.arange(substring_bits)) ^ 0xC5
    rows_by_cell = {
        (table_id, cell_id): np.flatnonzero(codes[:, table_id] >> cell_bits == cell_id)
        for table_id in range(NUM_HASH_TABLES)
        for cell_id in set(codes[:, table_id] >> cell_bits)
    }
    cells = {
        cell_key: HashTableCell(codes[rows], cell_key[0], cell_bits)
        for cell_key, rows in rows_by_cell.items()
    }
    for code, radius in product(codes[:6], [*range(18), 31, 63, 64, 70, 128]):
        probe_cells = get_probe_cells(code, substring_bits, cell_bits, radius)
        cell_keys = [
            (table_id, cell_id)
            for table_id in range(NUM_HASH_TABLES)
            for cell_id in probe_cells[table_id]
        ]
        matches = [
            row
            for cell_key in cell_keys
            for row in rows_by_cell[cell_key][cells[cell_key].within(code, radius)]
        ]
        assert (
            sorted(matches)
            == np.flatnonzero(
                np.bitwise_count(codes ^ code).sum(axis=1) <= radius
            ).tolist()
        )


def test_postings_per_query_grow_sublinearly_on_clustered_vectors(spark):
    def measure_postings_per_query(num_clusters):
        rng = np.random.default_rng(num_clusters)
        matrix = rng.normal(size=(num_clusters, 1, 48)) + 0.12 * rng.normal(
            size=(num_clusters, 25, 48)
        )
        vectors_df = spark.createDataFrame(
            pa.table(
                {
                    "vec_id": range(25 * num_clusters),
                    "embedding": list(np.vstack(matrix)),
                }
            )
        )
        queries_df = vectors_df.where("vec_id % 50 = 0")
        quantizer = fit_quantizer(vectors_df, 5)
        assert (
            measure_recall(
                find_cosine_neighbours(
                    queries_df, vectors_df, 5, quantizer, cell_bits=8
                ),
                queries_df,
                vectors_df,
                5,
            )
            >= 0.9
        )
        codes = quantizer.encode(np.vstack(matrix))
        return np.mean(
            [
                (
                    np.bitwise_count(codes ^ code)
                    <= quantizer.radius // NUM_HASH_TABLES
                ).sum()
                for code in codes[::50]
            ]
        )

    # A full scan would read 16x as many postings per query on the larger dataset.
    assert measure_postings_per_query(1600) < 4 * measure_postings_per_query(100)


def test_fitted_rotation_is_orthogonal_and_reduces_quantisation_error():
    points = np.random.default_rng(3).normal(size=(1000, 80)) * np.linspace(3, 0.1, 80)
    hyperplanes = fit_hyperplanes(points)
    np.testing.assert_allclose(hyperplanes.T @ hyperplanes, np.eye(64), atol=1e-9)
    random_rotation = np.linalg.qr(np.random.default_rng(4).normal(size=(64, 64)))[0]
    assert (
        np.abs(points @ hyperplanes).sum()
        > 1.03 * np.abs(points @ hyperplanes @ random_rotation).sum()
    )


def test_approximate_search_has_exact_scores_and_high_recall(spark, vectors):
    vectors_df = table(
        spark,
        vectors,
        [
            *INVALID_VECTOR_ROWS,
            (904, [1e200]),
            (905, [0.0] * 20),
            (910, []),
            (5, vectors[5]),
        ],
    )
    queries_df = vectors_df.where("vec_id % 5 = 0 OR vec_id > 900")
    result_df = find_cosine_neighbours(
        queries_df, vectors_df, 5, fit_quantizer(vectors_df, 5), cell_bits=4
    )
    actual = collect_sorted_rows(result_df)
    expected = plain.nearest_neighbours(vectors, range(0, 400, 5), plain.cosine, 5)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual[:5]] == [3, 6, 9, 12, 15]
    assert all(
        score == pytest.approx(plain.cosine(vectors[a], vectors[b]), abs=1e-14)
        for a, _, b, score in actual
    )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert measure_recall(result_df, queries_df, vectors_df, 5) == recall >= 0.9


def test_radius_expands_when_too_few_neighbours_are_found(spark):
    vectors_df = table(spark, {0: [1.0, 0.0], 1: [0.0, 2.0], 2: [-4.0, 0.0]})
    quantizer = BinaryQuantizer(np.zeros(2), fit_hyperplanes(np.eye(2)), radius=0)
    assert collect_sorted_rows(
        find_cosine_neighbours(vectors_df.where("vec_id = 0"), vectors_df, 5, quantizer)
    ) == [(0, 1, 1, 0), (0, 2, 2, -1)]


def test_query_without_candidates_returns_no_rows(spark):
    single_vector_df = table(spark, {0: [1.0]})
    empty_df = table(spark, {})
    for candidates_df in (single_vector_df, empty_df):
        assert top_inner_products(single_vector_df, candidates_df, 5).isEmpty()
        assert find_cosine_neighbours(
            single_vector_df, candidates_df, 5, fit_quantizer(candidates_df, 5)
        ).isEmpty()


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_query_cell_probes_are_never_broadcast(
    spark, vectors, capsys, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    quantizer = BinaryQuantizer(np.zeros(20), fit_hyperplanes(np.eye(20)), radius=30)
    indexed_df = materialise(
        add_binary_codes(table(spark, vectors), quantizer).selectExpr("*", "0 AS shard")
    )
    search_hamming_radius(
        materialise(indexed_df.limit(3)), indexed_df, quantizer, cell_bits=4
    ).explain()
    join_strategies = re.findall(
        r"SortMergeJoin|Build(?:Left|Right)", capsys.readouterr().out
    )
    assert join_strategies == ["BuildRight" if most_broadcast else "SortMergeJoin"] * 2
