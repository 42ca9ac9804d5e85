"""Near-duplicate detection with MinHash (Broder, "On the Resemblance and Containment of Documents", 1997).

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Documents that match in a signature band share an LSH bucket, whose leader is its smallest id. All
   buckets with the same leader form a *candidate group*, so a text is shuffled once per group rather
   than once per band or pair.
3. A task compares the signatures within a group, verifies edges on the full shingle sets, and returns
   only a spanning forest. A group too large for one task is split into tiles that each include the
   leader, which is enough to connect a large cluster of close duplicates in one linear pass.
4. Large-star and small-star steps compute the connected components of the edges.
5. Splitting a group must not lose edges. A second linear pass prunes most members of a large group,
   such as texts that only share a footer, because too many of their shingles occur in no other
   component. Remaining members outside the main component are compared with all others, tile by tile.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shiftbook.llm.arrays import (
    get_byte_buffers,
    counted,
    to_list_array,
    parent_indices,
    run_offsets,
)
from shiftbook.llm.corpus import deduplicate_documents
from shiftbook.llm.minhash import MINHASH_DTYPE, MinHashConfig
from shiftbook.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    columns_to_numpy,
    sanitize_utf8,
    split_batches,
    store,
    storing,
)
from shiftbook.operators.components import connected_components
from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.sources.folders import Materialiser

# For tile sizing, a document has weight 1, or proportionally more if it has more shingles than this.
_SHINGLES_PER_WEIGHT = 2048

# Target number of shingles per hash partition when counting exclusive shingles.
_SHINGLES_PER_GROUP = 1 << 20

# A shingle found in more documents of one batch than this is treated as shared and shuffled once for all of them.
_MAX_SHINGLE_DOC_FREQUENCY = 4

_TILE_KEYS = ["leader", "row", "column"]


def _compute_sketches(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute the size, 128-bit ``fingerprint`` and MinHash ``signature`` of each document's shingle set."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            shingle_sets = similarity.shingle_sets(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "signature": [
                    similarity.signature(shingles).tobytes()
                    for shingles in shingle_sets
                ],
            }

    return map_partitions(
        docs,
        sketch_partition,
        "doc_id long, n_shingles long, fingerprint binary, signature binary",
    )


def _map_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each document to its ``original``: the smallest id with the same shingle set, or itself if the set is empty."""
    non_empty = sketches.where(F.col("n_shingles") > 0)
    canonical_ids = non_empty.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original")
    )
    return sketches.join(
        prepare_for_skew_join(canonical_ids), "fingerprint", "left"
    ).select("doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("original"))


def _build_candidate_groups(
    sketches: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return each document and its shingle count once per distinct ``leader`` of the LSH buckets it shares."""
    band_bytes = similarity.band_rows * MINHASH_DTYPE.itemsize
    band_hashes = [
        F.xxhash64(F.lit(n), F.substring("signature", n * band_bytes + 1, band_bytes))
        for n in range(similarity.bands)
    ]
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = prepare_for_skew_join(
        buckets.where(F.col("members") > 1).drop("members")
    )
    return (
        doc_buckets.join(shared_buckets, "bucket")
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )


def _total_weight() -> Column:
    return (
        F.sum(F.greatest("n_shingles", F.lit(_SHINGLES_PER_WEIGHT)))
        / _SHINGLES_PER_WEIGHT
    )


def _block_count(weight: Column, tile_size: int) -> Column:
    return F.ceil(weight / tile_size).cast("int")


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.hash("doc_id"), F.col(blocks))


def _build_initial_tiles(candidates: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Build one tile per candidate group, or one per block for ``large_groups``, with the leader in every tile."""
    members = candidates.join(
        prepare_for_skew_join(large_groups), "leader", "left"
    ).fillna({"blocks": 1})
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        F.array(_assign_block("blocks"))
    )
    return members.select(
        "leader",
        F.explode(blocks).alias("row"),
        F.lit(0).alias("column"),
        "doc_id",
        F.col("doc_id").alias("component"),
        F.lit(True).alias("probes"),
    )


def _count_exclusive_shingles(
    members: DataFrame, contents: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compute ``own``, a lower bound on the number of each member's shingles that occur in no other component."""
    member_docs = members.select("doc_id", "n_shingles", "component").distinct()
    num_groups = math.ceil(
        member_docs.agg(F.sum("n_shingles")).first()[0] / _SHINGLES_PER_GROUP
    )
    list_columns = {
        "shingle": "long",
        "doc_id": "long",
        "component": "long",
        "is_rare": "boolean",
    }

    def partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            shingle_sets = similarity.shingle_sets(batch["text"])
            shingles = np.concatenate(shingle_sets)
            doc_indices = parent_indices(np.array(list(map(len, shingle_sets))))
            order = np.argsort(shingles)
            runs = run_offsets(shingles[order])
            is_rare = np.repeat(
                np.diff(runs) <= _MAX_SHINGLE_DOC_FREQUENCY, np.diff(runs)
            )
            is_emitted = is_rare.copy()
            is_emitted[runs[:-1]] = True
            shingles = shingles[order[is_emitted]]
            doc_indices = doc_indices[order[is_emitted]]
            group_ids = (shingles >> 32) * num_groups >> 32
            offsets, (doc_ids, components) = run_offsets(group_ids), columns_to_numpy(
                batch, "doc_id", "component"
            )
            arrays = (
                shingles.view(np.int64),
                doc_ids[doc_indices],
                components[doc_indices],
                is_rare[is_emitted],
            )
            yield {"group": group_ids[offsets[:-1]]} | {
                name: to_list_array(values, offsets)
                for name, values in zip(list_columns, arrays)
            }

    def count_exclusive(group: pa.Table) -> Columns:
        entries = pa.table(
            {name: pc.list_flatten(group[name]) for name in list_columns}
        ).sort_by("shingle")
        shingles, doc_ids, components, is_rare = columns_to_numpy(
            entries, *list_columns
        )
        runs = run_offsets(shingles)
        is_rare_match = is_rare & (
            components == np.repeat(components[runs[:-1]], np.diff(runs))
        )
        doc_ids, exclusive_counts = counted(
            doc_ids[
                np.repeat(
                    np.logical_and.reduceat(is_rare_match, runs[:-1]), np.diff(runs)
                )
            ]
        )
        return {"doc_id": doc_ids, "own": exclusive_counts}

    texts = member_docs.join(contents, "doc_id").select("doc_id", "component", "text")
    schema = ", ".join(
        [
            "group long",
            *(f"{name} array<{dtype}>" for name, dtype in list_columns.items()),
        ]
    )
    counts = map_groups(
        map_partitions(texts, partition_shingles, schema),
        ["group"],
        count_exclusive,
        "doc_id long, own long",
    )
    return counts.groupBy("doc_id").agg(F.sum("own").alias("own"))


def _prune_candidates(
    members: DataFrame, exclusive_counts: DataFrame, percent: int
) -> DataFrame:
    """Keep the members whose Jaccard upper bound against the smallest set in their group reaches the threshold."""
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.zeroifnull("own")
    eligible = members.join(exclusive_counts, "doc_id", "left").where(
        100 * max_overlap >= percent * size
    )
    min_sizes = eligible.groupBy("leader").agg(F.min(size).alias("smallest"))
    min_union = size + F.col("smallest") - max_overlap
    return eligible.join(prepare_for_skew_join(min_sizes), "leader").where(
        100 * max_overlap >= percent * min_union
    )


def _build_remaining_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that pair each member outside its group's main ``component`` with every other member.

    The main component is the one with the highest weight. Members outside it fill a group's first blocks
    and its own members fill the rest. A tile pairs a block of outside members (``row``) with the same or
    a later block (``column``).
    """
    weights = members.groupBy("leader", "component").agg(
        _total_weight().alias("weight")
    )
    main_component = F.max(F.struct("weight", "component"))
    block_counts = weights.groupBy("leader").agg(
        main_component["component"].alias("main"),
        _block_count(F.sum("weight") - main_component["weight"], tile_size).alias(
            "outer"
        ),
        _block_count(main_component["weight"], tile_size).alias("inner"),
    )
    is_outside = F.col("component") != F.col("main")
    outer_blocks = F.col("outer")
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside, outer_blocks + F.col("inner")).otherwise(outer_blocks) - 1,
    )
    assignments = members.join(
        prepare_for_skew_join(block_counts.where(outer_blocks > 0)), "leader"
    ).withColumns(
        {
            "block": F.when(is_outside, _assign_block("outer")).otherwise(
                outer_blocks + _assign_block("inner")
            ),
            "partner": F.explode(paired_blocks),
        }
    )
    return assignments.select(
        "leader",
        F.least("block", "partner").alias("row"),
        F.greatest("block", "partner").alias("column"),
        "doc_id",
        "component",
        (F.col("block") <= F.col("partner")).alias("probes"),
    )


def _link_tiles(
    tiles: DataFrame, contents: DataFrame, similarity: MinHashConfig, hold: Materialiser
) -> DataFrame:
    """Map each component that is linked to another (``node``) to the smallest reachable ``component``."""

    def find_tile_edges(tile: pa.Table) -> Columns:
        old_labels, is_probe = columns_to_numpy(tile, "component", "probes")
        batches = split_batches(tile.to_batches(), "text")
        shingle_sets = [
            shingles
            for batch in batches
            for shingles in similarity.shingle_sets(batch["text"])
        ]
        signatures = (
            get_byte_buffers(tile["signature"].combine_chunks())[0]
            .view(MINHASH_DTYPE)
            .reshape(len(tile), -1)
        )
        new_labels = similarity.spanning_links(
            shingle_sets, signatures, old_labels, np.flatnonzero(is_probe)
        )
        return {
            "low": new_labels[new_labels < old_labels],
            "high": old_labels[new_labels < old_labels],
        }

    edges = map_groups(
        tiles.join(contents, "doc_id"),
        _TILE_KEYS,
        find_tile_edges,
        "low long, high long",
    )
    return connected_components(hold(edges.distinct()), hold)


def _follow(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the one that it has been merged into, if any."""
    targets = prepare_for_skew_join(
        merges.select(
            F.col("node").alias("component"), F.col("component").alias("target")
        )
    )
    joined = rows.join(targets, "component", "left")
    return joined.withColumn("component", F.coalesce("target", "component")).drop(
        "target"
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), tile_size: int = 512
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest id in the connected component, and that document is kept. A text
    that is null or has no words matches nothing. See `deduplicate_documents` for the handling of null
    ids, duplicate ids and extra columns. A task loads at most two blocks of about ``tile_size``
    documents, fewer if they are long. Empty input returns no rows.
    """
    docs = deduplicate_documents(docs).withColumn("text", sanitize_utf8("text"))
    with storing(docs.sparkSession) as materialise:
        sketches = materialise(_compute_sketches(docs, similarity))
        canonical_map = materialise(_map_exact_duplicates(sketches))
        canonical_docs = canonical_map.where(
            (F.col("doc_id") == F.col("original")) & (F.col("n_shingles") > 0)
        )
        candidates = materialise(
            _build_candidate_groups(
                sketches.join(canonical_docs, "doc_id", "left_semi"), similarity
            )
        )
        signatures = sketches.select("doc_id", "signature").join(
            candidates, "doc_id", "left_semi"
        )
        contents = materialise(docs.join(signatures, "doc_id"))

        block_counts = candidates.groupBy("leader").agg(
            _block_count(_total_weight(), tile_size).alias("blocks")
        )
        large_groups = materialise(block_counts.where(F.col("blocks") > 1))
        merges = _link_tiles(
            _build_initial_tiles(candidates, large_groups),
            contents,
            similarity,
            materialise,
        )
        components = _follow(
            canonical_map.withColumnRenamed("original", "component"), merges
        )
        if not large_groups.isEmpty():
            large_group_docs = candidates.join(
                prepare_for_skew_join(large_groups), "leader", "left_semi"
            )
            members = materialise(
                _follow(
                    large_group_docs.withColumn("component", F.col("doc_id")), merges
                )
            )
            exclusive_counts = _count_exclusive_shingles(members, contents, similarity)
            tiles = _build_remaining_tiles(
                materialise(
                    _prune_candidates(members, exclusive_counts, similarity.percent)
                ),
                tile_size,
            )
            components = _follow(
                components, _link_tiles(tiles, contents, similarity, materialise)
            )

        is_kept = (F.col("doc_id") == F.col("component")).alias("kept")
        return store(
            components.select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                is_kept,
            )
        )
