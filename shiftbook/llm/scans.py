"""Distributed scans over sequences too large for a single task: running totals, list ranking and digests."""

import hashlib
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shiftbook.llm.tasks import Columns, map_groups, map_partitions
from shiftbook.sources.folders import Materialiser

# On average, one in this many list nodes is sampled as a splitter.
SPLITTER_SPACING = 16

# Up to this many splitters are ranked sequentially in one task; longer lists are split recursively.
MAX_SEQUENTIAL_NODES = 1 << 20

# Ids are concatenated into text chunks, each covering a range of this many consecutive values.
_IDS_PER_CHUNK = 1 << 10


class ScanOperator(NamedTuple):
    """An associative operator with identity 0, as an aggregate (``of_all``) and a binary function (``of_two``)."""

    of_all: Callable[[Column | str], Column]
    of_two: Callable[[Column, Column], Column]


SUM_SCAN = ScanOperator(F.sum, lambda a, b: a + b)
XOR_SCAN = ScanOperator(F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    scan: ScanOperator = SUM_SCAN,
) -> DataFrame:
    """Add inclusive running totals of ``values``, partitioned by ``keys`` and ordered by ``block``, then ``order_by``.

    A task holds either the rows of a block or one total per block of a key, so a long sequence is
    spread across tasks. Keys and blocks must not be null.
    """
    df = df.withColumns({**values, "_block": block})
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    preceding_blocks_spec = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        df.groupBy(*keys, "_block")
        .agg(*[scan.of_all(name).alias(name) for name in values])
        .select(
            *keys,
            "_block",
            F.array(
                [scan.of_all(name).over(preceding_blocks_spec) for name in values]
            ).alias("_carry"),
        )
    )
    block_spec = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(*running_frame)
    )
    totals = {
        name: scan.of_two(
            F.zeroifnull(F.col("_carry")[i]), scan.of_all(name).over(block_spec)
        )
        for i, name in enumerate(values)
    }
    return (
        df.join(block_prefixes.hint("merge"), [*keys, "_block"])
        .withColumns(totals)
        .drop("_block", "_carry")
    )


def _pointer_jump_step(nodes: DataFrame) -> DataFrame:
    """Run one round of pointer jumping on the nodes not yet flagged as ``arrived``.

    A copy of each such node is partitioned with its predecessor, so the round needs only one shuffle.
    """
    is_resolved = F.col("arrived")
    is_original = F.col("is_home")
    original_flags = F.explode(
        F.when(is_resolved, F.array(F.lit(True))).otherwise(
            F.array(F.lit(True), F.lit(False))
        )
    )
    target_spec = Window.partitionBy(
        F.when(is_original, F.col("id")).otherwise(F.col("previous"))
    )
    target = F.max(F.when(is_original, F.struct("previous", "gap", "arrived"))).over(
        target_spec
    )
    gap = F.col("host.gap") + F.when(is_original, 0).otherwise(F.col("gap"))
    with_target = (
        nodes.withColumn("is_home", original_flags)
        .withColumn("host", target)
        .where(is_resolved | ~is_original)
    )
    return with_target.select("id", "host.previous", gap.alias("gap"), "host.arrived")


def _jump_to_splitters(
    nodes: DataFrame,
    size: int,
    is_splitter: Callable[[str], Column],
    materialise: Materialiser,
) -> DataFrame:
    """Set ``previous`` to each node's nearest preceding splitter, or null, summing the gaps along the path."""
    is_resolved = F.col("previous").isNull() | is_splitter("previous")
    nodes = nodes.select("id", "previous", "gap", is_resolved.alias("arrived"))
    # Enough rounds to cover the longest expected run of nodes without a splitter.
    n_rounds = math.ceil(math.log2(SPLITTER_SPACING * math.log(size + 2)))
    while True:
        for _ in range(n_rounds):
            nodes = _pointer_jump_step(nodes)
        observation, n_rounds = Observation(), 1
        nodes = materialise(
            nodes.observe(
                observation, F.count_if(~F.col("arrived")).alias("travelling")
            )
        )
        if not observation.get["travelling"]:
            return nodes.drop("arrived")


def _walk(splitters: pa.Table) -> Columns:
    successors = {str(row["previous"]): row for row in splitters.to_pylist()}
    ids, ranks = [None], [0]
    while row := successors.get(str(ids[-1])):
        ids.append(row["id"])
        ranks.append(ranks[-1] + row["gap"])
    return {"id": ids[1:], "rank": ranks[1:]}


def rank_linked_list(
    nodes: DataFrame,
    size: int,
    materialise: Materialiser,
    max_sequential_nodes: int = MAX_SEQUENTIAL_NODES,
) -> DataFrame:
    """Return the ``rank`` of each ``id`` in a linked list: the inclusive prefix sum of ``gap``.

    Each node points to its predecessor in ``previous``, which is null for the head; ``size`` is the
    approximate node count. A sparse set of splitters is sampled by hash (Reid-Miller, "List Ranking and
    List Scan on the Cray C-90", 1994). Pointer jumping links every node to its preceding splitter, and
    the splitters form a much shorter list that is ranked recursively. The number of passes over the
    full list therefore grows very slowly with its length.
    """

    def is_splitter(col_name: str) -> Column:
        return F.xxhash64(col_name, F.lit(size)) % SPLITTER_SPACING == 0

    resolved_nodes = _jump_to_splitters(nodes, size, is_splitter, materialise)
    splitters = resolved_nodes.where(is_splitter("id"))
    n_splitters = size // SPLITTER_SPACING
    if n_splitters > max_sequential_nodes:
        splitter_ranks = rank_linked_list(
            materialise(splitters), n_splitters, materialise, max_sequential_nodes
        )
    else:
        splitter_ranks = map_groups(
            splitters,
            [],
            _walk,
            f"id {nodes.schema['id'].dataType.simpleString()}, rank long",
        )
    rank = F.zeroifnull("before") + F.col("gap")
    return resolved_nodes.join(
        splitter_ranks.toDF("previous", "before"), "previous", "left"
    ).select("id", rank.alias("rank"))


def hash_group_members(
    df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return the hex ``sha256`` of each group's integer ``member_col`` values, sorted ascending and comma-separated.

    Rows are grouped by ``keys``, and the text is built in chunks across many tasks. SHA-256 cannot be
    parallelised, so one task streams a group's chunks in order, holding only one at a time.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_key, digest = None, None
        for batch in batches:
            completed = {"key": [], "sha256": []}
            for key, chunk in zip(batch["key"].to_pylist(), batch["piece"].to_pylist()):
                if key == current_key:
                    digest.update(b"," + chunk)
                    continue
                if digest:
                    completed["key"].append(current_key)
                    completed["sha256"].append(digest.hexdigest())
                current_key, digest = key, hashlib.sha256(chunk)
            yield completed
        if digest:
            yield {"key": [current_key], "sha256": [digest.hexdigest()]}

    range_start = F.col(member_col) - F.pmod(member_col, F.lit(_IDS_PER_CHUNK))
    chunk_text = F.array_join(
        F.sort_array(F.collect_list(member_col)).cast("array<string>"), ","
    )
    chunks = df.groupBy(F.struct(*keys).alias("key"), range_start.alias("range")).agg(
        chunk_text.cast("binary").alias("piece")
    )
    schema = f"key {chunks.schema['key'].dataType.simpleString()}, sha256 string"
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "range")
    return map_partitions(sorted_chunks, hash_chunks, schema).select("key.*", "sha256")
