"""Build a prefix trie of conversation turns and measure the savings from prefix sharing.

Subtree sums are computed with an Euler tour (Tarjan and Vishkin, "An Efficient Parallel Biconnectivity
Algorithm", 1985). Every node has an entry arc and an exit arc, and each arc's predecessor depends only
on the node's parent and siblings. After list ranking, a subtree is the range between two arcs, and its
sum is a difference of prefix sums. No step depends on the trie's depth.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.scans import (
    MAX_SEQUENTIAL_NODES,
    XOR_SCAN,
    rank_linked_list,
    add_running_totals,
)
from shiftbook.llm.tasks import store, storing

# Long conversations are processed in blocks of this many turns.
BLOCK_TURNS = 4096

# A node is identified by the smallest id among its conversations and by its depth.
NODE_KEYS = ["conv_id", "depth"]

# Start positions, in hex digits, of the two 60-bit integers extracted from a digest.
_DIGEST_HALF_OFFSETS = {"high": 1, "low": 16}


@dataclass(frozen=True)
class PrefixTrie:
    """The distinct prefixes of a set of conversations.

    Attributes:
        nodes: one row per `NODE_KEYS`, with ``parent_conv_id``, ``n_convs``, ``n_children`` and the subtree
            totals ``n_leaves`` and ``saved_tokens`` (code points saved by storing each shared turn once).
        ends: each conversation id as ``member``, with the `NODE_KEYS` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def order_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and ``depth``, its 1-based position in the conversation.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows count as
    separate turns, a null role or text becomes an empty string, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored.
    """
    content_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    turn, copies = F.col("turn"), F.col("copies")
    distinct_turns = (
        conversations.select(
            F.col("conv_id").cast("long"), turn.cast("long"), *content_cols
        )
        .where(F.col("conv_id").isNotNull())
        .groupBy("conv_id", "turn", "role", "text")
        .agg(F.count("*").alias("copies"))
    )
    block = F.coalesce(turn - F.pmod(turn, F.lit(BLOCK_TURNS)), F.lit(-(2**63)))
    numbered = add_running_totals(
        distinct_turns, ["conv_id"], block, ["turn", "role", "text"], {"last": copies}
    )
    first, last = F.col("first"), F.col("last")
    return numbered.withColumn(
        "first", F.explode(F.sequence(last - copies + 1, last, F.lit(BLOCK_TURNS)))
    ).select(
        "conv_id",
        F.explode(F.sequence(first, F.least(first + BLOCK_TURNS - 1, last))).alias(
            "depth"
        ),
        "role",
        "text",
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Reduce each turn to its text length (``size``) and two 60-bit hashes of its depth, role and text."""
    digest = F.sha2(F.concat_ws(":", "depth", F.length("role"), "role", "text"), 256)
    hash_cols = [
        F.conv(digest.substr(start, 15), 16, 10).cast("long").alias(name)
        for name, start in _DIGEST_HALF_OFFSETS.items()
    ]
    return turns.select(*NODE_KEYS, *hash_cols, F.length("text").alias("size"))


def _compute_prefix_hashes(hashed_turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Compute the ``prefix`` hash, ``parent`` hash and last turn's ``size`` per conversation and depth, from 0.

    The hash of a prefix is the XOR of its turn hashes.
    """
    turns_with_roots = hashed_turns.unionByName(
        conv_ids.withColumn("depth", F.lit(0)), allowMissingColumns=True
    ).fillna(0)
    totals = {f"all_{name}": F.col(name) for name in _DIGEST_HALF_OFFSETS}
    return add_running_totals(
        turns_with_roots,
        ["conv_id"],
        F.floor(F.col("depth") / BLOCK_TURNS),
        ["depth"],
        totals,
        XOR_SCAN,
    ).select(
        "conv_id",
        F.col("depth").cast("long"),
        F.struct(
            [F.col(f"all_{name}").alias(name) for name in _DIGEST_HALF_OFFSETS]
        ).alias("prefix"),
        F.struct(
            [
                F.col(f"all_{name}").bitwiseXOR(F.col(name)).alias(name)
                for name in _DIGEST_HALF_OFFSETS
            ]
        ).alias("parent"),
        "size",
    )


def _link_parents_and_siblings(nodes: DataFrame, num_buckets: int) -> DataFrame:
    """Return non-root nodes with ``parent_conv_id``, the previous sibling (``elder``) and a running ``siblings`` count.

    Any sibling order gives a valid tour. To handle parents with many children, siblings are hashed into
    ``num_buckets`` buckets and linked within each, and the buckets are then linked in order.
    ``is_youngest`` marks the last sibling overall.
    """
    parent_keys = ["parent"]
    bucket_keys = ["parent", "brood"]
    children = nodes.where(F.col("depth") > 0).withColumn(
        "brood", F.pmod(F.hash("conv_id"), F.lit(num_buckets))
    )
    parent_window = Window.partitionBy(parent_keys).orderBy("brood")
    bucket_links = (
        children.groupBy(bucket_keys)
        .agg(F.max("conv_id").alias("last"), F.count("*").alias("born"))
        .select(
            *bucket_keys,
            F.lag("last").over(parent_window).alias("last_before"),
            F.when(F.lead("last").over(parent_window).isNull(), F.col("last")).alias(
                "youngest"
            ),
            F.sum("born").over(parent_window).alias("siblings"),
        )
        .join(
            nodes.select(
                F.col("prefix").alias("parent"),
                F.col("conv_id").alias("parent_conv_id"),
            ),
            parent_keys,
        )
    )
    prev_sibling = F.coalesce(
        F.lag("conv_id").over(Window.partitionBy(bucket_keys).orderBy("conv_id")),
        "last_before",
    )
    return children.join(bucket_links.hint("merge"), bucket_keys).withColumns(
        {
            "elder": prev_sibling,
            "is_youngest": F.col("conv_id").eqNullSafe(F.col("youngest")),
        }
    )


def _arc_id(conv_id_col: str, depth: Column, is_exit: bool) -> Column:
    return F.struct(
        F.col(conv_id_col).alias("conv_id"),
        depth.alias("depth"),
        F.lit(is_exit).alias("leaves"),
    )


def build_euler_tour_arcs(nodes: DataFrame, num_buckets: int) -> DataFrame:
    """Build every node's entry and exit arcs, each with its ``id``, the ``previous`` arc and node attributes.

    An entry arc follows the previous sibling's exit arc, or the parent's entry arc for a first child.
    An exit arc follows the last child's exit arc, or the node's own entry arc for a leaf.
    """
    depth = F.col("depth")
    prev_sibling = F.col("elder")
    entry_arc = _arc_id("conv_id", depth, False)
    exit_arc = _arc_id("conv_id", depth, True)

    def build_arc(arc_id: Column, previous: Column, **attributes: Column) -> Column:
        fields = (
            dict.fromkeys(
                ["parent_conv_id", "n_convs", "n_children", "leaf", "saving"],
                F.lit(None),
            )
            | attributes
        )
        field_cols = [value.cast("long").alias(name) for name, value in fields.items()]
        return F.struct(arc_id.alias("id"), previous.alias("previous"), *field_cols)

    parent_entry = _arc_id("parent_conv_id", depth - 1, False)
    parent_exit = _arc_id("parent_conv_id", depth - 1, True)
    entry_predecessor = F.when(
        prev_sibling.isNotNull(), _arc_id("elder", depth, True)
    ).when(depth > 0, parent_entry)
    arcs = [
        build_arc(
            entry_arc,
            entry_predecessor,
            parent_conv_id=F.col("parent_conv_id"),
            n_convs=F.col("n_convs"),
            leaf=F.col("is_leaf"),
            saving=(F.col("n_convs") - 1) * F.col("size"),
        ),
        F.when(F.col("is_leaf"), build_arc(exit_arc, entry_arc, n_children=F.lit(0))),
        F.when(
            F.col("is_youngest"),
            build_arc(parent_exit, exit_arc, n_children=F.col("siblings")),
        ),
    ]
    linked_nodes = _link_parents_and_siblings(nodes, num_buckets).unionByName(
        nodes.where(depth == 0), allowMissingColumns=True
    )
    return linked_nodes.select(F.inline(F.array_compact(F.array(arcs)))).fillna(
        0, ["leaf", "saving"]
    )


def _subtree_sums(ranked_arcs: DataFrame, block_size: int) -> DataFrame:
    """Compute subtree totals as the prefix sums at a node's exit arc minus those just before its entry arc."""
    totals = {"n_leaves": F.col("leaf"), "saved_tokens": F.col("saving")}
    prefix_sums = add_running_totals(
        ranked_arcs, [], F.floor(F.col("rank") / block_size), ["rank"], totals
    )
    subtree_aggs = [
        F.sum(
            F.when(F.col("id.leaves"), F.col(name)).otherwise(arc_value - F.col(name))
        ).alias(name)
        for name, arc_value in totals.items()
    ]
    attribute_aggs = [
        F.max(name).alias(name) for name in ("parent_conv_id", "n_convs", "n_children")
    ]
    return prefix_sums.groupBy(
        [F.col("id")[name].alias(name) for name in NODE_KEYS]
    ).agg(*attribute_aggs, *subtree_aggs)


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    max_sequential_nodes: int = MAX_SEQUENTIAL_NODES,
) -> PrefixTrie:
    """Build the prefix trie from the output of `order_turns`.

    Each distinct prefix of turns, compared by role and text, is a node; its members are the conversations
    that start with it. The root has depth 0, no text and no parent. ``conv_ids`` may list additional
    conversations that have no turns and end at the root. Texts are never truncated, and input with no
    conversations yields no nodes. ``max_sequential_nodes`` affects the execution plan, not the result.
    """
    spark = turns.sparkSession
    with storing(spark) as materialise:
        turns = materialise(_hash_turns(turns))
        all_conv_ids = turns.select("conv_id")
        if conv_ids is not None:
            all_conv_ids = all_conv_ids.union(
                conv_ids.select(F.col("conv_id").cast("long")).dropna()
            )
        prefixes = materialise(_compute_prefix_hashes(turns, all_conv_ids.distinct()))
        terminal_prefixes = prefixes.groupBy("conv_id").agg(
            F.max(F.struct("depth", "prefix"))["prefix"].alias("prefix")
        )
        # A conversation has one row per node on its path, plus a null-depth row at its terminal node.
        # At a leaf, every conversation has both rows.
        visits = prefixes.unionByName(terminal_prefixes, allowMissingColumns=True)
        conv_count = F.count("depth")
        attribute_aggs = [
            F.min(name).alias(name) for name in (*NODE_KEYS, "parent", "size")
        ]
        is_leaf = (F.count("*") == 2 * conv_count).alias("is_leaf")
        nodes = materialise(
            visits.groupBy("prefix").agg(
                *attribute_aggs, conv_count.alias("n_convs"), is_leaf
            )
        )
        terminal_nodes = (
            terminal_prefixes.withColumnRenamed("conv_id", "member")
            .join(nodes, "prefix")
            .select("member", *NODE_KEYS)
        )

        # Using the square root keeps both levels of each two-level step about the same size.
        tour_length = 2 * nodes.count()
        sqrt_length = math.isqrt(tour_length) + 1
        arcs = materialise(build_euler_tour_arcs(nodes, sqrt_length))
        ranks = rank_linked_list(
            arcs.withColumn("gap", F.lit(1).cast("long")),
            tour_length,
            materialise,
            max_sequential_nodes,
        )
        return PrefixTrie(
            store(
                _subtree_sums(
                    materialise(arcs.join(ranks.hint("merge"), "id")), sqrt_length
                )
            ),
            store(terminal_nodes),
        )
