"""Reusable helpers for date-range, null-safe and skewed joins."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.columns import all_of, get_bucket_count

MAX_BROADCAST_ROWS = 200_000

# A `KeyBloomFilter` has at most 2**_FILTER_WORD_BITS words, and each key sets up to _FILTER_PROBES bits.
_FILTER_WORD_BITS = 20
_FILTER_PROBES = 4


def _join(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str,
    null_safe: bool,
    *also: Column,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        other.withColumnsRenamed(key_aliases), all_of([*key_conditions, *also]), how
    )
    return joined.drop(*key_aliases.values())


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    return _join(rows, other, keys, how, True)


def is_effective_on_date() -> Column:
    """Return whether ``attendance_date`` is in [``valid_from``, ``valid_to``]. A null ``valid_to`` is open-ended."""
    day = F.col("attendance_date")
    return day.between(F.col("valid_from"), F.coalesce("valid_to", day))


def join_effective_periods(
    days: DataFrame, periods: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join each day on ``keys`` to the periods that cover its date (see `is_effective_on_date`)."""
    return _join(days, periods, keys, how, False, is_effective_on_date())


class KeyBloomFilter:
    """A Bloom filter over the ``key`` values in ``rows``, used to pre-filter other tables before a shuffle.

    Each key sets a few bits in a single 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
    Space-Efficient Bloom Filters", 2007). Only non-zero words are broadcast, so the filter is tiny for
    a few keys and bounded in size for any number. The false positive rate is about 1% at five million keys.
    """

    def __init__(self, rows: DataFrame, key: Column):
        key_hash = F.xxhash64(key)
        word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
        bit_positions = [
            F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
            for probe in range(_FILTER_PROBES)
        ]
        mask = reduce(
            Column.bitwiseOR,
            [
                F.call_function("shiftleft", F.lit(1).cast("long"), pos)
                for pos in bit_positions
            ],
        )
        self._words = F.broadcast(
            rows.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        self._is_set = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key might be in the filter: all true matches, plus any false positives."""
        return rows.join(self._words, self._is_set, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter, the exact complement of `passing`."""
        return rows.join(self._words, self._is_set, "left_anti")


def join_sparse_keys(
    rows: DataFrame, rare: DataFrame, count: int, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join to ``rare``, whose ``count`` stored rows match only a small fraction of ``rows``.

    If ``rare`` is too large to broadcast, a `KeyBloomFilter` keeps nearly all unmatched rows out of the shuffle.
    """
    if count <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, F.broadcast(rare), keys, how)
    bloom_filter = KeyBloomFilter(rare, F.xxhash64(*keys))
    joined = join_null_safe(
        bloom_filter.passing(rows), disable_broadcast(rare), keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom_filter.failing(rows), allowMissingColumns=True)


def broadcast_if_few(summary: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``summary`` if it is small enough; otherwise apply `prepare_for_skew_join`.

    ``rows`` is a known upper bound on its row count.
    """
    return (
        F.broadcast(summary)
        if rows <= MAX_BROADCAST_ROWS
        else prepare_for_skew_join(summary)
    )


def broadcast_or_sort_merge(summary: DataFrame, rows: int) -> DataFrame:
    """Like `broadcast_if_few`, but force a sort-merge join if ``summary`` is too large to broadcast.

    Use this when Spark underestimates the size of one side and must not auto-broadcast it.
    """
    return (
        F.broadcast(summary)
        if rows <= MAX_BROADCAST_ROWS
        else disable_broadcast(prepare_for_skew_join(summary))
    )


def broadcast_if_source_small(summary: DataFrame, source: DataFrame) -> DataFrame:
    """Apply `broadcast_if_few`, using the row count of the summary's ``source`` as the upper bound."""
    return broadcast_if_few(summary, source.count())


def repartition_to_match_buckets(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Repartition ``rows`` by employee to match the buckets of ``table``, if it is bucketed.

    Without this, Spark shuffles the bucketed table whenever ``rows`` already has more partitions.
    """
    return (
        rows.repartition(num_buckets, "employee_code")
        if (num_buckets := get_bucket_count(table))
        else rows
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that grows with the number of employees and days.

    A roster compresses to about one byte per row, so Spark's file-size estimate would lead it to
    broadcast millions of rows.
    """
    return rows.hint("merge")


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to rows with potentially skewed keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
    which is not the case for a side just aggregated by the join keys. The extra shuffle also gives
    Spark the aggregate's actual size, so it can switch to a broadcast join if that is small.
    """
    return summary.hint("rebalance")
