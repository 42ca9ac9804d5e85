"""Tests that compare skew-handling operators with brute-force Python implementations."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftbook import schemas
from shiftbook.config import Policy
from shiftbook.operators.components import connected_components
from shiftbook.operators.medians import value_counts, with_median
from shiftbook.operators.sequences import (
    sessionise,
    asof_join_forward,
    with_adjacent_events,
)
from shiftbook.operators.shifts import resolve_deviation_overlaps, override_shift
from shiftbook.reports.buddy_punching import find_buddy_pairs
from tests.builders import DAY, at, collect_sorted_rows

EVENT_SCHEMA = "key string, time timestamp_ntz"

# Timestamps on and near half-hour boundaries on the night daylight saving time starts.
times = st.builds(
    lambda half_hours, offset: datetime(2024, 3, 10)
    + timedelta(minutes=30 * half_hours, seconds=offset),
    st.integers(0, 10),
    st.sampled_from([-0.001, 0, 0.001, 60, 600]),
)
events = st.lists(st.tuples(st.sampled_from("ab"), times), min_size=12, max_size=60)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def sorted_times_for_key(rows, key):
    return sorted(time for row_key, time in rows if row_key == key)


@few_examples
@given(events)
def test_finds_adjacent_events_within_and_across_hours(spark, rows):
    rows = sorted(set(rows))
    expected = []
    for key in "ab":
        padded = [None, *sorted_times_for_key(rows, key), None]
        expected += [
            (key, padded[i], padded[i - 1], padded[i + 1])
            for i in range(1, len(padded) - 1)
        ]
    adjacent_df = with_adjacent_events(
        spark.createDataFrame(rows, EVENT_SCHEMA), ["key"], ["time"]
    )
    assert (
        collect_sorted_rows(
            adjacent_df, "key", "time", "previous.time", "following.time"
        )
        == expected
    )


@few_examples
@given(events, events)
def test_forward_asof_join_matches_strictly_later_event(spark, left_rows, right_rows):
    expected = [
        (
            key,
            time,
            min(
                (
                    right_time
                    for right_time in sorted_times_for_key(right_rows, key)
                    if right_time > time
                ),
                default=None,
            ),
        )
        for key, time in sorted(set(left_rows))
    ]
    input_dfs = [
        spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (left_rows, right_rows)
    ]
    assert (
        collect_sorted_rows(asof_join_forward(*input_dfs, ["key"], "time")) == expected
    )


@pytest.mark.parametrize("gap", [60, 1800, 3600])
@few_examples
@given(events)
def test_sessions_split_when_inactivity_exceeds_gap(spark, gap, rows):
    expected = []
    for key, time in sorted(rows):
        if (
            expected
            and expected[-1][0] == key
            and time <= expected[-1][2] + timedelta(seconds=gap)
        ):
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    assert (
        collect_sorted_rows(
            sessionise(spark.createDataFrame(rows, EVENT_SCHEMA), ["key"], "time", gap)
        )
        == expected
    )


@few_examples
@given(
    st.lists(
        st.lists(st.integers(-3, 5), min_size=1, max_size=9), min_size=8, max_size=20
    )
)
def test_medians_are_exact(spark, groups):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    counts_df = value_counts(
        spark.createDataFrame(rows, "key int, value long"), ["key"], "value"
    )
    medians_df = (
        with_median(counts_df, ["key"], "value", "median")
        .select("key", "median")
        .distinct()
    )
    assert collect_sorted_rows(medians_df) == list(
        enumerate(map(statistics.median, groups))
    )


@pytest.mark.parametrize("open_ended", [False, True])
def test_override_shift_applies_latest_covering_deviation(spark, open_ended):
    rng = random.Random(5)
    calendar = [DAY + timedelta(offset) for offset in range(120)]
    deviation_counts = {f"E{i}": 1 + i**2 for i in range(14)}
    deviations = [
        (
            1,
            employee,
            rng.choice(calendar),
            rng.choice(calendar + [None] * 9),
            rng.choice([*"ABCDEFG", None]),
        )
        for employee, count in deviation_counts.items()
        for _ in range(count)
    ]
    days = [
        (1, employee, day, "GEN")
        for employee in sorted(deviation_counts)
        for day in calendar
    ]
    expected = []
    for _, employee, day, rostered_shift in days:
        covering = [
            (start, shift)
            for _, deviation_employee, start, end, shift in deviations
            if deviation_employee == employee
            and start <= day
            and (day <= end if end else open_ended)
        ]
        start, shift = min(
            covering,
            key=lambda x: (day - x[0], x[1] or "~"),
            default=(None, rostered_shift),
        )
        expected.append(
            (
                1,
                employee,
                day,
                shift,
                start,
                len({shift for _, shift in covering}) or None,
            )
        )

    input_dfs = [
        spark.createDataFrame(days, [*schemas.WORK_DAY, "shift_code"]),
        spark.createDataFrame(deviations, schemas.DEVIATIONS),
    ]
    assert (
        collect_sorted_rows(
            override_shift(*input_dfs, Policy(open_ended_deviations=open_ended))
        )
        == expected
    )


def test_nested_deviations_do_not_cause_join_explosion(spark):
    """Joining these 50,000 deviations to the intervals they cover would produce 2.5 billion rows."""
    offset = F.col("id").cast("int")
    nested_df = spark.range(50_000).select(
        F.lit(1), F.lit("hot"), F.lit(DAY) - offset, F.lit(DAY) + offset, F.lit("NGT")
    )
    intervals_df = resolve_deviation_overlaps(
        nested_df.toDF(*schemas.DEVIATIONS.fieldNames())
    )
    innermost_start = F.lit(DAY) - F.abs(F.datediff("valid_from", F.lit(DAY)))
    assert intervals_df.agg(
        F.count("*"), F.bool_and(F.col("deviation_from") == innermost_start)
    ).first() == (99_999, True)


def test_connected_components_on_long_chain_star_and_clique(spark):
    nodes = random.Random(7).sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    clique = nodes[390:]
    hub = max(star)
    edges = [
        *pairwise(chain),
        *[(hub, node) for node in star if node != hub],
        *combinations(clique, 2),
    ]
    components_df = connected_components(
        spark.createDataFrame(map(sorted, edges), "low int, high int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
    )


@pytest.mark.parametrize("crowd", [1, 4, 1000])
def test_buddy_pairs_are_independent_of_skew_threshold(spark, crowd):
    rng = random.Random(3)
    arrivals = [
        (
            site,
            day,
            f"E{employee}",
            at("09:00", day) + timedelta(seconds=rng.randrange(60) / 2),
        )
        for site in ("north", "south")
        for day in [DAY + timedelta(offset) for offset in range(16)]
        for employee in range(14)
        if rng.random() < 0.8
    ]
    days_by_pair = {}
    for first, second in combinations(arrivals, 2):
        if first[:2] == second[:2] and abs(first[3] - second[3]) <= timedelta(
            seconds=5
        ):
            days_by_pair.setdefault(tuple(sorted([first[2], second[2]])), set()).add(
                first[1]
            )
    expected = [
        (*pair, len(days), min(days), max(days))
        for pair, days in days_by_pair.items()
        if len(days) >= 8
    ]

    schema = "site_code string, attendance_date date, employee_code string, arrival timestamp_ntz"
    pairs_df = find_buddy_pairs(spark.createDataFrame(arrivals, schema), crowd=crowd)
    assert 0 < len(expected) < len(days_by_pair)
    assert collect_sorted_rows(pairs_df) == sorted(expected)
