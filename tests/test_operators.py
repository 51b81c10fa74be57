"""Tests that compare the distributed operators with brute-force implementations on adversarial inputs."""

from __future__ import annotations

import statistics
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, when

from hourloom.operators.components import group_by_shared_values
from hourloom.operators.hierarchy import roll_up
from hourloom.operators.intervals import merge_into_sessions, find_overlapping_pairs
from hourloom.operators.medians import median_and_mad
from hourloom.operators.numbering import add_row_numbers
from hourloom.operators.similarity import find_closest_matches
from hourloom.session import create_summary_df
from tests.support import rows_of, settings

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


def test_row_numbers_are_consecutive_across_partitions_and_restart_per_group(spark):
    group = when(col("id") % 10 > 1, "big").when(col("id") % 10 == 1, "small")
    df = spark.range(3000).withColumn("group", group)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = add_row_numbers(df, [desc("id")], "place", within=["group"])
    rows = numbered.collect()
    assert len(numbered.inputFiles()) > 8
    for name in ("big", "small", None):
        row_numbers = [
            row.place
            for row in sorted(rows, key=lambda row: -row.id)
            if row.group == name
        ]
        assert row_numbers == list(range(len(row_numbers)))


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        (member, f"link{i}")
        for i, pair in enumerate(pairwise(chain))
        for member in pair
    ]
    edges += [(member, "hub") for member in range(1000, 3000)] + [
        (5000, None),
        (5001, None),
        (5002, "own"),
    ]
    groups = group_by_shared_values(
        create_summary_df(spark, edges, "member int, value string"), "member", "value"
    )
    expected = {
        member: 0 if member < 300 else 1000 if member < 3000 else member
        for member, _ in edges
    }
    assert dict(rows_of(groups, "member", "group")) == expected


def trace_ancestors(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node not in parents


@pytest.mark.parametrize(
    "parents",
    [
        {n: n - 1 for n in range(70)},
        {n: (n + 7) % 37 for n in range(37)},
        {0: 0, 1: 2, 2: 1, 3: None}
        | {n: n - 2 for n in range(4, 40)}
        | {50 + n: 50 + (n + 1) % 8 for n in range(8)},
        {n: Random(n).randrange(210) for n in range(200)},
    ],
    ids=["chain", "one cycle", "cycles with tails", "random"],
)
def test_roll_up_matches_brute_force_ancestor_traversal(spark, parents):
    traversals = {node: trace_ancestors(parents, node) for node in parents}
    expected = []
    for node, (path, reaches_root) in traversals.items():
        subtree = [
            other for other, (other_path, _) in traversals.items() if node in other_path
        ]
        root_and_depth = (path[-1], len(path) - 1) if reaches_root else (None, None)
        expected.append(
            (
                node,
                node - 5,
                *root_and_depth,
                len(subtree),
                sum(other - 5 for other in subtree),
            )
        )
    nodes = [(node, parent, node - 5) for node, parent in parents.items()]
    assert (
        rows_of(
            roll_up(
                create_summary_df(
                    spark, nodes, "node bigint, parent bigint, weight bigint"
                )
            )
        )
        == expected
    )


def test_overlaps_are_found_once_for_intervals_of_any_length(spark):
    rng = Random(2)
    lengths = [
        timedelta(seconds=seconds)
        for seconds in (0.001, 256, 1024, 1025, 9e4, 1e7, 1e11)
    ]
    starts = [NOON + timedelta(seconds=256 * rng.randrange(40)) for _ in range(120)] + [
        NOON.replace(year=1960)
    ]
    rows = [
        (n % 2, n, start, start + rng.choice(lengths)) for n, start in enumerate(starts)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[1]))
    expected = sorted(
        (a[1], b[1])
        for a, b in combinations(sorted_rows, 2)
        if a[0] == b[0] and b[2] < a[3]
    )
    intervals = create_summary_df(
        spark, rows, "key int, id int, start_time timestamp, end_time timestamp"
    )
    pairs = find_overlapping_pairs(intervals, "key", "id")
    assert (
        rows_of(pairs.select(col("first.id").alias("a"), col("second.id").alias("b")))
        == expected
    )


def test_session_gap_limit_is_inclusive_and_long_interval_extends_session(spark):
    minutes = [(0, 10), (25, 30), (45.001, 200), (50, 55), (210, 220), (300, 301)]
    rows = [
        ("u", NOON + timedelta(minutes=start), NOON + timedelta(minutes=end), 1)
        for start, end in minutes
    ]
    intervals = create_summary_df(
        spark,
        rows,
        "key string, start_time timestamp, end_time timestamp, intervals bigint",
    )
    sessions = merge_into_sessions(intervals, "key", timedelta(minutes=15))
    assert [count for *_, count in rows_of(sessions)] == [2, 3, 1]


def test_median_and_mad_match_standard_library(spark):
    groups = {size: Random(size).choices(range(12), k=size) for size in range(1, 30)}
    df = create_summary_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, v int",
    )
    for key, median, mad in rows_of(
        median_and_mad(df, "key", "v"), "key", "median", "spread"
    ):
        assert median == statistics.median(groups[key])
        assert mad == statistics.median(abs(value - median) for value in groups[key])


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", "a", "🚀"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("limit", [1, 2])
def test_closest_matches_equal_brute_force_for_short_similar_and_long_strings(
    spark, limit
):
    rng = Random(limit)
    lengths = [1, 2, *[5, 6] * 20, 78, 79, 80, 81, 82, 83, 300]
    choices = sorted({"".join(rng.choices("ab🚀", k=length)) for length in lengths})
    probes = {add_typos(rng, text) for text in choices for _ in range(8)} | {""}
    expected = []
    for probe in sorted(probes):
        candidates = [
            (edit_distance(probe, text), text)
            for text in choices
            if abs(len(text) - len(probe)) <= limit
        ]
        distance, text = min(candidates, default=(limit + 1, None))
        if distance <= limit:
            expected.append((probe, text, distance))
    actual = find_closest_matches(
        create_summary_df(spark, zip(probes), "probe string"),
        create_summary_df(
            spark, [(text, text) for text in choices], "text string, choice string"
        ),
        limit,
    )
    assert rows_of(actual) == expected
