"""Tests that compare cleaning, sequence and graph operators with plain Python reference results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, count, desc, floor

from tests.comparison import assert_same_rows
from wardline.operators.cleaning import (
    conform,
    dedup_by_key,
    fill_missing,
    latest_by_key,
)
from wardline.operators.graph import connected_components, page_rank
from wardline.operators.sequences import (
    merge_intervals,
    find_next_events,
    number_rows,
    add_previous_value,
)
from wardline.schema import INT, columns


def day(offset: int) -> date:
    return date(2024, 2, 1) + timedelta(days=offset)


def test_dedup_keeps_entire_first_row_in_nulls_last_order(spark):
    rows = [
        (1, None, 1),
        (1, "b", 2),
        (1, "a", None),
        (1, "a", 9),
        (None, "\U0001f3e5", 0),
        (None, "Ａ", 5),
    ]
    for input_rows in (rows, rows[::-1]):
        deduped_df = dedup_by_key(
            spark.createDataFrame(input_rows, "k int, text string, n int"),
            "k",
            rows=count("*"),
        )
        assert_same_rows(deduped_df, [(1, "a", 9, 4), (None, "Ａ", 5, 2)])


def test_explicit_dedup_ordering_takes_precedence_over_default(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "b", 1), (1, None, 2)], "k int, text string, version int"
    )
    assert_same_rows(dedup_by_key(df, "k", ["version"]), [(1, "b", 1)])
    assert_same_rows(latest_by_key(df, "k", ["version"]), [(1, None, 2)])


def test_fill_missing_preserves_types_and_nulls_in_other_columns(spark):
    df = spark.createDataFrame([(None, None), (3, 4)], "a smallint, b int")
    filled_df = fill_missing(df, {"a": 0})
    assert filled_df.dtypes == df.dtypes
    assert_same_rows(filled_df, [(0, None), (3, 4)])


def test_conform_reorders_and_casts_columns_and_counts_invalid_values(spark):
    df = spark.createDataFrame(
        [("x", 2**40, "1.5"), ("y", 5, None)], "extra string, b long, a string"
    )
    assert_same_rows(
        conform(df, columns(a=INT, b=INT), "bad"), [(None, None, 2), (None, 5, 0)]
    )


def test_find_next_events_matches_brute_force_search(spark):
    rng = random.Random(1)
    anchors, events = (
        [(rng.choice([1, 1, 2, 3]), day(rng.randrange(60))) for _ in range(80)]
        for _ in range(2)
    )
    expected = []
    for key, anchor_date in set(anchors):
        later_dates = [
            event_date
            for event_key, event_date in events
            if event_key == key and event_date > anchor_date
        ]
        expected.append(
            (
                key,
                anchor_date,
                min(later_dates, default=None),
                sum((event_date - anchor_date).days <= 7 for event_date in later_dates),
            )
        )
    anchors_df = spark.createDataFrame(
        [*anchors, (1, None), (None, day(1))], "k int, asked date"
    )
    events_df = spark.createDataFrame(
        [*events, (1, None), (None, day(2))], "k int, happened date"
    )
    assert_same_rows(
        find_next_events(anchors_df, events_df, "k", "asked", "happened", 7), expected
    )


def test_overlapping_intervals_merge_but_adjacent_intervals_do_not(spark):
    intervals = [(0, 10), (1, 2), (1, 2), (5, 6), (10, 12), (13, 13)]
    df = spark.createDataFrame(
        [(1, day(start), day(end)) for start, end in intervals],
        "k int, start date, end date",
    )
    assert_same_rows(
        merge_intervals(df, "k", "start", "end"),
        [(1, day(0), day(12), 5), (1, day(13), day(13), 1)],
    )


@pytest.mark.parametrize("chunk_size", [None, 1, 7, 1000])
def test_previous_value_is_independent_of_chunk_size(spark, chunk_size):
    rng, expected = random.Random(2), []
    for key in (1, 2, None):
        positions = sorted(rng.sample(range(100), 40))
        values = rng.choices([None, 1, 2, 3], k=len(positions))
        expected += [
            (key, *row, row[0] == positions[-1])
            for row in zip(positions, values, [None, *values[:-1]], strict=True)
        ]
    df = spark.createDataFrame(
        [row[:3] for row in rng.sample(expected, 120)], "k int, place int, value int"
    )
    chunk = chunk_size and floor(col("place") / chunk_size)
    assert_same_rows(
        add_previous_value(df, "k", ["place"], col("value"), chunk), expected
    )


def test_rows_are_numbered_across_chunks(spark, either_strategy):
    numbered_df = number_rows(
        spark.range(0, 90, 3), [desc("id")], -floor(col("id") / 20), "n"
    )
    assert_same_rows(numbered_df, zip(range(87, -1, -3), range(1, 31), strict=True))


def test_connected_components_handles_long_chains_and_star_graphs(
    spark, either_strategy
):
    chain = random.Random(3).sample(range(-100, 100), 200)
    star = list(range(300, 400))
    pair = [2**63 - 1, 500]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        pair,
        pair[::-1],
        (600, 600),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "source long, target long")
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [sorted(chain), star, sorted(pair)]
    assert all(component in nodes for component, nodes in members.items())


def test_page_rank_matches_power_iteration(spark, either_strategy):
    edges = [(0, leaf, 1 + leaf % 3) for leaf in range(1, 12)] + [
        (1, 2, 5),
        (2, 0, 1),
        (2, 1, 2),
        (20, 0, 1),
    ]
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = out_weights.keys() | in_weights.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranked_df = page_rank(
        spark.createDataFrame(edges, "source long, target long, weight long"),
        iterations=4,
    )
    assert_same_rows(
        ranked_df,
        [(node, in_weights[node], out_weights[node], scores[node]) for node in nodes],
    )
