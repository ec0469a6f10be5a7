"""Compare distributed operators with brute-force results on skewed keys and edge-case values."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import make_df, sorted_rows, rows_of
from topupwatch.functions.times import DAY_MS, MINUTE_MS
from topupwatch.operators.components import connected_components
from topupwatch.operators.intervals import (
    daily_peak_overlap,
    peak_in_trailing_window,
    with_island,
)
from topupwatch.operators.lookups import broadcast_if_small, materialize_lookup
from topupwatch.operators.ranges import (
    find_gaps,
    prefilter_by_ranges,
    pair_with_previous,
    range_sums,
)
from topupwatch.operators.ranking import exact_percentiles
from topupwatch.operators.skew import find_hot_keys, salted_join


@pytest.fixture
def chance():
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", "warm", "", f"rare{rng.randrange(30)}"])


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def random_position(rng):
    centre = rng.choice([0, 0, 2**20, 2**42, -(2**42), 2**61, 5 * 10**9])
    return centre + rng.randrange(-200, 200)


def test_exact_percentiles(spark, chance):
    rows = [
        (
            random_skewed_key(chance),
            chance.choice([0, 4, 4, 10**14, chance.randrange(10**5)]),
        )
        for _ in range(2000)
    ]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = [
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for key, values in group_by_key(rows).items()
    ]
    result_df = exact_percentiles(
        make_df(spark, rows, "k string, v bigint"), ["k"], "v", percentiles
    )
    assert rows_of(result_df) == sorted_rows(expected)


def test_daily_peak_overlap(spark, chance):
    starts = [
        (
            random_skewed_key(chance),
            chance.randrange(600) * 5 * MINUTE_MS + chance.randrange(2),
        )
        for _ in range(600)
    ]
    rows = [
        (key, start, start + chance.choice([1, 5 * MINUTE_MS, 95 * MINUTE_MS, DAY_MS]))
        for key, start in starts
    ]
    expected = {}
    for key, ts, _ in rows:
        overlap = sum(
            other_key == key and start <= ts < end for other_key, start, end in rows
        )
        expected[key, ts // DAY_MS] = max(
            expected.get((key, ts // DAY_MS), (0, 0)), (overlap, -ts)
        )
    peaks_df = daily_peak_overlap(
        make_df(spark, rows, "k string, a bigint, b bigint"), "k", "a", "b"
    )
    assert rows_of(peaks_df) == sorted_rows(
        (key, overlap, -neg_ts) for (key, _), (overlap, neg_ts) in expected.items()
    )


def test_daily_peak_overlap_handles_null_keys_and_duplicate_or_empty_intervals(spark):
    rows = [(None, 0, 5), (None, 0, 5), (None, 5, DAY_MS), (None, 3, 3), ("", 7, 7)]
    peaks_df = daily_peak_overlap(
        make_df(spark, rows, "k string, a bigint, b bigint"), "k", "a", "b"
    )
    assert rows_of(peaks_df) == [(None, 2, 0), ("", 0, 7)]


def test_peak_in_trailing_window(spark, chance):
    event_counts = Counter(
        (random_skewed_key(chance), chance.randrange(300)) for _ in range(900)
    )
    rows = [(*event, weight) for event, weight in event_counts.items()]
    expected = []
    for key, events in group_by_key(rows).items():
        peak, neg_ts = max(
            (sum(w for other_ts, w in events if ts - 10 < other_ts <= ts), -ts)
            for ts, _ in events
        )
        expected.append((key, peak, -neg_ts, sum(weight for _, weight in events)))
    peaks_df = peak_in_trailing_window(
        make_df(spark, rows, "k string, t bigint, w bigint"), "k", "t", "w", 10
    )
    assert rows_of(peaks_df) == sorted_rows(expected)


@pytest.mark.parametrize("window, min_peak", [(1, 2), (7, 5), (1000, 9)])
def test_peak_in_trailing_window_handles_tied_timestamps_and_null_keys(
    spark, chance, window, min_peak
):
    rows = [
        (chance.choice([None, random_skewed_key(chance)]), chance.randrange(200), 1)
        for _ in range(900)
    ]
    expected = []
    for key, events in group_by_key(rows).items():
        peak, neg_ts = max(
            (sum(ts - window < other_ts <= ts for other_ts, _ in events), -ts)
            for ts, _ in events
        )
        expected.append((key, peak, -neg_ts, len(events)))
    peaks_df = peak_in_trailing_window(
        make_df(spark, rows, "k string, t bigint, w int"),
        "k",
        "t",
        "w",
        window,
        min_peak,
    )
    assert rows_of(peaks_df) == sorted_rows(
        row for row in expected if row[1] >= min_peak
    )


def test_with_island_handles_nested_intervals(spark):
    intervals_df = make_df(
        spark,
        [("k", 0, 100), ("k", 5, 6), ("k", 110, 111), ("k", 122, 122)],
        "k string, a int, b int",
    )
    assert [
        row[-1] for row in rows_of(with_island(intervals_df, "k", "a", "b", max_gap=10))
    ] == [1, 1, 1, 2]


def test_pair_with_previous(spark, chance):
    key_positions = sorted(
        {(random_skewed_key(chance), random_position(chance)) for _ in range(1000)}
    )
    rows = [
        (*key_position, chance.randrange(9), chance.randrange(9))
        for key_position in key_positions
    ]
    expected = [
        (row[0], row[1], prev[3], row[2])
        for prev, row in zip(rows, rows[1:])
        if prev[0] == row[0]
    ]
    assert (
        rows_of(
            pair_with_previous(
                make_df(spark, rows, "k string, p bigint, h int, t int"),
                ["k"],
                "p",
                "h",
                "t",
            )
        )
        == expected
    )


def test_find_gaps(spark, chance):
    rows = [(random_skewed_key(chance), random_position(chance)) for _ in range(6000)]
    rows += [("full", position) for position in range(-130, 130)] + [
        ("edge", 63),
        ("edge", 127),
        ("edge", 128),
    ]
    expected = []
    for key, positions in group_by_key(rows).items():
        distinct = sorted(set(positions))
        expected += [
            (key, before, after)
            for before, after in zip(distinct, distinct[1:])
            if after > before + 1
        ]
    assert rows_of(
        find_gaps(make_df(spark, rows, "k string, p bigint"), ["k"], "p")
    ) == sorted_rows(expected)


def test_range_sums(spark, chance):
    key_positions = sorted(
        {(random_skewed_key(chance), random_position(chance)) for _ in range(3000)}
    )
    points = [(*key_position, chance.randrange(100)) for key_position in key_positions]
    ranges = [
        (random_skewed_key(chance), random_position(chance), random_position(chance))
        for _ in range(400)
    ]
    ranges += [
        ("hot", 0, 128),
        ("hot", 0, 128),
        ("hot", -128, 2**42),
        ("hot", 5, 5),
        ("hot", 127, 129),
    ]
    expected = []
    for key, low, high in set(ranges):
        values_in_range = [
            value
            for point_key, position, value in points
            if point_key == key and low <= position < high
        ]
        if values_in_range:
            expected.append((key, low, high, sum(values_in_range)))
    points = make_df(spark, points, "k string, p bigint, v bigint")
    ranges = make_df(spark, ranges, "k string, low bigint, high bigint")
    assert rows_of(range_sums(points, ranges, "k", "p", ["v"])) == sorted_rows(expected)


def test_prefilter_drops_rows_far_outside_all_ranges(spark):
    rows = [
        ("k", position) for position in (-(2**50), -5, 0, 99, 100, 900, 2**40, 2**61)
    ] + [("other", 50)]
    ranges_df = make_df(
        spark,
        [("k", -5, 100), ("k", 2**40, 2**41)],
        "k string, low bigint, high bigint",
    )
    filtered_df = prefilter_by_ranges(
        make_df(spark, rows, "k string, p bigint"), ranges_df, "k", "p"
    )
    assert rows_of(filtered_df) == [
        ("k", position) for position in (-5, 0, 99, 100, 2**40)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, chance, how):
    df = make_df(
        spark, [(random_skewed_key(chance), i) for i in range(600)], "k string, n int"
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("rare1", 2), ("absent", 3)], "k string, v int"
    )
    hot_keys_df = find_hot_keys(df.groupBy("k").count(), "k", "count", min_rows=50)
    salt_counts = dict(rows_of(hot_keys_df))
    assert max(salt_counts, key=salt_counts.get) == "hot" and set(salt_counts) == {
        "hot",
        "warm",
        "",
    }
    assert rows_of(salted_join(df, lookup_df, "k", hot_keys_df, how)) == rows_of(
        df.join(lookup_df, "k", how)
    )


def test_hot_key_count_is_not_capped(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2000"})
    assert (
        find_hot_keys(
            spark.range(700).selectExpr("id", "1000000 AS size"), "id", "size"
        ).count()
        == 700
    )


@pytest.mark.parametrize("edges_per_batch", [1, 30, 10_000])
def test_connected_components(spark, chance, configure, edges_per_batch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)})
    chain = [f"chain{i}" for i in chance.sample(range(1000), 120)]
    star = ["hub", *(f"leaf{i}" for i in range(60))]
    ring = ["", "～", "\U0001f4f1"]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub") for leaf in star),
        *zip(ring, ring[1:] + ring),
        ("alone", "alone"),
    ]
    labels_df = connected_components(make_df(spark, edges * 2, "a string, b string"))
    components = group_by_key(rows_of(labels_df.select("component", "node")))
    assert sorted(components.values()) == sorted(map(sorted, (chain, star, ring)))
    assert all(label == min(nodes) for label, nodes in components.items())


def test_long_sorted_chain_forms_single_component(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    edges_df = (
        spark.range(3000).selectExpr("id AS a", "id + 1 AS b").repartition(8, "a")
    )
    assert rows_of(connected_components(edges_df).groupBy("component").count()) == [
        (0, 3001)
    ]


@pytest.mark.parametrize(
    "prepare, broadcast",
    [
        (lambda df: materialize_lookup(df, max_rows=100), True),
        (lambda df: materialize_lookup(df, max_rows=99, max_bytes=10_000), True),
        (lambda df: materialize_lookup(df, max_rows=99, max_bytes=1000), False),
        (lambda df: materialize_lookup(df, max_rows=100, max_bytes=100), False),
        (lambda df: broadcast_if_small(df, max_bytes=10_000), True),
        (lambda df: broadcast_if_small(df, max_bytes=1000), False),
    ],
)
def test_broadcasts_only_small_lookups(spark, capsys, prepare, broadcast):
    joined_df = spark.range(1000).join(prepare(spark.range(100)), "id")
    joined_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == broadcast
    assert joined_df.count() == 100
