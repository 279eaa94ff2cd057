"""Tests comparing the distributed operators with brute-force implementations on skewed synthetic data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, unix_micros

from tests.comparison import physical_plan, sorted_rows
from tests.tables import utc
from tickloom.operators import overlap, slices
from tickloom.operators.asof import asof_join, asof_values
from tickloom.operators.clipping import sigma_clipped_mean
from tickloom.operators.components import connected_components
from tickloom.operators.deadband import (
    Deadband,
    apply_deadband_filter,
    summarize_slices,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.median import exact_median, median_from_value_counts
from tickloom.operators.overlap import find_overlap_links
from tickloom.operators.rendezvous import (
    find_triggered_runs,
    compute_slice_initial_states,
    summarise_slices,
)
from tickloom.operators.slices import with_running_aggregate, with_slices
from tickloom.operators.stretches import find_long_runs
from tickloom.session import create_small_dataframe

START = utc("2024-01-01")
BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture(params=[1, 100], ids=["few slices", "many slices"])
def sliced(request, monkeypatch):
    """Return a function that assigns rows to slices by `key` and the given timestamp column."""
    monkeypatch.setattr(slices, "SLICES_PER_PARTITION", request.param)
    return lambda df, time_col="at": with_slices(df, ["key"], unix_micros(time_col))


def series_times(rng):
    """Generate distinct, ascending timestamps for one long series and several short ones."""
    sizes = {"hot": 3000, "cold": 60, "pair": 2, "single": 1}
    return {
        key: [
            START + timedelta(minutes=minute)
            for minute in sorted(rng.sample(range(9000), size))
        ]
        for key, size in sizes.items()
    }


def test_slicing_splits_hot_key_burst_and_keeps_short_series_intact(spark):
    burst_df = spark.range(20_000).selectExpr(
        "'hot' AS key", "1704067200000000 + id * 3000 AS at"
    )
    short_series_df = spark.range(40_000).selectExpr(
        "string(id % 1000) AS key", "1704067200000000 + id * 100000000 AS at"
    )
    slice_groups = with_slices(
        burst_df.union(short_series_df), ["key"], col("at")
    ).groupBy("key", "slice")
    slice_stats = sorted_rows(slice_groups.agg(F.min("at"), F.max("at"), F.count("*")))
    assert max(size for *_, size in slice_stats) < 60_000 / 16
    assert len(slice_stats) < 1_100
    assert all(
        earlier[3] < later[2]
        for earlier, later in pairwise(slice_stats)
        if earlier[0] == later[0]
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_sum_carries_across_slices(spark, draw, sliced, include_current):
    rows, expected = [], []
    for key, times in series_times(draw).items():
        values = [draw.randint(-5, 5) for _ in times]
        totals = list(accumulate(values))
        rows += [(key, *row) for row in zip(times, values)]
        expected += [
            (key, *row)
            for row in zip(times, totals if include_current else [None, *totals])
        ]
    df = create_small_dataframe(spark, rows, "key string, at timestamp, value bigint")
    result_df = with_running_aggregate(
        sliced(df), ["key"], "at", F.sum, col("value"), "total", include_current
    )
    assert sorted_rows(result_df, "key", "at", "total") == sorted(expected)


@pytest.mark.parametrize("volatility", [0.001, 0.02])
def test_deadband_matches_sequential_implementation(
    spark, draw, sliced, settings, volatility
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rows, expected = [], []
    for key, times in series_times(draw).items():
        price = 100.0
        reference_price = None
        move_count = 0
        for ts in times:
            price = round(price * math.exp(draw.gauss(0, volatility)), 1)
            rows.append((key, ts, price))
            reference_price = reference_price or price
            if price / reference_price >= 1.02 or price / reference_price <= 0.98:
                move_count += 1
                expected.append((key, move_count, ts, price, reference_price))
                reference_price = price
    polls_df = create_small_dataframe(
        spark, rows, "key string, at timestamp, price double"
    )
    assert expected
    assert sorted_rows(
        apply_deadband_filter(sliced(polls_df), "key", "at", Deadband(0.98, 1.02))
    ) == sorted(expected)


def test_slice_summary_keeps_one_price_when_large_series_stays_within_deadband(spark):
    polls_df = spark.range(10**6).selectExpr(
        "'hot' AS key", "id * 1000000 AS at", "100 - id / 1e6 AS price"
    )
    summaries_df = summarize_slices(
        with_slices(polls_df, ["key"], col("at")), "key", Deadband(0.98, 1.02)
    )
    assert set(sorted_rows(summaries_df.select(F.size("prices")))) == {(1,)}


def test_deadband_detects_threshold_crossings_in_large_series(spark, sliced):
    polls_df = spark.range(10**6).selectExpr(
        "'hot' AS key", "timestamp_seconds(id) AS at", "double(2e7 - id) AS price"
    )
    moves_df = apply_deadband_filter(
        sliced(polls_df), "key", "at", Deadband(0.98, 1.02)
    )
    assert sorted_rows(moves_df, "move_number", "price") == [
        (1, 19_600_000),
        (2, 19_208_000),
    ]


@pytest.mark.parametrize("switch_chance", [0.03, 0.5, 0.99])
def test_triggered_runs_match_sequential_implementation(
    spark, draw, sliced, switch_chance
):
    rows, expected = [], []
    for key, times in series_times(draw).items():
        feed, pending_events, run_count = 0, [], 0
        for ts in times:
            feed ^= draw.random() < switch_chance
            rows.append((key, len(rows), str(feed), ts))
            pending_events.append((feed, ts))
            if feed != pending_events[0][0]:
                run_count += 1
                expected.append(
                    (
                        key,
                        run_count,
                        len(rows) - 1,
                        ts,
                        pending_events[0][1],
                        len(pending_events),
                    )
                )
                pending_events = []
    events_df = create_small_dataframe(
        spark, rows, "key string, event_id bigint, feed string, emitted_at timestamp"
    )
    events_df = sliced(events_df, "emitted_at")
    initial_states_df = compute_slice_initial_states(
        summarise_slices(events_df, "key"), "key"
    )
    assert sorted_rows(
        find_triggered_runs(events_df, initial_states_df, "key")
    ) == sorted(expected)


def test_long_runs_merge_across_slices_and_split_on_value_change(spark, draw, sliced):
    rows, expected = [], []
    for key, times in series_times(draw).items():
        values = [
            flips % 2 for flips in accumulate(draw.random() < 0.04 for _ in times)
        ]
        rows += [(key, *row) for row in zip(times, values)]
        for value, run_rows in groupby(zip(times, values), lambda row: row[1]):
            run_times = [ts for ts, _ in run_rows]
            if run_times[-1] - run_times[0] > timedelta(hours=2):
                expected.append(
                    (key, value, run_times[0], run_times[-1], len(run_times))
                )
    df = create_small_dataframe(spark, rows, "key string, at timestamp, value int")
    assert sorted_rows(
        find_long_runs(sliced(df), ["key"], "at", "value", timedelta(hours=2))
    ) == sorted(expected)


@pytest.mark.parametrize("hourly", [True, False])
def test_asof_join_returns_highest_ranked_fact_as_of_request_time(
    spark, draw, settings, hourly
):
    settings(BROADCAST_THRESHOLD, "-1")
    hours = [START + timedelta(hours=hour) for hour in range(200)]
    facts = [
        (key, ts, draw.randrange(1000)) for key in "ab" for ts in draw.sample(hours, 20)
    ]
    timestamps = [*hours, *[hours[90]] * 200, None]
    requests = [
        (request_id, draw.choice([*"aaabc", None]), draw.choice(timestamps))
        for request_id in range(900)
    ]
    joined_df = asof_join(
        create_small_dataframe(
            spark, requests, "number int, key string, moment timestamp"
        ),
        create_small_dataframe(spark, facts, "key string, moment timestamp, rank int"),
        ["key"],
        ["rank"],
        hourly,
    )
    assert sorted_rows(joined_df, "number", "rank") == [
        (
            request_id,
            max(
                (
                    rank
                    for fact_key, fact_ts, rank in facts
                    if fact_key == key and ts and fact_ts <= ts
                ),
                default=None,
            ),
        )
        for request_id, key, ts in requests
    ]


def count_shuffled_rows(df):
    """Execute the plan and return the total shuffle records written. Adaptive query execution must be disabled."""

    def count_records_written(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    ("second", "most"), [("id", 22_000), ("5000", 2_000)], ids=["polls", "bulk load"]
)
def test_asof_values_shuffles_facts_once_and_preaggregates_duplicate_timestamps(
    spark, settings, second, most
):
    settings("spark.sql.adaptive.enabled", "false")
    ids_df = spark.range(20_000, numPartitions=4)
    facts_df = ids_df.selectExpr(
        "'hot' AS key", f"timestamp_seconds({second}) AS moment", "id AS rank"
    )
    requests_df = ids_df.selectExpr(
        "'hot' AS key", "timestamp_seconds(id - id % 200) AS moment"
    )
    result_df = asof_values(requests_df, facts_df, ["key"], ["rank"])
    assert 0 < count_shuffled_rows(result_df) < most
    expected = range(0, 20_000, 200) if second == "id" else [None] * 25 + [19_999] * 75
    assert [rank for _, rank in sorted_rows(result_df, "moment", "rank")] == list(
        expected
    )


def test_asof_join_handles_ties_duplicates_nulls_and_empty_inputs(spark, draw):
    hours = [utc("1969-12-30") + timedelta(hours=hour) for hour in range(100)]
    timestamps = [*hours, *[hours[40]] * 50]
    keys = [*"aab", None]
    facts = [
        (draw.choice(keys), draw.choice(timestamps), draw.randrange(1000))
        for _ in range(400)
    ] * 2
    requests = [
        (request_id, draw.choice([*keys, "c"]), draw.choice([*timestamps, None]))
        for request_id in range(400)
    ] * 2
    facts_df = create_small_dataframe(
        spark, facts, "key string, moment timestamp, rank int"
    )
    requests_df = create_small_dataframe(
        spark, requests, "number int, key string, moment timestamp"
    )

    def get_latest_fact(key, ts):
        candidates = [
            (fact_ts, rank)
            for fact_key, fact_ts, rank in facts
            if key and fact_key == key and ts and fact_ts <= ts
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        requests_df,
        facts_df.withColumn("since", col("moment")),
        ["key"],
        ["since", "rank"],
    )
    assert sorted_rows(joined_df, "number", "since", "rank") == sorted(
        (request_id, *get_latest_fact(*rest)) for request_id, *rest in requests
    )
    assert sorted_rows(
        asof_join(requests_df, facts_df.limit(0), ["key"], ["rank"]), "rank"
    ) == [(None,)] * len(requests)
    assert asof_join(requests_df.limit(0), facts_df, ["key"], ["rank"]).count() == 0


def test_lookup_join_broadcasts_only_tables_within_threshold(spark, settings):
    df = spark.range(1000).selectExpr("id % 100 AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS text")
    for threshold, is_salted in (("1MB", False), ("50k", True)):
        settings(BROADCAST_THRESHOLD, threshold)
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert ("_salt" in physical_plan(joined_df)) == is_salted
        assert joined_df.count() == 1000


def test_lookup_join_distributes_hot_key_across_partitions(spark, settings):
    settings(BROADCAST_THRESHOLD, "-1")
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id * 2 AS double")
    joined_df = lookup_join(df, lookup_df, ["key"], "left").withColumn(
        "task", spark_partition_id()
    )
    actual = sorted_rows(joined_df, "id", "key", "double", "task")
    assert [row[0] for row in actual] == list(range(30_000))
    assert all(doubled == (key and key * 2) for _, key, doubled, _ in actual)
    assert max(
        Counter(partition_id for *_, partition_id in actual).values()
    ) < 0.08 * len(actual)


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, draw, accuracy):
    sizes = (*range(1, 40), 6000, 6001)
    groups = {
        size: [round(draw.gauss(0, 1), draw.choice([1, 9])) for _ in range(size)]
        for size in sizes
    }
    groups[0] = [1.0] * 500 + [9.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_small_dataframe(spark, rows, "key int, value double").repartition(7),
        ["key"],
        "value",
        accuracy,
    )
    assert sorted_rows(medians_df) == sorted(
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    )


@pytest.mark.parametrize("tail_values", [1, 50, 1000])
def test_sigma_clipping_is_independent_of_tail_size(spark, draw, tail_values):
    groups = {
        "single": [5.0],
        "equal": [0.1] * 30,
        "one outlier": [40000.1] * 30 + [4e6],
        "heavy tails": [
            round(40000 + draw.gauss(0, 1) / draw.uniform(0.2, 1), 2)
            for _ in range(400)
        ]
        + [4e6],
    }
    expected = []
    for key, values in groups.items():
        retained, iterations = values, 0
        while len(set(retained)) > 1:
            mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        expected.append(
            (
                key,
                len(values),
                len(retained),
                pytest.approx(statistics.fmean(retained), rel=1e-12),
                iterations,
            )
        )
    prices_df = create_small_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, price double",
    )
    assert sorted_rows(
        sigma_clipped_mean(prices_df, "key", "price", 3.0, tail_values)
    ) == sorted(expected)


@pytest.mark.parametrize("tail_values", [1, 1000])
def test_sigma_clipping_converges_with_prices_at_exactly_three_sigma(
    spark, tail_values
):
    prices_df = create_small_dataframe(
        spark,
        [(1, price) for price in [42000.0] * 17 + [41969.0, 42031.0]],
        "key int, price double",
    )
    assert sorted_rows(
        sigma_clipped_mean(prices_df, "key", "price", 3.0, tail_values)
    ) == [(1, 19, 19, 42000.0, 0)]


def test_median_from_value_counts_is_exact_within_and_across_buckets(spark, draw):
    groups = {
        size: [round(draw.gauss(2000, 0.02), draw.choice([2, 9])) for _ in range(size)]
        for size in range(1, 60)
    }
    groups[0] = [1.0] * 500 + [9.0] * 500
    value_counts = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter(values).items()
    ]
    medians_df = median_from_value_counts(
        create_small_dataframe(
            spark, value_counts, "key int, value double, count bigint"
        ),
        ["key"],
        "value",
    )
    assert sorted_rows(medians_df) == sorted(
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    )


def expected_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted((node, root) for node, root in component_ids.items() if node != root)


def test_connected_components_handles_long_chain_star_and_cycles(spark, draw):
    chain = draw.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    assert sorted_rows(
        connected_components(create_small_dataframe(spark, edges, "a int, b int"))
    ) == expected_components(edges)


@pytest.mark.parametrize("crowd_size", [1, 6, 1000])
def test_overlap_links_are_independent_of_frequent_item_threshold(
    spark, draw, crowd_size
):
    items_by_holder = defaultdict(set)
    for item, holder_count in enumerate([60, 40, 12, 8] + [2, 3, 5] * 25):
        for holder in draw.sample(range(70), holder_count):
            items_by_holder[f"h{holder:02d}"].add(item)
    pairs = [
        (a, b)
        for a, b in combinations(items_by_holder, 2)
        if len(items_by_holder[a] & items_by_holder[b]) >= 3
    ]
    rows = [
        (holder, item) for holder in items_by_holder for item in items_by_holder[holder]
    ] * 2
    links = find_overlap_links(
        create_small_dataframe(spark, rows, "holder string, item int"), 3, crowd_size
    )
    assert dict(sorted_rows(links.counts)) == Counter(
        holder for pair in pairs for holder in pair
    )
    assert expected_components(sorted_rows(links.edges)) == expected_components(pairs)


def test_items_shared_by_all_holders_create_no_links_below_min_overlap(spark):
    shared_items_df = spark.range(40_000).selectExpr(
        "string(id div 2) AS holder", "-1 - id % 2 AS item"
    )
    ring_df = spark.range(40_000).selectExpr(
        "string(id div 2) AS holder", "(id + 1) div 2 % 20000 AS item"
    )
    links = find_overlap_links(shared_items_df.union(ring_df), 3, crowd_size=1)
    assert sorted_rows(links.counts.groupBy("link_count").count()) == [(2, 20_000)]


def test_identical_item_sets_are_linked_without_enumerating_all_pairs(spark):
    holdings_df = spark.range(60_000).selectExpr(
        "string(id div 3) AS holder", "id % 3 AS item"
    )
    links = find_overlap_links(holdings_df, 3)
    assert sorted_rows(links.counts.groupBy("link_count").count()) == [(19_999, 20_000)]
    assert links.edges.count() <= 20_001


def test_near_duplicate_item_sets_produce_few_join_rows_per_pair(
    spark, draw, monkeypatch
):
    join_results = []
    original_salted_join = overlap.salted_join

    def salted_join_spy(*args, **kwargs):
        join_results.append(original_salted_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(overlap, "salted_join", salted_join_spy)
    rows = [
        (str(relay), item)
        for relay in range(500)
        for item in draw.sample(range(1000), 900)
    ]
    rows += [("two", item) for item in range(2)] + [
        ("three", item) for item in range(3)
    ]
    holders_with_all_three = {
        holder
        for holder, count in Counter(row[0] for row in rows if row[1] < 3).items()
        if count == 3
    }
    links = find_overlap_links(
        create_small_dataframe(spark, rows, "holder string, item int"), 3
    )
    expected = {
        str(relay): 499 + (str(relay) in holders_with_all_three) for relay in range(500)
    }
    assert dict(sorted_rows(links.counts)) == expected | {
        "three": len(holders_with_all_three) - 1
    }
    assert join_results[0].count() < 10 * 500**2
