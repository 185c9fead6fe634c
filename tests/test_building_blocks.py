"""Test running aggregates, lookup joins and graph algorithms against brute force, and check plans for scalability."""

import random
from collections import Counter

import pytest

from logweir.operators import ordered
from logweir.operators.graphs import connected_components, shortest_path_lengths
from logweir.operators.joins import lookup_join, bloom_prefilter
from logweir.operators.traces import filter_by_correlation_ids, full_trace_steps
from logweir.plans import ingestion, investigation, monitoring, searches
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.odd_tables import TINY_LIMITS, frame


@pytest.fixture(params=["one slice", "tiny slices"])
def slicing(request):
    if request.param == "tiny slices":
        request.getfixturevalue("tiny_limits")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_brute_force(spark, slicing, keys):
    rng = random.Random(1)
    key_values = ["hot"] * 6 + [None, "", "a", "🚕", "￮"]
    rows = [
        (
            rng.choice(key_values),
            rng.choice([None, 1, 2]),
            n,
            rng.choice([None, -3, 5, n]),
        )
        for n in range(300)
    ]
    expected = []
    for row in rows:
        group = sorted(
            (other for other in rows if not keys or other[0] == row[0]),
            key=lambda r: (r[1] or 0, r[2]),
        )
        prior_values, group_values = (
            [r[3] for r in part if r[3] is not None]
            for part in (group[: group.index(row)], group)
        )
        sums = sum(prior_values), sum(prior_values) + (row[3] or 0), sum(group_values)
        expected.append(
            (
                *row,
                *sums,
                max(prior_values, default=None),
                max(group_values, default=None),
            )
        )
    result_df = ordered.with_running_aggregates(
        spark.createDataFrame(rows, "key string, at int, id int, value bigint"),
        keys,
        ["at", "id"],
        before=ordered.sum_before("value"),
        through=ordered.cumulative_sum("value"),
        whole=ordered.group_sum("value"),
        peak_before=ordered.max_before("value"),
        peak=ordered.group_max("value"),
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_hot_key_with_tied_timestamps_spreads_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(ordered.SLICE_ROWS_SETTING, "50")
    df = session.range(100_000).selectExpr("'hot' AS key", "0 AS at", "id")
    numbered_df = ordered.with_running_aggregates(
        df, ["key"], ["at", "id"], earlier=ordered.sum_before("1")
    )
    rows = numbered_df.selectExpr("spark_partition_id()", "earlier = id").collect()
    assert all(is_correct for _, is_correct in rows)
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 20_000


def test_duplicate_logs_share_step_and_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(ordered.SLICE_ROWS_SETTING, "1000")
    df = session.range(20_000).selectExpr(
        "'hot' AS correlation_id", "if(id BETWEEN 5 AND 19990, 5, id) AS event_time_ms"
    )
    steps = (
        full_trace_steps(df)
        .selectExpr("spark_partition_id()", "step = event_time_ms + 1")
        .collect()
    )
    assert len(steps) == 20_000 and all(is_correct for _, is_correct in steps)
    assert max(Counter(partition_id for partition_id, _ in steps).values()) < 2_500


def test_lookback_spans_block_boundaries(spark):
    positions = random.Random(2).sample(range(-500, 500), 600)
    df = spark.createDataFrame(
        [("a", pos) for pos in positions], "key string, at bigint"
    )
    result_df = ordered.with_lookback(df, ["key"], "at", 3, seen="count(*)")
    assert_same_rows(
        collect_rows(result_df),
        [
            ("a", pos, sum(pos - 3 <= other < pos for other in positions))
            for pos in positions
        ],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_regular_join(
    spark, tiny_limits, how
):
    logs_df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "-id AS found"
    )
    assert_same_rows(
        collect_rows(lookup_join(logs_df, lookup_df, "key", how)),
        collect_rows(logs_df.join(lookup_df, "key", how)),
    )


def test_large_lookup_join_avoids_skew_on_hot_and_null_keys(spark):
    session = spark.newSession()
    for name, value in {
        **TINY_LIMITS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }.items():
        session.conf.set(name, value)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    joined_df = lookup_join(
        session.range(0, 24_000, 1, 8).selectExpr(key_expr),
        session.range(9_000).toDF("key"),
        "key",
    )
    key_partitions = joined_df.selectExpr("key", "spark_partition_id()").collect()
    assert max(Counter(key_partitions).values()) == 1_000


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_streaming_lookup_join_above_broadcast_threshold(spark, tiny_limits, tmp_path):
    logs_df = spark.range(90).selectExpr("string(id % 3) AS key", "id")
    lookup_df = spark.range(2).selectExpr("string(id) AS key", "-id AS found")
    logs_df.write.parquet(f"{tmp_path}/in")
    joined_df = lookup_join(
        spark.readStream.schema(logs_df.schema).parquet(f"{tmp_path}/in"),
        lookup_df,
        "key",
    )
    writer = joined_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/out")),
        collect_rows(logs_df.join(lookup_df, "key", "left")),
    )


def compute_shortest_distances(edges, start):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_batch):
    spark, rng = spark.newSession(), random.Random(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)] + [
        ("hub", f"spoke{n}") for n in range(100)
    ]
    edges += [
        (f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(80)
    ] + [("loop", "loop")]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a string, b string")
        ).collect()
    )
    assert set(labels) == {
        node for edge in edges if edge[0] != edge[1] for node in edge
    }
    for component in set(labels.values()):
        distances = compute_shortest_distances(
            edges + [edge[::-1] for edge in edges], component
        )
        assert {node for node, label in labels.items() if label == component} == set(
            distances
        )


def test_shortest_path_lengths_on_chains_and_cycles(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(40)] + [
        (rng.randrange(30, 60), rng.randrange(30, 60)) for _ in range(30)
    ]
    expected = [
        (start, end, hops)
        for start in range(60)
        for end, hops in compute_shortest_distances(edges, start).items()
        if hops
    ]
    edges_df = frame(
        spark,
        [{"source": a, "target": b} for a, b in edges],
        {"source": "int", "target": "int"},
    )
    assert_same_rows(collect_rows(shortest_path_lengths(edges_df)), expected)


def test_log_lines_are_parsed_once_without_python_udfs(spark, data_dir):
    plan = get_physical_plan(ingestion.normalize_log_lines(spark, data_dir))
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_validation_and_sampling_do_not_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(
        ingestion.sample_debug_logs(spark, data_dir)
    )


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    assert "In(service_name, [billing,dispatch])" in get_physical_plan(
        searches.filter_logs(session, data_dir)
    )
    assert "GreaterThanOrEqual(window_start" in get_physical_plan(
        monitoring.dashboard_panels(session, data_dir)
    )


def test_trace_summaries_apply_partial_limit_before_single_shuffle(spark, data_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        investigation.trace_summaries(spark, data_dir)
    ).split("Exchange")
    assert "200, Partial" in pre_shuffle and "200, Final" in post_shuffle


def test_tail_logs_avoids_global_sort(spark, data_dir):
    assert "TakeOrderedAndProject(limit=30" in get_physical_plan(
        searches.tail_logs(spark, data_dir)
    )


def test_bloom_prefilter_has_no_false_negatives_and_does_not_shuffle_input(spark):
    df = spark.range(200_000).selectExpr("string(id) AS key", "'bulky' AS message")
    filtered_df = bloom_prefilter(
        df, spark.range(0, 200_000, 4).selectExpr("string(id) AS key"), "key"
    )
    probe_side_plan = get_physical_plan(filtered_df).partition("BroadcastExchange")[0]
    assert "bulky" in probe_side_plan and "Exchange" not in probe_side_plan
    keys = {int(row.key) for row in filtered_df.collect()}
    assert keys >= set(range(0, 200_000, 4)) and len(keys) < 50_100


def test_logs_are_scanned_once_when_ids_exceed_broadcast_threshold(spark, tiny_limits):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    logs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, '-', string(id)) AS correlation_id"
    )
    lookup_df = frame(
        spark,
        [{"correlation_id": key} for key in ("-", "7", "7", None)],
        {"correlation_id": "string"},
    )
    matched_df = filter_by_correlation_ids(
        logs_df.mapInArrow(count_rows, logs_df.schema), lookup_df
    )
    assert Counter(row.correlation_id for row in matched_df.collect()) == {
        "-": 1000,
        "7": 1,
    }
    assert rows_scanned.value == 3000


def test_shortest_path_lengths_include_all_paths_through_hub(spark):
    edges = [(f"in{n}", "hub") for n in range(200)] + [
        ("hub", f"out{n}") for n in range(150)
    ]
    paths_df = shortest_path_lengths(
        spark.createDataFrame(edges, "source string, target string")
    )
    assert dict(paths_df.groupBy("hops").count().collect()) == {1: 350, 2: 200 * 150}
