"""Tests for the core operators that keep results exact and partitions balanced on large, skewed input."""

import random

import pytest
from pyspark.sql.functions import col, desc

from lorelake.operators.components import connected_components
from lorelake.operators.increments import filter_new_rows
from lorelake.operators.joins import lookup_join, apply_bloom_filter
from lorelake.operators.ordinals import (
    with_position,
    with_position_in_group,
    with_stable_id,
)
from lorelake.operators.quality import measure_partition_skew
from lorelake.operators.requests import deduplicate_requests
from lorelake.operators.sizing import estimate_bytes
from lorelake.operators.substrings import find_terms, find_substring_pairs
from lorelake.schemas import LONG, schema
from lorelake.sources.inline import inline_table
from lorelake.storage.scratch import materialize
from lorelake.storage.store import PartitionedWrite
from tests.helpers import get_executed_plan, recorded_plans, rows, settings, values


def texts(spark, column_name, items):
    return inline_table(spark, [(item,) for item in items], schema(column_name))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    facts = spark.range(600).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END) AS key"
    )
    dimension = spark.range(0, 900, 2).selectExpr("id AS key", "id * 10 AS value")
    assert rows(lookup_join(facts, dimension, "key", how)) == rows(
        facts.join(dimension, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed = spark.range(0, 60_000, 1, 32).selectExpr("if(id % 3 = 0, 0, id) AS key")
    skew_stats = measure_partition_skew(
        lookup_join(skewed, spark.range(60_000).toDF("key"), "key")
    ).first()
    assert (
        skew_stats.rows == 60_000
        and skew_stats.largest_partition_rows < 0.2 * skew_stats.rows
    )


def test_small_input_prefilters_large_dimension_before_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined = lookup_join(
            spark.range(3).selectExpr("int(id) AS id"),
            spark.range(1, 100_000),
            "id",
            "inner",
        )
        assert "BroadcastHashJoin" in get_executed_plan(
            joined
        ) and "LeftSemi" in get_executed_plan(joined)
        assert values(joined, "id") == [1, 2]


def test_large_but_highly_compressed_dimension_is_not_broadcast(spark):
    compressed = materialize(
        spark.range(20_000, numPartitions=1).selectExpr(
            "id", "repeat('x', 5000) AS text"
        )
    )
    assert estimate_bytes(compressed) < 250_000
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(spark.range(3), compressed, "id")
    )


def test_lookup_join_evaluates_expensive_input_once(spark, as_if_large):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    assert (
        lookup_join(
            spark.range(100).mapInArrow(count_rows, "id long"),
            spark.range(50),
            "id",
            "inner",
        ).count()
        == 50
    )
    assert row_count.value == 100


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, as_if_large
):
    filtered = apply_bloom_filter(
        spark.range(200_000, numPartitions=5), ["id"], spark.range(0, 200_000, 20)
    )
    assert (
        set(range(0, 200_000, 20)) <= set(values(filtered, "id"))
        and filtered.count() < 10_020
    )
    assert measure_partition_skew(filtered).first().partitions == 5


def test_connected_components_converges_quickly_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(2_000), 2_000)
    edges = [
        *zip(path, path[1:]),
        *((9_000, n) for n in range(5_000, 6_000)),
        (7_000, 7_000),
        (None, 8_000),
    ]
    with recorded_plans() as plans:
        components = connected_components(
            inline_table(spark, edges, schema(("a", LONG), ("b", LONG)))
        )
    assert rows(components) == [(n, 0) for n in range(1, 2_000)] + [
        (n, 5_000) for n in [*range(5_001, 6_000), 9_000]
    ]
    assert len(plans) < 45


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_gapless_in_code_point_order_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    names = [*(f"n{n}" for n in range(10_050)), "🙂", "\uffee", "Z"]
    numbered = with_stable_id(
        texts(spark, "name", names).repartition(partitions), ["name"], "id", "T"
    )
    assert rows(numbered, "name", "id") == [
        (name, f"T{n:04d}") for n, name in enumerate(sorted(names), start=1)
    ]


def test_row_numbering_supports_custom_start_and_empty_input(spark):
    assert rows(with_position(spark.range(2), [desc("id")], "key", start=8)) == [
        (8, 1),
        (9, 0),
    ]
    assert rows(with_position(spark.range(0), ["id"], "key")) == []


def test_group_row_numbering_spans_partitions(spark, as_if_large):
    entries = spark.range(3000).selectExpr(
        "id", "if(id < 2000, -1, id DIV 10) AS session"
    )
    numbered = with_position_in_group(entries, ["session"], ["id"], "n")
    assert rows(numbered, "id", "n") == [
        (n, n + 1 if n < 2000 else n % 10 + 1) for n in range(3000)
    ]


@pytest.mark.parametrize("large", [False, True])
def test_find_terms_matches_brute_force_search(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    haystacks = {
        "".join(rng.choices("aab가🙂 ", k=rng.randrange(60))) for _ in range(60)
    }
    needles = {
        text[start : start + rng.randrange(30)]
        for text in sorted(haystacks)
        for start in (0, 7, 31)
    }
    matches = find_terms(
        texts(spark, "text", haystacks).withColumn("label", col("text")),
        texts(spark, "term", needles),
    )
    assert rows(matches, "label", "term", "start") == sorted(
        (text, term, len(text[:start].encode()))
        for text in haystacks
        for term in needles - {""}
        for start in range(len(text))
        if text.startswith(term, start)
    )


def test_find_terms_matches_at_end_of_long_text(spark):
    matches = find_terms(
        texts(spark, "text", ["가나 " * 60_000 + "needle"]),
        texts(spark, "term", ["needle"]),
    )
    assert rows(matches, "start", "end") == [(420_000, 420_006)]


def test_substring_pairs_match_in_both_directions(spark):
    pairs = find_substring_pairs(
        texts(spark, "a", ["hub", "big grid x", ""]),
        texts(spark, "b", ["hub", "hubs", "grid", "z"]),
    )
    assert rows(pairs) == [("big grid x", "grid"), ("hub", "hub"), ("hub", "hubs")]


def test_filter_new_rows_prunes_partitions_to_batch_dates(tiny, store):
    requests = deduplicate_requests(tiny.ask_log, "request_date")
    store.commit({"requests": PartitionedWrite(requests, "request_date")})
    batch = requests.filter(col("request_date") == requests.first().request_date)
    new_rows = filter_new_rows(batch, store, ["requests"], "request_id", "request_date")
    assert (
        sum(store.root in path for path in new_rows.inputFiles()) == 1
        and new_rows.isEmpty()
    )


def test_request_metrics_prune_text_columns_and_unused_hit_fields(tiny):
    plan = get_executed_plan(
        deduplicate_requests(tiny.ask_log, "citation_flag", "retrieved_chunk_count")
    )
    assert (
        "ReadSchema: struct<request_id:string,hits:array<struct<chunk_id:string>>>"
        in plan
    )
