"""Tests that approximate queries stay within their error bounds on generated data and on a single large group."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, expr

from lorelake.operators import operations
from lorelake.queries.requests import (
    latency_percentiles_approx,
    technology_audience_approx,
)
from tests.helpers import hit, rows, table, values


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, small):
    latencies = defaultdict(list)
    for _, requested_at, model, latency in set(
        rows(small.ask_log, "request_id", "requested_at", "model_name", "latency_ms")
    ):
        if latency is not None:
            latencies[requested_at.date(), model].append(latency)
    percentile_rows = rows(latency_percentiles_approx(spark, small.data_dir))
    assert {(day, model): count for day, model, count, *_ in percentile_rows} == {
        k: len(v) for k, v in latencies.items()
    }
    for day, model, count, *estimates in percentile_rows:
        sorted_latencies = sorted(latencies[day, model])
        rank_tolerance = 0.005 * count + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in sorted_latencies
            assert (
                bisect_left(sorted_latencies, estimate) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(sorted_latencies, estimate) + rank_tolerance
            )


def test_latency_percentiles_for_single_large_group(spark):
    requests_df = spark.range(200_000).selectExpr(
        "0 AS request_date", "'m' AS model_name", "int(id) AS latency_ms"
    )
    estimates = operations.compute_latency_percentiles(
        requests_df.repartition(8)
    ).first()[3:]
    assert estimates == pytest.approx((100_000, 190_000, 198_000), abs=1000)


def test_low_cardinality_audience_estimates_are_exact(spark, small):
    known_ids = set(values(small.mart_technology, "technology_id"))
    sessions = defaultdict(set)
    users = defaultdict(set)
    for session, user, ids_per_hit in small.ask_log.select(
        "session_id", "user_id", "hits.technology_ids"
    ).collect():
        for technology in known_ids.intersection(
            i for ids in ids_per_hit or () for i in ids or ()
        ):
            sessions[technology].add((session or "").strip(" "))
            users[technology].add((user or "").strip(" "))
    expected = sorted(
        (t, len(sessions[t] - {""}), len(users[t] - {""})) for t in sessions
    )
    assert rows(technology_audience_approx(spark, small.data_dir)) == expected


def test_high_cardinality_audience_estimate_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    requests_df = table(spark, "ask_log", {"hits": [hit("C1", "T1")]}).withColumn(
        "n", explode(expr("sequence(1, 50000)"))
    )
    requests_df = requests_df.withColumn("session_id", col("n").cast("string"))
    technologies_df = table(spark, "mart_technology", {})
    baseline = rows(
        operations.estimate_technology_audience(requests_df, technologies_df)
    )
    assert baseline == [("T1", pytest.approx(50_000, rel=0.05), 0)]
    assert (
        rows(
            operations.estimate_technology_audience(
                requests_df.union(requests_df).repartition(5), technologies_df
            )
        )
        == baseline
    )
