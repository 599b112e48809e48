"""Operational metrics for the answering service: volume, rates, latency and audience size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    trim,
    zeroifnull,
)

from lorelake.functions.numbers import truncated_mean, truncated_ratio
from lorelake.functions.requests import has_hits, hit_chunk_count, is_successful
from lorelake.functions.text import null_to_empty, empty_to_null
from lorelake.functions.times import utc_date, utc_hour
from lorelake.operators.frames import rollup, combine_summaries
from lorelake.operators.joins import lookup_join
from lorelake.operators.requests import deduplicate_requests


def aggregate_request_counts(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate deduplicated requests into counts and sums that are additive across loads; see :func:`sum_counts`."""
    return requests.groupBy(*keys).agg(
        count("*").alias("request_count"),
        count_if(is_successful()).alias("success_count"),
        count_if("citation_flag").alias("citation_request_count"),
        zeroifnull(F.sum("latency_ms")).alias("latency_sum"),
        count("latency_ms").alias("latency_count"),
        zeroifnull(F.sum("retrieved_chunk_count")).alias("chunk_sum"),
    )


def aggregate_request_deltas(changes: DataFrame, key: str) -> DataFrame:
    """Compute deltas to :func:`aggregate_request_counts` from added (``sign`` 1) and removed (-1) requests."""
    counts = aggregate_request_counts(changes, key, "sign")
    return counts.select(
        key, *((col(name) * col("sign")).alias(name) for name in counts.columns[2:])
    )


def sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return counts.groupBy(*keys).agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in counts.columns if c not in keys)
    )


def compute_daily_averages(counts: DataFrame) -> DataFrame:
    """Derive the daily summary from per-day :func:`aggregate_request_counts` output."""
    return counts.select(
        "request_date",
        "request_count",
        "success_count",
        "citation_request_count",
        mean_latency().alias("avg_latency_ms"),
        truncated_ratio(col("chunk_sum"), col("request_count")).alias(
            "avg_retrieved_chunk_count"
        ),
    )


def compute_request_kpis(counts: DataFrame) -> DataFrame:
    """Derive the executive summary's four request KPIs from ungrouped :func:`aggregate_request_counts` output."""
    return counts.select(
        col("request_count").alias("ai_requests"),
        col("success_count").alias("successful_requests"),
        col("citation_request_count").alias("citation_requests"),
        zeroifnull(mean_latency()).alias("avg_latency_ms"),
    )


def daily_summary(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Aggregate request volume, successes, citations and averages per day, with scores from ``feedback``."""
    return (
        requests.join(feedback, "request_id", "left")
        .groupBy("request_date")
        .agg(
            count("*").alias("request_count"),
            count_if(is_successful()).alias("success_count"),
            count_if("citation_flag").alias("citation_request_count"),
            *(
                truncated_mean(c).alias(f"avg_{c}")
                for c in ("latency_ms", "retrieved_chunk_count", "feedback_score")
            ),
        )
    )


def interaction_summary(interactions: DataFrame) -> DataFrame:
    """Build the daily summary of the interaction fact table, which predates the request fact table."""
    return interactions.groupBy(utc_date("occurred_at").alias("interaction_date")).agg(
        count("*").alias("interaction_count"),
        count_if("answer_grounded").alias("grounded_count"),
        truncated_mean("response_latency_ms").alias("avg_latency_ms"),
        truncated_mean("feedback_score").alias("avg_feedback_score"),
    )


def compute_hourly_trend(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute hourly rates and averages, plus a grand total row with a null ``hour_start``."""

    def rate(condition: Column) -> Column:
        return avg(condition.cast("int"))

    return rollup(
        requests.join(feedback, "request_id", "left").withColumn(
            "hour_start", utc_hour("request_timestamp")
        ),
        ["hour_start"],
        "request_count",
        success_rate=rate(is_successful()),
        error_rate=rate(col("status") == "error"),
        citation_rate=rate(col("citation_flag")),
        avg_latency_ms=avg("latency_ms"),
        avg_retrieved_chunks=avg("retrieved_chunk_count"),
        positive_feedback_rate=rate(col("feedback_score") == 1),
    ).drop("depth")


def compute_error_breakdown(requests: DataFrame) -> DataFrame:
    """Count errors per day and type, with their share of that day's total requests."""
    by_type = requests.groupBy("request_date", "error_type").agg(
        count_if(col("status") == "error").alias("error_count"),
        count("*").alias("requests"),
    )
    by_day = by_type.groupBy("request_date").agg(
        F.sum("requests").alias("day_requests")
    )
    error_rate = (col("error_count") / col("day_requests")).alias("share_of_requests")
    errors = lookup_join(
        by_type.filter(col("error_count") > 0), by_day, "request_date", "inner"
    )
    return errors.select("request_date", "error_type", "error_count", error_rate)


def compute_latency_percentiles(requests: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 latency per day and model, with a relative rank error of at most ``1 / accuracy``."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "latency_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        requests.dropna(subset="latency_ms")
        .groupBy("request_date", "model_name")
        .agg(
            count("*").alias("request_count"),
            *(
                estimates[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def grounding_counts(pairs: DataFrame, key: str = "technology_id") -> DataFrame:
    """Count grounded requests per technology, given distinct (request, ``key``) pairs."""
    return pairs.groupBy(key).agg(count("*").alias("grounded_request_count"))


def resolve_grounded_technologies(
    counts: DataFrame, technologies: DataFrame
) -> DataFrame:
    """Join :func:`grounding_counts` to the technology dimension for ids and names, dropping unmatched keys."""
    joined_df = technologies.join(counts, counts.columns[0])
    return joined_df.select(
        "technology_id", "technology_name", "grounded_request_count"
    )


def estimate_technology_audience(
    ask_log: DataFrame, technologies: DataFrame
) -> DataFrame:
    """Estimate the number of distinct sessions and users that were served context on each technology.

    Theta sketches are exact up to 4096 values and within about 1.6% beyond. They merge on the map
    side, so even a hot key costs only one small sketch per task.
    """
    technology_hits = ask_log.select(
        empty_to_null(trim("session_id")).alias("session"),
        empty_to_null(trim("user_id")).alias("user"),
        explode(array_distinct(flatten(array_compact("hits.technology_ids")))).alias(
            "technology_id"
        ),
    )
    estimates = (
        theta_sketch_estimate(theta_sketch_agg(name)).alias(f"{name}_estimate")
        for name in ("session", "user")
    )
    return (
        technology_hits.groupBy("technology_id")
        .agg(*estimates)
        .join(technologies, "technology_id", "semi")
    )


def summarize_latest_request(ask_log: DataFrame) -> DataFrame:
    """Return the distinct request count and details of the most recently logged request as a single row."""
    latest_request = (
        ask_log.select(
            "logged_at",
            "request_id",
            "requested_at",
            "status",
            "latency_ms",
            "model_name",
            "hits",
        )
        .orderBy(desc("logged_at"), desc("request_id"))
        .limit(1)
        .select(
            *(
                col(name).alias(f"latest_{name}")
                for name in ("request_id", "requested_at", "status", "latency_ms")
            ),
            hit_chunk_count().alias("latest_chunk_count"),
            has_hits().alias("latest_citation_flag"),
            null_to_empty("model_name").alias("latest_model_name"),
        )
    )
    return combine_summaries(
        deduplicate_requests(ask_log).agg(count("*").alias("request_count")),
        latest_request,
    )


def mean_latency() -> Column:
    """Compute mean latency from :func:`aggregate_request_counts` output, or null if no latency was recorded."""
    return truncated_ratio(col("latency_sum"), col("latency_count"))
