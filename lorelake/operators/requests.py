"""Fact tables built from the request log. Duplicates of a request are identical rows and always count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lorelake.functions.arrays import sorted_distinct
from lorelake.functions.requests import (
    has_hits,
    hit_chunk_count,
    hit_chunk_ids,
    hit_technology_ids,
    question_fault,
    is_successful,
)
from lorelake.functions.times import cut_to_millis, utc_date
from lorelake.operators.frames import union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.ordinals import with_position
from lorelake.schemas import MART
from lorelake.storage.scratch import materialize

ARRIVAL_ORDER = ("logged_at", "request_id")
MEASURES = ("status", "latency_ms", "retrieved_chunk_count", "citation_flag")
DETAIL_COLUMNS = (
    "request_key",
    "request_timestamp",
    *MEASURES,
    "feedback_score",
    "model_name",
)

_DERIVED_COLUMNS = {
    "request_date": lambda: utc_date("requested_at"),
    "request_timestamp": lambda: cut_to_millis("requested_at"),
    "retrieved_chunk_count": hit_chunk_count,
    "citation_flag": has_hits,
    "chunk_ids": hit_chunk_ids,
    "technology_ids": hit_technology_ids,
    "question_fault": question_fault,
}


def select_request_columns(ask_log: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and the given columns, deriving any that the log doesn't already have."""
    return ask_log.select(
        "request_id",
        *(
            name if name in ask_log.columns else _DERIVED_COLUMNS[name]().alias(name)
            for name in columns
        )
    )


def deduplicate_requests(ask_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, projecting first so that only the given columns are read and shuffled."""
    return select_request_columns(ask_log, *columns).distinct()


def request_detail(ask_log: DataFrame, scores: DataFrame) -> DataFrame:
    """Number the requests in arrival order and add each one's ``feedback_score`` from ``scores``."""
    requests = deduplicate_requests(
        ask_log, "logged_at", "request_timestamp", *MEASURES, "model_name"
    )
    return build_request_detail(
        with_position(requests, ARRIVAL_ORDER, "request_key"), scores
    )


def build_request_detail(keyed_requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Join feedback scores to requests that already have a ``request_key`` and select the report columns."""
    return keyed_requests.join(scores, "request_id", "left").select(*DETAIL_COLUMNS)


def find_rejected_requests(requests: DataFrame, technologies: DataFrame) -> DataFrame:
    """Return one row per request that fails validation, with ``reason`` and ``unknown_ids``."""
    citations = requests.select(
        "request_id", "request_date", explode("technology_ids").alias("technology_id")
    )
    missing_ids = materialize(
        citations.select("technology_id")
        .distinct()
        .join(technologies, "technology_id", "anti")
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("technology_id").alias("_id")
    unmatched = lookup_join(
        citations.select("*", join_key), missing_ids.select(join_key), "_id", "semi"
    ).drop("_id")
    invalid = requests.select("request_id", "request_date", "question_fault").dropna(
        subset="question_fault"
    )
    return (
        union_all([unmatched, invalid])
        .groupBy("request_id", "request_date")
        .agg(
            coalesce(F.min("question_fault"), lit("unknown_technology")).alias(
                "reason"
            ),
            sort_array(collect_set("technology_id")).alias("unknown_ids"),
        )
    )


def extract_grounding_pairs(ask_log: DataFrame) -> DataFrame:
    """Return the distinct (``request_id``, ``technology_id``) pairs from each request's hits."""
    requests = deduplicate_requests(ask_log, "technology_ids")
    return requests.select(
        "request_id", explode("technology_ids").alias("technology_id")
    )


def detect_grounding_drift(ask_log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the requests whose logged technologies differ from their chunks' current technologies."""
    citations = deduplicate_requests(ask_log, "technology_ids", "chunk_ids").select(
        "request_id",
        "technology_ids",
        posexplode_outer(array_distinct("chunk_ids")).alias("index", "chunk_id"),
    )
    # Keep the logged ids on a request's first row only, so they are shuffled once rather than once per hit.
    citations = citations.select(
        "request_id",
        "chunk_id",
        when(zeroifnull("index") == 0, col("technology_ids")).alias("logged"),
    )
    current_chunks = chunks.select(
        "chunk_id", sorted_distinct("technology_ids").alias("carried")
    )
    return (
        lookup_join(citations, current_chunks, "chunk_id")
        .groupBy("request_id")
        .agg(
            F.max("logged").alias("logged"),
            sorted_distinct(flatten(collect_list("carried"))).alias("current"),
            (count("chunk_id") - count("carried")).cast("int").alias("missing_chunks"),
        )
        .filter(col("logged") != col("current"))
        .select(
            "request_id",
            array_except("logged", "current").alias("only_logged"),
            array_except("current", "logged").alias("only_current"),
            "missing_chunks",
        )
    )


def build_interaction_facts(ask_log: DataFrame, scores: DataFrame) -> DataFrame:
    """Map successful requests to the interaction fact schema, which excludes the question text."""
    interactions = ask_log.filter(is_successful()).select(
        "request_id",
        cut_to_millis("requested_at").alias("occurred_at"),
        length("question").alias("question_length"),
        hit_chunk_count().alias("retrieved_chunk_count"),
        has_hits().alias("answer_grounded"),
        col("latency_ms").alias("response_latency_ms"),
        get("hits.source_id", 0).alias("source_id"),
    )
    facts = (
        interactions.distinct()
        .join(scores, "request_id", "left")
        .withColumnRenamed("request_id", "interaction_id")
    )
    return facts.select(*MART["fact_ai_interaction"].names)
