"""Build sessions, messages and feedback from the ask and feedback logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from lorelake.functions.arrays import string_array_literal
from lorelake.functions.requests import is_successful
from lorelake.functions.text import (
    is_blank,
    null_to_empty,
    empty_to_null,
    strip,
    strip_to_null,
)
from lorelake.functions.times import millis_between, utc_date
from lorelake.operators.frames import union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.ordinals import with_position_in_group
from lorelake.operators.requests import select_request_columns

ACCEPTED = "accepted"
VALID_SCORES = (-1, 0, 1)
# Default session attributes, used until a request supplies a value.
SESSION_DEFAULTS = {"user_id": "anonymous", "channel": "unknown"}
SESSION_COLUMNS = ("session_id", *SESSION_DEFAULTS, "created_at", "updated_at")


def extract_conversation_turns(ask_log: DataFrame) -> DataFrame:
    """Return successful requests with a non-blank question. A missing session id defaults to the request id."""
    turns = ask_log.filter(is_successful() & ~is_blank("question"))
    return turns.withColumn(
        "session_id", coalesce(strip_to_null("session_id"), "request_id")
    )


def aggregate_sessions(ask_log: DataFrame) -> DataFrame:
    """Aggregate a batch of the ask log into one row per session.

    Provenance columns record when and by which request the user and channel were set. This makes
    merges order-independent and idempotent, so late-arriving rows never overwrite newer values.
    """
    columns = {"created_at": col("requested_at"), "updated_at": col("requested_at")}
    for name, default in SESSION_DEFAULTS.items():
        provenance = (
            when(~is_blank(name), col(column))
            for column in ("requested_at", "request_id")
        )
        columns |= zip(
            _provenance_columns(name),
            [*provenance, coalesce(strip_to_null(name), lit(default))],
        )
    return merge_sessions(extract_conversation_turns(ask_log).withColumns(columns))


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge the rows of each session into one, keeping the latest supplied value of each attribute."""
    merged = sessions.groupBy("session_id").agg(
        *(
            F.max(struct(*_provenance_columns(name))).alias(name)
            for name in SESSION_DEFAULTS
        ),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )
    value_columns = (
        f"{name}.{name}" if name in SESSION_DEFAULTS else name
        for name in SESSION_COLUMNS
    )
    return merged.select(
        *value_columns,
        *(
            f"{name}.{field}"
            for name in SESSION_DEFAULTS
            for field in _provenance_columns(name)[:-1]
        ),
    )


def messages(ask_log: DataFrame) -> DataFrame:
    """Return one user and one assistant message per turn, with deterministic ids."""
    turns = select_request_columns(
        extract_conversation_turns(ask_log).withColumns(
            {"question": strip("question"), "answer": null_to_empty("answer")}
        ),
        "session_id",
        "requested_at",
        "question",
        "answer",
        "citation_flag",
        "chunk_ids",
        "technology_ids",
    )
    message_pair = array(
        _build_message_struct(
            "user",
            col("question"),
            lit(None),
            string_array_literal(),
            string_array_literal(),
        ),
        _build_message_struct(
            "assistant",
            *map(col, ("answer", "citation_flag", "chunk_ids", "technology_ids")),
        ),
    )
    message_rows = turns.distinct().select(
        col("request_id").alias("interaction_id"),
        inline(message_pair),
        col("requested_at").alias("created_at"),
        utc_date("requested_at").alias("created_date"),
    )
    return message_rows.withColumn(
        "message_id", concat_ws(":", "interaction_id", "message_role")
    )


def with_feedback_outcome(feedback_log: DataFrame) -> DataFrame:
    """Fill in defaults and add each record's validation ``outcome``: accepted, or the rejection reason."""
    feedback = feedback_log.withColumns(
        {
            "session_id": strip(null_to_empty("session_id")),
            "interaction_id": strip(null_to_empty("interaction_id")),
            "score": zeroifnull("score"),
            "comment_text": null_to_empty("comment_text"),
            "user_id": coalesce(
                empty_to_null("user_id"), lit(SESSION_DEFAULTS["user_id"])
            ),
        }
    )
    outcome = (
        when(col("session_id") == "", "missing_session")
        .when(col("interaction_id") == "", "missing_interaction")
        .when(~col("score").isin(*VALID_SCORES), "bad_score")
        .otherwise(ACCEPTED)
    )
    return feedback.select(
        "feedback_id",
        outcome.alias("outcome"),
        "session_id",
        "interaction_id",
        "score",
        "comment_text",
        "user_id",
        "created_at",
        utc_date("created_at").alias("created_date"),
    )


def filter_accepted_feedback(feedback_log: DataFrame) -> DataFrame:
    """Return the valid feedback records without deduplicating them."""
    return with_feedback_outcome(feedback_log).filter(col("outcome") == ACCEPTED)


def get_latest_scores(feedback: DataFrame) -> DataFrame:
    """Return the score of each request's latest accepted feedback as ``feedback_score``."""
    latest_score = F.max(struct("created_at", "feedback_id", "score"))["score"]
    return feedback.groupBy(col("interaction_id").alias("request_id")).agg(
        latest_score.alias("feedback_score")
    )


def feedback_pairs(feedback: DataFrame, requests: DataFrame) -> DataFrame:
    """Join accepted feedback to already deduplicated ``requests`` and compute the delay from request to feedback."""
    ratings = feedback.withColumnRenamed("interaction_id", "request_id")
    return lookup_join(ratings, requests, "request_id", "inner").select(
        *feedback_pair_columns()
    )


def feedback_pair_columns() -> list[Column | str]:
    """Return the output columns for feedback joined to its request."""
    delay = millis_between("requested_at", "created_at").alias("delay_ms")
    return [
        "feedback_id",
        "request_id",
        "score",
        "model_name",
        "latency_ms",
        delay,
        "created_date",
    ]


def build_session_bundles(
    sessions: DataFrame, message_rows: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Combine each session's messages and deduplicated accepted feedback, numbering each kind chronologically.

    The output has one row per entry, so unbounded sessions (e.g. kiosks) need no special handling.
    """
    entries = union_all(
        [
            message_rows.selectExpr(
                "'message' AS entry_kind",
                "content AS entry_text",
                "interaction_id AS tie_break",
                "session_id",
                "interaction_id",
                "message_role",
                "created_at",
            ),
            feedback.selectExpr(
                "'feedback' AS entry_kind",
                "comment_text AS entry_text",
                "feedback_id AS tie_break",
                "session_id",
                "interaction_id",
                "score",
                "created_at",
            ),
        ]
    )
    order_by = ["created_at", "tie_break", col("message_role") != "user"]
    numbered = with_position_in_group(
        entries, ["session_id", "entry_kind"], order_by, "entry_number"
    )
    return lookup_join(
        numbered,
        sessions.select("session_id", *SESSION_DEFAULTS),
        "session_id",
        "inner",
    ).select(
        "session_id",
        "entry_kind",
        "entry_number",
        *SESSION_DEFAULTS,
        "interaction_id",
        "message_role",
        "score",
        "entry_text",
        "created_at",
    )


def _provenance_columns(attribute: str) -> tuple[str, str, str]:
    return f"{attribute}_given_at", f"{attribute}_given_in", attribute


def _build_message_struct(
    role: str,
    content: Column,
    grounded: Column,
    chunk_ids: Column,
    technology_ids: Column,
) -> Column:
    return struct(
        lit(role).alias("message_role"),
        "session_id",
        content.alias("content"),
        grounded.alias("grounded"),
        chunk_ids.alias("cited_chunk_ids"),
        technology_ids.alias("technology_ids"),
    )
