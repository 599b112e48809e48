"""Streaming jobs for the conversation tables: sessions, messages, feedback and feedback-to-request matches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from lorelake.operators.conversations import (
    filter_accepted_feedback,
    feedback_pair_columns,
    aggregate_sessions,
)
from lorelake.operators.requests import select_request_columns
from lorelake.plans.conversations import store_conversations, store_sessions
from lorelake.storage.store import (
    CommitMetadata,
    PartitionedWrite,
    Snapshot,
    TableStore,
)
from lorelake.streaming.runner import (
    multiplex_streams,
    demultiplex_batch,
    read_state,
    start,
)

PAIRS = "feedback_pairs"


def session_stream(
    store: TableStore, asks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Aggregate all sessions in Spark's state store and upsert only those updated by each batch.

    Requests are pre-aggregated before the shuffle, so a hot key, such as a kiosk session, costs one row per task.
    """
    return start(
        "sessions",
        aggregate_sessions(asks),
        store,
        partial(store_sessions, store),
        interval,
        state="update",
    )


def conversation_stream(
    store: TableStore, asks: DataFrame, posts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and store incoming messages and feedback, and quarantine invalid posts."""

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        store_conversations(
            store,
            demultiplex_batch(batch_df, "ask"),
            demultiplex_batch(batch_df, "post"),
            metadata,
        )

    return start(
        "conversations",
        multiplex_streams(ask=asks, post=posts),
        store,
        process_batch,
        interval,
    )


def feedback_match_stream(
    store: TableStore,
    asks: DataFrame,
    posts: DataFrame,
    interval: str | None = None,
    lanes: int = 4,
) -> StreamingQuery:
    """Join each valid feedback post to its request, in any arrival order, and append the pairs partitioned by date.

    The stream-stream join keeps both sides in the state store, so a batch looks up its own keys and scans no table.
    To limit skew, the join key is salted: posts are spread over ``lanes`` salt values and each request is
    replicated to all of them. The first run fixes the number of salt values.
    """
    lanes = store.marks.get("feedback_lanes", lanes)

    def process_batch(pairs: DataFrame, metadata: CommitMetadata) -> None:
        store.commit(
            append={PAIRS: PartitionedWrite(pairs, "created_date")},
            marks={**metadata, "feedback_lanes": lanes},
        )

    requests = select_request_columns(
        asks, "requested_at", "model_name", "latency_ms"
    ).dropDuplicates(["request_id"])
    ratings = filter_accepted_feedback(posts).selectExpr(
        "feedback_id",
        "interaction_id AS request_id",
        "score",
        "created_at",
        "created_date",
    )
    salted_ratings = ratings.dropDuplicates(["feedback_id"]).withColumn(
        "lane", pmod(F.hash("feedback_id"), lanes)
    )
    salted_requests = requests.withColumn(
        "lane", explode(sequence(lit(0), lit(lanes - 1)))
    )
    pairs = salted_ratings.join(salted_requests, ["request_id", "lane"]).select(
        *feedback_pair_columns()
    )
    return start(
        "feedback_match", pairs, store, process_batch, interval, state="append"
    )


def read_pending_feedback(store: Snapshot) -> DataFrame:
    """Read the posts not yet matched to a request from the state store of :func:`feedback_match_stream`."""
    buffered_feedback = (
        read_state(store, "feedback_match", joinSide="left")
        .select("value.*")
        .drop("lane")
    )
    return buffered_feedback.join(store.read(PAIRS), "feedback_id", "anti")
