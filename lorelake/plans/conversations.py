"""Conversation storage: sessions are bucketed by ID, and messages and feedback are partitioned by date.

``session_days`` indexes the dates on which each session has messages or feedback. It is bucketed like the
sessions, so a session lookup reads one bucket of each table and then only the matching date partitions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lorelake.functions.times import utc_date
from lorelake.operators import conversations
from lorelake.operators.frames import union_all
from lorelake.operators.increments import KeyedTable, filter_new_rows
from lorelake.operators.joins import lookup_join
from lorelake.schemas import MART, schema
from lorelake.session import run_concurrently
from lorelake.sources.inline import inline_table
from lorelake.storage.scratch import materialize_counted
from lorelake.storage.store import (
    Changes,
    CommitMetadata,
    PartitionedWrite,
    Snapshot,
    TableStore,
    partition_value,
)
from lorelake.storage.upkeep import optimize_tables

SESSIONS = "sessions"
MESSAGES = "messages"
FEEDBACK = "feedback"
REFUSED_FEEDBACK = "refused_feedback"
SESSION_DAYS = "session_days"

# Up to this many session IDs are pushed down as an IN predicate, which skips most row groups in a date partition.
MAX_LISTED_SESSIONS = 100

_PARTITION_COLUMN = "created_date"
_SESSIONS_TABLE = KeyedTable(SESSIONS, ["session_id"])
_SESSION_DAYS_TABLE = KeyedTable(
    SESSION_DAYS, ["session_id"], ["stored_in", _PARTITION_COLUMN]
)


def upsert_sessions(store: TableStore, ask_log: DataFrame) -> None:
    """Upsert the sessions in ``ask_log``, rewriting only the partitions that contain changed sessions."""
    store_sessions(store, conversations.aggregate_sessions(ask_log))


def store_sessions(
    store: TableStore, sessions: DataFrame, marks: CommitMetadata | None = None
) -> None:
    """Merge the output of ``aggregate_sessions`` into the session table."""
    store.commit(append=_prepare_session_writes(store, sessions), marks=marks)
    optimize_tables(store)


def store_conversations(
    store: TableStore,
    ask_log: DataFrame | None = None,
    feedback_log: DataFrame | None = None,
    marks: CommitMetadata | None = None,
) -> None:
    """Load sessions and messages from ``ask_log`` and feedback from ``feedback_log``, skipping duplicates."""
    tasks, days = [], []
    if ask_log is not None:
        sessions = conversations.aggregate_sessions(ask_log)
        turns = conversations.extract_conversation_turns(ask_log)
        tasks += [
            partial(_prepare_session_writes, store, sessions),
            partial(_prepare_message_writes, store, ask_log),
        ]
        days.append(turns.select("session_id", lit(MESSAGES), utc_date("requested_at")))
    if feedback_log is not None:
        tasks.append(partial(_prepare_feedback_writes, store, feedback_log))
        days.append(
            conversations.filter_accepted_feedback(feedback_log).select(
                "session_id", lit(FEEDBACK), _PARTITION_COLUMN
            )
        )
    changes = run_concurrently(
        store.spark, *tasks, partial(_prepare_session_day_writes, store, days)
    )
    store.commit(
        append={name: writes for change in changes for name, writes in change.items()},
        marks=marks,
    )
    optimize_tables(store)


def read_sessions(store: Snapshot) -> DataFrame:
    """Read all sessions, excluding the provenance columns for user and channel."""
    return store.read(SESSIONS).select(*conversations.SESSION_COLUMNS)


def read_bundles(
    store: Snapshot, session_ids: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Read the given sessions (default: all) with messages and feedback in time order. Unknown IDs are ignored."""
    if session_ids is None:
        full_tables = (
            store.read(name, MART.get(name)) for name in (SESSIONS, MESSAGES, FEEDBACK)
        )
        return conversations.build_session_bundles(*full_tables)
    return conversations.build_session_bundles(*fetch_sessions(store, session_ids))


def fetch_sessions(
    store: Snapshot, session_ids: Sequence[str] | DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the given sessions, their messages and their feedback, scanning only partitions that can contain them."""
    if not isinstance(session_ids, DataFrame):
        session_ids = inline_table(store.spark, zip(session_ids), schema("session_id"))
    requested_ids, count = materialize_counted(
        session_ids.select("session_id").distinct()
    )
    pushdown_ids = (
        [row.session_id for row in requested_ids.collect()]
        if count <= MAX_LISTED_SESSIONS
        else None
    )
    partitions = (
        _SESSION_DAYS_TABLE.fetch(store, requested_ids)
        .select("stored_in", partition_value(_PARTITION_COLUMN))
        .distinct()
        .collect()
    )

    def read_matching_rows(name: str) -> DataFrame:
        df = store.scan(
            name,
            store.folders(name, [day for table, day in partitions if table == name]),
            MART.get(name),
        )
        return (
            df.filter(col("session_id").isin(pushdown_ids))
            if pushdown_ids
            else lookup_join(df, requested_ids, "session_id", "semi")
        )

    return (
        _SESSIONS_TABLE.fetch(store, requested_ids),
        read_matching_rows(MESSAGES),
        read_matching_rows(FEEDBACK),
    )


def _prepare_session_writes(store: Snapshot, sessions: DataFrame) -> Changes:
    return {
        SESSIONS: _SESSIONS_TABLE.upsert(
            store, sessions, conversations.merge_sessions
        ).writes
    }


def _prepare_session_day_writes(store: Snapshot, days: list[DataFrame]) -> Changes:
    session_days = union_all(
        df.toDF("session_id", "stored_in", _PARTITION_COLUMN) for df in days
    ).distinct()
    return {
        SESSION_DAYS: _SESSION_DAYS_TABLE.upsert(
            store, session_days, lambda df: df.distinct()
        ).writes
    }


def _prepare_message_writes(store: Snapshot, ask_log: DataFrame) -> Changes:
    return {
        MESSAGES: _partition_by_day(
            _exclude_stored_rows(
                conversations.messages(ask_log), store, [MESSAGES], "message_id"
            )
        )
    }


def _prepare_feedback_writes(store: Snapshot, feedback_log: DataFrame) -> Changes:
    feedback = conversations.with_feedback_outcome(feedback_log).distinct()
    feedback = _exclude_stored_rows(
        feedback, store, [FEEDBACK, REFUSED_FEEDBACK], "feedback_id"
    )
    is_valid = col("outcome") == conversations.ACCEPTED
    return {
        FEEDBACK: _partition_by_day(feedback.filter(is_valid)),
        REFUSED_FEEDBACK: PartitionedWrite(
            feedback.filter(~is_valid), _PARTITION_COLUMN
        ),
    }


def _partition_by_day(df: DataFrame) -> PartitionedWrite:
    return PartitionedWrite(df, _PARTITION_COLUMN, order=["session_id", "created_at"])


def _exclude_stored_rows(
    df: DataFrame, store: Snapshot, tables: list[str], key: str
) -> DataFrame:
    return (
        filter_new_rows(df, store, tables, key, _PARTITION_COLUMN)
        if any(map(store.rows, tables))
        else df
    )
