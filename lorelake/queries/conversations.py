"""Queries on sessions, messages and feedback."""

from pyspark.sql import DataFrame, SparkSession

from lorelake.operators import conversations
from lorelake.plans import conversations as jobs
from lorelake.sources.tables import Tables
from lorelake.storage.store import create_scratch_store


def upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a new session table and return it."""
    store = create_scratch_store(spark, "conversations")
    jobs.upsert_sessions(store, Tables(spark, data_dir).ask_log)
    return jobs.read_sessions(store)


def persist_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each successful request as a user and an assistant message and return the stored messages."""
    store = create_scratch_store(spark, "conversations")
    jobs.store_conversations(store, ask_log=Tables(spark, data_dir).ask_log)
    return store.read(jobs.MESSAGES).drop("message_id", "created_date")


def validate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid feedback, quarantine invalid feedback, and return both with their validation outcome."""
    store = create_scratch_store(spark, "conversations")
    jobs.store_conversations(store, feedback_log=Tables(spark, data_dir).feedback_log)
    return (
        store.read(jobs.FEEDBACK)
        .union(store.read(jobs.REFUSED_FEEDBACK))
        .drop("created_date")
    )


def session_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's messages and feedback, numbered in chronological order."""
    tables = Tables(spark, data_dir)
    return conversations.build_session_bundles(
        conversations.aggregate_sessions(tables.ask_log),
        conversations.messages(tables.ask_log),
        conversations.filter_accepted_feedback(tables.feedback_log).distinct(),
    )


def disliked_session_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all conversations, then use their index to look up the sessions with negative feedback."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "conversations")
    jobs.store_conversations(store, tables.ask_log, tables.feedback_log)
    return jobs.read_bundles(store, store.read(jobs.FEEDBACK).filter("score < 0"))
