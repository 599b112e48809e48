"""Streaming jobs match their batch equivalents despite late data, duplicates and crashes."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, day

from lorelake.operators.conversations import filter_accepted_feedback, feedback_pairs
from lorelake.operators.mart import summarize_catalogue
from lorelake.operators.requests import deduplicate_requests
from lorelake.operators.snapshots import SUMMARY_HEADERS
from lorelake.plans import conversations as conversation_jobs
from lorelake.plans import reporting
from lorelake.plans.ingest import ingest
from lorelake.plans.relation_load import RELATIONS
from lorelake.plans.requests import BRIDGE, FACTS, REJECTED
from lorelake.queries import conversations_sql, reporting_sql, requests_sql
from lorelake.sources.bronze import stream_deliveries
from lorelake.storage.manifest import read_manifest
from lorelake.storage.store import TableStore
from lorelake.streaming import bronze, conversations, requests
from lorelake.streaming.runner import stream_table
from tests.helpers import (
    DAY,
    at,
    table_from_columns,
    recorded_plans,
    rows,
    table,
    values,
)
from tests.oracle import assert_same_rows, run_sql


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to each table's source directory, then restart the job and process all available data."""

    def append_and_run(job, **batches):
        for name, batch_df in batches.items():
            batch_df.write.mode("append").parquet(str(tmp_path / name))
        store = TableStore(spark, str(tmp_path / "store"))
        job(
            store,
            *(stream_table(spark, name, str(tmp_path / name)) for name in batches),
        ).awaitTermination()
        return store

    return append_and_run


@pytest.fixture
def replay(tiny, feed):
    """Replay newer rows first, then older rows as late data, along with one month of duplicates."""

    def replay_out_of_order(job, *names):
        feed(
            job,
            **{
                name: getattr(tiny, name).filter("logged_at >= '2025-04-01'")
                for name in names
            },
        )
        return feed(
            job,
            **{
                name: getattr(tiny, name).filter("logged_at < '2025-05-01'")
                for name in names
            },
        )

    return replay_out_of_order


def assert_matches_sql(df, sql, tables):
    assert_same_rows(df.toArrow(), run_sql(sql, tables.data_dir))


def test_request_stream_matches_batch(tiny, replay):
    mart = replay(
        partial(requests.record_request_stream, technologies=tiny.mart_technology),
        "ask_log",
    )
    pairs = (
        mart.read(FACTS)
        .join(mart.read(BRIDGE), "request_key")
        .select("request_id", "technology_key")
    )
    assert_matches_sql(
        pairs,
        f"SELECT request_id, unnest(technology_keys) AS technology_key FROM ({requests_sql.RECORD_REQUESTS})",
        tiny,
    )
    assert_matches_sql(
        mart.read(REJECTED).drop("request_date"), requests_sql.REJECTED_REQUESTS, tiny
    )
    assert values(mart.read(FACTS), "request_key") == list(
        range(1, mart.rows(FACTS) + 1)
    )


def test_daily_summary_stream_matches_batch(tiny, replay):
    summary = replay(requests.daily_summary_stream, "ask_log").read(
        requests.DAILY_SUMMARY
    )
    assert_matches_sql(
        summary,
        f"SELECT * EXCLUDE (avg_feedback_score) FROM ({requests_sql.DAILY_REQUEST_SUMMARY})",
        tiny,
    )


def test_stream_rejects_stale_checkpoint(spark, store, feed):
    store.commit(marks={"sessions": 3})
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        feed(conversations.session_stream, ask_log=table(spark, "ask_log", {}))


def test_snapshot_refreshes_only_on_new_requests(tiny, feed, replay):
    job = partial(requests.snapshot_stream, technologies=tiny.mart_technology)
    store = replay(job, "ask_log")
    (metrics,) = run_sql(reporting_sql.REQUEST_METRICS, tiny.data_dir).to_pylist()
    ((technology_count, category_count),) = rows(
        summarize_catalogue(tiny.mart_technology)
    )
    summary = (technology_count, category_count, 0, 0, 0, 0, *metrics.values())
    assert rows(store.read(reporting.SUMMARY_FILE)) == [tuple(map(str, summary))]
    assert (
        tuple(read_manifest(store)[reporting.SUMMARY_FILE]["header"]) == SUMMARY_HEADERS
    )
    detail = rows(
        reporting.read_snapshot_records(store).filter(
            col("file_name") == reporting.DETAIL_FILE
        )
    )
    assert all(text.startswith(f"{number},") for _, number, text in detail)
    assert (
        store.read(reporting.DETAIL_FILE).count()
        == store.marks["synced_requests"]
        == metrics["ai_requests"]
    )
    grounded = store.read(reporting.GROUNDED_FILE).toDF(
        "technology_id", "technology_name", "grounded_request_count"
    )
    assert_matches_sql(
        grounded,
        f"SELECT COLUMNS(*)::VARCHAR FROM ({requests_sql.GROUNDED_REQUESTS_BY_TECHNOLOGY})",
        tiny,
    )
    assert feed(job, ask_log=tiny.ask_log).tables == store.tables


def test_session_stream_matches_batch(tiny, replay):
    store = replay(conversations.session_stream, "ask_log")
    assert_matches_sql(
        conversation_jobs.read_sessions(store), conversations_sql.UPSERT_SESSIONS, tiny
    )


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_keyed_state_emits_only_updated_sessions_and_recovers_from_crash(
    spark, feed, monkeypatch, crash_after_commit
):
    emitted = []

    def flaky_store_sessions(store, sessions, marks):
        emitted.append(rows(sessions, "session_id", "user_id", "created_at"))
        if len(emitted) != 2 or crash_after_commit:
            conversation_jobs.store_sessions(store, sessions, marks)
        if len(emitted) == 2:
            raise OSError("the application is lost")

    def process_batch(*records):
        return feed(
            conversations.session_stream, ask_log=table(spark, "ask_log", *records)
        )

    monkeypatch.setattr(conversations, "store_sessions", flaky_store_sessions)
    process_batch({"user_id": "Lee"}, {"session_id": "s2"})
    with pytest.raises(StreamingQueryException):
        process_batch({"user_id": "Kim", "requested_at": at(days=1)})
    process_batch()
    store = process_batch({"user_id": "Late", "requested_at": at(days=-900)})
    assert emitted[1] == [("s1", "Kim", at())] and emitted[-1] == [
        ("s1", "Kim", at(days=-900))
    ]
    assert rows(conversation_jobs.read_sessions(store)) == [
        ("s1", "Kim", "unknown", at(days=-900), at(days=1)),
        ("s2", "anonymous", "unknown", at(), at()),
    ]


def test_streamed_messages_and_feedback_match_batch(tiny, replay):
    store = replay(conversations.conversation_stream, "ask_log", "feedback_log")
    messages = store.read(conversation_jobs.MESSAGES).drop("message_id", "created_date")
    feedback = store.read(conversation_jobs.FEEDBACK).union(
        store.read(conversation_jobs.REFUSED_FEEDBACK)
    )
    assert_matches_sql(messages, conversations_sql.PERSIST_CONVERSATIONS, tiny)
    assert_matches_sql(
        feedback.drop("created_date"), conversations_sql.VALIDATE_FEEDBACK, tiny
    )


def test_unmatched_feedback_is_buffered_across_restarts(tiny, feed, replay):
    initial_store = feed(
        conversations.feedback_match_stream,
        ask_log=tiny.ask_log.limit(0),
        feedback_log=tiny.feedback_log.limit(30),
    )
    assert (
        conversations.read_pending_feedback(initial_store).count() > 0
        and initial_store.rows(conversations.PAIRS) == 0
    )
    store = replay(conversations.feedback_match_stream, "ask_log", "feedback_log")
    feedback = filter_accepted_feedback(tiny.feedback_log).distinct()
    expected = feedback_pairs(
        feedback,
        deduplicate_requests(tiny.ask_log, "requested_at", "model_name", "latency_ms"),
    )
    assert rows(store.read(conversations.PAIRS)) == rows(expected)
    assert (
        conversations.read_pending_feedback(store).count()
        + store.rows(conversations.PAIRS)
        == feedback.count()
    )


def test_late_feedback_is_matched_from_state_without_table_lookup(spark, store, feed):
    def process_batch(
        num_shards: int, request_ids: list[str], **feedback_to_request: str
    ):
        ask_log = table_from_columns(spark, "ask_log", request_id=request_ids)
        feedback_log = table_from_columns(
            spark,
            "feedback_log",
            feedback_id=feedback_to_request,
            interaction_id=feedback_to_request.values(),
        )
        return feed(
            partial(conversations.feedback_match_stream, lanes=num_shards),
            ask_log=ask_log,
            feedback_log=feedback_log,
        )

    process_batch(2, ["r1"], first="r1", early="r2")
    with recorded_plans() as plans:
        result_store = process_batch(
            9, ["r1", "r2"], first="r1", **{f"late{n}": "r1" for n in range(30)}
        )
    assert values(result_store.read(conversations.PAIRS), "request_id") == [
        "r1"
    ] * 31 + ["r2"]
    assert not [plan for plan in plans if "Join" in plan or conversations.PAIRS in plan]


def test_edges_are_deduplicated_across_batches(spark, store, feed):
    technologies = table_from_columns(
        spark, "mart_technology", technology_name=["aaa", "bbb", "ccc"]
    )
    store.commit(
        {
            RELATIONS: table(
                spark,
                "mart_relation",
                {"source_technology_id": "T1", "target_technology_id": "T2"},
            )
        }
    )
    job = partial(
        bronze.relation_stream,
        technologies=technologies,
        aliases=table(spark, "technology_alias"),
    )
    for flows in (["aaa → bbb → ccc", "aaa"], ["bbb → ccc → aaa"]):
        mart = feed(
            job,
            bronze_relation=table_from_columns(
                spark, "bronze_relation", flow_fragment_raw=flows
            ),
        )
    edges = rows(
        mart.read(RELATIONS),
        "relation_key",
        "source_technology_id",
        "target_technology_id",
    )
    assert edges == [(1, "T1", "T2"), (2, "T2", "T3"), (3, "T3", "T1")]
    assert values(mart.read("unresolved_fragments"), "reason") == [
        "NO_EXPLICIT_DIRECTION"
    ]


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_claims_are_counted_exactly_once_after_crash(
    spark, store, tmp_path, monkeypatch, crash_after_commit
):
    bronze_dir = str(tmp_path / "bronze")

    def ingest_names(ingest_date, *names):
        landing = TableStore(spark, str(tmp_path / "landing"), "csv")
        landing.commit(
            {
                "technology": table_from_columns(
                    spark, "bronze_technology", technology_raw=names
                ).drop("ingest_date")
            }
        )
        ingest(spark, landing.root, bronze_dir, ingest_date, ["technology"])

    def run_stream():
        bronze.claim_stream(
            store, stream_deliveries(spark, bronze_dir, "technology")
        ).awaitTermination()

    def crashing_commit(**changes):
        if crash_after_commit:
            TableStore.commit(store, **changes)
        raise OSError("the application is lost")

    ingest_names(DAY.replace(day=9), "Qel", "QEL!")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "commit", crashing_commit)
        run_stream()
    for _ in range(2):
        ingest_names(DAY, "qel", " ")
        run_stream()
    claims_df = spark.read.parquet(*store.paths(bronze.CLAIMS))
    actual = rows(
        claims_df,
        "name_key",
        "first_ingest_date",
        day("last_ingest_date"),
        "delivered_rows",
    )
    assert actual == [("qel", DAY, 9, 3)]


def test_stream_with_trigger_interval_stays_active(spark, store, tmp_path):
    source_dir = Path(tmp_path, "inbox")
    source_dir.mkdir()
    query = conversations.session_stream(
        store, stream_table(spark, "ask_log", str(source_dir)), "100 milliseconds"
    )
    try:
        table(spark, "ask_log", {}).write.mode("append").parquet(str(source_dir))
        query.processAllAvailable()
        assert query.isActive and values(
            conversation_jobs.read_sessions(store), "session_id"
        ) == ["s1"]
    finally:
        query.stop()
