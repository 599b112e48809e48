"""Tests that incremental load I/O scales with batch size, not table size. All chat turns are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from lorelake.operators.grounding import build_guard_terms
from lorelake.operators.increments import KeyedTable
from lorelake.plans import conversations, requests
from lorelake.storage import store as storage
from lorelake.storage import upkeep
from lorelake.storage.store import PartitionedWrite, TableStore, partition_of
from tests.helpers import (
    at,
    table_from_columns,
    hit,
    get_executed_plan,
    rows,
    table,
    values,
)

COUNTS_TABLE = KeyedTable("counts", ["key"])


def add(store, keys: range, amount: int = 1) -> int:
    """Increment the counts for the given keys and return the number of rows written. Key 0 maps to null."""
    snapshot = store.at(store.version)
    changes_df = store.spark.range(keys.start, keys.stop).selectExpr(
        "nullif(id, 0) AS key", f"{amount}L AS n"
    )
    store.commit(
        append={COUNTS_TABLE.name: COUNTS_TABLE.add_up(store, changes_df).writes}
    )
    rows_written = store.added_since(snapshot, COUNTS_TABLE.name).count()
    upkeep.optimize_tables(store)
    return rows_written


@pytest.mark.parametrize("size, buckets", [(1_000, 16), (6_000, 64)])
def test_upsert_write_volume_does_not_grow_with_table_size(
    store, monkeypatch, size, buckets
):
    monkeypatch.setattr(upkeep, "ROWS_PER_BUCKET", 100)
    add(store, range(size))
    assert len(store.folders(COUNTS_TABLE.name)) == buckets
    assert add(store, range(3)) < 3 * 120
    assert add(store, range(3)) == 3
    assert add(store, range(size, size + 50)) == 50
    assert add(store, range(1, 3), -3) <= 1
    assert rows(store.read(COUNTS_TABLE.name)) == [
        (None, 3),
        *((key, 1) for key in range(3, size + 50)),
    ]
    assert store.rows(COUNTS_TABLE.name) == size + 48


def test_repeated_appends_keep_folder_count_and_commit_size_bounded(
    spark, store, monkeypatch
):
    monkeypatch.setattr(storage, "SUMMARY_INTERVAL", 7)
    monkeypatch.setattr(upkeep, "FOLDERS_PER_PARTITION", 4)
    versions = []
    for batch_id in range(30):
        store.commit(
            append={
                "a": PartitionedWrite(spark.range(batch_id, batch_id + 1), "id % 2")
            },
            marks={f"m{batch_id}": 1},
        )
        versions.append(store.version)
        upkeep.optimize_tables(store)
        assert len(store.folders("a")) <= 8
    commit_sizes = [
        Path(store.root, "_commits", f"{version:08d}.json").stat().st_size
        for version in versions
    ]
    assert max(commit_sizes) - min(commit_sizes) < 10

    reopened = TableStore(spark, store.root)
    assert (reopened.tables, reopened.marks) == (store.tables, store.marks)
    assert [values(reopened.at(versions[n]).read("a"), "id") for n in (3, 17, 29)] == [
        [*range(n)] for n in (4, 18, 30)
    ]


def test_compaction_does_not_merge_large_folder_with_small_ones(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upkeep, "FOLDERS_PER_PARTITION", 3)
    for size in (100_000, 1, 1, 1):
        store.commit(append={"a": spark.range(size, numPartitions=1)})
    large_folder = store.folders("a")[0]
    upkeep.optimize_tables(store)
    assert (
        len(store.folders("a")) == 2
        and store.folders("a")[0] == large_folder
        and store.rows("a") == 100_003
    )


def test_reconciliation_classifies_only_new_requests_and_rewrites_only_affected_folders(
    spark, store
):
    technologies_df = table_from_columns(
        spark, "mart_technology", technology_name=["Tessark"]
    )
    terms = build_guard_terms(technologies_df, table(spark, "technology_alias"))
    guard_inputs = (
        table_from_columns(spark, "knowledge_chunks", content=["soup"]),
        terms,
    )
    log_df = table_from_columns(
        spark,
        "ask_log",
        question=["Tessark?", "Soup?", "Tessark?", "Cake?", "Tessark?", "Lost?"],
        requested_at=[at(days=day) for day in (0, 1, 1, 1, 2, 2)],
        hits=[[hit("C1", "T1")]] * 6,
    )
    requests.record_requests(
        store, log_df.filter("request_id <= 'r2'"), technologies_df
    )
    assert (
        requests.reconcile_out_of_domain(store, log_df, *guard_inputs, threshold=0.1)[
            "facts_updated"
        ]
        == 0
    )
    requests.record_requests(store, log_df, technologies_df)

    snapshot = store.at(store.version)
    partial_log_df = log_df.filter("request_id != 'r6'")
    assert requests.reconcile_out_of_domain(store, partial_log_df, *guard_inputs) == {
        "facts_updated": 1,
        "bridge_rows_deleted": 1,
    }
    for name in (requests.FACTS, requests.BRIDGE):
        assert [
            partition_of(folder)
            for folder in {*snapshot.folders(name)} - {*store.folders(name)}
        ] == ["2025-03-02"]
    verdicts = rows(store.read(requests.VERDICTS), "request_id", "in_domain")
    assert [in_domain for _, in_domain in verdicts] == [
        True,
        True,
        True,
        False,
        True,
        None,
    ]

    assert (
        requests.reconcile_out_of_domain(store, log_df, *guard_inputs, again=True)[
            "facts_updated"
        ]
        == 2
    )
    assert (
        values(store.read(requests.BRIDGE), "request_key") == [1, 3, 5]
        and store.rows(requests.VERDICTS) == 6
    )


def test_session_lookup_prunes_unrelated_partitions(spark, store):
    session_ids = [f"s{i}" for i in range(40)]
    requests_df = table_from_columns(
        spark,
        "ask_log",
        session_id=[*session_ids, "s3"],
        requested_at=[at(days=day) for day in range(41)],
    )
    feedback_df = table_from_columns(
        spark,
        "feedback_log",
        session_id=["s3", "s4"],
        interaction_id=["r4"] * 2,
        created_at=[at(days=50), at(days=3)],
    )
    conversations.store_conversations(
        store, requests_df.filter("request_id != 'r41'"), feedback_df
    )
    conversations.store_conversations(store, requests_df)
    expected = rows(conversations.read_bundles(store).filter("session_id = 's3'"))

    (bucket,) = values(
        spark.sql("SELECT 's3' AS session_id"),
        expr(store.partitioning(conversations.SESSIONS)),
    )
    session_partitions = {
        name: {str(bucket)}
        for name in (conversations.SESSIONS, conversations.SESSION_DAYS)
    }
    session_partitions |= {
        conversations.MESSAGES: {"2025-03-04", "2025-04-10"},
        conversations.FEEDBACK: {"2025-04-20"},
    }
    for name, partitions in session_partitions.items():
        for folder in {*store.paths(name)} - {*store.paths(name, partitions)}:
            for part_file in Path(folder).glob("*.parquet"):
                # Corrupt the file so that the test fails if it is read.
                part_file.write_bytes(b"not parquet")
    assert (
        len(expected) == 5
        and rows(conversations.read_bundles(store, ["s3"])) == expected
    )
    assert "EqualTo(session_id,s3)" in get_executed_plan(
        conversations.fetch_sessions(store, ["s3"])[1]
    )
    assert rows(conversations.read_bundles(store, [])) == []
