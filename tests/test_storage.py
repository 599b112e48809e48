import itertools
import json
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import raise_error

from lorelake.errors import ConcurrentWriteError, GateError, require
from lorelake.schemas import schema
from lorelake.session import run_concurrently
from lorelake.sources.inline import inline_table
from lorelake.sources.jdbc import Warehouse
from lorelake.sources.lake import query_files
from lorelake.storage.manifest import write_manifest
from lorelake.storage.scratch import scratch_path, scratch_scope, shared_scratch_dir
from lorelake.storage.store import PartitionedWrite, TableStore
from tests.helpers import rows, values


def test_tables_and_marks_persist_after_reopening(spark, store):
    store.commit({"a": spark.range(2)}, {"b": spark.range(1)}, marks={"run": 1})
    store.commit({"a": spark.range(5, 6).toDF("renamed")}, {"b": spark.range(1, 3)})
    reopened = TableStore(spark, store.root)
    assert values(reopened.read("a"), "renamed") == [5]
    assert (values(reopened.read("b"), "id"), reopened.rows("b"), reopened.marks) == (
        [0, 1, 2],
        3,
        {"run": 1},
    )


def test_high_water_mark_tracks_adopted_and_appended_data(spark, store, tmp_path):
    spark.range(5, 50, 20).write.parquet(str(tmp_path / "existing"))
    assert store.last_key("a") == 0
    store.adopt("a", str(tmp_path / "existing"))
    for batch, last_key in (
        (spark.range(0), 45),
        (spark.range(1), 45),
        (spark.range(60, 61), 60),
    ):
        store.commit(append={"a": batch})
        assert store.last_key("a") == last_key
    assert values(store.read("a"), "id") == [0, 5, 25, 45, 60]


def test_failed_write_or_audit_aborts_commit(spark, store):
    store.commit(append={"a": spark.range(1)})
    with pytest.raises(Exception, match="lost"):
        store.commit(
            append={
                "a": spark.range(3),
                "b": spark.range(1).filter(raise_error("lost").isNull()),
            }
        )
    with pytest.raises(GateError):
        store.commit(
            append={"a": spark.range(3)},
            audit=lambda staged: require(staged.read("a").count() == 1, "grew"),
        )
    assert [
        (reader.rows("a"), "b" in reader)
        for reader in (store, TableStore(spark, store.root))
    ] == [(1, False)] * 2


def test_overwritten_version_stays_readable_and_is_listed_as_superseded(spark, store):
    store.commit({"a": spark.range(2)})
    old_df, (old_path,) = store.read("a"), store.paths("a")
    store.commit({"a": old_df.filter("id > 0")})
    assert old_df.count() == 2 and store.superseded() == [f"file:{old_path}"]


def test_concurrent_write_is_rejected(spark, store):
    TableStore(spark, store.root).commit(marks={"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        store.commit(marks={"by": "second"})
    store.refresh()
    assert store.marks == {"by": "first"}


def test_append_rejects_schema_mismatch(spark, store):
    store.commit({"a": spark.range(1)})
    with pytest.raises(ValueError, match="struct<id:bigint>"):
        store.commit(append={"a": spark.range(1).toDF("other")})


def test_manifest_preserves_append_order(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "csv")
    for n in range(30):
        store.commit(append={"keys": spark.range(n * n, (n + 1) ** 2, numPartitions=2)})
        write_manifest(store)
    output = json.loads((tmp_path / "manifest.json").read_text())["outputs"]["keys"]
    keys = [
        int(line)
        for part in output["files"]
        for line in (tmp_path / part).read_text().splitlines()[1:]
    ]
    assert keys == list(range(900)) and (output["header"], output["records"]) == (
        ["id"],
        900,
    )


def test_rows_with_null_partition_value_are_preserved(spark, store):
    store.commit({"a": PartitionedWrite(spark.range(2), "nullif(id, 0)")})
    assert values(store.read("a"), "id") == [0, 1]


def test_partitions_are_read_and_overwritten_independently(spark, store):
    store.commit(append={"a": PartitionedWrite(spark.range(9), "id % 3")})
    unchanged_paths = store.paths("a", ["0"])
    store.commit(
        append={
            "a": PartitionedWrite(
                spark.range(10, 11), "id % 3", store.folders("a", ["1", "2"])
            )
        }
    )
    assert (
        values(spark.read.parquet(*store.paths("a")), "id") == [0, 3, 6, 10]
        and store.rows("a") == 4
    )
    assert (
        store.paths("a", ["0"]) == unchanged_paths
        and store.read_present("a", partitions=["2"]) == []
    )
    with pytest.raises(ValueError, match="isn't partitioned by"):
        store.commit(append={"a": spark.range(1)})


@pytest.mark.parametrize("file_format", ["csv", "quoted_csv", "jsonl", "orc"])
def test_special_characters_round_trip_in_each_format(spark, tmp_path, file_format):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(' ,"\\\r\n#가\t', repeat=size)
    ]
    records = [*((text, text) for text in texts), (None, None)]
    df = inline_table(spark, records, schema("a", "b"))
    store = TableStore(spark, str(tmp_path), file_format)
    store.commit({"texts": df})
    assert rows(store.read("texts")) == rows(df)


def test_scratch_scope_deletes_only_its_own_paths(spark):
    def write_scratch_data() -> Path:
        path = scratch_path(spark, "test")
        spark.range(1).write.parquet(path)
        return Path(path.removeprefix("file:"))

    unscoped_path = write_scratch_data()
    with scratch_scope(spark):
        scoped_paths = run_concurrently(spark, write_scratch_data, write_scratch_data)
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_shared_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_scratch_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert shared_scratch_dir(cluster_session) == "hdfs:///shared"


def test_query_files_leaves_no_catalog_entry(spark, tiny):
    tables_before = spark.catalog.listTables()
    sql = "SELECT count(*) AS n FROM {rules} WHERE layer_code RLIKE '^[0-9]{2}$'"
    count_df = query_files(spark, sql, rules=tiny.path("layer_rules"))
    assert (
        values(count_df, "n") == [tiny.layer_rules.count()]
        and spark.catalog.listTables() == tables_before
    )


def test_warehouse_uses_parallel_jdbc_reads_and_writes():
    warehouse = Warehouse("jdbc:example", connections=4)
    session = MagicMock()
    df = MagicMock()
    session.read.jdbc.return_value.first.return_value = (10, 99)
    warehouse.read(session, "facts", "request_key")
    partition_options = {
        "column": "request_key",
        "lowerBound": 10,
        "upperBound": 100,
        "numPartitions": 4,
    }
    session.read.jdbc.assert_called_with(
        "jdbc:example", "facts", **partition_options, properties={}
    )
    warehouse.overwrite({"facts": df})
    df.write.options.assert_called_with(
        truncate=True, batchsize=10_000, numPartitions=4
    )
    df.write.options.return_value.jdbc.assert_called_with(
        "jdbc:example", "facts", mode="overwrite", properties={}
    )
