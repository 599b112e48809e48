"""A directory of plain Spark tables with atomic multi-table commits.

Spark's file writers are not atomic for overwrites or across tables. Every write therefore goes to a
new folder, ``<root>/<table>/<version>-<suffix>/``, and a small commit record in ``<root>/_commits``
then lists the folders added and dropped. If a job fails midway, readers still see the previous
version. The current folders hold exactly a table's rows, and data files are never modified or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, substring_index
from pyspark.sql.types import StructType

from lorelake.errors import require
from lorelake.session import run_concurrently
from lorelake.sources.inline import empty_table
from lorelake.storage import catalog
from lorelake.storage.files import FileSystem
from lorelake.storage.formats import FORMATS
from lorelake.storage.scratch import scratch_path

CommitMetadata = Mapping[str, Any]

COMMITS = "_commits"
# Checkpoint the full state every N versions so that opening a store replays few commit records.
SUMMARY_INTERVAL = 100

_CATALOG_SCHEMA = "catalog_schema"
_PARTITION = "partition"
_NO_VALUE = "none"


@dataclass(frozen=True)
class PartitionedWrite:
    """Rows to write, partitioned into one folder per value of the SQL expression ``by`` (a date or bucket number).

    On append, the rows replace the folders in ``replacing``. If ``order`` is set, each folder's files are
    range-partitioned and sorted by it, so that lookups can skip most files using Parquet statistics.
    Set ``in_place`` to skip the shuffle when each input file already holds a single partition value.
    """

    rows: DataFrame
    by: str | None
    replacing: Collection[str] = ()
    order: Sequence[str] = ()
    in_place: bool = False


Changes = Mapping[str, DataFrame | PartitionedWrite | list[PartitionedWrite]]


@dataclass
class Snapshot:
    """A store's tables and key-value commit metadata (``marks``) at one version."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(
        self, name: str, partitions: Collection[str] | None = None, since: int = 0
    ) -> list[str]:
        """List a table's folders that may hold ``partitions`` and were added after version ``since``, oldest first."""
        folders = self.tables[name]["folders"] if name in self else []
        if partitions is not None:
            selected = {"", *partitions}
            folders = [folder for folder in folders if partition_of(folder) in selected]
        return [
            folder
            for folder in folders
            if not since or _load_id(name, folder) > f"v{since + 1:08d}"
        ]

    def paths(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the full paths of a table's :meth:`folders`, for use by external tools."""
        return list(map(self._path, self.folders(name, partitions)))

    def rows(self, name: str) -> int:
        """Return the row count recorded at write time, or 0 if the table doesn't exist."""
        return self.tables.get(name, {}).get("rows", 0)

    def last_key(self, name: str) -> int:
        """Return the high-water mark of a table's leading bigint key without a scan, or 0 if there is none."""
        return self.tables.get(name, {}).get("last_key") or 0

    def partitioning(self, name: str) -> str | None:
        """Return a table's partition expression, if any."""
        return self.tables.get(name, {}).get("by")

    def clusters(self, name: str) -> Sequence | None:
        """Return the ``bucketBy`` arguments that a table is written with, if any."""
        return self.tables.get(name, {}).get("clusters")

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str, default: StructType | None = None) -> DataFrame:
        """Read a table. If a ``default`` schema is given, a missing table reads as an empty DataFrame."""
        return self.scan(name, self.folders(name), default)

    def scan(
        self, name: str, folders: Collection[str], default: StructType | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but scan only the given folders."""
        require(name in self or default is not None, f"{self.root} has no table {name}")
        if not folders:
            return empty_table(
                self.spark, self.schema(name) if name in self else default
            )
        reader = FORMATS[self.tables[name]["format"]].reader(
            self.spark, self.schema(name)
        )
        return reader.load(list(map(self._path, folders)))

    def read_present(
        self, *names: str, partitions: Collection[str] | None = None
    ) -> list[DataFrame]:
        """Read the named tables, skipping missing or empty ones and pruning to ``partitions`` if given."""
        folders_by_table = {
            name: self.folders(name, partitions) for name in names if self.rows(name)
        }
        return [
            self.scan(name, folders)
            for name, folders in folders_by_table.items()
            if folders
        ]

    def added_since(self, baseline: "Snapshot", name: str) -> DataFrame:
        """Scan only the folders added to a table after the ``baseline`` snapshot."""
        return self.scan(name, self.folders(name, since=baseline.version))

    def at(self, version: int) -> "Snapshot":
        """Return a snapshot of this store at the given version (time travel)."""
        fs = FileSystem(self.spark, self.root)
        base = self if self.version <= version else Snapshot(self.spark, self.root)
        state = Snapshot(self.spark, self.root, base.version, base.tables, base.marks)
        for checkpoint in range(
            version - version % SUMMARY_INTERVAL, state.version, -SUMMARY_INTERVAL
        ):
            if fs.exists(self._summary_path(checkpoint)):
                state = Snapshot(
                    self.spark,
                    self.root,
                    checkpoint,
                    **json.loads(fs.read_text(self._summary_path(checkpoint))),
                )
                break
        while state.version < version:
            state._apply(json.loads(fs.read_text(self._record_path(state.version + 1))))
        return state

    def _apply(self, record: dict) -> None:
        tables = dict(self.tables)
        for name, change in record["tables"].items():
            dropped = set(change["dropped"])
            retained = [
                folder for folder in self.folders(name) if folder not in dropped
            ]
            tables[name] = change["table"] | {"folders": retained + change["added"]}
        self.version, self.tables, self.marks = (
            record["version"],
            tables,
            self.marks | record["marks"],
        )

    def _path(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _record_path(self, version: int) -> str:
        return f"{self.root}/{COMMITS}/{version:08d}.json"

    def _summary_path(self, version: int) -> str:
        return f"{self.root}/_summaries/{version:08d}.json"


class TableStore(Snapshot):
    """The latest, writable snapshot under ``root``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if not (root or "").strip():
            raise ValueError("a table location must not be empty")
        super().__init__(spark, root.rstrip("/"))
        self.file_format = file_format
        self._files = FileSystem(spark, self.root)
        self._announced = 0
        self.refresh()

    def refresh(self) -> None:
        """Advance to the latest committed version."""
        version, stride = self.version, 1
        while stride:
            if self._files.exists(self._record_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self.version:
            latest = self.at(version)
            self.version, self.tables, self.marks = version, latest.tables, latest.marks

    def commit(
        self,
        replace: Changes | None = None,
        append: Changes | None = None,
        *,
        marks: CommitMetadata | None = None,
        formats: Mapping[str, str] | None = None,
        clusters: Mapping[str, Sequence] | None = None,
        audit: Callable[[Snapshot], None] | None = None,
    ) -> None:
        """Write the given tables, then publish them atomically with ``marks``.

        ``formats`` overrides the store's file format per table. ``clusters`` sets a table's ``bucketBy``
        arguments for this and future writes. ``audit`` receives the staged snapshot before it is visible to
        readers, and can abort the commit by raising.
        """
        append = append or {}
        formats = formats or {}
        clusters = clusters or {}
        write_tasks = {}
        for name, data in {**(replace or {}), **append}.items():
            is_append = name in append and name in self
            layout = {
                "format": (
                    self.tables[name]["format"]
                    if is_append
                    else formats.get(name, self.file_format)
                ),
                "clusters": clusters.get(name, self.clusters(name)),
            }
            data = PartitionedWrite(data, None) if isinstance(data, DataFrame) else data
            if writes := [data] if isinstance(data, PartitionedWrite) else data:
                write_tasks[name] = partial(
                    self._extend if is_append else self._create, name, writes, layout
                )
        staged_tables = dict(
            zip(write_tasks, run_concurrently(self.spark, *write_tasks.values()))
        )
        marks = dict(marks or {})
        if audit:
            audit(
                Snapshot(
                    self.spark,
                    self.root,
                    self.version + 1,
                    self.tables | staged_tables,
                    self.marks | marks,
                )
            )
        self._publish(staged_tables, marks)

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet files as a table without moving or rewriting them."""
        require(
            _CATALOG_SCHEMA not in self.marks,
            "tables are adopted before a store is published in a catalog",
        )
        df = self.spark.read.parquet(path)
        (folder,) = FileSystem(self.spark, path).glob(path)
        table = {
            "format": "parquet",
            "schema": df.schema.jsonValue(),
            "by": None,
            "order": [],
            "folders": [folder],
        }
        self._publish(
            {name: table | df.agg(*_write_metric_columns(df)).first().asDict()}, {}
        )

    def show_in_catalog(self, schema: str) -> None:
        """Register the Parquet tables in a catalog schema and keep them in sync on every later commit.

        A partition must be a flat folder, so adopted single files and nested folders are copied first.
        """
        self._announced = 0
        if self.marks.get(_CATALOG_SCHEMA) != schema:
            require(
                not catalog.published_version(self.spark, schema),
                f"{schema} already shows another store",
            )
            copies = {
                name: PartitionedWrite(
                    self.scan(name, [folder]), self.partitioning(name), [folder]
                )
                for name in self.tables
                for folder in self.folders(name)
                if ":/" in folder
                and not FileSystem(self.spark, folder).is_plain_folder(folder)
            }
            self.commit(append=copies, marks={_CATALOG_SCHEMA: schema})
        self._announce()

    def through_catalog(self, name: str) -> DataFrame:
        """Read a table through the catalog, which, unlike a file scan, exposes its bucketing to Spark."""
        self._announce()
        return self.spark.sql(
            f"SELECT * FROM {catalog.published_rows_sql(self._catalog_schema(), name)}"
        )

    def superseded(self) -> list[str]:
        """List the folders that the current version doesn't reference, for cleanup by a retention policy."""
        current = {
            folder.split(f"/{_PARTITION}=")[0]
            for table in self.tables.values()
            for folder in table["folders"]
        }
        return [
            path
            for name in self.tables
            for path in self._files.glob(f"{self.root}/{name}/v*-*")
            if f"{name}/{path.rpartition('/')[2]}" not in current
        ]

    def _create(self, name: str, writes: list[PartitionedWrite], layout: dict) -> dict:
        """Write new folders and return table metadata covering only those folders."""
        results = run_concurrently(
            self.spark, *(partial(self._write, name, write, layout) for write in writes)
        )
        non_empty = [result for result in results if result["rows"]] or results[:1]
        return layout | {
            "schema": writes[0].rows.schema.jsonValue(),
            "by": writes[0].by,
            "order": list(writes[0].order),
            "folders": [folder for result in non_empty for folder in result["folders"]],
            "rows": sum(result["rows"] for result in non_empty),
            "last_key": max(
                {result["last_key"] for result in non_empty} - {None}, default=None
            ),
        }

    def _extend(self, name: str, writes: list[PartitionedWrite], layout: dict) -> dict:
        table = self.tables[name]
        dropped = {folder for write in writes for folder in write.replacing}
        retained = [folder for folder in table["folders"] if folder not in dropped]
        if len(retained) + len(dropped) != len(table["folders"]):
            raise ValueError(
                f"{name} doesn't have all of the folders {sorted(dropped)}"
            )
        for write in writes:
            if (actual := write.rows.schema.simpleString()) != (
                expected := self.schema(name).simpleString()
            ):
                raise ValueError(f"{name} is {expected}, not {actual}")
            if retained and table["by"] not in (None, write.by):
                raise ValueError(f"{name} isn't partitioned by {write.by}")

        count_tasks = [self.scan(name, dropped).count] if retained and dropped else []
        added, *dropped_counts = run_concurrently(
            self.spark, partial(self._create, name, writes, layout), *count_tasks
        )
        retained_row_count = table["rows"] - sum(dropped_counts) if retained else 0
        return added | {
            "folders": (
                (retained if retained_row_count else []) + added["folders"]
                if added["rows"]
                else retained
            ),
            "rows": retained_row_count + added["rows"],
            "last_key": max(
                {table["last_key"], added["last_key"]} - {None}, default=None
            ),
        }

    def _write(self, name: str, write: PartitionedWrite, layout: dict) -> dict:
        folder = f"{name}/v{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        df = write.rows
        metric_cols = _write_metric_columns(write.rows)
        partition_cols = []
        observation = Observation()
        if write.by:
            df = df.withColumn(_PARTITION, partition_value(write.by))
            partition_cols = [_PARTITION]
            metric_cols.append(collect_set(_PARTITION).alias("values"))
        if layout["clusters"]:
            df = df.repartition(*layout["clusters"])
        elif write.order:
            df = df.repartitionByRange(*partition_cols, *map(expr, write.order))
        elif write.by and not write.in_place:
            df = df.hint("rebalance", _PARTITION)
        df = df.observe(observation, *metric_cols)
        if write.order:
            df = df.sortWithinPartitions(*partition_cols, *map(expr, write.order))

        writer = FORMATS[layout["format"]].writer(df)
        if layout["clusters"]:
            # Spark only supports bucketed writes to named tables. The table is external, so dropping it keeps the files.
            staging_table = catalog.quoted(
                self._catalog_schema(), f"loading_{uuid.uuid4().hex}"
            )
            writer = writer.bucketBy(*layout["clusters"]).sortBy(
                *layout["clusters"][1:]
            )
            writer.saveAsTable(
                staging_table,
                partitionBy=partition_cols or None,
                path=self._files.absolute(self._path(folder)),
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            writer.save(self._path(folder), partitionBy=partition_cols or None)
        metrics = dict(observation.get)
        folders = (
            [
                f"{folder}/{_PARTITION}={value}"
                for value in sorted(metrics.pop("values"))
            ]
            if write.by
            else [folder]
        )
        return metrics | {"folders": folders}

    def _publish(self, staged_tables: dict[str, dict], marks: dict[str, Any]) -> None:
        record = {"version": self.version + 1, "tables": {}, "marks": marks}
        for name, table in staged_tables.items():
            old_folders, new_folders = set(self.folders(name)), table["folders"]
            record["tables"][name] = {
                "table": {
                    key: value for key, value in table.items() if key != "folders"
                },
                "added": [
                    folder for folder in new_folders if folder not in old_folders
                ],
                "dropped": sorted(old_folders.difference(new_folders)),
            }
        self._files.create_text(self._record_path(self.version + 1), json.dumps(record))
        self._apply(record)
        if self.version % SUMMARY_INTERVAL == 0:
            summary = json.dumps({"tables": self.tables, "marks": self.marks})
            self._files.create_text(self._summary_path(self.version), summary)
        if _CATALOG_SCHEMA in self.marks:
            self._announce()

    def _catalog_schema(self) -> str:
        require(
            _CATALOG_SCHEMA in self.marks, f"{self.root} isn't published in a catalog"
        )
        if not self._announced:
            catalog.create_schema(self.spark, self.marks[_CATALOG_SCHEMA])
        return self.marks[_CATALOG_SCHEMA]

    def _announce(self) -> None:
        """Sync the catalog to this version, replaying any update that another writer may have left incomplete."""
        if self._announced == self.version:
            return
        schema = self._catalog_schema()
        changed_folders = {}
        if start_version := (
            self._announced + 1
            if self._announced
            else catalog.published_version(self.spark, schema)
        ):
            for version in range(start_version, self.version + 1):
                for name, change in json.loads(
                    self._files.read_text(self._record_path(version))
                )["tables"].items():
                    changed_folders.setdefault(name, set()).update(
                        change["added"], change["dropped"]
                    )
        else:
            changed_folders = {name: set(self.folders(name)) for name in self.tables}

        to_drop = []
        for name, folders in changed_folders.items():
            if self.tables[name]["format"] == "parquet":
                table = self._external_table(schema, name)
                current = set(self.folders(name))
                table.add(
                    self._catalog_partitions(
                        name, current if table.create() else current & folders
                    )
                )
                to_drop.append(
                    (table, self._catalog_partitions(name, folders - current))
                )
        catalog.switch_to(
            self.spark,
            schema,
            self.version,
            (p for _, partitions in to_drop for p in partitions),
        )
        for table, partitions in to_drop:
            table.drop(partitions)
        self._announced = self.version

    def _external_table(self, schema: str, name: str) -> catalog.ExternalTable:
        table_schema = self.schema(name)
        partition_by = self.partitioning(name)
        partition_by = (
            partition_by
            if partition_by in table_schema.names
            and all(map(partition_of, self.folders(name)))
            else None
        )
        location = self._files.absolute(self._path(name))
        layout = (location, table_schema, partition_by, self.clusters(name))
        return catalog.ExternalTable(self.spark, catalog.quoted(schema, name), *layout)

    def _catalog_partitions(
        self, name: str, folders: set[str]
    ) -> list[catalog.Partition]:
        root = self._files.absolute(self.root)
        return [
            catalog.Partition(
                _load_id(name, folder),
                (
                    None
                    if partition_of(folder) in ("", _NO_VALUE)
                    else partition_of(folder)
                ),
                folder if ":/" in folder else f"{root}/{folder}",
            )
            for folder in sorted(folders)
        ]


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty temporary store that lasts for the lifetime of the application."""
    return TableStore(spark, scratch_path(spark, label))


def partition_value(by: str) -> Column:
    """Return a row's partition value as a string. Nulls get a placeholder so that their folder is tracked too."""
    return expr(f"coalesce(string({by}), '{_NO_VALUE}')")


def partition_of(folder: str) -> str:
    """Return a folder's partition value, or an empty string if it may hold rows of any partition."""
    return folder.partition(f"/{_PARTITION}=")[2]


def row_partition_folder() -> Column:
    """Return each row's source folder in a scan of a partitioned table."""
    return substring_index(substring_index("_metadata.file_path", "/", -4), "/", 3)


def _load_id(name: str, folder: str) -> str:
    """Return a folder's ID in the catalog. IDs sort by version, with adopted folders first."""
    return (
        f"adopted-{name}"
        if ":/" in folder
        else folder.removeprefix(f"{name}/").replace(f"/{_PARTITION}=", "-")
    )


def _write_metric_columns(rows: DataFrame) -> list[Column]:
    key = (
        col(rows.columns[0])
        if rows.dtypes[0][1] == "bigint"
        else lit(None).cast("bigint")
    )
    return [count("*").alias("rows"), F.max(key).alias("last_key")]
