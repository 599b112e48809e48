"""Register stored tables in the Spark catalog so that any session sharing it can query them.

Each is an external Parquet table with one catalog partition per directory. A load adds partitions without
changing table definitions, the catalog prunes by date, and directories are immutable, so no refresh is needed.

The catalog has no multi-table transactions, so a load first adds its partitions to all tables, then updates
the single-row ``published_version`` view, and only then drops the superseded partitions. Queries that use
:func:`published_rows_sql` switch to the new version atomically across all tables.
"""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lorelake.errors import require

LOAD_ID = "load_id"

_VERSION = "published_version"
_PARTITIONS_PER_STATEMENT = 500


class Partition(NamedTuple):
    """A partition directory: its unique, version-prefixed load ID, partition column value and URI."""

    load_id: str
    value: str | None
    location: str


@dataclass(frozen=True)
class ExternalTable:
    """A table partitioned by ``load_id`` and an optional ``by`` column. ``clusters`` holds ``bucketBy`` arguments."""

    spark: SparkSession
    name: str
    location: str
    columns: StructType
    by: str | None
    clusters: Sequence | None

    def create(self) -> bool:
        """Create the table if missing or outdated and return whether it was created. Never replace another owner's table."""
        partition_cols = ", ".join(map(quoted, filter(None, (self.by, LOAD_ID))))
        ddl = f"({self.columns.toNullable().toDDL()}, {LOAD_ID} STRING) USING parquet PARTITIONED BY ({partition_cols})"
        if self.clusters:
            num_buckets = self.clusters[0]
            bucket_cols = ", ".join(map(quoted, self.clusters[1:]))
            ddl += f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS"
        expected_properties = {
            "lorelake.place": _digest(self.location),
            "lorelake.layout": _digest(ddl),
        }

        if self.spark.catalog.tableExists(self.name):
            existing_properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            if expected_properties.items() <= existing_properties.items():
                return False
            require(
                existing_properties.get("lorelake.place")
                == expected_properties["lorelake.place"],
                f"{self.name} isn't this store's table",
            )
            self.spark.sql(f"DROP TABLE {self.name}")
        properties_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in expected_properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} {ddl} LOCATION {sql_literal(self.location)} TBLPROPERTIES ({properties_sql})"
        )
        return True

    def add(self, partitions: Iterable[Partition]) -> None:
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            partition_clauses = " ".join(
                f"{self._spec(partition)} LOCATION {sql_literal(partition.location)}"
                for partition in batch
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._spec, batch))}"
            )

    def _spec(self, partition: Partition) -> str:
        column_spec = (
            f"{quoted(self.by)} = {sql_literal(partition.value)}, " if self.by else ""
        )
        return f"PARTITION ({column_spec}{LOAD_ID} = {sql_literal(partition.load_id)})"


def quoted(*parts: str) -> str:
    """Build a backtick-quoted SQL identifier from one or more name parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or ``NULL`` for ``None``."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def create_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")


def create_or_alter_view(
    spark: SparkSession, schema: str, name: str, query: str
) -> None:
    """Create a persistent view or alter it in place, since replacing it would briefly drop it."""
    view = quoted(schema, name)
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def published_version(spark: SparkSession, schema: str) -> int:
    """Return the store version currently published in ``schema``, or 0 if there is none."""
    view = quoted(schema, _VERSION)
    return spark.table(view).first().version if spark.catalog.tableExists(view) else 0


def switch_to(
    spark: SparkSession, schema: str, version: int, retired: Iterable[Partition]
) -> None:
    """Publish partitions up to ``version``, excluding the ``retired`` ones, which are about to be dropped."""
    retired_ids_sql = f"CAST(array({', '.join(sql_literal(partition.load_id) for partition in retired)}) AS ARRAY<STRING>)"
    select_list = f"{version}L AS version, 'v{version + 1:08d}' AS upcoming, {retired_ids_sql} AS retired"
    create_or_alter_view(spark, schema, _VERSION, f"SELECT {select_list}")


def published_rows_sql(schema: str, name: str) -> str:
    """Return a subquery that selects a table's rows as of the published version."""
    version_view = quoted(schema, _VERSION)
    return f"""(
        SELECT * EXCEPT ({LOAD_ID}) FROM {quoted(schema, name)}
        WHERE {LOAD_ID} < (SELECT upcoming FROM {version_view})
          AND NOT array_contains((SELECT retired FROM {version_view}), {LOAD_ID}))"""


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
