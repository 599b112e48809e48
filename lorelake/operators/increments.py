"""Incremental loads that read and write only the affected partitions of a table."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    isnull,
    lit,
    struct,
)

from lorelake.operators.frames import union_all
from lorelake.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    apply_bloom_filter,
)
from lorelake.operators.sizing import (
    get_broadcast_threshold,
    estimate_bytes,
    has_small_files,
    is_simple_scan,
    is_broadcastable,
)
from lorelake.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from lorelake.storage.store import (
    PartitionedWrite,
    Snapshot,
    row_partition_folder,
    partition_value,
)
from lorelake.storage.upkeep import get_bucket_expression


def materialize_with_partitions(
    batch: DataFrame, *partition_exprs: str
) -> tuple[DataFrame, *tuple[set[str], ...]]:
    """Materialize the batch and return it with the distinct partition values of each expression."""
    aggregates = {
        f"touched_{i}": collect_set(partition_value(expr))
        for i, expr in enumerate(partition_exprs)
    }
    batch, metrics = materialize_with_metrics(batch, **aggregates)
    return batch, *(set(metrics[name]) for name in aggregates)


def filter_new_rows(
    batch: DataFrame, store: Snapshot, tables: Sequence[str], key: str, date_column: str
) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is in none of the ``tables``. The result is cheap to re-read.

    The tables are partition-pruned, or else filtered, on ``date_column``, which a duplicate must share with its
    original. Cost therefore scales with the batch's size and lateness, not with the full history.
    """
    batch, affected_partitions = materialize_with_partitions(batch, date_column)
    is_recent = isnull(date_column) | (
        col(date_column) >= lit(min(affected_partitions, default="")).try_cast("date")
    )
    return exclude_existing_keys(
        batch,
        [
            df.filter(is_recent)
            for df in store.read_present(*tables, partitions=affected_partitions)
        ],
        key,
    )


def exclude_existing_keys(
    batch: DataFrame, existing_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is in none of the ``existing_dfs``."""
    if not existing_dfs:
        return batch
    return lookup_join(
        batch, union_all(df.select(key) for df in existing_dfs), key, "anti"
    ).select(*batch.columns)


def signed(inserts: Iterable[DataFrame], deletes: Iterable[DataFrame]) -> DataFrame:
    """Union the changes into one changelog, with a ``sign`` of 1 for inserted rows and -1 for deleted rows."""
    sides = ((1, inserts), (-1, deletes))
    return union_all(
        df.withColumn("sign", lit(sign)) for sign, dfs in sides for df in dfs
    )


@dataclass(frozen=True)
class TableChange:
    """A table's change set: the ``writes`` to append (empty for a no-op) and the inserted and deleted rows.

    ``after`` holds all resulting rows of the affected groups, including unchanged ones. Of the ``leaving`` rows,
    ``replaced`` counts those superseded by a row with the same key and ``removed`` counts the rest.
    """

    writes: list[PartitionedWrite]
    arriving: DataFrame
    leaving: DataFrame
    after: DataFrame
    replaced: int = 0
    removed: int = 0

    def signed(self) -> DataFrame:
        return signed([self.arriving], [self.leaving])


@dataclass(frozen=True)
class KeyedTable:
    """A table bucketed and looked up by its ``group`` columns, which together with ``within`` form the primary key.

    A change reads only the buckets of its groups and rewrites only the folders containing a row that actually
    changes. Updated and inserted rows go to a small folder of their own, so a frequently updated key, such as
    a live session, soon stops causing rewrites of unchanged rows. Key comparisons are null-safe.
    """

    name: str
    group: Sequence[str]
    within: Sequence[str] = ()

    def buckets(self, store: Snapshot) -> str:
        return get_bucket_expression(store, self.name, *self.group)

    def fetch(self, store: Snapshot, groups: DataFrame) -> DataFrame:
        """Return the stored rows of the given groups."""
        return self._held(store, groups).drop("_folder")

    def upsert(
        self,
        store: Snapshot,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        insert_condition: str = "true",
    ) -> TableChange:
        """Upsert ``changes``, which has one row per key. ``merge`` reduces each key's rows to at most one.

        A row with a new key may bypass ``merge``, in which case it is inserted as is if it satisfies
        ``insert_condition``. For a large load, this limits the join to roughly the groups present on both sides.
        """
        if not store.rows(self.name):
            return self._first(store, changes.filter(insert_condition))
        changes, affected_buckets = materialize_with_partitions(
            changes, self.buckets(store)
        )
        candidates = self._in_buckets(store, affected_buckets)
        direct_inserts = []
        if estimate_bytes(changes) > get_broadcast_threshold(store.spark):
            candidates = materialize(
                apply_bloom_filter(candidates, self.group, changes)
            )
            changes, unmatched = split_by_bloom_filter(changes, self.group, candidates)
            unmatched = unmatched.filter(insert_condition).select(
                *store.schema(self.name).names
            )
            direct_inserts = [] if unmatched.isEmpty() else [unmatched]
        existing = materialize(self._of_groups(candidates, changes))
        return self._revised(
            store,
            existing,
            merge(changes.unionByName(existing.drop("_folder"))),
            *direct_inserts,
        )

    def add_up(self, store: Snapshot, changes: DataFrame) -> TableChange:
        """Add signed deltas to the stored counts, deleting keys whose counts all reach zero."""
        count_columns = [
            name for name in changes.columns if name not in (*self.group, *self.within)
        ]
        any_nonzero = " OR ".join(f"{name} != 0" for name in count_columns)

        def sum_by_key(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*self.group, *self.within).agg(
                *(F.sum(name).alias(name) for name in count_columns)
            )

        return self.upsert(
            store,
            sum_by_key(changes),
            lambda rows: sum_by_key(rows).filter(any_nonzero),
            any_nonzero,
        )

    def replace(
        self, store: Snapshot, groups: DataFrame, rows: DataFrame
    ) -> TableChange:
        """Overwrite the contents of the given ``groups`` with ``rows``."""
        if not store.rows(self.name):
            return self._first(store, rows)
        return self._revised(store, self._held(store, groups), rows)

    def _first(self, store: Snapshot, rows: DataFrame) -> TableChange:
        rows, row_count = (
            (rows, rows.count()) if is_simple_scan(rows) else materialize_counted(rows)
        )
        bucket_expr = get_bucket_expression(
            store, self.name, *self.group, first_load=row_count
        )
        return TableChange(
            [PartitionedWrite(rows, bucket_expr)], rows, rows.limit(0), rows
        )

    def _held(self, store: Snapshot, groups: DataFrame) -> DataFrame:
        groups, affected_buckets = materialize_with_partitions(
            groups.select(*self.group), self.buckets(store)
        )
        return self._of_groups(self._in_buckets(store, affected_buckets), groups)

    def _in_buckets(self, store: Snapshot, buckets: set[str]) -> DataFrame:
        folders = store.folders(self.name, buckets)
        return store.scan(self.name, folders).withColumn(
            "_folder", row_partition_folder() if folders else lit("")
        )

    def _of_groups(self, existing: DataFrame, groups: DataFrame) -> DataFrame:
        group_key = struct(*self.group)
        lookup_keys = groups.select(group_key.alias("_group"))
        if self.within:
            return lookup_join(
                existing.withColumn("_group", group_key),
                lookup_keys.distinct(),
                "_group",
                "semi",
            ).drop("_group")
        return existing.join(lookup_keys, group_key == col("_group"), "semi")

    def _revised(
        self,
        store: Snapshot,
        existing: DataFrame,
        after: DataFrame,
        *direct_inserts: DataFrame,
    ) -> TableChange:
        """Diff ``existing`` against ``after`` and add the ``direct_inserts``, whose keys are known to be new."""
        key_columns = (*self.group, *self.within)
        row_struct = struct(*store.schema(self.name).names)
        old_key, new_key = (
            struct(*(col(side)[name].alias(name) for name in key_columns))
            for side in ("old", "new")
        )
        old = existing.select(row_struct.alias("old"), "_folder")
        new = after.select(row_struct.alias("new"))
        changed, metrics = materialize_with_metrics(
            old.join(new, old_key == new_key, "full").filter("NOT old <=> new"),
            rows=count("*"),
            replaced=F.expr("count(old, new)"),
            removed=F.expr("count_if(new IS NULL)"),
            folders=collect_set("_folder"),
        )
        inserts, deletes = (
            changed.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("new", "old")
        )
        inserts = union_all([inserts, *direct_inserts])
        after = union_all([after, *direct_inserts])
        writes = (
            self._writes(store, inserts, deletes, sorted(metrics["folders"]))
            if metrics["rows"] or direct_inserts
            else []
        )
        return TableChange(
            writes, inserts, deletes, after, metrics["replaced"], metrics["removed"]
        )

    def _writes(
        self,
        store: Snapshot,
        inserts: DataFrame,
        deletes: DataFrame,
        folders: list[str],
    ) -> list[PartitionedWrite]:
        """Plan the writes that add ``inserts`` and remove ``deletes`` from their ``folders``.

        Unchanged rows are shuffled only to compact small files.
        """
        bucket_expr = self.buckets(store)
        key_columns = (*self.group, *self.within)
        if not folders:
            return [PartitionedWrite(inserts, bucket_expr)]
        retained = store.scan(self.name, folders)
        deleted_keys = deletes.select(struct(*key_columns).alias("_key"))
        is_deleted = struct(*key_columns) == col("_key")
        in_place = not has_small_files(retained)
        if in_place and not is_broadcastable(deleted_keys):
            delete_candidates, retained = split_by_bloom_filter(
                retained, key_columns, deletes
            )
            inserts = inserts.union(
                delete_candidates.join(deleted_keys, is_deleted, "anti")
            )
        else:
            retained = retained.join(
                broadcast(deleted_keys) if in_place else deleted_keys,
                is_deleted,
                "anti",
            )
        return [
            PartitionedWrite(inserts, bucket_expr),
            PartitionedWrite(retained, bucket_expr, folders, in_place=in_place),
        ]
