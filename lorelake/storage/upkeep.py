"""Table maintenance: rebucketing and compaction that keep the cost of a load stable as tables grow."""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate

from lorelake.operators.sizing import has_small_files
from lorelake.storage.files import FileSystem
from lorelake.storage.store import PartitionedWrite, Snapshot, TableStore, partition_of

FIRST_BUCKETS = 8
ROWS_PER_BUCKET = 250_000
FOLDERS_PER_PARTITION = 12


def get_bucket_expression(
    store: Snapshot, table: str, *key: str, first_load: int = 0
) -> str:
    """Return the expression that buckets a table by ``key``. :func:`optimize_tables` adds buckets as it grows."""
    num_buckets = max(FIRST_BUCKETS, 1 << (first_load // ROWS_PER_BUCKET).bit_length())
    return (
        store.partitioning(table) or f"pmod(xxhash64({', '.join(key)}), {num_buckets})"
    )


def optimize_tables(store: TableStore) -> None:
    """Rebucket tables that outgrew their buckets and compact fragmented partitions, without changing any rows.

    Intended to run after every load; it is usually a no-op with no file I/O. Each rewrite at least doubles the
    bucket count or the size of a row's folder, so a row is rewritten a logarithmic number of times.
    """
    parquet_tables = [
        name for name, table in store.tables.items() if table["format"] == "parquet"
    ]
    changes = {
        name: _rebucket_table(store, name) or _compact_partitions(store, name)
        for name in parquet_tables
    }
    if any(changes.values()):
        store.commit(append=changes)


def compact(store: TableStore, tables: Iterable[str]) -> None:
    """Rewrite whole tables into one folder per partition."""
    store.commit(
        append={
            name: _plan_rewrite(store, name, store.folders(name)) for name in tables
        }
    )


def _rebucket_table(store: Snapshot, name: str) -> list[PartitionedWrite]:
    bucket_match = re.fullmatch(
        r"pmod\((xxhash64\(.*\)), (\d+)\)", store.partitioning(name) or ""
    )
    full_buckets = store.rows(name) // ROWS_PER_BUCKET
    if not bucket_match or full_buckets < int(bucket_match[2]):
        return []
    return _plan_rewrite(
        store,
        name,
        store.folders(name),
        f"pmod({bucket_match[1]}, {1 << full_buckets.bit_length()})",
    )


def _compact_partitions(store: Snapshot, name: str) -> list[PartitionedWrite]:
    folders_by_partition = defaultdict(list)
    small_folders = []
    for folder, path in zip(store.folders(name), store.paths(name)):
        folders_by_partition[partition_of(folder)].append((folder, path))
    for entries in folders_by_partition.values():
        if len(entries) > FOLDERS_PER_PARTITION:
            folder_sizes = (
                (FileSystem(store.spark, path).size(path), folder)
                for folder, path in entries
            )
            sizes, folders = zip(*sorted(folder_sizes))
            totals = enumerate(zip(sizes, accumulate(sizes)), start=1)
            small_folders += folders[
                : max(
                    (count for count, (size, total) in totals if total >= 2 * size),
                    default=0,
                )
            ]
    return _plan_rewrite(store, name, small_folders)


def _plan_rewrite(
    store: Snapshot, name: str, folders: list[str], by: str | None = None
) -> list[PartitionedWrite]:
    if not folders:
        return []
    table = store.tables[name]
    df = store.scan(name, folders)
    # Each new bucket gets all of its rows from one old bucket, so rebucketing needs no shuffle.
    skip_shuffle = bool(by) and not has_small_files(df)
    return [
        PartitionedWrite(df, by or table["by"], folders, table["order"], skip_shuffle)
    ]
