"""Change data capture for a store: stream committed appends and corrections as signed delta rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lorelake.operators.increments import signed
from lorelake.storage.store import (
    COMMITS,
    CommitMetadata,
    Snapshot,
    TableStore,
    partition_of,
)
from lorelake.streaming.runner import start


@dataclass(frozen=True)
class ChangeSet:
    """The changes between two versions of a store. Only added and dropped folders are scanned."""

    earlier: Snapshot
    later: Snapshot

    def partitions(self, *names: str) -> set[str]:
        """Return the changed partitions of the named tables."""
        return {
            partition_of(folder)
            for name in names
            for folders in self._folders(name)
            for folder in folders
        }

    def rows(self, name: str, default_schema: StructType | None = None) -> DataFrame:
        """Return a table's inserted rows with ``sign`` 1 and deleted rows with -1. An update yields one of each.

        Rows rewritten without changes cancel out, and duplicates may then be combined with their signs summed.
        """
        added, dropped = self._folders(name)
        added_df = self.later.scan(name, added, default_schema)
        if not dropped:
            return signed([added_df], [])
        deltas = signed([added_df], [self.earlier.scan(name, dropped)])
        return (
            deltas.groupBy(*added_df.columns)
            .agg(F.sum("sign").cast("int").alias("sign"))
            .filter("sign != 0")
        )

    def _folders(self, name: str) -> tuple[list[str], list[str]]:
        before = set(self.earlier.folders(name))
        after = set(self.later.folders(name))
        return sorted(after - before), sorted(before - after)


def stream_changes(
    name: str,
    source: Snapshot,
    target: TableStore,
    apply_changes: Callable[[ChangeSet, CommitMetadata], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``apply_changes(changes, metadata)`` whenever ``source`` has new commits, starting from its first.

    The stream reads the commit log, so it sees multi-table changes atomically and never sees a partial write.
    ``apply_changes`` must commit to ``target`` once, with the metadata, which tracks the last processed version.
    """
    snapshot, version_key = Snapshot(source.spark, source.root), f"{name}_version"

    def process_commits(commits: DataFrame, metadata: CommitMetadata) -> None:
        nonlocal snapshot
        previous = snapshot.at(target.marks.get(version_key, 0))
        snapshot = previous.at(
            max(commits.agg(F.max("version")).first()[0] or 0, previous.version)
        )
        apply_changes(
            ChangeSet(previous, snapshot), {**metadata, version_key: snapshot.version}
        )

    commits = source.spark.readStream.json(
        f"{source.root}/{COMMITS}", "version bigint", pathGlobFilter="*.json"
    )
    return start(name, commits, target, process_commits, interval)
