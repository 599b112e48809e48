"""Track which deliveries in a stream of Bronze files are current and which are superseded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws

from lorelake.operators.increments import signed
from lorelake.storage.scratch import materialize_with_metrics
from lorelake.storage.store import CommitMetadata, PartitionedWrite, Snapshot


@dataclass(frozen=True)
class Arrival:
    """A batch's current ``records``, its ``replaced`` dates, and ``marks`` holding the latest delivery per date.

    A delivery may span several batches. It is ignored once a newer delivery for the same date supersedes it.
    """

    records: DataFrame
    replaced: set[str]
    marks: CommitMetadata

    @classmethod
    def of(cls, batch_df: DataFrame, store: Snapshot, stream_name: str) -> "Arrival":
        """Filter a ``stream_deliveries`` batch to the latest delivery per date, using the stream's commit metadata."""
        delivery_key = concat_ws("/", "ingest_date", "delivery")
        batch_df, metrics = materialize_with_metrics(
            batch_df, deliveries=collect_set(delivery_key)
        )
        latest = dict(
            sorted(
                (day, int(number))
                for day, number in (key.split("/") for key in metrics["deliveries"])
            )
        )
        committed = {
            day: store.marks.get(f"{stream_name}/{day}", number)
            for day, number in latest.items()
        }
        valid = {
            day: number for day, number in latest.items() if number >= committed[day]
        }
        return cls(
            batch_df.filter(
                col("is_record")
                & delivery_key.isin(
                    [f"{day}/{number}" for day, number in valid.items()]
                )
            ),
            {day for day, number in valid.items() if number > committed[day]},
            {f"{stream_name}/{day}": number for day, number in valid.items()},
        )

    def entered(
        self,
        store: Snapshot,
        table: str,
        df: DataFrame,
        aggregated_df: DataFrame | None = None,
    ) -> tuple[PartitionedWrite, DataFrame]:
        """Plan a write that appends ``df`` by ingest date and overwrites the partitions of replaced dates.

        Returns the write and the signed delta rows, which use ``aggregated_df`` instead of ``df`` if given.
        Each input file holds a single date, so ``df`` needs no shuffle. Retracting a date only drops folders.
        """
        replaced_folders = store.folders(table, self.replaced)
        deltas = signed(
            [df if aggregated_df is None else aggregated_df],
            [store.scan(table, replaced_folders, df.schema)],
        )
        return (
            PartitionedWrite(df, "ingest_date", replaced_folders, in_place=True),
            deltas,
        )
