"""Incrementally refresh Silver claims and the Gold category summary as Bronze deliveries arrive or are replaced.

Each batch's changes propagate through a chain of keyed tables as signed delta rows, so that each step processes
only what the previous step actually changed:

    delivered_claims -> source_dates -> silver_claims -> category_technologies -> category_summary

Earlier dates are retained: if a redelivery omits a source, that source falls back to its previous date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from lorelake.operators.frames import union_all
from lorelake.operators.increments import KeyedTable, materialize_with_partitions
from lorelake.operators.joins import lookup_join
from lorelake.operators.silver import resolve_claims, source_or_default
from lorelake.schemas import LONG, schema
from lorelake.storage.scratch import materialize
from lorelake.storage.store import Changes, CommitMetadata, Snapshot, TableStore
from lorelake.streaming.deliveries import Arrival
from lorelake.streaming.runner import start

DELIVERED_CLAIMS_TABLE = "delivered_claims"
SOURCE_DATES_TABLE = KeyedTable(
    "source_dates", ["credited_to"], ["source_id", "ingest_date"]
)
SILVER_CLAIMS_TABLE = KeyedTable(
    "silver_claims", ["source_id"], ["technology_name", "category_raw", "evidence_type"]
)
CATEGORY_TECHNOLOGIES_TABLE = KeyedTable(
    "category_technologies", ["category_raw", "technology_name"]
)
CATEGORY_SUMMARY_TABLE = KeyedTable("category_summary", ["category_raw"])

_COLUMNS = (
    "source_id",
    "ingest_date",
    "extract_record_id",
    "technology_raw",
    "category_raw",
    "evidence_type",
)


def gold_refresh_stream(
    store: TableStore,
    deliveries: DataFrame,
    aliases: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the claims from each source's latest date and their summary, matching a full rebuild.

    ``deliveries`` is the technology entity's ``stream_deliveries``. Each batch updates all tables atomically.
    """

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        arrival = Arrival.of(batch_df, store, "gold")
        store.commit(
            append=_compute_refresh_changes(store, arrival, aliases),
            marks={**metadata, **arrival.marks},
        )

    return start(
        "gold",
        deliveries.select(*_COLUMNS, "delivery", "is_record"),
        store,
        process_batch,
        interval,
    )


def read_summary(store: Snapshot) -> DataFrame:
    """Read the technology and claim counts for each non-empty category."""
    return store.read(
        CATEGORY_SUMMARY_TABLE.name,
        schema("category_raw", ("technology_count", LONG), ("claim_count", LONG)),
    )


def _compute_refresh_changes(
    store: Snapshot, arrival: Arrival, aliases: DataFrame
) -> Changes:
    records = arrival.records.select(*_COLUMNS)
    delivered_write, deltas = arrival.entered(store, DELIVERED_CLAIMS_TABLE, records)
    by_source_date = deltas.groupBy(
        source_or_default().alias("credited_to"), "source_id", "ingest_date"
    )
    date_deltas = materialize(by_source_date.agg(F.sum("sign").alias("records")))
    dates_update = SOURCE_DATES_TABLE.add_up(store, date_deltas)

    stale_sources, origins, ingest_dates = _find_stale_sources(
        date_deltas, dates_update.after
    )
    candidates = union_all(
        [
            records,
            *store.read_present(
                DELIVERED_CLAIMS_TABLE, partitions=ingest_dates - arrival.replaced
            ),
        ]
    )
    latest_records = lookup_join(
        candidates.withColumn("origin", struct("source_id", "ingest_date")),
        origins,
        "origin",
        "semi",
    )
    silver_update = SILVER_CLAIMS_TABLE.replace(
        store, stale_sources, materialize(resolve_claims(latest_records, aliases))
    )

    pairs_update = CATEGORY_TECHNOLOGIES_TABLE.add_up(
        store,
        silver_update.signed().selectExpr(
            *CATEGORY_TECHNOLOGIES_TABLE.group, "sign AS claims"
        ),
    )
    count_deltas = pairs_update.signed().selectExpr(
        "category_raw", "sign AS technology_count", "sign * claims AS claim_count"
    )
    return {
        DELIVERED_CLAIMS_TABLE: delivered_write,
        SOURCE_DATES_TABLE.name: dates_update.writes,
        SILVER_CLAIMS_TABLE.name: silver_update.writes,
        CATEGORY_TECHNOLOGIES_TABLE.name: pairs_update.writes,
        CATEGORY_SUMMARY_TABLE.name: CATEGORY_SUMMARY_TABLE.add_up(
            store, count_deltas
        ).writes,
    }


def _find_stale_sources(
    date_deltas: DataFrame, source_dates: DataFrame
) -> tuple[DataFrame, DataFrame, set[str]]:
    """Return the Silver sources to recompute, the ``origin`` keys of their latest rows, and those keys' ingest dates.

    Changes before a source's latest date are ignored. Rows with a null source have their own latest date but are
    attributed to the default source, so the two are always recomputed together.
    """
    combined = union_all(
        [date_deltas.withColumnRenamed("ingest_date", "changed"), source_dates]
    )
    max_date_cols = (F.max(name).alias(name) for name in ("changed", "ingest_date"))
    latest_dates = materialize(
        combined.groupBy("credited_to", "source_id").agg(*max_date_cols)
    )
    stale_sources = latest_dates.filter(
        "ingest_date IS NULL OR changed >= ingest_date"
    ).select("credited_to")
    origins = latest_dates.join(stale_sources, "credited_to", "semi").select(
        struct("source_id", "ingest_date").alias("origin")
    )
    return stale_sources.toDF("source_id"), *materialize_with_partitions(
        origins, "origin.ingest_date"
    )
