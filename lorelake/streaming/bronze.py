"""Streaming jobs that load distinct claims and new relations from incoming Bronze deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lorelake.operators.flows import build_flow_dictionary, mine_flows
from lorelake.operators.increments import KeyedTable
from lorelake.operators.silver import (
    OBSERVATION_KEY,
    aggregate_claim_observations,
    daily_sightings,
    merge_claim_sightings,
    extract_observations,
)
from lorelake.plans.relation_load import (
    RELATIONS,
    build_new_relations,
    bucket_by_source,
    validate_edges,
)
from lorelake.schemas import DATE, LONG, schema
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize
from lorelake.storage.store import CommitMetadata, Snapshot, TableStore
from lorelake.streaming.deliveries import Arrival
from lorelake.streaming.runner import start

CLAIMS, SIGHTINGS = "claims", "daily_sightings"
CLAIM_SCHEMA = schema(
    *OBSERVATION_KEY,
    ("first_ingest_date", DATE),
    ("last_ingest_date", DATE),
    ("delivered_rows", LONG)
)


def claim_stream(
    store: TableStore, deliveries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the technology entity's ``stream_deliveries`` into the distinct claims table; see :func:`read_claims`.

    Redelivering a date retracts its previous counts, so the table stays consistent with Bronze.
    """

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        arrival = Arrival.of(batch_df, store, "claims")
        observations = extract_observations(arrival.records)
        daily_counts = daily_sightings(arrival.records)
        sightings_write, deltas = arrival.entered(
            store, SIGHTINGS, observations, daily_counts
        )
        merged = KeyedTable(CLAIMS, OBSERVATION_KEY).upsert(
            store, aggregate_claim_observations(deltas), merge_claim_sightings
        )
        store.commit(
            append={CLAIMS: merged.writes, SIGHTINGS: sightings_write},
            marks={**metadata, **arrival.marks},
        )

    columns = (
        "technology_raw",
        "category_raw",
        "evidence_type",
        "source_id",
        "ingest_date",
        "delivery",
        "is_record",
    )
    return start("claims", deliveries.select(*columns), store, process_batch, interval)


def read_claims(store: Snapshot) -> DataFrame:
    """Read the distinct claims in Bronze, each with its first and last ingest date and row count."""
    return store.read(CLAIMS, CLAIM_SCHEMA).select(*CLAIM_SCHEMA.names)


def relation_stream(
    mart: TableStore,
    bronze_relation: DataFrame,
    technologies: DataFrame,
    aliases: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert new flow edges into the mart, quarantine invalid edges and store unresolved fragments.

    The dictionary is built once at startup; restart the stream to pick up new technologies.
    """
    bucket_by_source(mart)
    dictionary = build_flow_dictionary(technologies, aliases)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        flows = mine_flows(batch_df, dictionary)
        (valid_edges, invalid_edges), unresolved = run_concurrently(
            mart.spark,
            lambda: validate_edges(flows.edges(), technologies),
            flows.unresolved,
        )
        new_relations = build_new_relations(mart, valid_edges)
        mart.commit(
            append={
                RELATIONS: new_relations,
                "quarantined_edges": invalid_edges,
                "unresolved_fragments": unresolved,
            },
            marks=metadata,
        )

    fragments = bronze_relation.select(
        "source_id", "extract_record_id", "flow_fragment_raw"
    )
    return start("relations", fragments, mart, process_batch, interval)
