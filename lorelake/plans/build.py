"""Build all Silver and Gold tables and the retrieval chunks from Bronze."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    desc,
    lit,
    map_from_entries,
    struct,
)

from lorelake.errors import require
from lorelake.operators import gold, silver
from lorelake.operators.chunks import build_technology_chunks
from lorelake.operators.quality import measure_partition_skew
from lorelake.schemas import COMPANY_TECHNOLOGY_SCHEMA, MART
from lorelake.session import run_concurrently
from lorelake.sources.bronze import filter_latest_delivery, open_bronze
from lorelake.sources.inline import empty_table
from lorelake.storage.scratch import materialize
from lorelake.storage.store import TableStore


@dataclass(frozen=True)
class Zones:
    """The four storage locations of a build."""

    bronze: str
    silver: str
    gold: str
    chunks: str

    def __post_init__(self):
        missing_zones = [
            zone
            for zone, location in asdict(self).items()
            if not (location or "").strip()
        ]
        if missing_zones:
            raise ValueError(f"a location is required for {missing_zones}")


def build(
    spark: SparkSession,
    zones: Zones,
    aliases: DataFrame,
    layer_rules: DataFrame,
    since: date = date.min,
    latest_only: bool = False,
) -> dict[str, TableStore]:
    """Overwrite the Silver, Gold and chunk tables and return their stores, keyed by silver, gold and rag.

    Bronze is read from ``since`` onward; ``latest_only`` limits it to each source's latest delivery. Every
    run appends its row counts to the table ``run_metrics`` in ``<gold>/_runs``.
    """
    bronze = open_bronze(spark, zones.bronze, since)
    require(
        {"technology", "relation"} <= bronze.keys(),
        f"{zones.bronze} lacks technology or relation records",
    )
    if latest_only:
        bronze = {entity: filter_latest_delivery(df) for entity, df in bronze.items()}

    claims, categories, input_skew = run_concurrently(
        spark,
        lambda: materialize(silver.resolve_claims(bronze["technology"], aliases)),
        lambda: gold.build_category_dimension(
            bronze.get("category", bronze["technology"])
        ),
        lambda: materialize(measure_partition_skew(bronze["technology"])),
    )
    technologies = gold.build_technology_dimension(claims)
    relations, chunk_store = run_concurrently(
        spark,
        lambda: materialize(
            silver.resolve_single_arrow_relations(
                bronze["relation"], aliases, technologies
            )
        ),
        lambda: publish_chunks(technologies, layer_rules, zones.chunks),
    )

    is_ambiguous = col("resolution_status") == silver.AMBIGUOUS
    silver_tables = {
        "technology": silver.with_technology_ids(claims, technologies),
        "category": categories,
        "technology_relation": relations.filter(~is_ambiguous),
        "technology_relation_unresolved": relations.filter(is_ambiguous),
        "architecture_mapping": silver.apply_layer_rules(technologies, layer_rules),
        "company_technology": empty_table(spark, COMPANY_TECHNOLOGY_SCHEMA),
    }
    if "company_usecase" in bronze:
        silver_tables["company_unresolved"] = silver.select_unresolved_companies(
            bronze["company_usecase"]
        )
    gold_tables = {
        "dim_technology": technologies,
        "dim_category": categories,
        "dim_architecture": gold.build_architecture_dimension(spark),
        "dim_company": empty_table(spark, MART["dim_company"]),
        "fact_technology_relation": gold.build_relation_fact(relations),
        "fact_company_technology": empty_table(spark, MART["fact_company_technology"]),
        "technology_summary": gold.category_summary(claims).orderBy(
            desc("technology_count"), "category_raw"
        ),
    }
    stores = {
        "silver": TableStore(spark, zones.silver),
        "gold": TableStore(spark, zones.gold),
        "rag": chunk_store,
    }
    run_concurrently(
        spark,
        lambda: stores["silver"].commit(silver_tables),
        lambda: stores["gold"].commit(gold_tables),
    )
    TableStore(spark, f"{zones.gold}/_runs").commit(
        append={"run_metrics": _build_run_metrics(stores, input_skew)}
    )
    return stores


def publish_chunks(
    technologies: DataFrame, layer_rules: DataFrame, chunk_dir: str
) -> TableStore:
    """Overwrite ``knowledge_chunks`` with one chunk per technology, as JSON Lines."""
    store = TableStore(technologies.sparkSession, chunk_dir, "jsonl")
    store.commit(
        {"knowledge_chunks": build_technology_chunks(technologies, layer_rules)}
    )
    return store


def build_conformed_dimensions(
    mart: TableStore, ask_log: DataFrame, technologies: DataFrame, relations: DataFrame
) -> None:
    """Overwrite ``dim_date``, ``dim_source`` and ``dim_evidence_type``."""
    dimensions = gold.derive_conformed_dimensions(ask_log, technologies, relations)
    mart.commit({f"dim_{name}": members for name, members in dimensions.items()})


def _build_run_metrics(
    stores: dict[str, TableStore], input_skew: DataFrame
) -> DataFrame:
    row_counts = (
        struct(lit(f"{zone}/{table}"), lit(store.rows(table)).cast("bigint"))
        for zone, store in stores.items()
        for table in store.tables
    )
    return input_skew.select(
        current_timestamp().alias("finished_at"),
        struct(*input_skew.columns).alias("input_spread"),
        map_from_entries(array(*row_counts)).alias("row_counts"),
    )
