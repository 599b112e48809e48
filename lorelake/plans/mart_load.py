"""Load and migrate the mart, and run the end-to-end pipeline from source documents."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorelake.errors import require
from lorelake.operators.gold import build_category_dimension
from lorelake.operators.joins import lookup_join
from lorelake.operators.limits import require_within_limits
from lorelake.operators.ordinals import with_position, with_stable_id
from lorelake.operators.rules import require_unique_key
from lorelake.plans.build import Zones, build
from lorelake.plans.ingest import ingest
from lorelake.plans.landing import extract_to_landing
from lorelake.plans.views import build_missing_tables, create_views, publish_to_catalog
from lorelake.schemas import EDGE_KEY, MART
from lorelake.sources.csv_documents import parse_company_use_cases
from lorelake.sources.tables import Tables
from lorelake.storage.scratch import materialize
from lorelake.storage.store import PartitionedWrite, Snapshot, TableStore

LOADED_TABLES = (
    "dim_technology",
    "dim_category",
    "dim_company",
    "dim_architecture",
    "fact_technology_relation",
    "fact_company_technology",
)
# Clustering keys per table. All are unique keys: bucketing by one endpoint would skew buckets on high-degree nodes.
CLUSTER_KEYS = {
    "dim_technology": ("technology_id",),
    "fact_technology_relation": EDGE_KEY,
}
REQUIRED_VIEWS = (
    "vw_technology_overview",
    "vw_category_summary",
    "vw_interaction_summary",
)


def documents_to_mart(
    files: DataFrame,
    aliases: DataFrame,
    layer_rules: DataFrame,
    root: str,
    run_date: date,
    strict: bool = False,
) -> TableStore:
    """Run the extract, ingest, build and load stages with all zones under ``root``, and return the mart.

    If a previous run for ``run_date`` stopped after ingestion, resume from Bronze.
    """
    spark = files.sparkSession
    zones = Zones(*(f"{root}/{zone}" for zone in ("bronze", "silver", "gold", "rag")))
    mart = TableStore(spark, f"{root}/mart")
    if mart.marks.get("awaiting_load") != run_date.isoformat():
        extract_to_landing(files, f"{root}/landing", f"{root}/manifest")
        ingest(spark, f"{root}/landing", zones.bronze, run_date)
        mart.commit(marks={"awaiting_load": run_date.isoformat()})
    load_mart(
        mart, build(spark, zones, aliases, layer_rules, since=run_date)["gold"], strict
    )
    mart.commit(marks={"awaiting_load": None})
    return mart


def load_mart(mart: TableStore, gold: Snapshot, strict: bool = False) -> None:
    """Atomically overwrite the mart's dimension and fact tables from Gold, then create its views.

    With ``strict``, nothing is written if a required value is missing or a value exceeds the mart's length limits.
    """
    tables = {name: gold.read(name) for name in LOADED_TABLES}
    tables["fact_technology_relation"] = with_position(
        tables["fact_technology_relation"], EDGE_KEY, "relation_key"
    )
    if strict:
        technologies = tables["dim_technology"].withColumnRenamed(
            "category_name", "category_raw"
        )
        categories = tables["dim_category"]
        relations = tables["fact_technology_relation"]
        require_within_limits(
            {"technology": technologies, "category": categories, "relation": relations}
        )
    commit_metadata = {}
    if (
        "dim_technology" in mart
        and "technology_key" in mart.read("dim_technology").columns
    ):
        tables["dim_technology"], commit_metadata = _preserve_surrogate_keys(
            mart, tables["dim_technology"]
        )

    def audit(staged: Snapshot) -> None:
        for name in ("dim_technology", "dim_category"):
            require(staged.rows(name) > 0, f"{name} would be empty")

    mart.commit(
        tables | build_missing_tables(mart, "fact_ai_interaction"),
        marks=commit_metadata,
        audit=audit,
    )
    missing_views = set(REQUIRED_VIEWS) - set(create_views(mart))
    require(not missing_views, f"the mart lacks the views {sorted(missing_views)}")


def adopt_mart(mart: TableStore, tables: Tables) -> None:
    """Initialize a mart by registering the existing technology and relation tables without copying their data."""
    mart.adopt("dim_technology", tables.path("mart_technology"))
    mart.adopt("fact_technology_relation", tables.path("mart_relation"))


def complete_mart(mart: TableStore, tables: Tables) -> None:
    """Add categories, unresolved companies (one per raw name) and empty request tables to an adopted mart.

    Raw names get a separate ID prefix so they can't be confused with the resolved companies that replace them.
    """
    use_cases = materialize(parse_company_use_cases(tables.workspace_files))
    raw_companies = use_cases.groupBy("company_name").agg(
        F.min("industry").alias("industry")
    )
    companies = with_stable_id(
        raw_companies, ["company_name"], "company_id", "SPELLING"
    )
    company_facts = lookup_join(
        use_cases, companies.drop("industry"), "company_name", "inner"
    )
    new_tables = {
        "dim_category": build_category_dimension(tables.bronze_technology),
        "dim_company": companies,
        "fact_company_technology": company_facts.select(
            *MART["fact_company_technology"].names
        ),
    }
    mart.commit(
        new_tables
        | build_missing_tables(mart, "fact_ai_request", "bridge_ai_request_technology")
    )


def migrate(mart: TableStore) -> None:
    """Migrate an older mart to support request logging by adding technology keys, request tables and views.

    The migration is idempotent and safe to interrupt: it adds only what is missing, in a single commit.
    """
    technologies = mart.read("dim_technology")
    require_unique_key(technologies, "dim_technology", "technology_id")
    changes = build_missing_tables(
        mart, "fact_ai_request", "bridge_ai_request_technology"
    )
    if "technology_key" not in technologies.columns:
        changes["dim_technology"] = with_position(
            technologies, ["technology_id"], "technology_key"
        )

    def audit(staged: Snapshot) -> None:
        require(
            staged.rows("dim_technology") == mart.rows("dim_technology"),
            "the migration changed the row count",
        )
        require_unique_key(
            staged.read("dim_technology"), "dim_technology", "technology_key"
        )

    mart.commit(changes, audit=audit)
    create_views(mart)


def cluster_mart(
    mart: TableStore,
    schema: str,
    num_buckets: int,
    keys: Mapping[str, Sequence[str]] = CLUSTER_KEYS,
) -> None:
    """Publish the mart to the catalog and bucket the given tables by their ``keys``. Later loads keep this layout.

    Joins and aggregations on those keys avoid shuffling the bucketed table; only the other side is shuffled.
    Set ``num_buckets`` to at least the shuffle partition count, or Spark may prefer the side with more partitions.
    """
    publish_to_catalog(mart, schema)
    bucket_specs = {
        name: [num_buckets, *key]
        for name, key in keys.items()
        if mart.clusters(name) != [num_buckets, *key]
    }
    if bucket_specs:
        tables = {
            name: PartitionedWrite(mart.read(name), mart.partitioning(name))
            for name in bucket_specs
        }
        mart.commit(tables, clusters=bucket_specs)


def _preserve_surrogate_keys(
    mart: TableStore, technologies: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Preserve surrogate keys by matching on name, since a rebuild changes IDs and the bridge references the keys.

    The returned high-water mark prevents the keys of deleted technologies from being reused.
    """
    current = mart.read("dim_technology")
    existing_keys = current.groupBy("technology_name").agg(
        F.min("technology_key").alias("technology_key")
    )
    last_key = max(
        mart.last_key("dim_technology"), mart.marks.get("last_technology_key", 0)
    )
    new_technologies = technologies.join(existing_keys, "technology_name", "anti")
    keyed_df = with_position(
        new_technologies, ["technology_name"], "technology_key", last_key + 1
    )
    keyed_df = keyed_df.unionByName(technologies.join(existing_keys, "technology_name"))
    return keyed_df.select("technology_key", *technologies.columns), {
        "last_technology_key": last_key
    }
