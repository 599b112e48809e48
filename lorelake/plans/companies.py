"""Resolve companies from workspace files and load them into the mart with one canonical ID each."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnull, upper, when, zeroifnull

from lorelake.operators import companies, extraction
from lorelake.operators.flows import build_flow_terms
from lorelake.operators.frames import union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.rules import (
    find_orphan_rows,
    require_unique_key,
    require_no_violations,
    has_same_rows,
)
from lorelake.schemas import MART
from lorelake.session import run_concurrently
from lorelake.sources.csv_documents import parse_company_use_cases
from lorelake.storage.scratch import materialize
from lorelake.storage.store import Snapshot, TableStore

COMPANIES = "companies"
USES = "company_uses"
IDLE_MENTIONS = "idle_mentions"
RECORDS = "use_case_records"
DIMENSION = "dim_company"
FACTS = "fact_company_technology"
REFUSED_RECORDS = "refused_use_cases"


def resolve_companies(
    store: TableStore, files: DataFrame, technologies: DataFrame, aliases: DataFrame
) -> None:
    """Write use-case records, their companies, usage inferred from source cells, and mentions with no inferred usage."""
    records = materialize(parse_company_use_cases(files))
    dimension = companies.build_company_dimension(records)
    source_rows = extraction.source_rows(extraction.knowledge_tables(files))
    mentions = companies.extract_item_mentions(
        source_rows, dimension, build_flow_terms(technologies, aliases)
    )
    uses, idle_mentions = run_concurrently(
        store.spark,
        lambda: companies.company_uses(mentions),
        lambda: companies.idle_mentions(mentions),
    )
    store.commit(
        {
            RECORDS: records,
            COMPANIES: dimension,
            USES: uses,
            IDLE_MENTIONS: idle_mentions,
        }
    )


def load_companies(mart: TableStore, resolved: Snapshot) -> None:
    """Atomically overwrite the company dimension and fact table with the output of :func:`resolve_companies`.

    Facts are the deduplicated union of inferred usage and use-case records. Records with an empty company key or a
    technology missing from the mart are quarantined with a reason. The commit is skipped if nothing has changed.
    """
    known_technologies = mart.read("dim_technology").selectExpr(
        "technology_id", "true AS known"
    )
    records = resolved.read(RECORDS).withColumn(
        "company_key", companies.company_key("company_name")
    )
    validated = lookup_join(
        records,
        resolved.read(COMPANIES).select("company_key", "company_id"),
        "company_key",
    )
    reason = when(isnull("company_id"), "empty_company_key").when(
        isnull("known"), "unknown_technology"
    )
    validated = materialize(
        lookup_join(
            validated, known_technologies, "technology_id", keys_from=records
        ).withColumn("reason", reason)
    )

    valid_records = validated.filter("reason IS NULL").withColumn(
        "evidence_type", upper("evidence_type")
    )
    tables = {
        DIMENSION: resolved.read(COMPANIES).select(*MART[DIMENSION].names),
        FACTS: union_all([valid_records, resolved.read(USES)])
        .select(*MART[FACTS].names)
        .distinct(),
        REFUSED_RECORDS: validated.dropna(subset="reason").select(
            *resolved.schema(RECORDS).names, "reason"
        ),
    }

    def audit(staged: Snapshot) -> None:
        require_unique_key(staged.read(DIMENSION), DIMENSION, "company_id")
        for dimension, key in (
            (DIMENSION, "company_id"),
            ("dim_technology", "technology_id"),
        ):
            require_no_violations(
                find_orphan_rows(staged.read(FACTS), staged.read(dimension), [key]),
                f"a fact has an unknown {key}",
            )

    if not all(
        name in mart and has_same_rows(df, mart.read(name))
        for name, df in tables.items()
    ):
        mart.commit(tables, audit=audit)


def summarize_company_usage(mart: Snapshot) -> DataFrame:
    """Count facts per company and technology, and companies per technology. A company with no facts gets one row."""
    aggregations = (
        count("*").alias("fact_count"),
        expr("count_if(evidence_type = 'DIRECT') AS direct_count"),
    )
    fact_counts = materialize(
        mart.read(FACTS).groupBy("company_id", "technology_id").agg(*aggregations)
    )
    company_counts = materialize(
        fact_counts.groupBy("technology_id").agg(count("*").alias("company_count"))
    )
    enriched = lookup_join(
        lookup_join(fact_counts, company_counts, "technology_id"),
        mart.read(DIMENSION),
        "company_id",
        "inner",
        keys_from=fact_counts,
    )
    usage = union_all(
        [find_orphan_rows(mart.read(DIMENSION), fact_counts, ["company_id"]), enriched]
    )
    metrics = (
        zeroifnull(name).alias(name)
        for name in ("fact_count", "direct_count", "company_count")
    )
    return usage.select(*MART[DIMENSION].names, "technology_id", *metrics)
