"""Technology views and BI model measures for the mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from lorelake.operators.frames import combine_summaries, union_all
from lorelake.operators.gold import DIRECT, INDIRECT
from lorelake.operators.joins import lookup_join
from lorelake.operators.operations import compute_request_kpis, aggregate_request_counts
from lorelake.storage.scratch import materialize


def summarize_catalogue(technologies: DataFrame) -> DataFrame:
    """Return ``total_technologies`` and the number of distinct non-blank ``categories`` as a single row."""
    category = when(trim("category_name") != "", col("category_name"))
    return technologies.agg(
        count("*").alias("total_technologies"),
        count_distinct(category).alias("categories"),
    )


def technology_overview(
    technologies: DataFrame,
    relations: DataFrame,
    use_cases: DataFrame,
    company_col: str = "company_name",
) -> DataFrame:
    """Count outgoing relations, incoming relations and distinct companies per technology.

    Counts are aggregated before the join to avoid fan-out on highly connected technologies.
    """
    count_cols = ("outgoing_relation_count", "incoming_relation_count", "company_count")
    id_dfs = (
        relations.select("source_technology_id"),
        relations.select("target_technology_id"),
        use_cases.select("technology_id", company_col)
        .dropna()
        .distinct()
        .select("technology_id"),
    )
    totals = (
        union_all(
            ids.toDF("technology_id").withColumn(name, lit(1))
            for name, ids in zip(count_cols, id_dfs)
        )
        .groupBy("technology_id")
        .agg(*(count(name).alias(name) for name in count_cols))
    )
    technology_dim = technologies.select(
        "technology_id", "technology_name", "category_name", "source_id"
    )
    return technology_dim.join(totals, "technology_id", "left").fillna(
        0, subset=count_cols
    )


def count_technologies_by_category(
    categories: DataFrame, technologies: DataFrame
) -> DataFrame:
    """Count technologies per category, matching on the exact name. Unused categories get 0."""
    counts = technologies.groupBy("category_name").agg(
        count("*").alias("technology_count")
    )
    joined_df = lookup_join(
        categories.select("category_id", "category_name"), counts, "category_name"
    )
    return joined_df.select(
        "category_id",
        "category_name",
        zeroifnull("technology_count").alias("technology_count"),
    )


def build_technology_detail(
    technologies: DataFrame,
    relations: DataFrame,
    use_cases: DataFrame,
    technology_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Build drill-through rows (incoming and outgoing relations, use cases) for all or the given technologies."""
    provenance = ("evidence_type", "source_id")
    stack_expr = (
        "stack(2, 'outgoing', source_technology_id, target_technology_id,"
        " 'incoming', target_technology_id, source_technology_id) AS (line_kind, technology_id, counterpart_id)"
    )
    technology_dim = technologies.select(
        "technology_id", "technology_name", "category_name"
    )
    relation_df = relations.selectExpr(
        stack_expr, "relation_type AS detail_text", *provenance
    )
    use_case_df = use_cases.selectExpr(
        "'use_case' AS line_kind",
        "technology_id",
        "company_name AS counterpart_name",
        "use_case AS detail_text",
        *provenance,
    )
    if technology_ids is not None:
        id_filter = col("technology_id").isin(list(technology_ids))
        technology_dim, relation_df, use_case_df = (
            df.filter(id_filter) for df in (technology_dim, relation_df, use_case_df)
        )

    counterparts = technologies.select("technology_id", "technology_name").toDF(
        "counterpart_id", "counterpart_name"
    )
    details = materialize(
        union_all(
            [lookup_join(relation_df, counterparts, "counterpart_id"), use_case_df]
        ).distinct()
    )
    unmatched_df = technology_dim.join(
        details.select("technology_id").distinct(), "technology_id", "anti"
    )
    return union_all(
        [
            lookup_join(details, technology_dim, "technology_id", "inner"),
            unmatched_df.withColumn("line_kind", lit("none")),
        ]
    ).select(
        *technology_dim.columns,
        "line_kind",
        "counterpart_id",
        "counterpart_name",
        "detail_text",
        *provenance,
    )


def executive_summary(
    technologies: DataFrame,
    relations: DataFrame,
    use_cases: DataFrame,
    layer_mapping: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Return the ten KPIs on the report's first page as a single row."""
    evidence_type = upper("evidence_type")
    summary = combine_summaries(
        summarize_catalogue(technologies),
        use_cases.agg(count_distinct("company_name").alias("companies")),
        relations.agg(
            count_if(evidence_type == DIRECT).alias("direct_claims"),
            count_if(evidence_type == INDIRECT).alias("indirect_claims"),
        ),
        layer_mapping.agg(
            count_distinct("architecture_layer").alias("architecture_layers")
        ),
        compute_request_kpis(aggregate_request_counts(requests)),
    )
    return summary.withColumn(
        "avg_latency_ms", col("avg_latency_ms").cast("decimal(18,2)")
    )


def semantic_measures(
    overview: DataFrame, daily_summary: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the BI model's measures as a single row.

    The two ``mean_daily`` measures weight each day equally; ``overall_latency_ms`` weights each request equally.
    """

    def rate(count_col: str) -> Column:
        return try_divide(F.sum(count_col), F.sum("request_count"))

    return combine_summaries(
        overview.agg(
            count("*").alias("technology_count"),
            zeroifnull(F.sum("outgoing_relation_count")).alias("total_relations"),
            zeroifnull(F.sum("company_count")).alias("companies_using_technology"),
        ),
        daily_summary.agg(
            rate("success_count").alias("success_rate"),
            rate("citation_request_count").alias("grounding_rate"),
            avg(col("avg_latency_ms").cast("double")).alias("mean_daily_latency_ms"),
            avg(col("avg_feedback_score").cast("double")).alias("mean_daily_feedback"),
        ),
        requests.agg(avg("latency_ms").alias("overall_latency_ms")),
    )
