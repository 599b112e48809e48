"""Reporting views over a stored mart, created as temporary views or published to the shared catalog."""

from string import Formatter

from lorelake.operators.requests import DETAIL_COLUMNS
from lorelake.schemas import MART, MART_DATE_COLUMNS
from lorelake.sources.inline import empty_table
from lorelake.storage import catalog
from lorelake.storage.store import PartitionedWrite, Snapshot, TableStore


def _truncated_mean_sql(column: str) -> str:
    """Return SQL for the mean of an integer column, truncated to six decimal places."""
    scaled_mean = f"CAST(sum({column}) AS DECIMAL(30, 0)) * 1000000 DIV nullif(count({column}), 0)"
    return f"CAST(CAST({scaled_mean} AS DECIMAL(20, 0)) * 0.000001 AS DECIMAL(38, 6))"


def _overview_sql(relations: str) -> str:
    """Return the overview query, which aggregates before joining to avoid fan-out on highly connected technologies."""
    return f"""
        SELECT technology_id, technology_name, category_name, source_id,
               coalesce(outgoing, 0) AS outgoing_relation_count, coalesce(incoming, 0) AS incoming_relation_count,
               coalesce(companies, 0) AS company_count
        FROM {{dim_technology}}
        LEFT JOIN (SELECT source_technology_id AS technology_id, count(*) AS outgoing FROM {relations} GROUP BY 1)
            USING (technology_id)
        LEFT JOIN (SELECT target_technology_id AS technology_id, count(*) AS incoming FROM {relations} GROUP BY 1)
            USING (technology_id)
        LEFT JOIN (
            SELECT technology_id, count(DISTINCT company_id) AS companies FROM {{fact_company_technology}} GROUP BY 1
        ) USING (technology_id)"""


# Each request with the score of its latest accepted feedback.
_RATED_REQUESTS_SQL = """
    {fact_ai_request} LEFT JOIN (
        SELECT interaction_id AS request_id, max(struct(created_at, feedback_id, score)).score AS feedback_score
        FROM {feedback} GROUP BY interaction_id
    ) USING (request_id)"""

# SQL template for each view, with mart table names as placeholders.
VIEWS = {
    "vw_technology_overview": _overview_sql("{fact_technology_relation}"),
    "vw_technology_partners": _overview_sql(
        "(SELECT DISTINCT source_technology_id, target_technology_id FROM {fact_technology_relation})"
    ),
    "vw_category_summary": """
        SELECT category_id, category_name, coalesce(technologies, 0) AS technology_count
        FROM {dim_category}
        LEFT JOIN (SELECT category_name, count(*) AS technologies FROM {dim_technology} GROUP BY 1)
            USING (category_name)""",
    "vw_interaction_summary": f"""
        SELECT date_from_unix_date(int(floor(unix_seconds(occurred_at) / 86400))) AS interaction_date,
               count(*) AS interaction_count, count_if(answer_grounded) AS grounded_count,
               {_truncated_mean_sql("response_latency_ms")} AS avg_latency_ms, {_truncated_mean_sql("feedback_score")} AS avg_feedback_score
        FROM {{fact_ai_interaction}} GROUP BY 1""",
    "vw_request_detail": f"SELECT {', '.join(DETAIL_COLUMNS)} FROM {_RATED_REQUESTS_SQL}",
    "vw_daily_request_summary": f"""
        SELECT request_date, count(*) AS request_count, count_if(status = 'success') AS success_count,
               count_if(citation_flag) AS citation_request_count, {_truncated_mean_sql("latency_ms")} AS avg_latency_ms,
               {_truncated_mean_sql("retrieved_chunk_count")} AS avg_retrieved_chunk_count,
               {_truncated_mean_sql("feedback_score")} AS avg_feedback_score
        FROM {_RATED_REQUESTS_SQL} GROUP BY request_date""",
    "vw_grounded_technology": """
        SELECT technology_id, technology_name, grounded_request_count
        FROM {dim_technology}
        JOIN (SELECT technology_key, count(*) AS grounded_request_count FROM {bridge_ai_request_technology} GROUP BY 1)
            USING (technology_key)""",
}


def create_views(mart: Snapshot) -> list[str]:
    """Create or replace a temporary view for each table, and for each ``vw_`` query whose source tables exist.

    Views are pinned to the current snapshot, so a report never mixes two versions. Returns the ``vw_`` names.
    """
    tables = {
        name: mart.read(name, MART.get(name)) for name in {*mart.tables, "feedback"}
    }
    views = {
        name: mart.spark.sql(
            query, **{table: tables[table] for table in _parse_table_names(query)}
        )
        for name, query in VIEWS.items()
        if _parse_table_names(query) <= tables.keys()
    }
    for name, df in (tables | views).items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_to_catalog(mart: TableStore, schema: str) -> list[str]:
    """Publish the mart's tables, and each ``vw_`` view whose source tables exist, as ``<schema>.<name>``.

    They persist across sessions. Each later commit adds its partitions to the tables and becomes visible in the
    views atomically, without redefining them. Publishing is idempotent. Returns the ``vw_`` names.
    """
    if missing_tables := build_missing_tables(mart, "feedback", "fact_ai_interaction"):
        mart.commit(missing_tables)
    mart.show_in_catalog(schema)

    table_sql = {
        table: catalog.published_rows_sql(schema, table) for table in mart.tables
    }
    views = [
        name
        for name, query in VIEWS.items()
        if _parse_table_names(query) <= table_sql.keys()
    ]
    for name in views:
        catalog.create_or_alter_view(
            mart.spark, schema, name, VIEWS[name].format(**table_sql)
        )
    return views


def build_missing_tables(mart: Snapshot, *names: str) -> dict[str, PartitionedWrite]:
    """Return an empty write for each named table the mart lacks, with the schema and partitioning its loads use."""
    missing_names = [name for name in names if name not in mart]
    return {
        name: PartitionedWrite(
            empty_table(mart.spark, MART[name]), MART_DATE_COLUMNS.get(name)
        )
        for name in missing_names
    }


def _parse_table_names(query: str) -> set[str]:
    return {name for _, name, *_ in Formatter().parse(query) if name}
