"""DuckDB SQL equivalents of the request queries."""

from lorelake.queries.conversations_sql import ACCEPTED_FEEDBACK, DISTINCT_REQUESTS
from lorelake.queries.retrieval_sql import ASSESS_GROUNDING
from lorelake.queries.sql_text import truncated_decimal_mean, sorted_set, with_ctes

CATEGORY_COUNT = "(SELECT count(DISTINCT category_name) FROM mart_technology WHERE trim(category_name, ' ') <> '')"

_REQUESTS_WITH_FEEDBACK = f"""
    SELECT * FROM ({DISTINCT_REQUESTS})
    LEFT JOIN (SELECT interaction_id AS request_id, last(score ORDER BY created_at, feedback_id) AS feedback_score
               FROM ({ACCEPTED_FEEDBACK}) GROUP BY ALL) USING (request_id)"""

_VALIDATED_REQUESTS = with_ctes(
    """
    SELECT requests.*, coalesce(keys, []) AS technology_keys, coalesce(unknown, []) AS unknown_ids,
           CASE WHEN asked IS NULL THEN 'empty_question' WHEN length(question) > 4000 THEN 'question_too_long'
                WHEN len(unknown) > 0 THEN 'unknown_technology' END AS reason
    FROM requests LEFT JOIN resolved USING (request_id)""",
    requests=DISTINCT_REQUESTS,
    resolved="""
    SELECT request_id, list(technology_key ORDER BY technology_key) FILTER (technology_key IS NOT NULL) AS keys,
           list(technology_id ORDER BY technology_id) FILTER (technology_key IS NULL) AS unknown
    FROM (SELECT request_id, unnest(technology_ids) AS technology_id FROM requests)
    LEFT JOIN mart_technology USING (technology_id) GROUP BY ALL""",
)

REJECTED_REQUESTS = f"SELECT request_id, reason, unknown_ids FROM ({_VALIDATED_REQUESTS}) WHERE reason IS NOT NULL"

RECORD_REQUESTS = f"""
    SELECT request_id, row_number() OVER (ORDER BY logged_at, request_id) AS request_key, request_timestamp, status,
           latency_ms, retrieved_chunk_count, citation_flag, error_type, model_name, technology_keys
    FROM ({_VALIDATED_REQUESTS}) WHERE reason IS NULL"""

RECONCILE_OUT_OF_DOMAIN = with_ctes(
    f"""
    SELECT request_id, in_domain, citation_flag AND in_domain AS citation_flag, retrieved_chunk_count,
           if(in_domain, len(technology_keys), 0) AS bridge_rows
    FROM recorded JOIN ({ASSESS_GROUNDING}) ON question_id = hash(question)""",
    recorded=f"SELECT * FROM ({_VALIDATED_REQUESTS}) WHERE reason IS NULL",
    probe_questions="SELECT DISTINCT hash(question) AS question_id, question FROM recorded",
)

LIVE_REQUEST_REPORT = with_ctes(
    " UNION ALL ".join(
        f"""
        SELECT '{scope}' AS scope, {subject_expr} AS subject, count(*) AS request_count,
               count(*) FILTER (status = 'success') AS success_count, count(*) FILTER (cited) AS citation_count,
               coalesce({truncated_decimal_mean("latency_ms")}, 0) AS avg_latency_ms
        FROM {from_clause} GROUP BY ALL"""
        for scope, subject_expr, from_clause in (
            ("all", "''", "facts"),
            (
                "day",
                "strftime(request_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d')",
                "facts",
            ),
            (
                "technology",
                "technology_id",
                "bridged JOIN mart_technology USING (technology_key)",
            ),
        )
    ),
    facts=f"""
    SELECT logged.*, judged.citation_flag AS cited
    FROM ({RECORD_REQUESTS}) logged JOIN ({RECONCILE_OUT_OF_DOMAIN}) judged USING (request_id)""",
    bridged="SELECT *, unnest(technology_keys) AS technology_key FROM facts WHERE cited",
)

REQUEST_DETAIL = f"""
    SELECT row_number() OVER (ORDER BY logged_at, request_id) AS request_key, request_timestamp, status, latency_ms,
           retrieved_chunk_count, citation_flag, feedback_score, model_name
    FROM ({_REQUESTS_WITH_FEEDBACK})"""

DAILY_REQUEST_SUMMARY = f"""
    SELECT request_date, count(*) AS request_count, count(*) FILTER (status = 'success') AS success_count,
           count(*) FILTER (citation_flag) AS citation_request_count, {truncated_decimal_mean("latency_ms")} AS avg_latency_ms,
           {truncated_decimal_mean("retrieved_chunk_count")} AS avg_retrieved_chunk_count,
           {truncated_decimal_mean("feedback_score")} AS avg_feedback_score
    FROM ({_REQUESTS_WITH_FEEDBACK}) GROUP BY request_date"""

DAILY_INTERACTION_SUMMARY = f"""
    SELECT request_date AS interaction_date, count(*) AS interaction_count,
           count(*) FILTER (citation_flag) AS grounded_count, {truncated_decimal_mean("latency_ms")} AS avg_latency_ms,
           {truncated_decimal_mean("feedback_score")} AS avg_feedback_score
    FROM ({_REQUESTS_WITH_FEEDBACK}) WHERE status = 'success' GROUP BY request_date"""

OPERATIONS_KPI_TREND = f"""
    SELECT hour_start, count(*) AS request_count, avg((status = 'success')::INT) AS success_rate,
           avg((status = 'error')::INT) AS error_rate, avg(citation_flag::INT) AS citation_rate,
           avg(latency_ms) AS avg_latency_ms, avg(retrieved_chunk_count) AS avg_retrieved_chunks,
           avg((feedback_score = 1)::INT) AS positive_feedback_rate
    FROM (SELECT *, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start
           FROM ({_REQUESTS_WITH_FEEDBACK}))
    GROUP BY ROLLUP (hour_start)"""

ERROR_TYPE_BREAKDOWN = f"""
    SELECT request_date, error_type, count(*) AS error_count, count(*) / min(day_requests) AS share_of_requests
    FROM (SELECT *, count(*) OVER (PARTITION BY request_date) AS day_requests FROM ({DISTINCT_REQUESTS}))
    WHERE status = 'error' GROUP BY ALL"""

GROUNDED_REQUESTS_BY_TECHNOLOGY = """
    SELECT technology_id, technology_name, count(DISTINCT request_id) AS grounded_request_count
    FROM (SELECT request_id, unnest(flatten([h.technology_ids FOR h IN hits])) AS technology_id FROM ask_log)
    JOIN mart_technology USING (technology_id) GROUP BY ALL"""

GROUNDING_DRIFT_AUDIT = with_ctes(
    """
    SELECT request_id, [i FOR i IN logged IF NOT list_contains(today, i)] AS only_logged,
           [i FOR i IN today IF NOT list_contains(logged, i)] AS only_current, missing_chunks
    FROM compared WHERE logged <> today""",
    requests=DISTINCT_REQUESTS,
    carried="""
    SELECT request_id, flatten(list(technology_ids)) AS ids, count(DISTINCT chunk_id) AS found
    FROM (SELECT request_id, unnest(chunk_ids) AS chunk_id FROM requests) JOIN knowledge_chunks USING (chunk_id)
    GROUP BY request_id""",
    compared=f"""
    SELECT request_id, technology_ids AS logged, {sorted_set("ids")} AS today,
           (retrieved_chunk_count - coalesce(found, 0))::INT AS missing_chunks
    FROM requests LEFT JOIN carried USING (request_id)""",
)

SERVICE_STATUS = f"""
    SELECT (SELECT count(*) FROM mart_technology) AS technology_count, {CATEGORY_COUNT} AS category_count, *
    FROM (SELECT count(DISTINCT request_id) AS request_count FROM ask_log)
    LEFT JOIN (SELECT request_id AS latest_request_id, requested_at AS latest_requested_at, status AS latest_status,
                      latency_ms AS latest_latency_ms, retrieved_chunk_count AS latest_chunk_count,
                      citation_flag AS latest_citation_flag, coalesce(model_name, '') AS latest_model_name
               FROM ({DISTINCT_REQUESTS}) ORDER BY logged_at DESC, request_id DESC LIMIT 1) ON true"""
