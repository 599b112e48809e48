"""DuckDB reference SQL for the conversation queries."""

from lorelake.queries.sql_text import blank_to_null, sorted_set, strip, with_ctes

DISTINCT_REQUESTS = f"""
    SELECT DISTINCT ON (request_id) *, (requested_at AT TIME ZONE 'UTC')::DATE AS request_date,
           date_trunc('millisecond', requested_at) AS request_timestamp, {blank_to_null("question")} AS asked,
           coalesce(len(hits) > 0, false) AS citation_flag,
           coalesce([h.chunk_id FOR h IN hits IF h.chunk_id IS NOT NULL], []) AS chunk_ids,
           list_unique(chunk_ids)::INT AS retrieved_chunk_count,
           {sorted_set("flatten([h.technology_ids FOR h IN hits])")} AS technology_ids
    FROM ask_log"""

_TURNS = f"""
    SELECT * REPLACE (coalesce({blank_to_null("session_id")}, request_id) AS session_id)
    FROM ({DISTINCT_REQUESTS}) WHERE status = 'success' AND asked IS NOT NULL"""

UPSERT_SESSIONS = f"""
    SELECT session_id,
           coalesce(any_value({blank_to_null("user_id")} ORDER BY requested_at DESC, request_id DESC), 'anonymous') AS user_id,
           coalesce(any_value({blank_to_null("channel")} ORDER BY requested_at DESC, request_id DESC), 'unknown') AS channel,
           min(requested_at) AS created_at, max(requested_at) AS updated_at
    FROM ({_TURNS}) GROUP BY session_id"""

PERSIST_CONVERSATIONS = with_ctes(
    """
    SELECT request_id AS interaction_id, 'assistant' AS message_role, session_id, coalesce(answer, '') AS content,
           citation_flag AS grounded, chunk_ids AS cited_chunk_ids, technology_ids, requested_at AS created_at
    FROM turns
    UNION ALL SELECT request_id, 'user', session_id, asked, NULL, [], [], requested_at FROM turns""",
    turns=_TURNS,
)

VALIDATE_FEEDBACK = f"""
    SELECT feedback_id,
           CASE WHEN session_id = '' THEN 'missing_session' WHEN interaction_id = '' THEN 'missing_interaction'
                WHEN score NOT BETWEEN -1 AND 1 THEN 'bad_score' ELSE 'accepted' END AS outcome,
           * EXCLUDE (feedback_id)
    FROM (SELECT DISTINCT feedback_id, coalesce({strip("session_id")}, '') AS session_id,
                 coalesce({strip("interaction_id")}, '') AS interaction_id, coalesce(score, 0) AS score,
                 coalesce(comment_text, '') AS comment_text, coalesce(nullif(user_id, ''), 'anonymous') AS user_id,
                 created_at
          FROM feedback_log)"""

ACCEPTED_FEEDBACK = f"SELECT * FROM ({VALIDATE_FEEDBACK}) WHERE outcome = 'accepted'"

SESSION_BUNDLES = with_ctes(
    f"""
    SELECT session_id, entry_kind, entry_number, user_id, channel, interaction_id, message_role, score, entry_text,
           entries.created_at
    FROM entries JOIN ({UPSERT_SESSIONS}) USING (session_id)""",
    entries=f"""
    SELECT session_id, 'message' AS entry_kind, interaction_id, message_role, content AS entry_text, created_at,
           row_number() OVER (PARTITION BY session_id ORDER BY created_at, interaction_id, message_role DESC)
               AS entry_number
    FROM ({PERSIST_CONVERSATIONS})
    UNION ALL BY NAME
    SELECT session_id, 'feedback' AS entry_kind, interaction_id, score, comment_text AS entry_text, created_at,
           row_number() OVER (PARTITION BY session_id ORDER BY created_at, feedback_id) AS entry_number
    FROM ({ACCEPTED_FEEDBACK})""",
)

DISLIKED_SESSION_BUNDLES = f"""
    FROM ({SESSION_BUNDLES}) WHERE session_id IN (SELECT session_id FROM ({ACCEPTED_FEEDBACK}) WHERE score < 0)"""
