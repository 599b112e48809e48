"""Brute-force DuckDB SQL equivalents of the retrieval queries."""

from lorelake.queries.conversations_sql import DISTINCT_REQUESTS
from lorelake.queries.sql_text import (
    blank_to_null,
    sorted_set,
    collapse_whitespace,
    with_ctes,
)

_WORD_PATTERN = r"'[\pL\pN]+'"
_PASSES_FILTER = """
    CASE WHEN filter_field IS NULL OR filter_value IS NULL THEN true
         ELSE list_contains(CASE filter_field WHEN 'technology' THEN technology WHEN 'category' THEN category
                                WHEN 'architecture_layer' THEN architecture_layer WHEN 'company' THEN company
                                WHEN 'evidence_type' THEN [evidence_type] WHEN 'source_id' THEN [source_id] END,
                            filter_value) END"""


def usable(vector: str) -> str:
    return f"""coalesce(len({vector}) = 32 AND len([x FOR x IN {vector} IF isfinite(x)]) = 32
                        AND len([x FOR x IN {vector} IF x <> 0]) > 0, false)"""


def _top_five_hits_sql(scores_sql: str, condition: str = "true") -> str:
    return f"""
        SELECT question_id,
               (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, chunk_id))::INT AS hit_rank,
               chunk_id, score
        FROM ({scores_sql}) JOIN probe_questions USING (question_id) JOIN knowledge_chunks USING (chunk_id)
        WHERE {condition} QUALIFY hit_rank <= 5"""


def _rank_fusion_sql(text_hits_sql: str, vector_hits_sql: str) -> str:
    return with_ctes(
        """
        SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id))::INT
               AS hit_rank,
               * EXCLUDE (question_id)
        FROM (SELECT question_id, chunk_id,
               coalesce(1 / (60 + t.hit_rank), 0) + coalesce(1 / (60 + v.hit_rank), 0) AS score,
                     t.hit_rank AS text_rank, v.hit_rank AS vector_rank
              FROM text_hits t FULL JOIN vector_hits v USING (question_id, chunk_id))
        QUALIFY hit_rank <= 5""",
        text_hits=text_hits_sql,
        vector_hits=vector_hits_sql,
    )


_TEXT_SCORES = with_ctes(
    f"""
    SELECT question_id, chunk_id, sum(weight) AS score
    FROM (SELECT DISTINCT question_id, unnest(regexp_extract_all(lower(question), {_WORD_PATTERN})) AS token
           FROM probe_questions)
    JOIN weights USING (token) GROUP BY ALL""",
    frequencies=f"""
    SELECT chunk_id, token, count(*) AS tf
    FROM (SELECT chunk_id, unnest(regexp_extract_all(lower(part), {_WORD_PATTERN})) AS token
          FROM (SELECT chunk_id, unnest(list_concat([content], technology, category, company)) AS part
                 FROM knowledge_chunks))
    GROUP BY ALL""",
    weights="""
    SELECT chunk_id, token, count(*) OVER (PARTITION BY token) AS n, sum(tf) OVER (PARTITION BY chunk_id) AS len,
           ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean)) AS weight
    FROM frequencies, (SELECT count(DISTINCT chunk_id) AS total, sum(tf) / count(DISTINCT chunk_id) AS mean
                       FROM frequencies)""",
)
_COSINES = f"""
    SELECT question_id, chunk_id, list_cosine_similarity(asked, offered) AS score
    FROM (SELECT question_id, question_vector::DOUBLE[] AS asked FROM probe_questions
           WHERE {usable("question_vector")}),
         (SELECT chunk_id, content_vector::DOUBLE[] AS offered FROM knowledge_chunks
         WHERE {usable("content_vector")})"""

TEXT_SEARCH = _top_five_hits_sql(_TEXT_SCORES)
VECTOR_SEARCH = _top_five_hits_sql(_COSINES)

HYBRID_SEARCH = f"""
    SELECT hits.*, source_id, evidence_type, coalesce(technology_ids, []) AS technology_ids
    FROM ({_rank_fusion_sql(TEXT_SEARCH, VECTOR_SEARCH)}) hits JOIN knowledge_chunks USING (chunk_id)"""

SCORED_HYBRID_SEARCH = with_ctes(
    f"""
    SELECT question_id, hits.hit_rank, chunk_id, hits.score, text_rank, by_text.score AS text_score, vector_rank
    FROM ({_rank_fusion_sql("FROM by_text", VECTOR_SEARCH)}) hits LEFT JOIN by_text USING (question_id, chunk_id)""",
    by_text=TEXT_SEARCH,
)

FILTERED_SEARCH = f"""
    SELECT question_id, hit_rank, chunk_id, score
    FROM ({_rank_fusion_sql(_top_five_hits_sql(_TEXT_SCORES, _PASSES_FILTER), _top_five_hits_sql(_COSINES, _PASSES_FILTER))})"""

SEARCH_FACETS = """
    SELECT facet_field, facet_value, count(DISTINCT chunk_id) AS chunk_count
    FROM (SELECT chunk_id, facet_field, unnest(listed) AS facet_value
          FROM (UNPIVOT (SELECT chunk_id, [source_id] AS source_id, [evidence_type] AS evidence_type, technology,
                                technology_ids, category, architecture_layer, company FROM knowledge_chunks)
                ON COLUMNS(* EXCLUDE (chunk_id)) INTO NAME facet_field VALUE listed))
    WHERE facet_value <> '' GROUP BY ALL"""

_BEST_SCORES = f"""
    SELECT *, coalesce(best, 0) AS max_search_score
    FROM probe_questions LEFT JOIN (SELECT question_id, max(score) AS best FROM ({_TEXT_SCORES}) GROUP BY ALL)
    USING (question_id)"""

_DOMAIN_EVIDENCE = with_ctes(
    f"""
    SELECT question_id, question_id IN (SELECT question_id FROM texts JOIN terms ON contains(text, term)) AS term_hit,
           max_search_score, max_search_score >= 3.961351 AS passes
    FROM ({_BEST_SCORES})""",
    texts=f"SELECT question_id, {collapse_whitespace('lower(question)')} AS text FROM probe_questions",
    terms=f"""
    SELECT * FROM (SELECT {collapse_whitespace("lower(technology_name)")} AS term FROM mart_technology
                   UNION SELECT {collapse_whitespace("lower(alias_text)")} FROM technology_alias)
    WHERE length(term) >= 4 AND term NOT IN ('data', 'portal', 'backend', 'analysis', 'service', 'services',
    'cloud')""",
)

ASSESS_GROUNDING = f"""
    SELECT * EXCLUDE (passes), term_hit OR passes AS in_domain,
           CASE WHEN term_hit THEN 'AUTHORITATIVE_TECH_TERM' WHEN passes THEN 'SEARCH_SCORE_PASS'
                ELSE 'SEARCH_SCORE_BELOW_DOMAIN_THRESHOLD' END AS reason
    FROM ({_DOMAIN_EVIDENCE})"""

CALIBRATE_GROUNDING_THRESHOLD = f"""
    SELECT count(*) FILTER (domain_label) AS positive_count, count(*) FILTER (NOT domain_label) AS negative_count,
           min(max_search_score) FILTER (domain_label) AS min_positive,
           max(max_search_score) FILTER (NOT domain_label) AS max_negative, min_positive > max_negative AS separated,
           CASE separated WHEN true THEN (min_positive + max_negative) / 2 WHEN false THEN max_negative * 1.2 END
               AS threshold,
           CASE separated WHEN true THEN 'MIDPOINT_SEPARATED_CALIBRATION'
                          WHEN false THEN 'NEGATIVE_CEILING_WITH_TECH_TERM_OVERRIDE' END AS calibration_method,
           coalesce(threshold > 0, false) AS usable
    FROM ({_BEST_SCORES})"""

ANSWER_QUESTIONS = f"""
    SELECT question_id, in_domain AND found IS NOT NULL AS grounded, reason, coalesce(found, []) AS retrieved_chunk_ids,
           if(grounded, found, []) AS cited_chunk_ids, if(grounded, {sorted_set("ids")}, []) AS technology_ids
    FROM probe_questions JOIN ({ASSESS_GROUNDING}) USING (question_id)
    LEFT JOIN (SELECT question_id, list(chunk_id ORDER BY hit_rank) AS found, flatten(list(technology_ids)) AS ids
               FROM ({HYBRID_SEARCH}) GROUP BY question_id) USING (question_id)
    WHERE {blank_to_null("question")} IS NOT NULL AND length(question) <= 4000"""

ASK_RESULTS = f"""
    SELECT request_id, citation_flag AS grounded,
           coalesce(if(citation_flag, {blank_to_null("answer")}, NULL), '근거 자료에서 확인할 수 없습니다.') AS answer,
           coalesce([struct_pack(chunk_id := h.chunk_id, source_id := h.source_id, evidence_type := h.evidence_type)
                     FOR h IN hits IF h IS NOT NULL], []) AS citations, technology_ids
    FROM ({DISTINCT_REQUESTS}) WHERE status = 'success' AND asked IS NOT NULL AND length(question) <= 4000"""

PROMPT_CONTEXTS = with_ctes(
    r"""
    SELECT request_id, count(*)::INT AS block_count,
           E'QUESTION:\n' || asked || E'\n\nRETRIEVAL CONTEXT:\n' || string_agg(block, E'\n\n---\n\n' ORDER BY n)
               AS prompt
    FROM cited JOIN blocks USING (chunk_id) WHERE asked IS NOT NULL GROUP BY request_id, asked""",
    cited=f"""
    SELECT request_id, asked, unnest(chunk_ids) AS chunk_id, generate_subscripts(chunk_ids, 1) AS n
    FROM ({DISTINCT_REQUESTS})""",
    blocks=r"""
    SELECT chunk_id, concat(
        '[chunk_id=', chunk_id, E']\n[source_id=', source_id, E']\n[technology=', array_to_string(technology, ', '),
        E']\n[technology_ids=', array_to_string(technology_ids, ', '), E']\n[category=',
        array_to_string(category, ', '),
        E']\n[architecture_layer=', array_to_string(architecture_layer, ', '), E']\n[evidence_type=', evidence_type,
        E']\n', content) AS block
    FROM knowledge_chunks""",
)
