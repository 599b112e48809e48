"""Tests for the corpus queries on the generated tables."""

import re
from collections import Counter
from html import unescape
from itertools import cycle

import duckdb
import pytest

from lorelake.llm import queries, queries_sql
from tests.helpers import recorded_plans, rows
from tests.llm.corpus import split_words
from tests.oracle import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.embedding_groups: queries_sql.EMBEDDING_GROUPS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, small, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(small.path(table)).create_view(table)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(query(spark, small.data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.secret_findings, queries.quality_verdicts]
)
def test_query_plans_avoid_python_udfs_and_cross_joins(spark, tiny, query):
    with recorded_plans() as plans:
        query(spark, tiny.data_dir).write.format("noop").mode("append").save()
    assert plans and not [
        plan
        for plan in plans
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    ]


def test_page_texts_extracts_article_text(spark, small):
    def extract_article(html):
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", html)[1]
                )
            ).split()
        )

    pages = rows(small.as_stored("pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert rows(queries.page_texts(spark, small.data_dir)) == expected


def test_language_detection_is_accurate_on_held_out_documents(spark, small):
    predictions_df = queries.document_languages(spark, small.data_dir).join(
        small.as_stored("documents"), "doc_id"
    )
    held_out = rows(predictions_df.filter("held_out"), "lang", "lang_pred", "score")
    assert 200 < len(held_out) < 300 and all(0 <= score <= 1 for *_, score in held_out)
    assert sum(
        lang == predicted_lang for lang, predicted_lang, _ in held_out
    ) >= 0.97 * len(held_out)


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, small):
    scored_df = queries.toxicity_scores(spark, small.data_dir).join(
        small.as_stored("labels"), "doc_id", "left"
    )
    scored_rows = rows(scored_df, "held_out", "toxic", "predicted", "score")
    assert len(scored_rows) == small.as_stored("documents").count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, predicted, score in scored_rows
    )
    for label in (0, 1):
        predictions = [
            predicted
            for held_out, toxic, predicted, _ in scored_rows
            if held_out and toxic == label
        ]
        assert predictions and predictions.count(label) >= 0.9 * len(predictions)


def test_source_mix_targets_match_reference_water_filling(spark, small):
    documents = rows(small.as_stored("documents"), "doc_id", "source", "text")
    sizes = Counter()
    for _, source, text in documents:
        sizes[source] += len(split_words(text))
    weights = dict(zip(sorted(sizes), cycle([1, 2, 3])))
    targets = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        remaining_weight = sum(
            weights[other] for other in sizes if other not in targets
        )
        weighted_share = (
            (sizes.total() - sum(targets.values())) * weights[source] / remaining_weight
        )
        targets[source] = min(weighted_share, 3 * sizes[source])

    mix_rows = rows(
        queries.source_mix(spark, small.data_dir), "doc_id", "size", "target", "taken"
    )
    sampled = Counter()
    for (doc_id, source, text), row in zip(documents, mix_rows, strict=True):
        assert (
            row[:3] == (doc_id, len(split_words(text)), pytest.approx(targets[source]))
            and row[3] <= 3 * row[1]
        )
        sampled[source] += row[3]
    assert sampled == pytest.approx(targets, rel=0.1)
