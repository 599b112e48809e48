"""Build citations, prompts and answers from retrieved chunks."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    format_string,
    lit,
    pandas_udf,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from lorelake.functions.arrays import (
    collect_ordered,
    null_to_empty_array,
    sorted_distinct,
    string_array_literal,
    total,
)
from lorelake.functions.requests import (
    has_hits,
    hit_technology_ids,
    question_fault,
    is_successful,
)
from lorelake.functions.text import (
    is_blank,
    null_to_empty,
    squeeze,
    strip,
    strip_to_null,
    words,
)
from lorelake.operators.embeddings import word_weights
from lorelake.operators.frames import with_columns_evaluated_once, top_per_group
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import materialize

# Fallback answer when there is no evidence. Korean for "This can't be confirmed from the sources."
NO_EVIDENCE_ANSWER = "근거 자료에서 확인할 수 없습니다."

# Metadata fields of a context block, in the order they appear in the prompt.
CONTEXT_FIELDS = (
    "chunk_id",
    "source_id",
    "technology",
    "technology_ids",
    "category",
    "architecture_layer",
    "evidence_type",
)

# Chunk metadata fields included in each citation.
CITATION_FIELDS = (*CONTEXT_FIELDS, "company")

# English stop words. They never count toward relevance, even when a small corpus gives them a high IDF.
STOP_WORDS = (
    "a about an and any are as at be by can did do does for from has have how i if in is it its me my no not of on or "
    "our that the their there these this to us was we were what when where which who why will with you your"
).split()


def extract_logged_responses(ask_log: DataFrame) -> DataFrame:
    """Return the answer, citations and grounding technologies for each successful, valid request."""
    citations = transform(
        array_compact("hits"), lambda hit: hit.dropFields("technology_ids")
    )
    answer = coalesce(
        when(has_hits(), strip_to_null("answer")), lit(NO_EVIDENCE_ANSWER)
    )
    return (
        ask_log.filter(is_successful() & question_fault().isNull())
        .select(
            "request_id",
            has_hits().alias("grounded"),
            answer.alias("answer"),
            null_to_empty_array(citations).alias("citations"),
            hit_technology_ids().alias("technology_ids"),
        )
        .distinct()
    )


def build_guarded_results(assessment: DataFrame, cited_hits: DataFrame) -> DataFrame:
    """Build one result per assessed question. Out-of-domain questions keep their hits but get no citations."""
    retrieved = cited_hits.groupBy("question_id").agg(
        collect_ordered("chunk_id", by="hit_rank").alias("chunk_ids"),
        sorted_distinct(flatten(collect_list("technology_ids"))).alias("ids"),
    )
    is_grounded = col("in_domain") & col("chunk_ids").isNotNull()
    return assessment.join(retrieved, "question_id", "left").select(
        "question_id",
        is_grounded.alias("grounded"),
        "reason",
        null_to_empty_array("chunk_ids").alias("retrieved_chunk_ids"),
        when(is_grounded, col("chunk_ids"))
        .otherwise(string_array_literal())
        .alias("cited_chunk_ids"),
        when(is_grounded, col("ids"))
        .otherwise(string_array_literal())
        .alias("technology_ids"),
    )


def with_citation_metadata(results: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``citations`` with the metadata of ``retrieved_chunk_ids``, in order. Null arrays become empty."""
    array_columns = {name for name, dtype in chunks.dtypes if dtype.startswith("array")}
    citation = struct(
        *(
            null_to_empty_array(name).alias(name) if name in array_columns else name
            for name in CITATION_FIELDS
        )
    )
    hits = results.select(
        "question_id", posexplode("retrieved_chunk_ids").alias("hit_index", "chunk_id")
    )
    cited_hits = lookup_join(
        hits,
        chunks.select("chunk_id", citation.alias("citation")),
        "chunk_id",
        "inner",
        keys_from=hits,
    )
    citations = cited_hits.groupBy("question_id").agg(
        collect_ordered("citation", by="hit_index").alias("citations")
    )
    return results.join(citations, "question_id", "left").withColumn(
        "citations", null_to_empty_array("citations")
    )


def build_prompts(ask_log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Build a model prompt for each request that has a question and at least one hit on a known chunk."""
    metadata = (
        concat(lit(f"[{name}="), concat_ws(", ", name), lit("]"))
        for name in CONTEXT_FIELDS
    )
    blocks = chunks.select(
        "chunk_id", concat_ws("\n", *metadata, null_to_empty("content")).alias("block")
    )
    context = array_join(collect_ordered("block", by="hit_index"), "\n\n---\n\n")
    prompt = concat(
        lit("QUESTION:\n"), "question", lit("\n\nRETRIEVAL CONTEXT:\n"), context
    )
    return (
        lookup_join(
            _explode_hits(_select_questions(ask_log)), blocks, "chunk_id", "inner"
        )
        .groupBy("request_id", "question")
        .agg(count("*").cast("int").alias("block_count"), prompt.alias("prompt"))
        .drop("question")
    )


def generate_model_answers(
    prompts: DataFrame,
    model_factory: Callable[[], Callable[[list[str]], Sequence[str]]],
) -> DataFrame:
    """Generate answers for the output of :func:`build_prompts` with a caller-supplied language model.

    ``model_factory`` runs once per task and returns a function that answers a batch of prompts. Prompts
    are deduplicated, and answers are materialized so downstream steps never repeat the model calls.
    """

    @pandas_udf("string")
    def generate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for batch in batches:
            yield pd.Series(model(batch.tolist()), dtype=object)

    model_answers = materialize(
        prompts.select("prompt").distinct().withColumn("answer", generate("prompt"))
    )
    answer = coalesce(strip_to_null("answer"), lit(NO_EVIDENCE_ANSWER))
    return lookup_join(prompts, model_answers, "prompt").select(
        "request_id", answer.alias("answer")
    )


def generate_extractive_answers(
    ask_log: DataFrame, chunks: DataFrame, sentences: int = 2
) -> DataFrame:
    """Generate answers without a model by quoting and citing the most relevant retrieved sentences.

    Relevance is the summed inverse document frequency (IDF) of the words shared with the question, excluding
    stop words. A request with no relevant sentence gets ``NO_EVIDENCE_ANSWER`` and no citations.
    """
    sentence = explode(array_distinct(split(squeeze("content"), "(?<=[.!?]) "))).alias(
        "sentence"
    )
    chunk_sentences = chunks.select("chunk_id", sentence).withColumn(
        "offered", words("sentence")
    )
    questions = materialize(_select_questions(ask_log))
    query_terms = questions.withColumn(
        "word",
        explode(array_except(words("question"), string_array_literal(STOP_WORDS))),
    )
    weighted_terms = lookup_join(
        query_terms.drop("question"), word_weights(chunks, "content"), "word", "inner"
    )
    terms_by_request = weighted_terms.groupBy("request_id", "ids").agg(
        collect_ordered(struct("word", "weight"), by="word").alias("wanted")
    )
    matched_terms = F.filter(
        "wanted", lambda term: array_contains("offered", term["word"])
    )
    scored_sentences = (
        with_columns_evaluated_once(
            lookup_join(
                _explode_hits(terms_by_request), chunk_sentences, "chunk_id", "inner"
            ),
            closeness=total(matched_terms["weight"], "double"),
        )
        .filter(col("closeness") > 0)
        .groupBy("request_id", "sentence", "closeness")
        .agg(F.min(struct("hit_index", "chunk_id")).alias("hit"))
    )
    top_sentences = top_per_group(
        scored_sentences,
        "request_id",
        [desc("closeness"), "hit", "sentence"],
        sentences,
        "place",
    )
    answers = top_sentences.groupBy("request_id").agg(
        array_join(
            collect_ordered(
                format_string("%s [%s]", "sentence", "hit.chunk_id"), by="place"
            ),
            " ",
        ).alias("answer"),
        array_distinct(collect_ordered("hit.chunk_id", by="place")).alias(
            "cited_chunk_ids"
        ),
    )
    return questions.join(answers, "request_id", "left").select(
        "request_id",
        col("answer").isNotNull().alias("grounded"),
        coalesce("answer", lit(NO_EVIDENCE_ANSWER)).alias("answer"),
        null_to_empty_array("cited_chunk_ids").alias("cited_chunk_ids"),
    )


def _select_questions(ask_log: DataFrame) -> DataFrame:
    questions = ask_log.filter(~is_blank("question"))
    return questions.select(
        "request_id",
        strip("question").alias("question"),
        col("hits.chunk_id").alias("ids"),
    ).distinct()


def _explode_hits(questions: DataFrame) -> DataFrame:
    return questions.select("*", posexplode("ids").alias("hit_index", "chunk_id")).drop(
        "ids"
    )
