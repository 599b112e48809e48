"""Queries that apply the corpus operators to the tables in a data directory, as ``query(spark, data_dir)``.

Where an operator's output is large, the query returns digests of it for comparing runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    size,
    transform,
)

from lorelake.functions.arrays import string_array_literal
from lorelake.functions.text import sha256
from lorelake.llm import (
    bpe,
    collocations,
    divergence,
    embedding_duplicates,
    html_extraction,
    language_id,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    toxicity,
    warc,
)
from lorelake.sources.tables import Tables
from lorelake.storage.scratch import scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_extraction.extract_main_text(
        Tables(spark, data_dir).as_stored("pages")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights 1, 2, 3, 1 ..., capped at three epochs."""
    return mixing.mix_sources(
        _read_documents(spark, data_dir), mixing.cyclic_weights(*SOURCE_WEIGHTS)
    ).allocation()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, with 25% of documents ``held_out`` from training."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    model = language_id.fit_language_model(documents.filter("NOT held_out"))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _format_spans("spans", "lang").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicates.find_near_duplicates(_read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read them back through the capture index."""
    pages = Tables(spark, data_dir).as_stored("pages")
    archive = warc.write_archive(pages, scratch_path(spark, "archive"))
    return archive.read_pages(pages).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha256("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group within its label, at a cosine similarity threshold of 0.93."""
    return embedding_duplicates.find_embedding_duplicates(
        Tables(spark, data_dir).as_stored("embeddings")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the well-known kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    known_kinds = secret_scan.SECRET_KINDS[:3]
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha256(_format_spans(filter_by_kind(*known_kinds), "kind")).alias(
            "base_sha256"
        ),
        _format_spans("secrets", "kind").alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = bpe.encode_texts(
        _read_documents(spark, data_dir),
        bpe.resolve_tokenizer_uri(VOCABULARY),
        decode_again=True,
    )
    return encoded.select("doc_id", *token_digests())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using its source as the host.

    ``base_failed`` flags a failure of either basic rule: ``too_short`` or ``repetitive``.
    """
    report = quality.evaluate_quality(
        _read_documents(spark, data_dir), carry=["doc_id"]
    )
    return report.documents().select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap(
            "failed_rules", string_array_literal(["too_short", "repetitive"])
        ).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return collocations.mine_collocations(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with 20% of the labels ``held_out`` from training."""
    documents = _read_documents(spark, data_dir)
    labels = Tables(spark, data_dir).as_stored("labels")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels.filter(~held_out))
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "log_toxic",
        "log_ordinary",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise vocabulary divergence between sources per language, and each one's 200 most distinctive terms."""
    return divergence.profile_sources(_read_documents(spark, data_dir)).report()


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and ``decoded``."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha256(concat_ws(",", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        sha256("decoded").alias("decoded_sha256"),
    ]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).as_stored("documents")


def _format_spans(spans: Column | str, field: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[field], span["start"], span["end"])
        ),
        ",",
    )
