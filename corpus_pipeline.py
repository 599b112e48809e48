"""Prepare a training corpus from raw documents: filter, deduplicate, redact, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage is checkpointed as Parquet in the shared directory and read back by the next, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input columns.

Every stage handles text of any length without truncation, returns empty output for empty input, and tolerates
extra columns with any name. Null and duplicate handling is documented on each stage and its operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lorelake.llm import bpe, mixing, near_duplicates, quality, secret_scan
from lorelake.llm.queries import SOURCE_WEIGHTS, VOCABULARY, token_digests
from lorelake.session import build_session
from lorelake.sources.tables import Tables
from lorelake.storage.scratch import scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a mostly failing source."""
    return quality.evaluate_quality(docs).kept()


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Documents without words are not clustered."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted rows. Other rows, including null text, are unchanged."""
    redacted_df = secret_scan.redact_secrets(docs)
    n_chars = when(col("text").contains(secret_scan.MASK), length("text")).otherwise(
        col("n_chars")
    )
    return (
        redacted_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document 0-3 times, preserving its id, to match the source weights. Null counts as a source."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(*SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text), with digests of the ids and of the decoded text."""
    encoded_df = bpe.encode_texts(
        docs, bpe.resolve_tokenizer_uri(VOCABULARY), decode_again=True
    )
    return encoded_df.select("doc_id", "lang", "source", "token_ids", *token_digests())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, freeing each stage's scratch space when it ends."""
    docs = Tables(spark, sf_dir).as_stored("documents")
    for name, stage in STAGES:
        checkpoint_path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the tokenized corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
