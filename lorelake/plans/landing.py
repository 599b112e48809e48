"""Extract the five landing entities from Markdown sources and write them as CSV with a manifest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lorelake.errors import require
from lorelake.functions.text import sha256
from lorelake.operators.extraction import (
    build_file_manifest,
    knowledge_tables,
    build_landing_entities,
)
from lorelake.operators.frames import union_all
from lorelake.operators.rules import require_same_rows
from lorelake.sources.csv_documents import parse_company_use_cases, find_empty_csv_files
from lorelake.sources.workspace import (
    KNOWLEDGE_PATH,
    USE_CASES_PATH,
    filter_files_by_path,
)
from lorelake.storage.scratch import materialize
from lorelake.storage.store import Snapshot, TableStore


def extract_to_landing(
    files: DataFrame, landing_dir: str, manifest_dir: str
) -> TableStore:
    """Extract all valid source documents to the landing zone and return the manifest.

    The manifest's ``sources`` table records each document's status, so an invalid one is reported without
    blocking the others; ``outputs`` records each output file's hash. Nothing is published if no technology or
    no category was found, or if a source changed while the job ran.
    """
    spark = files.sparkSession
    landing = TableStore(spark, landing_dir, "csv")
    manifest = TableStore(spark, manifest_dir)
    tables = materialize(knowledge_tables(files))

    def audit(staged: Snapshot) -> None:
        for entity in ("technology", "category"):
            require(staged.rows(entity) > 0, f"the sources yield no {entity} record")
        current_hashes = filter_files_by_path(files, KNOWLEDGE_PATH).select(
            "source_id", sha256("content").alias("source_sha256")
        )
        require_same_rows(current_hashes, tables, "a source changed during extraction")

    landing.commit(build_landing_entities(tables), audit=audit)
    manifest.commit(
        {
            "sources": build_file_manifest(tables),
            "outputs": _compute_output_hashes(landing),
        }
    )
    return manifest


def import_use_cases(files: DataFrame, output_dir: str) -> TableStore:
    """Write workspace use cases to ``use_cases`` and list the unreadable files in ``headerless_files``."""
    store = TableStore(files.sparkSession, output_dir)
    store.commit(
        {
            "use_cases": parse_company_use_cases(files),
            "headerless_files": find_empty_csv_files(
                filter_files_by_path(files, USE_CASES_PATH)
            ),
        }
    )
    return store


def _compute_output_hashes(landing: Snapshot) -> DataFrame:
    return union_all(
        landing.spark.read.load(landing.paths(entity), "binaryFile").select(
            lit(entity).alias("entity"),
            lit(landing.rows(entity)).cast("bigint").alias("entity_rows"),
            "path",
            col("length").alias("size_bytes"),
            sha256("content").alias("sha256"),
        )
        for entity in landing.tables
    )
