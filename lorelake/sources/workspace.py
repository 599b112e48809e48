"""Workspaces: the raw files of each source, one row per file with its full text in ``content``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, try_validate_utf8, xxhash64

from lorelake.errors import require
from lorelake.storage.files import FileSystem

KNOWLEDGE_PATH = "source/knowledge.md"
COMPONENTS_PATH = "docs/status.md"
EVIDENCE_PATH = "docs/evidence.md"
ARCHITECTURE_PATH = "docs/architecture.md"
USE_CASES_PATH = "landing/company_usecase.csv"
CHUNKS_PATH = "rag/knowledge_chunks.jsonl"
REQUEST_DETAIL_PATH = "snapshot/AIRequestDetail.csv"
EXECUTIVE_SUMMARY_PATH = "snapshot/ExecutiveSummary.csv"


def filter_files_by_path(files_df: DataFrame, *paths: str) -> DataFrame:
    """Keep the files whose ``file_path`` is in ``paths``, across all workspaces."""
    return files_df.filter(col("file_path").isin(*paths))


def read_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """Read the directory tree ``<root>/<source_id>/<file_path>`` into a DataFrame of workspace files.

    ``content`` is null for invalid UTF-8. ``locked_sha256`` is always null; join in the locked checksums if needed.
    """
    root_matches = FileSystem(spark, root).glob(root)
    require(len(root_matches) == 1, f"{root} is not a folder of workspaces")
    path_pattern = f"^{re.escape(root_matches[0])}/([^/]+)/(.+)"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files_df.filter(col("path").rlike(path_pattern)).select(
        xxhash64("path").alias("file_id"),
        regexp_extract("path", path_pattern, 1).alias("source_id"),
        regexp_extract("path", path_pattern, 2).alias("file_path"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
        lit(None).cast("string").alias("locked_sha256"),
        col("modificationTime").alias("modified_at"),
    )
