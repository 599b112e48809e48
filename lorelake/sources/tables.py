"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lorelake.schemas import INPUT_SCHEMAS
from lorelake.sources.inline import empty_table
from lorelake.storage.files import FileSystem


@dataclass(frozen=True)
class Tables:
    """Exposes each input table as an attribute, read with its declared schema, e.g. ``tables.ask_log``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for data quality checks and profiling."""
        return self.spark.read.parquet(self.path(name))

    def optional(self, name: str) -> DataFrame:
        """Read an input table, or return an empty DataFrame if it doesn't exist."""
        exists = FileSystem(self.spark, self.data_dir).exists(self.path(name))
        return (
            getattr(self, name)
            if exists
            else empty_table(self.spark, INPUT_SCHEMAS[name])
        )

    def all_files(self) -> DataFrame:
        """Return the union of the workspace files and any case study files."""
        return self.workspace_files.unionByName(
            self.optional("case_study_files"), allowMissingColumns=True
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))
