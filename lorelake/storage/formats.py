"""File formats, each with a single set of options shared by its reader and writer."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed for values to round-trip unchanged."""

    source: str
    options: Mapping[str, object] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        return spark.read.format(self.source).schema(schema).options(**self.options)

    def stream_reader(
        self, spark: SparkSession, schema: StructType
    ) -> DataStreamReader:
        return (
            spark.readStream.format(self.source).schema(schema).options(**self.options)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.source).options(**self.options)


# RFC 4180 with header validation. Multiline CSV files aren't splittable, so the number of
# records per file is capped instead. Nulls and empty strings are both read back as null.
_CSV = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "maxRecordsPerFile": 100_000,
}

FORMATS = {
    "parquet": FileFormat("parquet"),
    "orc": FileFormat("orc"),
    "jsonl": FileFormat(
        "json",
        {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"},
    ),
    "csv": FileFormat("csv", _CSV),
    "quoted_csv": FileFormat("csv", {**_CSV, "quoteAll": True}),
}
