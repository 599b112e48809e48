"""Readers for the Bronze layer: raw CSV deliveries under ``<entity>/yyyy/MM/dd``.

Each ingestion run adds a numbered directory to its date partition, and the highest number supersedes
the others. CSV files that external tools write directly to the date partition are treated as delivery 0.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    struct,
    to_date,
    trim,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from lorelake.errors import require
from lorelake.functions.numbers import parse_integer
from lorelake.operators.frames import union_all
from lorelake.operators.joins import lookup_join
from lorelake.schemas import DATE, ENTITY_SCHEMAS, schema
from lorelake.storage.files import FileSystem
from lorelake.storage.formats import FORMATS

BRONZE_FORMAT = FORMATS["quoted_csv"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DELIVERY_PATH_PATTERN = r"/(\d{4}/\d\d/\d\d)/(?:(\d+)/)?[^/]+\z"


def date_partition_path(bronze_dir: str, entity: str, ingest_date: date) -> str:
    """Return the path of an entity's partition for the given ingest date."""
    return f"{bronze_dir}/{entity}/{ingest_date:%Y/%m/%d}"


def list_current_deliveries(
    spark: SparkSession, bronze_dir: str, entity: str
) -> dict[date, tuple[int, list[str]]]:
    """Return the number and paths of the latest delivery for each ingest date."""
    paths = defaultdict(list)
    for path in FileSystem(spark, bronze_dir).glob(
        f"{bronze_dir}/{entity}/[0-9]*/[0-9]*/[0-9]*/*"
    ):
        year, month, day, name = path.split("/")[-4:]
        if name.isdigit() or name.endswith(".csv"):
            paths[
                date(int(year), int(month), int(day)),
                int(name) if name.isdigit() else 0,
            ].append(path)
    return {
        day: (delivery_number, paths[day, delivery_number])
        for day, delivery_number in sorted(paths)
    }


def read_bronze(
    spark: SparkSession, bronze_dir: str, entity: str, since: date = date.min
) -> DataFrame:
    """Read an entity as string columns plus ``ingest_date``, pruning partitions before ``since``."""
    deliveries = list_current_deliveries(spark, bronze_dir, entity)
    paths = [
        path
        for day, (_, day_paths) in deliveries.items()
        if day >= since
        for path in day_paths
    ]
    require(bool(paths), f"{bronze_dir} holds no delivery of {entity}")
    return read_deliveries(spark, entity, paths)


def read_deliveries(spark: SparkSession, entity: str, paths: list[str]) -> DataFrame:
    """Read the given delivery paths, as returned by :func:`list_current_deliveries`."""
    return (
        BRONZE_FORMAT.reader(spark, ENTITY_SCHEMAS[entity])
        .load(paths)
        .withColumn("ingest_date", _ingest_date_from_path())
    )


def open_bronze(
    spark: SparkSession, bronze_dir: str, since: date = date.min
) -> dict[str, DataFrame]:
    """Read each available entity from ``bronze_<entity>.parquet``, falling back to date-partitioned CSV."""
    fs, entity_dfs = FileSystem(spark, bronze_dir), {}
    for entity, entity_schema in ENTITY_SCHEMAS.items():
        parquet_path = f"{bronze_dir}/bronze_{entity}.parquet"
        if fs.exists(parquet_path):
            df = spark.read.schema(
                schema(*entity_schema.names, ("ingest_date", DATE))
            ).parquet(parquet_path)
            entity_dfs[entity] = df.filter(col("ingest_date") >= since.isoformat())
        elif fs.exists(f"{bronze_dir}/{entity}"):
            entity_dfs[entity] = read_bronze(spark, bronze_dir, entity, since)
    return entity_dfs


def stream_bronze(
    spark: SparkSession, bronze_dir: str, entity: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an entity's rows with their ``delivery`` number, including superseded deliveries."""
    return _read_file_stream(
        BRONZE_FORMAT.stream_reader(spark, ENTITY_SCHEMAS[entity]),
        f"{bronze_dir}/{entity}",
        files_per_batch,
    )


def stream_deliveries(
    spark: SparkSession, bronze_dir: str, entity: str, files_per_batch: int = 1000
) -> DataFrame:
    """Extend :func:`stream_bronze` with one marker row per file so that empty deliveries are detected."""
    file_reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    markers_df = _read_file_stream(
        file_reader, f"{bronze_dir}/{entity}", files_per_batch
    ).drop("path")
    records_df = stream_bronze(spark, bronze_dir, entity, files_per_batch)
    return union_all(
        df.withColumn("is_record", lit(df is records_df))
        for df in (records_df, markers_df)
    )


def filter_latest_delivery(df: DataFrame) -> DataFrame:
    """Keep the rows from each source's latest ingest date. Null source IDs form a single group."""
    # Wrap source_id in a struct to make the join key null-safe.
    keyed_df = df.withColumn("_source", struct("source_id"))
    latest_dates_df = keyed_df.groupBy("_source").agg(
        F.max("ingest_date").alias("ingest_date")
    )
    return lookup_join(
        keyed_df, latest_dates_df, ["_source", "ingest_date"], "semi"
    ).select(*df.columns)


def get_latest_claims(bronze_technology_df: DataFrame) -> DataFrame:
    """Return deduplicated claims from each source's latest delivery, with ordinals parsed as integers."""
    claims_df = bronze_technology_df.select(
        "source_id",
        "ingest_date",
        "extract_record_id",
        *(
            parse_integer(trim(name)).alias(name)
            for name in ("source_row_number", "source_line_number", "item_number")
        ),
        "evidence_type",
        "category_raw",
        "technology_raw",
    )
    return filter_latest_delivery(claims_df).distinct()


def _read_file_stream(
    reader: DataStreamReader, input_dir: str, files_per_batch: int
) -> DataFrame:
    df = reader.load(
        input_dir,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
        maxFilesPerTrigger=files_per_batch,
    )
    delivery_number = regexp_extract(
        "_metadata.file_path", _DELIVERY_PATH_PATTERN, 2
    ).try_cast("int")
    return df.withColumns(
        {
            "ingest_date": _ingest_date_from_path(),
            "delivery": zeroifnull(delivery_number),
        }
    )


def _ingest_date_from_path() -> Column:
    return to_date(
        regexp_extract("_metadata.file_path", _DELIVERY_PATH_PATTERN, 1), "yyyy/MM/dd"
    )
