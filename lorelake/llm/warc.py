"""Write pages to WARC files and read them back by URL through a capture index.

Under the archive root, ``warc`` stores the records, one gzip member each, and ``index`` and ``shards``
store the :mod:`capture_index`. Index keys are a reversed-host URL key followed by the page ID, which
keeps a site's pages contiguous while allowing the captures of one URL to span multiple shards.
"""

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lorelake.errors import require
from lorelake.functions.text import null_to_empty, sha256
from lorelake.llm import warc_records
from lorelake.llm.batches import SLICE_ROWS, SLICE_SIZE
from lorelake.llm.capture_index import IndexReader, read_shards, write_index
from lorelake.llm.columns import url_key
from lorelake.llm.members import Location, MemberReader, MemberWriter
from lorelake.operators.joins import lookup_join
from lorelake.operators.sizing import get_shuffle_partitions
from lorelake.storage.files import FileSystem
from lorelake.storage.scratch import materialize, ship_library

_LOCATION_SCHEMA = "filename string, offset bigint, length bigint"
_CAPTURES_SCHEMA = (
    f"key string, url string, digest string, original_key string, {_LOCATION_SCHEMA}"
)
_PAGES_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)
_MAX_UNICODE_CHAR = "\U0010ffff"
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class Archive:
    """A WARC archive on a file system accessible to both Spark and PyArrow, such as HDFS, S3 or a shared mount.

    All read methods return ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full
    ``payload``. A revisit's payload is fetched from its original response. Unmatched lookups return
    no rows, and repeated lookups are deduplicated.
    """

    spark: SparkSession
    root: str

    def read_pages(
        self, pages: DataFrame, id_column: str = "page_id", url_column: str = "url"
    ) -> DataFrame:
        """Read the captures matching the given page IDs and URLs."""
        key = _capture_key(pages[url_column], pages[id_column])
        return self._read(pages.select(key.alias("low")).withColumn("high", col("low")))

    def read_urls(self, urls: DataFrame, url_column: str = "url") -> DataFrame:
        """Read all captures of the given URLs, including variants that normalize to the same key."""
        return self._read_prefixes(
            urls.select(_capture_key(urls[url_column], lit(None)))
        )

    def read_domains(
        self, domains: DataFrame, domain_column: str = "domain"
    ) -> DataFrame:
        """Read all captures from the given domains and their subdomains."""
        host = substring_index(
            url_key(concat(lit("http://"), domains[domain_column])), ")", 1
        )
        return self._read_prefixes(
            domains.select(
                explode(array(*(concat(host, lit(suffix)) for suffix in "),")))
            )
        )

    def read_all(self) -> DataFrame:
        """Read every capture in the archive."""
        return self._read_prefixes(self.spark.range(1).select(lit("")))

    def _read_prefixes(self, prefixes: DataFrame) -> DataFrame:
        return self._read(
            prefixes.toDF("low").withColumn(
                "high", concat("low", lit(_MAX_UNICODE_CHAR))
            )
        )

    def _read(self, ranges: DataFrame) -> DataFrame:
        """Find the index blocks for each key range, then repartition the blocks and read their records.

        Both stages sort their input, so a task reads each directory or block only once.
        """
        ship_library(self.spark)
        root = FileSystem(self.spark, self.root).qualified(self.root)
        num_partitions = get_shuffle_partitions(self.spark)
        shards = self.spark.sparkContext.broadcast(read_shards(self.spark, self.root))

        def find_blocks(key_ranges: Iterator[dict]) -> Iterator[dict]:
            with MemberReader(root) as reader:
                index = IndexReader(reader, shards.value)
                yield from (
                    key_range | block._asdict()
                    for key_range in key_ranges
                    for block in index.blocks(**key_range)
                )

        def read_records(blocks: Iterator[dict]) -> Iterator[dict]:
            with MemberReader(root) as reader:
                yield from _read_records(
                    reader, IndexReader(reader, shards.value), blocks
                )

        def repartition_and_sort(df: DataFrame, *sort_columns: str) -> DataFrame:
            return (
                materialize(df)
                .repartitionByRange(num_partitions, *sort_columns)
                .sortWithinPartitions(*sort_columns)
            )

        blocks = _map_rows(
            repartition_and_sort(ranges.distinct(), "low"),
            find_blocks,
            f"low string, high string, {_LOCATION_SCHEMA}",
        )
        return _map_rows(
            repartition_and_sort(blocks, "filename", "offset", "low"),
            read_records,
            _PAGES_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    root: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> Archive:
    """Write one record per page to a new archive, in files of about ``file_bytes``, and index the records.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as
    a response and its duplicates as revisits. Orphan files from failed tasks are never indexed.

    Null HTML becomes an empty payload, and long pages are not truncated. A missing URL is written as
    ``about:blank`` and read back as missing. A page with a null ID is a response that no revisit references.
    Duplicate rows each get a record. Other columns are ignored. Empty input produces an empty archive.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, root)
    require(not fs.exists(f"{root}/shards"), f"{root} already holds an archive")
    ship_library(spark)
    uri = fs.qualified(root)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_records(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            with MemberWriter(uri, "warc", ".warc.gz") as writer:
                writer.append(warc_records.build_warcinfo_record(writer.filename, date))
                for page in chain([first_row], rows):
                    yield page | writer.append(
                        warc_records.build_page_record(page, date)
                    )._asdict()
                    if writer.size >= file_bytes:
                        break

    payload = null_to_empty(html_column).cast("binary")
    records = pages.select(
        pages[id_column].cast("bigint"),
        pages[url_column],
        payload,
        length(payload),
        sha256(payload),
    )
    records = records.toDF("page_id", "url", "payload", "payload_bytes", "digest")
    captures = materialize(
        _map_rows(
            _mark_revisits(records, min_revisit_bytes), write_records, _CAPTURES_SCHEMA
        )
    )
    entry = to_json(struct(*captures.drop("key").columns)).alias("entry")
    write_index(captures.select("key", entry), root, block_lines)
    return Archive(spark, root)


def _capture_key(url: Column, page_id: Column) -> Column:
    return concat(
        regexp_replace(url_key(url), r"[\x00-\x20]", "%20"),
        lit(" "),
        null_to_empty(page_id.cast("string")),
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's index ``key``, and replace duplicate payloads with a ``refers_to`` reference to the original."""
    eligible = pages.filter(
        col("page_id").isNotNull() & (col("payload_bytes") >= min_revisit_bytes)
    )
    digest_groups = eligible.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("first"), count("*").alias("n")
    )
    duplicate_digests = materialize(digest_groups.filter("n > 1").drop("n"))
    original = col("first")
    is_revisit = col("page_id") > original["page_id"]
    return lookup_join(pages, duplicate_digests, "digest").select(
        *("page_id", "url", "digest", "payload_bytes"),
        _capture_key(col("url"), col("page_id")).alias("key"),
        when(is_revisit, original["page_id"]).alias("refers_to"),
        when(is_revisit, original["url"]).alias("original_url"),
        when(is_revisit, _capture_key(original["url"], original["page_id"])).alias(
            "original_key"
        ),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )


def _read_records(
    reader: MemberReader, index: IndexReader, blocks: Iterable[dict]
) -> Iterator[dict]:
    def read_record(entry: dict) -> tuple[dict[str, str], bytes]:
        return warc_records.parse_record(reader.read(_to_location(entry)))

    @functools.lru_cache(maxsize=8)
    def read_original_payload(key: str, digest: str) -> bytes:
        for entry in index.find(key):
            if entry["digest"] == digest:
                return read_record(entry)[1]
        raise LookupError(f"the archive lacks the response for {key}")

    for block in blocks:
        for entry in index.entries(_to_location(block), block["low"], block["high"]):
            fields, payload = read_record(entry)
            record_type, page_id, refers_to = map(
                fields.get, ("WARC-Type", "Page-ID", "Refers-To-Page-ID")
            )
            if record_type == warc_records.REVISIT:
                payload = read_original_payload(entry["original_key"], entry["digest"])
            yield {
                "page_id": page_id and int(page_id),
                "url": entry.get("url"),
                "record_type": record_type,
                "refers_to": refers_to and int(refers_to),
                "payload": payload,
            }


def _to_location(row: dict) -> Location:
    return Location(row["filename"], row["offset"], row["length"])


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply a row generator to each partition, using small input and output batches to limit memory use."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows, buffered_bytes = [], 0
        for row in func(
            chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if buffered_bytes >= SLICE_SIZE or len(rows) >= SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)
