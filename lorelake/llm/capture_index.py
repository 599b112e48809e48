"""A sorted two-level capture index: compressed blocks of lines and a sparse block directory.

Spark range-partitions and sorts the lines into shards. Each shard file ends with its own directory,
which lists the first and last key of each block, so neither level has to fit on one machine. Only the
shard key ranges are broadcast. Lookups use binary search at each level and read only the ranges they need.
"""

import functools
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lorelake.errors import require
from lorelake.llm.members import Location, MemberReader, MemberWriter
from lorelake.operators.sizing import (
    MAX_BROADCAST_BYTES,
    decoded_bytes,
    get_shuffle_partitions,
)
from lorelake.storage.files import FileSystem

_SHARDS_SCHEMA = (
    "first_key string, last_key string, filename string, offset bigint, length bigint"
)


class KeyRange(NamedTuple):
    """The first and last key of a block or shard, with the location of the block or shard directory."""

    first_key: str
    last_key: str
    filename: str
    offset: int
    length: int

    @property
    def location(self) -> Location:
        return Location(*self[2:])


def write_index(entries: DataFrame, root: str, lines_per_block: int) -> None:
    """Write an index of rows with a ``key`` (which must not contain control characters) and a JSON ``entry``.

    Spark commits the shard table last, so it never references files from failed task attempts.
    """
    uri = FileSystem(entries.sparkSession, root).qualified(root)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["key"].to_pylist(), batch["entry"].to_pylist())
            for batch in batches
        )
        blocks = batched(rows, lines_per_block)
        directory = []
        if not (first_block := next(blocks, None)):
            return
        with MemberWriter(uri, "index", ".cdxj.gz") as writer:
            for block in chain([first_block], blocks):
                lines = "".join(f"{key}\t{entry}\n" for key, entry in block)
                directory.append(
                    KeyRange(block[0][0], block[-1][0], *writer.append(lines.encode()))
                )
            location = writer.append(json.dumps(directory).encode())
        shard_range = KeyRange(
            directory[0].first_key, directory[-1].last_key, *location
        )
        yield pa.RecordBatch.from_pylist([shard_range._asdict()])

    shards = entries.repartitionByRange(
        get_shuffle_partitions(entries.sparkSession), "key", "entry"
    )
    shards.sortWithinPartitions("key", "entry").mapInArrow(
        write_shard, _SHARDS_SCHEMA
    ).write.parquet(f"{root}/shards")


def read_shards(spark: SparkSession, root: str) -> list[KeyRange]:
    """Return the sorted shard key ranges of an index, one per task that wrote a shard."""
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{root}/shards")
    require(
        shards.agg(decoded_bytes(shards)).first()[0] <= MAX_BROADCAST_BYTES,
        f"{root} has too many index shards",
    )
    return sorted(KeyRange(*shard) for shard in shards.collect())


class IndexReader:
    """Per-task index reader with LRU caches for directories and blocks."""

    def __init__(self, members: MemberReader, shards: Sequence[KeyRange]):
        self._members, self._shards = members, shards
        self._directory = functools.lru_cache(maxsize=16)(self._read_directory)
        self._block = functools.lru_cache(maxsize=16)(self._read_block)

    def blocks(self, low: str, high: str) -> Iterator[Location]:
        """Yield the locations of blocks whose key range overlaps ``[low, high]``."""
        for shard in _find_overlapping_ranges(self._shards, low, high):
            yield from (
                block.location
                for block in _find_overlapping_ranges(
                    self._directory(shard.location), low, high
                )
            )

    def entries(self, block: Location, low: str, high: str) -> Iterator[dict]:
        """Yield the entries in ``block`` whose key is in ``[low, high]``."""
        lines, get_key = self._block(block), itemgetter(0)
        for _, entry in lines[
            bisect_left(lines, low, key=get_key) : bisect_right(
                lines, high, key=get_key
            )
        ]:
            yield json.loads(entry)

    def find(self, key: str) -> Iterator[dict]:
        """Yield the entries that match ``key`` exactly."""
        for block in self.blocks(key, key):
            yield from self.entries(block, key, key)

    def _read_directory(self, location: Location) -> list[KeyRange]:
        return [KeyRange(*block) for block in json.loads(self._members.read(location))]

    def _read_block(self, location: Location) -> list[list[str]]:
        return [
            line.split("\t")
            for line in self._members.read(location).decode().split("\n")[:-1]
        ]


def _find_overlapping_ranges(
    ranges: Sequence[KeyRange], low: str, high: str
) -> Sequence[KeyRange]:
    start = bisect_left(ranges, low, key=attrgetter("last_key"))
    return ranges[start : bisect_right(ranges, high, key=attrgetter("first_key"))]
