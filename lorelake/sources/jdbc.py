"""Read and write mart tables in a relational warehouse. The caller supplies the JDBC driver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Warehouse:
    """A JDBC database with a limit on concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_col: str,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric ``partition_col``, with filter pushdown."""
        properties = dict(self.properties)
        bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}) bounds"
        min_value, max_value = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        partition_options = {
            "column": partition_col,
            "lowerBound": min_value or 0,
            "upperBound": (max_value or 0) + 1,
        }
        df = spark.read.jdbc(
            self.url,
            table,
            **partition_options,
            numPartitions=self.connections,
            properties=properties,
        )
        return df.select(*columns)

    def overwrite(
        self, tables: Mapping[str, DataFrame], batch_size: int = 10_000
    ) -> None:
        """Truncate and reload each table in batches, preserving its definition, indexes and grants."""
        for table, df in tables.items():
            writer = df.write.options(
                truncate=True, batchsize=batch_size, numPartitions=self.connections
            )
            writer.jdbc(
                self.url, table, mode="overwrite", properties=dict(self.properties)
            )
