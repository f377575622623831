"""JDBC reader for the operational database. Requires the JDBC driver on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from counthouse.sources import schemas


@dataclass(frozen=True)
class JdbcReader:
    """Reads operational tables in parallel, partitioned by id range with one connection per partition."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def operational(self, table: str) -> DataFrame:
        columns = schemas.OPERATIONAL_SCHEMAS[table]
        properties = {"fetchsize": "10000", **self.properties}
        bounds_query = (
            f"(SELECT MIN(id) AS low, MAX(id) AS high FROM {table}) AS id_range"
        )
        min_id, max_id = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            table,
            column="id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.connections,
            properties={"customSchema": schemas.to_ddl(columns), **properties},
        )
        return df.select(*columns)
