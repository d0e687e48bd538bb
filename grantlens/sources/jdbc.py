"""Partitioned reads from the operational relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from grantlens.sources.tables import SCHEMAS

#: Tables of a database snapshot and the numeric column each read is split on.
SNAPSHOT_TABLES = {
    "staff_accounts": "id",
    "staff_roles": "id",
    "perm_catalog": "id",
    "role_perm_links": "role_id",
    "extra_grants": "user_id",
    "audit_trail": "id",
}


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, num_partitions: int = 16) -> DataFrame:
    """Read one table; with a partition column, in parallel ranges between its bounds."""
    def reader() -> DataFrameReader:
        return spark.read.format("jdbc").option("url", url).options(**properties)

    if partition_column is None:
        return reader().option("dbtable", table).load()
    bounds = (reader().option("query", f"SELECT MIN({partition_column}) AS lo, "
                                     f"MAX({partition_column}) AS hi FROM {table}")
              .load().first())
    if bounds is None or bounds["lo"] is None:
        return reader().option("dbtable", table).load()
    return (reader().option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", int(bounds["lo"])).option("upperBound", int(bounds["hi"]) + 1)
            .option("numPartitions", num_partitions).load())


def snapshot_from_database(spark: SparkSession, url: str, properties: dict[str, str],
                           num_partitions: int = 16) -> dict[str, DataFrame]:
    """Accounts, roles, catalogue, links and audit log, each read in parallel ranges
    and projected to the declared schema."""
    out = {}
    for table, column in SNAPSHOT_TABLES.items():
        df = scan_jdbc(spark, url, table, properties, column, num_partitions)
        schema = SCHEMAS[table]
        out[table] = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                                 for f in schema.fields if f.name in df.columns])
    return out
