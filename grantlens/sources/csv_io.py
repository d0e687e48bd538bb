"""Headered CSV in and out, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.functions.expressions import event_time
from grantlens.sources.tables import SCHEMAS

#: Text layout of timestamps in CSV files (microseconds, no zone).
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# RFC 4180 quoting; white space is data, never trimmed.  Nulls are written
# as empty unquoted fields and empty strings as "".
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Also for writing: quoted line breaks keep readers from splitting a file, so files stay small.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "maxRecordsPerFile": "200000"}
# On reading, only an unquoted empty field is null, so "" stays an empty string.
_READ_OPTIONS = {"multiLine": "true", "nullValue": "\u0000"}


def scan_csv(spark: SparkSession, path: str, table: str | T.StructType) -> DataFrame:
    """Read a headered CSV file or folder with a table's declared schema.

    Columns are matched by header name, so column order in the file does not matter.
    """
    schema = SCHEMAS[table] if isinstance(table, str) else table
    kinds = {field.name: field.dataType for field in schema}
    names = spark.read.options(**CSV_OPTIONS, **_READ_OPTIONS).csv(path).columns
    found = T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in names])
    return (spark.read.options(**CSV_OPTIONS, **_READ_OPTIONS).option("enforceSchema", "false")
            .schema(found).csv(path).select(*[f"`{name}`" for name in kinds]))


def write_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headered CSV (no index column) and return the rows read back."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)
    return scan_csv(spark, path, df.schema)


def load_table(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read a headered CSV file or folder into the types of ``schema``.

    A time that can't be read becomes null or, if ``strict``, stops the load.
    """
    times = {field.name for field in schema if isinstance(field.dataType, T.TimestampNTZType)}
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType) for f in schema])
    rows = scan_csv(spark, path, as_text)
    return rows.select(*[event_time(F.col(f"`{name}`"), strict).alias(name) if name in times else F.col(f"`{name}`")
                         for name in schema.names])


def column_profile(table: DataFrame) -> DataFrame:
    """Rows, nulls and exact number of distinct values of each column, also of an empty table.

    Equal values are counted together before they are shuffled, so a value that most rows share is no burden.
    """
    text = table.select(*[F.col(f"`{name}`").cast("string").alias(name) for name in table.columns])
    values = text.unpivot([], text.columns, "column", "value").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    none = table.sparkSession.createDataFrame([(name, None, 0) for name in table.columns], values.schema)
    return values.union(none).groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"))
