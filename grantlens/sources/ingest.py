"""Curated ingestion: typed staff table and a day-partitioned, de-duplicated
event table that can be resumed after a stop.

The audit trail arrives as files; repeated deliveries of an event share its
id (and so its event time and day).  Ingestion runs as a Structured Streaming
job over the landing folder with a checkpoint: a restart picks up the files
not yet committed, and each micro-batch appends only ids that the target
does not hold yet (matched within their own event day, so the check reads
only the partitions the batch touches).  Re-running over input that was
already loaded therefore neither repeats nor loses an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.expressions import label
from grantlens.operators.accounts import account_profiles
from grantlens.sources.merge import table_exists
from grantlens.sources.tables import SCHEMAS

CURATED_STAFF_COLUMNS = ("id", "user_id", "role", "department", "branch", "position",
                         "employment_type", "license", "has_license_binary", "seniority", "enabled")
EVENT_COLUMNS = ("id", "user_id", "resource_type", "action", "label", "allowed", "event_time",
                 "event_date", "hour")


def curated_staff(staff_accounts: DataFrame, staff_roles: DataFrame) -> DataFrame:
    """Typed staff profiles: role names, defaults and licence flags; no password."""
    return account_profiles(staff_accounts, staff_roles).select(*CURATED_STAFF_COLUMNS)


def audit_events(audit: DataFrame) -> DataFrame:
    """Audit rows in the event-table shape (label, event time, day and hour)."""
    return audit.select(
        "id", "user_id", "resource_type", "action", label().alias("label"), "allowed",
        F.col("timestamp").alias("event_time"), F.to_date("timestamp").alias("event_date"),
        F.hour("timestamp").alias("hour"))


def append_new_events(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Append the batch's events whose id the target table does not hold yet."""
    events = audit_events(batch).dropDuplicates(["id"])
    if table_exists(spark, target):
        stored = spark.read.schema(events.schema).parquet(target).select("event_date", "id")
        # Name the days so that only their folders are read.
        days = [r["event_date"] for r in events.select("event_date").distinct().collect()]
        stored = stored.where(F.col("event_date").isin(days) | F.col("event_date").isNull())
        events = events.join(
            stored, events["event_date"].eqNullSafe(stored["event_date"])
            & (events["id"] == stored["id"]), "left_anti")
    (events.write.mode("append").partitionBy("event_date").parquet(target))


def read_events(spark: SparkSession, target: str) -> DataFrame:
    """The event table, columns in their declared order."""
    schema = audit_events(spark.createDataFrame([], SCHEMAS["audit_trail"])).schema
    return spark.read.schema(schema).parquet(target).select(*EVENT_COLUMNS)


def ingest_audit_files(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every audit file, or folder of files, not yet ingested; return the table.

    Runs until the files present at start are processed (available-now
    trigger); ``checkpoint`` records progress so a stopped run resumes.
    """
    reader = spark.readStream.schema(SCHEMAS["audit_trail"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{landing_dir}/audit_trail*.parquet")
    query = (stream.writeStream
             .foreachBatch(lambda df, _epoch: append_new_events(spark, df, target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_events(spark, target)
