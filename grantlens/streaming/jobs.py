"""Continuous anomaly scoring, request decisions and usage counting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.expressions import failed, label, succeeded
from grantlens.operators import audit as au
from grantlens.operators import authz as z
from grantlens.operators.spread import spread
from grantlens.sources.merge import table_exists
from grantlens.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, landing_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table landing in ``landing_dir``, as Parquet files or folders of them."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir}/{table}*.parquet")


def append_new_by_key(spark: SparkSession, batch: DataFrame, target: str, key: str,
                      partition_by: str | None = None) -> None:
    """Append rows whose key the target does not hold (within their partition)."""
    rows = spread(batch, batch.count(), key).dropDuplicates([key])
    if table_exists(spark, target):
        stored_cols = [key] + ([partition_by] if partition_by else [])
        stored = spark.read.schema(rows.select(*stored_cols).schema).parquet(target).select(*stored_cols)
        cond = rows[key] == stored[key]
        if partition_by:
            cond = cond & rows[partition_by].eqNullSafe(stored[partition_by])
        rows = rows.join(stored, cond, "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def audit_anomaly_stream(spark: SparkSession, landing_dir: str, actors: DataFrame,
                         target: str, checkpoint: str,
                         risk_threshold: int = au.DEFAULT_RISK_THRESHOLD,
                         baseline: DataFrame | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score audit files as they land and append anomalies to ``target``.

    Repeated deliveries are emitted once: each micro-batch appends only ids
    not yet in the findings table.
    """
    baseline = baseline if baseline is not None else au.usual_resources(spark)
    events = read_stream(spark, landing_dir, "audit_trail", max_files_per_trigger).select(
        "id", "user_id", "resource_type", "allowed", "timestamp")
    scored = au.risk_flags(au.audit_with_role(events, actors), baseline)
    found = au.detect_anomalies(scored, risk_threshold)

    def sink(df: DataFrame, _epoch: int) -> None:
        append_new_by_key(spark, df, target, "id")

    _run(found.writeStream.foreachBatch(sink), checkpoint)
    schema = ("id bigint, user_id string, role string, resource_type string, hour int, "
              "anomaly_risk int, reasons string")
    return spark.read.schema(schema).parquet(target)


def access_decision_stream(spark: SparkSession, landing_dir: str, matrix: DataFrame,
                           target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Decide access requests as their files land; append decisions by request id."""
    requests = read_stream(spark, landing_dir, "access_requests", max_files_per_trigger)
    decided = z.decision_columns(z.decide(requests, matrix))

    def sink(df: DataFrame, _epoch: int) -> None:
        append_new_by_key(spark, df, target, "request_id")

    _run(decided.writeStream.foreachBatch(sink), checkpoint)
    schema = ("request_id bigint, allow boolean, policy_id string, deny_reasons array<string>, "
              "obligation_types array<string>, risk_score int")
    return spark.read.schema(schema).parquet(target)


def usage_counts_stream(spark: SparkSession, landing_dir: str, cutoff: datetime,
                        target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-(user_id, label) successful usage counts as streaming state.

    Repeated deliveries are dropped by id, however late they or other events
    arrive; the ids seen stay in the state store.  Then counts are kept in the state store and each
    micro-batch rewrites ``target`` with the current counts.
    """
    events = read_stream(spark, landing_dir, "audit_trail", max_files_per_trigger)
    uses = (events.where(succeeded("allowed") & (F.col("timestamp") >= au.plain_time(cutoff)))
            .select("id", "user_id", label().alias("label"))
            .where(F.col("user_id").isNotNull() & F.col("label").isNotNull())
            .dropDuplicates(["id"]))
    counts = uses.groupBy("user_id", "label").agg(F.count(F.lit(1)).alias("usage_count"))

    def sink(df: DataFrame, _epoch: int) -> None:
        df.write.mode("overwrite").parquet(target)

    _run(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return spark.read.schema("user_id string, label string, usage_count bigint").parquet(target)


def daily_activity_stream(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep attempts, denials and distinct actors per day and resource type up to date.

    The state holds the ids seen, and attempts and denials per day, resource type
    and actor, so actors are counted exactly and an event of any age finds its
    day.  Each micro-batch appends the totals that it changed to ``target``.  The
    last total of each actor stands, so a batch that runs again after a stop
    changes nothing.
    """
    events = (read_stream(spark, landing_dir, "audit_trail", max_files_per_trigger)
              .select("id", "user_id", "resource_type", "allowed", "timestamp")
              .where(F.col("timestamp").isNotNull()).dropDuplicates(["id"]))
    totals = events.groupBy(F.window("timestamp", "1 day").alias("day"), "resource_type", "user_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(failed("allowed")).alias("denied"))

    def sink(df: DataFrame, batch: int) -> None:
        (df.select(F.to_date("day.start").alias("event_date"), "resource_type", "user_id", "attempts", "denied",
                   F.lit(batch).cast("long").alias("batch"))
         .write.mode("append").partitionBy("event_date").parquet(target))

    _run(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    schema = ("resource_type string, user_id string, attempts bigint, denied bigint, batch bigint, "
              "event_date date")
    last = (spark.read.schema(schema).parquet(target).groupBy("event_date", "resource_type", "user_id")
            .agg(F.max_by(F.struct("attempts", "denied"), "batch").alias("last")))
    return last.groupBy("event_date", "resource_type").agg(
        F.sum("last.attempts").alias("attempts"), F.sum("last.denied").alias("denied"),
        F.count(F.lit(1)).alias("actors"))
