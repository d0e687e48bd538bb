"""Audit-trail analyses: actor roles, anomaly scoring, usage and rightsizing.

The audit trail is the largest table.  Repeated deliveries share an id and
are identical, so every analysis first keeps one row per id (one shuffle on
the evenly spread id).  Actor activity is heavily skewed (one actor may own
a third of the events), so account lookups go through
:func:`~grantlens.operators.lookup.lookup_join` (size-checked broadcast,
salted join beyond the bound) and aggregations rely on Spark's map-side
partial aggregation before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from grantlens.functions.expressions import (as_int, failed, label, off_hours, succeeded,
                                             whole_seconds_between)
from grantlens.operators.grants import MAX_CATALOG_ROWS
from grantlens.operators.lookup import bounded_broadcast, lookup_join
from grantlens.operators.spread import spread

#: Usual resources of each role: access outside this list is unexpected.
#: Roles not listed (Manager, ITAdmin, SecurityAdmin, ...) have no usual resource.
DEFAULT_USUAL_RESOURCES = {
    "Doctor": ["MedicalRecord", "Prescription", "LabResult"],
    "Nurse": ["VitalSigns", "MedicalRecord"],
    "Receptionist": ["PatientProfile", "Appointment"],
    "Cashier": ["BillingRecord", "Invoice"],
    "HR": ["StaffProfile"],
}
#: Anomaly weights: unexpected resource, off-hours, failed access.
UNEXPECTED_WEIGHT, OFF_HOURS_WEIGHT, FAILED_WEIGHT = 3, 2, 1
#: Reason codes, in the order they are listed.
REASON_CODES = ("ROLE_VIOLATION", "OFF_HOURS", "FAILED_ACCESS")
DEFAULT_RISK_THRESHOLD = 3
DEFAULT_LOOKBACK_DAYS = 90


def distinct_events(audit: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per audit id, with ``columns``.

    Rows that share an id are identical copies of one delivery, so a plain
    distinct over the projected columns keeps one row per id.  It runs as a
    hash aggregation with map-side de-duplication before the shuffle (a
    keep-first on the id alone would need a sort-based aggregation).  Many
    events are dealt by id to more tasks, so that no task holds a growing share.
    """
    cols = columns or audit.columns
    if "id" not in cols:
        cols = ["id", *cols]
    return spread(audit.select(*cols), audit.count(), "id").distinct()


def usual_resources(spark: SparkSession, mapping: dict[str, list[str]] | None = None) -> DataFrame:
    """The usual-resource baseline as a (role, resource_type) table."""
    mapping = DEFAULT_USUAL_RESOURCES if mapping is None else mapping
    rows = [(role, rt) for role, types in mapping.items() for rt in types]
    return spark.createDataFrame(rows, "role string, resource_type string")


def audit_with_role(events: DataFrame, actors: DataFrame) -> DataFrame:
    """Events with the role of the exactly matching actor (null when unknown)."""
    return lookup_join(events, actors, ["user_id"], how="left")


def flag_unexpected_resource(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``unexpected``: (role, resource_type) outside the baseline; null role counts."""
    marked = bounded_broadcast(baseline.select("role", "resource_type").distinct()
                             .withColumn("__usual", F.lit(True)), MAX_CATALOG_ROWS)
    return (events.join(marked, ["role", "resource_type"], "left")
            .withColumn("unexpected", F.col("__usual").isNull()).drop("__usual"))


def risk_flags(events_with_role: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add hour, unexpected, off_hours, failed and anomaly_risk (0 to 6).

    The stored risk_score column of the log plays no part.
    """
    flagged = flag_unexpected_resource(events_with_role, baseline)
    risk = (F.lit(UNEXPECTED_WEIGHT) * as_int(F.col("unexpected"))
            + F.lit(OFF_HOURS_WEIGHT) * as_int(F.col("off_hours"))
            + F.lit(FAILED_WEIGHT) * as_int(F.col("failed")))
    return (flagged.withColumn("hour", F.hour("timestamp"))
            .withColumn("off_hours", off_hours("hour"))
            .withColumn("failed", failed("allowed"))
            .withColumn("anomaly_risk", risk.cast("int")))


def anomaly_reasons() -> Column:
    """The codes of the rules that fired, joined with ', ' in rule order."""
    return F.concat_ws(", ",
                       F.when(F.col("unexpected"), F.lit(REASON_CODES[0])),
                       F.when(F.col("off_hours"), F.lit(REASON_CODES[1])),
                       F.when(F.col("failed"), F.lit(REASON_CODES[2])))


def scored_events(audit: DataFrame, actors: DataFrame, baseline: DataFrame,
                  extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct events with role and all risk flags."""
    cols = ["id", "user_id", "resource_type", "allowed", "timestamp", *extra_columns]
    events = distinct_events(audit, list(dict.fromkeys(cols)))
    return risk_flags(audit_with_role(events, actors), baseline)


def detect_anomalies(scored: DataFrame, risk_threshold: int = DEFAULT_RISK_THRESHOLD) -> DataFrame:
    """Events whose anomaly risk is at least the threshold, with reasons."""
    return (scored.where(F.col("anomaly_risk") >= F.lit(risk_threshold))
            .select("id", "user_id", "role", "resource_type", "hour", "anomaly_risk",
                    anomaly_reasons().alias("reasons")))


def anomaly_summary(scored: DataFrame, thresholds: list[int]) -> DataFrame:
    """Total events and anomalies for each threshold, from one pass over the events."""
    aggs = [F.count(F.lit(1)).alias("total_events")]
    aggs += [F.count_if(F.col("anomaly_risk") >= F.lit(t)).alias(f"a{i}")
             for i, t in enumerate(thresholds)]
    totals = scored.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(t).cast("int").alias("risk_threshold"), F.col(f"a{i}").alias("anomalies"))
        for i, t in enumerate(thresholds)]))
    return (totals.select("total_events", stack.alias("s"))
            .select("s.risk_threshold", "total_events", "s.anomalies"))


def risk_histogram(scored: DataFrame, max_risk: int = 6) -> DataFrame:
    """Events at each anomaly risk 0..max_risk, zeros included."""
    counts = scored.groupBy("anomaly_risk").agg(F.count(F.lit(1)).alias("events"))
    spark = scored.sparkSession
    values = spark.range(0, max_risk + 1).select(F.col("id").cast("int").alias("anomaly_risk"))
    return (values.join(F.broadcast(counts), "anomaly_risk", "left")
            .select("anomaly_risk", F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def anomalies_by_actor_day(scored: DataFrame, risk_threshold: int = DEFAULT_RISK_THRESHOLD) -> DataFrame:
    """Anomaly count and highest risk per (actor, event day); untimed events left out."""
    return (scored.where((F.col("anomaly_risk") >= risk_threshold) & F.col("timestamp").isNotNull())
            .groupBy("user_id", F.to_date("timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("anomalies"), F.max("anomaly_risk").alias("max_risk")))


def denial_rate_by_role_resource(events_with_role: DataFrame) -> DataFrame:
    """Attempts, denials and denial rate per (role, resource_type); null outcomes left out."""
    return (events_with_role.where(F.col("allowed").isNotNull())
            .groupBy("role", "resource_type")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~F.col("allowed")).alias("denied"))
            .withColumn("denial_rate", F.col("denied") / F.col("attempts")))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    spread_key: str, buckets: int = 64) -> DataFrame:
    """Top ``k`` rows per group in two rounds, so no task sorts a whole group.

    Rows are first ranked within (group, hash bucket of ``spread_key``) and
    only the top ``k`` of each bucket survive; the final ranking then sees at
    most ``k * buckets`` rows per group.
    """
    bucket = F.pmod(F.xxhash64(spread_key), F.lit(buckets))
    first = (df.withColumn("__b", bucket)
             .withColumn("__r", F.row_number().over(Window.partitionBy(group, "__b").orderBy(*order)))
             .where(F.col("__r") <= k).drop("__b", "__r"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col("rank") <= k))


def top_active_actors(audit: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active actors per resource type (ties by user_id)."""
    counts = (distinct_events(audit, ["id", "resource_type", "user_id"])
              .groupBy("resource_type", "user_id").agg(F.count(F.lit(1)).alias("events")))
    top = top_k_per_group(counts, "resource_type", [F.desc("events"), F.asc("user_id")], k,
                          "user_id")
    return top.select("resource_type", F.col("rank").cast("int").alias("rank"), "user_id", "events")


def lookback_cutoff(as_of: datetime | None, lookback_days: int) -> datetime:
    """``as_of - lookback_days`` days; ``as_of`` defaults to now."""
    return (as_of or datetime.now()) - timedelta(days=lookback_days)


def plain_time(moment: datetime) -> Column:
    """A zone-free literal: comparisons don't depend on the session's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def recent_allowed(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Successful events at or after the cutoff (no upper bound); nulls never kept."""
    return events.where(succeeded("allowed") & (F.col("timestamp") >= plain_time(cutoff)))


def recent_allowed_events(audit: DataFrame, cutoff: datetime) -> DataFrame:
    """Distinct successful events since the cutoff with their label."""
    cols = ["id", "user_id", "resource_type", "action", "allowed", "timestamp"]
    # Filter first so the pushed-down predicates cut the scan before the dedup shuffle.
    return (distinct_events(recent_allowed(audit.select(*cols), cutoff), cols)
            .select("id", "user_id", label().alias("label"), "timestamp"))


def usage_counts(recent: DataFrame) -> DataFrame:
    """Events per (user_id, label); null keys dropped."""
    return (recent.where(F.col("user_id").isNotNull() & F.col("label").isNotNull())
            .groupBy("user_id", "label").agg(F.count(F.lit(1)).alias("usage_count")))


def grant_usage(grants: DataFrame, usage: DataFrame) -> DataFrame:
    """Every grant with its usage count (0 when never used); scope ignored."""
    return (grants.select("user_id", "permission_id", "label")
            .join(usage, ["user_id", "label"], "left")
            .select("user_id", "permission_id", "label",
                    F.coalesce("usage_count", F.lit(0)).cast("long").alias("usage_count")))


def unused_permissions(usage_by_grant: DataFrame, max_uses: int = 0) -> DataFrame:
    """Grants used at most ``max_uses`` times."""
    return usage_by_grant.where(F.col("usage_count") <= F.lit(max_uses))


def rightsizing_summary(usage_by_grant: DataFrame, max_uses: int = 0) -> DataFrame:
    """Total grants and grants used at most ``max_uses`` times."""
    return usage_by_grant.agg(
        F.count(F.lit(1)).alias("total_grants"),
        F.count_if(F.col("usage_count") <= F.lit(max_uses)).alias("unused_grants"))


def rightsizing_sample(unused: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` unused grants by (user_id, label, permission_id)."""
    return (unused.orderBy("user_id", "label", "permission_id").limit(n)
            .select("user_id", "label", "permission_id", "usage_count"))


def last_successful_use(audit: DataFrame) -> DataFrame:
    """Latest successful event time per (user_id, label), over distinct events."""
    cols = ["id", "user_id", "resource_type", "action", "allowed", "timestamp"]
    ok = audit.select(*cols).where(succeeded("allowed") & F.col("timestamp").isNotNull())
    # Copies share id and time, so the maximum is the same with or without them:
    # no dedup shuffle is needed for a latest-use time.
    return (ok.select("user_id", label().alias("label"), "timestamp")
            .where(F.col("user_id").isNotNull() & F.col("label").isNotNull())
            .groupBy("user_id", "label").agg(F.max("timestamp").alias("last_use")))


def lookback_sweep(grants: DataFrame, last_use: DataFrame, as_of: datetime,
                   lookbacks: list[int]) -> DataFrame:
    """Unused-grant totals for several lookbacks from one pass over the grants.

    A grant is unused at a lookback when its latest successful use is before
    that cutoff (or never happened).
    """
    joined = grants.select("user_id", "label").join(last_use, ["user_id", "label"], "left")
    aggs = [F.count(F.lit(1)).alias("total_grants")]
    for i, days in enumerate(lookbacks):
        cutoff = plain_time(lookback_cutoff(as_of, days))
        aggs.append(F.count_if(F.col("last_use").isNull() | (F.col("last_use") < cutoff))
                    .alias(f"u{i}"))
    totals = joined.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(d).cast("int").alias("lookback_days"), F.col(f"u{i}").alias("unused_grants"))
        for i, d in enumerate(lookbacks)]))
    return (totals.select("total_grants", stack.alias("s"))
            .select("s.lookback_days", "total_grants", "s.unused_grants"))


def late_events(parts: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Events that arrived more than ``threshold_seconds`` after a later event.

    ``parts`` holds distinct events in arrival order, cut into parts (see
    ``ordered_parts``).  The latest time before an event is the greater of the
    running maximum inside its part and the maximum of all earlier parts, so no
    task orders the whole trail.  The exact lag decides; ``lag_seconds`` is rounded down.
    """
    # One row per part.
    earlier = parts.groupBy("part").agg(F.max("timestamp").alias("latest")).select(
        "part", F.max("latest").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)).alias("before_part"))
    within = F.max("timestamp").over(
        Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1))
    prior = F.greatest("before_part", "within")
    micros = F.timestamp_diff("MICROSECOND", F.col("timestamp"), prior)
    return (parts.withColumn("within", within).join(F.broadcast(earlier), "part")
            .where(micros > threshold_seconds * 1_000_000)
            .select("id", "user_id", "timestamp",
                    whole_seconds_between(F.col("timestamp"), prior).alias("lag_seconds")))


def daily_activity(audit: DataFrame) -> DataFrame:
    """Per (event_date, resource_type): attempts, denials and distinct actors."""
    ev = distinct_events(audit, ["id", "user_id", "resource_type", "allowed", "timestamp"])
    return (ev.where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("event_date"), "resource_type")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(failed("allowed")).alias("denied"),
                 F.count_distinct("user_id").alias("actors")))


def approx_distinct_actors_daily(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct actors per (event_date, resource_type) (HyperLogLog++)."""
    return (audit.select("user_id", "resource_type", "timestamp")
            .where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("event_date"), "resource_type")
            .agg(F.approx_count_distinct("user_id", rsd).alias("actors")))


def approx_daily_event_quantiles(audit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of daily events per actor, for each resource type."""
    ev = distinct_events(audit, ["id", "user_id", "resource_type", "timestamp"])
    daily = (ev.where(F.col("timestamp").isNotNull())
             .groupBy("resource_type", "user_id", F.to_date("timestamp").alias("d"))
             .agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("resource_type").agg(q.alias("q"))
            .select("resource_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
