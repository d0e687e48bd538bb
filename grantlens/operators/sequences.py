"""What happens close together in time: bursts of anomalies and access sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.expressions import failed
from grantlens.operators.spread import spread

HOUR_MICROS = 3_600_000_000
DEFAULT_BURST_MULTIPLE = 3
DEFAULT_GAP_MINUTES = 30
#: Slices of a session whose addresses are counted apart.
ADDRESS_SLICES = 64


def anomaly_bursts(anomalies: DataFrame, multiple: float = DEFAULT_BURST_MULTIPLE) -> DataFrame:
    """Actors whose anomalies within an hour exceed ``multiple`` times their daily median.

    ``anomalies`` has one row (user_id, timestamp) for each anomaly; those without a time are
    left out.  The hour before a time t is later than t minus one hour and
    includes t.  ``peak`` is the most anomalies in such an hour, ``peak_time``
    the earliest t that has them; ``daily_median`` covers the days with any.

    Anomalies are counted per actor and clock hour: each one adds to the
    count at its own time and leaves it an hour later, in the next clock hour, which
    starts with all of this one.  So an actor with very many anomalies is
    spread over many tasks, and each task passes over its rows once.
    ``anomalies`` is read several times, so it should be a stored table.
    """
    timed = anomalies.where(F.col("timestamp").isNotNull())
    rows = anomalies.count()
    days = timed.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    medians = days.groupBy("user_id").agg(F.median("n").alias("daily_median"))

    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("timestamp"))
    moments = spread(timed, rows, "user_id", "timestamp").groupBy("user_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n")).withColumn("at", at)
    hour = F.floor(F.col("at") / HOUR_MICROS)
    nothing = F.lit(None).cast("timestamp_ntz")

    def change(hour: Column, at: Column, n: Column, t: Column) -> Column:
        return F.struct(hour.alias("hour"), at.alias("at"), n.alias("change"), t.alias("t"))

    changes = moments.select("user_id", F.inline(F.array(
        change(hour, F.col("at"), F.col("n"), F.col("timestamp")),
        change(hour + 1, (hour + 1) * HOUR_MICROS - 1, F.col("n"), nothing),
        change(hour + 1, F.col("at") + HOUR_MICROS, -F.col("n"), nothing))))
    so_far = (Window.partitionBy("user_id", "hour").orderBy("at", F.col("t").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    changes = spread(changes, 3 * rows, "user_id", "hour")
    counts = changes.withColumn("within_hour", F.sum("change").over(so_far)).where(F.col("t").isNotNull())
    peaks = counts.groupBy("user_id").agg(
        F.max("within_hour").alias("peak"), F.min_by("t", F.struct(-F.col("within_hour"), F.col("t"))).alias("peak_time"))
    return (peaks.join(medians, "user_id").where(F.col("peak") > multiple * F.col("daily_median"))
            .select("user_id", "daily_median", "peak", "peak_time"))


def access_sessions(parts: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Accesses of each actor grouped into sessions.

    ``parts`` holds distinct timed events (id, user_id, resource_type, ip_address,
    allowed, timestamp, anomaly) in order of user_id, timestamp and id, cut into parts (see
    ``ordered_parts``).  An event continues its actor's session if it comes at
    most ``gap_minutes`` after the one before it; there is no greatest length.

    Sessions are numbered by counting their first events, inside each part and
    over the parts before it, so an actor with a large share of all
    events is never ordered in one task.
    """
    rows = parts.count()
    parts = spread(parts, rows, "part")
    # One row per part: its last event, and how many sessions begin in it.
    edges = parts.groupBy("part").agg(F.max(F.struct("user_id", "timestamp")).alias("last"))
    edges = edges.select("part", F.lag("last").over(Window.orderBy("part")).alias("before_part"))
    order = Window.partitionBy("part").orderBy("user_id", "timestamp", "id")
    before = F.coalesce(F.lag(F.struct("user_id", "timestamp")).over(order), F.col("before_part"))
    gap = F.timestamp_diff("MICROSECOND", F.col("before.timestamp"), F.col("timestamp"))
    continues = F.col("before.user_id").eqNullSafe(F.col("user_id")) & (gap <= gap_minutes * 60_000_000)
    marked = (parts.join(F.broadcast(edges), "part").withColumn("before", before)
              .withColumn("begins", (~F.coalesce(continues, F.lit(False))).cast("long")))
    starts = marked.groupBy("part").agg(F.sum("begins").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("earlier"))
    number = F.col("earlier") + F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = marked.join(F.broadcast(starts), "part").withColumn("session", number).withColumn(
        "slice", F.pmod(F.xxhash64("ip_address"), F.lit(ADDRESS_SLICES)))

    # Each address of a session is in one slice, so very long sessions are counted in many tasks.
    span = [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("events", "denied", "anomalies")]]
    types = F.array_distinct(F.flatten(F.collect_set("types"))).alias("types")
    by_address = spread(numbered, rows, "user_id", "session", "slice").groupBy(
        "user_id", "session", "slice", "ip_address").agg(
            F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("events"), F.count_if(failed("allowed")).alias("denied"),
            F.count_if("anomaly").alias("anomalies"), F.collect_set("resource_type").alias("types"))
    by_slice = by_address.groupBy("user_id", "session", "slice").agg(
        *span, types, F.count("ip_address").alias("addresses"))
    return (spread(by_slice, rows, "user_id", "session").groupBy("user_id", "session")
            .agg(*span, types, F.sum("addresses").alias("addresses"))
            .select("user_id", "session_start", "session_end", "events", "denied", "anomalies",
                    F.size("types").cast("long").alias("resource_types"), "addresses"))
