"""Jobs over the audit trail: anomaly scoring and usage-based rightsizing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import accounts as acc
from grantlens.operators import audit as au
from grantlens.operators import grants as g
from grantlens.operators.lookup import lookup_join
from grantlens.plans.grant_reports import GRANT_CTES
from grantlens.plans.common import REVIEW_AS_OF, REVIEW_LOOKBACK_DAYS, ordered_parts, write_table
from grantlens.sources.json_records import to_json_records
from grantlens.sources.tables import Tables


def _scored(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    actors = acc.actor_roles(t.staff_accounts, t.staff_roles)
    return au.scored_events(t.audit_trail, actors, au.usual_resources(spark))


# Distinct events with the actor's role and all anomaly flags, as plain SQL.
SCORED_CTES = """
WITH ev AS (SELECT * FROM audit_trail QUALIFY row_number() OVER (PARTITION BY id) = 1),
latest AS (SELECT user_id, role_id FROM staff_accounts
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC) = 1),
actors AS (SELECT l.user_id, r.name AS role FROM latest l LEFT JOIN staff_roles r ON r.id = l.role_id),
baseline(role, resource_type) AS (VALUES
  ('Doctor', 'MedicalRecord'), ('Doctor', 'Prescription'), ('Doctor', 'LabResult'),
  ('Nurse', 'VitalSigns'), ('Nurse', 'MedicalRecord'),
  ('Receptionist', 'PatientProfile'), ('Receptionist', 'Appointment'),
  ('Cashier', 'BillingRecord'), ('Cashier', 'Invoice'), ('HR', 'StaffProfile')),
withrole AS (SELECT e.*, a.role FROM ev e LEFT JOIN actors a ON a.user_id = e.user_id),
flags AS (SELECT w.*, CAST(hour(w."timestamp") AS INTEGER) AS hour,
                 NOT EXISTS (SELECT 1 FROM baseline b WHERE b.role = w.role
                             AND b.resource_type = w.resource_type) AS unexpected,
                 NOT coalesce(hour(w."timestamp") BETWEEN 8 AND 18, false) AS off_hours,
                 coalesce(w.allowed = false, false) AS failed
          FROM withrole w),
scored AS (SELECT *, CAST(3 * unexpected::INT + 2 * off_hours::INT + failed::INT AS INTEGER)
                     AS anomaly_risk FROM flags)
"""


def audit_with_role(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct audit event with its actor's role; unknown actors keep a null role."""
    t = Tables(spark, base)
    actors = acc.actor_roles(t.staff_accounts, t.staff_roles)
    events = au.distinct_events(t.audit_trail, ["id", "user_id"])
    return au.audit_with_role(events, actors).select("id", "user_id", "role")


AUDIT_WITH_ROLE_SQL = SCORED_CTES + "SELECT id, user_id, role FROM withrole"


def event_risk_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per event: unexpected-resource, off-hours and failed flags and the risk 0..6."""
    return _scored(spark, base).select("id", "role", "hour", "unexpected", "off_hours",
                                       "failed", "anomaly_risk")


EVENT_RISK_FLAGS_SQL = SCORED_CTES + """
SELECT id, role, hour, unexpected, off_hours, failed, anomaly_risk FROM scored"""


def unexpected_resource_flags(spark: SparkSession, base: str) -> DataFrame:
    """Events whose resource is outside the actor role's usual resources."""
    t = Tables(spark, base)
    actors = acc.actor_roles(t.staff_accounts, t.staff_roles)
    events = au.distinct_events(t.audit_trail, ["id", "user_id", "resource_type"])
    return (au.flag_unexpected_resource(au.audit_with_role(events, actors),
                                        au.usual_resources(spark))
            .select("id", "role", "resource_type", "unexpected"))


UNEXPECTED_RESOURCE_FLAGS_SQL = SCORED_CTES + "SELECT id, role, resource_type, unexpected FROM scored"


def detect_anomalies(spark: SparkSession, base: str,
                     risk_threshold: int = au.DEFAULT_RISK_THRESHOLD) -> DataFrame:
    """Suspicious events at or above the risk threshold; writes the findings table."""
    found = au.detect_anomalies(_scored(spark, base), risk_threshold)
    return write_table(spark, found, "anomaly_findings")


DETECT_ANOMALIES_SQL = SCORED_CTES + """
SELECT id, user_id, role, resource_type, hour, anomaly_risk,
       concat_ws(', ', CASE WHEN unexpected THEN 'ROLE_VIOLATION' END,
                 CASE WHEN off_hours THEN 'OFF_HOURS' END,
                 CASE WHEN failed THEN 'FAILED_ACCESS' END) AS reasons
FROM scored WHERE anomaly_risk >= 3"""


def anomaly_summary(spark: SparkSession, base: str, thresholds: tuple[int, ...] = (3, 6)) -> DataFrame:
    """Total events and anomalies at each threshold (3 and 6 by default)."""
    return au.anomaly_summary(_scored(spark, base), list(thresholds))


ANOMALY_SUMMARY_SQL = SCORED_CTES + """
SELECT t AS risk_threshold, (SELECT count(*) FROM scored) AS total_events,
       (SELECT count(*) FROM scored WHERE anomaly_risk >= t) AS anomalies
FROM (VALUES (3), (6)) v(t)"""


def risk_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Events at each anomaly risk value 0..6."""
    return au.risk_histogram(_scored(spark, base))


RISK_HISTOGRAM_SQL = SCORED_CTES + """
SELECT r AS anomaly_risk, (SELECT count(*) FROM scored WHERE anomaly_risk = r) AS events
FROM range(0, 7) v(r)"""


def anomaly_findings_json(spark: SparkSession, base: str,
                          risk_threshold: int = au.DEFAULT_RISK_THRESHOLD, n: int = 20) -> DataFrame:
    """The first anomalies by id as JSON records (non-finite numbers become null)."""
    found = au.detect_anomalies(_scored(spark, base), risk_threshold)
    first = found.orderBy("id").limit(n)
    return to_json_records(first, key="id")


def anomalies_by_actor_day(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly counts and highest risk per actor and event day."""
    return au.anomalies_by_actor_day(_scored(spark, base))


ANOMALIES_BY_ACTOR_DAY_SQL = SCORED_CTES + """
SELECT user_id, CAST("timestamp" AS DATE) AS event_date, count(*) AS anomalies,
       max(anomaly_risk) AS max_risk
FROM scored WHERE anomaly_risk >= 3 AND "timestamp" IS NOT NULL GROUP BY ALL"""


def denial_rate_by_role_resource(spark: SparkSession, base: str) -> DataFrame:
    """Share of denied attempts per actor role and resource type."""
    t = Tables(spark, base)
    actors = acc.actor_roles(t.staff_accounts, t.staff_roles)
    events = au.distinct_events(t.audit_trail, ["id", "user_id", "resource_type", "allowed"])
    return au.denial_rate_by_role_resource(au.audit_with_role(events, actors))


DENIAL_RATE_BY_ROLE_RESOURCE_SQL = SCORED_CTES + """
SELECT role, resource_type, count(*) AS attempts, count(*) FILTER (WHERE NOT allowed) AS denied,
       count(*) FILTER (WHERE NOT allowed) / count(*) AS denial_rate
FROM withrole WHERE allowed IS NOT NULL GROUP BY ALL"""


def top_active_actors(spark: SparkSession, base: str) -> DataFrame:
    """The ten most active actors per resource type."""
    return au.top_active_actors(Tables(spark, base).audit_trail)


TOP_ACTIVE_ACTORS_SQL = """
WITH ev AS (SELECT * FROM audit_trail QUALIFY row_number() OVER (PARTITION BY id) = 1),
c AS (SELECT resource_type, user_id, count(*) AS events FROM ev GROUP BY ALL)
SELECT resource_type, CAST(rank AS INTEGER) AS rank, user_id, events FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_type ORDER BY events DESC, user_id) AS rank FROM c)
WHERE rank <= 10"""


# Usage-based rightsizing ---------------------------------------------------

def _grants(t: Tables) -> DataFrame:
    return g.effective_grants(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)


def _usage(t: Tables, as_of: datetime, lookback_days: int) -> DataFrame:
    cutoff = au.lookback_cutoff(as_of, lookback_days)
    return au.usage_counts(au.recent_allowed_events(t.audit_trail, cutoff))


def recent_allowed_events(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                          lookback_days: int = REVIEW_LOOKBACK_DAYS) -> DataFrame:
    """Successful events at or after the lookback cutoff."""
    cutoff = au.lookback_cutoff(as_of, lookback_days)
    return au.recent_allowed_events(Tables(spark, base).audit_trail, cutoff)


USAGE_CTES = """
WITH ev AS (SELECT * FROM audit_trail QUALIFY row_number() OVER (PARTITION BY id) = 1),
recent AS (SELECT id, user_id, resource_type || '_' || action AS label, "timestamp" FROM ev
           WHERE allowed AND "timestamp" >= TIMESTAMP '2025-12-02 00:00:00'),
usage AS (SELECT user_id, label, count(*) AS usage_count FROM recent
          WHERE user_id IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
"""
RECENT_ALLOWED_EVENTS_SQL = USAGE_CTES + "SELECT * FROM recent"


def usage_counts(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                 lookback_days: int = REVIEW_LOOKBACK_DAYS) -> DataFrame:
    """Successful recent uses per actor and permission label."""
    return _usage(Tables(spark, base), as_of, lookback_days)


USAGE_COUNTS_SQL = USAGE_CTES + "SELECT * FROM usage"


def _grant_usage(t: Tables, as_of: datetime, lookback_days: int) -> DataFrame:
    return au.grant_usage(_grants(t), _usage(t, as_of, lookback_days))


def grant_usage(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                lookback_days: int = REVIEW_LOOKBACK_DAYS) -> DataFrame:
    """Every effective grant with its recent usage count."""
    return _grant_usage(Tables(spark, base), as_of, lookback_days)


GRANT_USAGE_SQL_BODY = """
SELECT e.user_id, e.permission_id, e.label, coalesce(u.usage_count, 0) AS usage_count
FROM eff e LEFT JOIN usage u ON u.user_id = e.user_id AND u.label = e.label"""


def _with_grants(sql_tail: str) -> str:
    usage = USAGE_CTES.replace("WITH ev AS", "ev AS", 1)
    return GRANT_CTES + ",\n" + usage + ",\ngu AS (" + GRANT_USAGE_SQL_BODY + ")\n" + sql_tail


GRANT_USAGE_SQL = _with_grants("SELECT * FROM gu")


def unused_permissions(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                       lookback_days: int = REVIEW_LOOKBACK_DAYS, max_uses: int = 0) -> DataFrame:
    """Grants used at most ``max_uses`` times in the window; writes the findings table."""
    unused = au.unused_permissions(_grant_usage(Tables(spark, base), as_of, lookback_days),
                                   max_uses)
    return write_table(spark, unused, "unused_grants")


UNUSED_PERMISSIONS_SQL = _with_grants("SELECT * FROM gu WHERE usage_count <= 0")


def rightsizing_summary(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                        lookback_days: int = REVIEW_LOOKBACK_DAYS, max_uses: int = 0) -> DataFrame:
    """Total effective grants and how many went unused."""
    return au.rightsizing_summary(_grant_usage(Tables(spark, base), as_of, lookback_days), max_uses)


RIGHTSIZING_SUMMARY_SQL = _with_grants(
    "SELECT count(*) AS total_grants, count(*) FILTER (WHERE usage_count <= 0) AS unused_grants FROM gu")


def rightsizing_sample(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                       lookback_days: int = REVIEW_LOOKBACK_DAYS, max_uses: int = 0) -> DataFrame:
    """The first 20 unused grants by (user_id, label, permission_id)."""
    unused = au.unused_permissions(_grant_usage(Tables(spark, base), as_of, lookback_days),
                                   max_uses)
    return au.rightsizing_sample(unused)


RIGHTSIZING_SAMPLE_SQL = _with_grants("""
SELECT user_id, label, permission_id, usage_count FROM gu WHERE usage_count <= 0
ORDER BY user_id, label, permission_id LIMIT 20""")


def unused_grants_by_role(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                          lookback_days: int = REVIEW_LOOKBACK_DAYS, max_uses: int = 0) -> DataFrame:
    """Per role and label: grants, unused grants and the unused share."""
    t = Tables(spark, base)
    usage = _grant_usage(t, as_of, lookback_days)
    holders = (t.staff_accounts.select("user_id", "role_id")
               .join(F.broadcast(acc.role_names(t.staff_roles)), "role_id", "left")
               .groupBy("user_id").agg(F.max("role").alias("role")))
    return (lookup_join(usage, holders, ["user_id"], how="left")
            .groupBy("role", "label")
            .agg(F.count(F.lit(1)).alias("grants"),
                 F.count_if(F.col("usage_count") <= max_uses).alias("unused"))
            .withColumn("unused_share", F.col("unused") / F.col("grants")))


UNUSED_GRANTS_BY_ROLE_SQL = _with_grants("""
SELECT r.name AS role, gu.label, count(*) AS grants, count(*) FILTER (WHERE usage_count <= 0) AS unused,
       count(*) FILTER (WHERE usage_count <= 0) / count(*) AS unused_share
FROM gu JOIN staff_accounts a ON a.user_id = gu.user_id LEFT JOIN staff_roles r ON r.id = a.role_id
GROUP BY ALL""")


def dormant_accounts(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                     lookback_days: int = REVIEW_LOOKBACK_DAYS) -> DataFrame:
    """Enabled accounts with grants but no successful access in the window."""
    t = Tables(spark, base)
    cutoff = au.lookback_cutoff(as_of, lookback_days)
    active = (t.audit_trail.select("user_id", "allowed", "timestamp")
              .transform(lambda d: au.recent_allowed(d, cutoff))
              .select("user_id").distinct())
    eff = _grants(t).groupBy("user_id").agg(F.count_distinct("permission_id").alias("grants"))
    enabled = t.staff_accounts.where(F.col("enabled")).select("id", "user_id")
    return (enabled.join(eff, "user_id")
            .join(active, "user_id", "left_anti")
            .select("id", "user_id", "grants"))


DORMANT_ACCOUNTS_SQL = _with_grants("""
SELECT a.id, a.user_id, count(DISTINCT e.permission_id) AS grants
FROM staff_accounts a JOIN eff e ON e.user_id = a.user_id
WHERE a.enabled AND a.user_id NOT IN (SELECT user_id FROM recent WHERE user_id IS NOT NULL)
GROUP BY a.id, a.user_id""")


def lookback_sweep(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                   lookbacks: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Unused-grant totals for several lookback windows from one pass."""
    t = Tables(spark, base)
    return au.lookback_sweep(_grants(t), au.last_successful_use(t.audit_trail), as_of,
                             list(lookbacks))


def _sweep_sql() -> str:
    parts = []
    for days, cutoff in ((7, "2025-12-25"), (30, "2025-12-02"), (90, "2025-10-03")):
        parts.append(f"""SELECT {days} AS lookback_days, count(*) AS total_grants,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.allowed AND ev.user_id = eff.user_id
     AND ev.resource_type || '_' || ev.action = eff.label
     AND ev."timestamp" >= TIMESTAMP '{cutoff} 00:00:00')) AS unused_grants FROM eff""")
    return (GRANT_CTES + ", ev AS (SELECT * FROM audit_trail)\n"
            + "\nUNION ALL\n".join(parts))


LOOKBACK_SWEEP_SQL = _sweep_sql()


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Events that arrived more than an hour after a later event was seen."""
    events = au.distinct_events(Tables(spark, base).audit_trail, ["id", "user_id", "timestamp"])
    return au.late_events(ordered_parts(spark, events, ["id"], "events_by_arrival"))


LATE_EVENT_REPORT_SQL = """
WITH ev AS (SELECT * FROM audit_trail QUALIFY row_number() OVER (PARTITION BY id) = 1),
p AS (SELECT id, user_id, "timestamp",
             max("timestamp") OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM ev)
SELECT * FROM (
  SELECT id, user_id, "timestamp",
         CAST(floor((epoch_us(prior) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_seconds
  FROM p WHERE epoch_us(prior) - epoch_us("timestamp") > 3600000000)"""


def daily_access_activity(spark: SparkSession, base: str) -> DataFrame:
    """Daily attempts, denials and distinct actors per resource type."""
    return au.daily_activity(Tables(spark, base).audit_trail)


DAILY_ACCESS_ACTIVITY_SQL = """
WITH ev AS (SELECT * FROM audit_trail QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT CAST("timestamp" AS DATE) AS event_date, resource_type, count(*) AS attempts,
       count(*) FILTER (WHERE allowed = false) AS denied, count(DISTINCT user_id) AS actors
FROM ev WHERE "timestamp" IS NOT NULL GROUP BY ALL"""


def approx_distinct_actors_daily(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct actors per day and resource type."""
    return au.approx_distinct_actors_daily(Tables(spark, base).audit_trail)


def approx_daily_event_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50/p90/p99 of daily events per actor, per resource type."""
    return au.approx_daily_event_quantiles(Tables(spark, base).audit_trail)
