"""Jobs that review, question and change access: bursts, sessions, reviews, rightsizing and migration."""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.expressions import failed, succeeded
from grantlens.operators import accounts as acc
from grantlens.operators import audit as au
from grantlens.operators import authz as z
from grantlens.operators import grants as g
from grantlens.operators import reviews as rv
from grantlens.operators import sequences as sq
from grantlens.operators.pseudonyms import number_pseudonym, text_pseudonym
from grantlens.plans.audit_reports import SCORED_CTES
from grantlens.plans.authz_reports import DECIDE_ACCESS_REQUESTS_SQL
from grantlens.plans.common import REVIEW_AS_OF, REVIEW_LOOKBACK_DAYS, ordered_parts, write_table
from grantlens.plans.grant_reports import GRANT_CTES
from grantlens.session import new_table_path
from grantlens.sources.legacy import legacy_grants_labelled
from grantlens.sources.tables import Tables

#: The burst report lists every actor whose busiest hour beats a typical day.
REVIEW_BURST_MULTIPLE = 1


def _scored(t: Tables, *extra: str) -> DataFrame:
    return au.scored_events(t.audit_trail, acc.actor_roles(t.staff_accounts, t.staff_roles),
                            au.usual_resources(t.spark), extra)


def _usage(t: Tables, as_of: datetime, lookback_days: int) -> DataFrame:
    return au.usage_counts(au.recent_allowed_events(t.audit_trail, au.lookback_cutoff(as_of, lookback_days)))


def _account_grants(t: Tables) -> DataFrame:
    return rv.account_grants(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)


def anomaly_bursts(spark: SparkSession, base: str, multiple: float = REVIEW_BURST_MULTIPLE) -> DataFrame:
    """Actors whose anomalies within a sliding hour exceed a multiple of their daily median."""
    anomalies = _scored(Tables(spark, base)).where(F.col("anomaly_risk") >= au.DEFAULT_RISK_THRESHOLD)
    found = write_table(spark, anomalies.select("user_id", "timestamp"), "anomaly_times")
    return sq.anomaly_bursts(found, multiple)


ANOMALY_BURSTS_SQL = SCORED_CTES + """,
found AS (SELECT user_id, "timestamp" AS t FROM scored WHERE anomaly_risk >= 3 AND "timestamp" IS NOT NULL),
days AS (SELECT user_id, CAST(t AS DATE) AS d, count(*) AS n FROM found GROUP BY ALL),
medians AS (SELECT user_id, CAST(median(n) AS DOUBLE) AS daily_median FROM days GROUP BY user_id),
hours AS (SELECT a.user_id, a.t, count(*) AS n FROM (SELECT DISTINCT user_id, t FROM found) a
          JOIN found b ON b.user_id = a.user_id AND b.t <= a.t AND b.t > a.t - INTERVAL 1 HOUR GROUP BY ALL),
peaks AS (SELECT user_id, n AS peak, t AS peak_time FROM hours
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, t) = 1)
SELECT p.user_id, m.daily_median, p.peak, p.peak_time FROM peaks p JOIN medians m USING (user_id)
WHERE p.peak > m.daily_median"""


def access_sessions(spark: SparkSession, base: str, gap_minutes: int = sq.DEFAULT_GAP_MINUTES) -> DataFrame:
    """Each actor's accesses grouped into sessions; writes the session table."""
    t = Tables(spark, base)
    events = _scored(t, "ip_address").where(F.col("timestamp").isNotNull()).select(
        "id", "user_id", "resource_type", "ip_address", "allowed", "timestamp",
        (F.col("anomaly_risk") >= au.DEFAULT_RISK_THRESHOLD).alias("anomaly"))
    parts = ordered_parts(spark, events, ["user_id", "timestamp", "id"], "events_by_actor", t.audit_trail.count())
    return write_table(spark, sq.access_sessions(parts, gap_minutes), "access_sessions")


ACCESS_SESSIONS_SQL = SCORED_CTES + """,
marked AS (SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE, true) AS begins
           FROM scored WHERE "timestamp" IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", id)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY "timestamp", id) AS s FROM marked)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
       count(*) FILTER (WHERE allowed = false) AS denied, count(*) FILTER (WHERE anomaly_risk >= 3) AS anomalies,
       count(DISTINCT resource_type) AS resource_types, count(DISTINCT ip_address) AS addresses
FROM numbered GROUP BY user_id, s"""


def access_review_campaign(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                           lookback_days: int = REVIEW_LOOKBACK_DAYS) -> DataFrame:
    """Unused and unusual grants of each manager's staff; writes the review list."""
    t = Tables(spark, base)
    listed = rv.review_list(t.staff_accounts, _account_grants(t), _usage(t, as_of, lookback_days),
                            t.reporting_lines, as_of)
    return write_table(spark, listed, "access_review")


# Permissions of each account id, and successful uses in the review's window.
ACCOUNT_CTES = """
WITH cat AS (SELECT id AS permission_id, resource_type, action, resource_type || '_' || action AS label FROM perm_catalog),
held AS (SELECT h.*, c.resource_type, c.action, c.label FROM (
           SELECT a.id AS account_id, l.permission_id FROM staff_accounts a JOIN role_perm_links l USING (role_id)
           UNION SELECT a.id, e.permission_id FROM extra_grants e JOIN staff_accounts a ON a.id = e.user_id) h
         JOIN cat c USING (permission_id)),
uses AS (SELECT user_id, resource_type || '_' || action AS label, count(DISTINCT id) AS n FROM audit_trail
         WHERE allowed AND "timestamp" >= TIMESTAMP '2025-12-02 00:00:00' GROUP BY ALL)
"""
ACCESS_REVIEW_CAMPAIGN_SQL = ACCOUNT_CTES + """,
lines AS (SELECT DISTINCT manager_id, user_id AS account_id FROM reporting_lines
          WHERE valid_from <= TIMESTAMP '2026-01-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-01-01')),
sizes AS (SELECT role_id, department, count(*) AS members FROM staff_accounts GROUP BY ALL),
holders AS (SELECT a.role_id, a.department, h.label, count(DISTINCT a.id) AS holders
            FROM held h JOIN staff_accounts a ON a.id = h.account_id GROUP BY ALL),
listed AS (
  SELECT h.account_id, h.permission_id, a.user_id, h.label, coalesce(u.n, 0) AS usage_count,
         k.holders / s.members AS peer_share
  FROM held h JOIN staff_accounts a ON a.id = h.account_id LEFT JOIN uses u ON u.user_id = a.user_id AND u.label = h.label
  JOIN sizes s ON s.role_id IS NOT DISTINCT FROM a.role_id AND s.department IS NOT DISTINCT FROM a.department
  JOIN holders k ON k.role_id IS NOT DISTINCT FROM a.role_id AND k.department IS NOT DISTINCT FROM a.department
                AND k.label = h.label)
SELECT manager_id, account_id, permission_id, user_id, label, usage_count, peer_share,
       usage_count = 0 AS unused, peer_share < 0.1 AS outlier
FROM lines JOIN listed USING (account_id) WHERE usage_count = 0 OR peer_share < 0.1"""


def access_without_grant(spark: SparkSession, base: str) -> DataFrame:
    """Successful accesses that no grant of the actor covers; writes the findings table."""
    t = Tables(spark, base)
    held = g.held_labels(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    return write_table(spark, rv.access_without_grant(t.audit_trail, held, t.staff_accounts), "access_without_grant")


ACCESS_WITHOUT_GRANT_SQL = GRANT_CTES + """,
uses AS (SELECT user_id, resource_type || '_' || action AS label, count(DISTINCT id) AS uses,
                min("timestamp") AS first_use, max("timestamp") AS last_use FROM audit_trail WHERE allowed GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM staff_accounts a WHERE a.user_id = uses.user_id) AS has_account FROM uses
WHERE NOT EXISTS (SELECT 1 FROM eff WHERE eff.user_id = uses.user_id AND eff.label = uses.label)"""


def patient_disclosure_report(spark: SparkSession, base: str) -> DataFrame:
    """Who was allowed access to each patient's data, how often and when; writes the disclosure table."""
    t = Tables(spark, base)
    decided = z.decide(t.access_requests, g.role_matrix(t.staff_roles, t.role_perm_links, t.perm_catalog))
    return write_table(spark, rv.patient_disclosures(decided, t.patient_assignments, t.staff_accounts),
                       "patient_disclosures")


PATIENT_DISCLOSURE_REPORT_SQL = f"""
WITH decided AS ({DECIDE_ACCESS_REQUESTS_SQL}),
seen AS (SELECT r.resource.patient_id AS patient_id, r.subject.user_id AS user_id, count(*) AS accesses,
                min(r.requested_at) AS first_access, max(r.requested_at) AS last_access
         FROM access_requests r JOIN decided d USING (request_id)
         WHERE d.allow AND r.resource.patient_id IS NOT NULL GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM patient_assignments p JOIN staff_accounts a ON a.id = p.user_id
                  WHERE p.patient_id = seen.patient_id AND a.user_id = seen.user_id) AS assigned FROM seen"""


def migrate_legacy_access(spark: SparkSession, base: str) -> DataFrame:
    """Legacy permissions against role grants; writes the individual grants that are still needed."""
    t = Tables(spark, base)
    found = write_table(spark, rv.role_migration(
        legacy_grants_labelled(t.legacy_grants, t.perm_catalog), t.legacy_staff.dropDuplicates(["user_id"]),
        g.role_matrix(t.staff_roles, t.role_perm_links, t.perm_catalog), t.perm_catalog), "legacy_migration")
    write_table(spark, found.where("outcome = 'individual'").drop("outcome"), "legacy_individual_grants")
    return found


MIGRATE_LEGACY_ACCESS_SQL = """
WITH held AS (SELECT DISTINCT user_id, resource_type, action FROM legacy_grants
              WHERE resource_type IS NOT NULL AND action IS NOT NULL),
given AS (SELECT DISTINCT s.user_id, c.resource_type, c.action FROM legacy_staff s JOIN staff_roles r ON r.name = s.role
          JOIN role_perm_links l ON l.role_id = r.id JOIN perm_catalog c ON c.id = l.permission_id)
SELECT user_id, resource_type, action,
       CASE WHEN bool_and(h) AND bool_and(g) THEN 'covered' WHEN max(h) THEN 'individual' ELSE 'gained' END AS outcome,
       (SELECT min(id) FROM perm_catalog c WHERE c.resource_type = x.resource_type AND c.action = x.action) AS permission_id
FROM (SELECT *, true AS h, (user_id, resource_type, action) IN (SELECT (user_id, resource_type, action) FROM given) AS g FROM held
      UNION ALL SELECT *, false, true FROM given
      WHERE (user_id, resource_type, action) NOT IN (SELECT (user_id, resource_type, action) FROM held)) x
GROUP BY user_id, resource_type, action"""


def apply_rightsizing(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                      lookback_days: int = REVIEW_LOOKBACK_DAYS) -> DataFrame:
    """Outcome of every individual grant; writes the new grant table and the removed grants."""
    t = Tables(spark, base)
    found = write_table(spark, rv.rightsized_grants(t.extra_grants, t.staff_accounts, t.role_perm_links, t.perm_catalog,
                                                    _usage(t, as_of, lookback_days)), "rightsizing")
    write_table(spark, found.where("outcome = 'kept'").select("user_id", "permission_id"), "rightsized_extra_grants")
    write_table(spark, found.where("outcome <> 'kept'").select("user_id", "permission_id", "outcome"), "removed_grants")
    return found


APPLY_RIGHTSIZING_SQL = ACCOUNT_CTES + """
SELECT user_id, permission_id, outcome, CASE WHEN outcome <> 'dangling' THEN n END AS usage_count FROM (
  SELECT e.user_id, e.permission_id, coalesce(u.n, 0) AS n,
         CASE WHEN a.id IS NULL OR c.label IS NULL THEN 'dangling'
              WHEN EXISTS (SELECT 1 FROM role_perm_links l WHERE l.role_id = a.role_id AND l.permission_id = e.permission_id)
                THEN 'redundant'
              WHEN u.n IS NULL THEN 'unused' ELSE 'kept' END AS outcome
  FROM (SELECT DISTINCT * FROM extra_grants) e LEFT JOIN staff_accounts a ON a.id = e.user_id
  LEFT JOIN cat c ON c.permission_id = e.permission_id LEFT JOIN uses u ON u.user_id = a.user_id AND u.label = c.label)"""


def staff_access_overview(spark: SparkSession, base: str, as_of: datetime = REVIEW_AS_OF,
                          lookback_days: int = REVIEW_LOOKBACK_DAYS) -> DataFrame:
    """Grants, conflicts, activity and patients of every account; writes the overview table."""
    t = Tables(spark, base)
    activity = _scored(t).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(failed("allowed")).alias("denied"),
        F.count_if(F.col("anomaly_risk") >= au.DEFAULT_RISK_THRESHOLD).alias("anomalies"),
        F.max(F.when(succeeded("allowed"), F.col("timestamp"))).alias("last_access"))
    rows = rv.staff_overview(t.staff_accounts, t.staff_roles, _account_grants(t), _usage(t, as_of, lookback_days),
                             activity, t.patient_assignments)
    return write_table(spark, rows, "staff_overview")


STAFF_ACCESS_OVERVIEW_SQL = SCORED_CTES + "," + ACCOUNT_CTES.removeprefix("\nWITH") + """,
acts AS (SELECT user_id, count(*) AS events, count(*) FILTER (WHERE allowed = false) AS denied,
                count(*) FILTER (WHERE anomaly_risk >= 3) AS anomalies, max("timestamp") FILTER (WHERE allowed) AS last_access
         FROM scored GROUP BY user_id)
SELECT a.id, a.user_id, (SELECT max(r.name) FROM staff_roles r WHERE r.id = a.role_id) AS role,
  (SELECT count(*) FROM held h WHERE h.account_id = a.id) AS grants,
  (SELECT count(*) FROM held h WHERE h.account_id = a.id
     AND NOT EXISTS (SELECT 1 FROM uses u WHERE u.user_id = a.user_id AND u.label = h.label)) AS unused_grants,
  (SELECT count(DISTINCT h.resource_type) FROM held h JOIN held k USING (account_id, resource_type)
     WHERE h.account_id = a.id AND h.action = 'create' AND k.action = 'approve') AS conflicts,
  coalesce(x.events, 0) AS events, coalesce(x.denied, 0) AS denied, coalesce(x.anomalies, 0) AS anomalies, x.last_access,
  (SELECT count(DISTINCT p.patient_id) FROM patient_assignments p WHERE p.user_id = a.id) AS patients
FROM staff_accounts a LEFT JOIN acts x ON x.user_id = a.user_id"""


def replay_with_stored_identity(spark: SparkSession, base: str) -> DataFrame:
    """Requests that are decided otherwise with the subject's stored identity; writes the findings table."""
    t = Tables(spark, base)
    found = rv.replayed_decisions(t.access_requests, t.staff_accounts, t.staff_roles, t.patient_assignments,
                                  g.role_matrix(t.staff_roles, t.role_perm_links, t.perm_catalog))
    return write_table(spark, found, "stale_identity_findings")


#: Columns that the shared copies leave out.
PRIVATE_COLUMNS = {"staff_accounts": ("username", "email", "password"), "extra_grants": (), "patient_assignments": (),
                   "audit_trail": ("resource_id", "ip_address", "user_agent")}


def publish_pseudonymised_dataset(spark: SparkSession, base: str, secret: str | None = None,
                                  target: str | None = None) -> DataFrame:
    """Write copies of the staff, grant, patient and audit tables that can be shared.

    The same ``secret`` gives the same pseudonyms; without one, a new secret is
    drawn and forgotten, so nobody can repeat them.  ``target`` is a new folder for the copies.
    Returns what the copies hold about each pseudonym.
    """
    secret = secret or secrets.token_hex(32)
    target = target or new_table_path(spark, "shared_dataset")
    t = Tables(spark, base)
    account, person = "account", "person"
    replaced = {"staff_accounts": {"id": number_pseudonym(secret, account, "id"), "user_id": text_pseudonym(secret, person, "user_id")},
                "extra_grants": {"user_id": number_pseudonym(secret, account, "user_id")},
                "patient_assignments": {"user_id": number_pseudonym(secret, account, "user_id"),
                                        "patient_id": text_pseudonym(secret, "patient", "patient_id")},
                "audit_trail": {"user_id": text_pseudonym(secret, person, "user_id")}}
    for name, columns in replaced.items():
        getattr(t, name).drop(*PRIVATE_COLUMNS[name]).withColumns(columns).write.parquet(f"{target}/{name}.parquet")
    copies = Tables(spark, target)

    def per_account(name: str, count: str) -> DataFrame:
        return getattr(copies, name).groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias(count))

    held = (copies.staff_accounts.select("id", "user_id").join(per_account("extra_grants", "individual_grants"), "id", "left")
            .join(per_account("patient_assignments", "assignments"), "id", "left")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("accounts"), F.sum("individual_grants").alias("individual_grants"),
                                    F.sum("assignments").alias("assignments")))
    events = copies.audit_trail.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    counts = ("accounts", "individual_grants", "assignments", "events")
    return held.join(events, "user_id", "full_outer").select(
        F.col("user_id").alias("pseudonym"), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts])
