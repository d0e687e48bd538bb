"""Audit analyses on hand-written events, laws, and brute-force checks."""

from datetime import datetime

from pyspark.sql import functions as F

from grantlens.operators import audit as au
from grantlens.plans import audit_reports
from grantlens.plans.common import ordered_parts
from grantlens.sources.tables import SCHEMAS


def events(spark, rows):
    """Rows of (id, user_id, resource_type, action, allowed, timestamp text)."""
    full = [(i, u, rt, None, a, ok, "p", None, None,
             datetime.fromisoformat(ts) if ts else None, "ip", "ua") for i, u, rt, a, ok, ts in rows]
    return spark.createDataFrame(full, SCHEMAS["audit_trail"])


def actors(spark):
    return spark.createDataFrame([("U1", "Nurse"), ("U2", "Doctor")], "user_id string, role string")


def test_anomaly_cases(spark):
    ev = events(spark, [
        (1, "anonymous", "Authentication", "login", False, "2025-10-01 10:00:00"),
        (2, "U1", "MedicalRecord", "read", False, "2025-10-01 22:00:00"),
        (3, "U2", "MedicalRecord", "read", None, "2025-10-01 07:59:00"),
        (4, "U2", "MedicalRecord", "read", True, "2025-10-01 18:59:00"),
        (5, "U2", "Invoice", "read", False, None),
        (5, "U2", "Invoice", "read", False, None),
    ])
    scored = au.risk_flags(au.audit_with_role(ev, actors(spark)), au.usual_resources(spark))
    risk = {r["id"]: r["anomaly_risk"] for r in scored.collect()}
    # unknown actor, failed, in hours; nurse on a usual resource, failed, off-hours.
    assert risk[1] == 4 and risk[2] == 3
    # 07:59 is off-hours, a null outcome is not a failure; 18:59 is in hours.
    assert risk[3] == 2 and risk[4] == 0
    found = au.detect_anomalies(au.risk_flags(au.audit_with_role(
        au.distinct_events(ev), actors(spark)), au.usual_resources(spark)), 3)
    reasons = {r["id"]: r["reasons"] for r in found.collect()}
    assert reasons == {1: "ROLE_VIOLATION, FAILED_ACCESS", 2: "OFF_HOURS, FAILED_ACCESS",
                       5: "ROLE_VIOLATION, OFF_HOURS, FAILED_ACCESS"}


def test_cutoff_is_inclusive_and_denials_are_not_use(spark):
    ev = events(spark, [
        (1, "U1", "VitalSigns", "read", True, "2025-12-02 00:00:00"),
        (2, "U1", "VitalSigns", "read", False, "2025-12-20 00:00:00"),
        (3, "U1", "VitalSigns", "read", None, "2025-12-20 00:00:00"),
        (4, "U1", "VitalSigns", "read", True, "2025-12-01 23:59:59"),
        (5, "U1", "VitalSigns", "read", True, None),
    ])
    recent = au.recent_allowed_events(ev, datetime(2025, 12, 2))
    assert [r["id"] for r in recent.collect()] == [1]


def test_higher_threshold_never_adds_rows(spark, small_dir):
    a = {r["id"] for r in audit_reports.detect_anomalies(spark, small_dir, 3).collect()}
    b = {r["id"] for r in audit_reports.detect_anomalies(spark, small_dir, 6).collect()}
    assert b <= a


def test_longer_lookback_never_adds_unused(spark, small_dir):
    sweep = audit_reports.lookback_sweep(spark, small_dir).orderBy("lookback_days").collect()
    unused = [r["unused_grants"] for r in sweep]
    assert unused == sorted(unused, reverse=True)
    short = {(r["user_id"], r["permission_id"]) for r in audit_reports.unused_permissions(
        spark, small_dir, lookback_days=7).collect()}
    long = {(r["user_id"], r["permission_id"]) for r in audit_reports.unused_permissions(
        spark, small_dir, lookback_days=90).collect()}
    assert long <= short


def test_late_events_match_brute_force(spark):
    rows = [(i, "U1", "X", "read", True, ts) for i, ts in enumerate([
        "2025-10-01 10:00:00", "2025-10-01 12:00:00", "2025-10-01 10:30:00", None,
        "2025-10-01 10:59:59", "2025-10-02 00:00:00", "2025-10-01 22:59:59.5", "2025-10-01 22:59:58.5",
        "2025-10-01 23:00:00", "2025-10-01 23:00:00.000001"], start=1)]
    ev = events(spark, rows)
    got = {r["id"]: r["lag_seconds"] for r in au.late_events(
        ordered_parts(spark, ev.repartition(4), ["id"], "arrivals")).collect()}
    want, best = {}, None
    for i, _, _, _, _, ts in rows:
        t = datetime.fromisoformat(ts) if ts else None
        if t is not None and best is not None and (best - t).total_seconds() > 3600:
            want[i] = int((best - t).total_seconds() // 1)
        if t is not None:
            best = t if best is None else max(best, t)
    assert got == want


def test_top_actors_with_a_hot_actor(spark):
    rows = [(i, "hot", "A", "read", True, "2025-10-01 10:00:00") for i in range(300)]
    rows += [(1000 + i, f"u{i % 15:02d}", "A", "read", True, "2025-10-01 10:00:00") for i in range(45)]
    top = au.top_active_actors(events(spark, rows), 10).orderBy("rank").collect()
    assert [r["user_id"] for r in top] == ["hot"] + [f"u{i:02d}" for i in range(9)]
    assert top[0]["events"] == 300 and all(r["events"] == 3 for r in top[1:])


def test_histogram_has_every_risk_value(spark, small_dir):
    rows = audit_reports.risk_histogram(spark, small_dir).orderBy("anomaly_risk").collect()
    assert [r["anomaly_risk"] for r in rows] == list(range(7))
    total = audit_reports.anomaly_summary(spark, small_dir).first()["total_events"]
    assert sum(r["events"] for r in rows) == total


def test_approximations_are_close(spark, small_dir):
    exact = {(r["event_date"], r["resource_type"]): r["actors"]
             for r in audit_reports.daily_access_activity(spark, small_dir).collect()}
    approx = {(r["event_date"], r["resource_type"]): r["actors"]
              for r in audit_reports.approx_distinct_actors_daily(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 1e-9 for k in exact)
    q = audit_reports.approx_daily_event_quantiles(spark, small_dir)
    assert q.where(~((F.col("p50") <= F.col("p90")) & (F.col("p90") <= F.col("p99")))).count() == 0


def test_actor_role_comes_from_highest_account_id(spark):
    from grantlens.operators.accounts import actor_roles
    accounts = spark.createDataFrame(
        [(1, "U1", 11), (2, "U1", None), (3, "U2", 12), (4, "U2", 11), (5, "U3", 99)],
        "id long, user_id string, role_id long")
    roles = spark.createDataFrame([(11, "Doctor"), (12, "Nurse")], "id long, name string")
    got = {r["user_id"]: r["role"] for r in actor_roles(accounts, roles).collect()}
    assert got == {"U1": None, "U2": "Doctor", "U3": None}
