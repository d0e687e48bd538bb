"""Reviews, bursts, onboarding and pseudonyms on small rows and against laws that need no SQL."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from grantlens.functions.expressions import event_time
from grantlens.operators import audit as au
from grantlens.operators import sequences as sq
from grantlens.operators import spread
from grantlens.operators.accounts import new_accounts
from grantlens.plans import account_jobs, audit_reports, authz_reports, governance_jobs, grant_reports
from grantlens.plans.common import ordered_parts
from grantlens.sources.tables import SCHEMAS, Tables


def made_up_times(seed):
    """Times with ties, exact hours apart and across midnight; one actor has most of them."""
    draw = random.Random(seed)
    start = datetime(2025, 10, 1, 22)
    moments = [start + timedelta(minutes=10 * i) for i in range(60)] + [start + timedelta(hours=1, microseconds=1)]
    return [(draw.choice(["hot", "hot", "a", "b"]), draw.choice(moments)) for _ in range(400)] + [("c", None), ("d", start)]


@pytest.mark.parametrize("multiple", [0.1, 1])
def test_bursts_match_brute_force(spark, multiple):
    rows = made_up_times(1)
    by_actor = defaultdict(list)
    for actor, t in rows:
        if t:
            by_actor[actor].append(t)
    want = set()
    for actor, times in by_actor.items():
        typical = median(Counter(t.date() for t in times).values())
        peak, when = min((-sum(t - timedelta(hours=1) < u <= t for u in times), t) for t in times)
        if -peak > multiple * typical:
            want.add((actor, float(typical), -peak, when))
    found = sq.anomaly_bursts(spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz"), multiple)
    assert {tuple(r) for r in found.collect()} == want and (want or multiple == 1)


def test_sessions_of_a_hot_actor_span_parts(spark):
    rows = [(i, actor, "R", "ip", True, t, False) for i, (actor, t) in enumerate(made_up_times(2)) if t]
    events = spark.createDataFrame(rows, "id long, user_id string, resource_type string, ip_address string, "
                                         "allowed boolean, timestamp timestamp_ntz, anomaly boolean")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = ordered_parts(spark, events, ["user_id", "timestamp", "id"], "sessions_test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert parts.where("user_id = 'hot'").select("part").distinct().count() > 1
    want, last = [], {}
    for _, actor, _, _, _, t, _ in sorted(rows, key=lambda r: (r[1], r[5], r[0])):
        if actor not in last or t - last[actor] > timedelta(minutes=10):
            want.append([actor, t, t, 0])
        last[actor] = want[-1][2] = t
        want[-1][3] += 1
    got = sq.access_sessions(parts, gap_minutes=10).select("user_id", "session_start", "session_end", "events")
    assert sorted(map(list, got.collect())) == sorted(want)


def test_hires_are_numbered_without_gaps(spark, small_dir):
    t = Tables(spark, small_dir)
    hires = account_jobs.onboard_new_hires(spark, small_dir).orderBy("request_id").collect()
    profiles = account_jobs.fill_profile_defaults(spark, small_dir).orderBy("request_id").collect()
    free = {r["column"]: r["next_id"] for r in account_jobs.next_free_ids(spark, small_dir).collect()}
    roles = {r["name"]: r["id"] for r in t.staff_roles.collect()}
    assert [tuple(r) for r in hires] == [
        (p.request_id, free["staff_accounts.id"] + i, f"U{free['staff_accounts.user_id'] + i:04d}",
         f"u{free['staff_accounts.username'] + i:04d}", roles.get(p.role), p.department, p.branch, p.position, p.seniority,
         p.employment_type, p.has_license_binary) for i, p in enumerate(profiles)]
    for name in ("id", "user_id", "username"):
        known = {r[0] for r in t.staff_accounts.select(name).collect()}
        new = [r[name] for r in hires]
        assert len(set(new)) == len(new) and not known & set(new)


def test_onboarding_writes_the_account_table(spark, odd_dir, monkeypatch):
    written = {}
    write = account_jobs.write_table
    monkeypatch.setattr(account_jobs, "write_table", lambda s, df, name: written.setdefault(name, write(s, df, name)))
    hires = account_jobs.onboard_new_hires(spark, odd_dir)
    accounts, before = written["staff_accounts"], Tables(spark, odd_dir).staff_accounts
    assert "password" not in accounts.columns
    assert accounts.count() == before.count() + hires.count()
    assert accounts.where("created_at is null or enabled is null").isEmpty()
    assert before.drop("password").exceptAll(accounts.select(before.drop("password").columns)).isEmpty()


def test_numbers_run_over_all_parts(spark):
    parts = spark.createDataFrame([(5, 0), (9, 0), (11, 2), (30, 3), (31, 3)], "request_id long, part int").selectExpr(
        "*", "'X' role", "'' department", "'' branch", "'' position", "'' seniority", "'' employment_type", "0 has_license_binary")
    roles = spark.createDataFrame([(2, "X"), (1, "X"), (3, "Y")], "id long, name string")
    got = new_accounts(parts, roles, {"id": 7, "user_id": 9998, "username": 1}).orderBy("request_id").collect()
    assert [r.id for r in got] == [7, 8, 9, 10, 11] and got[2].user_id == "U10000" and {r.role_id for r in got} == {1}


def test_strict_times_stop_the_job(spark):
    texts = spark.createDataFrame([("2025-10-01 10:00:00.5",), (None,), ("soon",)], "t string")
    assert [r[0] for r in texts.select(event_time("t")).collect()] == [datetime(2025, 10, 1, 10, 0, 0, 500_000), None, None]
    assert texts.limit(2).select(event_time("t", strict=True)).count() == 2
    with pytest.raises(Exception, match="unreadable time: soon"):
        texts.select(event_time("t", strict=True)).collect()


def test_copies_keep_joins_and_figures(spark, odd_dir, scratch):
    def publish(name, secret):
        rows = governance_jobs.publish_pseudonymised_dataset(spark, odd_dir, secret, f"{scratch}/{name}")
        return {r.pseudonym: tuple(r)[1:] for r in rows.collect()}

    first, other = publish("first", "made-up secret"), publish("other", "another one")
    assert publish("again", "made-up secret") == first and not first.keys() & other.keys()
    assert sorted(first.values()) == sorted(other.values())
    originals, copies = Tables(spark, odd_dir), Tables(spark, f"{scratch}/first")
    for name, private in governance_jobs.PRIVATE_COLUMNS.items():
        stored = spark.read.parquet(f"{scratch}/first/{name}.parquet")
        assert stored.columns == [c for c in SCHEMAS[name].names if c not in private]
        assert stored.count() == getattr(originals, name).count()
    assert sum(v[3] for v in first.values()) == originals.audit_trail.count()
    assert copies.staff_accounts.select("id").distinct().count() == originals.staff_accounts.select("id").distinct().count()
    for name in ("staff_roles", "perm_catalog", "role_perm_links"):
        getattr(originals, name).write.parquet(f"{scratch}/first/{name}.parquet")
    for job in (grant_reports.effective_grants, audit_reports.unused_permissions):
        assert job(spark, f"{scratch}/first").count() == job(spark, odd_dir).count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_equals_deciding_rewritten_requests(spark, folder, request, scratch):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    roles = {r.id: r.name for r in t.staff_roles.collect()}
    patients = defaultdict(set)
    for r in t.patient_assignments.collect():
        patients[r.user_id].add(r.patient_id)
    stored = {r.user_id: (roles.get(r.role_id), r.branch, r.department, sorted(patients[r.id]))
              for r in t.staff_accounts.orderBy("id").collect()}
    requests = t.access_requests.collect()
    rewritten, differing = [], {}
    for r in requests:
        role, branch, department, own = stored.get(r.subject.user_id, (None, None, None, None))
        rewritten.append((r.request_id, r.requested_at, r.action, (r.subject.user_id, role, branch, department, own),
                          r.resource, r.environment))
        patient = r.resource.patient_id
        names = [("role", r.subject.role != role), ("branch", r.subject.branch != branch),
                 ("department", r.subject.department != department),
                 ("patient_assigned", patient is not None and (patient in (r.subject.assigned_patients or [])) != (patient in (own or [])))]
        differing[r.request_id] = sorted(n for n, differs in names if differs)
    spark.createDataFrame(rewritten, SCHEMAS["access_requests"]).write.parquet(f"{scratch}/access_requests.parquet")
    for name in ("staff_roles", "perm_catalog", "role_perm_links"):
        getattr(t, name).write.parquet(f"{scratch}/{name}.parquet")
    sent = {r.request_id: r.allow for r in authz_reports.decide_access_requests(spark, base).collect()}
    now = {r.request_id: r.allow for r in authz_reports.decide_access_requests(spark, scratch).collect()}
    want = {(r.request_id, r.subject.user_id, sent[r.request_id], now[r.request_id], tuple(differing[r.request_id]))
            for r in requests if sent[r.request_id] != now[r.request_id]}
    got = governance_jobs.replay_with_stored_identity(spark, base).collect()
    assert {(*r[:4], tuple(r[4])) for r in got} == want and len(got) == len(want) > 0 and all(r[4] for r in got)


def test_rightsizing_twice_removes_nothing_more(spark, small_dir, scratch):
    found = governance_jobs.apply_rightsizing(spark, small_dir)
    t = Tables(spark, small_dir)
    found.where("outcome = 'kept'").select("user_id", "permission_id").write.parquet(f"{scratch}/extra_grants.parquet")
    for name in ("staff_accounts", "role_perm_links", "perm_catalog", "audit_trail"):
        getattr(t, name).write.parquet(f"{scratch}/{name}.parquet")
    assert governance_jobs.apply_rightsizing(spark, scratch).where(F.col("outcome") != "kept").isEmpty()


def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    rows = [(i % 500, f"u{i % 7}", t) for i, (_, t) in enumerate(made_up_times(3) * 2)]
    events = spark.createDataFrame(rows, "id long, user_id string, timestamp timestamp_ntz")
    distinct = au.distinct_events(events)
    assert distinct.rdd.getNumPartitions() == len(rows) // 10 + 1
    assert sorted(map(str, distinct.collect())) == sorted(map(str, events.distinct().collect()))


def test_long_sessions_are_counted_in_slices(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    start = datetime(2025, 10, 1)
    # Made-up addresses and resources; some are missing.
    rows = [(i, "hot", f"R{i % 3}" if i % 5 else None, f"ip{i % 90}" if i % 90 else None, i % 4 != 0,
             start + timedelta(minutes=i), i % 2 == 0) for i in range(360)]
    events = spark.createDataFrame(rows, "id long, user_id string, resource_type string, ip_address string, "
                                         "allowed boolean, timestamp timestamp_ntz, anomaly boolean")
    parts = ordered_parts(spark, events, ["user_id", "timestamp", "id"], "long_session_test", len(rows))
    assert parts.select("part").distinct().count() > 20
    assert [tuple(r) for r in sq.access_sessions(parts).collect()] == [
        ("hot", start, start + timedelta(minutes=359), 360, 90, 180, 3, 89)]
