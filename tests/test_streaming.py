"""Streaming jobs: restart from a checkpoint neither repeats nor loses keys."""

import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from grantlens.operators import accounts as acc
from grantlens.operators import audit as au
from grantlens.operators import grants as g
from grantlens.plans import account_jobs, audit_reports, authz_reports, stream_jobs
from grantlens.sources.tables import Tables
from grantlens.streaming import jobs


def _land(spark, df, scratch, name, landing):
    df.write.parquet(f"{scratch}/{name}")
    f = next(x for x in os.listdir(f"{scratch}/{name}") if x.endswith(".parquet"))
    shutil.copy(f"{scratch}/{name}/{f}", f"{landing}/{name}.parquet")


def test_anomaly_stream_restart(spark, scratch, small_dir):
    t = Tables(spark, small_dir)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    audit = t.audit_trail
    _land(spark, audit.where(F.col("id") < 1500), scratch, "audit_trail-a", landing)
    actors = acc.actor_roles(t.staff_accounts, t.staff_roles)
    target, ck = f"{scratch}/found", f"{scratch}/ck"
    jobs.audit_anomaly_stream(spark, landing, actors, target, ck)
    # The second file repeats some ids of the first.
    _land(spark, audit.where(F.col("id") >= 1400), scratch, "audit_trail-b", landing)
    out = jobs.audit_anomaly_stream(spark, landing, actors, target, ck)
    want = audit_reports.detect_anomalies(spark, small_dir)
    assert sorted(out.collect()) == sorted(want.collect())


def test_decision_stream_matches_batch(spark, scratch, small_dir):
    t = Tables(spark, small_dir)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(spark, t.access_requests.where(F.col("request_id") % 2 == 0), scratch,
          "access_requests-a", landing)
    matrix = g.role_matrix(t.staff_roles, t.role_perm_links, t.perm_catalog)
    target, ck = f"{scratch}/dec", f"{scratch}/ck"
    jobs.access_decision_stream(spark, landing, matrix, target, ck)
    _land(spark, t.access_requests.where(F.col("request_id") % 2 == 1), scratch,
          "access_requests-b", landing)
    out = jobs.access_decision_stream(spark, landing, matrix, target, ck)
    want = authz_reports.decide_access_requests(spark, small_dir)
    assert sorted(out.collect()) == sorted(want.collect())


def test_usage_counts_stream_matches_batch(spark, scratch, small_dir):
    cutoff = datetime(2025, 12, 2)
    out = jobs.usage_counts_stream(spark, small_dir, cutoff, f"{scratch}/usage", f"{scratch}/ck")
    want = au.usage_counts(au.recent_allowed_events(Tables(spark, small_dir).audit_trail, cutoff))
    assert sorted(out.collect()) == sorted(want.collect())


def test_stored_jobs_read_folders_and_resume(spark, scratch, small_dir):
    base = f"{scratch}/tables"
    os.makedirs(base)
    for name in os.listdir(small_dir):
        if not name.startswith("audit_trail"):
            shutil.copyfile(f"{small_dir}/{name}", f"{base}/{name}")
    audit = Tables(spark, small_dir).audit_trail
    audit.where("id < 1500").repartition(3).write.parquet(f"{base}/audit_trail.parquet")
    first = account_jobs.ingest_audit_trail(spark, base).count()
    assert first == audit.where("id < 1500").select("id").distinct().count()
    stream_jobs.usage_counts_stream(spark, base)
    stream_jobs.audit_anomaly_stream(spark, base)
    audit.where("id >= 1400").write.mode("append").parquet(f"{base}/audit_trail.parquet")
    events = account_jobs.ingest_audit_trail(spark, base)
    assert events.count() == events.select("id").distinct().count() == audit.select("id").distinct().count()
    assert sorted(stream_jobs.audit_anomaly_stream(spark, base).collect()) == sorted(
        audit_reports.detect_anomalies(spark, small_dir).collect())
    assert sorted(stream_jobs.usage_counts_stream(spark, base).collect()) == sorted(
        audit_reports.usage_counts(spark, small_dir).collect())


def test_replaced_tables_are_read_anew(spark, scratch, small_dir):
    """A file replaced under the same name gives what a batch run gives."""
    base = f"{scratch}/tables"
    os.makedirs(base)
    for name in os.listdir(small_dir):
        shutil.copyfile(f"{small_dir}/{name}", f"{base}/{name}")
    streams = {stream_jobs.audit_anomaly_stream: audit_reports.detect_anomalies,
               stream_jobs.usage_counts_stream: audit_reports.usage_counts,
               stream_jobs.daily_access_activity_stream: audit_reports.daily_access_activity}
    audit = Tables(spark, small_dir).audit_trail
    for part, kept in enumerate(("id % 3 = 0", "id % 3 > 0")):
        _land(spark, audit.where(kept).coalesce(1), f"{scratch}/{part}", "audit_trail", base)
        spark.catalog.refreshByPath(base)
        assert account_jobs.ingest_audit_trail(spark, base).count() == audit.where(kept).select("id").distinct().count()
        for job, batch in streams.items():
            assert sorted(job(spark, base).collect()) == sorted(batch(spark, base).collect())
    _land(spark, Tables(spark, small_dir).access_requests.limit(50).coalesce(1), f"{scratch}/few", "access_requests", base)
    assert stream_jobs.access_decision_stream(spark, base).count() == 50
    shutil.copyfile(f"{small_dir}/access_requests.parquet", f"{base}/access_requests.parquet")
    assert sorted(stream_jobs.access_decision_stream(spark, base).collect()) == sorted(
        authz_reports.decide_access_requests(spark, small_dir).collect())


def test_daily_activity_ignores_batches_and_order(spark, scratch, small_dir):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    audit = Tables(spark, small_dir).audit_trail
    # The latest events land first, the files overlap, and the job stops in between.
    for name, kept in (("audit_trail-a", "id % 2 = 1"), ("audit_trail-b", "id > 900"), ("audit_trail-c", "id <= 1000")):
        _land(spark, audit.where(kept).coalesce(1), scratch, name, landing)
        out = jobs.daily_activity_stream(spark, landing, f"{scratch}/days", f"{scratch}/ck", max_files_per_trigger=1)
    assert sorted(out.collect()) == sorted(au.daily_activity(audit).collect())


def test_cutoff_ignores_the_session_zone(spark, small_dir):
    audit, cutoff = Tables(spark, small_dir).audit_trail, datetime(2025, 12, 2)
    zone, counts = spark.conf.get("spark.sql.session.timeZone"), []
    for name in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", name)
        counts.append(au.recent_allowed_events(audit, cutoff).count())
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts[0] == counts[1]
