"""Readers and writers: round trips, idempotent merges, resumable ingestion."""

import os
import shutil

from pyspark.sql import functions as F

from grantlens.sources import csv_io, ingest, legacy, merge, profiles
from grantlens.sources.tables import SCHEMAS, Tables


def test_csv_round_trip_keeps_text_exact(spark, scratch, odd_dir):
    accounts = Tables(spark, odd_dir).staff_accounts.drop("password")
    back = csv_io.write_csv(spark, accounts, f"{scratch}/staff")
    assert sorted(back.collect()) == sorted(accounts.collect())
    part = next(f for f in sorted(os.listdir(f"{scratch}/staff")) if f.startswith("part"))
    with open(os.path.join(scratch, "staff", part)) as fh:
        header = fh.readline()
    assert "password" not in header and header.startswith("id,user_id")


def test_profile_documents(spark):
    # Made-up profile documents for the test, including broken ones.
    docs = [
        (1, "new_user", '{"role": "Doctor", "department": "D", "branch": "B", "license": " YES ", '
                        '"seniority": "Mid", "note": "ignored"}'),
        (2, "new_user", '{"role": "Nurse", "department": "D", "branch": "B", "license": "No"}'),
        (3, "new_user", '{"role": "Nurse", "department": '),
        (4, "job_transfer", '{"old_profile": {"role": "Doctor", "department": "D", "branch": "B", '
                            '"license": "Yes", "seniority": "Mid"}, "new_profile": {"role": "HR", '
                            '"department": "H", "branch": "B", "license": "No", "seniority": "Mid", '
                            '"has_license_binary": 1}}'),
        (5, "job_transfer", '{"old_profile": {"role": "Doctor"}}'),
        (6, "new_user", '{"role": "Doctor", "department": null, "branch": "B", "license": "1", '
                        '"seniority": "Mid", "has_license_binary": 0}'),
    ]
    df = spark.createDataFrame([(i, k, None, p) for i, k, p in docs], SCHEMAS["profile_requests"])
    rows = {(r["request_id"], r["side"]): r for r in profiles.parse_profile_documents(df).collect()}
    assert rows[(1, "new")]["valid"] and rows[(1, "new")]["license"] == " YES "
    assert rows[(2, "new")]["missing"] == ["seniority"] and not rows[(2, "new")]["valid"]
    assert rows[(3, "unparsed")]["missing"] is None and not rows[(3, "unparsed")]["valid"]
    assert rows[(4, "old")]["role"] == "Doctor" and rows[(4, "new")]["has_license_binary"] == 1
    assert (5, "unparsed") in rows
    assert rows[(6, "new")]["missing"] == ["department"]
    filled = {r["request_id"]: r for r in profiles.valid_new_user_profiles(df).collect()}
    assert set(filled) == {1}
    assert filled[1]["position"] == "Doctor" and filled[1]["employment_type"] == "FullTime"
    assert filled[1]["has_license_binary"] == 1
    transfers = profiles.valid_transfers(df).collect()
    assert sorted((r["request_id"], r["side"]) for r in transfers) == [(4, "new"), (4, "old")]


def test_legacy_time_parsing(spark):
    texts = ["2025-10-01 08:00:00.123456", "2025-10-01T08:00:00", "2025-10-01 08:00:00",
             "01/10/2025 08:00:00", "", "soon", None, "2025-10-01 08:00:00.1234567",
             "2025-02-30 08:00:00"]
    df = spark.createDataFrame([(f"L{i}", "U", "X", "read", True, t) for i, t in enumerate(texts)],
                               SCHEMAS["legacy_access_log"])
    got = [r["event_time"] for r in legacy.legacy_access_events(df).orderBy("log_id").collect()]
    assert [g is not None for g in got] == [True, True, True, False, False, False, False, False, False]


def test_merge_is_idempotent(spark, scratch, odd_dir):
    batch = Tables(spark, odd_dir).extra_grants
    path = f"{scratch}/extra"
    first = sorted(merge.merge_into(spark, batch, path, ["user_id", "permission_id"]).collect())
    second = sorted(merge.merge_into(spark, batch, path, ["user_id", "permission_id"]).collect())
    assert first == second
    assert len(first) == batch.distinct().count()


def test_audit_ingestion_resumes_without_loss_or_repeats(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    audit = Tables(spark, odd_dir).audit_trail
    # Two deliveries that overlap (repeated ids across files).
    audit.where(F.col("id") < 15000).write.parquet(f"{scratch}/part1")
    audit.where(F.col("id") >= 14000).write.parquet(f"{scratch}/part2")
    f1 = next(f for f in os.listdir(f"{scratch}/part1") if f.endswith(".parquet"))
    f2 = next(f for f in os.listdir(f"{scratch}/part2") if f.endswith(".parquet"))
    shutil.copy(f"{scratch}/part1/{f1}", f"{landing}/audit_trail-1.parquet")
    target, ck = f"{scratch}/events", f"{scratch}/ck"
    ingest.ingest_audit_files(spark, landing, target, ck)
    shutil.copy(f"{scratch}/part2/{f2}", f"{landing}/audit_trail-2.parquet")
    out = ingest.ingest_audit_files(spark, landing, target, ck)
    # A run with a fresh checkpoint re-reads everything and must add nothing.
    again = ingest.ingest_audit_files(spark, landing, target, f"{scratch}/ck2")
    ids = [r["id"] for r in again.select("id").collect()]
    assert len(ids) == len(set(ids)) == audit.select("id").distinct().count()
    assert out.count() == again.count()


def test_csv_columns_may_come_in_any_order(spark, scratch):
    with open(f"{scratch}/links.csv", "w") as out:
        out.write("permission_id,role_id\n7,1\n")
    row = csv_io.scan_csv(spark, f"{scratch}/links.csv", "role_perm_links").first()
    assert (row.role_id, row.permission_id) == (1, 7)


def test_text_that_is_not_json_is_unparsed(spark):
    # Made-up, deliberately broken documents.
    rows = [(1, "new_user", '{"role": "HR"}'), (2, "new_user", "{'role': 'HR'}"), (3, "new_user", '{"role": "HR"} x')]
    got = profiles.parse_profile_documents(spark.createDataFrame(rows, "request_id long, kind string, payload string"))
    assert {r.request_id: r.side for r in got.collect()} == {1: "new", 2: "unparsed", 3: "unparsed"}


def test_csv_files_stay_small(spark, scratch):
    rows = spark.range(0, 450_000, 1, 1).select(F.col("id").alias("user_id"), F.lit("a\nb").alias("note"))
    back = csv_io.write_csv(spark, rows, f"{scratch}/many.csv")
    assert len([f for f in os.listdir(f"{scratch}/many.csv") if f.endswith(".csv")]) == 3
    assert back.count() == 450_000 and back.select("note").distinct().collect() == [("a\nb",)]
