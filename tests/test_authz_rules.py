"""Decisions on hand-written requests, and the laws every decision obeys."""

import pytest
from pyspark.sql import functions as F

from grantlens.operators import authz as z
from grantlens.operators import grants as g
from grantlens.plans import authz_reports
from grantlens.sources.tables import SCHEMAS, Tables

MATRIX_ROWS = [
    ("Doctor", "MedicalRecord", "read"), ("Doctor", "Prescription", "approve"),
    ("Doctor", "LabOrder", "read"), ("Manager", "MedicalReport", "read"),
    ("Doctor", "MedicalRecord", "export"),
]


def request(rid, action, role, rtype, *, branch="B1", r_branch="B1", dept="D1", r_dept="D1",
            patients=("P1",), patient="P1", sensitivity="Normal", created_by="other", user="U1",
            hour=10, emergency=False, approved=False, bulk=False):
    return (rid, None, action, (user, role, branch, dept, list(patients) if patients is not None else None),
            (rtype, r_branch, r_dept, patient, sensitivity, created_by),
            (hour, emergency, approved, bulk, None))


@pytest.fixture(scope="module")
def matrix(spark):
    return spark.createDataFrame(MATRIX_ROWS, "role string, resource_type string, action string")


def decide_rows(spark, matrix, rows):
    df = spark.createDataFrame(rows, SCHEMAS["access_requests"])
    out = z.decide(df, matrix).select("request_id", "allow", "policy_id", "deny_reasons",
                                      "obligation_types", "risk_score")
    return {r["request_id"]: r for r in out.collect()}


def test_hand_written_cases(spark, matrix):
    rows = [
        # Doctor reads an assigned patient's record at night, high sensitivity.
        request(1, "read", "Doctor", "MedicalRecord", hour=22, sensitivity="High"),
        # The same with no resource branch.
        request(2, "read", "Doctor", "MedicalRecord", r_branch=None),
        # Doctor approves their own prescription.
        request(3, "approve", "Doctor", "Prescription", created_by="U1"),
        # Doctor reads a lab order: no resource family admits it, and no rule denies it.
        request(4, "read", "Doctor", "LabOrder"),
        # Manager reads a report of their department in another branch.
        request(5, "read", "Manager", "MedicalReport", r_branch="B2"),
        # Export of a high-sensitivity record at night.
        request(6, "export", "Doctor", "MedicalRecord", hour=22, sensitivity="High"),
        # Lower-cased role fails the matrix.
        request(7, "read", "doctor", "MedicalRecord"),
        # Missing hour is off-hours.
        request(8, "read", "Doctor", "MedicalRecord", hour=None),
    ]
    d = decide_rows(spark, matrix, rows)
    assert d[1]["allow"] and d[1]["obligation_types"] == ["step_up_mfa"] and d[1]["risk_score"] == 7
    assert d[1]["policy_id"] == "ALLOW_Doctor_MedicalRecord_read"
    assert not d[2]["allow"] and d[2]["deny_reasons"] == ["BRANCH_MISMATCH"]
    assert not d[3]["allow"] and d[3]["deny_reasons"] == ["SOD_CREATOR_CANNOT_APPROVE"]
    assert not d[4]["allow"] and d[4]["deny_reasons"] == [] and d[4]["policy_id"] == "DEFAULT_DENY"
    assert d[5]["allow"]
    assert not d[6]["allow"] and d[6]["risk_score"] == 12
    assert d[6]["deny_reasons"] == ["EXPORT_REQUIRES_APPROVAL_OR_EMERGENCY"]
    assert not d[7]["allow"] and d[7]["obligation_types"] == []
    assert d[8]["allow"] and "step_up_mfa" in d[8]["obligation_types"]


def test_every_field_null_is_two_valued(spark, matrix):
    rows = [(9, None, "read", (None, None, None, None, None), (None,) * 6, (None,) * 5)]
    d = decide_rows(spark, matrix, rows)[9]
    assert d["allow"] is False and d["deny_reasons"] == [] and d["risk_score"] == 2


def test_export_obligations_with_extended_matrix(spark, matrix):
    rows = [request(10, "export", "Doctor", "MedicalRecord", approved=True, bulk=True)]
    d = decide_rows(spark, matrix, rows)[10]
    assert d["allow"]
    assert d["obligation_types"] == ["log_high_risk", "rate_limit", "require_approval_ref"]


def test_laws_on_table(spark, small_dir):
    t = Tables(spark, small_dir)
    m = g.role_matrix(t.staff_roles, t.role_perm_links, t.perm_catalog)
    d = z.decide(t.access_requests, m)
    assert d.where(F.col("allow") & (F.size("deny_reasons") > 0)).count() == 0
    assert d.where(~F.col("allow") & (F.size("obligation_types") > 0)).count() == 0
    assert d.where((F.col("risk_score") < 0) | (F.col("risk_score") > 12)).count() == 0


def test_deny_reason_counts_list_every_rule(spark, small_dir):
    counts = authz_reports.deny_reason_counts(spark, small_dir).collect()
    assert [r["reason"] for r in counts] == list(z.DENY_CODES)
