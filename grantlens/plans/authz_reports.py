"""Jobs that decide tables of access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import authz as z
from grantlens.operators import grants as g
from grantlens.plans.common import write_table
from grantlens.sources.tables import Tables


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).access_requests


def _matrix(t: Tables) -> DataFrame:
    return g.role_matrix(t.staff_roles, t.role_perm_links, t.perm_catalog)


def _decided(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return z.decide(t.access_requests, _matrix(t))


# The request predicates as plain SQL over the same tables, for cross-checking.
REQUEST_CTES = """
WITH rq AS (
  SELECT request_id, requested_at, action, subject.user_id AS s_user, subject.role AS role,
         subject.branch AS s_branch, subject.department AS s_dept,
         subject.assigned_patients AS patients, resource.type AS rtype,
         resource.branch AS r_branch, resource.owner_department AS r_dept,
         resource.patient_id AS patient, resource.sensitivity AS sensitivity,
         resource.created_by AS created_by, environment.hour AS hr,
         environment.emergency_mode AS emergency, environment.export_approved AS approved,
         environment.is_bulk AS bulk
  FROM access_requests),
ctx AS (
  SELECT *,
    NOT coalesce(hr BETWEEN 8 AND 18, false) AS off_hours,
    coalesce(s_branch = r_branch, false) AS same_branch,
    coalesce(s_dept = r_dept, false) AS same_department,
    patient IS NOT NULL AS has_patient,
    coalesce(patient IS NOT NULL AND list_contains(patients, patient), false) AS assigned
  FROM rq),
core(t) AS (VALUES ('MedicalRecord'), ('ClinicalNote'), ('VitalSigns'), ('Prescription'),
                   ('LabResult'), ('ImagingResult')),
billing(t) AS (VALUES ('BillingRecord'), ('Invoice'), ('InsuranceClaim')),
rules AS (
  SELECT c.*,
    coalesce(role = 'Receptionist' AND (rtype IN (SELECT t FROM core) OR rtype = 'DischargeSummary'), false) AS d1,
    coalesce(role = 'Cashier' AND rtype IN (SELECT t FROM core), false) AS d2,
    coalesce(role = 'HR' AND (rtype IN (SELECT t FROM core) OR rtype IN (SELECT t FROM billing)), false) AS d3,
    coalesce(role = 'ITAdmin' AND (rtype IN (SELECT t FROM core) OR rtype = 'PatientProfile'), false) AS d4,
    coalesce(action = 'delete' AND (rtype IN (SELECT t FROM core) OR rtype = 'PatientProfile'), false) AS d5,
    coalesce(action = 'export' AND rtype = 'MedicalRecord', false)
      AND NOT coalesce(emergency, false) AND NOT coalesce(approved, false) AS d6,
    coalesce(action = 'export' AND rtype = 'MedicalRecord', false) AND coalesce(emergency, false)
      AND NOT coalesce(role = 'SecurityAdmin', false) AS d7,
    coalesce(role IN ('Doctor', 'Nurse', 'Receptionist', 'Cashier', 'HR'), false) AND NOT same_branch AS d8,
    coalesce(action = 'approve' AND rtype IN ('Invoice', 'InsuranceClaim', 'Prescription')
             AND created_by = s_user, false) AS d9
  FROM ctx c),
abac AS (
  SELECT r.*, coalesce(
    ((rtype IN (SELECT t FROM core) OR rtype = 'DischargeSummary')
       AND ((role = 'Doctor' AND assigned) OR (role = 'Nurse' AND assigned AND same_department)))
    OR (rtype IN ('PatientProfile', 'Appointment', 'AdmissionRecord', 'TransferRecord', 'BillingRecord',
                  'Invoice', 'InsuranceClaim', 'OperationReport', 'FinancialReport') AND same_branch)
    OR (rtype IN ('StaffProfile', 'WorkSchedule') AND same_branch
        AND (role = 'HR' OR (role = 'Manager' AND same_department)))
    OR (rtype = 'TrainingRecord' AND same_branch AND role = 'HR')
    OR (rtype = 'MedicalReport' AND (same_branch OR role = 'Doctor' OR (role = 'Manager' AND same_department)))
    OR (rtype IN ('SystemConfig', 'AccessPolicy', 'AuditLog', 'IncidentCase')
        AND role IN ('ITAdmin', 'SecurityAdmin')), false) AS abac
  FROM rules r),
matrix AS (SELECT DISTINCT ro.name AS role, c.resource_type, c.action
           FROM role_perm_links l JOIN staff_roles ro ON ro.id = l.role_id
           JOIN perm_catalog c ON c.id = l.permission_id),
reasons AS (
  SELECT a.*, EXISTS (SELECT 1 FROM matrix m WHERE m.role = a.role AND m.resource_type = a.rtype
                      AND m.action = a.action) AS rbac,
    list_sort(list_filter([
      CASE WHEN d1 THEN 'RECEPTIONIST_NO_CLINICAL_ACCESS' END,
      CASE WHEN d2 THEN 'CASHIER_NO_CLINICAL_ACCESS' END,
      CASE WHEN d3 THEN 'HR_NO_PATIENT_OR_FINANCE_ACCESS' END,
      CASE WHEN d4 THEN 'ITADMIN_NO_PATIENT_DATA' END,
      CASE WHEN d5 THEN 'NO_DELETE_PATIENT_DATA' END,
      CASE WHEN d6 THEN 'EXPORT_REQUIRES_APPROVAL_OR_EMERGENCY' END,
      CASE WHEN d7 THEN 'ONLY_SECURITYADMIN_CAN_EXPORT_IN_EMERGENCY' END,
      CASE WHEN d8 THEN 'BRANCH_MISMATCH' END,
      CASE WHEN d9 THEN 'SOD_CREATOR_CANNOT_APPROVE' END], lambda x: x IS NOT NULL)) AS deny_reasons,
    CAST(2 * off_hours::INT + 3 * coalesce(action = 'export', false)::INT
         + 2 * coalesce(sensitivity = 'High', false)::INT
         + 3 * coalesce(rtype IN ('MedicalRecord', 'AuditLog', 'AccessPolicy', 'SystemConfig'), false)::INT
         + 2 * coalesce(action IN ('export', 'delete'), false)::INT AS INTEGER) AS risk_score
  FROM abac a),
decided AS (
  SELECT *, rbac AND abac AND len(deny_reasons) = 0 AS allow FROM reasons),
obligations AS (
  SELECT request_id, 'step_up_mfa' AS type, 'off_hours' AS reason, NULL::VARCHAR[] AS fields,
         NULL::VARCHAR AS field, NULL::INTEGER AS limit_per_minute FROM decided WHERE allow AND off_hours
  UNION ALL SELECT request_id, 'mask_fields', 'privacy_minimization', ['national_id', 'address'], NULL, NULL
    FROM decided WHERE allow AND rtype = 'PatientProfile' AND NOT coalesce(role = 'Receptionist', false)
  UNION ALL SELECT request_id, 'log_high_risk', 'high_risk_action', NULL, NULL, NULL
    FROM decided WHERE allow AND action IN ('export', 'delete')
  UNION ALL SELECT request_id, 'require_approval_ref', NULL, NULL, 'environment.approval_ticket_id', NULL
    FROM decided WHERE allow AND action = 'export'
  UNION ALL SELECT request_id, 'rate_limit', 'bulk_access_control', NULL, NULL, 60
    FROM decided WHERE allow AND coalesce(bulk, false))
"""


def request_context(spark: SparkSession, base: str) -> DataFrame:
    """Per request: off-hours, same branch, same department, patient presence."""
    return z.request_context(_requests(spark, base))


REQUEST_CONTEXT_SQL = REQUEST_CTES + """
SELECT request_id, off_hours, same_branch, same_department, has_patient FROM ctx"""


def patient_assigned(spark: SparkSession, base: str) -> DataFrame:
    """Whether the request's patient is on the subject's assigned list."""
    return _requests(spark, base).select("request_id",
                                         z.patient_assigned().alias("patient_assigned"))


PATIENT_ASSIGNED_SQL = REQUEST_CTES + "SELECT request_id, assigned AS patient_assigned FROM ctx"


def rbac_allows(spark: SparkSession, base: str) -> DataFrame:
    """Whether the role matrix grants the request's role, type and action."""
    t = Tables(spark, base)
    return z.with_rbac(t.access_requests, _matrix(t)).select("request_id", "rbac")


RBAC_ALLOWS_SQL = REQUEST_CTES + "SELECT request_id, rbac FROM reasons"


def request_risk(spark: SparkSession, base: str) -> DataFrame:
    """Policy risk score 0..12 of each request."""
    return _requests(spark, base).select("request_id", z.request_risk().alias("risk_score"))


REQUEST_RISK_SQL = REQUEST_CTES + "SELECT request_id, risk_score FROM reasons"


def deny_reasons(spark: SparkSession, base: str) -> DataFrame:
    """One row per request and firing deny rule."""
    return z.deny_reason_rows(_requests(spark, base))


DENY_REASONS_SQL = REQUEST_CTES + """
SELECT request_id, unnest(deny_reasons) AS reason FROM reasons"""


def abac_ok(spark: SparkSession, base: str) -> DataFrame:
    """Whether some resource-family attribute condition admits the request."""
    return _requests(spark, base).select("request_id", z.abac_ok().alias("abac"))


ABAC_OK_SQL = REQUEST_CTES + "SELECT request_id, abac FROM abac"


def decide_access_requests(spark: SparkSession, base: str) -> DataFrame:
    """Decide every request; writes the decision table and returns its rows."""
    return write_table(spark, z.decision_columns(_decided(spark, base)), "access_decisions")


DECIDE_ACCESS_REQUESTS_SQL = REQUEST_CTES + """
SELECT d.request_id, d.allow,
       CASE WHEN d.allow THEN 'ALLOW_' || d.role || '_' || d.rtype || '_' || d.action
            ELSE 'DEFAULT_DENY' END AS policy_id,
       d.deny_reasons,
       coalesce((SELECT list_sort(list(o.type)) FROM obligations o WHERE o.request_id = d.request_id),
                []::VARCHAR[]) AS obligation_types,
       d.risk_score
FROM decided d"""


def access_obligations(spark: SparkSession, base: str) -> DataFrame:
    """Duties attached to allowed requests, one row per request and duty."""
    return z.access_obligations(_decided(spark, base))


ACCESS_OBLIGATIONS_SQL = REQUEST_CTES + "SELECT * FROM obligations"


def deny_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each deny rule fires (every rule listed)."""
    return z.deny_reason_counts(_requests(spark, base))


DENY_REASON_COUNTS_SQL = REQUEST_CTES + """
SELECT c.reason, (SELECT count(*) FROM reasons r WHERE list_contains(r.deny_reasons, c.reason)) AS requests
FROM (VALUES ('RECEPTIONIST_NO_CLINICAL_ACCESS'), ('CASHIER_NO_CLINICAL_ACCESS'),
             ('HR_NO_PATIENT_OR_FINANCE_ACCESS'), ('ITADMIN_NO_PATIENT_DATA'), ('NO_DELETE_PATIENT_DATA'),
             ('EXPORT_REQUIRES_APPROVAL_OR_EMERGENCY'), ('ONLY_SECURITYADMIN_CAN_EXPORT_IN_EMERGENCY'),
             ('BRANCH_MISMATCH'), ('SOD_CREATOR_CANNOT_APPROVE')) c(reason)"""


def bulk_rate_limit_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Subjects whose allowed bulk requests exceed 60 in some calendar minute."""
    return z.bulk_rate_limit_breaches(_decided(spark, base))


BULK_RATE_LIMIT_BREACHES_SQL = REQUEST_CTES + """
SELECT s_user AS user_id, date_trunc('minute', requested_at) AS minute, count(*) AS requests
FROM decided WHERE allow AND coalesce(bulk, false) GROUP BY ALL HAVING count(*) > 60"""
