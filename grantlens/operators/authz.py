"""Authorization decisions over a table of access requests.

Each request row carries ``action`` and three structs: ``subject``,
``resource`` and ``environment``.  A request is allowed when the role matrix
grants (role, resource type, action) (RBAC), some resource-family attribute
condition admits it (ABAC), and no deny rule fires; the default is deny.
Every predicate is two-valued: a comparison with a missing value is false
before any negation.  The matrix is a small fixed table joined by broadcast,
so deciding a table of requests is a single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.expressions import as_int, off_hours, truthy
from grantlens.operators.grants import MAX_CATALOG_ROWS
from grantlens.operators.lookup import bounded_broadcast

# Resource families named by the rules.
CORE = ("MedicalRecord", "ClinicalNote", "VitalSigns", "Prescription", "LabResult",
        "ImagingResult")
BILLING = ("BillingRecord", "Invoice", "InsuranceClaim")
SAME_BRANCH_TYPES = ("PatientProfile", "Appointment", "AdmissionRecord", "TransferRecord",
                     "BillingRecord", "Invoice", "InsuranceClaim", "OperationReport",
                     "FinancialReport")
ADMIN_TYPES = ("SystemConfig", "AccessPolicy", "AuditLog", "IncidentCase")
BRANCH_BOUND_ROLES = ("Doctor", "Nurse", "Receptionist", "Cashier", "HR")
SOD_APPROVAL_TYPES = ("Invoice", "InsuranceClaim", "Prescription")

# Risk weights and the resources and actions that raise risk.
RISKY_RESOURCES = ("MedicalRecord", "AuditLog", "AccessPolicy", "SystemConfig")
RISKY_ACTIONS = ("export", "delete")
RISK_OFF_HOURS, RISK_EXPORT, RISK_HIGH_SENSITIVITY, RISK_RESOURCE, RISK_ACTION = 2, 3, 2, 3, 2

# Deny rule codes, in rule order.
DENY_CODES = (
    "RECEPTIONIST_NO_CLINICAL_ACCESS",
    "CASHIER_NO_CLINICAL_ACCESS",
    "HR_NO_PATIENT_OR_FINANCE_ACCESS",
    "ITADMIN_NO_PATIENT_DATA",
    "NO_DELETE_PATIENT_DATA",
    "EXPORT_REQUIRES_APPROVAL_OR_EMERGENCY",
    "ONLY_SECURITYADMIN_CAN_EXPORT_IN_EMERGENCY",
    "BRANCH_MISMATCH",
    "SOD_CREATOR_CANNOT_APPROVE",
)

# Obligations: masked fields, approval reference field and bulk rate limit.
MASKED_FIELDS = ("national_id", "address")
APPROVAL_REF_FIELD = "environment.approval_ticket_id"
BULK_LIMIT_PER_MINUTE = 60
DEFAULT_POLICY_ID = "DEFAULT_DENY"



def _role() -> Column:
    return F.col("subject.role")


def _type() -> Column:
    return F.col("resource.type")


def _action() -> Column:
    return F.col("action")


def _is(c: Column, *values: str) -> Column:
    return truthy(c.isin(*values))


def _eq(a: Column, b: Column) -> Column:
    """Both non-null and equal."""
    return truthy(a.isNotNull() & b.isNotNull() & (a == b))


def same_branch() -> Column:
    return _eq(F.col("subject.branch"), F.col("resource.branch"))


def same_department() -> Column:
    return _eq(F.col("subject.department"), F.col("resource.owner_department"))


def has_patient() -> Column:
    return F.col("resource.patient_id").isNotNull()


def patient_assigned() -> Column:
    """The resource's patient is on the subject's assigned list (null list: false)."""
    return truthy(has_patient() & F.array_contains(F.col("subject.assigned_patients"),
                                                   F.col("resource.patient_id")))


def request_off_hours() -> Column:
    return off_hours(F.col("environment.hour"))


def request_context(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", request_off_hours().alias("off_hours"),
                           same_branch().alias("same_branch"),
                           same_department().alias("same_department"),
                           has_patient().alias("has_patient"))


def request_risk() -> Column:
    """Policy risk 0..12; a term over a null value counts 0."""
    return (F.lit(RISK_OFF_HOURS) * as_int(request_off_hours())
            + F.lit(RISK_EXPORT) * as_int(_action() == "export")
            + F.lit(RISK_HIGH_SENSITIVITY) * as_int(F.col("resource.sensitivity") == "High")
            + F.lit(RISK_RESOURCE) * as_int(_type().isin(*RISKY_RESOURCES))
            + F.lit(RISK_ACTION) * as_int(_action().isin(*RISKY_ACTIONS))).cast("int")


def deny_rules() -> list[tuple[str, Column]]:
    """(code, fires) for each deny rule, in rule order."""
    export_mr = _is(_action(), "export") & _is(_type(), "MedicalRecord")
    emergency = truthy(F.col("environment.emergency_mode"))
    approved = truthy(F.col("environment.export_approved"))
    return list(zip(DENY_CODES, [
        _is(_role(), "Receptionist") & _is(_type(), *CORE, "DischargeSummary"),
        _is(_role(), "Cashier") & _is(_type(), *CORE),
        _is(_role(), "HR") & _is(_type(), *CORE, *BILLING),
        _is(_role(), "ITAdmin") & _is(_type(), *CORE, "PatientProfile"),
        _is(_action(), "delete") & _is(_type(), *CORE, "PatientProfile"),
        export_mr & ~emergency & ~approved,
        export_mr & emergency & ~_is(_role(), "SecurityAdmin"),
        _is(_role(), *BRANCH_BOUND_ROLES) & ~same_branch(),
        _is(_action(), "approve") & _is(_type(), *SOD_APPROVAL_TYPES)
        & _eq(F.col("resource.created_by"), F.col("subject.user_id")),
    ]))


def deny_reasons() -> Column:
    """Sorted array of the codes of firing deny rules (empty when none)."""
    return F.array_sort(F.array_compact(F.array(
        *[F.when(fires, F.lit(code)) for code, fires in deny_rules()])))


def abac_ok() -> Column:
    """True when some resource-family attribute condition admits the request."""
    doctor, nurse = _is(_role(), "Doctor"), _is(_role(), "Nurse")
    hr, manager = _is(_role(), "HR"), _is(_role(), "Manager")
    assigned, branch, dept = patient_assigned(), same_branch(), same_department()
    return (
        (_is(_type(), *CORE, "DischargeSummary") & ((doctor & assigned) | (nurse & assigned & dept)))
        | (_is(_type(), *SAME_BRANCH_TYPES) & branch)
        | (_is(_type(), "StaffProfile", "WorkSchedule") & branch & (hr | (manager & dept)))
        | (_is(_type(), "TrainingRecord") & branch & hr)
        | (_is(_type(), "MedicalReport") & (branch | doctor | (manager & dept)))
        | (_is(_type(), *ADMIN_TYPES) & _is(_role(), "ITAdmin", "SecurityAdmin"))
    )


def with_rbac(requests: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add ``rbac``: (role, resource type, action) is in the matrix (exact text)."""
    marked = bounded_broadcast(
        matrix.select(F.col("role").alias("__role"), F.col("resource_type").alias("__type"),
                      F.col("action").alias("__action")).distinct(),
        MAX_CATALOG_ROWS)
    cond = ((_role() == marked["__role"]) & (_type() == marked["__type"])
            & (_action() == marked["__action"]))
    return (requests.join(marked, cond, "left")
            .withColumn("rbac", F.col("__role").isNotNull())
            .drop("__role", "__type", "__action"))


OBLIGATION_TYPE = ("struct<type:string,reason:string,fields:array<string>,field:string,"
                   "limit_per_minute:int>")
OBLIGATIONS_TYPE = f"array<{OBLIGATION_TYPE}>"


def obligation_structs() -> Column:
    """Array of obligation structs for a request (before the allow gate)."""

    def ob(kind: str, reason: str | None = None, fields: tuple[str, ...] | None = None,
           field: str | None = None, limit: int | None = None) -> Column:
        return F.struct(
            F.lit(kind).alias("type"),
            F.lit(reason).cast("string").alias("reason"),
            (F.array(*[F.lit(f) for f in fields]) if fields else F.lit(None).cast("array<string>"))
            .alias("fields"),
            F.lit(field).cast("string").alias("field"),
            F.lit(limit).cast("int").alias("limit_per_minute"))

    items = [
        F.when(request_off_hours(), ob("step_up_mfa", "off_hours")),
        F.when(_is(_type(), "PatientProfile") & ~_is(_role(), "Receptionist"),
               ob("mask_fields", "privacy_minimization", fields=MASKED_FIELDS)),
        F.when(_is(_action(), *RISKY_ACTIONS), ob("log_high_risk", "high_risk_action")),
        F.when(_is(_action(), "export"), ob("require_approval_ref", field=APPROVAL_REF_FIELD)),
        F.when(truthy(F.col("environment.is_bulk")),
               ob("rate_limit", "bulk_access_control", limit=BULK_LIMIT_PER_MINUTE)),
    ]
    return F.array_compact(F.array(*items)).cast(OBLIGATIONS_TYPE)


def decide(requests: DataFrame, matrix: DataFrame, explain_denials: bool = True) -> DataFrame:
    """Decide every request.

    Adds allow, policy_id, deny_reasons, obligations (array of structs, empty
    unless allowed), obligation_types and risk_score.  With
    ``explain_denials=False`` denied rows carry no reasons and risk 0.
    """
    base = with_rbac(requests, matrix)
    reasons = deny_reasons()
    out = (base.withColumn("abac", abac_ok())
           .withColumn("deny_reasons", reasons)
           .withColumn("allow", F.col("rbac") & F.col("abac") & (F.size("deny_reasons") == 0))
           .withColumn("policy_id", F.when(
               F.col("allow"), F.concat_ws("_", F.lit("ALLOW"), _role(), _type(), _action()))
               .otherwise(F.lit(DEFAULT_POLICY_ID)))
           .withColumn("obligations", F.when(F.col("allow"), obligation_structs())
                       .otherwise(F.array().cast(OBLIGATIONS_TYPE)))
           .withColumn("obligation_types", F.array_sort(F.transform("obligations", lambda o: o["type"])))
           .withColumn("risk_score", request_risk()))
    if not explain_denials:
        out = (out.withColumn("deny_reasons", F.when(F.col("allow"), F.col("deny_reasons"))
                              .otherwise(F.array().cast("array<string>")))
               .withColumn("risk_score", F.when(F.col("allow"), F.col("risk_score"))
                           .otherwise(F.lit(0))))
    return out


def decision_columns(decided: DataFrame) -> DataFrame:
    return decided.select("request_id", "allow", "policy_id", "deny_reasons",
                          "obligation_types", "risk_score")


def access_obligations(decided: DataFrame) -> DataFrame:
    """One row per allowed request and obligation."""
    return (decided.where(F.col("allow"))
            .select("request_id", F.explode("obligations").alias("o"))
            .select("request_id", "o.type", "o.reason", "o.fields", "o.field",
                    "o.limit_per_minute"))


def deny_reason_rows(requests: DataFrame) -> DataFrame:
    """One row per request and firing deny code."""
    return (requests.select("request_id", F.explode(deny_reasons()).alias("reason")))


def deny_reason_counts(requests: DataFrame) -> DataFrame:
    """Requests per deny code, every code listed (zeros included), in one pass."""
    aggs = [F.count_if(fires).alias(f"c{i}") for i, (_, fires) in enumerate(deny_rules())]
    totals = requests.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(code).alias("reason"), F.col(f"c{i}").alias("requests"))
        for i, (code, _) in enumerate(deny_rules())]))
    return totals.select(stack.alias("s")).select("s.reason", "s.requests")


def minute_of(ts: str) -> Column:
    """The calendar minute of a timestamp_ntz, independent of the session time zone."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.lit(0))


def bulk_rate_limit_breaches(decided: DataFrame, limit: int = BULK_LIMIT_PER_MINUTE) -> DataFrame:
    """(subject, calendar minute) with more than ``limit`` allowed bulk requests."""
    return (decided.where(F.col("allow") & truthy(F.col("environment.is_bulk")))
            .groupBy(F.col("subject.user_id").alias("user_id"),
                     minute_of("requested_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .where(F.col("requests") > limit))
