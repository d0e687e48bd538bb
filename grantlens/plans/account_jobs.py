"""Account, profile and ingestion jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantlens.functions.expressions import license_flag, license_text
from grantlens.operators import accounts as acc
from grantlens.plans.common import ordered_parts, write_table
from grantlens.plans.grant_reports import GRANT_CTES
from grantlens.session import new_table_path
from grantlens.sources import ingest, layouts, legacy
from grantlens.sources.csv_io import column_profile, load_table, write_csv
from grantlens.sources.landing import progress_path
from grantlens.sources.merge import merge_into
from grantlens.sources.profiles import complete_profiles, parse_profile_documents, valid_new_user_profiles
from grantlens.sources.tables import SCHEMAS, Tables

#: Switches that a new account starts with.
ACCOUNT_FLAGS = ("enabled", "account_non_expired", "account_non_locked", "credentials_non_expired")

LICENSE_SQL_EXPR = ("CASE WHEN lower(trim(CAST({c} AS VARCHAR), ' ' || chr(9) || chr(13) || chr(10)))"
                    " IN ('true', '1', 'yes') THEN 1 ELSE 0 END")


def license_flags(spark: SparkSession, base: str) -> DataFrame:
    """Licence label and 0/1 flag from the free-text licence value of each account."""
    a = Tables(spark, base).staff_accounts
    flag = license_flag("has_license")
    return a.select("id", license_text(flag).alias("license"), flag.alias("has_license_binary"))


LICENSE_FLAGS_SQL = f"""
SELECT id, CASE WHEN f = 1 THEN 'Yes' ELSE 'No' END AS license, f AS has_license_binary
FROM (SELECT id, {LICENSE_SQL_EXPR.format(c='has_license')} AS f FROM staff_accounts)"""


def fill_profile_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Valid new-hire profiles completed with default position, employment type and flag."""
    req = Tables(spark, base).profile_requests.where(F.col("kind") == "new_user")
    parsed = parse_profile_documents(req).where(F.col("valid") & (F.col("side") == "new"))
    return complete_profiles(parsed).select(
        "request_id", "role", "department", "branch", "license", "seniority", "position",
        "employment_type", "has_license_binary")


def role_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per role id and each role's share."""
    return acc.role_headcount(Tables(spark, base).staff_accounts)


ROLE_HEADCOUNT_SQL = """
SELECT role_id, count(*) AS accounts, count(*) / (SELECT count(*) FROM staff_accounts) AS share
FROM staff_accounts GROUP BY role_id"""


def role_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per role: departments, positions and licensed share."""
    return acc.role_profile(Tables(spark, base).staff_accounts)


ROLE_PROFILE_SQL = f"""
SELECT role_id,
  coalesce(list_sort(list(DISTINCT department) FILTER (WHERE department IS NOT NULL)), []::VARCHAR[]) AS departments,
  coalesce(list_sort(list(DISTINCT position) FILTER (WHERE position IS NOT NULL)), []::VARCHAR[]) AS positions,
  avg({LICENSE_SQL_EXPR.format(c='has_license')}) AS licensed_share
FROM staff_accounts WHERE role_id IS NOT NULL GROUP BY role_id"""


def attribute_domains(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of department, branch, seniority and employment type."""
    return acc.attribute_domains(Tables(spark, base).staff_accounts)


ATTRIBUTE_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, {c} AS value, count(*) AS accounts FROM staff_accounts "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("department", "branch", "seniority", "employment_type"))


def next_free_ids(spark: SparkSession, base: str) -> DataFrame:
    """Next free numeric id for each id column."""
    t = Tables(spark, base)
    return acc.next_free_ids([
        ("staff_accounts.id", t.staff_accounts, "id", True),
        ("staff_accounts.user_id", t.staff_accounts, "user_id", False),
        ("staff_accounts.username", t.staff_accounts, "username", False),
        ("patient_assignments.patient_id", t.patient_assignments, "patient_id", False),
        ("audit_trail.id", t.audit_trail, "id", True),
    ])


def _next_id_sql(table: str, column: str, start: int) -> str:
    digits = f"nullif(regexp_replace(CAST({column} AS VARCHAR), '[^0-9]', '', 'g'), '')"
    return (f"SELECT '{table}.{column}' AS \"column\", "
            f"CAST(coalesce(max(TRY_CAST({digits} AS BIGINT)) + 1, {start}) AS BIGINT) AS next_id "
            f"FROM {table}")


NEXT_FREE_IDS_SQL = " UNION ALL ".join([
    _next_id_sql("staff_accounts", "id", 1), _next_id_sql("staff_accounts", "user_id", 0),
    _next_id_sql("staff_accounts", "username", 0),
    _next_id_sql("patient_assignments", "patient_id", 0), _next_id_sql("audit_trail", "id", 1)])


def ingest_staff_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Curated staff table (typed, role names, licence flags, defaults, no password)."""
    t = Tables(spark, base)
    return write_table(spark, ingest.curated_staff(t.staff_accounts, t.staff_roles),
                       "curated_staff")


INGEST_STAFF_ACCOUNTS_SQL = f"""
SELECT a.id, a.user_id, r.name AS role, a.department, a.branch,
       coalesce(a.position, r.name) AS position, coalesce(a.employment_type, 'FullTime') AS employment_type,
       CASE WHEN {LICENSE_SQL_EXPR.format(c='a.has_license')} = 1 THEN 'Yes' ELSE 'No' END AS license,
       {LICENSE_SQL_EXPR.format(c='a.has_license')} AS has_license_binary, a.seniority, a.enabled
FROM staff_accounts a LEFT JOIN staff_roles r ON r.id = a.role_id"""


def ingest_audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """Load the audit trail into a day-partitioned event table, one row per id."""
    home = progress_path(spark, base, "audit_events", ("audit_trail",))
    return ingest.ingest_audit_files(spark, base, f"{home}/table", f"{home}/checkpoint")


INGEST_AUDIT_TRAIL_SQL = """
SELECT id, user_id, resource_type, action, resource_type || '_' || action AS label, allowed,
       "timestamp" AS event_time, CAST("timestamp" AS DATE) AS event_date,
       CAST(hour("timestamp") AS INTEGER) AS hour
FROM audit_trail QUALIFY row_number() OVER (PARTITION BY id) = 1"""


def ingest_legacy_staff(spark: SparkSession, base: str) -> DataFrame:
    """Flat legacy staff export in the unified profile shape; writes the unified table."""
    return write_table(spark, legacy.legacy_staff_profiles(Tables(spark, base).legacy_staff),
                       "unified_staff")


INGEST_LEGACY_STAFF_SQL = f"""
SELECT user_id, role, department, branch, coalesce(position, role) AS position,
       coalesce(employment_type, 'FullTime') AS employment_type,
       CASE WHEN {LICENSE_SQL_EXPR.format(c='license')} = 1 THEN 'Yes' ELSE 'No' END AS license,
       {LICENSE_SQL_EXPR.format(c='license')} AS has_license_binary, seniority
FROM (SELECT DISTINCT * FROM legacy_staff)"""


def ingest_legacy_grants(spark: SparkSession, base: str) -> DataFrame:
    """Flat legacy grants as distinct labelled grants linked to the catalogue."""
    t = Tables(spark, base)
    return legacy.legacy_grants_labelled(t.legacy_grants, t.perm_catalog)


INGEST_LEGACY_GRANTS_SQL = """
SELECT DISTINCT g.user_id, g.resource_type, g.action, g.resource_type || '_' || g.action AS label,
       (SELECT min(c.id) FROM perm_catalog c WHERE c.resource_type = g.resource_type
        AND c.action = g.action) AS permission_id
FROM legacy_grants g WHERE g.resource_type IS NOT NULL AND g.action IS NOT NULL"""


def ingest_legacy_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Flat legacy access log with a unified outcome and leniently parsed times."""
    return legacy.legacy_access_events(Tables(spark, base).legacy_access_log)


INGEST_LEGACY_ACCESS_LOG_SQL = """
SELECT log_id, user_id, resource_type, action, resource_type || '_' || action AS label,
       success AS allowed, t AS event_time, CAST(hour(t) AS INTEGER) AS hour
FROM (SELECT *, CASE WHEN regexp_full_match("timestamp",
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
      THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS t FROM legacy_access_log)"""


def load_access_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Grants of both layouts in one labelled table; writes the unified grant table."""
    t = Tables(spark, base)
    normalised = layouts.labelled_grants(t.perm_catalog, t.staff_accounts, t.role_perm_links,
                                         t.extra_grants)
    flat = layouts.labelled_grants(t.legacy_grants)
    return write_table(spark, layouts.load_access_dataset([normalised, flat]), "unified_grants")


def _load_access_dataset_sql() -> str:
    return GRANT_CTES + """
SELECT DISTINCT user_id, label, 'normalised' AS layout FROM eff
UNION SELECT DISTINCT user_id, resource_type || '_' || action, 'flat' FROM legacy_grants
WHERE user_id IS NOT NULL AND resource_type IS NOT NULL AND action IS NOT NULL"""


LOAD_ACCESS_DATASET_SQL = _load_access_dataset_sql()


def parse_profile_requests(spark: SparkSession, base: str) -> DataFrame:
    """Typed profile rows of every document; invalid ones are quarantined with missing fields."""
    parsed = parse_profile_documents(Tables(spark, base).profile_requests).drop("both_valid")
    write_table(spark, parsed.where(~F.col("valid")), "quarantine_profiles")
    return parsed


def export_users_without_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Staff accounts written as headered CSV without the password; returns the rows written."""
    accounts = Tables(spark, base).staff_accounts.drop("password")
    return write_csv(spark, accounts, new_table_path(spark, "staff_export"))


EXPORT_USERS_WITHOUT_CREDENTIALS_SQL = "SELECT * EXCLUDE (password) FROM staff_accounts"


#: Tables that arrive as CSV exports.
EXPORTED_TABLES = ("staff_accounts", "staff_roles", "perm_catalog", "role_perm_links", "extra_grants",
                   "patient_assignments", "audit_trail")


def load_csv_dataset(spark: SparkSession, exports: str, strict: bool = False) -> DataFrame:
    """Load the source tables from headered CSV into typed tables; return a profile of every column.

    ``exports`` holds a file or folder ``<table>.csv`` for each table.  Passwords are never read or
    written.  An unreadable time becomes null or, if ``strict``, stops the load.
    """
    target = new_table_path(spark, "csv_dataset")
    profiles = []
    for name in EXPORTED_TABLES:
        schema = StructType([field for field in SCHEMAS[name] if field.name != "password"])
        load_table(spark, f"{exports}/{name}.csv", schema, strict).write.parquet(f"{target}/{name}.parquet")
        loaded = spark.read.schema(schema).parquet(f"{target}/{name}.parquet")
        profiles.append(column_profile(loaded).select(F.lit(name).alias("source_table"), "*"))
    return reduce(DataFrame.union, profiles)


def onboard_new_hires(spark: SparkSession, base: str) -> DataFrame:
    """New staff accounts for all valid new-hire profiles, numbered from the next free ids.

    Writes the account table with the hires appended, without passwords, and
    sets invalid profiles aside.
    """
    t = Tables(spark, base)
    requests = t.profile_requests.where(F.col("kind") == "new_user")
    parsed = parse_profile_documents(requests)
    write_table(spark, parsed.where(~F.col("valid")).drop("both_valid"), "quarantine_new_user")
    parts = ordered_parts(spark, valid_new_user_profiles(requests), ["request_id"], "new_hires")
    free = acc.next_free_ids([(name, t.staff_accounts, name, name == "id") for name in ("id", "user_id", "username")])
    hires = write_table(spark, acc.new_accounts(
        parts, t.staff_roles, {r["column"]: r["next_id"] for r in free.collect()}), "hires")
    added = hires.join(requests.select("request_id", F.col("submitted_at").alias("created_at")), "request_id").select(
        "*", license_text("has_license_binary").alias("has_license"),
        *[F.lit(True).alias(flag) for flag in ACCOUNT_FLAGS])
    accounts = t.staff_accounts.drop("password")
    write_table(spark, accounts.unionByName(added.drop("request_id", "has_license_binary"), allowMissingColumns=True),
                "staff_accounts")
    return hires


def merge_extra_grants(spark: SparkSession, base: str) -> DataFrame:
    """Merge the individual-grant batch into a new stored table, without duplicates."""
    batch = Tables(spark, base).extra_grants
    return merge_into(spark, batch, new_table_path(spark, "extra_grants"), ["user_id", "permission_id"])


MERGE_EXTRA_GRANTS_SQL = "SELECT DISTINCT user_id, permission_id FROM extra_grants"


def merge_patient_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Merge the patient-assignment batch into a new stored table, without duplicates."""
    batch = Tables(spark, base).patient_assignments
    return merge_into(spark, batch, new_table_path(spark, "patient_assignments"),
                      ["user_id", "patient_id"])


MERGE_PATIENT_ASSIGNMENTS_SQL = "SELECT DISTINCT user_id, patient_id FROM patient_assignments"

