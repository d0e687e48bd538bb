"""Declared schemas of the access-governance tables and a typed reader.

Tables are read with a declared schema, never an inferred one, so a column
that changes type upstream fails loudly instead of shifting silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(),
                       T.BooleanType(), T.TimestampNTZType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "staff_roles": _struct(("id", _L), ("name", _S), ("description", _S),
                           ("created_at", _TS), ("updated_at", _TS)),
    "perm_catalog": _struct(("id", _L), ("resource_type", _S), ("action", _S),
                            ("scope", _S), ("description", _S), ("permission_key", _S),
                            ("created_at", _TS), ("updated_at", _TS)),
    "role_perm_links": _struct(("role_id", _L), ("permission_id", _L)),
    "staff_accounts": _struct(
        ("id", _L), ("user_id", _S), ("username", _S), ("email", _S),
        ("department", _S), ("branch", _S), ("position", _S), ("has_license", _S),
        ("seniority", _S), ("employment_type", _S), ("enabled", _B),
        ("account_non_expired", _B), ("account_non_locked", _B),
        ("credentials_non_expired", _B), ("role_id", _L), ("created_at", _TS),
        ("updated_at", _TS), ("password", _S)),
    "extra_grants": _struct(("user_id", _L), ("permission_id", _L)),
    "patient_assignments": _struct(("user_id", _L), ("patient_id", _S)),
    "audit_trail": _struct(
        ("id", _L), ("user_id", _S), ("resource_type", _S), ("resource_id", _S),
        ("action", _S), ("allowed", _B), ("policy_id", _S), ("deny_reasons", _S),
        ("risk_score", _I), ("timestamp", _TS), ("ip_address", _S), ("user_agent", _S)),
    "access_requests": T.StructType([
        T.StructField("request_id", _L), T.StructField("requested_at", _TS),
        T.StructField("action", _S),
        T.StructField("subject", _struct(
            ("user_id", _S), ("role", _S), ("branch", _S), ("department", _S),
            ("assigned_patients", T.ArrayType(_S)))),
        T.StructField("resource", _struct(
            ("type", _S), ("branch", _S), ("owner_department", _S),
            ("patient_id", _S), ("sensitivity", _S), ("created_by", _S))),
        T.StructField("environment", _struct(
            ("hour", _I), ("emergency_mode", _B), ("export_approved", _B),
            ("is_bulk", _B), ("approval_ticket_id", _S))),
    ]),
    "profile_requests": _struct(("request_id", _L), ("kind", _S),
                                ("submitted_at", _TS), ("payload", _S)),
    "reporting_lines": _struct(("user_id", _L), ("manager_id", _L), ("valid_from", _TS), ("valid_to", _TS)),
    "legacy_staff": _struct(("user_id", _S), ("role", _S), ("department", _S),
                            ("branch", _S), ("position", _S), ("license", _S),
                            ("seniority", _S), ("employment_type", _S)),
    "legacy_grants": _struct(("user_id", _S), ("resource_type", _S),
                             ("action", _S), ("scope", _S)),
    "legacy_access_log": _struct(("log_id", _S), ("user_id", _S),
                                 ("resource_type", _S), ("action", _S),
                                 ("success", _B), ("timestamp", _S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
