"""The older flat export: staff profiles, grants and an access log.

The flat layout names the role and licence as text on each user, lists one
row per held permission, and records the outcome as ``success`` with the
time as free text.  These readers convert it to the shapes of the
normalised layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.expressions import event_time, label, license_flag, license_text
from grantlens.operators.accounts import fill_profile_defaults
from grantlens.operators.grants import MAX_CATALOG_ROWS
from grantlens.operators.lookup import bounded_broadcast

def legacy_staff_profiles(legacy_staff: DataFrame) -> DataFrame:
    """One unified profile per legacy user_id (repeated rows are copies)."""
    one = legacy_staff.dropDuplicates(["user_id"])
    flagged = one.withColumn("has_license_binary", license_flag("license")).withColumn(
        "license", license_text("has_license_binary"))
    return fill_profile_defaults(flagged).select(
        "user_id", "role", "department", "branch", "position", "employment_type", "license",
        "has_license_binary", "seniority")


def legacy_grants_labelled(legacy_grants: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """Distinct (user_id, resource_type, action) grants with label and catalogue id."""
    ids = bounded_broadcast(perm_catalog.groupBy("resource_type", "action").agg(
        F.min("id").alias("permission_id")), MAX_CATALOG_ROWS)
    return (legacy_grants.where(F.col("resource_type").isNotNull() & F.col("action").isNotNull())
            .select("user_id", "resource_type", "action").distinct()
            .withColumn("label", label())
            .join(ids, ["resource_type", "action"], "left")
            .select("user_id", "resource_type", "action", "label", "permission_id"))


def legacy_access_events(legacy_access_log: DataFrame) -> DataFrame:
    """The flat log with ``allowed`` from ``success`` and leniently parsed times."""
    return (legacy_access_log
            .withColumn("event_time", event_time("timestamp"))
            .select("log_id", "user_id", "resource_type", "action", label().alias("label"),
                    F.col("success").alias("allowed"), "event_time",
                    F.hour("event_time").alias("hour")))
