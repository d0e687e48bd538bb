"""Streaming jobs over the tables' folder as their landing folder.

Each run processes the files that are new (available-now trigger) and returns the
job's whole table.  Target and checkpoint last between runs, so a stopped run is
resumed and added files are read once; when a table was replaced, the job starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import accounts as acc
from grantlens.operators import audit as au
from grantlens.operators import grants as g
from grantlens.plans.common import REVIEW_AS_OF, REVIEW_LOOKBACK_DAYS
from grantlens.sources.landing import progress_path
from grantlens.sources.tables import Tables
from grantlens.streaming import jobs


def audit_anomaly_stream(spark: SparkSession, base: str) -> DataFrame:
    """Anomalies (risk >= 3) emitted continuously from the audit stream."""
    t = Tables(spark, base)
    actors = acc.actor_roles(t.staff_accounts, t.staff_roles)
    home = progress_path(spark, base, "anomaly_stream", ("audit_trail",), ("staff_accounts", "staff_roles"))
    return jobs.audit_anomaly_stream(spark, base, actors, f"{home}/table", f"{home}/checkpoint")


def access_decision_stream(spark: SparkSession, base: str) -> DataFrame:
    """Access decisions written continuously as requests arrive."""
    t = Tables(spark, base)
    matrix = g.role_matrix(t.staff_roles, t.role_perm_links, t.perm_catalog)
    home = progress_path(spark, base, "decision_stream", ("access_requests",),
                         ("staff_roles", "role_perm_links", "perm_catalog"))
    return jobs.access_decision_stream(spark, base, matrix, f"{home}/table", f"{home}/checkpoint")


def usage_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-actor, per-label usage counts kept as streaming state."""
    cutoff = au.lookback_cutoff(REVIEW_AS_OF, REVIEW_LOOKBACK_DAYS)
    home = progress_path(spark, base, "usage_stream", ("audit_trail",))
    return jobs.usage_counts_stream(spark, base, cutoff, f"{home}/table", f"{home}/checkpoint")


def daily_access_activity_stream(spark: SparkSession, base: str) -> DataFrame:
    """Daily attempts, denials and distinct actors per resource type, kept up to date."""
    home = progress_path(spark, base, "activity_stream", ("audit_trail",))
    return jobs.daily_activity_stream(spark, base, f"{home}/table", f"{home}/checkpoint")
