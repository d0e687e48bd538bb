"""Access reviews: which grants to question, which to take away, and what happened without one.

Accounts are told apart by their id.  Usage is found by the business id
(``user_id``) that the audit trail holds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.expressions import label, succeeded
from grantlens.operators.audit import distinct_events, plain_time
from grantlens.operators.authz import decide
from grantlens.operators.grants import MAX_CATALOG_ROWS, catalog_entries, role_links
from grantlens.operators.lookup import bounded_broadcast, lookup_join

DEFAULT_OUTLIER_SHARE = 0.1


def account_grants(staff_accounts: DataFrame, role_perm_links: DataFrame, extra_grants: DataFrame,
                   perm_catalog: DataFrame) -> DataFrame:
    """Distinct (account_id, permission_id, resource_type, action, label), by role or individually."""
    accounts = staff_accounts.select(F.col("id").alias("account_id"), "role_id")
    links = bounded_broadcast(role_links(role_perm_links, perm_catalog).select(
        "role_id", "permission_id").distinct(), MAX_CATALOG_ROWS)
    by_role = accounts.join(links, "role_id").select("account_id", "permission_id")
    single = lookup_join(extra_grants.select(F.col("user_id").alias("account_id"), "permission_id").distinct(),
                         accounts.select("account_id"), ["account_id"], how="left_semi")
    catalog = bounded_broadcast(catalog_entries(perm_catalog).drop("scope"), MAX_CATALOG_ROWS)
    return by_role.union(single).distinct().join(catalog, "permission_id").select(
        "account_id", "permission_id", "resource_type", "action", "label")


def review_list(staff_accounts: DataFrame, grants: DataFrame, usage: DataFrame, reporting_lines: DataFrame,
                as_of: datetime, outlier_share: float = DEFAULT_OUTLIER_SHARE) -> DataFrame:
    """Unused and unusual grants of each current manager's staff.

    ``grants`` comes from :func:`account_grants`, ``usage`` from ``usage_counts``.
    A grant is unusual if less than ``outlier_share`` of the accounts with the same role
    and department hold its label.  Labels are counted per such group
    before they meet the accounts, and managers are joined last, to the listed grants only.
    """
    accounts = staff_accounts.select(F.col("id").alias("account_id"), "user_id", "role_id", "department")
    group = ["role_id", "department"]
    held = lookup_join(grants, accounts, ["account_id"], how="inner")
    sizes = accounts.groupBy(*group).agg(F.count(F.lit(1)).alias("members"))
    holders = (held.select("account_id", "label", *group).distinct()
               .groupBy(*group, "label").agg(F.count(F.lit(1)).alias("holders")))
    shares = lookup_join(holders, sizes, group, how="inner", null_safe=True).select(
        *group, "label", (F.col("holders") / F.col("members")).alias("peer_share"))
    listed = (lookup_join(held, shares, [*group, "label"], how="inner", null_safe=True)
              .join(usage, ["user_id", "label"], "left")
              .withColumn("usage_count", F.coalesce("usage_count", F.lit(0)).cast("long"))
              .withColumn("unused", F.col("usage_count") == 0)
              .withColumn("outlier", F.col("peer_share") < outlier_share)
              .where("unused or outlier"))
    moment = plain_time(as_of)
    lines = (reporting_lines.where((F.col("valid_from") <= moment)
                                   & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
             .select("manager_id", F.col("user_id").alias("account_id")).distinct())
    return lines.join(listed, "account_id").select(
        "manager_id", "account_id", "permission_id", "user_id", "label", "usage_count", "peer_share", "unused", "outlier")


def rightsized_grants(extra_grants: DataFrame, staff_accounts: DataFrame, role_perm_links: DataFrame,
                      perm_catalog: DataFrame, usage: DataFrame) -> DataFrame:
    """What becomes of each individual grant: dangling, redundant, unused or kept.

    Redundant means that the account's role gives the same permission id.
    ``usage_count`` is null for dangling grants.
    """
    accounts = staff_accounts.select(F.col("id").alias("user_id"), F.col("user_id").alias("actor"), "role_id")
    catalog = bounded_broadcast(catalog_entries(perm_catalog).select("permission_id", "label"), MAX_CATALOG_ROWS)
    by_role = bounded_broadcast(role_perm_links.select("role_id", "permission_id").distinct().withColumn(
        "by_role", F.lit(True)), MAX_CATALOG_ROWS)
    rows = (lookup_join(extra_grants.select("user_id", "permission_id").distinct(), accounts, ["user_id"])
            .join(catalog, "permission_id", "left").join(by_role, ["role_id", "permission_id"], "left")
            .join(usage.select(F.col("user_id").alias("actor"), "label", "usage_count"), ["actor", "label"], "left"))
    dangling = F.col("actor").isNull() | F.col("label").isNull()
    uses = F.coalesce("usage_count", F.lit(0)).cast("long")
    return rows.select(
        "user_id", "permission_id",
        F.when(dangling, "dangling").when(F.col("by_role"), "redundant").when(uses == 0, "unused")
        .otherwise("kept").alias("outcome"),
        F.when(~dangling, uses).alias("usage_count"))


def access_without_grant(audit: DataFrame, held: DataFrame, staff_accounts: DataFrame) -> DataFrame:
    """Labels that actors used successfully without holding them.

    ``held`` has distinct (user_id, label).  Uses are counted per actor and
    label first, so hot actors meet the grants as a few rows.
    """
    events = distinct_events(audit.where(succeeded("allowed")),
                             ["id", "user_id", "resource_type", "action", "timestamp"])
    uses = events.groupBy("user_id", label().alias("label")).agg(
        F.count(F.lit(1)).alias("uses"), F.min("timestamp").alias("first_use"), F.max("timestamp").alias("last_use"))
    known = staff_accounts.select("user_id").distinct().withColumn("has_account", F.lit(True))
    return (uses.join(held, ["user_id", "label"], "left_anti").join(known, "user_id", "left")
            .select("user_id", "label", "uses", "first_use", "last_use",
                    F.coalesce("has_account", F.lit(False)).alias("has_account")))


def patient_disclosures(decided: DataFrame, patient_assignments: DataFrame, staff_accounts: DataFrame) -> DataFrame:
    """Allowed accesses to each patient's data by person, and whether the person is assigned to the patient.

    ``decided`` are decided access requests.  A null person is a group of its own and never assigned.
    """
    accesses = (decided.where(F.col("allow") & F.col("resource.patient_id").isNotNull())
                .groupBy(F.col("resource.patient_id").alias("patient_id"), F.col("subject.user_id").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("accesses"), F.min("requested_at").alias("first_access"),
                     F.max("requested_at").alias("last_access")))
    accounts = staff_accounts.select(F.col("id").alias("account_id"), "user_id")
    assigned = (lookup_join(patient_assignments.select(F.col("user_id").alias("account_id"), "patient_id").distinct(),
                            accounts, ["account_id"], how="inner")
                .select("patient_id", "user_id").distinct().withColumn("assigned", F.lit(True)))
    return accesses.join(assigned, ["patient_id", "user_id"], "left").withColumn(
        "assigned", F.coalesce("assigned", F.lit(False)))


def role_migration(held: DataFrame, staff: DataFrame, matrix: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """How single permissions of the flat layout compare with what each user's role gives.

    ``held`` has distinct (user_id, resource_type, action), ``staff`` one
    (user_id, role) per user, ``matrix`` the triples that roles grant.  'covered'
    is held and given, 'individual' only held, 'gained' only given.
    """
    keys = ["user_id", "resource_type", "action"]
    given = (staff.select("user_id", "role").join(bounded_broadcast(matrix, MAX_CATALOG_ROWS), "role")
             .select(*keys, F.lit(True).alias("given")))
    ids = bounded_broadcast(perm_catalog.groupBy("resource_type", "action").agg(
        F.min("id").alias("permission_id")), MAX_CATALOG_ROWS)
    return (held.select(*keys, F.lit(True).alias("held")).join(given, keys, "full_outer")
            .withColumn("outcome", F.when(F.col("held") & F.col("given"), "covered")
                        .when(F.col("held"), "individual").otherwise("gained"))
            .join(ids, ["resource_type", "action"], "left").select(*keys, "outcome", "permission_id"))


def staff_overview(staff_accounts: DataFrame, staff_roles: DataFrame, grants: DataFrame, usage: DataFrame,
                   activity: DataFrame, patient_assignments: DataFrame) -> DataFrame:
    """One row per account: role, grants, conflicts, activity and patients; counts are 0 where there is nothing.

    ``grants`` comes from :func:`account_grants`, ``usage`` from ``usage_counts`` and
    ``activity`` has one row per user_id with events, denied, anomalies and last_access.
    """
    accounts = staff_accounts.select("id", "user_id", "role_id")
    roles = bounded_broadcast(staff_roles.select(F.col("id").alias("role_id"), F.col("name").alias("role")),
                              MAX_CATALOG_ROWS)
    held = (lookup_join(grants.withColumnRenamed("account_id", "id"), accounts.drop("role_id"), ["id"], how="inner")
            .join(usage, ["user_id", "label"], "left"))
    # Accounts hold at most the catalogue, so their permissions fit one group.
    per_account = held.groupBy("id").agg(
        F.count(F.lit(1)).alias("grants"), F.count_if(F.coalesce("usage_count", F.lit(0)) == 0).alias("unused_grants"),
        F.size(F.array_intersect(F.collect_set(F.when(F.col("action") == "create", F.col("resource_type"))),
                                 F.collect_set(F.when(F.col("action") == "approve", F.col("resource_type")))))
        .alias("conflicts"))
    patients = patient_assignments.select(F.col("user_id").alias("id"), "patient_id").distinct().groupBy("id").agg(
        F.count("patient_id").alias("patients"))
    rows = (accounts.join(roles, "role_id", "left").join(per_account, "id", "left").join(patients, "id", "left")
            .join(activity, "user_id", "left"))

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return rows.select("id", "user_id", "role", *map(count, ("grants", "unused_grants", "conflicts", "events", "denied",
                                                             "anomalies")), "last_access", count("patients"))


def replayed_decisions(requests: DataFrame, staff_accounts: DataFrame, staff_roles: DataFrame,
                       patient_assignments: DataFrame, matrix: DataFrame) -> DataFrame:
    """Requests whose outcome changes when the subject's claims are replaced by what is stored.

    Role, branch, department and patients come from the account with the
    subject's user_id (highest id if several); what isn't stored is null.  ``differing``
    names what differs.  Only the requested patient matters to a decision, so the stored
    list is reduced to it, and nobody's patients are gathered.
    """
    roles = bounded_broadcast(staff_roles.select(F.col("id").alias("role_id"), F.col("name").alias("role")),
                              MAX_CATALOG_ROWS)
    stored = (staff_accounts.groupBy("user_id").agg(
        F.max_by(F.struct("id", "role_id", "branch", "department"), "id").alias("a")).select("user_id", "a.*")
        .join(roles, "role_id", "left").select(
            F.col("user_id").alias("__user"), F.col("id").alias("__account"),
            F.struct("role", "branch", "department").alias("stored")))
    patients = patient_assignments.select(F.col("user_id").alias("__account"), F.col("patient_id").alias("__patient")
                                          ).distinct().withColumn("__assigned", F.lit(True))
    known = requests.join(stored, F.col("subject.user_id") == F.col("__user"), "left").withColumn(
        "__patient", F.col("resource.patient_id")).join(patients, ["__account", "__patient"], "left")
    subject = F.col("subject")
    for name in ("role", "branch", "department"):
        subject = subject.withField(name, F.col(f"stored.{name}"))
    own = F.when(F.col("__assigned"), F.array("__patient"))
    claimed = F.coalesce(F.array_contains("subject.assigned_patients", F.col("__patient")), F.lit(False))
    differing = F.array_compact(F.array(
        *[F.when(~F.col(f"subject.{name}").eqNullSafe(F.col(f"stored.{name}")), F.lit(name))
          for name in ("branch", "department")],
        F.when(claimed != F.coalesce("__assigned", F.lit(False)), F.lit("patient_assigned")),
        F.when(~F.col("subject.role").eqNullSafe(F.col("stored.role")), F.lit("role"))))
    asked = known.select("request_id", "action", "resource", "environment", "requested_at", "subject",
                         subject.withField("assigned_patients", own).alias("replaced"), differing.alias("differing"))
    sent = decide(asked, matrix).select(
        "request_id", "action", "resource", "environment", "requested_at", F.col("subject.user_id").alias("user_id"),
        F.col("allow").alias("sent_allow"), F.col("replaced").alias("subject"), "differing")
    return decide(sent, matrix).where(F.col("allow") != F.col("sent_allow")).select(
        "request_id", "user_id", "sent_allow", F.col("allow").alias("stored_allow"), "differing")
