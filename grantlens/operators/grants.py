"""Who holds which permission.

An account holds every permission linked to its role plus its individual
grants.  The role matrix and the catalogue are small fixed tables, so they are
broadcast after a size check; account-sized inputs are joined by key.
Links that point at a missing permission, role or account are dropped here
(see :func:`dangling_links` to report them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from grantlens.functions.expressions import label
from grantlens.operators.lookup import bounded_broadcast, lookup_join

#: Bound on the rows of the role matrix and of the permission catalogue.
MAX_CATALOG_ROWS = 100_000


def catalog_entries(perm_catalog: DataFrame) -> DataFrame:
    """(permission_id, resource_type, action, scope, label) of every catalogue entry."""
    return perm_catalog.select(
        F.col("id").alias("permission_id"), "resource_type", "action", "scope",
        label().alias("label"))


def role_links(role_perm_links: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """Role links resolved to catalogue entries; links to missing permissions dropped."""
    cat = bounded_broadcast(catalog_entries(perm_catalog), MAX_CATALOG_ROWS)
    return role_perm_links.select("role_id", "permission_id").join(cat, "permission_id")


def role_matrix(staff_roles: DataFrame, role_perm_links: DataFrame,
                perm_catalog: DataFrame) -> DataFrame:
    """The distinct (role, resource_type, action) triples the roles grant."""
    roles = staff_roles.select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    return (role_links(role_perm_links, perm_catalog)
            .join(bounded_broadcast(roles, MAX_CATALOG_ROWS), "role_id")
            .select("role", "resource_type", "action").distinct())


def role_label_sets(staff_roles: DataFrame, role_perm_links: DataFrame,
                    perm_catalog: DataFrame) -> DataFrame:
    """(role, label) pairs: the labels each named role grants."""
    roles = staff_roles.select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    return (role_links(role_perm_links, perm_catalog)
            .join(bounded_broadcast(roles, MAX_CATALOG_ROWS), "role_id")
            .select("role", "label").distinct())


def role_grants(staff_accounts: DataFrame, role_perm_links: DataFrame,
                perm_catalog: DataFrame) -> DataFrame:
    """Each account expanded to the permissions of its role.

    Columns: user_id, permission_id, resource_type, action, scope.
    """
    links = bounded_broadcast(role_links(role_perm_links, perm_catalog), MAX_CATALOG_ROWS)
    return (staff_accounts.select("user_id", "role_id")
            .join(links, "role_id")
            .select("user_id", "permission_id", "resource_type", "action", "scope"))


def _extra_with_account(staff_accounts: DataFrame, extra_grants: DataFrame) -> DataFrame:
    """Individual grants of known accounts: (user_id, permission_id), repeats kept."""
    accounts = staff_accounts.select(F.col("id").alias("account_id"), "user_id")
    extra = extra_grants.select(F.col("user_id").alias("account_id"), "permission_id")
    return (lookup_join(extra, accounts, ["account_id"], how="inner")
            .select("user_id", "permission_id"))


def additional_grants(staff_accounts: DataFrame, extra_grants: DataFrame,
                      perm_catalog: DataFrame) -> DataFrame:
    """Individual grants resolved through the account key, each pair once."""
    cat = bounded_broadcast(catalog_entries(perm_catalog).drop("label"), MAX_CATALOG_ROWS)
    return (_extra_with_account(staff_accounts, extra_grants).distinct()
            .join(cat, "permission_id")
            .select("user_id", "permission_id", "resource_type", "action", "scope"))


def grant_rows(staff_accounts: DataFrame, role_perm_links: DataFrame,
               extra_grants: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """All grant rows (user_id, permission_id) with repeats, as training counts them."""
    role_rows = role_grants(staff_accounts, role_perm_links, perm_catalog).select(
        "user_id", "permission_id")
    known = bounded_broadcast(catalog_entries(perm_catalog).select("permission_id"),
                              MAX_CATALOG_ROWS)
    extra_rows = _extra_with_account(staff_accounts, extra_grants).join(
        known, "permission_id", "left_semi")
    return role_rows.unionByName(extra_rows)


def grants_with_repeats(staff_accounts: DataFrame, role_perm_links: DataFrame,
                        extra_grants: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """Per account user_id: grant rows (repeats kept) and distinct permissions."""
    return (grant_rows(staff_accounts, role_perm_links, extra_grants, perm_catalog)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("grant_rows"),
                 F.count_distinct("permission_id").alias("distinct_permissions")))


def effective_grants(staff_accounts: DataFrame, role_perm_links: DataFrame,
                     extra_grants: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """Role grants united with individual grants, each (user_id, permission_id) once.

    Columns: user_id, permission_id, resource_type, action, scope, label.
    """
    pairs = grant_rows(staff_accounts, role_perm_links, extra_grants, perm_catalog).distinct()
    cat = bounded_broadcast(catalog_entries(perm_catalog), MAX_CATALOG_ROWS)
    return pairs.join(cat, "permission_id").select(
        "user_id", "permission_id", "resource_type", "action", "scope", "label")


def held_labels(staff_accounts: DataFrame, role_perm_links: DataFrame,
                extra_grants: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """Distinct (user_id, label) pairs of effective grants."""
    return effective_grants(staff_accounts, role_perm_links, extra_grants,
                            perm_catalog).select("user_id", "label").distinct()


def grant_label_universe(staff_accounts: DataFrame, role_perm_links: DataFrame,
                         extra_grants: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """Distinct labels held by anyone, without expanding grants per account.

    A role's labels count when some account has that role; an individual
    grant's label counts when its account exists.
    """
    roles_in_use = staff_accounts.select("role_id").where(F.col("role_id").isNotNull()).distinct()
    via_roles = (role_links(role_perm_links, perm_catalog)
                 .join(roles_in_use, "role_id", "left_semi").select("label"))
    accounts = staff_accounts.select(F.col("id").alias("account_id"))
    extra = extra_grants.select(F.col("user_id").alias("account_id"), "permission_id")
    extra_known = lookup_join(extra, accounts, ["account_id"], how="left_semi")
    cat = bounded_broadcast(catalog_entries(perm_catalog), MAX_CATALOG_ROWS)
    via_extra = extra_known.join(cat, "permission_id").select("label")
    return via_roles.unionByName(via_extra).distinct()


def label_vocabulary(staff_accounts: DataFrame, role_perm_links: DataFrame,
                     extra_grants: DataFrame, perm_catalog: DataFrame) -> DataFrame:
    """Distinct held labels with their 1-based position in code-point order.

    The vocabulary is bounded by the catalogue, so the global ordering runs
    over at most a catalogue's worth of rows.
    """
    labels = grant_label_universe(staff_accounts, role_perm_links, extra_grants, perm_catalog)
    # Spark compares strings by UTF-8 bytes, which orders them by code point.
    return labels.withColumn("position", F.row_number().over(Window.orderBy("label")))


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a Python list (bounded metadata), in position order."""
    rows = vocabulary.select("label").collect()
    return sorted((r["label"] for r in rows), key=lambda s: s.encode("utf-8"))


def permission_id_by_label(perm_catalog: DataFrame) -> DataFrame:
    """The lowest catalogue id of each label; scope is ignored."""
    return (catalog_entries(perm_catalog).where(F.col("label").isNotNull())
            .groupBy("label").agg(F.min("permission_id").alias("permission_id")))


def label_sets(held: DataFrame) -> DataFrame:
    """Per user_id, the sorted distinct array of held labels (bounded by the catalogue)."""
    return held.groupBy("user_id").agg(F.array_sort(F.collect_set("label")).alias("labels"))


def label_matrix(staff_accounts: DataFrame, held: DataFrame, labels: list[str]) -> DataFrame:
    """Long 0/1 account-by-label matrix over the given label list.

    Each account's held labels are gathered once (at most one per catalogue
    label), then every account row is expanded over the label list.
    """
    users = staff_accounts.select("user_id").distinct()
    sets = label_sets(held)
    vocab = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    return (users.join(sets, "user_id", "left")
            .select("user_id", F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
                    F.explode(vocab).alias("label"))
            .select("user_id", "label",
                    F.array_contains("labels", F.col("label")).cast("int").alias("held")))


def ungranted_permissions(staff_roles: DataFrame, role_perm_links: DataFrame,
                          perm_catalog: DataFrame) -> DataFrame:
    """For each role, the catalogue permissions it does not hold.

    Both sides are fixed dimension tables; the
    catalogue is gathered into one array that each role row expands.
    """
    cat = catalog_entries(perm_catalog).select("permission_id", "label")
    cat_array = bounded_broadcast(
        cat.agg(F.collect_list(F.struct("permission_id", "label")).alias("entries")),
        1)
    roles = staff_roles.select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    pairs = (roles.join(cat_array, how="cross")
             .select("role_id", "role", F.explode("entries").alias("e"))
             .select("role_id", "role", "e.permission_id", "e.label"))
    links = role_perm_links.select("role_id", "permission_id")
    return (pairs.join(F.broadcast(links), ["role_id", "permission_id"], "left_anti")
            .select("role_id", "role", "permission_id", "label"))


def role_permission_sets(staff_roles: DataFrame, role_perm_links: DataFrame) -> DataFrame:
    """Each role's ascending distinct permission ids as stored (empty if none)."""
    sets = role_perm_links.groupBy("role_id").agg(
        F.array_sort(F.collect_set("permission_id")).alias("permission_ids"))
    roles = staff_roles.select(F.col("id").alias("role_id"))
    return (roles.join(sets, "role_id", "left")
            .select("role_id", F.coalesce("permission_ids",
                                          F.array().cast("array<bigint>")).alias("permission_ids")))


def user_permission_sets(staff_accounts: DataFrame, role_perm_links: DataFrame,
                         extra_grants: DataFrame) -> DataFrame:
    """Per account id: its role's permission ids united with its own, unchecked."""
    role_sets = bounded_broadcast(
        role_perm_links.groupBy("role_id").agg(F.collect_set("permission_id").alias("r")),
        MAX_CATALOG_ROWS)
    own = extra_grants.groupBy(F.col("user_id").alias("id")).agg(
        F.collect_set("permission_id").alias("x"))
    empty = F.array().cast("array<bigint>")
    return (staff_accounts.select("id", "role_id")
            .join(role_sets, "role_id", "left")
            .join(own, "id", "left")
            .select("id", F.array_sort(F.array_union(F.coalesce("r", empty),
                                                     F.coalesce("x", empty))).alias("permission_ids")))


def dangling_links(staff_accounts: DataFrame, staff_roles: DataFrame, perm_catalog: DataFrame,
                   role_perm_links: DataFrame, extra_grants: DataFrame,
                   patient_assignments: DataFrame) -> DataFrame:
    """Link rows whose referenced id is missing: (source_table, column, missing_id).

    One output row per offending input row; see :func:`dangling_links_report`.
    """
    role_ids = staff_roles.select(F.col("id").alias("ref"))
    perm_ids = perm_catalog.select(F.col("id").alias("ref"))
    account_ids = staff_accounts.select(F.col("id").alias("ref"))

    def missing(df: DataFrame, table: str, column: str, ref: DataFrame) -> DataFrame:
        refs = df.select(F.col(column).alias("ref")).where(F.col("ref").isNotNull())
        return (lookup_join(refs, ref.distinct(), ["ref"], how="left_anti")
                .select(F.lit(table).alias("source_table"), F.lit(column).alias("column"),
                        F.col("ref").alias("missing_id")))

    parts = [
        missing(staff_accounts, "staff_accounts", "role_id", role_ids),
        missing(role_perm_links, "role_perm_links", "role_id", role_ids),
        missing(role_perm_links, "role_perm_links", "permission_id", perm_ids),
        missing(extra_grants, "extra_grants", "user_id", account_ids),
        missing(extra_grants, "extra_grants", "permission_id", perm_ids),
        missing(patient_assignments, "patient_assignments", "user_id", account_ids),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_links_report(dangling: DataFrame) -> DataFrame:
    """Distinct dangling references with the number of rows carrying each."""
    return dangling.groupBy("source_table", "column", "missing_id").agg(
        F.count(F.lit(1)).alias("rows"))


def sod_conflicting_grants(grants: DataFrame) -> DataFrame:
    """(user_id, resource_type) where an account holds both create and approve."""
    return (grants.where(F.col("action").isin("create", "approve"))
            .groupBy("user_id", "resource_type")
            .agg(F.count_distinct("action").alias("n"))
            .where(F.col("n") == 2).select("user_id", "resource_type"))
