"""Staff accounts: role names, licence flags, profile defaults and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from grantlens.functions.expressions import digits_number, license_flag, license_text
from grantlens.operators.grants import MAX_CATALOG_ROWS
from grantlens.operators.lookup import bounded_broadcast, lookup_join

#: Default employment type of a profile that gives none.
DEFAULT_EMPLOYMENT_TYPE = "FullTime"
#: Profile attributes whose value domains feed the recommender.
DOMAIN_ATTRIBUTES = ("department", "branch", "seniority", "employment_type")


def role_names(staff_roles: DataFrame) -> DataFrame:
    return staff_roles.select(F.col("id").alias("role_id"), F.col("name").alias("role"))


def users_with_role(staff_accounts: DataFrame, staff_roles: DataFrame) -> DataFrame:
    """Accounts with the name of their role; unknown or null role ids give null."""
    roles = bounded_broadcast(role_names(staff_roles), MAX_CATALOG_ROWS)
    return staff_accounts.join(roles, "role_id", "left")


def actor_roles(staff_accounts: DataFrame, staff_roles: DataFrame) -> DataFrame:
    """One row per account user_id with the role name of its highest-id account."""
    latest = (staff_accounts.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max_by("role_id", "id").alias("role_id")))
    roles = bounded_broadcast(role_names(staff_roles), MAX_CATALOG_ROWS)
    return latest.join(roles, "role_id", "left").select("user_id", "role")


def with_license(df: DataFrame, source: str) -> DataFrame:
    """Add has_license_binary (0/1) and license ('Yes'/'No') from free text."""
    return (df.withColumn("has_license_binary", license_flag(source))
            .withColumn("license", license_text("has_license_binary")))


def fill_profile_defaults(df: DataFrame) -> DataFrame:
    """Default position to role and employment_type to FullTime; given values win."""
    return (df.withColumn("position", F.coalesce("position", "role"))
            .withColumn("employment_type",
                        F.coalesce("employment_type", F.lit(DEFAULT_EMPLOYMENT_TYPE))))


def account_profiles(staff_accounts: DataFrame, staff_roles: DataFrame) -> DataFrame:
    """Curated account profiles: role name, defaults and licence flag, no credentials."""
    named = users_with_role(staff_accounts.drop("password"), staff_roles)
    return fill_profile_defaults(with_license(named, "has_license"))


def role_headcount(staff_accounts: DataFrame) -> DataFrame:
    """Accounts per role id (null is its own group) and their share of all accounts."""
    counts = staff_accounts.groupBy("role_id").agg(F.count(F.lit(1)).alias("accounts"))
    # One row per role id: the total over this small aggregate runs in one task.
    total = F.sum("accounts").over(Window.partitionBy())
    return counts.select("role_id", "accounts", (F.col("accounts") / total).alias("share"))


def role_profile(staff_accounts: DataFrame) -> DataFrame:
    """Per role id: distinct departments and positions (exact text), licensed share."""
    return (staff_accounts.where(F.col("role_id").isNotNull())
            .groupBy("role_id")
            .agg(F.array_sort(F.collect_set("department")).alias("departments"),
                 F.array_sort(F.collect_set("position")).alias("positions"),
                 F.avg(license_flag("has_license")).alias("licensed_share")))


def attribute_domains(staff_accounts: DataFrame,
                      attributes: tuple[str, ...] = DOMAIN_ATTRIBUTES) -> DataFrame:
    """Distinct non-null values of each attribute with the number of accounts."""
    long = staff_accounts.unpivot([], list(attributes), "attribute", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("accounts")))


def next_free_ids(columns: list[tuple[str, DataFrame, str, bool]]) -> DataFrame:
    """Next free id per column: the largest digits-only number plus one.

    ``columns`` holds (name, table, column, is_integer); a column without any
    digits starts at 1 for integer keys and 0 for text keys.
    """
    parts = []
    for name, df, column, is_integer in columns:
        start = 1 if is_integer else 0
        parts.append(df.agg(
            F.coalesce(F.max(digits_number(F.col(column))) + 1, F.lit(start)).cast("long")
            .alias("next_id")).select(F.lit(name).alias("column"), "next_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_accounts(parts: DataFrame, staff_roles: DataFrame, first: dict[str, int]) -> DataFrame:
    """Accounts for new hires, numbered without gaps in order of request_id.

    ``parts`` holds completed profiles cut into parts by request_id (see
    ``ordered_parts``), ``first`` the next free number of id, user_id and username.
    Places are counted inside each part, after the sizes of the parts before it.
    The role is found by its exact name; the lowest id counts, none gives null.
    """
    # One row per part.
    earlier = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("request_id")) - 1
    roles = bounded_broadcast(staff_roles.groupBy(F.col("name").alias("role")).agg(F.min("id").alias("role_id")),
                              MAX_CATALOG_ROWS)
    numbered = (parts.withColumn("place", place).join(F.broadcast(earlier), "part")
                .withColumn("i", F.col("earlier") + F.col("place")).join(roles, "role", "left"))
    return numbered.select(
        "request_id", (F.col("i") + first["id"]).alias("id"),
        F.format_string("U%04d", F.col("i") + first["user_id"]).alias("user_id"),
        F.format_string("u%04d", F.col("i") + first["username"]).alias("username"), "role_id", "department", "branch",
        "position", "seniority", "employment_type", "has_license_binary")


def dataset_summary(staff_accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct account user_ids and distinct held labels, in one row."""
    parts = (staff_accounts.select(F.lit("accounts").alias("k"), F.col("user_id").alias("v"))
             .unionByName(labels.select(F.lit("labels").alias("k"), F.col("label").alias("v"))))
    return parts.agg(
        F.count_distinct(F.when(F.col("k") == "accounts", F.col("v"))).alias("accounts"),
        F.count_distinct(F.when(F.col("k") == "labels", F.col("v"))).alias("labels"))


def cohort_scores(staff_accounts: DataFrame, held: DataFrame, labels: list[str]) -> DataFrame:
    """Share of each account's (role_id, department) cohort holding each label.

    Holder counts are aggregated per cohort first, so the per-account
    expansion joins against a table of cohorts x labels, not of accounts.
    Columns: user_id, label, score.
    """
    accounts = staff_accounts.select("user_id", "role_id", "department")
    sizes = accounts.groupBy("role_id", "department").agg(F.count(F.lit(1)).alias("n"))
    holders = (lookup_join(held, accounts, ["user_id"], how="inner")
               .groupBy("role_id", "department", "label")
               .agg(F.count(F.lit(1)).alias("k")))
    vocab = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    per_cohort = sizes.select("role_id", "department", "n", F.explode(vocab).alias("label"))
    scored = (lookup_join(per_cohort, holders, ["role_id", "department", "label"],
                          how="left", null_safe=True)
              .select("role_id", "department", "label",
                      (F.coalesce("k", F.lit(0)) / F.col("n")).alias("score")))
    return (lookup_join(accounts, scored, ["role_id", "department"], how="inner", null_safe=True)
            .select("user_id", "label", "score"))


def peer_outlier_grants(staff_accounts: DataFrame, held: DataFrame,
                        max_share: float = 0.1) -> DataFrame:
    """Held labels that fewer than ``max_share`` of the holder's cohort hold."""
    accounts = staff_accounts.select("user_id", "role_id", "department")
    sizes = accounts.groupBy("role_id", "department").agg(F.count(F.lit(1)).alias("n"))
    held_c = lookup_join(held, accounts, ["user_id"], how="inner")
    holders = held_c.groupBy("role_id", "department", "label").agg(
        F.count(F.lit(1)).alias("k"))
    shares = (lookup_join(holders, sizes, ["role_id", "department"], how="inner", null_safe=True)
              .select("role_id", "department", "label", (F.col("k") / F.col("n")).alias("peer_share"))
              .where(F.col("peer_share") < max_share))
    return (lookup_join(held_c, shares, ["role_id", "department", "label"], how="inner",
                        null_safe=True)
            .select("user_id", "label", "peer_share"))
