"""Jobs about who holds which permission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import accounts as acc
from grantlens.operators import grants as g
from grantlens.plans.common import write_table
from grantlens.sources.tables import Tables

# Effective grants as plain SQL over the same tables, for cross-checking.
GRANT_CTES = """
WITH cat AS (SELECT id AS permission_id, resource_type, action, scope,
                    resource_type || '_' || action AS label FROM perm_catalog),
role_rows AS (SELECT a.user_id, l.permission_id FROM staff_accounts a
              JOIN role_perm_links l ON l.role_id = a.role_id),
extra_rows AS (SELECT a.user_id, e.permission_id FROM extra_grants e
               JOIN staff_accounts a ON a.id = e.user_id),
grant_rows AS (SELECT r.* FROM (SELECT * FROM role_rows UNION ALL SELECT * FROM extra_rows) r
               JOIN cat USING (permission_id)),
eff AS (SELECT DISTINCT g.user_id, g.permission_id, c.resource_type, c.action, c.scope, c.label
        FROM grant_rows g JOIN cat c USING (permission_id))
"""


def effective_grants(spark: SparkSession, base: str) -> DataFrame:
    """Who holds which permission: role grants plus individual grants, each pair once.

    Writes the effective grant table and returns its rows.
    """
    t = Tables(spark, base)
    eff = g.effective_grants(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    return write_table(spark, eff, "effective_grants")


EFFECTIVE_GRANTS_SQL = GRANT_CTES + "SELECT * FROM eff"


def grants_with_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Grant rows per account as training counts them (repeats kept)."""
    t = Tables(spark, base)
    return g.grants_with_repeats(t.staff_accounts, t.role_perm_links, t.extra_grants,
                                 t.perm_catalog)


GRANTS_WITH_REPEATS_SQL = GRANT_CTES + """
SELECT user_id, count(*) AS grant_rows, count(DISTINCT permission_id) AS distinct_permissions
FROM grant_rows GROUP BY user_id"""


def role_grants(spark: SparkSession, base: str) -> DataFrame:
    """Each account expanded to the permissions of its role."""
    t = Tables(spark, base)
    return g.role_grants(t.staff_accounts, t.role_perm_links, t.perm_catalog)


ROLE_GRANTS_SQL = GRANT_CTES + """
SELECT r.user_id, r.permission_id, c.resource_type, c.action, c.scope
FROM role_rows r JOIN cat c USING (permission_id)"""


def additional_grants(spark: SparkSession, base: str) -> DataFrame:
    """Individual grants resolved through the account key to catalogue permissions."""
    t = Tables(spark, base)
    return g.additional_grants(t.staff_accounts, t.extra_grants, t.perm_catalog)


ADDITIONAL_GRANTS_SQL = GRANT_CTES + """
SELECT DISTINCT r.user_id, r.permission_id, c.resource_type, c.action, c.scope
FROM extra_rows r JOIN cat c USING (permission_id)"""


def users_with_role(spark: SparkSession, base: str) -> DataFrame:
    """Each account with its role name (null when the role id is null or unknown)."""
    t = Tables(spark, base)
    return acc.users_with_role(t.staff_accounts, t.staff_roles).select(
        "id", "user_id", "role_id", "role", "department", "branch")


USERS_WITH_ROLE_SQL = """
SELECT a.id, a.user_id, a.role_id, r.name AS role, a.department, a.branch
FROM staff_accounts a LEFT JOIN staff_roles r ON r.id = a.role_id"""


def label_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct held labels in code-point order; fixes the model's label order."""
    t = Tables(spark, base)
    return g.label_vocabulary(t.staff_accounts, t.role_perm_links, t.extra_grants,
                              t.perm_catalog).select("label", F.col("position").cast("int"))


LABEL_VOCABULARY_SQL = GRANT_CTES + """
SELECT label, CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS position
FROM (SELECT DISTINCT label FROM eff)"""


def permission_id_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Each catalogue label mapped to its lowest permission id."""
    return g.permission_id_by_label(Tables(spark, base).perm_catalog)


PERMISSION_ID_BY_LABEL_SQL = """
SELECT resource_type || '_' || action AS label, min(id) AS permission_id
FROM perm_catalog WHERE resource_type IS NOT NULL AND action IS NOT NULL GROUP BY 1"""


def _held_and_vocabulary(t: Tables):
    held = g.held_labels(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    vocab = g.vocabulary_list(g.label_vocabulary(t.staff_accounts, t.role_perm_links,
                                                 t.extra_grants, t.perm_catalog))
    return held, vocab


def label_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The 0/1 account-by-label training matrix in long form."""
    t = Tables(spark, base)
    held, vocab = _held_and_vocabulary(t)
    return g.label_matrix(t.staff_accounts, held, vocab)


LABEL_MATRIX_SQL = GRANT_CTES + """
SELECT u.user_id, v.label, CASE WHEN h.user_id IS NULL THEN 0 ELSE 1 END AS held
FROM (SELECT DISTINCT user_id FROM staff_accounts) u
CROSS JOIN (SELECT DISTINCT label FROM eff) v
LEFT JOIN (SELECT DISTINCT user_id, label FROM eff) h ON h.user_id = u.user_id AND h.label = v.label"""


def ungranted_permissions(spark: SparkSession, base: str) -> DataFrame:
    """For each role, the catalogue permissions it does not hold."""
    t = Tables(spark, base)
    return g.ungranted_permissions(t.staff_roles, t.role_perm_links, t.perm_catalog)


UNGRANTED_PERMISSIONS_SQL = """
SELECT r.id AS role_id, r.name AS role, c.id AS permission_id,
       c.resource_type || '_' || c.action AS label
FROM staff_roles r CROSS JOIN perm_catalog c
WHERE NOT EXISTS (SELECT 1 FROM role_perm_links l WHERE l.role_id = r.id AND l.permission_id = c.id)"""


def role_permission_sets(spark: SparkSession, base: str) -> DataFrame:
    """The ascending permission ids of each role, as stored."""
    t = Tables(spark, base)
    return g.role_permission_sets(t.staff_roles, t.role_perm_links)


ROLE_PERMISSION_SETS_SQL = """
SELECT r.id AS role_id,
       coalesce(list_sort(list(DISTINCT l.permission_id) FILTER (WHERE l.permission_id IS NOT NULL)),
                []::BIGINT[]) AS permission_ids
FROM staff_roles r LEFT JOIN role_perm_links l ON l.role_id = r.id GROUP BY r.id"""


def user_permission_sets(spark: SparkSession, base: str) -> DataFrame:
    """Per account, its role's permission ids united with its individual ones."""
    t = Tables(spark, base)
    return g.user_permission_sets(t.staff_accounts, t.role_perm_links, t.extra_grants)


USER_PERMISSION_SETS_SQL = """
WITH ids AS (SELECT a.id, l.permission_id FROM staff_accounts a JOIN role_perm_links l ON l.role_id = a.role_id
             UNION SELECT a.id, e.permission_id FROM staff_accounts a JOIN extra_grants e ON e.user_id = a.id)
SELECT a.id, coalesce(list_sort(list(DISTINCT i.permission_id) FILTER (WHERE i.permission_id IS NOT NULL)),
                      []::BIGINT[]) AS permission_ids
FROM staff_accounts a LEFT JOIN ids i ON i.id = a.id GROUP BY a.id"""


def dangling_links_report(spark: SparkSession, base: str) -> DataFrame:
    """Link rows pointing at missing roles, permissions or accounts.

    The offending rows are written to a quarantine table before the report
    is computed from it.
    """
    t = Tables(spark, base)
    dangling = g.dangling_links(t.staff_accounts, t.staff_roles, t.perm_catalog,
                                t.role_perm_links, t.extra_grants, t.patient_assignments)
    quarantined = write_table(spark, dangling, "quarantine_dangling_links")
    return g.dangling_links_report(quarantined)


DANGLING_LINKS_REPORT_SQL = """
WITH d AS (
  SELECT 'staff_accounts' AS source_table, 'role_id' AS "column", role_id AS missing_id FROM staff_accounts
  WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM staff_roles WHERE id IS NOT NULL)
  UNION ALL SELECT 'role_perm_links', 'role_id', role_id FROM role_perm_links
  WHERE role_id NOT IN (SELECT id FROM staff_roles WHERE id IS NOT NULL)
  UNION ALL SELECT 'role_perm_links', 'permission_id', permission_id FROM role_perm_links
  WHERE permission_id NOT IN (SELECT id FROM perm_catalog WHERE id IS NOT NULL)
  UNION ALL SELECT 'extra_grants', 'user_id', user_id FROM extra_grants
  WHERE user_id NOT IN (SELECT id FROM staff_accounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'extra_grants', 'permission_id', permission_id FROM extra_grants
  WHERE permission_id NOT IN (SELECT id FROM perm_catalog WHERE id IS NOT NULL)
  UNION ALL SELECT 'patient_assignments', 'user_id', user_id FROM patient_assignments
  WHERE user_id NOT IN (SELECT id FROM staff_accounts WHERE id IS NOT NULL))
SELECT source_table, "column", missing_id, count(*) AS rows FROM d GROUP BY ALL"""


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number of accounts and of distinct held labels."""
    t = Tables(spark, base)
    labels = g.grant_label_universe(t.staff_accounts, t.role_perm_links, t.extra_grants,
                                    t.perm_catalog)
    return acc.dataset_summary(t.staff_accounts, labels)


DATASET_SUMMARY_SQL = GRANT_CTES + """
SELECT (SELECT count(DISTINCT user_id) FROM staff_accounts) AS accounts,
       (SELECT count(DISTINCT label) FROM eff) AS labels"""


def sod_conflicting_grants(spark: SparkSession, base: str) -> DataFrame:
    """Accounts holding both create and approve on one resource type."""
    t = Tables(spark, base)
    eff = g.effective_grants(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    return g.sod_conflicting_grants(eff)


SOD_CONFLICTING_GRANTS_SQL = GRANT_CTES + """
SELECT user_id, resource_type FROM eff WHERE action IN ('create', 'approve')
GROUP BY user_id, resource_type HAVING count(DISTINCT action) = 2"""


def cohort_permission_scores(spark: SparkSession, base: str) -> DataFrame:
    """Share of each account's role-and-department cohort holding each label."""
    t = Tables(spark, base)
    held, vocab = _held_and_vocabulary(t)
    return acc.cohort_scores(t.staff_accounts, held, vocab)


COHORT_CTES = GRANT_CTES + """,
held AS (SELECT DISTINCT user_id, label FROM eff),
vocab AS (SELECT DISTINCT label FROM eff),
acct AS (SELECT user_id, role_id, department FROM staff_accounts),
sizes AS (SELECT role_id, department, count(*) AS n FROM acct GROUP BY ALL),
holders AS (SELECT a.role_id, a.department, h.label, count(*) AS k
            FROM held h JOIN acct a USING (user_id) GROUP BY ALL),
scores AS (SELECT a.user_id, v.label,
                  coalesce(hd.k, 0) / s.n AS score
           FROM acct a CROSS JOIN vocab v
           JOIN sizes s ON s.role_id IS NOT DISTINCT FROM a.role_id
                       AND s.department IS NOT DISTINCT FROM a.department
           LEFT JOIN holders hd ON hd.role_id IS NOT DISTINCT FROM a.role_id
                       AND hd.department IS NOT DISTINCT FROM a.department AND hd.label = v.label)
"""
COHORT_PERMISSION_SCORES_SQL = COHORT_CTES + "SELECT user_id, label, score FROM scores"


def peer_outlier_grants(spark: SparkSession, base: str) -> DataFrame:
    """Held labels that fewer than a tenth of the holder's cohort hold."""
    t = Tables(spark, base)
    held = g.held_labels(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    return acc.peer_outlier_grants(t.staff_accounts, held)


PEER_OUTLIER_GRANTS_SQL = COHORT_CTES + """
SELECT s.user_id, s.label, s.score AS peer_share FROM scores s
JOIN held h ON h.user_id = s.user_id AND h.label = s.label WHERE s.score < 0.1"""
