"""Access-review jobs: cohort scores, role-lookup quality and role changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import accounts as acc
from grantlens.operators import grants as g
from grantlens.operators import metrics as mx
from grantlens.operators import recommend as rc
from grantlens.operators.mining import mine_roles
from grantlens.operators.lookup import bounded_broadcast
from grantlens.plans.grant_reports import COHORT_CTES, GRANT_CTES
from grantlens.sources.profiles import parse_profile_documents
from grantlens.sources.tables import Tables


def _cohort(t: Tables) -> DataFrame:
    held = g.held_labels(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    vocab = g.vocabulary_list(g.label_vocabulary(t.staff_accounts, t.role_perm_links,
                                                 t.extra_grants, t.perm_catalog))
    return acc.cohort_scores(t.staff_accounts, held, vocab)


def predict_labels(spark: SparkSession, base: str) -> DataFrame:
    """Hard 0/1 predictions from cohort scores (above 0.5 is 1)."""
    return rc.predict_labels(_cohort(Tables(spark, base))).select("user_id", "label", "predicted")


PREDICT_LABELS_SQL = COHORT_CTES + """
SELECT user_id, label, CAST(score > 0.5 AS INTEGER) AS predicted FROM scores"""


def recommend_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Cohort scores at or above 0.6 as rounded recommendations with catalogue ids."""
    t = Tables(spark, base)
    return rc.recommend(_cohort(t), g.permission_id_by_label(t.perm_catalog), ["user_id"])


RECOMMEND_CTES = COHORT_CTES + """,
ids AS (SELECT resource_type || '_' || action AS label, min(id) AS permission_id FROM perm_catalog
        GROUP BY 1),
recs AS (SELECT s.user_id, s.label AS permission, i.permission_id,
                round_even(s.score * 100, 0) / 100 AS confidence
         FROM scores s LEFT JOIN ids i ON i.label = s.label WHERE s.score >= 0.6)
"""
RECOMMEND_BY_COHORT_SQL = RECOMMEND_CTES + "SELECT * FROM recs"


def rank_permissions(spark: SparkSession, base: str) -> DataFrame:
    """Each account's cohort recommendations ranked by confidence, then permission."""
    t = Tables(spark, base)
    recs = rc.recommend(_cohort(t), g.permission_id_by_label(t.perm_catalog), ["user_id"])
    return rc.rank_permissions(recs, ["user_id"]).select("user_id", "permission", "confidence",
                                                        "rank")


RANK_PERMISSIONS_SQL = RECOMMEND_CTES + """
SELECT user_id, permission, confidence,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, permission) AS INTEGER) AS rank
FROM recs"""


def transfer_role_delta(spark: SparkSession, base: str) -> DataFrame:
    """Label changes implied by each transfer's old and new role under the role matrix."""
    t = Tables(spark, base)
    parsed = parse_profile_documents(t.profile_requests.where(F.col("kind") == "job_transfer"))
    sides = parsed.where(F.col("side").isin("old", "new"))
    transfers = (sides.groupBy("request_id")
                 .agg(F.max(F.when(F.col("side") == "old", F.col("role"))).alias("old_role"),
                      F.max(F.when(F.col("side") == "new", F.col("role"))).alias("new_role"))
                 .where(F.col("old_role").isNotNull() & F.col("new_role").isNotNull()))
    role_labels = g.role_label_sets(t.staff_roles, t.role_perm_links, t.perm_catalog)
    return rc.role_transfer_delta(transfers, role_labels)


def _role_lookup(t: Tables):
    held = g.held_labels(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    predicted = (t.staff_accounts.select("user_id", "role_id")
                 .join(bounded_broadcast(g.role_links(t.role_perm_links, t.perm_catalog)
                                         .select("role_id", "label"), g.MAX_CATALOG_ROWS), "role_id")
                 .select("user_id", "label").distinct())
    vocab = g.vocabulary_list(g.label_vocabulary(t.staff_accounts, t.role_perm_links,
                                                 t.extra_grants, t.perm_catalog))
    outcomes = mx.pair_outcomes(held, predicted).where(F.col("label").isin(*vocab))
    return outcomes, mx.label_counts(outcomes, vocab)


def label_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-label precision, recall, F1 and support of role-lookup predictions."""
    _, counts = _role_lookup(Tables(spark, base))
    return mx.label_report(counts)


METRIC_CTES = GRANT_CTES + """,
truth AS (SELECT DISTINCT user_id, label FROM eff),
vocab AS (SELECT DISTINCT label FROM eff),
pred AS (SELECT DISTINCT a.user_id, c.label FROM staff_accounts a
         JOIN role_perm_links l ON l.role_id = a.role_id JOIN cat c USING (permission_id)),
pairs AS (SELECT coalesce(t.user_id, p.user_id) AS user_id, coalesce(t.label, p.label) AS label,
                 (t.user_id IS NOT NULL AND p.user_id IS NOT NULL)::INT AS tp,
                 (t.user_id IS NULL)::INT AS fp, (p.user_id IS NULL)::INT AS fn
          FROM truth t FULL OUTER JOIN pred p ON t.user_id = p.user_id AND t.label = p.label),
counts AS (SELECT v.label, coalesce(sum(tp), 0) AS tp, coalesce(sum(fp), 0) AS fp,
                  coalesce(sum(fn), 0) AS fn
           FROM vocab v LEFT JOIN pairs p USING (label) GROUP BY v.label),
report AS (SELECT label, p AS precision, r AS recall,
                  CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1, tp + fn AS support
           FROM (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
                           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r FROM counts))
"""
LABEL_REPORT_SQL = METRIC_CTES + "SELECT * FROM report"


def average_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Micro, macro, weighted and samples averages for role-lookup predictions."""
    t = Tables(spark, base)
    outcomes, counts = _role_lookup(t)
    return mx.average_metrics(counts, outcomes, t.staff_accounts)


AVERAGE_METRICS_SQL = METRIC_CTES + """,
micro AS (SELECT sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM counts),
mp AS (SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r, tp + fn AS s FROM micro),
users AS (SELECT u.user_id, coalesce(sum(tp), 0) AS tp, coalesce(sum(fp), 0) AS fp,
                 coalesce(sum(fn), 0) AS fn
          FROM (SELECT DISTINCT user_id FROM staff_accounts) u LEFT JOIN pairs p USING (user_id)
          GROUP BY u.user_id),
up AS (SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r, tp + fn AS s FROM users)
SELECT 'micro' AS average, p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1, s AS support FROM mp
UNION ALL SELECT 'macro', avg(precision), avg(recall), avg(f1), sum(support) FROM report
UNION ALL SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM report
UNION ALL SELECT 'samples', avg(p), avg(r), avg(CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END),
                 sum(s) FROM up"""


def subset_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of accounts whose predicted label set equals their held set."""
    t = Tables(spark, base)
    outcomes, _ = _role_lookup(t)
    return mx.subset_accuracy(outcomes, t.staff_accounts)


SUBSET_ACCURACY_SQL = METRIC_CTES + """
SELECT count(*) AS accounts, count(*) FILTER (WHERE NOT wrong) AS exact,
       count(*) FILTER (WHERE NOT wrong) / count(*) AS subset_accuracy
FROM (SELECT u.user_id, EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = u.user_id
                                AND p.fp + p.fn > 0) AS wrong
      FROM (SELECT DISTINCT user_id FROM staff_accounts) u)"""


def role_mining(spark: SparkSession, base: str) -> DataFrame:
    """Candidate roles discovered from similar permission sets (iterated until stable)."""
    t = Tables(spark, base)
    held = g.held_labels(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    return mine_roles(held)
