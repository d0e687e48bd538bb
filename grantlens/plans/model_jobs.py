"""Training, evaluating and applying the permission recommender.

The training job saves the model and notes its path beside the state of the
tables it was fitted on.  Scoring, evaluation and recommendations load that
model, in any later session; where none fits the present tables, they fit one
and share it within the session.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from grantlens.operators import accounts as acc
from grantlens.operators import grants as g
from grantlens.operators import metrics as mx
from grantlens.operators import model as md
from grantlens.operators import recommend as rc
from grantlens.operators.lookup import bounded_broadcast
from grantlens.plans.common import write_table
from grantlens.session import dataset_path, new_table_path
from grantlens.sources.csv_io import CSV_OPTIONS
from grantlens.sources.merge import table_exists
from grantlens.sources.profiles import parse_profile_documents, valid_new_user_profiles, valid_transfers
from grantlens.sources.tables import Tables, table_path

#: Tables that a model is fitted on.
TRAINING_TABLES = ("staff_accounts", "staff_roles", "role_perm_links", "extra_grants", "perm_catalog")
SAVED_MODELS_SCHEMA = "version string, num_trees int, seed long, path string, saved_at timestamp"

_MODELS: dict[tuple, md.PermissionRecommender] = {}
_LOCK = threading.Lock()


def _profiles(t: Tables) -> DataFrame:
    return md.split_train_test(acc.account_profiles(t.staff_accounts, t.staff_roles)).select(
        "user_id", *md.FEATURE_FIELDS, "in_test")


def _label_sets(t: Tables) -> DataFrame:
    held = g.held_labels(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    return g.label_sets(held)


def _vocabulary(t: Tables) -> list[str]:
    return g.vocabulary_list(g.label_vocabulary(t.staff_accounts, t.role_perm_links,
                                                t.extra_grants, t.perm_catalog))


def training_data_version(spark: SparkSession, base: str) -> str:
    """A text that changes with the files of the training tables: their names, sizes or times."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(base, name) for name in TRAINING_TABLES]))
    count, total = files.agg(F.count("path"), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


def saved_model_path(spark: SparkSession, base: str, num_trees: int = md.DEFAULT_TREES,
                     seed: int = md.DEFAULT_SEED) -> str | None:
    """Where the latest model fitted on the present tables of ``base`` is saved, if any is."""
    saved = dataset_path(spark, "saved_forests", base)
    if not table_exists(spark, saved):
        return None
    return (spark.read.schema(SAVED_MODELS_SCHEMA).parquet(saved)
            .where((F.col("version") == training_data_version(spark, base))
                   & (F.col("num_trees") == num_trees) & (F.col("seed") == seed))
            .agg(F.max_by("path", "saved_at")).first()[0])


def save_model(spark: SparkSession, base: str, num_trees: int = md.DEFAULT_TREES,
               seed: int = md.DEFAULT_SEED) -> md.PermissionRecommender:
    """Fit and save the recommender, unless the present tables have a saved one; return it."""
    version = training_data_version(spark, base)
    model = fitted_model(spark, base, num_trees, seed)
    if saved_model_path(spark, base, num_trees, seed) is None:
        path = new_table_path(spark, "permission_recommender")
        model.save(path)
        (spark.range(1).select(F.lit(version).alias("version"), F.lit(num_trees).alias("num_trees"),
                               F.lit(seed).cast("long").alias("seed"), F.lit(path).alias("path"),
                               F.current_timestamp().alias("saved_at"))
         .write.mode("append").parquet(dataset_path(spark, "saved_forests", base)))
    return model


def fitted_model(spark: SparkSession, base: str, num_trees: int = md.DEFAULT_TREES,
                 seed: int = md.DEFAULT_SEED) -> md.PermissionRecommender:
    """The recommender of the present tables of ``base``: loaded if saved, else fitted once."""
    key = (id(spark.sparkContext), base, training_data_version(spark, base), num_trees, seed)
    with _LOCK:
        if key not in _MODELS:
            saved = saved_model_path(spark, base, num_trees, seed)
            if saved:
                _MODELS[key] = md.PermissionRecommender.load(spark, saved)
            else:
                t = Tables(spark, base)
                train = _profiles(t).where(~F.col("in_test"))
                _MODELS[key] = md.fit_recommender(train, _label_sets(t), _vocabulary(t),
                                                  num_trees=num_trees, seed=seed)
        return _MODELS[key]


_TEST_SCORES: dict[tuple, DataFrame] = {}


def test_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the hold-out accounts, computed once per model and written."""
    key = (id(spark.sparkContext), base, training_data_version(spark, base))
    with _LOCK:
        cached = _TEST_SCORES.get(key)
    if cached is None:
        t = Tables(spark, base)
        cached = write_table(spark, fitted_model(spark, base).score(_test_profiles(t), "user_id"), "hold_out_scores")
        with _LOCK:
            _TEST_SCORES[key] = cached
    return cached


def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    """Repeatable hold-out split of accounts, about 20% test."""
    accounts = Tables(spark, base).staff_accounts.select("user_id").distinct()
    return md.split_train_test(accounts).select("user_id", "in_test")


SPLIT_TRAIN_TEST_SQL = """
SELECT DISTINCT user_id,
       (('0x' || substr(md5('42' || user_id), 1, 8))::UBIGINT % 100) < 20 AS in_test
FROM staff_accounts"""


def training_table(spark: SparkSession, base: str) -> DataFrame:
    """Eight features and the sorted held labels of each account."""
    t = Tables(spark, base)
    prof = acc.account_profiles(t.staff_accounts, t.staff_roles)
    return (prof.join(_label_sets(t), "user_id", "left")
            .select("user_id", "role", "department", "branch", "position", "employment_type",
                    "license", "seniority", "has_license_binary",
                    F.coalesce("labels", F.array().cast("array<string>")).alias("labels")))


TRAINING_TABLE_SQL = """
WITH held AS (
    SELECT a.user_id, l.permission_id FROM staff_accounts a JOIN role_perm_links l ON l.role_id = a.role_id
    UNION
    SELECT a.user_id, e.permission_id FROM staff_accounts a JOIN extra_grants e ON e.user_id = a.id),
label_sets AS (
    SELECT h.user_id, list_sort(list(DISTINCT c.resource_type || '_' || c.action)) AS labels
    FROM held h JOIN perm_catalog c ON c.id = h.permission_id
    WHERE c.resource_type IS NOT NULL AND c.action IS NOT NULL GROUP BY h.user_id),
flags AS (
    SELECT id, coalesce(lower(trim(has_license, E' \\t\\r\\n')) IN ('true', '1', 'yes'), false) AS licensed
    FROM staff_accounts)
SELECT a.user_id, r.name AS role, a.department, a.branch, coalesce(a.position, r.name) AS position,
       coalesce(a.employment_type, 'FullTime') AS employment_type,
       CASE WHEN f.licensed THEN 'Yes' ELSE 'No' END AS license, a.seniority,
       f.licensed::INTEGER AS has_license_binary, coalesce(s.labels, []) AS labels
FROM staff_accounts a JOIN flags f ON f.id = a.id LEFT JOIN staff_roles r ON r.id = a.role_id
LEFT JOIN label_sets s ON s.user_id = a.user_id"""


def encode_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One-hot encoded profiles of all accounts, long form, categories from training accounts."""
    t = Tables(spark, base)
    prof = _profiles(t)
    encoder = md.build_encoder().fit(prof.where(~F.col("in_test")))
    return md.encoded_long(encoder, prof, "user_id")


def train_permission_recommender(spark: SparkSession, base: str) -> DataFrame:
    """Fit one forest per label, save the model with its label list; report per label."""
    return spark.createDataFrame(save_model(spark, base).stats,
                                 "label string, n_train bigint, n_positive bigint, constant boolean")


def _test_profiles(t: Tables) -> DataFrame:
    return _profiles(t).where(F.col("in_test"))


def score_permissions(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every label for every hold-out account."""
    return test_scores(spark, base)


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Save the model, reload it in a new session, and score the hold-out with both."""
    t = Tables(spark, base)
    model = fitted_model(spark, base)
    path = new_table_path(spark, "permission_recommender")
    model.save(path)
    other = spark.newSession()
    reloaded = md.PermissionRecommender.load(other, path)
    test = _test_profiles(t)
    before = test_scores(spark, base).withColumnRenamed("confidence", "before")
    after = reloaded.score(test, "user_id").withColumnRenamed("confidence", "after")
    return before.join(after, ["user_id", "label"], "full_outer").select(
        "user_id", "label", "before", "after")


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importance of each encoded feature for each fitted label."""
    rows = fitted_model(spark, base).feature_importance()
    return spark.createDataFrame(rows, "label string, feature string, importance double")


def top_features(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten most important features of each fitted label."""
    imp = feature_importance(spark, base)
    w = Window.partitionBy("label").orderBy(F.desc("importance"), F.asc("feature"))
    return (imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("label", "rank", "feature", "importance"))


def evaluate_recommender(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out report: per label, micro/macro/weighted/samples averages, subset accuracy."""
    t = Tables(spark, base)
    model = fitted_model(spark, base)
    test = _test_profiles(t)
    scores = test_scores(spark, base)
    predicted = scores.where(F.col("confidence") > rc.PREDICT_THRESHOLD).select("user_id", "label")
    held = g.held_labels(t.staff_accounts, t.role_perm_links, t.extra_grants, t.perm_catalog)
    truth = held.join(test.select("user_id"), "user_id", "left_semi").where(
        F.col("label").isin(*model.labels))
    outcomes = write_table(spark, mx.pair_outcomes(truth, predicted), "prediction_outcomes")
    counts = mx.label_counts(outcomes, model.labels)
    per_label = mx.label_report(counts).withColumnRenamed("label", "scope")
    avgs = mx.average_metrics(counts, outcomes, test).withColumnRenamed("average", "scope")
    subset = mx.subset_accuracy(outcomes, test).select(
        F.lit("subset_accuracy").alias("scope"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.col("subset_accuracy").alias("f1"),
        F.lit(None).cast("long").alias("support"))
    return per_label.unionByName(avgs).unionByName(subset)


def export_holdout_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write hold-out features and aligned 0/1 labels as two headered CSV folders.

    Both files are written from one checkpointed, range-partitioned and
    sorted table, so part files with the same index hold the same accounts
    in the same order.
    """
    t = Tables(spark, base)
    labels = _vocabulary(t)
    test = _test_profiles(t).join(_label_sets(t), "user_id", "left").withColumn(
        "labels", F.coalesce("labels", F.array().cast("array<string>")))
    feature_cols = ["user_id", "role", "department", "branch", "position", "employment_type",
                    "license", "seniority", "has_license_binary"]
    wide = test.select(*feature_cols, F.size("labels").cast("int").alias("n_labels"), *[
        F.array_contains("labels", F.lit(lab)).cast("int").alias(lab) for lab in labels])
    ordered = wide.repartitionByRange("user_id").sortWithinPartitions("user_id").checkpoint()
    out = new_table_path(spark, "holdout")
    ordered.select(*feature_cols[1:]).write.options(**CSV_OPTIONS).csv(f"{out}/features")
    ordered.select(*labels).write.options(**CSV_OPTIONS).csv(f"{out}/labels")
    return ordered.select(*feature_cols, "n_labels")


def _quarantine_invalid(spark: SparkSession, requests: DataFrame, kind: str) -> None:
    parsed = parse_profile_documents(requests.where(F.col("kind") == kind))
    write_table(spark, parsed.where(~F.col("valid")).drop("both_valid"), f"quarantine_{kind}")


def recommend_new_users(spark: SparkSession, base: str) -> DataFrame:
    """Permissions scored at or above 0.6 for each valid new-hire profile."""
    t = Tables(spark, base)
    _quarantine_invalid(spark, t.profile_requests, "new_user")
    profiles = valid_new_user_profiles(t.profile_requests)
    scores = fitted_model(spark, base).score(profiles, "request_id")
    return rc.recommend(scores, g.permission_id_by_label(t.perm_catalog), ["request_id"],
                        score_col="confidence")


def recommend_job_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Permissions to add, remove and retain for each valid job transfer."""
    t = Tables(spark, base)
    _quarantine_invalid(spark, t.profile_requests, "job_transfer")
    sides = valid_transfers(t.profile_requests)
    scores = fitted_model(spark, base).score(sides, ["request_id", "side"])
    ids = g.permission_id_by_label(t.perm_catalog)
    # Written once, so that the forests are not applied anew for each side.
    recs = write_table(spark, rc.recommend(scores, ids, ["request_id", "side"], score_col="confidence"),
                       "transfer_recommendations")
    old = recs.where(F.col("side") == "old")
    new = recs.where(F.col("side") == "new")
    delta = rc.permission_delta(old, new)
    ids_b = ids.withColumnRenamed("label", "permission")
    delta = delta.join(bounded_broadcast(ids_b, g.MAX_CATALOG_ROWS), "permission", "left")
    return (rc.rank_permissions(delta, ["request_id", "change"])
            .select("request_id", "change", "permission", "permission_id", "confidence",
                    "strategy", "rank"))


def grant_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Labels that accounts hold without the recommender's advice, and the reverse.

    Uses the saved model if it fits the present tables, else fits and saves one.
    """
    t = Tables(spark, base)
    holders = _profiles(t).join(_label_sets(t), "user_id", "left")
    return rc.grant_drift(save_model(spark, base).score(holders, ["user_id", "labels"]))
