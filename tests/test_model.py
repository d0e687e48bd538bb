"""The per-label forest recommender on a small built profile table.

Forests here have few trees so the test stays quick; the checks are about
the wrapper: label matching by name, constants, persistence and encoding.
"""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grantlens.operators import model as md
from grantlens.plans import model_jobs

ROLE_LABELS = {"Doctor": ["MR_read", "RX_create"], "Clerk": ["INV_read"]}


@pytest.fixture(scope="module")
def data(spark):
    rows, held = [], []
    for i in range(120):
        role = "Doctor" if i % 2 else "Clerk"
        uid = f"U{i:04d}"
        rows.append((uid, role, f"D{i % 3}", "B1", role, "FullTime", "Yes" if i % 2 else "No",
                     "Mid", i % 2))
        held += [(uid, lab) for lab in ROLE_LABELS[role]] + [(uid, "ALL_read")]
    profiles = spark.createDataFrame(
        rows, "user_id string, role string, department string, branch string, position string, "
              "employment_type string, license string, seniority string, has_license_binary int")
    sets = (spark.createDataFrame(held, "user_id string, label string")
            .groupBy("user_id").agg(F.array_sort(F.collect_set("label")).alias("labels")))
    labels = sorted(["MR_read", "RX_create", "INV_read", "ALL_read", "NONE_read"])
    return profiles, sets, labels


@pytest.fixture(scope="module")
def fitted(data):
    profiles, sets, labels = data
    return md.fit_recommender(profiles, sets, labels, num_trees=5, parallelism=4)


def test_constants_and_scores(spark, data, fitted):
    profiles, _, labels = data
    assert fitted.constants == {"ALL_read": 1.0, "NONE_read": 0.0}
    assert set(fitted.forests) == {"MR_read", "RX_create", "INV_read"}
    scores = fitted.score(profiles, "user_id")
    assert scores.count() == profiles.count() * len(labels)
    assert scores.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    by_role = (scores.join(profiles.select("user_id", "role"), "user_id")
               .where(F.col("confidence") > 0.5).groupBy("role")
               .agg(F.array_sort(F.collect_set("label")).alias("l")).collect())
    assert {r["role"]: r["l"] for r in by_role} == {
        "Doctor": ["ALL_read", "MR_read", "RX_create"], "Clerk": ["ALL_read", "INV_read"]}


def test_round_trip_scores_identically(spark, data, fitted, scratch):
    profiles, _, _ = data
    fitted.save(f"{scratch}/model")
    again = md.PermissionRecommender.load(spark.newSession(), f"{scratch}/model")
    assert again.labels == fitted.labels and again.constants == fitted.constants
    assert again.stats == fitted.stats
    a = fitted.score(profiles, "user_id").withColumnRenamed("confidence", "a")
    b = again.score(profiles, "user_id").withColumnRenamed("confidence", "b")
    j = a.join(b, ["user_id", "label"], "full_outer")
    assert j.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_importances_sum_to_one(fitted):
    per_label = {}
    for lab, feature, imp in fitted.feature_importance():
        assert imp >= 0
        assert feature.startswith("cat__") or feature == "num__has_license_binary"
        per_label[lab] = per_label.get(lab, 0.0) + imp
    assert per_label and all(abs(v - 1.0) < 1e-6 for v in per_label.values())


def test_unseen_and_null_values_encode_to_nothing(spark, data, fitted):
    odd = spark.createDataFrame(
        [("X1", "Pilot", None, "B1", None, "FullTime", "No", "Mid", 0)],
        "user_id string, role string, department string, branch string, position string, "
        "employment_type string, license string, seniority string, has_license_binary int")
    feats = {r["feature"] for r in md.encoded_long(fitted.encoder, odd, "user_id").collect()}
    assert feats == {"cat__branch_B1", "cat__employment_type_FullTime", "cat__license_No",
                     "cat__seniority_Mid", "num__has_license_binary"}
    assert fitted.score(odd, "user_id").count() == len(fitted.labels)


def test_split_is_repeatable(spark, data):
    profiles, _, _ = data
    a = md.split_train_test(profiles).select("user_id", "in_test")
    b = md.split_train_test(profiles.repartition(7)).select("user_id", "in_test")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("in_test").count() / a.count()
    assert 0.05 < share < 0.4


def test_saved_model_is_found_until_the_tables_change(spark, odd_dir, scratch, data, fitted, monkeypatch):
    for name in model_jobs.TRAINING_TABLES:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    fits = []
    monkeypatch.setattr(md, "fit_recommender", lambda *a, **k: fits.append(k) or fitted)
    monkeypatch.setattr(model_jobs, "_MODELS", {})
    assert model_jobs.saved_model_path(spark, scratch) is None
    model_jobs.save_model(spark, scratch)
    assert model_jobs.saved_model_path(spark, scratch)

    model_jobs._MODELS.clear()
    again = model_jobs.fitted_model(spark, scratch)
    assert again is not fitted and again.labels == fitted.labels and len(fits) == 1

    grants = f"{scratch}/extra_grants.parquet"
    spark.createDataFrame([(1, 1)], "user_id long, permission_id long").write.mode("append").parquet(grants)
    assert model_jobs.saved_model_path(spark, scratch) is None
    model_jobs.fitted_model(spark, scratch)
    assert len(fits) == 2


def test_large_tables_split_the_tops_of_trees_first(spark, data, fitted):
    profiles, sets, labels = data
    large = md.fit_recommender(profiles, sets, labels, num_trees=5, max_profiles=3)
    assert large.nodes.select(F.shiftright("node", 32).alias("branch")).distinct().count() > 1
    sizes = [m.nodes.where("feature < 0").groupBy("forest", "tree").count().count() for m in (large, fitted)]
    assert sizes == [15, 15]
    # Every inner node's children are in the table.
    inner = large.nodes.where("feature >= 0")
    children = inner.select("forest", "tree", F.explode(F.array("no", "yes")).alias("node"))
    assert children.join(large.nodes, ["forest", "tree", "node"], "left_anti").isEmpty()
    picked = [sorted(tuple(r) for r in m.score(profiles, "user_id").where("confidence > 0.5").select("user_id", "label").collect())
              for m in (large, fitted)]
    assert picked[0] == picked[1]


FIT_AND_SAVE = """
import random, sys
from pyspark.sql import functions as F
from grantlens.operators import model as md
from grantlens.session import build_session
out = sys.argv[1]
spark = build_session("local[4]", shuffle_partitions=4, **{
    "spark.checkpoint.dir": f"{out}/kept", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"{out}/events",
    "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"})
# Made-up accounts whose label is chance, so that trees grow large.
draw = random.Random(1)
rows = [(f"U{i}", *[f"{f}{draw.randrange(6)}" for f in md.CATEGORY_FIELDS], i % 2, ["A_read"] * draw.randrange(2))
        for i in range(3000)]
accounts = spark.createDataFrame(rows, "user_id string, " + ", ".join(f"{f} string" for f in md.CATEGORY_FIELDS)
                                 + ", has_license_binary int, labels array<string>")
model = md.fit_recommender(accounts.drop("labels"), accounts.select("user_id", "labels"), ["A_read"], num_trees=40)
model.save(f"{out}/model")
md.PermissionRecommender.load(spark, f"{out}/model").score(accounts, "user_id").write.parquet(f"{out}/scores")
spark.stop()
"""


def test_trees_do_not_pass_through_the_driver(scratch):
    Path(scratch, "events").mkdir()
    subprocess.run([sys.executable, "-c", FIT_AND_SAVE, scratch], check=True, cwd=Path(__file__).parents[1])
    events = [json.loads(line) for log in Path(scratch, "events").iterdir() for line in log.open()]
    sent = sum(e["Task Metrics"]["Result Size"] for e in events if e["Event"] == "SparkListenerTaskEnd")
    assert sent < 1_000_000
