"""Quality of the recommender's jobs on the small tables, with one fitted model for all."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from grantlens.operators import grants as g
from grantlens.operators import recommend as rc
from grantlens.operators.accounts import users_with_role
from grantlens.operators.model import CATEGORY_FIELDS
from grantlens.plans import model_jobs
from grantlens.sources.profiles import valid_new_user_profiles, valid_transfers
from grantlens.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    model_jobs.train_permission_recommender(spark, small_dir)
    return Tables(spark, small_dir)


@pytest.fixture(scope="module")
def role_labels(tables):
    labels = defaultdict(set)
    for r in g.role_label_sets(tables.staff_roles, tables.role_perm_links, tables.perm_catalog).collect():
        labels[r.role].add(r.label)
    return labels


@pytest.fixture(scope="module")
def seen(tables):
    """Whether training had the profile's values, and its role and licence together at least five times.

    A forest can't tell what, say, a licensed cashier should hold if no cashier has a licence.
    """
    trained = model_jobs._profiles(tables).where("not in_test")
    domains = trained.agg(*[F.collect_set(name).alias(name) for name in CATEGORY_FIELDS]).first()
    pairs = {tuple(r) for r in trained.groupBy("role", "has_license_binary").count().where("count >= 5").drop("count").collect()}
    return lambda profile: (profile.role, profile.has_license_binary) in pairs and all(
        profile[name] in domains[name] for name in CATEGORY_FIELDS if name != "license")


def test_hold_out_report(spark, small_dir, tables):
    report = {r.scope: r for r in model_jobs.evaluate_recommender(spark, small_dir).collect()}
    assert report["micro"].f1 >= 0.9 and report["subset_accuracy"].f1 > 0.5


def test_new_hires_get_what_their_role_holds(spark, small_dir, tables, role_labels, seen):
    got = defaultdict(set)
    for r in model_jobs.recommend_new_users(spark, small_dir).collect():
        assert r.confidence >= 0.6
        got[r.request_id].add(r.permission)
    roles = {r.request_id: r.role for r in valid_new_user_profiles(tables.profile_requests).collect() if seen(r)}
    known = [i for i, role in roles.items() if role in role_labels]
    exact = sum(got[i] == role_labels[roles[i]] for i in known)
    assert len(known) > 10 and exact >= 0.9 * len(known)


def test_transfers_swap_role_labels(spark, small_dir, tables, role_labels, seen):
    changes = defaultdict(lambda: defaultdict(set))
    for r in model_jobs.recommend_job_transfers(spark, small_dir).collect():
        changes[r.request_id][r.change].add(r.permission)
    sides = defaultdict(dict)
    for r in valid_transfers(tables.profile_requests).collect():
        sides[r.request_id][r.side] = role_labels.get(r.role) if seen(r) else None
    known = {i: (s["old"], s["new"]) for i, s in sides.items() if s["old"] and s["new"]}
    exact = sum(changes[i]["added"] == new - old and changes[i]["removed"] == old - new
                and changes[i]["retained"] == old & new for i, (old, new) in known.items())
    assert known and exact >= 0.9 * len(known)


def test_doctor_moving_to_hr(spark, tables, small_dir, role_labels):
    """A doctor's and an HR officer's profile, made up from the most common values of their roles."""
    profiles = model_jobs._profiles(tables).where(F.col("role").isin("Doctor", "HR"))
    common = profiles.groupBy("role").agg(*[F.mode(name).alias(name) for name in (
        "department", "branch", "position", "employment_type", "license", "seniority", "has_license_binary")])
    picked = defaultdict(set)
    for r in model_jobs.fitted_model(spark, small_dir).score(common, "role").where("confidence >= 0.6").collect():
        picked[r.role].add(r.label)
    assert picked == {role: role_labels[role] for role in ("Doctor", "HR")}
    assert not picked["Doctor"] & picked["HR"]


def test_top_features_are_the_most_important(spark, small_dir, tables):
    by_label = defaultdict(list)
    for r in model_jobs.feature_importance(spark, small_dir).collect():
        by_label[r.label].append((-r.importance, r.feature))
    want = {(label, i, feature, -weight) for label, rows in by_label.items()
            for i, (weight, feature) in enumerate(sorted(rows)[:10], 1)}
    assert {tuple(r) for r in model_jobs.top_features(spark, small_dir).collect()} == want


def test_grant_drift(spark, small_dir, tables):
    drift = {(r.user_id, r.label): r for r in model_jobs.grant_drift_report(spark, small_dir).collect()}
    held = {tuple(r) for r in g.held_labels(tables.staff_accounts, tables.role_perm_links, tables.extra_grants,
                                            tables.perm_catalog).collect()}
    assert all(((k in held), r.change) in ((True, "surplus"), (False, "missing")) for k, r in drift.items())
    assert all(r.confidence <= 0.6 if r.change == "surplus" else r.confidence >= 0.6 for r in drift.values())

    by_role = {tuple(r) for r in users_with_role(tables.staff_accounts, tables.staff_roles).join(
        g.role_label_sets(tables.staff_roles, tables.role_perm_links, tables.perm_catalog), "role")
        .select("user_id", "label").collect()}
    test = {r.user_id for r in model_jobs.split_train_test(spark, small_dir).where("in_test").collect()}
    single = {k for k in held - by_role if k[0] in test}
    assert len(by_role & drift.keys()) <= 0.05 * len(by_role)
    assert len(single & drift.keys()) >= 0.8 * len(single)
    assert sum(r.change == "missing" for r in drift.values()) <= 0.05 * len(held)


def test_drift_is_judged_row_by_row(spark, capsys):
    scores = spark.createDataFrame([
        ("a", ["x", "y"], "x", 0.9), ("a", ["x", "y"], "y", 0.2), ("a", ["x", "y"], "z", 0.6),
        ("b", None, "x", 0.7), ("b", None, "x", 0.7), ("b", None, "y", 0.1), (None, None, "z", 0.8),
    ], "user_id string, labels array<string>, label string, confidence double")
    drift = rc.grant_drift(scores)
    assert sorted(map(tuple, drift.collect()), key=str) == sorted([
        ("a", "y", "surplus", 0.2), ("a", "z", "missing", 0.6), ("b", "x", "missing", 0.7),
        (None, "z", "missing", 0.8)], key=str)
    drift.explain()
    assert "Join" not in capsys.readouterr().out
