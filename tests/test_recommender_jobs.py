"""What the recommender's jobs make of whole tables before a model is fitted."""

import csv
import glob

import pytest

from grantlens.operators import model as md
from grantlens.plans import model_jobs
from grantlens.sources.tables import Tables
from tests.helpers import duck

FEATURES = ["role", "department", "branch", "position", "employment_type", "license", "seniority"]


@pytest.fixture(scope="module")
def expected(small_dir):
    """Every account's features and labels, computed by DuckDB."""
    cursor = duck(small_dir).execute(model_jobs.TRAINING_TABLE_SQL)
    names = [c[0] for c in cursor.description]
    return [dict(zip(names, row, strict=True)) for row in cursor.fetchall()]


@pytest.fixture(scope="module")
def held_out(spark, small_dir):
    return {r["user_id"] for r in model_jobs.split_train_test(spark, small_dir).where("in_test").collect()}


def test_encoded_profiles(spark, small_dir, expected, held_out):
    seen = {(f, a[f]) for a in expected if a["user_id"] not in held_out for f in FEATURES}
    want = {(a["user_id"], f"cat__{f}_{a[f]}") for a in expected for f in FEATURES
            if a[f] is not None and (f, a[f]) in seen}
    want |= {(a["user_id"], "num__has_license_binary") for a in expected}
    rows = model_jobs.encode_profiles(spark, small_dir).collect()
    assert {(r["user_id"], r["feature"]) for r in rows} == want and len(rows) == len(want)


def test_exported_hold_out_files_are_aligned(spark, small_dir, expected, held_out, scratch, monkeypatch):
    monkeypatch.setattr(model_jobs, "new_table_path", lambda *_: f"{scratch}/holdout")
    returned = model_jobs.export_holdout_csv(spark, small_dir).collect()
    assert {r["user_id"] for r in returned} == held_out and len(returned) == len(held_out)

    def rows(name):
        found = []
        for path in sorted(glob.glob(f"{scratch}/holdout/{name}/part-*.csv")):
            with open(path, newline="", encoding="utf-8") as lines:
                found += csv.DictReader(lines)
        return found

    columns = [f for f in model_jobs.training_table(spark, small_dir).columns if f not in ("user_id", "labels")]
    written = sorted((*(features[c] for c in columns), *sorted(k for k, v in labels.items() if v == "1"))
                     for features, labels in zip(rows("features"), rows("labels"), strict=True))
    assert written == sorted((*("" if a[c] is None else str(a[c]) for c in columns), *a["labels"])
                             for a in expected if a["user_id"] in held_out)


def test_split_is_that_of_the_model(spark, small_dir, held_out):
    accounts = Tables(spark, small_dir).staff_accounts.select("user_id")
    assert held_out == {r["user_id"] for r in md.split_train_test(accounts).where("in_test").collect()}
