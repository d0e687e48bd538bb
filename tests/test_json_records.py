"""Findings as JSON records: non-finite numbers become null, nulls are kept."""

import json

from grantlens.sources.json_records import to_json_records


def test_non_finite_numbers_become_null(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, float("inf"), "x"), (3, 1.5, "y"),
                                (4, float("-inf"), None)], "id long, v double, s string")
    docs = {r["id"]: json.loads(r["json"]) for r in to_json_records(df, key="id").collect()}
    assert docs[1] == {"id": 1, "v": None, "s": None}
    assert docs[2]["v"] is None and docs[3]["v"] == 1.5 and docs[4]["v"] is None
