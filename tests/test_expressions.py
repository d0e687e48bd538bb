"""Column helpers on hand-written edge rows."""

import hashlib

from pyspark.sql import functions as F

from grantlens.functions import expressions as ex


def test_license_flag_truthy_set(spark):
    values = [" YES ", "true", "1", "\tTrue\r\n", "Yes", "1.0", "y", "t", "n/a", "", None, "no", " 0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(ex.license_flag("v")).collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0]


def test_off_hours_bounds(spark):
    df = spark.createDataFrame([(7,), (8,), (18,), (19,), (None,)], "h int")
    assert [r[0] for r in df.select(ex.off_hours("h")).collect()] == [True, False, False, True, True]


def test_failed_and_succeeded_ignore_null(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "a boolean")
    rows = df.select(ex.failed("a"), ex.succeeded("a")).collect()
    assert [tuple(r) for r in rows] == [(False, True), (True, False), (False, False)]


def test_label_null_when_part_missing(spark):
    df = spark.createDataFrame([("A", "read"), (None, "read"), ("A", None)], "r string, a string")
    assert [r[0] for r in df.select(ex.label("r", "a")).collect()] == ["A_read", None, None]


def test_round_half_even_matches_numpy_rint(spark):
    import numpy as np
    values = [i / 1000 for i in range(0, 1001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(ex.round_half_even("x")).collect()]
    assert got == [float(np.rint(v * 100) / 100) for v in values]


def test_digits_number(spark):
    df = spark.createDataFrame([("U0012",), ("P-00-7",), ("none",), (None,)], "v string")
    assert [r[0] for r in df.select(ex.digits_number("v")).collect()] == [12, 7, None, None]


def test_hash_bucket_is_md5_prefix(spark):
    ids = ["U0001", "U0002", "U1234", "x"]
    df = spark.createDataFrame([(i,) for i in ids], "u string")
    got = [r[0] for r in df.select(ex.hash_bucket(42, "u")).collect()]
    want = [int(hashlib.md5(f"42{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_whole_seconds_rounds_down(spark):
    df = spark.createDataFrame([("2025-01-01 00:00:00.9", "2025-01-01 01:00:01.5")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(ex.whole_seconds_between("a", "b")).first()[0] == 3600
