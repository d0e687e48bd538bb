"""The salted fallback of lookup joins gives the same rows as the broadcast path."""

from grantlens.operators.lookup import lookup_join


def test_salted_join_equals_broadcast(spark):
    big = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(600)] + [(999, None)],
        "id long, key string")
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3), (None, 4)],
                                  "key string, v int")
    for how in ["left", "inner", "left_semi", "left_anti"]:
        for null_safe in [False, True]:
            a = lookup_join(big, small, ["key"], how=how, null_safe=null_safe)
            b = lookup_join(big, small, ["key"], how=how, null_safe=null_safe, max_rows=0, salts=8)
            assert sorted(a.collect()) == sorted(b.collect()), (how, null_safe)
