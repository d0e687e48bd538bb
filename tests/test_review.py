"""Recommendations, transfer deltas, metrics and role mining on small built inputs."""

from grantlens.operators import metrics as mx
from grantlens.operators import recommend as rc
from grantlens.operators.mining import mine_roles


def test_threshold_before_rounding_and_ties(spark):
    scores = spark.createDataFrame(
        [("u", "a", 0.6), ("u", "b", 0.599), ("u", "c", 0.5), ("u", "d", 0.625), ("u", "e", 0.995)],
        "user_id string, label string, score double")
    ids = spark.createDataFrame([("a", 1), ("d", 4), ("d", 5)], "label string, permission_id long")
    ids = ids.groupBy("label").min("permission_id").withColumnRenamed("min(permission_id)", "permission_id")
    recs = {r["permission"]: r for r in rc.recommend(scores, ids, ["user_id"]).collect()}
    assert set(recs) == {"a", "d", "e"}
    assert recs["d"]["confidence"] == 0.62 and recs["d"]["permission_id"] == 4
    assert recs["e"]["permission_id"] is None
    predicted = {r["label"]: r["predicted"] for r in rc.predict_labels(scores).collect()}
    assert predicted["c"] == 0 and predicted["a"] == 1
    ranked = rc.rank_permissions(rc.recommend(scores, ids, ["user_id"]), ["user_id"])
    assert [r["permission"] for r in ranked.orderBy("rank").collect()] == ["e", "d", "a"]


def test_permission_delta_partitions_the_union(spark):
    old = spark.createDataFrame([(1, "a", 0.9), (1, "b", 0.8)], "request_id long, permission string, confidence double")
    new = spark.createDataFrame([(1, "b", 0.7), (1, "c", 0.95)], "request_id long, permission string, confidence double")
    d = {r["permission"]: r for r in rc.permission_delta(old, new).collect()}
    assert {k: v["change"] for k, v in d.items()} == {"a": "removed", "b": "retained", "c": "added"}
    assert d["a"]["confidence"] == 0.9 and d["b"]["confidence"] == 0.7
    assert d["a"]["strategy"] == "revoke or downgrade"


def test_role_transfer_delta_doctor_to_hr(spark):
    role_labels = spark.createDataFrame(
        [("Doctor", f"d{i}") for i in range(22)] + [("HR", f"h{i}") for i in range(10)],
        "role string, label string")
    transfers = spark.createDataFrame([(1, "Doctor", "HR"), (2, "Doctor", "Pilot")],
                                      "request_id long, old_role string, new_role string")
    rows = rc.role_transfer_delta(transfers, role_labels).collect()
    by = {}
    for r in rows:
        by.setdefault(r["request_id"], []).append(r["change"])
    assert sorted(by[1]).count("added") == 10 and by[1].count("removed") == 22
    assert "retained" not in by[1] and set(by[2]) == {"removed"}


def test_metrics_match_brute_force(spark):
    truth = [("u1", "a"), ("u1", "b"), ("u2", "a"), ("u3", "c")]
    pred = [("u1", "a"), ("u2", "a"), ("u2", "b"), ("u4", "a")]
    labels = ["a", "b", "c"]
    accounts = ["u1", "u2", "u3", "u4", "u5"]
    t = spark.createDataFrame(truth, "user_id string, label string")
    p = spark.createDataFrame(pred, "user_id string, label string")
    acc = spark.createDataFrame([(a,) for a in accounts], "user_id string")
    out = mx.pair_outcomes(t, p)
    counts = mx.label_counts(out, labels)
    report = {r["label"]: r for r in mx.label_report(counts).collect()}

    def prf(tp, fp, fn):
        pr = tp / (tp + fp) if tp + fp else 0.0
        rc_ = tp / (tp + fn) if tp + fn else 0.0
        return pr, rc_, (2 * pr * rc_ / (pr + rc_) if pr + rc_ else 0.0)

    T, P = set(truth), set(pred)
    for lab in labels:
        tp = len({x for x in T & P if x[1] == lab})
        fp = len({x for x in P - T if x[1] == lab})
        fn = len({x for x in T - P if x[1] == lab})
        got = (report[lab]["precision"], report[lab]["recall"], report[lab]["f1"])
        assert all(abs(a - b) < 1e-12 for a, b in zip(got, prf(tp, fp, fn)))
    avgs = {r["average"]: r for r in mx.average_metrics(counts, out, acc).collect()}
    samples = [prf(len({x for x in T & P if x[0] == u}), len({x for x in P - T if x[0] == u}),
                   len({x for x in T - P if x[0] == u})) for u in accounts]
    assert abs(avgs["samples"]["f1"] - sum(s[2] for s in samples) / len(accounts)) < 1e-12
    micro = prf(len(T & P), len(P - T), len(T - P))
    assert abs(avgs["micro"]["f1"] - micro[2]) < 1e-12
    sub = mx.subset_accuracy(out, acc).first()
    assert sub["accounts"] == 5 and sub["exact"] == 1  # only u5 (nothing true, nothing predicted)


def test_role_mining_recovers_groups(spark):
    held = []
    for i in range(30):
        held += [(f"a{i}", x) for x in ("r1", "r2", "r3")]
    for i in range(20):
        held += [(f"b{i}", x) for x in ("s1", "s2")]
    held += [("a0", "extra"), ("b0", "r1")]
    df = spark.createDataFrame(held, "user_id string, label string")
    out = {r["user_id"]: r for r in mine_roles(df, k=2).collect()}
    assert len({out[f"a{i}"]["candidate"] for i in range(30)}) == 1
    assert len({out[f"b{i}"]["candidate"] for i in range(20)}) == 1
    assert out["a1"]["candidate"] != out["b1"]["candidate"]
    assert out["a1"]["labels"] == ["r1", "r2", "r3"]


def test_role_mining_keeps_accounts_unlike_any_role(spark):
    held = spark.createDataFrame([(f"u{i}", "common") for i in range(5)] + [("odd", "rare")],
                                 "user_id string, label string")
    rows = {r.user_id: r for r in mine_roles(held, k=1).collect()}
    assert len(rows) == 6 and rows["odd"].candidate is None and rows["odd"].similarity == 0
