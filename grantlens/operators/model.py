"""The permission recommender: one binary random forest per permission label.

Profiles have seven categorical fields and a 0/1 licence flag.  The encoder
is an MLlib pipeline (StringIndexer with an unseen/null bucket, one-hot
encoding that drops exactly that bucket, vector assembly), fitted on the
training accounts.  The model keeps one forest per label, matched to labels by
name; a label that every or no training account holds is stored as a constant
and no forest is fitted for it.  Spark tasks grow and apply the trees, which
are rows of a table (see ``forests``): they never pass through the driver.

Training accounts that share an encoded profile are fitted as one row with
counts, and scoring applies the forests to distinct profiles only (profiles
repeat heavily) and joins the scores back by profile.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.expressions import hash_bucket
from grantlens.operators import forests as fo

#: Categorical profile fields, in feature order.
CATEGORY_FIELDS = ("role", "department", "branch", "position", "employment_type", "license",
                   "seniority")
#: Numeric profile field passed through unchanged.
NUMERIC_FIELD = "has_license_binary"
FEATURE_FIELDS = (*CATEGORY_FIELDS, NUMERIC_FIELD)
DEFAULT_SEED = 42
TEST_PERCENT = 20
DEFAULT_TREES = 100


def split_train_test(accounts: DataFrame, seed: int = DEFAULT_SEED,
                     test_percent: int = TEST_PERCENT) -> DataFrame:
    """Add ``in_test``: md5-bucket of seed||user_id below ``test_percent`` (of 100)."""
    return accounts.withColumn("in_test", hash_bucket(seed, "user_id") < test_percent)


def build_encoder() -> Pipeline:
    """Index each category (alphabetically; unseen and null go to one extra bucket),
    one-hot encode dropping exactly that extra bucket, and append the flag."""
    idx = [StringIndexer(inputCol=f, outputCol=f"__i_{f}", handleInvalid="keep",
                         stringOrderType="alphabetAsc") for f in CATEGORY_FIELDS]
    ohe = OneHotEncoder(inputCols=[f"__i_{f}" for f in CATEGORY_FIELDS],
                        outputCols=[f"__o_{f}" for f in CATEGORY_FIELDS], dropLast=True)
    asm = VectorAssembler(inputCols=[f"__o_{f}" for f in CATEGORY_FIELDS] + [NUMERIC_FIELD],
                          outputCol="features")
    return Pipeline(stages=[*idx, ohe, asm])


def encoder_feature_names(encoder: PipelineModel) -> list[str]:
    """Names of the encoded features: cat__<field>_<value> ..., num__has_license_binary."""
    names: list[str] = []
    indexers = encoder.stages[:len(CATEGORY_FIELDS)]
    for f, ind in zip(CATEGORY_FIELDS, indexers):
        names += [f"cat__{f}_{v}" for v in ind.labels]
    names.append(f"num__{NUMERIC_FIELD}")
    return names


def encode(encoder: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Profiles with a ``features`` vector column (helper columns dropped)."""
    out = encoder.transform(profiles.withColumn(NUMERIC_FIELD, F.col(NUMERIC_FIELD).cast("double")))
    return out.drop(*[f"__i_{f}" for f in CATEGORY_FIELDS], *[f"__o_{f}" for f in CATEGORY_FIELDS])


def encoded_long(encoder: PipelineModel, profiles: DataFrame, key: str) -> DataFrame:
    """Active encoded features in long form: (key, feature, value).

    Category features appear with value 1.0 when the field has a known value;
    the licence flag is always present.
    """
    names = F.array(*[F.lit(n) for n in encoder_feature_names(encoder)])
    enc = encode(encoder, profiles).select(key, vector_to_array("features").alias("v"))
    last = len(encoder_feature_names(encoder)) - 1
    return (enc.select(key, F.posexplode("v").alias("i", "value"))
            .where((F.col("value") != 0) | (F.col("i") == last))
            .select(key, names[F.col("i")].alias("feature"), "value"))


def profile_codes(encoder: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Profiles with the numbers of their encoded features, one column (``CODES``) for each field."""
    indexers = encoder.stages[:len(CATEGORY_FIELDS)]
    features = sum(len(i.labels) for i in indexers) + 1
    out, first = PipelineModel(indexers).transform(profiles), 0
    for field_name, indexer, code in zip(CATEGORY_FIELDS, indexers, fo.CODES):
        index = F.col(f"__i_{field_name}")
        out = out.withColumn(code, F.when(index < len(indexer.labels), index + first).otherwise(features).cast("int"))
        first += len(indexer.labels)
    flag = F.when(F.col(NUMERIC_FIELD) != 0, features - 1).otherwise(features)
    return out.withColumn(fo.CODES[-1], flag.cast("int")).drop(*[f"__i_{f}" for f in CATEGORY_FIELDS])


@dataclass
class PermissionRecommender:
    """Encoder, per-label forests and constants, matched by label name."""

    encoder: PipelineModel
    labels: list[str]
    #: The forests' nodes; ``forests`` says which forest of the table is a label's.
    nodes: DataFrame
    num_trees: int = DEFAULT_TREES
    forests: dict[str, int] = field(default_factory=dict)
    constants: dict[str, float] = field(default_factory=dict)
    stats: list[tuple[str, int, int, bool]] = field(default_factory=list)

    # -- persistence ---------------------------------------------------------
    def save(self, path: str) -> None:
        """Save encoder, forests and the label manifest under one folder."""
        self.encoder.write().overwrite().save(f"{path}/encoder")
        self.nodes.write.mode("overwrite").parquet(f"{path}/forests")
        counts = {lab: [n, positive] for lab, n, positive, _ in self.stats}
        entries = [json.dumps({"label": lab, "constant": self.constants.get(lab), "forest": self.forests.get(lab),
                               "trees": self.num_trees, "counts": counts.get(lab)}) for lab in self.labels]
        self.nodes.sparkSession.createDataFrame([(e,) for e in entries], "entry string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermissionRecommender":
        encoder = PipelineModel.load(f"{path}/encoder")
        # The manifest is bounded metadata: one small line per label.
        entries = [json.loads(r["value"]) for r in spark.read.text(f"{path}/labels").collect()]
        entries.sort(key=lambda e: e["label"].encode("utf-8"))
        model = cls(encoder=encoder, labels=[e["label"] for e in entries],
                    nodes=spark.read.schema(fo.NODE_SCHEMA).parquet(f"{path}/forests"))
        for e in entries:
            model.num_trees = e["trees"]
            if e["forest"] is None:
                model.constants[e["label"]] = float(e["constant"])
            else:
                model.forests[e["label"]] = e["forest"]
            if e["counts"]:
                model.stats.append((e["label"], *e["counts"], e["forest"] is None))
        return model

    # -- scoring -------------------------------------------------------------
    def score(self, profiles: DataFrame, key: str | list[str]) -> DataFrame:
        """(key..., label, confidence) for every profile row and every label."""
        keys = [key] if isinstance(key, str) else list(key)
        coded = profile_codes(self.encoder, profiles).select(*keys, *fo.CODES)
        distinct = coded.select(*fo.CODES).distinct().checkpoint()
        result = F.struct("label", "confidence").alias("result")
        constants = distinct.select(*fo.CODES, F.explode(F.array(*[
            F.struct(F.lit(lab).alias("label"), F.lit(value).alias("confidence"))
            for lab, value in self.constants.items()]).cast("array<struct<label:string,confidence:double>>")).alias("result"))
        results = constants
        if self.forests:
            names = F.create_map(*[F.lit(x) for lab, i in self.forests.items() for x in (i, lab)])
            voted = fo.apply_forests(self.nodes, distinct, distinct.count(), list(self.forests.values()), self.num_trees)
            results = constants.unionByName(voted.withColumn("label", names[F.col("forest")]).select(*fo.CODES, result))
        # One row per distinct profile carries all its results, so that the join stays as small as the profiles.
        per_profile = results.groupBy(*fo.CODES).agg(F.collect_list("result").alias("results"))
        return (coded.join(per_profile, list(fo.CODES)).select(*keys, F.explode("results").alias("result"))
                .select(*keys, "result.label", "result.confidence"))

    def feature_importance(self) -> list[tuple[str, str, float]]:
        """(label, feature, importance) for every fitted label and encoded feature."""
        found = {(r["forest"], r["feature"]): r["importance"] for r in fo.importances(self.nodes).collect()}
        names = encoder_feature_names(self.encoder)
        return [(lab, name, found.get((self.forests[lab], i), 0.0))
                for lab in self.labels if lab in self.forests for i, name in enumerate(names)]


def fit_recommender(train_profiles: DataFrame, label_sets: DataFrame, labels: list[str],
                    num_trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED, parallelism: int = 4,
                    max_profiles: int = fo.MAX_PROFILES) -> PermissionRecommender:
    """Fit the encoder and one forest per non-constant label on the training profiles.

    Training accounts are first counted by profile and label set, so that later
    steps read one row for each of these instead of one per account.  Where there
    are more than ``max_profiles`` distinct profiles, ``parallelism`` forests grow at a time.
    """
    counted = (train_profiles.join(label_sets, "user_id", "left")
               .withColumn("labels", F.coalesce("labels", F.array().cast("array<string>")))
               .groupBy(*FEATURE_FIELDS, "labels").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    encoder = build_encoder().fit(counted.withColumn(NUMERIC_FIELD, F.col(NUMERIC_FIELD).cast("double")))
    holders = [F.sum(F.when(F.array_contains("labels", F.lit(lab)), F.col("n")).otherwise(0)) for lab in labels]
    grouped = (profile_codes(encoder, counted).groupBy(*fo.CODES)
               .agg(F.sum("n").alias("n"), F.array(*holders).cast("array<long>").alias("held")).checkpoint())
    sums = grouped.agg(F.count("n"), F.sum("n"), *[F.sum(F.col("held")[i]) for i in range(len(labels))]).first()
    n_profiles, n, positives = sums[0], int(sums[1] or 0), [int(k or 0) for k in sums[2:]]
    forests, constants, stats = {}, {}, []
    for i, (lab, pos) in enumerate(zip(labels, positives)):
        constant = pos == 0 or pos == n
        stats.append((lab, n, pos, constant))
        if constant:
            constants[lab] = 1.0 if (pos == n and n > 0) else 0.0
        else:
            forests[lab] = i
    nodes = fo.grow_forests(grouped, n_profiles, list(forests.values()), len(encoder_feature_names(encoder)),
                            num_trees, seed, parallelism, max_profiles)
    return PermissionRecommender(encoder, list(labels), nodes, num_trees, forests, constants, stats)
