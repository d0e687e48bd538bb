"""Secrets in every version of every text, each distinct text scanned once.

Texts are addressed by their content, so a text that stands under many paths or
in many versions is one blob.  A lasting ledger notes which blobs were scanned by which
version of which rule.  A scan reads only pairs that the ledger lacks, and the
findings are joined back to every path that holds the blob.  Everything runs as
Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.sources.merge import table_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Raise ``version`` with every change, so that texts are scanned anew.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


#: Assigned passwords, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
#: Further forms: private keys, tokens of code hosts, signed web tokens, addresses that hold a password.
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("host_token", "(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
    Rule("address", r"://[^\s:/@]{1,100}:[^\s:/@]{1,100}@"),
)

_LEDGER = "blob string, rules array<string>, spans array<struct<rule:string,start:bigint,stop:bigint>>"


def _matches(rule: Rule) -> Column:
    """All matches of a rule in ``text``: the gap before each, its length and that of its group."""
    pattern = F.lit(rule.pattern)
    lengths = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: F.length(m))
    groups = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda m: F.length(m))
    gaps = F.transform(F.split("text", rule.pattern, -1), lambda gap: F.length(gap))
    found = F.zip_with(F.slice(gaps, 1, F.size(lengths)), F.arrays_zip(
        lengths.alias("length"), (groups if rule.group else lengths).alias("group")),
        lambda gap, m: F.struct(gap.alias("gap"), m["length"].alias("length"), m["group"].alias("group")))
    return F.when(F.array_contains("open", rule.key) & F.col("text").rlike(rule.pattern),
                  F.struct(F.lit(rule.key).alias("rule"), F.lit(rule.least).alias("least"), found.alias("found")))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of blobs (blob, text, open), where ``open`` lists the rules still to apply."""
    hits = (blobs.select("blob", "open", F.explode_outer(F.array_compact(F.array(*map(_matches, rules)))).alias("hit"))
            .select("blob", "open", "hit.rule", "hit.least", F.posexplode_outer("hit.found").alias("place", "m")))
    # A match ends where all gaps and matches up to it end.
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("m.gap") + F.col("m.length")).over(so_far)
    return (hits.withColumn("stop", stop).groupBy("blob").agg(
        F.first("open").alias("rules"),
        F.collect_list(F.when(F.col("m.group") >= F.col("least"), F.struct(
            "rule", (F.col("stop") - F.col("m.length")).alias("start"), "stop"))).alias("spans")))


def find_secrets(spark: SparkSession, versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every row of ``versions``, with what is new written to the ledger.

    ``ledger`` is the path of a table that this function makes and extends; it
    may serve any number of tables.  Returns one row per input row: the id and
    ``spans``, an array of (start, place, kind, stop) in order of start and then
    of the rules' order; ``place`` is the rule's place in ``rules``.  Positions count characters; ``stop`` is exclusive.
    Matches of one rule don't overlap, those of different rules may.

    Null texts count as empty.  Repeated rows and null ids get a result each; an
    empty table gives no rows.  Other columns are ignored.
    """
    rows = versions.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.sha2("text", 256))
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    blobs = rows.groupBy("blob").agg(F.first("text").alias("text"))
    if table_exists(spark, ledger):
        seen = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(
            F.flatten(F.collect_list("rules")).alias("seen"))
        none = F.array().cast("array<string>")
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "open", F.array_except(keys, F.coalesce("seen", none))).where(F.size("open") > 0)
    else:
        blobs = blobs.withColumn("open", keys)
    scan_blobs(blobs, rules).write.mode("append").parquet(ledger)

    # A scan that was stopped and run again may have noted a finding twice.
    noted = (spark.read.schema(_LEDGER).parquet(ledger).where(F.size("spans") > 0)
             .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("noted")))
    current = F.filter("noted", lambda s: F.array_contains(keys, s["rule"]))
    spans = F.array_sort(F.transform(current, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(keys, s["rule"]).alias("place"),
        F.substring_index(s["rule"], "/", 1).alias("kind"), s["stop"].alias("stop"))))
    empty = F.array().cast("array<struct<start:bigint,place:bigint,kind:string,stop:bigint>>")
    return (rows.select("id", "blob").join(noted.select("blob", spans.alias("spans")), "blob", "left")
            .select(F.col("id").alias(id_column), F.coalesce("spans", empty).alias("spans")))
