"""Profile and transfer documents (JSON text) parsed into typed profile rows.

A new-hire document is one profile; a job-transfer document holds an old and
a new profile.  Documents that are not valid JSON objects, or transfers that
lack a profile object, become one 'unparsed' row so that nothing is lost
silently.  Validation lists the required fields that are absent or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.expressions import license_flag
from grantlens.operators.accounts import DEFAULT_EMPLOYMENT_TYPE

#: Profile fields that must be present and non-null, in reporting order.
REQUIRED_FIELDS = ("role", "department", "branch", "license", "seniority")
#: Optional text fields of a profile.
OPTIONAL_FIELDS = ("position", "employment_type")
PROFILE_TEXT_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS

_CORRUPT = "__corrupt"
# Every field is read as text so that one odd value type cannot void the whole
# document; the licence flag is converted to an integer afterwards.
_PROFILE_DDL = ", ".join(f"{f} string" for f in PROFILE_TEXT_FIELDS) + ", has_license_binary string"
_DOC_DDL = (f"{_PROFILE_DDL}, old_profile struct<{_PROFILE_DDL.replace(' string', ':string')}>, "
            f"new_profile struct<{_PROFILE_DDL.replace(' string', ':string')}>, {_CORRUPT} string")

PROFILE_COLUMNS = (*PROFILE_TEXT_FIELDS, "has_license_binary")


def _profile(struct: Column) -> list[Column]:
    return ([struct[f].alias(f) for f in PROFILE_TEXT_FIELDS]
            + [struct["has_license_binary"].try_cast("int").alias("has_license_binary")])


def missing_fields(profile: Column | None = None) -> Column:
    """Array of required field names that are null, in order.

    Reads top-level columns, or the fields of ``profile`` when given.
    """
    def field(f: str) -> Column:
        return profile[f] if profile is not None else F.col(f)
    return F.array_compact(F.array(*[F.when(field(f).isNull(), F.lit(f))
                                     for f in REQUIRED_FIELDS]))


def parse_profile_documents(requests: DataFrame) -> DataFrame:
    """One row per profile in each document: request_id, side ('new', 'old' or
    'unparsed'), the profile fields, valid and missing.

    A column ``both_valid`` tells whether every profile of the document is
    valid, so transfers can be filtered without regrouping by request.
    """
    doc = F.from_json("payload", _DOC_DDL,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})
    # Text after the document makes the array around it invalid or longer.
    alone = F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1
    parsed = requests.select("request_id", "kind", F.when(alone, doc).alias("d"))
    ok_json = F.col("d").isNotNull() & F.col(f"d.{_CORRUPT}").isNull()
    is_new = (F.col("kind") == "new_user") & ok_json
    is_transfer = ((F.col("kind") == "job_transfer") & ok_json
                   & F.col("d.old_profile").isNotNull() & F.col("d.new_profile").isNotNull())
    null_profile = F.struct(*[F.lit(None).cast("string").alias(f) for f in PROFILE_TEXT_FIELDS],
                            F.lit(None).cast("string").alias("has_license_binary"))
    top = F.struct(*[F.col(f"d.{f}").alias(f) for f in PROFILE_TEXT_FIELDS],
                   F.col("d.has_license_binary").alias("has_license_binary"))
    sides = (F.when(is_new, F.array(F.struct(F.lit("new").alias("side"), top.alias("p"))))
             .when(is_transfer, F.array(
                 F.struct(F.lit("old").alias("side"), F.col("d.old_profile").alias("p")),
                 F.struct(F.lit("new").alias("side"), F.col("d.new_profile").alias("p"))))
             .otherwise(F.array(F.struct(F.lit("unparsed").alias("side"), null_profile.alias("p")))))
    complete = F.forall(sides, lambda s: (s["side"] != "unparsed")
                        & (F.size(missing_fields(s["p"])) == 0))
    rows = parsed.select("request_id", complete.alias("both_valid"), F.explode(sides).alias("s"))
    out = rows.select("request_id", F.col("s.side").alias("side"), *_profile(F.col("s.p")),
                      "both_valid")
    parsed_ok = F.col("side") != "unparsed"
    return (out.withColumn("missing", F.when(parsed_ok, missing_fields()))
            .withColumn("valid", F.coalesce(parsed_ok & (F.size("missing") == 0), F.lit(False)))
            .select("request_id", "side", *PROFILE_TEXT_FIELDS, "has_license_binary", "valid",
                    "missing", "both_valid"))


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Apply defaults: position <- role, employment_type <- FullTime, licence flag
    <- derived from the licence text when not given.  Given values win."""
    return (profiles.withColumn("position", F.coalesce("position", "role"))
            .withColumn("employment_type",
                        F.coalesce("employment_type", F.lit(DEFAULT_EMPLOYMENT_TYPE)))
            .withColumn("has_license_binary",
                        F.coalesce("has_license_binary", license_flag("license"))))


def valid_new_user_profiles(requests: DataFrame) -> DataFrame:
    """Valid new-hire profiles with defaults applied."""
    parsed = parse_profile_documents(requests.where(F.col("kind") == "new_user"))
    return complete_profiles(parsed.where(F.col("valid") & (F.col("side") == "new"))
                             .drop("both_valid"))


def valid_transfers(requests: DataFrame) -> DataFrame:
    """Transfers whose two profiles are both valid, as one row per side with defaults."""
    parsed = parse_profile_documents(requests.where(F.col("kind") == "job_transfer"))
    return complete_profiles(parsed.where(F.col("both_valid") & F.col("side").isin("old", "new"))
                             .drop("both_valid"))
