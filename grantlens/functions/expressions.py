"""Column-level building blocks.

Every helper returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation.  Predicates over nullable
inputs are made two-valued with :func:`truthy` before they are negated, so a
missing value never flips a rule by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters stripped from both ends of free-text flags: space, tab, CR, LF.
FLAG_STRIP_CHARS = " \t\r\n"
#: Free-text values that mean "has a licence" after stripping and lower-casing.
TRUTHY_LICENSE_VALUES = ("true", "1", "yes")
#: Inclusive working hours: events in hours 8 to 18 (so 18:59) are in hours.
WORK_HOURS_START = 8
WORK_HOURS_END = 18


#: Accepted event-time text: date, space or 'T', time, optional 1-6 fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def col_or_null(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truthy(pred: Column) -> Column:
    """Null-safe predicate: null counts as false."""
    return F.coalesce(pred, F.lit(False))


def label(resource_type: str | Column = "resource_type",
          action: str | Column = "action") -> Column:
    """Permission label ``resource_type + "_" + action``; null if either is null."""
    return F.concat(col_or_null(resource_type), F.lit("_"), col_or_null(action))


def license_flag(value: str | Column) -> Column:
    """1 when the stripped, lower-cased text is 'true', '1' or 'yes', else 0.

    Spark's boolean cast is not used: it also accepts 't' and 'y'.
    """
    text = F.lower(F.btrim(col_or_null(value).cast("string"), F.lit(FLAG_STRIP_CHARS)))
    return F.when(truthy(text.isin(*TRUTHY_LICENSE_VALUES)), F.lit(1)).otherwise(F.lit(0))


def license_text(flag: str | Column) -> Column:
    """'Yes' for a 1 flag, 'No' otherwise."""
    return F.when(col_or_null(flag) == 1, F.lit("Yes")).otherwise(F.lit("No"))


def off_hours(hour: str | Column) -> Column:
    """True outside hours 8..18 inclusive; a null hour is off-hours."""
    return ~truthy(col_or_null(hour).between(WORK_HOURS_START, WORK_HOURS_END))


def failed(allowed: str | Column = "allowed") -> Column:
    """True only when the outcome is false; a null outcome is not a failure."""
    return col_or_null(allowed).eqNullSafe(F.lit(False))


def succeeded(allowed: str | Column = "allowed") -> Column:
    """True only when the outcome is true."""
    return col_or_null(allowed).eqNullSafe(F.lit(True))


def as_int(pred: Column) -> Column:
    """Boolean to 0/1, with null as 0."""
    return truthy(pred).cast("int")


def round_half_even(x: str | Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, as NumPy does (rint)."""
    scale = float(10 ** places)
    return F.rint(col_or_null(x) * F.lit(scale)) / F.lit(scale)


def digits_number(value: str | Column) -> Column:
    """All ASCII decimal digits of the text joined in order, read as a long.

    Null when the text has no digit (or the number does not fit a long).
    """
    digits = F.regexp_replace(col_or_null(value).cast("string"), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def hash_bucket(seed: str | Column, key: str | Column, buckets: int = 100) -> Column:
    """Repeatable bucket of a key: first 8 hex digits of md5(seed || key) mod buckets.

    Depends on nothing but the key and the seed, so the split does not change
    with partitioning or row order.
    """
    seed_col = F.lit(str(seed)) if not isinstance(seed, Column) else seed
    digest = F.md5(F.concat(seed_col, col_or_null(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` rounded down, for timestamp_ntz."""
    micros = F.timestamp_diff("MICROSECOND", col_or_null(start), col_or_null(end))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def event_time(text: str | Column, strict: bool = False) -> Column:
    """timestamp_ntz from text in the accepted shape.

    Other text gives null or, if ``strict``, stops the job with an error that shows it.
    """
    c = col_or_null(text)
    time = F.when(c.rlike(EVENT_TIME_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))
    if not strict:
        return time
    unreadable = F.raise_error(F.concat(F.lit("unreadable time: "), c)).cast("timestamp_ntz")
    return F.when(c.isNotNull() & time.isNull(), unreadable).otherwise(time)
