"""Joins with lookup tables.

A source table is broadcast only after its row count is checked against a
bound.  Derived lookups are never computed just to be counted: adaptive
execution chooses their join.  A salted shuffle join is there for sides known to
be large: the large side spreads each key over ``salts`` buckets and the lookup side is copied
once per bucket, so a hot key (one actor with a third of all events) is split
over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default bound on the rows of a broadcast lookup side.
MAX_BROADCAST_ROWS = 1_000_000
#: Default number of salt buckets for the shuffle-join fallback.
DEFAULT_SALTS = 32


_CHECKED: dict[tuple, bool] = {}
_MAX_REMEMBERED = 10_000
_MOST_FILES = 16


def _plan_key(df: DataFrame, max_rows: int) -> tuple | None:
    """The plan and the state of its files; None if there are too many files to look at."""
    files = df.inputFiles()
    if len(files) > _MOST_FILES:
        return None
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    state = []
    for name in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        state.append((name, status.getLen(), status.getModificationTime()))
    return df._jdf.queryExecution().analyzed().semanticHash(), tuple(state), max_rows


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1).

    The answer is remembered per query plan and input files, so the small
    dimension tables that many jobs join are checked once per session.
    """
    key = _plan_key(df, max_rows)
    if key is not None and key in _CHECKED:
        return _CHECKED[key]
    result = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        if len(_CHECKED) >= _MAX_REMEMBERED:
            _CHECKED.clear()
        _CHECKED[key] = result
    return result


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if its row count is within the bound, else ``df`` as is."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def _condition(big: DataFrame, small: DataFrame, pairs: Sequence[tuple[str, str]],
               null_safe: bool) -> Column:
    cond = None
    for left, right in pairs:
        c = big[left].eqNullSafe(small[right]) if null_safe else big[left] == small[right]
        cond = c if cond is None else cond & c
    return cond


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS, salts: int = DEFAULT_SALTS,
                null_safe: bool = False, known_rows: int | None = None) -> DataFrame:
    """Join a large table to a lookup table on equal key columns.

    Output columns: all of ``big`` then the non-key columns of ``small``.
    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.  With
    ``null_safe`` null keys match each other.  ``known_rows`` is the lookup
    side's row count when the caller already knows it; it is then broadcast up to
    ``max_rows``.  Otherwise Spark picks the join from the sizes it meets at run time
    and splits hot keys.  ``max_rows=0`` asks for the salted join.
    """
    keys = list(on)
    renamed = {k: f"__lk_{i}" for i, k in enumerate(keys)}
    side = small
    for k, r in renamed.items():
        side = side.withColumnRenamed(k, r)
    pairs = [(k, renamed[k]) for k in keys]
    payload = [c for c in side.columns if c not in renamed.values()]
    if max_rows and (known_rows is None or known_rows <= max_rows):
        joined = big.join(side if known_rows is None else F.broadcast(side), _condition(big, side, pairs, null_safe), how)
    else:
        salt = "__salt"
        big_s = big.withColumn(salt, F.pmod(F.xxhash64(*[big[c] for c in big.columns]),
                                            F.lit(salts)))
        side_s = side.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = _condition(big_s, side_s, pairs, null_safe) & (big_s[salt] == side_s[salt])
        joined = big_s.join(side_s, cond, how)
        if how in ("left_semi", "left_anti"):
            return joined.drop(salt)
        return joined.select(*[big_s[c] for c in big.columns], *[side_s[c] for c in payload])
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(*[big[c] for c in big.columns], *[side[c] for c in payload])
