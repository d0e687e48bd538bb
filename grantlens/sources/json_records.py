"""Findings as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finite_or_null(df: DataFrame) -> DataFrame:
    """Replace NaN and +/-infinity in floating columns by null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def to_json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """One JSON object per row, null fields written out as null.

    Returns (``key``, json) when a key column is named, else (json).
    """
    clean = finite_or_null(df)
    doc = F.to_json(F.struct(*[F.col(c) for c in clean.columns]),
                    {"ignoreNullFields": "false"}).alias("json")
    return clean.select(F.col(key), doc) if key else clean.select(doc)
