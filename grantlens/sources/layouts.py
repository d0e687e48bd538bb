"""Loading grants from either layout into one labelled grant table.

The normalised layout has a permission catalogue with role and individual
link tables; the flat layout lists (user_id, resource_type, action) rows.
The layout of a grant source is recognised by its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.expressions import label
from grantlens.operators.grants import effective_grants

NORMALISED, FLAT = "normalised", "flat"


def detect_layout(grant_source: DataFrame) -> str:
    """'flat' for per-user permission rows, 'normalised' for a catalogue table."""
    cols = set(grant_source.columns)
    if {"user_id", "resource_type", "action"} <= cols:
        return FLAT
    if {"id", "resource_type", "action"} <= cols:
        return NORMALISED
    raise ValueError(f"unrecognised grant source with columns {sorted(cols)}")


def labelled_grants(grant_source: DataFrame, staff_accounts: DataFrame | None = None,
                    role_perm_links: DataFrame | None = None,
                    extra_grants: DataFrame | None = None) -> DataFrame:
    """(user_id, label, layout) rows from one grant source of either layout."""
    layout = detect_layout(grant_source)
    if layout == FLAT:
        rows = (grant_source.where(F.col("user_id").isNotNull() & F.col("resource_type").isNotNull()
                                   & F.col("action").isNotNull())
                .select("user_id", label().alias("label")))
    else:
        if staff_accounts is None or role_perm_links is None or extra_grants is None:
            raise ValueError("the normalised layout needs accounts, role links and extra grants")
        rows = effective_grants(staff_accounts, role_perm_links, extra_grants,
                                grant_source).select("user_id", "label")
    return rows.withColumn("layout", F.lit(layout))


def load_access_dataset(sources: list[DataFrame]) -> DataFrame:
    """Union of labelled grant tables, one row per distinct (user_id, label, layout)."""
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s)
    return out.distinct()
