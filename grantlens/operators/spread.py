"""Enough tasks for large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int) -> int:
    """Number of tasks among which ``rows`` rows are dealt."""
    return rows // ROWS_PER_TASK + 1


def spread(table: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``table`` dealt by ``keys`` to as many tasks as its number of ``rows`` needs.

    Spark deals a shuffle to a fixed number of partitions and joins small ones, so
    the memory of a task would grow with the table.  Grouping, windows and distinct
    rows over ``keys``, or over more columns, then need no further shuffle.  A table
    that is small for the cluster stays as it is.
    """
    tasks = tasks_for(rows)
    few = tasks <= table.sparkSession.sparkContext.defaultParallelism
    return table if few else table.repartition(tasks, *keys)
