"""Report and pipeline jobs over a folder of tables.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables as Parquet, and returns a DataFrame.  Jobs that a data team schedules
(findings, curated tables, decisions) also write their result under the
shared folder (see :mod:`grantlens.session`) and return the written rows.
Where a job's result can be stated in plain SQL, the SQL sits beside it as
a constant for cross-checking against DuckDB.
"""
