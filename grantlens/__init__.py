"""grantlens: access-governance analytics on Spark.

From tables of staff accounts, roles, a permission catalogue, grants, patient
assignments, an audit trail and access requests, grantlens works out who holds
which permission, recommends permissions for new hires and job transfers with
one random forest per permission, finds grants that go unused, scores audit
events for suspicious access, and decides whole tables of access requests
against role- and attribute-based rules.

Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
