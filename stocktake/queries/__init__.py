"""Predefined queries over a directory containing the tables defined in :mod:`stocktake.schemas`.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to a
new store in the cluster's shared directory. Most queries have a matching ``*_SQL`` constant with a
naive reference implementation in DuckDB SQL; the tests compare the two results.
"""

from datetime import UTC, datetime

# The live remote, its backup remote, and the timestamp at which the tables' logs end.
LIVE_REMOTE = "work"
BACKUP_REMOTE = "vault"
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)
