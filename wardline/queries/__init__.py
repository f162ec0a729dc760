"""Entry points that run each report and job on a snapshot directory: ``query(spark, folder) -> DataFrame``.

Queries that write output use a new directory or warehouse under the shared checkpoint directory
and never modify the snapshot. Each module has a ``<module>_sql`` counterpart with an independent
reference implementation in DuckDB SQL, and the tests compare the two.
"""
