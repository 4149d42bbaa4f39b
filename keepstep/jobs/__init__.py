"""Load, report and repair jobs for a warehouse of audit trail, VIP member and wallet data.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables defined in
``keepstep.jobs.tables`` as Parquet and is read-only: a job that modifies a table works on its own copy
in a ``Workspace``. Each module has a companion ``_sql`` module with equivalent DuckDB queries, which
the tests use to compute expected results.
"""
