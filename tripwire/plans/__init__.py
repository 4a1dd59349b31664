"""Runnable jobs over a folder of tables: each takes ``(spark, tables_dir)``.

Each job reads its tables with their declared schemas, applies operators
from :mod:`tripwire.operators` and returns a DataFrame. Jobs that produce a
stored artefact (a ban table, a feature table, a model) write it below the
session's shared folder (``spark.checkpoint.dir``) and return what they read
back. Where a report's answer is fully determined, a SQL text beside the
job states it independently for tests.
"""
