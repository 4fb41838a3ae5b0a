"""Whole jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with fixed schemas and returns the job's result as a
DataFrame. Jobs with side effects (tables, models) write them under the
session's shared job folder (see :mod:`tremorcast.sources.storage`).

Where a job's result can be stated exactly in SQL, the module also holds
that statement as a ``*_SQL`` constant, written for DuckDB over the same
tables registered as views under their own names; the test suite compares
the two.
"""
