"""Jobs over a folder of Parquet tables, each a function of (spark, folder)
returning its result DataFrame. Jobs that write files put them below the
session's shared checkpoint folder, in a new folder per run.

Next to the jobs, ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite runs both and compares them.
"""
