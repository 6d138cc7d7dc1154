"""Ready-to-run jobs and reports, each a function taking ``(spark, data_dir)``.

``data_dir`` contains the tables of :mod:`tripflow.sources.inputs` and is treated as read-only.
Queries that write data use a new lake or warehouse under ``spark.checkpoint.dir``, so they act
as dry runs of the jobs they call.

Each query ``name`` has a corresponding ``NAME_SQL`` with the equivalent DuckDB SQL. The tests
compare their results.
"""
