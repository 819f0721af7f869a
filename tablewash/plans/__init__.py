"""Ready-made jobs over the contact-cleaning tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the tables
it needs from ``base_dir`` and returns its result lazily. Where a job's result
can be stated in plain SQL, the SQL sits beside it as a ``*_SQL`` constant (for
DuckDB over the same tables, registered as views under their names).
"""
