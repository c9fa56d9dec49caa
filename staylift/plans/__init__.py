"""Built-in jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Jobs that can be expressed in plain SQL have a DuckDB reference query named ``<JOB>_SQL``. These
queries favor clarity over scalability, and the tests compare each job's output against them.
"""
