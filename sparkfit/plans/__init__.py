"""Predefined Spark jobs for the tables in ``sources.tables``.

Each job takes ``(spark, data_dir)`` and returns its main result. Jobs that also write tables,
models or reports accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds reference queries used to test job results.
"""
