"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. It calls an operator or plan with
the parameters in :mod:`daychain.queries.parameters` and writes any output to a new directory under
``spark.checkpoint.dir``.
"""
