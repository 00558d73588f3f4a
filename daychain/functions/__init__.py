"""Row-level logic as Spark SQL expressions.

Every function takes and returns SQL expression strings, for use with ``selectExpr``, ``where``,
``functions.expr`` or ``spark.sql``. A string is sent to the JVM in one call, whereas building the
equivalent ``Column`` tree takes thousands. Only built-in functions are used.
"""
