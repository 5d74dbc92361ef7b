"""Whole jobs over a folder of input tables.

Every function named after a query takes ``(spark, root)``, where ``root``
is the folder holding the input tables, and returns a DataFrame.  Jobs that
write stage tables or state put them below the session's work root
(``spark.checkpoint.dir``).  The ``*_SQL`` constants state the same results
in portable SQL over the input tables registered as views under their
names; the test suite runs them in DuckDB to check the Spark plans.
"""
