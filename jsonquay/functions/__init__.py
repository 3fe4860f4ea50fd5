"""Scalar expression helpers.

Most helpers take and return Spark SQL strings for use with ``selectExpr`` or ``expr``. Strings
nest freely inside SQL lambdas and reach the JVM in one call, regardless of expression size.
"""
