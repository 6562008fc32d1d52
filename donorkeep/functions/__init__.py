"""Scalar expressions that use only Spark built-in functions and run entirely in the JVM.

They take and return SQL strings, so a whole expression reaches Spark in one Py4J call. The Column API needs
about a dozen calls per operator, which would take longer than running many of the queries.
"""
