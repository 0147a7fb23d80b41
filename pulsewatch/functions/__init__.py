"""Column functions: payload parsing, encoding, time handling and labels.

All of them build JVM-side expressions from ``pyspark.sql.functions`` so they
stay inside whole-stage code generation; none is a Python UDF.
"""
