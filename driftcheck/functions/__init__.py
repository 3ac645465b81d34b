"""Column expressions shared by the operators.

All of them are built from native Spark SQL functions so they run inside
whole-stage code generation; none is a Python UDF.
"""
