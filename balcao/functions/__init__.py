"""Column expressions built from native Spark functions, so they benefit from whole-stage code generation.

Each function takes a column name or a Spark SQL expression string and returns a ``Column``.
"""
