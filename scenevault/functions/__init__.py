"""Scalar Spark SQL expression builders.

These functions take and return SQL expression strings, so they can be composed and used in
`selectExpr`, `where`, `F.expr` and `spark.sql`. Only `wkb` runs in Python, as Arrow UDFs.
"""
