"""Row-level transformations as Spark SQL expressions.

Each function takes column names or SQL expressions and returns an expression for `selectExpr`, `where` or
`pyspark.sql.functions.expr`. They use built-in functions only, so they run in the JVM. None of them fails on invalid
input or depends on the session time zone.
"""
