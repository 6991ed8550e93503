"""Column expression builders.

Each function takes Spark SQL expression strings and returns one, for use in `selectExpr`, `where`
or `expr`. The full expression is sent to the JVM in a single call, however deeply it is nested.
"""
