"""Expressions built from native Spark functions, with no Python UDFs.

`sql`, `formats`, `convert` and `csv_text` take and return Spark SQL strings, for use in
`selectExpr` or `expr`. An import builds these expressions for every column, and strings can be
sent to the JVM in a single call regardless of the number of columns.
"""
