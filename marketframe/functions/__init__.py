"""Column expressions: text parsing, exact percentages, array series and display formats.

All use built-in Spark SQL functions. String arguments are column names or SQL expressions.
"""
