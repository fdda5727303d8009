"""Column-level helpers for string parsing, exact monetary arithmetic, dates and keys.

Each helper takes and returns Spark SQL expression strings that use only built-in functions, so
helpers compose freely and a whole expression reaches the JVM in one call.
"""
