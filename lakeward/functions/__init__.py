"""Spark SQL expression builders that take and return SQL strings.

Expressions are generated per column, so one table can produce hundreds of nodes. A SQL string
reaches the JVM in a single call, whereas the equivalent ``Column`` tree needs one call per node.
"""
