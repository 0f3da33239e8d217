"""Column-level transformations as Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. A fact table has about fifty generated columns, and SQL strings let Spark
parse a whole projection in one call instead of building the expression tree node by node from
Python. All expressions are evaluated in the JVM.
"""
