"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row. Use it with ``withColumn``.

    Spark inlines a column's expression into the filters and lambdas that reference it, so parsing
    a timestamp and then dropping nulls would parse it twice. A generator blocks this inlining.
    """
    return explode(array(expr))
