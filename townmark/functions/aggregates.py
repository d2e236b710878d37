"""Aggregate expressions for checking whether a group's values are consistent.

Comparing min and max is exact, needs constant state and one shuffle, and supports map-side
partial aggregation. A distinct count would need a second shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, equal_null, sort_array, when


def single_distinct_value(column: Column | str) -> Column:
    """Return the group's only distinct non-null value, or null if it has none or several."""
    return when(F.min(column) == F.max(column), F.min(column))


def has_multiple_values(column: Column | str) -> Column:
    """Check whether the group has more than one distinct non-null value."""
    return ~equal_null(F.min(column), F.max(column))


def sorted_distinct_values(column: Column | str) -> Column:
    """Collect the group's distinct non-null values, sorted in byte order, for use in reports."""
    return sort_array(collect_set(column))
