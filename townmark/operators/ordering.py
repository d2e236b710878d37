"""Compute global running totals and row numbers without a single-partition window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, spark_partition_id

from townmark.sources.scratch import checkpoint


def with_running_total(
    df: DataFrame, output_col: str, amount: Column, order_by: list[Column | str]
) -> DataFrame:
    """Add the inclusive cumulative sum of ``amount``. ``order_by`` must have no ties.

    Rows are range-partitioned and each partition is summed independently. Only one subtotal per
    partition is collected to compute the offsets. Spark samples the range boundaries, so a
    checkpoint fixes them before anything depends on them.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    subtotals = dict(partitioned.groupBy("range").agg(F.sum(amount)).collect())
    preceding_subtotals = [
        subtotals.get(index, 0) for index in range(max(subtotals, default=0))
    ]
    offsets = lit(list(accumulate(preceding_subtotals, initial=0)))
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = get(offsets, "range") + F.sum(amount).over(window)
    return partitioned.withColumn(output_col, running_total).drop("range")


def with_row_number(
    df: DataFrame, output_col: str, order_by: list[Column | str]
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must have no ties."""
    return with_running_total(df, output_col, lit(1), order_by)
