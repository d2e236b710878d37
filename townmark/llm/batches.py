"""Limit the size in bytes of the Arrow batches passed to Python UDFs."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from townmark.llm.arrays import SLICE_BYTES

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about one slice, unless the session already configures a limit.

    At Spark's default of 64 MB, every task holds several buffers of that size off-heap. The
    setting is read at execution time, so it cannot be restored after planning.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, SLICE_BYTES * 3 // 4)


def batch_udf(return_type: str) -> Callable:
    """Limit the active session's batch size and return an ``arrow_udf`` decorator."""
    limit_batch_size(SparkSession.active())
    return arrow_udf(return_type)
