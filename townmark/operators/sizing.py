"""Size estimates for choosing join strategies and partition counts."""

from pyspark.sql import DataFrame

# Config key for the maximum memory, such as "512m", that a measured table may use when broadcast.
BUDGET_SETTING = "spark.townmark.broadcastBudget"

# The default broadcast budget is the smallest driver or executor heap divided by this value.
_HEAP_PARTS = 8

# Hash table overhead in bytes per row, and the assumed decompression factor for stored values.
_ROW_OVERHEAD, _UNPACKING = 96, 4

# Numbers are broadcast in arrays of about this length to amortize the per-row overhead.
NUMBERS_PER_LIST = 64
_LISTED_NUMBER_BYTES = 10

# Target maximum memory per task for sorts and aggregations.
TASK_BYTES = 96 << 20

# Rows are many times larger in memory than in Parquet or shuffle files, so sorting a default-sized
# partition spills to disk. The file open cost is lowered proportionally to account for small files.
_SORTABLE_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.files.openCostInBytes": "768k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's estimate: file-based for scans and aggregates, far too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_small_task_conf(like: DataFrame, row_count: int) -> dict:
    """Build Spark settings that split scans and shuffles into partitions of about ``TASK_BYTES``.

    Spark splits by compressed size, a poor proxy for memory use, and uses a fixed number of
    shuffle partitions. These settings scale with ``row_count`` and the schema of ``like`` instead.
    Parquet row groups are never split.
    """
    row_bytes = like._jdf.schema().defaultSize() + _ROW_OVERHEAD
    num_tasks = row_count * row_bytes // TASK_BYTES + 1
    cores = like.sparkSession.sparkContext.defaultParallelism
    partitions = get_shuffle_partitions(like)
    return _SORTABLE_SPLITS | {
        "spark.sql.files.minPartitionNum": max(num_tasks, cores),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_tasks, partitions
        ),
    }


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def get_broadcast_budget(rows: DataFrame) -> int:
    """Return the broadcast budget in bytes. Defaults to -1 if auto-broadcast is disabled."""
    spark = rows.sparkSession
    if budget := spark.conf.get(BUDGET_SETTING, None):
        return getattr(spark._jvm, "org.apache.spark.util.Utils").byteStringAsBytes(
            budget
        )
    if _get_broadcast_threshold(rows) < 0:
        return -1
    driver_heap = spark._jvm.Runtime.getRuntime().maxMemory()
    sc = spark._jsc.sc()
    return (
        driver_heap if sc.isLocal() else min(driver_heap, sc.executorMemory() << 20)
    ) // _HEAP_PARTS


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether the DataFrame is a plain file scan, which is cheap to measure."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def fits_broadcast_budget(table: DataFrame) -> bool:
    """Return whether a materialized table's estimated hash table size fits the broadcast budget."""
    remaining_bytes = get_broadcast_budget(table) - _UNPACKING * estimate_size_bytes(
        table
    )
    row_bytes = table._jdf.schema().defaultSize() + _ROW_OVERHEAD
    return remaining_bytes >= 0 and table.count() * row_bytes <= remaining_bytes


def max_broadcast_numbers(rows: DataFrame) -> int:
    """Return how many numbers fit the broadcast budget when packed into arrays."""
    return get_broadcast_budget(rows) // _LISTED_NUMBER_BYTES


def max_broadcast_rows(table: DataFrame) -> int:
    """Return how many rows of a materialized table, plus one packed number each, fit the budget."""
    uncompressed_bytes = (
        _UNPACKING * estimate_size_bytes(table) // max(table.count(), 1)
    )
    row_bytes = table._jdf.schema().defaultSize() + _ROW_OVERHEAD + uncompressed_bytes
    return get_broadcast_budget(table) // (row_bytes + _LISTED_NUMBER_BYTES)


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether each shuffle partition fits the broadcast threshold, assuming unique keys."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(
        rows
    ) * get_shuffle_partitions(rows)


def force_shuffle_join(exploded: DataFrame) -> DataFrame:
    """Force a sort-merge join, since Spark's size estimate ignores the rows added by explode."""
    return exploded.hint("merge")
