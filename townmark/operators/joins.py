"""Skew-aware joins that distribute hot keys across multiple tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from townmark.operators import sizing
from townmark.sources.scratch import checkpoint, materialize

# Sampling only determines which keys are salted. It does not affect the join result.
HOT_KEY_SAMPLE = 0.01

# Hot keys are split into salt buckets, sized so that this many fill one shuffle partition.
PIECES_PER_PARTITION = 8


def _find_hot_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    """Return each hot key's ``key_hash`` and its number of salt buckets (``pieces``).

    A hot key has more than one bucket's share of the rows, so there are fewer hot keys than total
    buckets, regardless of data volume.
    """
    sample = rows.select(*on).sample(HOT_KEY_SAMPLE, seed=0)
    counts = sample.groupBy(xxhash64(*on).alias("key_hash")).count()
    row_fraction = col("count") / counts.agg(F.sum("count")).scalar()
    num_salts = ceil(
        row_fraction * sizing.get_shuffle_partitions(rows) * PIECES_PER_PARTITION
    ).alias("pieces")
    return checkpoint(counts.select("key_hash", num_salts).filter(col("pieces") > 1))


def _add_salt(
    df: DataFrame, on: list[str], hot_keys: DataFrame, salt: Column
) -> DataFrame:
    return (
        df.withColumn("key_hash", xxhash64(*on))
        .join(broadcast(hot_keys), "key_hash", "left")
        .select(*df.columns, salt)
    )


def _assign_salt(lot: Column, salt_col: str) -> Column:
    return pmod(lot, coalesce("pieces", lit(1))).alias(salt_col)


def _explode_salts(salt_col: str) -> Column:
    return explode(sequence(lit(0), coalesce("pieces", lit(1)) - 1)).alias(salt_col)


def _materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame, materialized if its size is uncertain, and whether it can be broadcast."""
    if not sizing.fits_broadcast(df) and not sizing.is_file_scan(df):
        df = materialize(df)
    return df, sizing.fits_broadcast(df) or sizing.fits_broadcast_budget(df)


def _hint_shuffle_join(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Prefer a shuffle hash join when the dimension fits, to avoid sorting the large side."""
    return df.hint("shuffle_hash" if sizing.fits_hash_join(dimension) else "merge")


def _flag_membership(
    rows: DataFrame, value: Column, members: DataFrame, approx_count: int
) -> DataFrame:
    """Add ``is_listed``: whether ``value`` is in ``members``, a set of about ``approx_count`` numbers.

    The members are broadcast in small arrays, which uses a tenth of the memory of one row each.
    """

    def get_bucket(column: Column | str) -> Column:
        return pmod(xxhash64(column), lit(approx_count // sizing.NUMBERS_PER_LIST + 1))

    by_bucket = members.toDF("number").groupBy(get_bucket("number").alias("list_no"))
    buckets = by_bucket.agg(collect_set("number").alias("listed_numbers"))
    is_member = coalesce(array_contains("listed_numbers", value), lit(False))
    joined = rows.join(broadcast(buckets), get_bucket(value) == col("list_no"), "left")
    return joined.select(*rows.columns, is_member.alias("is_listed"))


def _is_id_filter_join(
    rows: DataFrame, dimension: DataFrame, on: list[str], how: str
) -> bool:
    key_types = [
        dtype for df in (rows, dimension) for _, dtype in df.select(*on).dtypes
    ]
    return how in ("left_semi", "left_anti") and key_types == ["bigint", "bigint"]


def _filter_by_id(
    rows: DataFrame, ids: DataFrame, id_count: int, how: str
) -> DataFrame:
    (id_col,) = ids.columns
    condition = col("is_listed") if how == "left_semi" else ~col("is_listed")
    flagged = _flag_membership(rows, col(id_col), ids, id_count)
    return flagged.filter(condition).select(id_col, *rows.drop(id_col).columns)


def _find_most_frequent_keys(
    rows: DataFrame, key_hash: Column, key_budget: int
) -> DataFrame:
    """Return up to roughly ``key_budget`` of the most frequent key hashes, breaking ties by hash."""
    counts = materialize(
        rows.groupBy(key_hash.alias("key_hash")).agg(count("*").alias("uses"))
    )
    for frequency, num_keys in sorted(
        counts.groupBy("uses").count().collect(), reverse=True
    ):
        if num_keys > key_budget:
            wins_tie = (col("uses") == frequency) & (
                pmod("key_hash", lit(num_keys)) < key_budget
            )
            return counts.filter((col("uses") > frequency) | wins_tie).select(
                "key_hash"
            )
        key_budget -= num_keys
    return counts.select("key_hash")


def _partial_broadcast_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: list[str],
    how: str,
    can_match: Column,
    key_budget: int,
) -> DataFrame:
    """Use a broadcast join for the most frequent keys and a shuffle join for the rest.

    Both sides are split by the same key hashes, and each subset is joined on the actual keys.
    """
    key_hash = xxhash64(*on)
    is_frequent = col("is_listed")
    frequent_keys = _find_most_frequent_keys(
        rows.filter(can_match), key_hash, key_budget
    )
    left, right = (
        _flag_membership(df, key_hash, frequent_keys, key_budget)
        for df in (rows, dimension)
    )
    skip_shuffle = is_frequent | ~can_match.eqNullSafe(True)
    broadcast_dim = broadcast(right.filter(is_frequent).drop("is_listed"))
    shuffle_dim = _hint_shuffle_join(
        right.filter(~is_frequent).drop("is_listed"), dimension
    )
    broadcast_joined = (
        left.filter(skip_shuffle).drop("is_listed").join(broadcast_dim, on, how)
    )
    return broadcast_joined.unionByName(
        left.filter(~skip_shuffle).drop("is_listed").join(shuffle_dim, on, how)
    )


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: list[str],
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join with salted hot keys.

    This is the fallback for ``join_many_to_one``. Call it directly if the dimension is known to be large.
    """
    hot_keys = _find_hot_keys(rows if like is None else like, on)
    # Salt by input partition ID: unlike a random number it is stable across task retries, and
    # unlike a row hash it also distributes exact duplicates.
    salted_rows = _add_salt(
        rows, on, hot_keys, _assign_salt(spark_partition_id(), "salt")
    )
    replicated_dim = _add_salt(dimension, on, hot_keys, _explode_salts("salt"))
    return salted_rows.join(
        _hint_shuffle_join(replicated_dim, dimension), [*on, "salt"], how
    ).drop("salt")


def join_many_to_one(
    rows: DataFrame,
    dimension: DataFrame,
    on: list[str],
    how: str = "left",
    like: DataFrame | None = None,
    can_match: Column | None = None,
) -> DataFrame:
    """Run ``rows.join(dimension, on, how)`` without sending a hot key to a single task.

    The dimension is broadcast only if its estimated size is within Spark's broadcast threshold, or
    its materialized size fits ``spark.townmark.broadcastBudget``. Otherwise a salted shuffle join
    spreads the hot keys across partitions and replicates only their dimension rows. In a left
    join, rows for which ``can_match`` is not true bypass that shuffle.

    Two cases can still broadcast when the dimension exceeds the budget. A semi or anti join on an
    ID broadcasts the IDs packed into arrays. A join with ``can_match`` broadcasts the most frequent
    keys and shuffles only the rest.

    A streaming DataFrame cannot be profiled for skew, so it needs ``like``: a static DataFrame with
    a similar key distribution.
    """
    dimension, can_broadcast = _materialize_and_check_broadcast(dimension)
    if can_broadcast:
        return rows.join(broadcast(dimension), on, how)
    if _is_id_filter_join(rows, dimension, on, how):
        if (id_count := dimension.count()) <= sizing.max_broadcast_numbers(dimension):
            return _filter_by_id(rows, dimension.select(*on), id_count, how)
    like = rows if like is None else like
    if can_match is None:
        return salted_join(rows, dimension, on, how, like)
    # If the budget covers as many keys as there are salt buckets, no remaining key needs salting.
    key_budget = 0 if rows.isStreaming else sizing.max_broadcast_rows(dimension)
    if key_budget >= sizing.get_shuffle_partitions(rows) * PIECES_PER_PARTITION:
        return _partial_broadcast_join(rows, dimension, on, how, can_match, key_budget)
    joined = salted_join(
        rows.filter(can_match), dimension, on, how, like.filter(can_match)
    )
    return joined.unionByName(
        rows.filter(~can_match.eqNullSafe(True)), allowMissingColumns=True
    )


def join_many_to_many(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join two deduplicated DataFrames whose join key may be skewed on either side.

    The right side is broadcast under the same size limits as in ``join_many_to_one``. Otherwise
    each side salts its own hot keys and is replicated across the other side's salts, so every pair
    of left and right salt buckets is joined separately.
    """
    right, can_broadcast = _materialize_and_check_broadcast(right)
    if can_broadcast:
        return left.join(broadcast(right), on)
    left_hot_keys = _find_hot_keys(left, on)
    right_hot_keys = _find_hot_keys(right, on)
    left = _add_salt(
        left, on, left_hot_keys, _assign_salt(xxhash64(*left.columns), "left_salt")
    )
    right = _add_salt(
        right, on, right_hot_keys, _assign_salt(xxhash64(*right.columns), "right_salt")
    )
    left = _add_salt(left, on, right_hot_keys, _explode_salts("right_salt"))
    right = _add_salt(right, on, left_hot_keys, _explode_salts("left_salt"))
    salt_cols = ["left_salt", "right_salt"]
    return left.join(sizing.force_shuffle_join(right), [*on, *salt_cols]).drop(
        *salt_cols
    )


def flag_ids(rows: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row's ID is in ``ids``, which must be distinct.

    The rows are shuffled only if the IDs exceed the broadcast budget even when packed into arrays.
    """
    (id_col,) = ids.columns
    ids, can_broadcast = _materialize_and_check_broadcast(ids)
    if not can_broadcast and (id_count := ids.count()) <= sizing.max_broadcast_numbers(
        ids
    ):
        return _flag_membership(rows, col(id_col), ids, id_count).withColumnRenamed(
            "is_listed", flag_col
        )
    flags = ids.withColumn(flag_col, lit(True))
    return rows.join(
        broadcast(flags) if can_broadcast else flags, id_col, "left"
    ).fillna({flag_col: False})


def flag_matches(
    rows: DataFrame, other: DataFrame, on: list[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``other`` on the join keys."""
    other_keys = other.select(*on).distinct().withColumn(flag_col, lit(True))
    return rows.join(other_keys, on, "left").fillna({flag_col: False})
