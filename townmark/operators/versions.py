"""Compare and merge versions of the lookup."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from townmark.functions import codes, notes
from townmark.functions.aggregates import single_distinct_value, sorted_distinct_values
from townmark.model import LOOKUP_KEY, PUBLISHED_COLUMNS
from townmark.operators import edits
from townmark.operators.joins import flag_matches, join_many_to_one
from townmark.sources.scratch import materialize

DELIVERY_STEP = "merge_research_delivery"


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    latest_date = snapshots.agg(F.max("snapshotdate")).scalar()
    return snapshots.filter(col("snapshotdate") == latest_date).drop("snapshotdate")


def diff_version_pairs(versions: dict[int, DataFrame]) -> DataFrame:
    """Return the distinct rows present on only one ``side`` of each pair of versions.

    Each version is read once. Rows common to all versions are dropped before pairs are generated.
    """
    versioned_dfs = (
        df.withColumn("version", lit(version)) for version, df in versions.items()
    )
    all_rows = reduce(
        DataFrame.union,
        (df.select(*PUBLISHED_COLUMNS, "version") for df in versioned_dfs),
    )
    missing_versions = array_except(lit(list(versions)), col("holders"))

    def find_differences(columns: list[str]) -> DataFrame:
        grouped = all_rows.groupBy(*columns).agg(
            collect_set("version").alias("holders")
        )
        return grouped.filter(size(missing_versions) > 0)

    keys = find_differences(LOOKUP_KEY).select(
        *LOOKUP_KEY, missing_versions.alias("lacking_key")
    )
    is_new = col("holder") > col("other")
    is_key_missing = array_contains("lacking_key", col("other"))
    change_type = when(
        is_key_missing, when(is_new, "added").otherwise("removed")
    ).otherwise("changed")
    return (
        join_many_to_one(
            find_differences(PUBLISHED_COLUMNS), keys, LOOKUP_KEY, like=all_rows
        )
        .withColumn("holder", explode("holders"))
        .withColumn("other", explode(missing_versions))
        .select(
            least("holder", "other").alias("old_version"),
            greatest("holder", "other").alias("new_version"),
            when(is_new, "new").otherwise("old").alias("side"),
            change_type.alias("change"),
            *PUBLISHED_COLUMNS,
        )
    )


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows unique to one ``side``, and whether their key is on the other."""
    return diff_version_pairs({1: old, 2: new}).drop("old_version", "new_version")


def compare_key_codes(
    keys: DataFrame, before: DataFrame, after: DataFrame, combos: DataFrame
) -> DataFrame:
    """Add the old and new codes, ``change`` type and listing count to distinct ``keys``."""
    for column_name, lookup in {"old_codes": before, "new_codes": after}.items():
        code_list = array_join(sorted_distinct_values("citycode"), ",").alias(
            column_name
        )
        keys = keys.join(
            edits.coded(lookup).groupBy(*LOOKUP_KEY).agg(code_list), LOOKUP_KEY, "left"
        )
    change_type = (
        when(equal_null("old_codes", "new_codes"), "same")
        .when(isnull("old_codes"), "gained")
        .when(isnull("new_codes"), "lost")
        .otherwise("changed")
    )
    return (
        keys.withColumn("change", change_type)
        .join(combos, LOOKUP_KEY, "left")
        .fillna({"listings": 0})
    )


def find_successor_codes(snapshots: DataFrame, lookup: DataFrame) -> DataFrame:
    """Map each snapshot place to every current ``new_code`` of its keys and classify its ``fate``.

    A key that still has the old code maps only to that code. Other keys map to all their codes.
    """
    old_place_key = ["snapshotdate", "stateabbr", "old_code"]
    new_place_key = ["snapshotdate", "stateabbr", "new_code"]
    current_codes = edits.coded(lookup).select(*LOOKUP_KEY, "citycode").distinct()
    snapshot_codes = (
        edits.coded(snapshots)
        .select("snapshotdate", *LOOKUP_KEY, "citycode")
        .distinct()
    )
    mappings = materialize(
        flag_matches(snapshot_codes, current_codes, [*LOOKUP_KEY, "citycode"], "kept")
        .withColumnRenamed("citycode", "old_code")
        .join(
            current_codes.withColumnRenamed("citycode", "new_code"), LOOKUP_KEY, "left"
        )
        .filter(~col("kept") | (col("new_code") == col("old_code")))
        .groupBy(*old_place_key, "new_code")
        .agg(count("new_code").alias("shared_keys"))
    )
    successor_counts = mappings.groupBy(*old_place_key).agg(
        count("new_code").alias("heirs")
    )
    predecessor_counts = mappings.groupBy(*new_place_key).agg(
        count("new_code").alias("forebears")
    )
    change_type = (
        when(col("heirs") == 0, "retired")
        .when(col("heirs") > 1, "split")
        .when(col("new_code") == col("old_code"), "kept")
        .when(isnotnull("forebears"), "merged")
        .otherwise("recoded")
    )
    return (
        join_many_to_one(
            mappings, predecessor_counts.filter(col("forebears") > 1), new_place_key
        )
        .join(successor_counts, old_place_key)
        .filter(isnotnull("new_code") | (col("heirs") == 0))
        .select(*old_place_key, "new_code", "shared_keys", change_type.alias("fate"))
    )


def build_code_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's code, including periods without a unique code.

    Duplicate keys are aggregated first, so a key's window holds at most one row per snapshot.
    """
    dates = snapshots.agg(sort_array(collect_set("snapshotdate"))).scalar()
    # Gaps and islands: version minus row number stays constant until a version is skipped.
    code_window = Window.partitionBy(*LOOKUP_KEY, "citycode").orderBy("snapshotdate")
    return (
        snapshots.groupBy(*LOOKUP_KEY, "snapshotdate")
        .agg(single_distinct_value("citycode").alias("citycode"))
        .withColumn("version", array_position(dates, col("snapshotdate")).cast("int"))
        .withColumn("period", col("version") - row_number().over(code_window))
        .groupBy(*LOOKUP_KEY, "citycode", "period")
        .agg(
            F.min("snapshotdate").alias("valid_from"),
            F.max("version").alias("last_version"),
        )
        .select(
            *LOOKUP_KEY,
            "valid_from",
            get(dates, "last_version").alias("valid_to"),
            "citycode",
        )
    )


def compare_delivery(lookup: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return both codes, the resulting ``citycode`` and the ``action`` per key in either input."""

    def get_code_per_key(df: DataFrame, column_name: str) -> DataFrame:
        return df.groupBy(*LOOKUP_KEY).agg(
            single_distinct_value("citycode").alias(column_name)
        )

    local_codes = get_code_per_key(lookup, "local_code").withColumn("known", lit(True))
    action = (
        when(isnull("known"), "inserted")
        .when(isnull("delivered_code"), "kept")
        .when(isnull("local_code"), "filled")
        .when(col("local_code") == col("delivered_code"), "confirmed")
        .otherwise("conflict")
    )
    return local_codes.join(
        get_code_per_key(delivery, "delivered_code"), LOOKUP_KEY, "full"
    ).select(
        *LOOKUP_KEY,
        "local_code",
        "delivered_code",
        coalesce("local_code", "delivered_code").alias("citycode"),
        action.alias("action"),
    )


def filter_conflicts(comparison: DataFrame) -> DataFrame:
    return comparison.filter(col("action") == "conflict")


def find_replaced_codes(lookup: DataFrame, comparison: DataFrame) -> DataFrame:
    """Return each ``local_code`` that ``merge_delivery`` replaces because its key is ambiguous."""
    updates = comparison.filter(col("action") == "filled").select(
        *LOOKUP_KEY, "delivered_code"
    )
    local_codes = (
        edits.coded(lookup)
        .select(*LOOKUP_KEY, col("citycode").alias("local_code"))
        .distinct()
    )
    return local_codes.join(updates, LOOKUP_KEY).filter(
        col("local_code") != col("delivered_code")
    )


def merge_delivery(
    lookup: DataFrame, delivery: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Upsert a delivery based on ``compare_delivery``: fill unresolved keys and insert new ones.

    A key with multiple local codes counts as unresolved, so it also takes the delivered code.
    Updated rows record their previous code in the notes.
    """
    updates = comparison.filter(col("action") == "filled").select(
        *LOOKUP_KEY, "delivered_code"
    )
    updated_lookup = edits.update(
        join_many_to_one(lookup, updates, LOOKUP_KEY),
        DELIVERY_STEP,
        isnotnull("delivered_code") & ~equal_null("citycode", "delivered_code"),
        citycode=col("delivered_code"),
        countycitycode=codes.county_city_code("delivered_code"),
        notes=notes.append_entry(notes.DELIVERED, coalesce("citycode", lit("uncoded"))),
    ).drop("delivered_code")
    new_keys = comparison.filter(col("action") == "inserted").select(*LOOKUP_KEY)
    new_rows = join_many_to_one(delivery, new_keys, LOOKUP_KEY, "left_semi").distinct()
    return edits.insert(updated_lookup, new_rows.withColumn("step", lit(DELIVERY_STEP)))
