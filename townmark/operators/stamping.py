"""Enrich listings and combos with their lookup status and city code, and refresh stale values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from townmark.functions import names
from townmark.functions.aggregates import single_distinct_value, has_multiple_values
from townmark.functions.scope import in_scope
from townmark.model import AMBIGUOUS, CODED, GAP, LOOKUP_KEY, OUT_OF_SCOPE, UNCODED
from townmark.operators.edits import coded
from townmark.operators.joins import flag_matches, join_many_to_one
from townmark.operators.listings import filter_in_scope


def resolve_keys(lookup: DataFrame) -> DataFrame:
    """Return one row per lookup key, with its ``status`` and, if unambiguous, its ``citycode``.

    Listings are always joined to this result instead of the raw lookup, so duplicate keys cannot
    cause join fan-out and an ambiguous key never gets an arbitrary code.
    """
    status = (
        when(isnull(F.min("citycode")), UNCODED)
        .when(has_multiple_values("citycode"), AMBIGUOUS)
        .otherwise(CODED)
    )
    return lookup.groupBy(*LOOKUP_KEY).agg(
        status.alias("status"), single_distinct_value("citycode").alias("citycode")
    )


def resolve_combos(combos: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``status`` and ``citycode`` to combos. Keys are unique on both sides, avoiding skew."""
    return combos.join(keys, LOOKUP_KEY, "left").fillna({"status": GAP})


def find_gaps(combos: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the combos that have no lookup row. An uncoded row is not a gap.

    This avoids an anti join, which Spark may push below the combo aggregation, where it would
    shuffle individual listings on a skewed city key.
    """
    return (
        flag_matches(combos, lookup, LOOKUP_KEY, "known")
        .filter(~col("known"))
        .drop("known")
    )


def enrich_listings(
    listings: DataFrame, keys: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return each listing once, with ``stateabbr``, ``citynamenorm``, ``status`` and ``citycode``.

    Streaming input requires ``like``, a static listings table used to detect skewed join keys.
    """
    key_columns = {
        "stateabbr": col("stateorprovince"),
        "citynamenorm": when(in_scope(), names.normalize("postalcity")),
    }
    like = None if like is None else like.withColumns(key_columns)
    status = coalesce(when(isnull("citynamenorm"), OUT_OF_SCOPE), "status", lit(GAP))
    joined = join_many_to_one(
        listings.withColumns(key_columns),
        keys,
        LOOKUP_KEY,
        like=like,
        can_match=in_scope(),
    )
    return joined.select(
        *listings.columns, *key_columns, status.alias("status"), "citycode"
    )


def count_enriched_listings(enriched: DataFrame, group_columns: list[str]) -> DataFrame:
    """Count in-scope ``listings`` per group from the enriched columns, without renormalizing."""
    in_scope_listings = enriched.filter(col("status") != OUT_OF_SCOPE)
    return in_scope_listings.groupBy(*group_columns).agg(count("*").alias("listings"))


def coded_listings(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the listings that resolve to a place, joined with the other columns of ``keys``."""
    return join_many_to_one(
        filter_in_scope(listings), coded(keys).drop("status"), LOOKUP_KEY, "inner"
    )


def find_unresolved_listings(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the in-scope listings that do not resolve to a place."""
    return join_many_to_one(
        filter_in_scope(listings),
        coded(keys).select(*LOOKUP_KEY),
        LOOKUP_KEY,
        "left_anti",
    )


def find_stale_keys(enriched: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the combos whose status or code is outdated, with ``new_status`` and ``new_code``.

    The enriched values are compared directly with ``keys``, regardless of which lookup versions
    produced them. ``old`` lists a combo's outdated codes, at most one per lookup version.
    """
    existing = (
        enriched.filter(col("status") != OUT_OF_SCOPE)
        .select(
            *LOOKUP_KEY,
            col("status").alias("old_status"),
            col("citycode").alias("old_code")
        )
        .distinct()
    )
    return (
        resolve_combos(existing, keys)
        .filter(
            ~(equal_null("old_status", "status") & equal_null("old_code", "citycode"))
        )
        .groupBy(
            *LOOKUP_KEY,
            col("status").alias("new_status"),
            col("citycode").alias("new_code")
        )
        .agg(collect_set(struct("old_code")).alias("old"))
    )


def restamp(enriched: DataFrame, stale_keys: DataFrame, condition: Column) -> DataFrame:
    """Update the status and code of listings that have a stale key and match ``condition``.

    The set of stale keys is usually small enough to broadcast.
    """
    is_stale = isnotnull("new_status") & condition
    updates = {
        "status": when(is_stale, col("new_status")).otherwise(col("status")),
        "citycode": when(is_stale, col("new_code")).otherwise(col("citycode")),
    }
    has_combo = isnotnull("citynamenorm")
    joined = join_many_to_one(
        enriched, stale_keys.drop("old"), LOOKUP_KEY, can_match=has_combo
    )
    return joined.withColumns(updates).select(*enriched.columns)


def find_code_changes(enriched: DataFrame, stale_keys: DataFrame) -> DataFrame:
    """Return the listings whose code ``restamp`` would set, clear or change."""
    change_type = (
        when(isnull("old_code"), "gained")
        .when(isnull("new_code"), "lost")
        .otherwise("moved")
    )
    return (
        join_many_to_one(enriched, stale_keys.drop("old"), LOOKUP_KEY, "inner")
        .withColumnRenamed("citycode", "old_code")
        .filter(~equal_null("old_code", "new_code"))
        .select(
            "listingid",
            "stateabbr",
            "old_code",
            "new_code",
            change_type.alias("change"),
        )
    )
