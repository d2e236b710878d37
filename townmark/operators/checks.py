"""Integrity checks on the lookup. Each returns the violating rows; an empty result is a pass.

Checks that list the names or codes involved collect only distinct values, which are partially
aggregated before the shuffle, so duplicate rows add no shuffle cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    equal_null,
    explode,
    lit,
    size,
)

from townmark.functions import codes, names, notes
from townmark.functions.aggregates import has_multiple_values, sorted_distinct_values
from townmark.model import COUNTY_KEY, LOOKUP_KEY, NAME, PLACE_KEY
from townmark.operators import census
from townmark.operators.counties import get_adjacent_county_pairs
from townmark.operators.edits import coded
from townmark.operators.joins import flag_matches, join_many_to_one
from townmark.operators.ordering import with_row_number


def find_duplicate_keys(lookup: DataFrame) -> DataFrame:
    """Find keys with multiple rows. A plain join to the lookup would double-count their listings."""
    return (
        lookup.groupBy(*LOOKUP_KEY)
        .agg(count("*").alias("lookup_rows"), count_distinct("citycode").alias("codes"))
        .filter(col("lookup_rows") > 1)
    )


def with_join_overcount(duplicates: DataFrame, combos: DataFrame) -> DataFrame:
    """Add the number of extra listings caused by join fan-out to ``find_duplicate_keys`` output."""
    overcount = coalesce("listings", lit(0)) * (col("lookup_rows") - 1)
    return (
        duplicates.join(combos, LOOKUP_KEY, "left")
        .withColumn("extra_listings", overcount)
        .drop("listings")
    )


def wrong_merges(lookup: DataFrame) -> DataFrame:
    """Find places whose names still differ after loose-key normalization."""
    return (
        coded(lookup)
        .groupBy(*PLACE_KEY)
        .agg(
            size(collect_set(names.loose_key("citynamenorm")))
            .cast("bigint")
            .alias("folded_names"),
            array_join(sorted_distinct_values("citynamenorm"), ",").alias("names"),
        )
        .filter(col("folded_names") > 1)
    )


def find_minted_collisions(
    lookup: DataFrame, allowed_collisions: DataFrame
) -> DataFrame:
    """Find minted codes with multiple holders, excluding those in ``allowed_collisions``."""
    return (
        lookup.filter(codes.is_minted("citycode"))
        .groupBy("citycode")
        .agg(sorted_distinct_values(codes.holder()).alias("holders"))
        .filter(size("holders") > 1)
        .join(allowed_collisions, "citycode", "left_anti")
        .select(
            "citycode",
            size("holders").cast("bigint").alias("holder_count"),
            array_join("holders", ",").alias("holders"),
        )
    )


def unconfirmed_township_splits(
    lookup: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Find rows with a township code whose name lacks multiple census types in their county."""
    splits = census.with_census_key(lookup.filter(codes.is_township("citycode")))
    multi_type_keys = census.with_municipality_census_key(
        census.find_multi_type_names(municipalities)
    ).select(*census.CENSUS_JOIN_KEY)
    unconfirmed = join_many_to_one(
        splits, multi_type_keys, census.CENSUS_JOIN_KEY, "left_anti"
    )
    return unconfirmed.select(*LOOKUP_KEY, "cityname", "citycode")


def inherit_conflicts(lookup: DataFrame, authority: DataFrame) -> DataFrame:
    """Find inherited codes that conflict with the authority's code for the same name and county."""
    inherited = (
        coded(lookup)
        .filter(notes.contains(notes.ANY_INHERITANCE))
        .select(*LOOKUP_KEY, "citycode")
        .distinct()
        .withColumn("match_key", names.strict_key("citynamenorm"))
    )
    authority_codes = authority.select(
        *COUNTY_KEY,
        col("citynamenorm").alias("match_key"),
        col("citycode").alias("dot_citycode")
    ).distinct()
    return (
        inherited.join(authority_codes, [*COUNTY_KEY, "match_key"])
        .filter(col("citycode") != col("dot_citycode"))
        .select(*LOOKUP_KEY, "citycode", "dot_citycode")
    )


def wrong_splits(lookup: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Find names that have different codes in adjacent counties.

    Joining through each county's few neighbors avoids generating all county pairs for a name.
    """
    assignments = coded(lookup).select(*NAME, "countyfipscode", "citycode").distinct()
    return (
        assignments.toDF(*NAME, "county_a", "code_a")
        .join(get_adjacent_county_pairs(adjacency), "county_a")
        .join(assignments.toDF(*NAME, "county_b", "code_b"), [*NAME, "county_b"])
        .filter(col("code_a") != col("code_b"))
        .select(*NAME, "county_a", "code_a", "county_b", "code_b")
        .withColumn(
            "needless_mint", codes.is_minted("code_a") != codes.is_minted("code_b")
        )
    )


def find_minted_township_groups(
    lookup: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Find township-only names whose spellings span multiple minted ``codes``.

    The lowest code is returned as ``keep_code``.
    """
    return (
        census.with_census_key(lookup.filter(codes.is_minted("citycode")))
        .groupBy(*census.CENSUS_JOIN_KEY)
        .agg(
            sorted_distinct_values("citycode").alias("codes"),
            has_multiple_values("citynamenorm").alias("pair"),
        )
        .filter(col("pair") & (size("codes") > 1))
        .join(
            census.find_township_only_names(municipalities),
            census.CENSUS_JOIN_KEY,
            "left_semi",
        )
        .select(*census.CENSUS_JOIN_KEY, "codes", array_min("codes").alias("keep_code"))
    )


def split_minted_pairs(lookup: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Find township and base names minted separately where the census lists only the township."""
    groups = find_minted_township_groups(lookup, municipalities)
    return groups.withColumn("codes", array_join("codes", ","))


def find_stale_county_city_codes(lookup: DataFrame) -> DataFrame:
    """Find rows where ``countycitycode`` differs from ``expected``. Corrections do not update it."""
    return lookup.select(
        *LOOKUP_KEY,
        "citycode",
        "countycitycode",
        codes.county_city_code("citycode").alias("expected")
    ).filter(~equal_null("countycitycode", "expected"))


def find_minted_sequence_gaps(lookup: DataFrame) -> DataFrame:
    """Find gaps in the minted number sequence. Gaps are valid: reverted codes are never reused."""
    numbers = (
        lookup.filter(codes.is_minted("citycode"))
        .select(codes.minted_number("citycode").alias("number"))
        .dropna()
        .distinct()
    )
    # Each number is the upper bound of one interval and the lower bound of the next.
    intervals = explode(array(col("position") - 1, "position"))
    return (
        with_row_number(numbers, "position", ["number"])
        .select("number", intervals.alias("interval"))
        .groupBy("interval")
        .agg(
            F.min("number").alias("after_number"),
            F.max("number").alias("before_number"),
        )
        .withColumn("missing", col("before_number") - col("after_number") - 1)
        .filter(col("missing") > 0)
        .drop("interval")
    )


def find_recycled_minted_codes(lookup: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find minted codes whose current holders include none of their holders in a snapshot.

    Snapshots with the same ``snapshotdate`` are checked separately by ``backup``, then aggregated
    into one result row.
    """

    def get_minted_assignments(lookup_version: DataFrame) -> DataFrame:
        return lookup_version.filter(codes.is_minted("citycode")).withColumn(
            "holder", codes.holder()
        )

    current = get_minted_assignments(lookup)
    historical = (
        get_minted_assignments(snapshots)
        .select("citycode", "snapshotdate", "backup", "holder")
        .distinct()
    )
    return (
        flag_matches(historical, current, ["citycode", "holder"], "still_holds")
        .groupBy("citycode", "snapshotdate", "backup")
        .agg(
            F.min("holder").alias("old_holder"),
            bool_or("still_holds").alias("still_holds"),
        )
        .filter(~col("still_holds"))
        .groupBy("citycode", "snapshotdate")
        .agg(F.min("old_holder").alias("old_holder"))
        .join(
            current.groupBy("citycode").agg(F.min("holder").alias("new_holder")),
            "citycode",
        )
    )
