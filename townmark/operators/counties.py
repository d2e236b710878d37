"""County name-to-code matching and county adjacency.

The county and adjacency tables are fixed-size reference data. They do not grow with listings or places.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    when,
)

from townmark.functions import names
from townmark.functions.aggregates import single_distinct_value
from townmark.operators.joins import join_many_to_one


def match_county_names(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Look up each row's county by ``stateabbr`` and raw ``county`` name.

    Adds ``matches``, the number of counties with that normalized name, and ``found_code``, the
    county code if there is exactly one match.
    """
    normalized_name = names.county_key("county")
    county_index = counties.groupBy(
        "stateabbr", normalized_name.alias("county_key")
    ).agg(
        count("*").alias("matches"),
        single_distinct_value("countyfipscode").alias("found_code"),
    )
    return (
        join_many_to_one(
            df.withColumn("county_key", normalized_name),
            county_index,
            ["stateabbr", "county_key"],
        )
        .drop("county_key")
        .fillna({"matches": 0})
    )


def reconcile_county_names(listings: DataFrame, counties: DataFrame) -> DataFrame:
    """Resolve each raw county name to a code and count listings with a missing or different code."""
    listing_counts = (
        listings.dropna(subset=["stateorprovince", "county"])
        .groupBy(
            col("stateorprovince").alias("stateabbr"),
            "county",
            col("countyfipscode").alias("own_code"),
        )
        .count()
    )

    def count_listings_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        match_county_names(listing_counts, counties)
        .groupBy("stateabbr", "county", "matches", "found_code")
        .agg(
            F.sum("count").alias("listings"),
            count_listings_where(isnull("own_code")).alias("missing_code"),
            count_listings_where(col("own_code") != col("found_code")).alias(
                "other_code"
            ),
        )
        .withColumnRenamed("found_code", "countyfipscode")
    )


def get_adjacent_county_pairs(adjacency: DataFrame) -> DataFrame:
    """Return distinct pairs of adjacent counties, with ``county_a`` < ``county_b``."""
    pair_cols = ("countyfipscode", "neighborfipscode")
    return (
        adjacency.select(
            least(*pair_cols).alias("county_a"), greatest(*pair_cols).alias("county_b")
        )
        .filter(col("county_a") != col("county_b"))
        .distinct()
    )


def collect_nearby_counties(adjacency: DataFrame) -> DataFrame:
    """Return each county in ``adjacency`` with a ``vicinity`` array of itself and its neighbors."""
    pair = array("countyfipscode", "neighborfipscode")
    return (
        adjacency.select(pair.alias("pair"), explode(pair).alias("member"))
        .select(explode("pair").alias("countyfipscode"), "member")
        .groupBy("countyfipscode")
        .agg(collect_set("member").alias("vicinity"))
    )


def with_nearby_counties(df: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Explode each row into one per ``nearby`` county: its own and each adjacent one."""
    vicinity = coalesce("vicinity", array("countyfipscode"))
    return (
        join_many_to_one(df, collect_nearby_counties(adjacency), ["countyfipscode"])
        .withColumn("nearby", explode(vicinity))
        .drop("vicinity")
    )
