"""Data quality reports for source file owners. Issues fixed upstream need no patching here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_distinct, lit, nvl2, size, when

from townmark.functions import names
from townmark.functions.aggregates import sorted_distinct_values
from townmark.model import COUNTY_KEY, LOOKUP_KEY, PLACE_KEY
from townmark.operators.edits import coded, uncoded


def find_coverable_gaps(gaps: DataFrame, authority: DataFrame) -> DataFrame:
    """Return gaps that match the authority on the strict key, with its code count and lowest code."""
    authority_codes = authority.groupBy(
        *COUNTY_KEY, col("citynamenorm").alias("match_key")
    ).agg(
        count_distinct("citycode").alias("dot_codes"),
        F.min("citycode").alias("dot_citycode"),
    )
    return (
        gaps.withColumn("match_key", names.strict_key("citynamenorm"))
        .join(authority_codes, [*COUNTY_KEY, "match_key"])
        .drop("match_key")
    )


def find_missed_codes(delivery: DataFrame, authority: DataFrame) -> DataFrame:
    """Join uncoded research rows to the authority on the loose key, keeping both raw spellings."""
    uncoded_rows = uncoded(delivery).select(
        *COUNTY_KEY,
        names.loose_key("citynamenorm").alias("match_key"),
        "county",
        col("cityname").alias("their_cityname"),
        col("notes").alias("their_note"),
    )
    authority_rows = authority.select(
        *COUNTY_KEY,
        names.loosen("citynamenorm").alias("match_key"),
        col("cityname").alias("dot_cityname"),
        col("citycode").alias("dot_citycode"),
    )
    return (
        uncoded_rows.distinct()
        .join(authority_rows.distinct(), [*COUNTY_KEY, "match_key"])
        .select(
            "stateabbr",
            "county",
            "countyfipscode",
            "their_cityname",
            "dot_cityname",
            "dot_citycode",
            "their_note",
        )
    )


def profile_cross_county_flag(delivery: DataFrame) -> DataFrame:
    """Count rows per flag value: total, uncoded, and where the flag equals the place's county count."""
    county_counts = (
        coded(delivery)
        .groupBy(*PLACE_KEY)
        .agg(count_distinct("countyfipscode").alias("span"))
    )
    matches_county_count = col("crosscountyflag") == col("span").cast("string")
    return (
        delivery.distinct()
        .groupBy(*PLACE_KEY, "crosscountyflag")
        .count()
        .join(county_counts, PLACE_KEY, "left")
        .groupBy("crosscountyflag")
        .agg(
            F.sum("count").alias("lookup_rows"),
            F.sum(nvl2("citycode", lit(0), "count")).alias("uncoded_rows"),
            F.sum(when(matches_county_count, col("count")).otherwise(0)).alias(
                "agreeing_rows"
            ),
        )
    )


def find_authority_duplicates(authority: DataFrame, combos: DataFrame) -> DataFrame:
    """Return strict keys with multiple codes in one county, with the count of affected listings."""
    listing_counts = combos.groupBy(
        *COUNTY_KEY, names.strict_key("citynamenorm").alias("citynamenorm")
    ).agg(F.sum("listings").alias("listings"))
    return (
        authority.groupBy(*LOOKUP_KEY)
        .agg(
            sorted_distinct_values("citycode").alias("codes"),
            count_distinct("cityname").alias("spellings"),
        )
        .filter(size("codes") > 1)
        .withColumn("codes", array_join("codes", ","))
        .join(listing_counts, LOOKUP_KEY, "left")
        .fillna({"listings": 0})
    )
