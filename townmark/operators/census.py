"""Classify lookup names using census municipality data.

Municipalities join to lookup rows on ``CENSUS_JOIN_KEY``. SAINT and MOUNT are normalized on both
sides; normalizing only one side would fail to match MT ABEL to the census name Mount Abel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    isnotnull,
    sort_array,
    when,
)

from townmark.functions import names
from townmark.functions.aggregates import has_multiple_values
from townmark.model import COUNTY_KEY

CENSUS_JOIN_KEY = [*COUNTY_KEY, "census_key"]


def with_census_key(lookup: DataFrame) -> DataFrame:
    return lookup.withColumn("census_key", names.census_key("citynamenorm"))


def with_municipality_census_key(municipalities: DataFrame) -> DataFrame:
    return municipalities.withColumn("census_key", names.abbreviate("basename"))


def find_multi_type_names(municipalities: DataFrame) -> DataFrame:
    """Find base names with multiple types in one county, listing each municipality's type."""
    types = array_join(sort_array(collect_list("municipalitytype")), " + ")
    return (
        municipalities.distinct()
        .groupBy(*COUNTY_KEY, "basename")
        .agg(
            types.alias("types"), has_multiple_values("municipalitytype").alias("dual")
        )
        .filter("dual")
        .drop("dual")
    )


def find_separable_townships(municipalities: DataFrame) -> DataFrame:
    """Find the base names of townships that share a name with a borough or city in their county."""
    municipality_type = col("municipalitytype")
    return (
        with_municipality_census_key(municipalities)
        .groupBy(*CENSUS_JOIN_KEY)
        .agg(
            F.min(when(municipality_type == "TOWNSHIP", col("basename"))).alias(
                "township"
            ),
            bool_or(municipality_type.isin("BOROUGH", "CITY")).alias("has_namesake"),
        )
        .filter(isnotnull("township") & col("has_namesake"))
        .drop("has_namesake")
    )


def find_township_only_names(municipalities: DataFrame) -> DataFrame:
    """Find names whose only municipality type in their county is township."""
    return (
        with_municipality_census_key(municipalities)
        .groupBy(*CENSUS_JOIN_KEY)
        .agg(bool_and(col("municipalitytype") == "TOWNSHIP").alias("alone"))
        .filter("alone")
        .drop("alone")
    )
