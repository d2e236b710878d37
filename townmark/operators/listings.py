"""Filter, aggregate and profile listings before they are joined to the lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    xxhash64,
)

from townmark.functions import names
from townmark.functions.scope import in_scope, scope_outcome
from townmark.model import LOOKUP_KEY

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14


def filter_in_scope(listings: DataFrame) -> DataFrame:
    """Return the in-scope listings with the lookup key columns added."""
    # In-scope names are never null. Making the column non-nullable stops later joins from
    # pushing down a null check that would normalize every name a second time.
    normalized_name = coalesce(names.normalize("postalcity"), lit(""))
    return listings.filter(in_scope()).withColumns(
        {"stateabbr": col("stateorprovince"), "citynamenorm": normalized_name}
    )


def count_combos(listings: DataFrame) -> DataFrame:
    """Count in-scope ``listings`` per combo (state, county and normalized city name).

    Reports build on these counts instead of individual listings to avoid skew: partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    return (
        filter_in_scope(listings).groupBy(*LOOKUP_KEY).agg(count("*").alias("listings"))
    )


def audit_scope(listings: DataFrame) -> DataFrame:
    """Count all listings by source partner and by the scope rule that excludes them, if any."""
    return listings.groupBy(
        col("listingsourcebusinesspartner").alias("partner"),
        scope_outcome().alias("outcome"),
    ).agg(count("*").alias("listings"))


def build_spelling_keys(listings: DataFrame) -> DataFrame:
    """Return each distinct raw city name with its listing count, normalized form and match keys."""
    return (
        listings.filter(isnotnull("postalcity"))
        .groupBy("postalcity")
        .agg(count("*").alias("listings"))
        .withColumn("norm", names.normalize("postalcity"))
        .withColumns(
            {
                "strict_key": names.strict_key("norm"),
                "variant_key": names.variant_key("norm"),
                "loose_key": names.loose_key("norm"),
                "census_key": names.census_key("norm"),
            }
        )
    )


def _estimate_distinct(*columns: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS))


def estimate_spellings(listings: DataFrame) -> DataFrame:
    """Estimate distinct in-scope spellings and combos per state, shuffling only HLL sketches."""
    return (
        filter_in_scope(listings)
        .groupBy("stateabbr")
        .agg(
            count("*").alias("listings"),
            _estimate_distinct("postalcity").alias("spellings"),
            _estimate_distinct("countyfipscode", "citynamenorm").alias("combos"),
        )
    )
