"""Streaming aggregations over enriched listing updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    pmod,
    posexplode,
    struct,
    unix_micros,
)

from townmark.model import GAP, LOOKUP_KEY, OUT_OF_SCOPE
from townmark.operators.coverage import percent

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def daily_coverage(enriched_df: DataFrame) -> DataFrame:
    """Count in-scope, coded and late updates per UTC modification date and partner.

    An update is late if it was received more than a day after the modification. Results are
    independent of the session time zone.
    """
    modified_micros = unix_micros("modifiedat")
    day_start_micros = modified_micros - pmod(modified_micros, MICROS_PER_DAY)
    day = date_from_unix_date((day_start_micros / MICROS_PER_DAY).cast("int"))
    is_late = unix_micros("receivedat") - modified_micros > MICROS_PER_DAY
    partner = col("listingsourcebusinesspartner").alias("partner")
    return (
        enriched_df.filter(col("status") != OUT_OF_SCOPE)
        .select(
            "updateid", day.alias("day"), partner, "citycode", is_late.alias("is_late")
        )
        .dropDuplicates(["updateid"])
        .groupBy("day", "partner")
        .agg(
            count("*").alias("updates"),
            count("citycode").alias("coded_updates"),
            count_if("is_late").alias("late_updates"),
        )
        .withColumn("coverage_pct", percent("coded_updates", "updates"))
    )


def aggregate_gap_metrics(enriched_df: DataFrame) -> DataFrame:
    """Compute distinct update and listing counts and first and last arrival times per gap.

    Streaming does not support exact distinct counts, so each update is exploded into one row for
    its update ID and one for its listing ID, then deduplicated. Only gaps are kept in state.
    """
    exploded_ids = posexplode(array("updateid", "listingid")).alias("kind", "id")
    is_update = col("kind") == 0
    return (
        enriched_df.filter(col("status") == GAP)
        .select(*LOOKUP_KEY, "receivedat", exploded_ids)
        .dropDuplicates([*LOOKUP_KEY, "kind", "id"])
        .groupBy(*LOOKUP_KEY)
        .agg(
            count_if(is_update).alias("updates"),
            count_if(~is_update).alias("listings"),
            F.min("receivedat").alias("first_seen"),
            F.max("receivedat").alias("last_seen"),
        )
    )


def newest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest ``aggregate_gap_metrics`` row per gap: the max, since counts only increase."""
    latest = F.max(struct("updates", "listings", "first_seen", "last_seen")).alias(
        "newest"
    )
    return sightings.groupBy(*LOOKUP_KEY).agg(latest).select(*LOOKUP_KEY, "newest.*")
