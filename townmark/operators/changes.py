"""Apply the change feed, in which each update is a full new version of a listing.

Versions are ordered by ``modifiedat``, then by ``updateid``, with nulls first in both. A baseline
listing has no ``updateid``, so any update with the same ``modifiedat`` supersedes it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from townmark.model import PLACE_KEY
from townmark.operators.joins import flag_ids, join_many_to_one

KEPT = "kept"


def _version_sort_key(*payload_cols: str) -> Column:
    """Return a struct that sorts the versions of a listing from oldest to newest."""
    return struct("modifiedat", "updateid", *payload_cols)


def to_baseline_versions(listings: DataFrame) -> DataFrame:
    """Convert listings to baseline versions by adding a null ``updateid``."""
    return listings.withColumn("updateid", lit(None).cast("bigint"))


def _filter_to_updated_listings(
    versions: DataFrame, updates: DataFrame, with_repeats: bool = False
) -> DataFrame:
    """Filter ``versions`` to the listings in ``updates``, without a shuffle for small batches.

    ``with_repeats`` also returns rows with a duplicate or null ID. Their other columns are null
    unless the listing is updated. Finding these rows requires a shuffle of all IDs.
    """
    updated_ids = updates.select("listingid").distinct()
    if not with_repeats:
        return join_many_to_one(versions, updated_ids, ["listingid"], "left_semi")
    is_updated = col("updated")
    value_cols = versions.drop("listingid").columns
    return (
        flag_ids(versions, updated_ids, "updated")
        .withColumns({name: when(is_updated, col(name)) for name in value_cols})
        .withColumn("copies", count("*").over(Window.partitionBy("listingid")))
        .filter(is_updated | (col("copies") > 1) | isnull("listingid"))
        .select(*versions.columns)
    )


def get_stored_versions(
    stored: DataFrame, updates: DataFrame, with_repeats: bool = False
) -> DataFrame:
    """Return the stored version key of each listing in ``updates``.

    ``with_repeats`` also returns stored rows with a duplicate or null ID in the same pass.
    """
    versions = stored.select("listingid", _version_sort_key().alias("stored"))
    return _filter_to_updated_listings(versions, updates, with_repeats)


def select_updates_to_apply(
    stored: DataFrame, updates: DataFrame, stored_versions: DataFrame | None = None
) -> DataFrame:
    """Return each listing's latest update and its ``action``, if newer than any stored version.

    Partial aggregation reduces frequently updated listings to one row per task before the shuffle.
    If ``stored_versions`` (from ``get_stored_versions``) is provided, the stored table is not read.
    """
    payload = struct(*updates.drop("listingid").columns)
    stored_versions = (
        get_stored_versions(stored, updates)
        if stored_versions is None
        else stored_versions
    )
    is_new = isnull("stored")
    return (
        updates.groupBy("listingid")
        .agg(max_by(payload, _version_sort_key()).alias("newest"))
        .select("listingid", "newest.*")
        .join(stored_versions, "listingid", "left")
        .filter(is_new | (_version_sort_key() > col("stored")))
        .withColumn("action", when(is_new, "inserted").otherwise("updated"))
        .drop("stored")
    )


def upsert(stored: DataFrame, updates_to_apply: DataFrame) -> DataFrame:
    """Upsert the result of ``select_updates_to_apply``, marking unchanged listings as 'kept'."""
    unchanged = join_many_to_one(
        stored, updates_to_apply.select("listingid"), ["listingid"], "left_anti"
    )
    return unchanged.withColumn("action", lit(KEPT)).unionByName(
        updates_to_apply.select(*stored.columns, "action")
    )


def get_latest_merged_updates(merged_updates: DataFrame) -> DataFrame:
    """Deduplicate updates across merges, keeping each listing's row with the highest ``merge``."""
    latest = max_by(struct(*merged_updates.drop("listingid").columns), "merge").alias(
        "newest"
    )
    return (
        merged_updates.groupBy("listingid").agg(latest).select("listingid", "newest.*")
    )


def _select_listing_places(enriched_listings: DataFrame) -> DataFrame:
    place = when(isnotnull("citycode"), struct(*PLACE_KEY))
    return enriched_listings.select(
        "listingid", "modifiedat", "updateid", place.alias("place")
    )


def build_initial_moves(enriched_listings: DataFrame) -> DataFrame:
    """Build the initial move log: one row per listing, with its ``place`` and a null ``left``."""
    return _select_listing_places(to_baseline_versions(enriched_listings)).withColumn(
        "left", when(lit(False), col("place"))
    )


def build_incremental_moves(log: DataFrame, enriched_updates: DataFrame) -> DataFrame:
    """Build the moves to append to the log, skipping listings that are already up to date."""
    logged_versions = _filter_to_updated_listings(log.drop("left"), enriched_updates)
    version_key = _version_sort_key("place")
    return (
        logged_versions.withColumn("logged", version_key)
        .unionByName(_select_listing_places(enriched_updates), allowMissingColumns=True)
        .groupBy("listingid")
        .agg(F.max(version_key).alias("after"), F.max("logged").alias("before"))
        .filter(~equal_null("after", "before"))
        .select("listingid", "after.*", col("before.place").alias("left"))
    )


def cluster_by_listing_id(moves: DataFrame) -> DataFrame:
    """Range-partition and sort moves by listing ID so that point lookups read few Parquet pages."""
    return moves.repartitionByRange("listingid").sortWithinPartitions("listingid")


def standing_moves(log: DataFrame) -> DataFrame:
    """Compact the log to each listing's latest version, as a no-op move that affects no totals."""
    return cluster_by_listing_id(
        log.groupBy("listingid")
        .agg(F.max(_version_sort_key("place")).alias("newest"))
        .select("listingid", "newest.*", col("newest.place").alias("left"))
    )


def compute_initial_totals(moves: DataFrame) -> DataFrame:
    """Count listings per place from the result of ``build_initial_moves``."""
    return (
        moves.filter(isnotnull("place"))
        .select("place.*")
        .groupBy(*PLACE_KEY)
        .agg(count("*").alias("listings"), lit(0).cast("bigint").alias("net_change"))
    )


def summed(bookings: DataFrame) -> DataFrame:
    """Sum ``listings`` and ``net_change`` per place, dropping places where both sums are zero."""
    return (
        bookings.groupBy(*PLACE_KEY)
        .agg(
            F.sum("listings").alias("listings"), F.sum("net_change").alias("net_change")
        )
        .filter((col("listings") != 0) | (col("net_change") != 0))
    )


def compute_total_deltas(moves: DataFrame) -> DataFrame:
    """Compute the change in each place's totals from listings moving in and out."""
    moves = moves.filter(~equal_null("place", "left"))

    def build_deltas(place_col: str, delta: int) -> DataFrame:
        delta_cols = (lit(delta).alias(name) for name in ("listings", "net_change"))
        return moves.filter(isnotnull(place_col)).select(f"{place_col}.*", *delta_cols)

    return summed(build_deltas("place", 1).union(build_deltas("left", -1)))
