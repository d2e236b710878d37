"""Compute exact median prices without collecting a large market's prices in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    log2,
    nvl2,
    shiftright,
    size,
    sort_array,
    when,
)

from townmark.operators.joins import join_many_to_one
from townmark.sources.scratch import materialize

# Each log-scale price band is about 1% wide. All positive longs fit in 4,032 bands.
BANDS_PER_DOUBLING = 64

# Markets with up to roughly this many listings have their prices sorted in a single array.
BUSY_LISTINGS = 50_000

# Sample fraction, used only to detect large markets. Results always include every listing.
BUSY_SAMPLE = 0.01


def compute_median_prices(listings: DataFrame, market_cols: list[str]) -> DataFrame:
    """Compute ``listings``, ``priced_listings`` (price > 0) and their ``median_price`` per market.

    Most markets are small and need one shuffle. Price banding needs several, so it only pays off
    for large markets, where many listings share a band.
    """
    price = when(col("listprice") > 0, col("listprice")).alias("price")
    prices = materialize(listings.select(*market_cols, price)).dropna(
        subset=market_cols
    )
    sample_counts = prices.sample(BUSY_SAMPLE, seed=0).groupBy(*market_cols).count()
    hot_keys = materialize(
        sample_counts.filter(col("count") > BUSY_LISTINGS * BUSY_SAMPLE).drop("count")
    )
    if hot_keys.isEmpty():
        return _compute_medians_by_sorting(prices, market_cols)
    small_markets = _compute_medians_by_sorting(
        join_many_to_one(prices, hot_keys, market_cols, "left_anti"), market_cols
    )
    return small_markets.unionByName(
        _compute_medians_by_bands(
            join_many_to_one(prices, hot_keys, market_cols, "left_semi"), market_cols
        )
    )


def _compute_medians_by_sorting(
    listings: DataFrame, market_cols: list[str]
) -> DataFrame:
    num_priced = size("prices")
    lower, upper = (
        get("prices", shiftright(n, 1)) for n in (num_priced - 1, num_priced)
    )
    return (
        listings.groupBy(*market_cols)
        .agg(
            count("*").alias("listings"),
            sort_array(collect_list("price")).alias("prices"),
        )
        .withColumn("priced_listings", num_priced.cast("bigint"))
        .withColumn("median_price", (lower.cast("double") + upper) / 2)
        .drop("prices")
    )


def _compute_medians_by_bands(listings: DataFrame, market_cols: list[str]) -> DataFrame:
    """Compute listing counts and exact medians for markets of any size using price bands.

    Listings are pre-aggregated by price before the shuffle. A cumulative count over each market's
    bands locates the one or two containing the median, and only their prices are sorted.
    """
    band = coalesce(floor(log2("price") * BANDS_PER_DOUBLING), lit(-1))
    price_counts = materialize(
        listings.groupBy(*market_cols, "price").count()
    ).withColumns({"band": band, "priced": nvl2("price", "count", lit(0))})
    band_window = Window.partitionBy(*market_cols).orderBy("band")
    market_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_below = col("below")
    num_priced = col("priced_listings")
    median_bands = (
        price_counts.groupBy(*market_cols, "band")
        .agg(F.sum("count").alias("count"), F.sum("priced").alias("priced"))
        .withColumns(
            {
                "below": F.sum("priced").over(band_window) - col("priced"),
                "listings": F.sum("count").over(market_window),
                "priced_listings": F.sum("priced").over(market_window),
            }
        )
        .filter(
            (2 * num_below <= num_priced)
            & (2 * (num_below + col("priced")) >= num_priced)
        )
        .drop("count", "priced")
    )
    running_count = num_below + F.sum("priced").over(
        Window.partitionBy(*market_cols, "band").orderBy("price")
    )
    lower = F.min(when(2 * col("up_to") >= num_priced, col("price")))
    upper = F.min(when(2 * col("up_to") > num_priced, col("price")))
    return (
        price_counts.join(median_bands, [*market_cols, "band"])
        .withColumn("up_to", running_count)
        .groupBy(*market_cols, "listings", "priced_listings")
        .agg(((lower.cast("double") + upper) / 2).alias("median_price"))
    )
