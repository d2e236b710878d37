"""Tests that medians are exact for any market size and need only one shuffle for small markets."""

import random
from statistics import median

import pytest
from pyspark.sql.functions import col

from tests.building import values
from townmark.operators import medians


def test_small_markets_use_single_shuffle(spark, plan_of):
    market = (col("id") % 300).alias("market")
    price = (col("id") + 1).alias("listprice")
    medians_df = medians.compute_median_prices(
        spark.range(900).select(market, price), ["market"]
    )
    assert plan_of(medians_df).count("hashpartitioning") == 1
    assert values(medians_df) == [(n, 3, 3, n + 301.0) for n in range(300)]


@pytest.mark.parametrize("busy_listings", [0, 6, 1000])
def test_medians_are_exact_for_large_and_small_markets(
    spark, monkeypatch, plan_of, busy_listings
):
    monkeypatch.setattr(medians, "BUSY_LISTINGS", busy_listings)
    monkeypatch.setattr(medians, "BUSY_SAMPLE", 1.0)
    rng = random.Random(1)
    price_pool = [None, -5, 0, 1, 2, 1000, 1001, 1002, 5000, 2**63 - 1]
    market_prices = [
        rng.choices(price_pool, k=size) for size in [*range(1, 13)] * 5 + [300, 301]
    ]
    market_prices += [[None], [0] * 9, [2**63 - 1] * 2, [2**63 - 1] * 8]
    rows = [
        (market_id, price)
        for market_id, prices in enumerate(market_prices)
        for price in prices
    ]
    listings_df = spark.createDataFrame(rows, "market long, listprice long")

    expected = []
    for market_id, prices in enumerate(market_prices):
        valid_prices = [float(price) for price in prices if price and price > 0]
        expected.append(
            (
                market_id,
                len(prices),
                len(valid_prices),
                median(valid_prices) if valid_prices else None,
            )
        )
    medians_df = medians.compute_median_prices(listings_df, ["market"])
    assert ("band#" in plan_of(medians_df)) == (busy_listings < 300)
    assert values(medians_df) == expected
