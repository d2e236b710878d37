"""Tests that approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import product
from random import Random
from string import ascii_uppercase

import pytest

from tests.building import listing, row, ruling, values, write_inputs
from tests.comparing import connect
from townmark.plans import reports, serving
from townmark.plans.common_sql import CODED_LISTINGS, ENRICHED_LISTINGS


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    """Write skewed, high-cardinality inputs and return their directory.

    One place has a third of the listings, and the distinct junk names exceed any sketch's capacity.
    """
    rng = Random(3)
    junk_names = ["".join(letters) for letters in product(ascii_uppercase, repeat=4)]
    cities = ["Abelton"] * 40_000 + rng.sample(junk_names, 60_000)
    cities += [junk_names[int(rng.paretovariate(0.5)) % 5000] for _ in range(20_000)]
    listings = [
        listing(listing_id, city, listprice=rng.randrange(10**6))
        for listing_id, city in enumerate(rng.sample(cities, len(cities)))
    ]
    lookup_rows = [row("ABELTON", "0001")]
    return write_inputs(
        tmp_path_factory.mktemp("tail"), listings=listings, place_lookup=lookup_rows
    )


@pytest.fixture(params=["tangled_dir", "long_tail_dir", "empty"])
def folder(request, inputs) -> str:
    return (
        inputs() if request.param == "empty" else request.getfixturevalue(request.param)
    )


def test_approx_spelling_counts_are_within_five_percent(spark, folder):
    exact_counts = connect(folder).sql(f"""
        SELECT stateabbr, count(*), count(DISTINCT postalcity),
               count(DISTINCT (countyfipscode, citynamenorm))
        FROM {ENRICHED_LISTINGS} WHERE in_scope GROUP BY ALL ORDER BY ALL""")
    assert values(reports.approx_spelling_counts(spark, folder)) == [
        (
            state,
            listing_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for state, listing_count, *distinct_counts in exact_counts.fetchall()
    ]


def test_approx_quartiles_are_observed_prices_within_rank_tolerance(spark, folder):
    exact_prices = connect(folder).sql(f"""
        SELECT (stateabbr, citycode), list(listprice ORDER BY listprice)
        FROM {CODED_LISTINGS} WHERE listprice > 0 GROUP BY ALL""")
    prices_by_place = dict(exact_prices.fetchall())
    estimates = values(serving.approx_place_price_quantiles(spark, folder))

    assert [estimate[:2] for estimate in estimates] == sorted(prices_by_place)
    for state, code, price_count, *quartiles in estimates:
        prices = prices_by_place[state, code]
        assert price_count == len(prices) and quartiles == sorted(quartiles)
        for quantile, price in zip((0.25, 0.5, 0.75), quartiles):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(rank - quantile * price_count) <= 0.01 * price_count + 1
                for rank in ranks
            )
