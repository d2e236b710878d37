"""Tests for the serving table and the dashboard queries."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.building import listing, row, update, values
from tests.comparing import assert_same_rows
from townmark.model import LOOKUP_KEY, IntegrityError
from townmark.operators import stamping
from townmark.plans import serving
from townmark.plans.serving_table import SERVING, ServingTable
from townmark.plans.workspace import Workspace

LOOKUP = [
    row("ABEL", "0001"),
    row("ABEL", "0001"),
    row("ABEL", "0001", county=2),
    row("ABEL", "0001", county=6, state="BB"),
    row("TWIN", "0002"),
    row("TWIN", "0003", county=2),
    row("TORN", "0002"),
    row("TORN", "0003"),
    row("OPEN"),
]
LISTINGS = [
    listing(1, "Abel"),
    listing(2, " abel,", county=2),
    listing(3, "Abel", county=6, state="BB"),
    listing(4, "Twin"),
    listing(5, "Twin", county=2),
    listing(6, "Torn"),
    listing(7, "Open"),
    listing(8, "Unknown"),
    listing(9, "Abel", isdeleted=True),
]


@pytest.fixture
def folder(inputs) -> str:
    return inputs(place_lookup=LOOKUP, listings=LISTINGS)


def serving_table(spark, folder, warehouse) -> ServingTable:
    return Workspace(spark, folder, warehouse).serving


def test_enriches_each_listing_once_and_leaves_unresolved_codes_null(spark, folder):
    assert values(
        serving.stamp_listings(spark, folder), "listingid", "status", "citycode"
    ) == [
        (1, "coded", "0001"),
        (2, "coded", "0001"),
        (3, "coded", "0001"),
        (4, "coded", "0002"),
        (5, "coded", "0003"),
        (6, "ambiguous", None),
        (7, "uncoded", None),
        (8, "gap", None),
        (9, "out_of_scope", None),
    ]


def test_place_totals_combine_multi_county_cities_and_separate_homonyms(spark, folder):
    assert values(serving.place_totals(spark, folder)) == [
        ("AA", "0001", 2, 2, 1),
        ("AA", "0002", 1, 1, 1),
        ("AA", "0003", 1, 1, 1),
        ("BB", "0001", 1, 1, 1),
    ]


def test_dropdown_labels_include_county_only_for_homonyms(spark, folder):
    labels = values(serving.place_dropdown(spark, folder), "label")
    assert labels == [
        "Abel, AA",
        "Abel, BB",
        "Twin (Shire 1 Co.), AA",
        "Twin (Shire 2 Co.), AA",
    ]


def test_read_place_uses_partition_pruning_and_predicate_pushdown(
    spark, folder, warehouse, capsys
):
    serving.stamp_listings(spark, folder, warehouse)
    place_df = serving_table(spark, folder, warehouse).read_place("AA", "0001")
    assert values(place_df, "listingid", "postalcity") == [(1, "Abel"), (2, " abel,")]
    place_df.explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("PartitionFilters") and "<=> AA" in line for line in plan
    )
    assert any(
        line.startswith("PushedFilters") and "citycode,0001" in line for line in plan
    )


def test_enrichment_with_join_fanout_is_not_committed(
    spark, folder, warehouse, monkeypatch
):
    def select_keys_without_dedup(lookup):
        return lookup.select(*LOOKUP_KEY, lit("coded").alias("status"), "citycode")

    monkeypatch.setattr(stamping, "resolve_keys", select_keys_without_dedup)
    with pytest.raises(IntegrityError, match="9 listings became 11"):
        serving.stamp_listings(spark, folder, warehouse)
    assert not serving_table(spark, folder, warehouse).table.exists()


def test_merge_is_atomic_and_idempotent(spark, inputs, warehouse, stop_at):
    updates = [
        update(1, 1, "Twin", at=0),
        update(2, 2, "Twin", at=-1),
        update(4, 3, "Twin", at=5),
        update(3, 3, "Abel", at=5),
        update(5, 3, "Abel", at=4),
    ]
    folder = inputs(
        place_lookup=LOOKUP, listings=LISTINGS[:2], listing_updates=updates * 2
    )
    with stop_at(SERVING, commit=2):
        serving.merge_listing_updates(spark, folder, warehouse)
    assert values(serving_table(spark, folder, warehouse).read(), "citycode") == [
        "0001",
        "0001",
    ]

    merged_df = serving.merge_listing_updates(spark, folder, warehouse)
    assert values(merged_df, "listingid", "citycode", "action") == [
        (1, "0002", "updated"),
        (2, "0001", "kept"),
        (3, "0002", "inserted"),
    ]
    first_merge_df = serving_table(spark, folder, warehouse).read()
    assert (
        values(serving.merge_listing_updates(spark, folder, warehouse), "action")
        == ["kept"] * 3
    )
    assert_same_rows(serving_table(spark, folder, warehouse).read(), first_merge_df)


def test_incremental_enrichment_matches_full_rebuild(
    spark, tangled_dir, warehouse, tmp_path
):
    assert not serving.restamp_changed_listings(spark, tangled_dir, warehouse).isEmpty()
    assert serving.restamp_changed_listings(spark, tangled_dir, warehouse).isEmpty()

    fresh_warehouse = str(tmp_path / "fresh")
    serving.stamp_listings(spark, tangled_dir, fresh_warehouse)
    incremental = serving_table(spark, tangled_dir, warehouse)
    assert incremental.table.latest == 2
    assert_same_rows(
        incremental.read(), serving_table(spark, tangled_dir, fresh_warehouse).read()
    )


def test_median_includes_duplicates_and_ignores_missing_prices(spark, inputs):
    prices_by_month = {1: [10, 10, 10, 50, 90], 2: [10, 15, None, 0], 3: [None, -1]}
    listings = [
        listing(10 * month + i, "Abel", listdate=date(2026, month, 28), listprice=price)
        for month in prices_by_month
        for i, price in enumerate(prices_by_month[month])
    ]
    summary_df = serving.place_market_summary(
        spark, inputs(place_lookup=LOOKUP, listings=listings)
    )
    assert values(
        summary_df, "month", "listings", "priced_listings", "median_price"
    ) == [
        (date(2026, 1, 1), 5, 5, 10.0),
        (date(2026, 2, 1), 4, 2, 12.5),
        (date(2026, 3, 1), 2, 0, None),
    ]
