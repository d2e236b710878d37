"""Tests for coverage metrics, code history and version diffs against hand-computed examples."""

from datetime import date

from tests.building import listing, row, values
from townmark.plans import history, reports


def listings_for_cities(*cities: str) -> list[dict]:
    return [listing(listing_id, city) for listing_id, city in enumerate(cities)]


def test_coverage_is_weighted_by_listing(spark, inputs):
    listings = [
        *listings_for_cities("Abel", "Abel", "Abel", "Junk"),
        listing(9, "Abel", state=None),
    ]
    input_dir = inputs(place_lookup=[row("ABEL", "0001")], listings=listings)
    assert values(reports.coverage_summary(spark, input_dir)) == [
        ("all", None, 5, 3, 60.0),
        ("state", "AA", 4, 3, 75.0),
        ("state", None, 1, 0, 0.0),
    ]


def test_normalization_yield_counts_incremental_matches_per_rule(spark, inputs):
    official_name = "ST ABEL MT ELM HTS"
    raw_names = [
        official_name,
        official_name.lower(),
        f"{official_name}.",
        official_name.replace(" ", "  "),
        official_name.replace("ST", "SAINT"),
        official_name.replace("MT", "MOUNT"),
        f"{official_name} TWP",
        official_name.replace("HTS", "HGTS"),
        official_name.replace(" ", ""),
    ]
    input_dir = inputs(
        dot_places=[row(official_name, "0001")],
        listings=listings_for_cities(*raw_names),
    )
    assert values(reports.normalization_rule_yield(spark, input_dir)) == [
        (rule, rule + 1, 1) for rule in range(9)
    ]


def test_missing_key_or_code_change_closes_validity_period(spark, inputs):
    months = [date(2026, month, 1) for month in range(1, 6)]
    name_codes = [
        ("ABEL", "0001"),
        ("ABEL", "0001"),
        ("ELM", None),
        ("ABEL", "0001"),
        ("ABEL", None),
    ]
    input_dir = inputs(
        lookup_snapshots=[
            row(*pair, snapshotdate=month) for pair, month in zip(name_codes, months)
        ]
    )
    periods_df = history.lookup_code_history(spark, input_dir).filter(
        "citynamenorm = 'ABEL'"
    )
    assert values(periods_df, "valid_from", "valid_to", "citycode") == [
        (months[0], months[2], "0001"),
        (months[3], months[4], "0001"),
        (months[4], None, None),
    ]


def test_version_diff_lists_changes_since_latest_snapshot_or_backup(
    spark, inputs, warehouse
):
    input_dir = inputs(
        lookup_snapshots=[row(name, snapshotdate=date(2026, 1, 1)) for name in "ABCC"],
        place_lookup=[row("B", notes=""), row("C"), row("D")],
    )
    changes_df = history.lookup_version_diff(spark, input_dir, warehouse)
    assert values(changes_df, "citynamenorm", "side", "change") == [
        ("A", "old", "removed"),
        ("B", "new", "changed"),
        ("B", "old", "changed"),
        ("D", "new", "added"),
    ]
    history.publish_lookup(spark, input_dir, warehouse)
    assert history.lookup_version_diff(spark, input_dir, warehouse).isEmpty()
