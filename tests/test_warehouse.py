"""Tests that jobs sharing a warehouse read earlier jobs' output and write only changed data."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import fix, listing, row, ruling, update, values
from tests.comparing import assert_same_rows
from townmark.plans import (
    audits,
    cascade,
    fixes,
    history,
    housekeeping,
    loads,
    reloads,
    serving,
    serving_table,
    upkeep,
)
from townmark.plans.workspace import Workspace
from townmark.sources import filesystem

TOWNS = [f"TOWN {letter}" for letter in "ABCDEFGHIJKL"]
LOOKUP = [row(town, f"{number:04d}") for number, town in enumerate(TOWNS)] + [
    row("MOUNT OPEN")
]
LISTINGS = [listing(number, TOWNS[number % 12]) for number in range(120)] + [
    listing(120, "Mount Open")
]


@pytest.fixture
def folder(inputs) -> str:
    return inputs(
        place_lookup=LOOKUP,
        listings=LISTINGS,
        dot_places=[row("Mt Open", "0000")],
        listing_updates=[
            update(1, 500, "Town A", at=1),
            update(2, 1, "Mount Open", at=1),
        ],
        dropdown_picks=[{"pickid": 1, "stateabbr": "AA", "citycode": "0000"}],
    )


def row_counts_by_file(warehouse: str) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(warehouse).rglob("*.parquet")
    }


def count_files_read(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_read_place_skips_most_files_in_state_partition(spark, folder, warehouse):
    serving.stamp_listings(spark, folder, warehouse)
    state_files = [
        file for file in row_counts_by_file(warehouse) if "place_state=AA" in file.parts
    ]
    place_df = Workspace(spark, folder, warehouse).serving.read_place("AA", "0003")
    assert place_df.count() == 10 and (
        count_files_read(place_df),
        len(state_files),
    ) == (1, 3)


def test_merge_and_incremental_enrichment_write_only_changed_rows(
    spark, folder, inputs, warehouse
):
    def count_rows_added(job) -> int:
        before = row_counts_by_file(warehouse)
        job(spark, folder, warehouse)
        after = row_counts_by_file(warehouse)
        assert before.items() <= after.items()
        return sum(after.values()) - sum(before.values())

    def read_ids() -> list[int]:
        table = Workspace(spark, folder, warehouse).serving
        return values(
            table.read_place("AA", "0000").filter("postalcity <> 'TOWN A'"), "listingid"
        )

    assert count_rows_added(serving.stamp_listings) == 121
    assert count_rows_added(serving.merge_listing_updates) == 2
    assert count_rows_added(serving.merge_listing_updates) == 0
    cascade.fill_from_dot(spark, folder, warehouse)
    assert count_rows_added(serving.restamp_changed_listings) == 1
    assert read_ids() == [1, 120, 500]

    upkeep.undo_dot_matches(spark, folder, warehouse)
    inputs(
        listing_updates=[
            update(3, 500, "Mount Open", at=2),
            update(4, 1, "Town B", at=0),
        ]
    )
    assert count_rows_added(serving.merge_listing_updates) == 1
    assert read_ids() == [1, 120]
    changed_df = serving.restamp_changed_listings(spark, folder, warehouse)
    assert (
        values(changed_df, "listingid", "change") == [(1, "lost"), (120, "lost")]
        and read_ids() == []
    )

    incremental_df = Workspace(spark, folder, warehouse).serving.read()
    assert count_rows_added(serving.stamp_listings) == 122
    assert_same_rows(incremental_df, Workspace(spark, folder, warehouse).serving.read())


def test_excess_merges_are_compacted_into_new_base(
    spark, folder, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(serving_table, "MAX_MERGES", 1)
    serving.merge_listing_updates(spark, folder, warehouse)
    inputs(listing_updates=[update(3, 500, "Town B", at=2)])
    merged_df = serving.merge_listing_updates(spark, folder, warehouse).filter(
        "action <> 'kept'"
    )
    assert values(merged_df, "listingid", "action") == [(500, "updated")]
    table = Workspace(spark, folder, warehouse).serving
    assert (table.state.merges, table.state.base_rows) == ([], 122)
    assert 500 in values(table.read_place("AA", "0001"), "listingid")


def test_reports_reflect_merged_updates_lookup_changes_and_new_input(
    spark, folder, inputs, warehouse, plan_of
):
    def count_first_town_listings() -> int:
        listing_count = serving.listings_for_places(spark, folder, warehouse).count()
        assert values(serving.place_totals(spark, folder, warehouse))[0][:3] == (
            "AA",
            "0000",
            listing_count,
        )
        return listing_count

    serving.merge_listing_updates(spark, folder, warehouse)
    assert count_first_town_listings() == 11
    assert "place_lookup" not in plan_of(serving.place_totals(spark, folder, warehouse))
    cascade.fill_from_dot(spark, folder, warehouse)
    assert count_first_town_listings() == 13
    inputs(listings=[*LISTINGS, listing(121, "Town A")])
    assert count_first_town_listings() == 14


def test_dashboard_refresh_is_atomic_and_idempotent(spark, inputs, warehouse, stop_at):
    folder = inputs(
        place_lookup=[
            row("ABEL", "0001"),
            row("ABEL", "0001", county=2),
            row("ELM", "0002"),
        ],
        listings=[
            listing(1, "Abel", listprice=10),
            listing(2, "Elm"),
            listing(3, "Abel"),
        ],
        listing_updates=[
            *[update(1, 2, "Abel", at=1, county=2, listprice=25)] * 2,
            update(2, 3, "Abel", at=1, isdeleted=True),
            update(3, 4, "Abel", at=1, listprice=0),
            update(4, 1, "Elm", at=-1),
        ],
    )
    expected = [
        ("AA", "0001", "Abel, AA", 3, 2, 2, 2, 17.5),
        ("AA", "0002", "Elm, AA", 0, 0, 0, 0, None),
    ]
    assert values(serving.refresh_dashboard(spark, folder, warehouse)) == expected
    inputs(listing_updates=[])
    assert values(serving.refresh_dashboard(spark, folder, warehouse)) == expected

    inputs(listing_updates=[update(5, 5, "Abel", at=2)])
    with stop_at(serving.MARKET):
        serving.refresh_dashboard(spark, folder, warehouse)
    tables = serving.dashboard_tables(Workspace(spark, folder, warehouse))
    assert [sum(values(table, "listings")) for table in tables.values()] == [3] * 4


def test_matching_uses_loaded_reference_data_until_reload(
    spark, inputs, warehouse, stop_at
):
    folder = inputs(
        place_lookup=[
            row("ABEL"),
            row("BROOK"),
            row("ELM"),
            row("FEN"),
            row("GLEN", "0009"),
        ],
        dot_places=[row(name, "0001") for name in ("Abel", "Brook", "Elm", "New")],
        listings=[listing(1, "Abel"), listing(2, "New"), listing(3, "New")],
        manual_fixes=[fix(1, "reject", "NEW", oldcode="0005")],
    )
    loads.dot_file_load(spark, folder, warehouse)
    corrected = {"Abel": "2", "Brook": "1", "Fen": "3", "New": "145"}
    inputs(
        dot_places=[
            row(name, f"000{digit}") for name in corrected for digit in corrected[name]
        ]
    )
    matched_df = cascade.apply_codes(spark, folder, warehouse)
    assert values(matched_df, "citycode") == [*["0001"] * 4, "0009", None]

    with stop_at("place_lookup"):
        reloads.reload_authorities(spark, folder, warehouse)
    assert Workspace(spark, folder, warehouse).lookup_table.latest == 1
    code_changes_df = reloads.reload_authorities(spark, folder, warehouse)
    assert values(code_changes_df.drop("stateabbr", "countyfipscode")) == [
        ("ABEL", "0001", "0002", "changed", 1),
        ("BROOK", "0001", "0001", "same", 0),
        ("ELM", "0001", None, "lost", 0),
        ("FEN", None, "0003", "gained", 0),
        ("NEW", "0001", "0001,0004", "changed", 2),
    ]


def test_audit_and_history_jobs_read_backups(spark, inputs, warehouse):
    lookup = [row("ABEL", "L0002"), row("FEN", "L0001")]
    old_snapshot = [row("GLEN", "0007", snapshotdate=date(2020, 1, 1))]
    folder = inputs(place_lookup=lookup, lookup_snapshots=old_snapshot)
    for job in (
        history.publish_lookup,
        fixes.renumber_minted_codes,
        history.publish_lookup,
    ):
        job(spark, folder, warehouse)
    recycled_df = audits.recycled_minted_codes(spark, folder, warehouse).drop(
        "snapshotdate"
    )
    assert values(recycled_df) == [
        ("L0001", "AA|FEN", "AA|ABEL"),
        ("L0002", "AA|ABEL", "AA|FEN"),
    ]
    periods_df = history.lookup_code_history(spark, folder, warehouse)
    assert values(
        periods_df.selectExpr("citynamenorm", "citycode", "valid_to IS NULL")
    ) == [
        ("ABEL", "L0001", True),
        ("FEN", "L0002", True),
        ("GLEN", "0007", False),
    ]
    diff_df = history.diff_saved_versions(spark, "no inputs", warehouse, between=(2, 1))
    old_side_df = diff_df.filter("side = 'old' AND old_version = 1 AND new_version = 2")
    assert values(old_side_df, "citynamenorm", "citycode") == [
        ("ABEL", "L0002"),
        ("FEN", "L0001"),
    ]


def test_history_can_be_built_from_backups_alone(spark, folder, warehouse):
    history.publish_lookup(spark, folder, warehouse)
    assert (
        values(history.place_successors(spark, "no inputs", warehouse), "fate")
        == ["kept"] * 12
    )


def test_expiry_retains_data_for_later_jobs(
    spark, folder, inputs, warehouse, stop_at, commits
):
    inputs(name_rulings=[ruling("MOUNT OPEN", "mint")], dot_places=[])
    setup_jobs = (
        serving.stamp_listings,
        serving.stamp_listings,
        serving.merge_listing_updates,
    )
    setup_jobs += (history.publish_lookup, upkeep.mint_local_codes, upkeep.undo_mints)
    for job in (*setup_jobs, fixes.apply_manual_fixes, history.publish_lookup):
        job(spark, folder, warehouse)
    with stop_at("place_lookup"):
        cascade.apply_codes(spark, folder, warehouse)

    report = housekeeping.expire_superseded_data(spark, folder, warehouse).collect()
    assert all(
        Path(entry.folder).exists() == (entry.fate != "removed") for entry in report
    )
    removed = {
        entry.table_name.split("-")[0] for entry in report if entry.fate == "removed"
    }
    assert removed == {"place_lookup", "stamped_listings", "runs/apply_manual_fixes"}

    cascade.apply_codes(spark, folder, warehouse)
    assert commits.count("fill_from_dot") == 1
    assert values(upkeep.mint_incremental(spark, folder, warehouse), "citycode") == [
        "L0002"
    ]
    assert fixes.split_homonyms(spark, folder, warehouse).isEmpty()
    assert Workspace(spark, folder, warehouse).serving.read().count() == 122
    assert history.restore_lookup(spark, folder, warehouse, version=1).count() == len(
        LOOKUP
    )


def test_expiry_reports_but_retains_other_process_data(
    spark, folder, warehouse, monkeypatch
):
    for _ in range(2):
        loads.dot_file_load(spark, folder, warehouse)
    row_counts_before = row_counts_by_file(warehouse)
    monkeypatch.setattr(filesystem, "_own_folders", set())
    report_df = housekeeping.expire_superseded_data(spark, folder, warehouse)
    assert values(report_df, "fate") == ["current"] * 2 + ["expired"] * 2
    assert row_counts_by_file(warehouse) == row_counts_before
