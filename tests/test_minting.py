"""Tests that minting and renumbering never produce duplicate, unnecessary or recycled codes."""

from datetime import date

import pytest

from tests.building import adjacency_row, fix, row, ruling, values
from townmark.model import IntegrityError
from townmark.operators import minting
from townmark.plans import fixes, upkeep
from townmark.plans.fix_ledger import CODE_MAP_TABLE, FixLedger
from townmark.plans.workspace import Workspace


def test_mints_one_code_per_name_across_counties(spark, inputs):
    input_dir = inputs(
        place_lookup=[
            row("OLD", "L9999"),
            row("BROOK"),
            row("BROOK", county=2),
            row("ABEL", state="BB"),
            row("JUNK"),
        ],
        name_rulings=[
            ruling("BROOK", "mint"),
            ruling("BROOK", "not_a_place"),
            ruling("ABEL", "mint", state="BB"),
        ],
    )
    minted_rows = values(
        upkeep.mint_local_codes(spark, input_dir), "citycode", "citynamenorm"
    )
    assert minted_rows == [("L10000", "BROOK"), ("L10000", "BROOK"), ("L10001", "ABEL")]


def test_minted_code_collision_raises_without_writing_lookup(
    spark, inputs, warehouse, monkeypatch
):
    lookup_rows = [row("OLD", "L0001"), row("NEW")]
    input_dir = inputs(place_lookup=lookup_rows, name_rulings=[ruling("NEW", "mint")])
    monkeypatch.setattr(minting, "highest_number", lambda lookup: 0)
    with pytest.raises(IntegrityError, match="L0001"):
        upkeep.mint_local_codes(spark, input_dir, warehouse)
    assert not Workspace(spark, input_dir, warehouse).lookup_table.exists()


def test_incremental_mint_reuses_code_from_adjacent_county(
    spark, inputs, warehouse, stop_at
):
    input_dir = inputs(
        place_lookup=[
            row("ABEL", "0001", county=1),
            row("ABEL", "0002", county=4),
            *(row("ABEL", county=county) for county in (2, 3, 5)),
        ],
        county_adjacency=[
            adjacency_row(1, 2),
            adjacency_row(3, 1),
            adjacency_row(3, 4),
            adjacency_row(2, 5),
        ],
        lookup_snapshots=[row("GONE", "L0041", snapshotdate=date(2026, 1, 1))],
        name_rulings=[ruling("ABEL", "mint")],
    )
    with stop_at("place_lookup"):
        upkeep.mint_incremental(spark, input_dir, warehouse)
    decisions_df = upkeep.mint_incremental(spark, input_dir, warehouse)
    assert values(decisions_df, "countyfipscode", "action", "citycode") == [
        ("00002", "reused", "0001"),
        ("00003", "ambiguous", None),
        ("00005", "minted", "L0042"),
    ]
    version = Workspace(spark, input_dir, warehouse).lookup_table.version()
    assert version.properties == {upkeep.HIGHEST_MINTED: 42}


@pytest.mark.parametrize(
    "first_mint", [upkeep.mint_local_codes, upkeep.mint_incremental]
)
def test_undone_code_is_never_reissued(spark, inputs, warehouse, first_mint):
    input_dir = inputs(
        place_lookup=[row("ABEL"), row("BROOK")], name_rulings=[ruling("ABEL", "mint")]
    )
    assert values(first_mint(spark, input_dir, warehouse), "citycode") == ["L0001"]
    assert values(upkeep.undo_mints(spark, input_dir, warehouse), "undone_code") == [
        "L0001",
        None,
    ]

    inputs(name_rulings=[ruling("BROOK", "mint")])
    assert values(upkeep.mint_incremental(spark, input_dir, warehouse), "citycode") == [
        "L0002"
    ]


def test_renumbering_resolves_collisions_and_preserves_deliberate_groups(
    spark, inputs, warehouse
):
    input_dir = inputs(
        place_lookup=[
            row("ABEL", "L0007"),
            row("ELM", "L0007"),
            row("BROOK", "L9001"),
            row("BROOK TWP", "L9001"),
            row("BROOK", "L0003", county=2),
        ],
        manual_fixes=[fix(1, "homonym", "BROOK", newcode="L9001")],
    )
    renumbered_df = fixes.renumber_minted_codes(spark, input_dir, warehouse)
    assert values(renumbered_df, "citycode", "citynamenorm", "old_code") == [
        ("L0001", "ABEL", "L0007"),
        ("L0002", "BROOK", "L9001"),
        ("L0002", "BROOK TWP", "L9001"),
        ("L0003", "BROOK", "L0003"),
        ("L0004", "ELM", "L0007"),
    ]
    code_map_df = Workspace(spark, input_dir, warehouse).table(CODE_MAP_TABLE).read()
    assert set(values(code_map_df.filter("deliberate"), "new_code")) == {"L0002"}
    ledger = FixLedger(Workspace(spark, input_dir, warehouse))
    assert values(ledger.deliberate_codes(), "citycode") == ["L0002"]
