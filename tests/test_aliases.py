"""Tests for adding aliases from spelling variants and name rulings."""

from tests.building import listing, row, ruling, values
from townmark.plans import upkeep
from townmark.plans.workspace import Workspace


def test_spelling_alias_requires_unique_code_in_county(spark, inputs):
    raw_cities = [("Abel Hgts", 1), ("Abel Hgts", 2), ("Elm Boro", 1), ("12 Boro", 1)]
    input_dir = inputs(
        place_lookup=[
            row("ABEL HEIGHTS", "0001"),
            row("ELM", "0002"),
            row("ELM TWP", "T0002"),
            row(" TWP", "0003"),
        ],
        listings=[
            listing(listing_id, *city) for listing_id, city in enumerate(raw_cities)
        ],
    )
    added = values(
        upkeep.add_fold_aliases(spark, input_dir), "citynamenorm", "citycode", "notes"
    )
    assert added == [("ABEL HGTS", "0001", "folded alias of ABEL HEIGHTS")]


def test_alias_ruling_assigns_target_code_and_is_not_transitive(
    spark, inputs, warehouse
):
    input_dir = inputs(
        place_lookup=[
            row("ABELTON", "0001", citydisplayname="ABELTON (SHIRE 1, AA)"),
            row("BROOK", "0002", county=2),
            *(row(name) for name in ("ABE", "AB", "BOTH")),
        ],
        listings=[listing(1, "Abe", county=2)],
        name_rulings=[
            ruling("ABE", "alias", "ABELTON"),
            ruling("AB", "alias", "ABE"),
            ruling("BOTH", "alias", "ABELTON"),
            ruling("BOTH", "alias", "BROOK"),
        ],
    )
    changed_df = upkeep.apply_name_aliases(spark, input_dir, warehouse)
    assert values(changed_df, "citynamenorm", "citycode", "action") == [
        ("ABE", "0001", "added"),
        ("ABE", "0001", "filled"),
    ]
    stored_df = (
        Workspace(spark, input_dir, warehouse).lookup().filter("citynamenorm = 'ABE'")
    )
    assert values(stored_df, "county", "citydisplayname") == [
        ("SHIRE 1", None),
        ("SHIRE 2", "ABELTON (SHIRE 1, AA)"),
    ]
