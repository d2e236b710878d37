"""Tests for name keys, codes, notes and scope rules against hand-computed examples."""

import pytest
from pyspark.sql.functions import concat, lit, repeat

from tests.building import create_dataframe, listing, row, values
from townmark.functions import codes, names, notes, scope


def evaluate(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


# The malformed spellings are synthetic test data.
@pytest.mark.parametrize(
    ("typed", "normalized"),
    [
        ("Abel", "ABEL"),
        ("  st. Abel's ", "ST ABELS"),
        ("Abel  Falls", "ABEL FALLS"),
        ("Abel - Falls", "ABEL FALLS"),
        ("Abel-Falls", "ABELFALLS"),
        ("12 Abel", " ABEL"),
        ("Abel 12", "ABEL "),
        ("123", ""),
        ("Abel\n", "ABEL"),
        ("Abel\tFalls", "ABELFALLS"),
        ("Grüße", "GRE"),
        (None, None),
    ],
)
def test_normalize(spark, typed, normalized):
    assert evaluate(spark, names.normalize(lit(typed).cast("string"))) == (normalized,)


@pytest.mark.parametrize("piece", ["ab ", "a,b  "])
def test_normalize_does_not_truncate_long_strings(spark, piece):
    text = concat(repeat(lit(piece), 100_000), lit("end"))
    assert evaluate(spark, names.normalize(text)) == ("AB " * 100_000 + "END",)


@pytest.mark.parametrize(
    ("name", "strict", "variant", "loose", "census"),
    [
        ("SAINT ABEL", "ST ABEL", "STABEL", "STABEL", "ST ABEL"),
        ("MOUNT ABEL TOWNSHIP", "MT ABEL", "MTABELTWP", "MTABEL", "MT ABEL"),
        ("ABEL BOROUGH", "ABEL", "ABELBORO", "ABEL", "ABEL"),
        ("ABELBORO", "ABELBORO", "ABELBORO", "ABELBORO", "ABELBORO"),
        ("ABEL BORO TWP", "ABEL BORO", "ABELBOROTWP", "ABELBORO", "ABEL BORO"),
        ("ELMOUNT HGTS", "ELMT HGTS", "ELMTHGTS", "ELMTHTS", "ELMT HGTS"),
        ("ELMOUNT TWP", "ELMT", "ELMTTWP", "ELMT", "ELMOUNT"),
        ("ABEL TWP ", "ABEL TWP ", "ABELTWP", "ABELTWP", "ABEL TWP "),
    ],
)
def test_match_keys(spark, name, strict, variant, loose, census):
    key_funcs = (names.strict_key, names.variant_key, names.loose_key, names.census_key)
    keys = evaluate(spark, *(key_func(lit(name)) for key_func in key_funcs))
    assert keys == (strict, variant, loose, census)


def test_title_case_treats_only_spaces_as_word_boundaries(spark):
    result = evaluate(spark, names.title_case(lit(" ST. ABEL'S  ELM-FEN éLM ß")))
    assert result == (" St. Abel's  Elm-fen Élm SS",)


def test_minted_codes_are_padded_but_not_truncated(spark):
    minted_codes = evaluate(
        spark, *(codes.minted_code(lit(n)) for n in (7, 9999, 12345))
    )
    assert minted_codes == ("L0007", "L9999", "L12345")


def test_minted_number_parses_only_well_formed_codes(spark):
    cases = {
        "L0007": 7,
        "L7": 7,
        "L": None,
        "L7\n": None,
        "T0007": None,
        "L" + "1" * 19: None,
    }
    numbers = evaluate(spark, *(codes.minted_number(lit(code)) for code in cases))
    assert numbers == tuple(cases.values())


def test_append_entry_omits_separator_only_for_null_notes(spark):
    lookup_df = create_dataframe(
        spark, "place_lookup", *(row("A", notes=text) for text in (None, "", "old"))
    )
    appended_df = lookup_df.withColumn("notes", notes.append_entry("new"))
    assert values(appended_df, "notes") == [" | new", "new", "old | new"]


def test_last_rule_returns_last_recognized_rule_in_notes(spark):
    cases = {
        "inherited from X | DOT match (loose): Y | remark": "DOT match (loose):",
        "was inherited from X": "none",
        None: "none",
    }
    lookup_df = create_dataframe(
        spark, "place_lookup", *(row("A", notes=text) for text in cases)
    )
    assert dict(lookup_df.select("notes", notes.last_rule()).collect()) == cases


def test_scope_outcome_reports_first_failed_rule(spark):
    cases = [
        ({}, "in_scope"),
        ({"isdeleted": False, "oeyn": False, "postalcity": "\t"}, "in_scope"),
        ({"propertytype": None, "isdeleted": True}, "property_type"),
        ({"isdeleted": True, "oeyn": True}, "deleted"),
        ({"oeyn": True}, "oeyn"),
        ({"listingsourcebusinesspartner": None}, "partner"),
        ({"listingsourcebusinesspartner": "WMB"}, "partner"),
        ({"serviceareayn": None}, "service_area"),
        ({"postalcity": "  "}, "no_city"),
        ({"countyfipscode": None}, "no_county"),
    ]
    rows = [
        listing(listing_id, "Abel", **overrides)
        for listing_id, (overrides, _) in enumerate(cases)
    ]
    listings_df = create_dataframe(spark, "listings", *rows)
    outcomes = values(listings_df.select("listingid", scope.scope_outcome()))
    assert outcomes == [
        (listing_id, outcome) for listing_id, (_, outcome) in enumerate(cases)
    ]
    assert values(listings_df.filter(scope.in_scope()), "listingid") == [0, 1]
