"""Small test cases with hand-computed results, covering nulls, ties and duplicates."""

from datetime import date, datetime

import pytest

from tests.building import (
    fips,
    fix,
    timestamp_at_hour,
    listing,
    row,
    ruling,
    update,
    values,
)
from townmark.plans import audits, fixes, history, reports, serving, upkeep
from townmark.streaming import updates

ONE, TWO = fips(1), fips(2)


def county(number: int, name: str, state: str = "AA") -> dict:
    return {"countyfipscode": fips(number), "stateabbr": state, "county": name}


def pick(
    pickid: int, code: str | None, state: str | None = "AA", typed: str | None = None
) -> dict:
    return {"pickid": pickid, "stateabbr": state, "citycode": code, "typedtext": typed}


def listings(*cities: str | tuple) -> list[dict]:
    """Build listings with sequential ids from city names or (city, county[, state]) tuples."""
    locations = (city if isinstance(city, tuple) else (city,) for city in cities)
    return [listing(number, *location) for number, location in enumerate(locations)]


def by_name(df) -> list:
    return values(df.drop("stateabbr", "countyfipscode"))


def test_listings_for_places_and_place_by_county(spark, inputs):
    input_dir = inputs(
        place_lookup=[
            row("ABEL", "0001"),
            row("ABEL", "0001", 2),
            row("ABEL", "0001", 3, "BB"),
        ],
        listings=listings(
            "Abel", " abel", "ABEL.", ("Abel", 2), ("Abel", 3, "BB"), "Gap"
        ),
        dropdown_picks=[
            *[pick(1, "0001")] * 2,
            pick(2, "0001"),
            pick(3, "0001", None),
            pick(4, None),
        ],
        counties=[county(1, "First")],
    )
    result_df = serving.listings_for_places(spark, input_dir)
    assert values(result_df, "listingid", "countyfipscode", "postalcity", "picks") == [
        (0, ONE, "Abel", 2),
        (1, ONE, " abel", 2),
        (2, ONE, "ABEL.", 2),
        (3, TWO, "Abel", 2),
    ]
    assert values(serving.place_by_county(spark, input_dir)) == [
        ("AA", "0001", ONE, "First", 3, 4, 0.75),
        ("AA", "0001", TWO, None, 1, 4, 0.25),
        ("BB", "0001", fips(3), None, 1, 1, 1.0),
    ]


def test_dropdown_typeahead(spark, inputs):
    towns = [
        row(f"AB {letter}", f"{number:04d}")
        for number, letter in enumerate("LKJIHGFEDCBA")
    ]
    queries = ["ab", "A.B. ", "1 ab b", "ab bb", "?", None]
    input_dir = inputs(
        place_lookup=[*towns, row("ABC", "0000", state="BB")],
        listings=listings("Ab A", ("Abc", 1, "BB")),
        dropdown_picks=[
            pick(number, None, typed=text) for number, text in enumerate(queries)
        ],
    )
    top_labels = ["Ab A, AA", "Abc, BB", *(f"Ab {letter}, AA" for letter in "LKJIHGFE")]
    assert values(
        serving.dropdown_typeahead(spark, input_dir), "prefix", "position", "label"
    ) == [
        *(("AB", position, label) for position, label in enumerate(top_labels, 1)),
        ("AB B", 1, "Ab B, AA"),
    ]


def test_unresolved_breakdown(spark, inputs):
    early = {"decidedon": date(2026, 1, 1)}
    late = {"decidedon": date(2026, 2, 1)}
    input_dir = inputs(
        place_lookup=[
            row("ABEL", "0001"),
            row("OPEN"),
            row("TORN", "0002"),
            row("TORN", "0003"),
        ],
        listings=listings(
            *["Abel"] * 4, "Open", "Torn", "Gap", "Gap", ("Gap", 2), ("Gap", 1, None)
        ),
        name_rulings=[
            *(ruling("OPEN", "alias"), ruling("OPEN", "mint", **early)),
            *(
                ruling("GAP", "wrong_state", **late),
                ruling("GAP", "misspelling", **late),
            ),
            ruling("GAP", "alias", **early),
        ],
    )
    assert values(reports.unresolved_breakdown(spark, input_dir)) == [
        ("ambiguous", "unreviewed", 1, 1, 10),
        ("gap", "misspelling", 2, 3, 30),
        ("gap", "unreviewed", 1, 1, 10),
        ("uncoded", "mint", 1, 1, 10),
    ]


def test_county_coverage(spark, inputs):
    input_dir = inputs(
        counties=[county(1, "First"), county(2, "Second"), county(3, "Third")],
        place_lookup=[*[row("ABEL", "0001")] * 2, row("OPEN")],
        dot_places=[
            row("Mount Elm", "0002", 2),
            row("Mt Elm", "0003", 2),
            row("Fen", "0004", 3),
        ],
        listings=listings("Abel", "Open", ("Elm", 2), ("Fen", 3, "BB")),
    )
    assert values(reports.county_coverage(spark, input_dir)) == [
        (ONE, "AA", 2, 1, 50, 2, 0, False),
        (TWO, "AA", 1, 0, 0, 0, 1, True),
        (fips(3), "AA", 0, 0, None, 0, 1, False),
    ]


def test_county_name_reconcile(spark, inputs):
    raw_counties = [
        ("St. Abel's", ONE),
        ("St. Abel's", None),
        ("St. Abel's", TWO),
        ("Twin", ONE),
        ("?", None),
    ]
    input_dir = inputs(
        counties=[
            county(1, "Saint Abels"),
            county(2, "Twin"),
            county(3, "TWIN"),
            county(4, "?", "BB"),
        ],
        listings=[
            listing(number, None) | {"county": name, "countyfipscode": code}
            for number, (name, code) in enumerate([*raw_counties, (None, ONE)])
        ],
    )
    assert values(reports.county_name_reconcile(spark, input_dir)) == [
        ("AA", "?", 0, None, 1, 1, 0),
        ("AA", "St. Abel's", 1, ONE, 3, 1, 1),
        ("AA", "Twin", 2, None, 1, 0, 0),
    ]


def test_code_provenance_and_register_reports(spark, inputs):
    input_dir = inputs(
        place_lookup=[
            *[row("ABEL", "0001", notes="DOT match: Abel | remark")] * 2,
            row(
                "ABEL",
                "L0001",
                notes="inherited from X | split: distinct town sharing DOT 0001",
            ),
            row("ABE L", "L0001", 2, notes="a remark on a DOT match: Abel"),
            row("ELM TWP", "T0002", notes="DOT match (loose): Elm"),
            row("ELM TWP", None, 2),
        ],
        listings=listings("Abel", "Abel", ("Abe L", 2)),
    )
    assert values(reports.code_provenance(spark, input_dir)) == [
        ("dot", "DOT match:", 2, 2),
        ("minted", "none", 1, 1),
        ("minted", "split:", 1, 2),
        ("township", "DOT match (loose):", 1, 0),
        ("uncoded", "none", 1, 0),
    ]
    assert values(reports.local_code_register(spark, input_dir)) == [
        ("AA", "L0001", "minted", "ABE L", 2, 1),
        ("AA", "T0002", "township", "ELM TWP", 1, 0),
    ]
    assert values(reports.statewide_name_codes(spark, input_dir)) == [
        ("AA", "ABE L", "L0001", "SHIRE 2"),
        ("AA", "ELM TWP", "T0002", "SHIRE 1"),
    ]


def test_drop_rejected_rows(spark, inputs):
    stored = [
        ("ABEL", "0001"),
        ("ABEL", "0001"),
        ("ABEL", "0002"),
        ("ELM", "0003"),
        ("ELM", None),
    ]
    rejected = [
        ("ABEL", "0001"),
        ("ABEL", "0001"),
        ("ABEL", "2"),
        ("ELM", "0003"),
        ("ELM", None),
    ]
    input_dir = inputs(
        place_lookup=[row(*record) for record in stored],
        manual_fixes=[
            fix(n, "reject", name, oldcode=code)
            for n, (name, code) in enumerate(rejected)
        ],
    )
    dropped_df = fixes.drop_rejected_rows(spark, input_dir)
    assert by_name(dropped_df) == [
        *[("ABEL", "0001", None, 1)] * 2,
        ("ELM", "0003", None, 0),
    ]


def test_reuse_existing_codes(spark, inputs):
    stored = [("L0001", 1), ("L0002", 2), ("0009", 3), (None, 4), ("L0003", 5, "BB")]
    new_codes = {1: None, 2: "0007", 3: "0001"}
    input_dir = inputs(
        place_lookup=[row("ABEL", *record, notes="as it was") for record in stored],
        manual_fixes=[
            fix(n, "recode", "ABEL", 9, newcode=code) for n, code in new_codes.items()
        ],
    )
    assert values(fixes.reuse_existing_codes(spark, input_dir)) == [
        ("AA", ONE, "ABEL", "L0001", "0007", "as it was"),
        ("AA", TWO, "ABEL", "L0002", "0007", "as it was"),
    ]


def test_undo_dot_matches_and_stale_county_city_codes(spark, inputs):
    input_dir = inputs(
        place_lookup=[
            row(
                "ABEL", "0001", countycitycode="000010001", notes="x | DOT match: Abel"
            ),
            row("BROOK", "0002", notes="DOT match (loose): Brook"),
            row(
                "ELM",
                "0003",
                countycitycode="000010009",
                notes="added from DOT file: Elm",
            ),
            row("FEN", countycitycode="000010004"),
            row("GLEN"),
        ]
    )
    reverted_df = upkeep.undo_dot_matches(spark, input_dir).drop("notes")
    assert by_name(reverted_df) == [
        ("ABEL", None, None, "0001"),
        ("BROOK", None, None, "0002"),
        ("ELM", "0003", "000010009", None),
        ("FEN", None, "000010004", None),
        ("GLEN", None, None, None),
    ]
    assert by_name(audits.stale_county_city_codes(spark, input_dir)) == [
        ("BROOK", "0002", None, "000010002"),
        ("ELM", "0003", "000010009", "000010003"),
        ("FEN", None, "000010004", None),
    ]


def test_verify_code_sources(spark, inputs):
    codes = dict(
        zip(
            "ABCDEFGH",
            "0001 0002 T0002 L9001 L0001 L0002 001 0003".split(),
            strict=True,
        )
    )
    input_dir = inputs(
        place_lookup=[
            *(row(name, code) for name, code in codes.items()),
            row("X", "L0001"),
            row("Y"),
        ],
        dot_places=[row("Z", "0001", county=2), row("H", "0003", state="BB")],
        research_places=[row("Z", "0001"), row("Z", "0002")],
        manual_fixes=[
            fix(1, "homonym", "Z", newcode="L9001"),
            fix(2, "recode", "F", newcode="L0002"),
        ],
        name_rulings=[ruling(name, "mint") for name in "DXG"] + [ruling("F", "alias")],
        listings=listings("E", "X", "Y"),
    )
    assert by_name(audits.verify_code_sources(spark, input_dir)) == [
        ("0001", "dot", 0),
        ("0002", "research", 0),
        ("0003", "none", 0),
        ("001", "none", 0),
        ("L0001", "mint", 2),
        ("L0002", "none", 0),
        ("L9001", "homonym", 0),
        ("T0002", "township", 0),
    ]


def test_audit_dropdown(spark, inputs):
    input_dir = inputs(
        place_lookup=[
            *(row("TWIN", "0001"), row("TWIN", "0002"), row("TWIN", "0003", county=2)),
            *(
                row("ABEL", "0004"),
                row("ABLE", "0004"),
                row("MOUNT OAK HGTS TWP", "0005"),
            ),
        ],
        listings=listings("Able", "Able", "Abel"),
        dot_places=[row("Abel", "0004", county=2), row("Mt Oak Heights", "0005")],
        name_rulings=[
            *(ruling("ABLE", "misspelling"), ruling("TWIN", "not_a_place")),
            ruling("TWIN", "mint", decidedon=date(2026, 1, 1)),
        ],
        dropdown_picks=[*[pick(1, "0004")] * 2, pick(2, "0001", "BB")],
    )
    assert by_name(serving.audit_dropdown(spark, input_dir)) == [
        ("0001", "same_label", "Twin (Shire 1 Co.), AA", 0, 0),
        ("0002", "same_label", "Twin (Shire 1 Co.), AA", 0, 0),
        ("0004", "ruled_out", "Able, AA", 3, 1),
        ("0004", "unofficial_name", "Able, AA", 3, 1),
    ]


def test_place_successors(spark, inputs):
    snapshot = {
        "A": "1",
        "B": "1",
        "C": "2",
        "D": "3",
        "E": "3",
        "F": "4",
        "G": "5",
        "H": None,
    }
    current = [
        ("A", "1"),
        ("A", "9"),
        ("C", "1"),
        ("D", "3"),
        ("E", "T3"),
        ("F", None),
        *[("G", "6")] * 2,
    ]
    input_dir = inputs(
        lookup_snapshots=[
            row(name, code, snapshotdate=date(2026, 1, 1))
            for name, code in snapshot.items()
        ],
        place_lookup=[row(name, code) for name, code in current],
    )
    assert by_name(history.place_successors(spark, input_dir).drop("snapshotdate")) == [
        ("1", "1", 1, "kept"),
        ("2", "1", 1, "merged"),
        ("3", "3", 1, "split"),
        ("3", "T3", 1, "split"),
        ("4", None, 0, "retired"),
        ("5", "6", 1, "recoded"),
    ]


def test_diff_saved_versions(spark, inputs):
    first, second = ({"snapshotdate": date(2026, month, 1)} for month in (1, 2))
    input_dir = inputs(
        lookup_snapshots=[
            row("BACK", **first),
            row("ELM", **first),
            *[row("ELM", **second)] * 2,
        ],
        place_lookup=[row("BACK"), row("ELM", notes="")],
    )
    columns = "old_version", "new_version", "side", "change", "citynamenorm", "notes"
    assert values(history.diff_saved_versions(spark, input_dir), *columns) == [
        (1, 2, "old", "removed", "BACK", None),
        (1, 3, "new", "changed", "ELM", ""),
        (1, 3, "old", "changed", "ELM", None),
        (2, 3, "new", "added", "BACK", None),
        (2, 3, "new", "changed", "ELM", ""),
        (2, 3, "old", "changed", "ELM", None),
    ]


def local_time(hours: float) -> datetime:
    return timestamp_at_hour(hours).astimezone().replace(tzinfo=None)


STREAM_RESULTS = {
    updates.stream_stamp_updates: [
        (1, 1, local_time(1), "AA", "coded", "0001"),
        (2, 0, local_time(-1), "AA", "coded", "0002"),
        (3, 7, local_time(2), "AA", "gap", None),
        (4, 7, local_time(3), "AA", "gap", None),
        (5, 2, local_time(0), "AA", "out_of_scope", None),
        (6, 8, local_time(4), "AA", "coded", "0001"),
    ],
    updates.stream_daily_coverage: [
        (date(2026, 6, 30), "MAIN", 1, 1, 1, 100),
        (date(2026, 7, 1), "MAIN", 4, 2, 0, 50),
    ],
    updates.stream_gap_worklist: [
        ("AA", ONE, "OAK HEIGHTS", 2, 1, local_time(2), local_time(27))
    ],
    updates.stream_lookup_additions: [
        (
            *("AA", ONE, "OAK HEIGHTS", "SHIRE 1", "0003", "Oak Hts (Shire 1, AA)"),
            "added from DOT file (loose): OAK HTS",
        )
    ],
    updates.stream_place_totals: [("AA", "0001", 3, 1), ("AA", "0002", 0, -1)],
}


@pytest.mark.parametrize("stream", STREAM_RESULTS)
def test_streaming_job_results(spark, inputs, stream):
    """Cover duplicate and stale updates, a new spelling, a same-timestamp delete and an insert."""
    input_dir = inputs(
        place_lookup=[
            row("ABEL", "0001"),
            row("ABEL", "0001", county=2),
            row("ELM", "0002"),
        ],
        dot_places=[row("OAK HTS", "0003")],
        listings=listings("Abel", "Elm", ("Abel", 2)),
        listing_updates=[
            *[update(1, 1, "Abel", at=1, county=2)] * 2,
            update(2, 0, "Elm", at=-1, receivedat=timestamp_at_hour(900)),
            update(3, 7, "Oak Heights", at=2),
            update(4, 7, "oak heights", at=3, receivedat=timestamp_at_hour(27)),
            update(5, 2, "Abel", at=0, isdeleted=True),
            update(6, 8, "Abel", at=4),
        ],
    )
    assert values(stream(spark, input_dir)) == STREAM_RESULTS[stream]
