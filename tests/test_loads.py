"""Tests for loading the research, DOT and Census source files."""

from tests.building import municipality, row, values
from townmark.plans import loads
from townmark.plans.workspace import DOT_QUARANTINE, RESEARCH_QUARANTINE, Workspace

COUNTIES = [
    {"countyfipscode": "00001", "stateabbr": "AA", "county": "St. Abel's"},
    {"countyfipscode": "00002", "stateabbr": "AA", "county": "Fen"},
    {"countyfipscode": "00003", "stateabbr": "AA", "county": "Fen"},
]


def test_research_load_cleans_and_validates_rows_and_overwrites_lookup(
    spark, inputs, warehouse
):
    source_rows = [
        row("Elm", "0042"),
        row("Elm", "0042"),
        row("ELM,", "Not Found"),
        row("Brook", "0007") | {"countyfipscode": "1.0", "county": "SAINT ABELS"},
        row("Glen") | {"countyfipscode": None, "county": "Fen"},
        row("123"),
        row("cityname", state="stateabbr"),
    ]
    input_dir = inputs(
        research_places=source_rows,
        counties=COUNTIES,
        place_lookup=[row("OLD", "L0001")],
    )
    workspace = Workspace(spark, input_dir, warehouse)
    for _ in range(2):
        loaded_df = loads.research_file_load(spark, input_dir, warehouse)
        assert values(loaded_df, "citynamenorm", "citycode", "countycitycode") == [
            ("BROOK", "0007", "000010007"),
            ("ELM", "0042", "000010042"),
            ("ELM", None, None),
        ]
    assert workspace.lookup().count() == 3
    assert values(
        workspace.table(RESEARCH_QUARANTINE).read(), "cityname", "reason"
    ) == [
        ("123", "no_name"),
        ("Glen", "no_county_code"),
        ("cityname", "bad_state"),
    ]
    assert values(
        workspace.table("findings/duplicate_lookup_keys").read(), "citynamenorm"
    ) == ["ELM"]


def test_dot_load_preserves_raw_names_and_adds_match_key(spark, inputs, warehouse):
    source_rows = [
        row("Mount Abel Township", "0001"),
        row(" MT. ABEL", "0002"),
        row("Elm", "12"),
    ]
    input_dir = inputs(dot_places=source_rows + source_rows)
    assert values(
        loads.dot_file_load(spark, input_dir, warehouse), "cityname", "citynamenorm"
    ) == [
        (" MT. ABEL", "MT ABEL"),
        ("Mount Abel Township", "MT ABEL"),
    ]
    quarantine_df = Workspace(spark, input_dir, warehouse).table(DOT_QUARANTINE).read()
    assert values(quarantine_df, "reason") == ["bad_code", "bad_code"]


def test_census_load_keeps_municipalities_and_reports_excluded_rows(
    spark, inputs, warehouse
):
    names = [
        "Abel City city",
        " O'Elm-Weiß town ",
        "Abel City township",
        "Ward 6",
        "city",
        None,
    ]
    input_dir = inputs(census_subdivisions=[municipality(name) for name in names])
    assert values(
        loads.census_load(spark, input_dir, warehouse), "basename", "municipalitytype"
    ) == [
        ("ABEL CITY", "CITY"),
        ("ABEL CITY", "TOWNSHIP"),
        ("O'ELM WEISS", "TOWN"),
    ]
    workspace = Workspace(spark, input_dir, warehouse)
    excluded_counts = values(workspace.table("reports/census_rows_left_out").read())
    assert excluded_counts == [("no_name_and_type", 2), ("not_a_municipality", 1)]
    assert values(workspace.table("reports/dual_municipalities").read(), "types") == [
        "CITY + TOWNSHIP"
    ]
