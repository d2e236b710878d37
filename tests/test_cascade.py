"""Tests for the matching cascade: rule precedence, fixpoint iteration and resuming."""

from itertools import count

import pyarrow as pa
import pytest

from tests.building import listing, row, values
from tests.comparing import assert_same_rows, connect
from townmark.plans import cascade, cascade_sql, common_sql
from townmark.plans.workspace import Workspace


@pytest.fixture
def one_case_per_rule(inputs) -> str:
    return inputs(
        place_lookup=[
            row("ST ABEL", "0001"),
            row("SAINT ABEL", notes="lost"),
            row("BROOK", "0002"),
            row("BROOK", county=2, notes="kept"),
            row("ELM TWP", "0003"),
            row("ELM TOWNSHIP", county=2),
            row("ELM", county=2),
            row("MOUNT FEN"),
            row("GLEN HEIGHTS"),
            row("TWIN", "0008"),
            row("TWIN", "0009", county=2),
            row("TWIN", county=3),
            row("HEATH", county=2),
        ],
        dot_places=[
            row("Brook", "9999", county=2),
            row("Mt Fen Township", "0004"),
            row("HEATH", "0005"),
            row("Glen Hts", "0006"),
            row("McIvy", "0007"),
            row("MCIVY", "0070"),
        ],
        listings=[listing(1, "Heath"), listing(2, "Mc Ivy"), listing(3, "Unknown")],
    )


def test_each_rule_matches_and_first_match_takes_precedence(
    spark, one_case_per_rule, warehouse
):
    lookup = cascade.apply_codes(spark, one_case_per_rule, warehouse)
    changed_df = lookup.filter("step IS NOT NULL")
    assert values(changed_df, "citycode", "citynamenorm", "step", "notes") == [
        ("0001", "SAINT ABEL", "fill_county_variants", "spelling variant of ST ABEL"),
        ("0002", "BROOK", "inherit_statewide", "kept | inherited from SHIRE 1"),
        ("0003", "ELM TOWNSHIP", "fill_state_variants", "variant match -> SHIRE 1"),
        ("0004", "MOUNT FEN", "fill_from_dot", "DOT match: Mt Fen Township"),
        ("0005", "HEATH", "add_gaps_from_dot", "added from DOT file: HEATH"),
        ("0006", "GLEN HEIGHTS", "fill_from_dot_loose", "DOT match (loose): Glen Hts"),
        (
            "0007",
            "MC IVY",
            "add_gaps_from_dot_loose",
            "added from DOT file (loose): McIvy",
        ),
        (
            "0070",
            "MC IVY",
            "add_gaps_from_dot_loose",
            "added from DOT file (loose): MCIVY",
        ),
    ]
    assert values(lookup.filter("citycode IS NULL"), "citynamenorm") == [
        "ELM",
        "HEATH",
        "TWIN",
    ]

    workspace = Workspace(spark, one_case_per_rule, warehouse)
    assert values(
        workspace.table("findings/duplicate_lookup_keys").read(), "citynamenorm"
    ) == ["MC IVY"]
    assert values(
        workspace.table("findings/inherit_conflicts").read(), "dot_citycode"
    ) == ["9999"]


def test_added_row_propagates_code_in_next_pass(spark, one_case_per_rule):
    later_passes_df = cascade.apply_codes_to_fixpoint(spark, one_case_per_rule).filter(
        "pass_no > 1"
    )
    assert values(later_passes_df, "citynamenorm", "citycode", "pass_no") == [
        ("HEATH", "0005", 2)
    ]


def test_fixpoint_matches_repeated_full_cascade(spark, tangled_dir):
    connection = connect(tangled_dir)
    connection.execute("CREATE TABLE before AS FROM place_lookup")
    single_pass_sql = common_sql.chain_lookup_steps(
        *cascade_sql.STEPS, start="FROM before"
    )
    changes = []
    for pass_no in count(1):
        connection.execute(f"CREATE OR REPLACE TABLE lookup AS {single_pass_sql}")
        columns = (
            f"{common_sql.LOOKUP_KEY}, citycode, notes, {pass_no} AS pass_no, step"
        )
        changes.append(
            connection.sql(common_sql.select_changed_rows(columns)).to_arrow_table()
        )
        if changes[-1].num_rows == 0:
            break
        next_input_sql = "SELECT * EXCLUDE (step, old_code) FROM lookup"
        connection.execute(f"CREATE OR REPLACE TABLE before AS {next_input_sql}")

    assert pass_no > 2
    assert_same_rows(
        cascade.apply_codes_to_fixpoint(spark, tangled_dir), pa.concat_tables(changes)
    )


def test_interrupted_cascade_resumes_after_last_committed_step(
    spark, tangled_dir, warehouse, commits, stop_at
):
    with stop_at("fill_state_variants"):
        cascade.apply_codes(spark, tangled_dir, warehouse)
    assert "place_lookup" not in commits

    resumed_df = cascade.apply_codes(spark, tangled_dir, warehouse)
    assert [commits.count(step) for step in cascade.STEPS] == [1] * 7
    assert_same_rows(
        resumed_df, connect(tangled_dir).sql(cascade_sql.APPLY_CODES).to_arrow_table()
    )


def test_interrupted_cascade_restarts_when_inputs_change(
    spark, inputs, warehouse, stop_at
):
    input_dir = inputs(place_lookup=[row("ABEL")], dot_places=[row("Abel", "0001")])
    with stop_at("place_lookup"):
        cascade.apply_codes(spark, input_dir, warehouse)
    inputs(dot_places=[row("Abel", "0002")])
    assert values(cascade.apply_codes(spark, input_dir, warehouse), "citycode") == [
        "0002"
    ]
