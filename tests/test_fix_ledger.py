"""Tests that fixes and renumberings are tracked against the lookup version they were applied to."""

import pytest

from tests.building import fix, municipality, row, values
from tests.comparing import assert_same_rows
from townmark.operators.edits import coded
from townmark.plans import audits, cascade, fixes, history, loads
from townmark.plans.workspace import Workspace


@pytest.fixture
def folder(inputs) -> str:
    """Write inputs with a homonym fix that assigns L9001 to ABEL.

    Renumbering then maps L9001 to L0001, the code initially assigned to FEN.
    """
    return inputs(
        place_lookup=[row("ABEL", "0042"), row("FEN", "L0001"), row("GLEN", "L0001")],
        research_places=[row("Abel", "0042")],
        manual_fixes=[fix(1, "homonym", "ABEL", newcode="L9001")],
    )


def assert_not_renumbered(spark, input_dir, warehouse):
    assert values(fixes.split_homonyms(spark, input_dir, warehouse), "citycode") == [
        "L9001"
    ]
    collisions_df = audits.minted_code_collisions(spark, input_dir, warehouse)
    assert values(collisions_df) == [("L0001", 2, "AA|FEN,AA|GLEN")]


def test_restoring_backup_restores_its_ledger(spark, folder, warehouse):
    for job in (
        history.publish_lookup,
        fixes.apply_manual_fixes,
        history.publish_lookup,
    ):
        job(spark, folder, warehouse)
    history.restore_lookup(spark, folder, warehouse, version=1)
    assert_not_renumbered(spark, folder, warehouse)
    history.restore_lookup(spark, folder, warehouse, version=2)
    assert fixes.split_homonyms(spark, folder, warehouse).isEmpty()


def test_renumbering_takes_effect_only_after_lookup_commit(
    spark, folder, warehouse, stop_at
):
    with stop_at("place_lookup"):
        fixes.renumber_minted_codes(spark, folder, warehouse)
    assert_not_renumbered(spark, folder, warehouse)


@pytest.mark.parametrize("reload", [loads.research_file_load])
def test_reloading_lookup_resets_ledger(spark, folder, warehouse, reload):
    for job in (fixes.split_homonyms, fixes.renumber_minted_codes, reload):
        job(spark, folder, warehouse)
    assert values(fixes.split_homonyms(spark, folder, warehouse), "citycode") == [
        "L9001"
    ]


@pytest.mark.parametrize("job", [fixes.renumber_minted_codes, fixes.apply_manual_fixes])
def test_renumbering_and_manual_fixes_are_idempotent(
    spark, tangled_dir, warehouse, job
):
    job(spark, tangled_dir, warehouse)
    first_run_df = Workspace(spark, tangled_dir, warehouse).lookup()
    job(spark, tangled_dir, warehouse)
    assert_same_rows(Workspace(spark, tangled_dir, warehouse).lookup(), first_run_df)


def test_old_fixes_apply_to_new_rows_and_new_fixes_to_old_rows(
    spark, inputs, warehouse
):
    first_fix = fix(1, "homonym", None, oldcode="0042", newcode="L9001")
    input_dir = inputs(
        place_lookup=[row("ELM", "0042"), row("E LM"), row("ELM TWP", "0043")],
        dot_places=[row("Elm", "0042")],
        manual_fixes=[first_fix],
    )
    fixes.apply_manual_fixes(spark, input_dir, warehouse)
    cascade.fill_from_dot_loose(spark, input_dir, warehouse)
    inputs(manual_fixes=[first_fix, fix(2, "homonym", "ELM TWP", newcode="L9001")])
    corrected_df = fixes.apply_manual_fixes(spark, input_dir, warehouse)
    assert values(corrected_df, "citycode") == ["L0001"] * 3
    assert [notes.count("split:") for notes in values(corrected_df, "notes")] == [1] * 3


def test_reapplying_fixes_does_not_revert_merge(spark, inputs, warehouse):
    input_dir = inputs(
        place_lookup=[row("ELM", "L0001"), row("ELM TWP", "0042")],
        manual_fixes=[fix(1, "homonym", "ELM TWP", newcode="L9001")],
        census_subdivisions=[municipality("Elm township")],
    )
    for job in (
        fixes.apply_manual_fixes,
        fixes.merge_minted_pairs,
        fixes.apply_manual_fixes,
    ):
        corrected_df = job(spark, input_dir, warehouse)
    assert values(corrected_df, "citycode") == ["L0001"] * 2
