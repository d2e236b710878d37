"""Tests for manual fixes, merges, rule rollbacks and ingesting a new delivery."""

import pytest
from pyspark.sql.functions import nvl2

from tests.building import fix, listing, municipality, row, values
from tests.comparing import assert_same_rows, connect
from townmark.model import LOOKUP_KEY
from townmark.plans import cascade, fixes, fixes_sql, history, upkeep
from townmark.plans.fix_ledger import CODE_MAP_TABLE
from townmark.plans.workspace import Workspace


def test_township_split_requires_fix_and_same_name_municipality(spark, inputs):
    names = ["MT ABEL TWP", "BROOK TWP", "ELM TWP"]
    census = [
        "Mount Abel township",
        "Mount Abel borough",
        "Brook township",
        "Brook town",
    ]
    input_dir = inputs(
        place_lookup=[row(name, "0042") for name in names],
        manual_fixes=[fix(1, "township", names[0]), fix(2, "township", names[1])],
        census_subdivisions=[
            municipality(name) for name in [*census, "Elm township", "Elm city"]
        ],
    )
    (split,) = fixes.split_townships(spark, input_dir).collect()
    assert (split.citycode, split.citydisplayname) == (
        "T0042",
        "MOUNT ABEL TOWNSHIP (SHIRE 1, AA)",
    )
    assert split.notes == "minted: township split from 0042 per Census"


def test_earliest_homonym_fix_takes_precedence_whether_matched_by_name_or_code(
    spark, inputs
):
    input_dir = inputs(
        place_lookup=[
            row("ABEL", "0042"),
            row("ABEL TWP", "0042"),
            row("ABEL", "0042", county=2),
        ],
        manual_fixes=[
            fix(3, "homonym", "ABEL", newcode="L9003"),
            fix(2, "homonym", None, oldcode="0042", newcode="L9002"),
            fix(1, "homonym", "ABEL TWP", newcode="L9001"),
        ],
    )
    split_rows = values(
        fixes.split_homonyms(spark, input_dir), "citynamenorm", "citycode"
    )
    assert split_rows == [("ABEL", "L9002"), ("ABEL TWP", "L9001")]


def test_township_merge_applies_across_counties(spark, inputs):
    input_dir = inputs(
        place_lookup=[
            row("ELM", "L0001"),
            row("ELM TWP", "L0002"),
            row("ELM TWP", "L0002", 2),
        ],
        census_subdivisions=[municipality("Elm township")],
    )
    merged_rows = values(
        fixes.merge_minted_pairs(spark, input_dir), "countyfipscode", "citycode"
    )
    assert merged_rows == [("00001", "L0001"), ("00002", "L0001")]


def test_key_deduplication_prefers_same_place_type_then_code_in_use(
    spark, inputs, warehouse
):
    digits_by_name = {"ELM TWP": "12", "MT ABEL": "345", "MOUNT ABEL": "4"}
    input_dir = inputs(
        place_lookup=[
            row(name, f"000{digit}")
            for name in digits_by_name
            for digit in digits_by_name[name]
        ],
        dot_places=[row("Elm", "0001"), row("Elm Township", "0002")],
    )
    resolved_df = fixes.resolve_duplicate_keys(spark, input_dir, warehouse)
    assert values(resolved_df, "kept_code", "dropped_codes") == [
        ("0002", "0001"),
        ("0004", "0003,0005"),
    ]
    stored_df = Workspace(spark, input_dir, warehouse).lookup()
    assert values(stored_df, "citycode") == ["0002", "0004", "0004"]


def test_interrupted_corrections_resume_without_reapplying_fixes(
    spark, tangled_dir, warehouse, commits, stop_at
):
    for stage in ("reuse_existing_codes", "place_lookup"):
        with stop_at(stage):
            fixes.apply_manual_fixes(spark, tangled_dir, warehouse)
    resumed_df = fixes.apply_manual_fixes(spark, tangled_dir, warehouse)

    fix_stages = (
        "drop_rejected_rows",
        "split_townships",
        "split_homonyms",
        "renumber_minted_codes",
    )
    assert [commits.count(fix_stage) for fix_stage in fix_stages] == [1] * 4
    assert {CODE_MAP_TABLE, *fixes.CORRECTION_CHECKS} <= set(commits)
    assert "validation" not in commits
    expected = connect(tangled_dir).sql(fixes_sql.APPLY_MANUAL_FIXES).to_arrow_table()
    assert_same_rows(resumed_df, expected)


@pytest.mark.parametrize(
    "job",
    [
        cascade.add_gaps_from_dot,
        cascade.add_gaps_from_dot_loose,
        upkeep.add_fold_aliases,
        upkeep.mint_local_codes,
        upkeep.spillover_by_adjacency,
        upkeep.undo_dot_inserts,
        upkeep.undo_spelling_variants,
        fixes.drop_rejected_rows,
        fixes.split_townships,
        history.merge_research_delivery,
    ],
)
def test_job_is_idempotent_on_stored_lookup(spark, tangled_dir, warehouse, job):
    def read_lookup():
        return Workspace(spark, tangled_dir, warehouse).lookup()

    initial_df = read_lookup()
    job(spark, tangled_dir, warehouse)
    first_run_df = read_lookup()
    job(spark, tangled_dir, warehouse)
    assert_same_rows(read_lookup(), first_run_df)
    with pytest.raises(AssertionError):
        assert_same_rows(first_run_df, initial_df)


@pytest.mark.parametrize(
    "job",
    [
        cascade.fill_county_variants,
        upkeep.mint_incremental,
        fixes.reuse_existing_codes,
        fixes.split_homonyms,
        fixes.renumber_minted_codes,
        fixes.merge_minted_pairs,
    ],
)
def test_update_stores_all_rows_and_flags_changed_rows(
    spark, tangled_dir, warehouse, job
):
    job(spark, tangled_dir, warehouse)
    workspace = Workspace(spark, tangled_dir, warehouse)
    before_df = workspace.read("place_lookup")
    after_df = workspace.lookup_table.read()
    id_cols = [*LOOKUP_KEY, "cityname", "county", "crosscountyflag"]
    previous_code = nvl2("step", "old_code", "citycode").alias("citycode")
    assert_same_rows(
        after_df.select(*id_cols, previous_code), before_df.select(*id_cols, "citycode")
    )
    assert (
        after_df.filter("step IS NULL")
        .select(*before_df.columns)
        .exceptAll(before_df)
        .isEmpty()
    )


def test_undo_removes_all_dot_inserts_or_only_loose_matches(spark, inputs):
    notes_by_name = {
        "STRICT": "added from DOT file: X | remark",
        "LOOSE": "added from DOT file (loose): X",
        "LATER": "remark | added from DOT file: X",
        "NONE": None,
    }
    input_dir = inputs(
        place_lookup=[row(name, notes=notes) for name, notes in notes_by_name.items()]
    )
    assert values(upkeep.undo_dot_inserts(spark, input_dir), "citynamenorm") == [
        "LATER",
        "NONE",
    ]
    remaining_names = values(
        upkeep.undo_loose_dot_inserts(spark, input_dir), "citynamenorm"
    )
    assert remaining_names == ["LATER", "NONE", "STRICT"]


def test_undo_inheritance_reports_affected_listings(spark, inputs):
    input_dir = inputs(
        place_lookup=[
            row("ABEL", "0001"),
            row("ABEL", "0001", 2, notes="inherited from SHIRE 1"),
        ],
        listings=[listing(1, "Abel"), listing(2, "Abel", 2), listing(3, "Abel", 2)],
    )
    assert values(upkeep.undo_inheritance(spark, input_dir)) == [
        ("AA", "0001", 1, 3, 1)
    ]


def test_delivery_merge_upserts_rows_and_preserves_local_codes(
    spark, inputs, warehouse
):
    input_dir = inputs(
        place_lookup=[row("ABEL", "L0001"), row("BROOK"), row("ELM", "0003")],
        research_places=[
            row("Abel", "0001"),
            row("Brook", "0002"),
            row("Fen", "0004"),
            row("?"),
        ],
    )
    history.merge_research_delivery(spark, input_dir, warehouse)
    workspace = Workspace(spark, input_dir, warehouse)
    assert values(workspace.lookup(), "citycode") == ["0002", "0003", "0004", "L0001"]
    assert values(
        workspace.table("reports/delivery_conflicts").read(), "citynamenorm"
    ) == ["ABEL"]
    assert values(workspace.table("quarantine/research_places").read(), "cityname") == [
        "?"
    ]


def test_delivery_merge_stores_all_replaced_codes_for_review(spark, inputs, warehouse):
    input_dir = inputs(
        place_lookup=[
            row("ABEL", "L0001"),
            row("ABEL", "0001"),
            row("ABEL", "0002"),
            row("ABEL"),
        ],
        research_places=[row("Abel", "0001")],
    )
    history.merge_research_delivery(spark, input_dir, warehouse)
    replaced_df = (
        Workspace(spark, input_dir, warehouse)
        .table("reports/delivery_replaced_codes")
        .read()
    )
    assert values(replaced_df, "local_code", "delivered_code") == [
        ("0002", "0001"),
        ("L0001", "0001"),
    ]


def test_undo_spelling_variants_gives_same_lookup_in_bulk_or_stepwise(
    spark, inputs, tmp_path
):
    input_dir = inputs(
        place_lookup=[
            *[row("MC ABEL", "0001", notes="spelling variant of MCABEL | remark")] * 2,
            row("ST ELM", "0002", notes="remark | variant match -> SHIRE 2"),
            row(
                "FEN",
                "L0001",
                notes="variant match -> X | split: distinct town sharing DOT 0003",
            ),
            row("OPEN", notes="spelling variant of O PEN"),
            row("PLAIN", "0004"),
        ],
        listings=[listing(1, "Mc Abel"), listing(2, "Mc Abel"), listing(3, "Fen")],
    )
    bulk_dir = str(tmp_path / "together")
    stepwise_dir = str(tmp_path / "apart")
    undone_df = upkeep.undo_spelling_variants(spark, input_dir, bulk_dir)
    assert values(undone_df, "step", "undone_code", "listings") == [
        *[("fill_county_variants", "0001", 2)] * 2,
        ("fill_state_variants", "0002", 0),
    ]
    for step, expected_count in (
        ("fill_state_variants", 1),
        ("fill_county_variants", 2),
    ):
        assert (
            upkeep.undo_spelling_variants(spark, input_dir, stepwise_dir, step).count()
            == expected_count
        )
    assert_same_rows(
        *(
            Workspace(spark, input_dir, path).lookup()
            for path in (bulk_dir, stepwise_dir)
        )
    )
