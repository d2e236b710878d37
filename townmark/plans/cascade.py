"""The matching cascade, and a job for each of its seven rules.

Rules run in descending order of confidence and update only uncoded rows, so the first match
wins. Existing codes are never changed and no new codes are generated.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from townmark.concurrency import run_in_parallel
from townmark.model import FILLED_COLUMNS, LOOKUP_KEY, MATCHED_COLUMNS
from townmark.operators import checks, edits, matching, stamping
from townmark.operators.matching import LOOSE, STRICT, DotMatch
from townmark.plans.runs import Run, StagedLookup
from townmark.plans.serving_table import SERVING
from townmark.plans.workspace import AUTHORITY, DUPLICATE_KEYS, LOOKUP, Workspace

INPUTS = (LOOKUP, "dot_places", AUTHORITY, "listings", SERVING)

# Rules that propagate codes within the lookup run first, followed by the DOT file rules.
LOOKUP_RULES = {
    "fill_county_variants": matching.fill_county_variants,
    "inherit_statewide": matching.inherit_statewide,
    "fill_state_variants": matching.fill_state_variants,
}
STEPS = (
    *LOOKUP_RULES,
    STRICT.fill_step,
    STRICT.insert_step,
    LOOSE.fill_step,
    LOOSE.insert_step,
)


def _select_donor_rows(run: Run, lookup: StagedLookup) -> DataFrame:
    """Select the settled rows relevant to uncoded rows, so rules avoid grouping the full lookup."""
    uncoded = edits.uncoded(lookup.working)
    return run.stage("donors", matching.relevant_donors, lookup.settled, uncoded)


def _apply_lookup_rules(
    run: Run, lookup: StagedLookup, donors: DataFrame
) -> StagedLookup:
    """Apply the lookup rules in order, using codes from donor rows and previously filled rows."""
    for step, rule in LOOKUP_RULES.items():
        lookup = lookup.after(run, step, rule, edits.insert(donors, lookup.working))
    return lookup


def _fill_from_dot(
    run: Run, lookup: StagedLookup, authority: DataFrame
) -> StagedLookup:
    for match in (STRICT, LOOSE):
        lookup = lookup.after(
            run, match.fill_step, matching.fill_from_dot, authority, match
        )
    return lookup


def _fill_uncoded_rows(
    run: Run, lookup: DataFrame, authority: DataFrame
) -> StagedLookup:
    """Apply all fill rules, staging the uncoded rows first because several steps read only them."""
    initial = StagedLookup(
        edits.coded(lookup), run.stage("uncoded_rows", edits.uncoded, lookup)
    )
    staged, authority = run_in_parallel(
        run.spark,
        lambda: _apply_lookup_rules(run, initial, _select_donor_rows(run, initial)),
        lambda: run.stage(
            "fill_authority", matching.relevant_authority, authority, initial.working
        ),
    )
    return _fill_from_dot(run, staged, authority)


def _build_gap_rows(
    run: Run, lookup: DataFrame, authority: DataFrame, combos: DataFrame
) -> DataFrame:
    gaps = run.stage("gaps", stamping.find_gaps, combos, lookup)
    authority = run.stage("gap_authority", matching.relevant_authority, authority, gaps)
    strict_rows = run.stage(
        STRICT.insert_step, matching.rows_from_dot, gaps, authority, STRICT
    )
    gaps = stamping.find_gaps(gaps, strict_rows)
    loose_rows = run.stage(
        LOOSE.insert_step, matching.rows_from_dot, gaps, authority, LOOSE
    )
    return strict_rows.unionByName(loose_rows)


def run_cascade(
    run: Run, lookup: DataFrame, authority: DataFrame, combos: DataFrame
) -> StagedLookup:
    """Apply the seven rules once, committing each as a stage of the run.

    Fills do not change which keys are missing, and no rule after an insert reads codes from the
    lookup. The five fills therefore run concurrently with the two inserts, giving the same result
    as running ``STEPS`` in order without blocking the fills on the single listings scan.
    """
    filled, new_rows = run_in_parallel(
        run.spark,
        lambda: _fill_uncoded_rows(run, lookup, authority),
        lambda: _build_gap_rows(run, lookup, authority, combos),
    )
    return StagedLookup(edits.insert(filled.settled, new_rows), filled.working)


def run_dot_rules(
    run: Run, lookup: DataFrame, authority: DataFrame, combos: DataFrame
) -> StagedLookup:
    """Like ``run_cascade``, but apply only the four rules that take codes from the DOT file."""
    initial = StagedLookup(edits.coded(lookup), edits.uncoded(lookup))
    filled, new_rows = run_in_parallel(
        run.spark,
        lambda: _fill_from_dot(run, initial, authority),
        lambda: _build_gap_rows(run, lookup, authority, combos),
    )
    return StagedLookup(edits.insert(filled.settled, new_rows), filled.working)


def apply_codes(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Run the matching cascade and return the full lookup, with the step that coded each row.

    An interrupted run resumes after its last committed step. Duplicate keys left by the inserts
    and inherited codes that conflict with the DOT file are stored as findings.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    authority = workspace.authority()
    run = workspace.run("apply_codes", *INPUTS)
    lookup = run_cascade(run, workspace.lookup(), authority, workspace.combos()).whole()
    findings = {
        DUPLICATE_KEYS: checks.find_duplicate_keys(lookup),
        "findings/inherit_conflicts": checks.inherit_conflicts(lookup, authority),
    }
    return workspace.store_lookup(lookup, findings).select(*MATCHED_COLUMNS, "step")


def _tag_pass_number(lookup: StagedLookup, pass_no: int) -> StagedLookup:
    """Set ``pass_no`` on changed rows where it is still null."""
    pass_no_col = coalesce("pass_no", when(isnotnull("step"), pass_no))
    return StagedLookup(*(df.withColumn("pass_no", pass_no_col) for df in lookup))


def apply_codes_to_fixpoint(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Repeat the cascade until it converges, so that newly assigned codes propagate.

    Returns the filled and inserted rows with their pass number. Later passes are cheap: they read
    only the coded rows relevant to the remaining uncoded rows, and they skip the DOT rules, which
    cannot find new matches because they do not depend on other lookup rows.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    run = workspace.run("apply_codes_to_fixpoint", *INPUTS)
    initial = workspace.lookup().withColumn("pass_no", lit(None).cast("int"))
    lookup = _tag_pass_number(
        run_cascade(
            run.part("pass-1"), initial, workspace.authority(), workspace.combos()
        ),
        1,
    )
    donors = _select_donor_rows(run, lookup)
    for pass_no in count(2):
        lookup = _apply_lookup_rules(run.part(f"pass-{pass_no}"), lookup, donors)
        lookup = _tag_pass_number(lookup, pass_no)
        if lookup.working.filter(col("pass_no") == pass_no).isEmpty():
            break
    stored = workspace.store_lookup(lookup.whole())
    return edits.changed(stored).select(
        *LOOKUP_KEY, "citycode", "notes", "pass_no", "step"
    )


def _run_fill_rule(
    workspace: Workspace, rule: Callable[..., DataFrame], *rule_args
) -> DataFrame:
    """Apply one fill rule, store the lookup and return the filled rows."""
    lookup = workspace.lookup()
    updated = edits.insert(edits.coded(lookup), rule(edits.uncoded(lookup), *rule_args))
    return edits.changed(workspace.store_lookup(updated)).select(*FILLED_COLUMNS)


def _run_insert_rule(workspace: Workspace, match: DotMatch) -> DataFrame:
    """Apply one insert rule, store the lookup, report duplicate keys and return the new rows."""
    new_rows = matching.rows_from_dot(workspace.gaps(), workspace.authority(), match)
    with workspace.lookup_table.replacing(
        edits.insert(workspace.lookup(), new_rows)
    ) as stored:
        workspace.store(DUPLICATE_KEYS, checks.find_duplicate_keys(stored))
    return edits.changed(stored).select(*MATCHED_COLUMNS)


def fill_county_variants(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Fill missing codes from a spelling variant of the town name in the same county."""
    workspace = Workspace(spark, input_dir, warehouse)
    return _run_fill_rule(workspace, matching.fill_county_variants, workspace.lookup())


def inherit_statewide(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Fill missing codes from the same name elsewhere in the state, if it has only one code."""
    workspace = Workspace(spark, input_dir, warehouse)
    return _run_fill_rule(workspace, matching.inherit_statewide, workspace.lookup())


def fill_state_variants(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Fill missing codes from a spelling variant in the same state, if it has only one code."""
    workspace = Workspace(spark, input_dir, warehouse)
    return _run_fill_rule(workspace, matching.fill_state_variants, workspace.lookup())


def fill_from_dot(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Fill missing codes from the DOT file, normalizing SAINT, MOUNT and township suffixes."""
    workspace = Workspace(spark, input_dir, warehouse)
    return _run_fill_rule(
        workspace, matching.fill_from_dot, workspace.authority(), STRICT
    )


def fill_from_dot_loose(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Fill missing codes from the DOT file, also normalizing spacing and HEIGHTS."""
    workspace = Workspace(spark, input_dir, warehouse)
    return _run_fill_rule(
        workspace, matching.fill_from_dot, workspace.authority(), LOOSE
    )


def add_gaps_from_dot(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Insert rows for listing keys that are missing from the lookup but match the DOT file."""
    return _run_insert_rule(Workspace(spark, input_dir, warehouse), STRICT)


def add_gaps_from_dot_loose(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Insert missing listing keys that match the DOT file after normalizing spacing and HEIGHTS."""
    return _run_insert_rule(Workspace(spark, input_dir, warehouse), LOOSE)
