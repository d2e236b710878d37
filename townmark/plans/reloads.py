"""Job that reloads the DOT file and the census list and updates the lookup."""

from pyspark.sql import DataFrame, SparkSession

from townmark.concurrency import run_in_parallel
from townmark.model import LOOKUP_KEY
from townmark.operators import checks, corrections, edits, undo, versions
from townmark.plans import cascade, loads
from townmark.plans.fix_ledger import FixLedger
from townmark.plans.serving_table import SERVING
from townmark.plans.workspace import DUPLICATE_KEYS, LOOKUP, Workspace

MOVED_KEYS = "reports/reloaded_keys"


def reload_authorities(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Load new DOT and census files, recompute the lookup's DOT matches and report affected keys.

    Reverts earlier DOT matches, reruns the four DOT rules against the stored authority table and
    drops rejected rows again. Readers see no lookup changes until it is committed in full, after the
    findings of three checks are written. Returns each affected key with its old and new codes.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    run = workspace.run("reload_authorities", LOOKUP, "dot_places", "listings", SERVING)
    combos_df, _ = run_in_parallel(
        spark,
        lambda: run.stage("listing_combos", workspace.combos),
        lambda: workspace.store_together(
            loads.build_dot_tables(workspace) | loads.build_census_tables(workspace)
        ),
    )
    before_df = workspace.lookup()
    authority_df = workspace.authority()
    ledger = FixLedger(workspace)
    remaining_df, deleted_df = undo.withdraw_dot_codes(before_df)
    remaining_df = run.stage(undo.WITHDRAWAL_STEP, lambda: remaining_df)
    matched_df = cascade.run_dot_rules(
        run, remaining_df, authority_df, combos_df
    ).whole()
    rejected_df = ledger.apply(corrections.rejected_rows, matched_df)
    affected_keys_df = deleted_df.select(*LOOKUP_KEY).union(
        rejected_df.select(*LOOKUP_KEY)
    )
    affected_keys_df = affected_keys_df.union(
        edits.changed(matched_df).select(*LOOKUP_KEY)
    ).distinct()

    with workspace.lookup_table.replacing(
        ledger.apply(corrections.drop_rejected, matched_df)
    ) as after_df:
        unconfirmed_splits_df = checks.unconfirmed_township_splits(
            after_df, workspace.municipalities()
        )
        tables = {
            MOVED_KEYS: versions.compare_key_codes(
                affected_keys_df, before_df, after_df, combos_df
            ),
            DUPLICATE_KEYS: checks.find_duplicate_keys(after_df),
            "findings/inherit_conflicts": checks.inherit_conflicts(
                after_df, authority_df
            ),
            "findings/unconfirmed_township_splits": unconfirmed_splits_df,
        }
        code_diff_df, *_ = workspace.store_all(tables)
    return code_diff_df
