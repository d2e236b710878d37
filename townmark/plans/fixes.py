"""Jobs that correct coded rows: one per correction type, and one that applies them all in order."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from townmark.concurrency import run_in_parallel
from townmark.model import AMBIGUOUS, LOOKUP_KEY, PUBLISHED_COLUMNS, IntegrityError
from townmark.operators import corrections, edits, minting, stamping
from townmark.plans.audits import validate
from townmark.plans.fix_ledger import FixLedger
from townmark.plans.runs import Run, StagedLookup
from townmark.plans.workspace import LOOKUP, MUNICIPALITIES, Workspace

MOVED_COLUMNS = [*LOOKUP_KEY, "old_code", "citycode"]

# Checks for the data quality issues that a correction can introduce.
CORRECTION_CHECKS = (
    "duplicate_lookup_keys",
    "wrong_merges",
    "minted_code_collisions",
    "unconfirmed_township_splits",
)


def apply_fixes(run: Run, lookup: DataFrame, ledger: FixLedger) -> StagedLookup:
    """Apply pending fixes, running each fix type as a separate stage."""
    municipalities = ledger.work.municipalities()

    def apply_corrections(sub_run: Run, df: DataFrame, fixes: DataFrame) -> DataFrame:
        df = sub_run.stage("drop_rejected_rows", corrections.drop_rejected, df, fixes)
        df = sub_run.stage(
            "split_townships", corrections.split_townships, df, fixes, municipalities
        )
        df = sub_run.stage(
            "reuse_existing_codes", corrections.reuse_existing_codes, df, fixes
        )
        return sub_run.stage("split_homonyms", corrections.split_homonyms, df, fixes)

    out_of_scope, in_scope = corrections.split_by_fix_scope(lookup, ledger.fixes)
    tasks = (
        partial(apply_corrections, run.part(name), *pending)
        for name, pending in ledger.due(in_scope).items()
    )
    return StagedLookup(
        out_of_scope, reduce(edits.insert, run_in_parallel(run.spark, *tasks))
    )


def renumber(run: Run, corrected: StagedLookup, ledger: FixLedger) -> StagedLookup:
    """Renumber minted codes after ``apply_fixes``, whose working set includes all minted rows."""
    code_map = ledger.renumbering(corrected.working)
    return corrected.after(run, "renumber_minted_codes", minting.renumber, code_map)


def apply_manual_fixes(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Apply all fixes, renumber the minted codes, upper-case the labels and return the lookup.

    An interrupted run resumes after its last committed group of fixes, and reruns never apply a
    fix to the same row twice. Also stores the map from old to new minted codes and the findings of
    four non-blocking checks.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    inputs = LOOKUP, "manual_fixes", "census_subdivisions", MUNICIPALITIES
    run = workspace.run("apply_manual_fixes", *inputs)
    ledger = FixLedger(workspace)
    table = workspace.lookup_table
    corrected = renumber(run, apply_fixes(run, workspace.lookup(), ledger), ledger)
    version = table.stage(corrections.upper_case_labels(corrected.whole()))
    stored = table.rows(version)
    properties, _ = run_in_parallel(
        spark,
        lambda: ledger.store(settling=stored),
        lambda: validate(
            workspace, stored, ledger.deliberate_codes(), only=CORRECTION_CHECKS
        ),
    )
    table.commit(version, properties)
    return stored.select(*PUBLISHED_COLUMNS)


def drop_rejected_rows(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Delete and return the rejected row where a spelling matched two DOT file entries."""
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    ledger = FixLedger(workspace)
    remaining = workspace.store_lookup(ledger.apply(corrections.drop_rejected, lookup))
    rejected = ledger.apply(corrections.rejected_rows, lookup)
    rejected = corrections.with_remaining_code_count(rejected, remaining)
    return rejected.select(*LOOKUP_KEY, "citycode", "notes", "codes_left")


def _store_changes(
    workspace: Workspace, lookup: DataFrame, *extra_columns: str, **commit
) -> DataFrame:
    return edits.changed(workspace.store_lookup(lookup, **commit)).select(
        *MOVED_COLUMNS, *extra_columns
    )


def split_townships(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Give approved townships their own code if the census confirms a same-name borough or city."""
    workspace = Workspace(spark, input_dir, warehouse)
    recoded = FixLedger(workspace).apply(
        corrections.split_townships, workspace.lookup(), workspace.municipalities()
    )
    return _store_changes(workspace, recoded, "citydisplayname", "notes")


def reuse_existing_codes(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Replace redundant minted codes with the existing codes specified by manual fixes."""
    workspace = Workspace(spark, input_dir, warehouse)
    recoded = FixLedger(workspace).apply(
        corrections.reuse_existing_codes, workspace.lookup()
    )
    return _store_changes(workspace, recoded, "notes")


def split_homonyms(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Split distinct towns that share a code because the DOT file assigns codes by name."""
    workspace = Workspace(spark, input_dir, warehouse)
    recoded = FixLedger(workspace).apply(corrections.split_homonyms, workspace.lookup())
    return _store_changes(workspace, recoded, "citydisplayname", "notes")


def renumber_minted_codes(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Renumber the minted codes from 1, resolving accidental code collisions between names.

    Stores the map from old to new codes and returns every minted row.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    ledger = FixLedger(workspace)
    renumbered = minting.renumber(lookup, ledger.renumbering(lookup))
    return _store_changes(workspace, renumbered, properties=ledger.store())


def merge_minted_pairs(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Merge a minted township with its unsuffixed name if the census lists only the township."""
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    ledger = FixLedger(workspace)
    merges = corrections.plan_minted_pair_merges(lookup, workspace.municipalities())
    properties = None
    if ledger.has_settled_fixes:
        ledger.follow_merges(merges)
        properties = ledger.store()
    merged = corrections.merge_minted_pairs(lookup, merges)
    return _store_changes(workspace, merged, properties=properties)


def resolve_duplicate_keys(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Keep one code per key, using a data steward's criteria, and return the choices."""
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    chosen_codes = corrections.choose_among_codes(lookup, workspace.authority())
    chosen_codes = workspace.store("reports/chosen_codes", chosen_codes)
    with workspace.lookup_table.replacing(
        corrections.keep_chosen_codes(lookup, chosen_codes)
    ) as stored:
        ambiguous_key = (
            stamping.resolve_keys(stored).filter(col("status") == AMBIGUOUS).first()
        )
        if ambiguous_key:
            raise IntegrityError(
                f"{ambiguous_key.citynamenorm} keeps two codes in {ambiguous_key.countyfipscode}"
            )
    return chosen_codes
