"""Lookup versioning jobs: back up, restore, diff, and merge a new delivery."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from townmark.concurrency import run_in_parallel
from townmark.model import LOOKUP_KEY, PUBLISHED_COLUMNS
from townmark.operators import corrections, versions
from townmark.plans.workspace import (
    DELIVERY_CONFLICTS,
    FIX_LEDGER,
    REPLACED_CODES,
    RESEARCH_QUARANTINE,
    Workspace,
)
from townmark.sources.backups import Backup, BackupStore
from townmark.sources.tables import REFERENCES_KEY


def publish_lookup(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Finalize a batch of edits: upper-case the labels, drop the two working columns and back up.

    The combined county and city code is dropped because grouping by it would split places. The
    cross-county flag is dropped because its meaning is unknown.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    label = f"published-{workspace.lookup_identity()}"
    published = corrections.upper_case_labels(workspace.lookup()).select(
        *PUBLISHED_COLUMNS
    )
    with workspace.lookup_table.replacing(published) as stored:
        workspace.backups().save(
            Backup(label, stored, refers=workspace.fix_ledger_versions())
        )
    return stored


def restore_lookup(
    spark: SparkSession, input_dir: str, warehouse=None, version: int | None = None
) -> DataFrame:
    """Restore the working lookup from the given backup version, defaulting to the latest.

    The backup's fix ledger is restored with it. If the warehouse has no backups, falls back to the
    latest dated input snapshot, which has no ledger.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    backups = workspace.backups()
    if version is None and not backups.numbers():
        return workspace.store_lookup(
            workspace.last_snapshot(), properties={FIX_LEDGER: {}}
        )
    target_version = backups.numbers()[-1] if version is None else version
    ledger_versions = backups.facts(target_version).get(REFERENCES_KEY, {})
    return workspace.store_lookup(
        backups.restore(target_version), properties={FIX_LEDGER: ledger_versions}
    )


def _save_all_versions(workspace: Workspace) -> BackupStore:
    backups = workspace.backups()
    label = f"working-{workspace.lookup_identity()}"
    working_backup = Backup(
        label, workspace.lookup(), refers=workspace.fix_ledger_versions()
    )
    backups.save(working_backup, snapshots=workspace.read("lookup_snapshots"))
    return backups


def _restore_versions(
    backups: BackupStore, version_numbers: Sequence[int]
) -> dict[int, DataFrame]:
    tasks = (partial(backups.restore, version) for version in version_numbers)
    return dict(
        zip(version_numbers, run_in_parallel(backups.table.spark, *tasks), strict=True)
    )


def snapshot_and_restore(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Back up each dated snapshot and then the working lookup, and read all backups back.

    Versions that are already backed up are not saved again. Use ``restore_lookup`` to restore one.
    """
    backups = _save_all_versions(Workspace(spark, input_dir, warehouse))
    restored = _restore_versions(backups, backups.numbers())
    versioned_dfs = (
        df.select(lit(version).alias("version"), "*")
        for version, df in restored.items()
    )
    return reduce(DataFrame.unionByName, versioned_dfs)


def _sort_for_review(differences: DataFrame, *leading_columns: str) -> DataFrame:
    return differences.orderBy(
        *leading_columns,
        *LOOKUP_KEY,
        desc("side"),
        *PUBLISHED_COLUMNS[len(LOOKUP_KEY) :],
    )


def lookup_version_diff(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """List the rows added, removed or changed since the last snapshot, sorted by key."""
    workspace = Workspace(spark, input_dir, warehouse)
    differences = versions.diff(workspace.last_snapshot(), workspace.lookup())
    return workspace.store("reports/lookup_changes", _sort_for_review(differences))


def diff_saved_versions(
    spark: SparkSession, input_dir: str, warehouse=None, between: Sequence[int] = ()
) -> DataFrame:
    """Diff the two backups given in ``between``, or every pair of backups by default.

    If ``between`` is set, only those backups are read. Otherwise, the dated snapshots and the
    working lookup are backed up first, as in ``snapshot_and_restore``.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    backups = workspace.backups() if between else _save_all_versions(workspace)
    differences = versions.diff_version_pairs(
        _restore_versions(backups, between or backups.numbers())
    )
    ordered = _sort_for_review(differences, "old_version", "new_version")
    return workspace.store("reports/saved_version_changes", ordered)


def lookup_code_history(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Build an SCD Type 2 history of each key's code from snapshots and backups.

    If several versions were saved on the same day, only the last is used.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    history = versions.build_code_history(
        workspace.saved_versions(last_of_each_day=True)
    )
    return workspace.store("lookup_code_history", history)


def place_successors(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Map historical places to current codes, so saved filters still work after merges and splits.

    If several versions were saved on the same day, only the last is used.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    saved_versions = workspace.saved_versions(last_of_each_day=True)
    return workspace.store(
        "place_successors",
        versions.find_successor_codes(saved_versions, workspace.lookup()),
    )


def build_delivery_reports(
    lookup: DataFrame, comparison: DataFrame
) -> dict[str, DataFrame]:
    """Build the reports that data stewards review after a delivery is merged into the lookup."""
    return {
        DELIVERY_CONFLICTS: versions.filter_conflicts(comparison),
        REPLACED_CODES: versions.find_replaced_codes(lookup, comparison),
    }


def merge_research_delivery(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Merge a new research file into the lookup, preserving locally assigned codes.

    On conflict, the local code is kept and the key is reported. A key with multiple local codes
    takes the delivered code, and the replaced codes are also reported. Returns every key with its
    merge action.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    delivery, rejected = workspace.research_file()
    comparison = versions.compare_delivery(lookup, delivery)
    comparison, _ = workspace.store_all(
        {"reports/delivery": comparison, RESEARCH_QUARANTINE: rejected}
    )
    merged = versions.merge_delivery(lookup, delivery, comparison)
    workspace.store_lookup(merged, build_delivery_reports(lookup, comparison))
    return comparison
