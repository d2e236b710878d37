"""Retention cleanup for warehouse data that is no longer referenced."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from townmark.plans import upkeep
from townmark.plans.workspace import BACKUPS, FIX_LEDGER, RUNS, Workspace
from townmark.sources import filesystem
from townmark.sources.tables import REFERENCES_KEY, VersionedTable

# These folders are managed by Spark Structured Streaming.
_STREAM_FOLDERS = ("streams", "landing", "stamped_updates")

_REPORT = "table_name string, folder string, files bigint, bytes bigint, fate string"


def _iter_table_names(workspace: Workspace, below: str = "") -> Iterator[str]:
    for name in filesystem.list_names(
        workspace.spark, f"{workspace.warehouse}/{below}"
    ):
        if "data" in filesystem.list_names(
            workspace.spark, f"{workspace.warehouse}/{below}{name}"
        ):
            yield f"{below}{name}"
        elif f"{below}{name}" not in _STREAM_FOLDERS:
            yield from _iter_table_names(workspace, f"{below}{name}/")


def _get_retained_versions(
    workspace: Workspace, tables: dict[str, VersionedTable]
) -> dict[tuple[str, int], str]:
    """Map each (table name, version) that must be retained to its retention reason."""
    retained = {}
    for name, table in tables.items():
        if not table.exists():
            continue
        if name == BACKUPS:
            retained |= {(name, version): "saved" for version in table.numbers()}
        elif not name.startswith(f"{RUNS}/"):
            retained[name, table.latest] = "current"
        elif workspace.can_resume(name.split("/")[1]):
            retained[name, table.latest] = "resumable"
    pending = list(retained)
    while pending:
        name, version = pending.pop()
        properties = tables[name].version(version).properties
        for ref_table, ref_versions in (
            properties.get(REFERENCES_KEY, {}) | properties.get(FIX_LEDGER, {})
        ).items():
            new_refs = {
                (ref_table, ref_version) for ref_version in ref_versions
            } - retained.keys()
            retained |= dict.fromkeys(new_refs, "referred_to")
            pending += new_refs
    return retained


def _expire_table_data(
    name: str, table: VersionedTable, retained: dict[tuple[str, int], str]
) -> Iterator[tuple]:
    """Expire unretained data and yield a report row per data folder, including uncommitted writes."""
    retained_versions = [
        version for version in table.numbers() if (name, version) in retained
    ]
    retention_reasons = {
        folder.split("/")[1]: retained[name, version]
        for version in retained_versions
        for folder in table.version(version).folders
    }
    for folder in filesystem.list_names(table.spark, f"{table.path}/data"):
        path = f"{table.path}/data/{folder}"
        reason = retention_reasons.get(folder)
        usage = filesystem.contents(table.spark, path)
        removed = reason is None and filesystem.remove_if_owned(table.spark, path)
        yield name, path, usage.files, usage.size, (
            "removed" if removed else reason or "expired"
        )


def expire_superseded_data(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Expire superseded table versions and stages of completed runs, and report every data folder.

    Current versions, backups, stages of resumable jobs and any versions they reference are retained,
    with the reason in the ``fate`` column. Other folders are 'removed' if this process wrote them.
    Folders written earlier are only reported as 'expired' and left for their owner to delete.
    Run this only when no other job is using the warehouse and no earlier result remains to be read.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    upkeep.record_high_water_mark(workspace)
    tables = {name: workspace.table(name) for name in _iter_table_names(workspace)}
    retained = _get_retained_versions(workspace, tables)
    report_rows = [
        row
        for name, table in tables.items()
        for row in _expire_table_data(name, table, retained)
    ]
    return spark.createDataFrame(report_rows, _REPORT)
