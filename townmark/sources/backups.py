"""Full backups of the lookup, each of which can be restored independently."""

from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from townmark.concurrency import run_in_parallel
from townmark.model import PUBLISHED_COLUMNS, IntegrityError
from townmark.sources.tables import REFERENCES_KEY, VersionedTable, TableVersion

_SNAPSHOT_DATE = "snapshotdate"


class Backup(NamedTuple):
    """A lookup to back up, with its source label, date (default: today) and table references."""

    label: str
    lookup: DataFrame
    day: date | None = None
    refers: dict[str, list[int]] | None = None


class BackupStore:
    """Numbered and dated backups."""

    def __init__(self, table: VersionedTable):
        self.table = table

    def numbers(self) -> range:
        return self.table.numbers()

    def facts(self, number: int) -> dict:
        return self.table.version(number).properties

    def _stage(self, backup: Backup) -> list[TableVersion]:
        observation = Observation()
        df = backup.lookup.select(*PUBLISHED_COLUMNS).observe(
            observation, F.count("*").alias("rows")
        )
        staged = self.table.stage(df)
        metadata = {
            "label": backup.label,
            "day": str(backup.day or datetime.now(timezone.utc).date()),
            "rows": observation.get["rows"],
            REFERENCES_KEY: backup.refers or {},
        }
        return [replace(staged, properties=metadata)]

    def _stage_days(
        self, snapshots: DataFrame, saved_labels: set[str]
    ) -> list[TableVersion]:
        """Stage all snapshots that are not yet backed up in one write, partitioned by date."""
        counts = sorted(snapshots.groupBy(_SNAPSHOT_DATE).count().dropna().collect())
        missing = {day: count for day, count in counts if str(day) not in saved_labels}
        if not missing:
            return []
        df = snapshots.filter(col(_SNAPSHOT_DATE).isin(*missing)).select(
            *PUBLISHED_COLUMNS, _SNAPSHOT_DATE
        )
        staged = self.table.stage(df, partition_by=[_SNAPSHOT_DATE])
        return [
            replace(
                staged,
                folders=[f"{staged.folders[0]}/{_SNAPSHOT_DATE}={day}"],
                schema=df.drop(_SNAPSHOT_DATE).schema.jsonValue(),
                properties={"label": str(day), "day": str(day), "rows": count},
            )
            for day, count in missing.items()
        ]

    def save(self, *backups: Backup, snapshots: DataFrame | None = None) -> None:
        """Back up each snapshot date, if any, and then the lookups, numbered in that order.

        Existing labels are skipped, so rerunning after an interruption adds only missing backups.
        """
        saved_labels = {self.facts(number)["label"] for number in self.numbers()}
        writes = (
            []
            if snapshots is None
            else [partial(self._stage_days, snapshots, saved_labels)]
        )
        writes += [
            partial(self._stage, backup)
            for backup in backups
            if backup.label not in saved_labels
        ]
        for version in chain.from_iterable(run_in_parallel(self.table.spark, *writes)):
            self.table.commit(version, version.properties)

    def restore(self, number: int) -> DataFrame:
        """Read only the given backup and validate its row count."""
        lookup = self.table.read(number)
        actual_count = lookup.count()
        expected_count = self.facts(number)["rows"]
        if actual_count != expected_count:
            raise IntegrityError(
                f"backup {number} has {actual_count} rows, but {expected_count} were saved"
            )
        return lookup

    def days(self) -> dict[int, date]:
        """Map each backup number to its date, skipping undated backups."""
        backup_dates = {
            number: self.facts(number).get("day") for number in self.numbers()
        }
        return {
            number: date.fromisoformat(day)
            for number, day in backup_dates.items()
            if day
        }
