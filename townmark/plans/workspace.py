"""Access to a job's input and output tables."""

import hashlib
from functools import cached_property, partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from townmark import __version__
from townmark.concurrency import run_in_parallel
from townmark.model import LOOKUP_KEY, PLACE_KEY
from townmark.operators import loading, stamping, versions
from townmark.operators.edits import coded
from townmark.operators.joins import join_many_to_one
from townmark.operators.listings import count_combos
from townmark.plans.runs import Run
from townmark.plans.serving_table import ServingTable
from townmark.sources.backups import BackupStore
from townmark.sources.inputs import InputTables
from townmark.sources.schemas import SCHEMAS
from townmark.sources.scratch import get_scratch_dir
from townmark.sources.tables import VersionedTable

# Tables written by more than one job.
LOOKUP = "place_lookup"
BACKUPS = "lookup_backups"
AUTHORITY = "dot_authority"
MUNICIPALITIES = "census_municipalities"
DUPLICATE_KEYS = "findings/duplicate_lookup_keys"
DELIVERY_CONFLICTS = "reports/delivery_conflicts"
REPLACED_CODES = "reports/delivery_replaced_codes"
RESEARCH_QUARANTINE = "quarantine/research_places"
DOT_QUARANTINE = "quarantine/dot_places"
RUNS = "runs"

# Lookup version property that references its fix ledger, and its empty value after a fresh load.
FIX_LEDGER = "fix_ledger"
NO_FIX_LEDGER = {FIX_LEDGER: {}}


class Workspace:
    """A read-only directory of input tables and a warehouse of output tables.

    Jobs that share a warehouse build on each other: each reads the lookup, the loaded source
    files and the serving table written by earlier jobs, and an interrupted job resumes.
    Without a warehouse, a job starts from the inputs and writes to a new directory under
    ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, warehouse: str | None = None
    ):
        self.spark = spark
        self.inputs = InputTables(spark, input_dir)
        self._warehouse = warehouse
        self._id = uuid4().hex

    @property
    def warehouse(self) -> str:
        return self._warehouse or f"{get_scratch_dir(self.spark)}/warehouse-{self._id}"

    def read(self, table: str) -> DataFrame:
        return self.inputs.read(table)

    def table(self, name: str, **options) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.warehouse}/{name}", **options)

    def store(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite an output table and return the stored rows."""
        return self.table(name).replace(df, file_format)

    def store_together(self, tables: dict[str, DataFrame]) -> dict[str, list[int]]:
        """Stage tables in parallel, commit once all writes finish, and return their versions."""
        targets = {name: self.table(name) for name in tables}
        writes = (partial(targets[name].stage, df) for name, df in tables.items())
        for table, version in zip(
            targets.values(), run_in_parallel(self.spark, *writes), strict=True
        ):
            table.commit(version)
        return {name: [table.latest] for name, table in targets.items()}

    def store_all(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several output tables and return the stored rows of each."""
        stored = self.store_together(tables)
        return [self.table(name).read(*numbers) for name, numbers in stored.items()]

    def backups(self) -> BackupStore:
        return BackupStore(self.table(BACKUPS))

    @cached_property
    def lookup_table(self) -> VersionedTable:
        """The lookup table, cached so a job cannot overwrite a version committed since it began."""
        return self.table(LOOKUP, lasting=[FIX_LEDGER])

    def lookup(self) -> DataFrame:
        """Return the working lookup: the latest stored version, falling back to the input."""
        if not self.lookup_table.exists():
            return self.read(LOOKUP)
        return self.lookup_table.read().to(SCHEMAS[LOOKUP])

    def lookup_identity(self) -> str:
        """Return a fingerprint that changes whenever the working lookup does."""
        return (
            self.fingerprint()
            if self.lookup_table.exists()
            else self.fingerprint(LOOKUP)
        )

    def fix_ledger_versions(self) -> dict[str, list[int]]:
        return self.lookup_table.properties().get(FIX_LEDGER, {})

    def store_lookup(
        self,
        lookup: DataFrame,
        extra_tables: dict[str, DataFrame] | None = None,
        properties: dict | None = None,
    ) -> DataFrame:
        """Commit the next version of the working lookup and return the stored rows.

        Any ``extra_tables`` are written in parallel and committed before the lookup.
        """
        table = self.lookup_table
        version, _ = run_in_parallel(
            self.spark,
            lambda: table.stage(lookup),
            lambda: self.store_together(extra_tables or {}),
        )
        table.commit(version, properties)
        return table.rows(version)

    def last_snapshot(self) -> DataFrame:
        """Return the latest backup, falling back to the latest dated input snapshot."""
        backups = self.backups()
        if not backups.numbers():
            return versions.get_latest_snapshot(self.read("lookup_snapshots"))
        return backups.restore(backups.numbers()[-1])

    def saved_versions(self, last_of_each_day: bool = False) -> DataFrame:
        """Union input snapshots and backups, tagged by ``snapshotdate`` and ``backup`` (inputs: 0)."""
        backups = self.backups()
        backup_dates = backups.days()
        read = self.inputs.read_if_any if backup_dates else self.inputs.read
        input_snapshots = read("lookup_snapshots").withColumn("backup", lit(0))
        if last_of_each_day:
            latest_by_date = {day: number for number, day in backup_dates.items()}
            backup_dates = {number: day for day, number in latest_by_date.items()}
            input_snapshots = input_snapshots.filter(
                ~col("snapshotdate").isin(*latest_by_date)
            )
        backup_snapshots = (
            backups.table.read(number).withColumns(
                {"snapshotdate": lit(day), "backup": lit(number)}
            )
            for number, day in backup_dates.items()
        )
        return reduce(DataFrame.unionByName, backup_snapshots, input_snapshots)

    def fingerprint(self, *tables: str) -> str:
        """Fingerprint the stored lookup, the given input or output tables and the library version."""
        table_versions = [
            self.inputs.digest(name) if name in SCHEMAS else self.table(name).latest
            for name in tables
        ]
        digest = hashlib.sha256(repr((__version__, table_versions)).encode())
        return f"v{self.lookup_table.latest}-{digest.hexdigest()[:16]}"

    def run(self, job: str, *tables: str) -> Run:
        """Return the job's run for the current table versions. Committing the lookup ends it."""
        return Run(
            self.spark, f"{self.warehouse}/{RUNS}/{job}-{self.fingerprint(*tables)}"
        )

    def can_resume(self, run_name: str) -> bool:
        """Return whether the run started from the current lookup version."""
        return f"-v{self.lookup_table.latest}-" in run_name

    def keys(self) -> DataFrame:
        return stamping.resolve_keys(self.lookup())

    @cached_property
    def serving(self) -> ServingTable:
        """The serving table, cached so that all of a job's metrics use a consistent snapshot."""
        return ServingTable(self)

    def listings(self) -> DataFrame:
        """Return the input listings with the serving table's merged updates applied."""
        return self.serving.listings().drop("updateid")

    def combos(self) -> DataFrame:
        if self.serving.has_current_listings():
            return stamping.count_enriched_listings(self.serving.read(), LOOKUP_KEY)
        return count_combos(self.listings())

    def resolved_combos(self) -> DataFrame:
        if self.serving.has_current_stamps():
            return stamping.count_enriched_listings(
                self.serving.read(), [*LOOKUP_KEY, "status", "citycode"]
            )
        return stamping.resolve_combos(self.combos(), self.keys())

    def coded_listings(self, places: DataFrame | None = None) -> DataFrame:
        """Return the listings that have a place code, inner-joined to ``places`` if given.

        Reads directly from the serving table if its stamps are current.
        """
        if self.serving.has_current_stamps():
            enriched = coded(self.serving.read())
            return (
                enriched
                if places is None
                else join_many_to_one(enriched, places, PLACE_KEY, "inner")
            )
        keys = self.keys() if places is None else self.keys().join(places, PLACE_KEY)
        return stamping.coded_listings(self.listings(), keys)

    def gaps(self) -> DataFrame:
        return stamping.find_gaps(self.combos(), self.lookup())

    def research_file(self) -> loading.ValidationResult:
        return loading.validate_research_file(
            self.read("research_places"), self.read("counties")
        )

    def dot_file(self) -> loading.ValidationResult:
        return loading.validate_dot_file(self.read("dot_places"))

    def census_list(self) -> loading.ValidationResult:
        return loading.validate_census_list(self.read("census_subdivisions"))

    def authority(self) -> DataFrame:
        """Return the last loaded DOT rows, falling back to the source file's valid rows."""
        table = self.table(AUTHORITY)
        return table.read() if table.exists() else self.dot_file().accepted

    def municipalities(self) -> DataFrame:
        """Return the last loaded municipalities, falling back to the source file's valid rows."""
        table = self.table(MUNICIPALITIES)
        return table.read() if table.exists() else self.census_list().accepted
