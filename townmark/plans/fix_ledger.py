"""The ledger that tracks manual fixes for the working lookup.

Each lookup commit records the versions of its ledger tables. Edits carry these references forward
and backups preserve them. A freshly loaded lookup has none.
"""

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from townmark.operators import edits, ledger, minting
from townmark.plans.workspace import FIX_LEDGER, Workspace
from townmark.sources.scratch import materialize

CODE_MAP_TABLE = "minted_code_map"
ENTRIES_TABLE = "ledger/fixes"
SETTLED_ROWS_TABLE = "ledger/settled_rows"


class FixLedger:
    def __init__(self, workspace: Workspace, from_scratch: bool = False):
        """Set ``from_scratch`` when rebuilding the lookup, as no fixes have been applied to it."""
        self.work = workspace
        self.versions = {} if from_scratch else workspace.fix_ledger_versions()

    def _read(self, table_name: str) -> DataFrame:
        return self.work.table(table_name).read(*self.versions[table_name])

    @property
    def has_settled_fixes(self) -> bool:
        return SETTLED_ROWS_TABLE in self.versions

    @cached_property
    def fixes(self) -> DataFrame:
        """All fixes, with their codes mapped to current values."""
        entries = ledger.to_ledger_entries(self.work.read("manual_fixes"))
        if ENTRIES_TABLE not in self.versions:
            return entries
        return materialize(ledger.sync_with_ledger(entries, self._read(ENTRIES_TABLE)))

    def deliberate_codes(self) -> DataFrame:
        return minting.deliberate_codes(self.fixes)

    def due(self, lookup: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
        """Split the lookup into named subsets, each paired with its pending fixes."""
        if not self.has_settled_fixes:
            return {"all-fixes": (lookup, self.fixes)}
        settled, unsettled = ledger.split_settled_rows(
            lookup, self._read(SETTLED_ROWS_TABLE)
        )
        new_fixes = self.fixes.filter(~col("settled"))
        return {"all-fixes": (unsettled, self.fixes), "new-fixes": (settled, new_fixes)}

    def apply(
        self, transform: Callable[..., DataFrame], lookup: DataFrame, *args
    ) -> DataFrame:
        """Call ``transform(df, fixes, *args)`` on each lookup subset and union the results."""
        return reduce(
            edits.insert,
            (transform(*subset, *args) for subset in self.due(lookup).values()),
        )

    def renumbering(self, lookup: DataFrame) -> DataFrame:
        """Store the renumbering map for minted codes, apply it to the fixes and return it."""
        table = self.work.table(CODE_MAP_TABLE)
        code_map = table.replace(minting.renumbering(lookup, self.deliberate_codes()))
        self.versions[CODE_MAP_TABLE] = [table.latest]
        self.fixes = ledger.apply_code_map(self.fixes, code_map)
        return code_map

    def follow_merges(self, merges: DataFrame) -> None:
        self.fixes = ledger.merged(self.fixes, merges)

    def store(self, settling: DataFrame | None = None) -> dict:
        """Write the ledger and return the commit properties that link a lookup version to it.

        ``settling`` is the lookup after a full pass of corrections.
        """
        tables = {ENTRIES_TABLE: self.fixes.select(*ledger.ENTRY_COLUMNS)}
        if settling is not None:
            tables[ENTRIES_TABLE] = tables[ENTRIES_TABLE].withColumn(
                "settled", lit(True)
            )
            tables[SETTLED_ROWS_TABLE] = ledger.snapshot_affected_rows(
                settling, self.work.read("manual_fixes")
            )
        return {FIX_LEDGER: self.versions | self.work.store_together(tables)}
