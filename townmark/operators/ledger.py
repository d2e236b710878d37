"""Track the state of steward fixes so that corrections are idempotent.

Fixes are retained indefinitely, while the codes they reference get renumbered and merged. The
ledger records each fix's current code, which fixes are *settled* (applied by a full corrections
pass), and the resulting row state. A settled fix is not reapplied to rows still in that state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from townmark.functions import codes
from townmark.model import LOOKUP_KEY
from townmark.operators.corrections import split_by_fix_scope
from townmark.operators.edits import coded
from townmark.operators.joins import join_many_to_one

ENTRY_COLUMNS = ["fixid", "wording", "stateabbr", "entered_code", "newcode", "settled"]


def to_ledger_entries(fixes: DataFrame) -> DataFrame:
    """Convert fixes to unsettled ledger entries. An edited fix counts as a new one."""
    content_hash = xxhash64(to_json(struct(*fixes.columns)))
    return fixes.withColumns(
        {"wording": content_hash, "entered_code": col("newcode"), "settled": lit(False)}
    )


def with_codes_renamed(fixes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ``newcode`` with the mapping's ``new_code``, joining on the mapping's other columns."""
    join_keys = mapping.drop("new_code").columns
    joined = join_many_to_one(fixes, mapping, join_keys)
    return joined.withColumn("newcode", coalesce("new_code", "newcode")).select(
        *fixes.columns
    )


def apply_code_map(fixes: DataFrame, code_map: DataFrame) -> DataFrame:
    """Remap the fixes' codes after a renumbering, using only mappings marked ``deliberate``."""
    mapping = code_map.filter("deliberate").select(
        col("old_code").alias("newcode"), "new_code"
    )
    return with_codes_renamed(fixes, mapping.distinct())


def merged(fixes: DataFrame, merge_plan: DataFrame) -> DataFrame:
    """Remap the fixes' codes after places have been merged."""
    return with_codes_renamed(
        fixes, merge_plan.withColumnRenamed("citycode", "newcode")
    )


def sync_with_ledger(fixes: DataFrame, entries: DataFrame) -> DataFrame:
    """Update fixes with their current code and settled status from the ledger.

    A new fix inherits the current code of existing entries with the same state and entered code.
    """
    mapping = (
        entries.filter(col("entered_code") != col("newcode"))
        .groupBy("stateabbr", "entered_code")
        .agg(min_by("newcode", "fixid").alias("new_code"))
    )
    settled = entries.filter("settled").select("fixid", "wording", "settled").distinct()
    remapped = with_codes_renamed(fixes, mapping).drop("settled")
    return remapped.join(settled, ["fixid", "wording"], "left").fillna(
        {"settled": False}
    )


def _comparable_code() -> Column:
    """Return the code, reducing minted codes to their prefix so that renumbered rows stay settled."""
    return when(codes.is_minted("citycode"), codes.MINTED_PREFIX).otherwise(
        col("citycode")
    )


def snapshot_affected_rows(lookup: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the distinct keys and comparable codes of the coded rows in scope for these fixes."""
    _, in_scope = split_by_fix_scope(
        coded(lookup).select(*LOOKUP_KEY, "citycode"), fixes
    )
    return in_scope.select(*LOOKUP_KEY, _comparable_code().alias("holding")).distinct()


def split_settled_rows(
    lookup: DataFrame, snapshot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the lookup into rows unchanged since ``snapshot_affected_rows`` and new or recoded rows."""

    def join_snapshot(how: str) -> DataFrame:
        comparable = lookup.withColumn("holding", _comparable_code())
        return join_many_to_one(
            comparable, snapshot, [*LOOKUP_KEY, "holding"], how
        ).select(*lookup.columns)

    return join_snapshot("left_semi"), join_snapshot("left_anti")
