"""Jobs that add minted codes and aliases to the lookup after the cascade, or roll back a rule."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from townmark.functions import notes
from townmark.model import FILLED_COLUMNS, LOOKUP_KEY, PUBLISHED_COLUMNS, IntegrityError
from townmark.operators import aliases, edits, geography, minting, undo
from townmark.operators.joins import join_many_to_one
from townmark.plans.workspace import LOOKUP, Workspace

# Lookup version property that stores the highest number minted as of that version.
HIGHEST_MINTED = "highest_minted_number"
HIGH_WATER = "minted_high_water"


def _require_unused_codes(lookup: DataFrame) -> None:
    conflict = minting.find_conflicting_mints(lookup).first()
    if conflict:
        raise IntegrityError(f"{conflict.citycode} was minted although it is in use")


def mint_local_codes(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Mint one code per approved name that still has uncoded rows, and return those rows.

    Numbering continues from the lookup's maximum. Nothing is committed if a new code is in use.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    minted = minting.mint(
        lookup, workspace.read("name_rulings"), minting.highest_number(lookup)
    )
    with workspace.lookup_table.replacing(minted) as stored:
        _require_unused_codes(stored)
    return edits.changed(stored).select(*FILLED_COLUMNS)


def get_high_water_mark(workspace: Workspace) -> int:
    """Return the highest minted number across the inputs and all stored lookup versions.

    Versions are scanned newest first, stopping at the latest one with a recorded high-water mark.
    """
    sources = [
        workspace.read(table)
        for table in (LOOKUP, "lookup_snapshots")
        if workspace.inputs.has(table)
    ]
    checkpoint = workspace.table(HIGH_WATER).properties()
    recorded_max = checkpoint.get(HIGHEST_MINTED, 0)
    for number in range(
        workspace.lookup_table.latest, checkpoint.get("lookup_version", 0), -1
    ):
        version = workspace.lookup_table.version(number)
        sources.append(workspace.lookup_table.rows(version))
        if HIGHEST_MINTED in version.properties:
            recorded_max = version.properties[HIGHEST_MINTED]
            break
    used_codes = (
        source.select("citycode") for source in sources or [workspace.lookup()]
    )
    return max(
        recorded_max, minting.highest_number(reduce(DataFrame.union, used_codes))
    )


def record_high_water_mark(workspace: Workspace) -> None:
    """Persist the high-water mark so that it remains available after old versions expire."""
    table = workspace.table(HIGH_WATER)
    latest = workspace.lookup_table.latest
    if latest > table.properties().get("lookup_version", 0):
        checkpoint = {
            "lookup_version": latest,
            HIGHEST_MINTED: get_high_water_mark(workspace),
        }
        df = workspace.spark.range(1).select(
            *(lit(value).alias(name) for name, value in checkpoint.items())
        )
        table.replace(df, properties=checkpoint)


def mint_incremental(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Mint an incremental batch without creating redundant codes or reissuing retired ones.

    An approved name reuses its code from an adjacent county where possible. If it has none, it gets
    a number above the high-water mark. Returns the action taken for each approved row.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    table = workspace.lookup_table
    high_water_mark = get_high_water_mark(workspace)
    decisions = minting.decide_mints(
        lookup,
        workspace.read("name_rulings"),
        workspace.read("county_adjacency"),
        high_water_mark,
    )
    version = table.stage(minting.apply_mint_decisions(lookup, decisions))
    stored = table.rows(version)
    table.commit(
        version, {HIGHEST_MINTED: max(high_water_mark, minting.highest_number(stored))}
    )
    return stored.filter(isnotnull("action")).select(*LOOKUP_KEY, "action", "citycode")


def spillover_by_adjacency(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Propagate each town's code across adjacent counties to uncoded keys with the same name.

    Unlike statewide inheritance this also works for a name that has several codes in its state.
    Returns the keys that were assigned a code.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    spillover = geography.compute_spillover(lookup, workspace.read("county_adjacency"))
    spillover = workspace.store("reports/spillover", spillover)
    workspace.store_lookup(geography.apply_spillover(lookup, spillover))
    return spillover


def add_fold_aliases(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Insert a row for each unmatched spelling whose loose key has a unique code in its county."""
    workspace = Workspace(spark, input_dir, warehouse)
    lookup = workspace.lookup()
    stored = workspace.store_lookup(
        edits.insert(lookup, aliases.build_loose_alias_rows(workspace.gaps(), lookup))
    )
    return edits.changed(stored).select(*LOOKUP_KEY, "cityname", "citycode", "notes")


def apply_name_aliases(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Assign each name with an alias ruling, such as a postal name, the code of its target."""
    workspace = Workspace(spark, input_dir, warehouse)
    aliased = aliases.apply_name_aliases(
        workspace.lookup(), workspace.gaps(), workspace.read("name_rulings")
    )
    return edits.changed(workspace.store_lookup(aliased)).select(
        *LOOKUP_KEY, "citycode", "action", "notes"
    )


def alias_chain_resolution(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Resolve alias chains to their final code, and report cycles and ambiguous targets."""
    workspace = Workspace(spark, input_dir, warehouse)
    return aliases.resolve_alias_chains(
        workspace.read("name_rulings"), workspace.lookup()
    )


def undo_dot_inserts(
    spark: SparkSession, input_dir: str, warehouse=None, loose_only: bool = False
) -> DataFrame:
    """Delete the rows the cascade inserted from the DOT file, and return the updated lookup."""
    workspace = Workspace(spark, input_dir, warehouse)
    note_prefix = notes.ANY_LOOSE_INSERT if loose_only else notes.ANY_DOT_INSERT
    return workspace.store_lookup(
        undo.undo_inserts(workspace.lookup(), note_prefix)
    ).select(*PUBLISHED_COLUMNS)


def undo_loose_dot_inserts(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Delete only the rows inserted by a loose DOT match, and return the updated lookup."""
    return undo_dot_inserts(spark, input_dir, warehouse, loose_only=True)


def _undo_assignments(workspace: Workspace, note_prefix: str) -> DataFrame:
    stored = workspace.store_lookup(
        undo.undo_assignments(workspace.lookup(), note_prefix)
    )
    return stored.select(*FILLED_COLUMNS, col("old_code").alias("undone_code"))


def undo_mints(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Clear minted community codes, and return the lookup with each row's ``undone_code``."""
    return _undo_assignments(Workspace(spark, input_dir, warehouse), notes.ANY_MINT)


def undo_dot_matches(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Clear the codes filled from the DOT file, so that matching can rerun on a corrected file."""
    return _undo_assignments(
        Workspace(spark, input_dir, warehouse), notes.ANY_DOT_MATCH
    )


def undo_inheritance(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Clear inherited codes, and summarize the impact on each place."""
    workspace = Workspace(spark, input_dir, warehouse)
    stored = workspace.store_lookup(
        undo.undo_assignments(workspace.lookup(), notes.ANY_INHERITANCE)
    )
    return undo.summarize_undo_impact(stored, workspace.combos())


def undo_spelling_variants(
    spark: SparkSession, input_dir: str, warehouse=None, step: str | None = None
) -> DataFrame:
    """Clear codes assigned from spelling variants, and return those rows with listing counts.

    ``step`` limits this to 'fill_county_variants' or 'fill_state_variants'. Rows recoded by a later
    rule are left unchanged.
    """
    if step not in (None, *undo.VARIANT_STEPS):
        raise ValueError(f"{step} is not one of {', '.join(undo.VARIANT_STEPS)}")
    workspace = Workspace(spark, input_dir, warehouse)
    steps = [step] if step else list(undo.VARIANT_STEPS)
    undone = edits.changed(
        workspace.store_lookup(undo.undo_variants(workspace.lookup(), steps))
    ).select(
        *LOOKUP_KEY,
        undo.variant_step().alias("step"),
        col("old_code").alias("undone_code"),
        "notes",
    )
    return join_many_to_one(undone, workspace.combos(), LOOKUP_KEY).fillna(
        {"listings": 0}
    )
