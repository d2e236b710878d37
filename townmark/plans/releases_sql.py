"""DuckDB SQL equivalents of the jobs that build the lookup from the source files."""

from townmark.plans.audits_sql import HOMONYM_CODES
from townmark.plans.cascade_sql import STEPS
from townmark.plans.common_sql import (
    MATCHED_COLUMNS,
    PUBLISHED_COLUMNS,
    chain_lookup_steps,
    stamped,
)
from townmark.plans.fixes_sql import CORRECTIONS, FIXES, MERGES, UPPER_CASE_LABELS
from townmark.plans.history_sql import WITH_DELIVERY
from townmark.plans.loads_sql import RESEARCH_FILE_LOAD
from townmark.plans.upkeep_sql import (
    ALL_USED_CODES,
    FOLD_ALIASES_STEP,
    MINT_STEP,
    NAME_ALIASES_STEP,
    incremental_mint_sql,
)

_REBUILD_STEPS = (*STEPS, MINT_STEP)
_FINAL_STEPS = (
    MERGES,
    FOLD_ALIASES_STEP,
    NAME_ALIASES_STEP,
    f"SELECT {PUBLISHED_COLUMNS} FROM lookup",
)
_STAGES = (
    "research_file_load",
    "fill_county_variants",
    "inherit_statewide",
    "fill_state_variants",
    "fill_from_dot",
    "add_gaps_from_dot",
    "fill_from_dot_loose",
    "add_gaps_from_dot_loose",
    "mint_local_codes",
)

REBUILD_LOOKUP = chain_lookup_steps(
    *_REBUILD_STEPS,
    f"SELECT {MATCHED_COLUMNS}, step FROM lookup",
    start=RESEARCH_FILE_LOAD,
)

RELEASE_LOOKUP = chain_lookup_steps(
    *_REBUILD_STEPS, *CORRECTIONS, *_FINAL_STEPS, start=RESEARCH_FILE_LOAD
)

REFRESH_LOOKUP = chain_lookup_steps(
    WITH_DELIVERY,
    *STEPS,
    incremental_mint_sql(f"{ALL_USED_CODES} UNION {HOMONYM_CODES}"),
    *FIXES,
    UPPER_CASE_LABELS,
    *_FINAL_STEPS,
)


def _coverage_after_stage_sql(stage_no: int, stage: str) -> str:
    """Return SQL that rebuilds the lookup through the given stage and measures listing coverage."""
    metrics_sql = f"""
        SELECT {stage_no} AS step_no, '{stage}' AS step,
               (SELECT count(citycode) FROM lookup
                WHERE coalesce(lookup.step, '{_STAGES[0]}') = '{stage}') AS changed_rows,
               count(citycode) AS coded_listings, count(*) AS listings
        FROM {stamped("listings", "lookup")} WHERE in_scope"""
    return f"({chain_lookup_steps(*_REBUILD_STEPS[:stage_no], metrics_sql, start=RESEARCH_FILE_LOAD)})"


COVERAGE_BY_STEP = f"""
    SELECT step_no, step, changed_rows, coded_listings,
           coded_listings - lag(coded_listings, 1, 0) OVER (ORDER BY step_no) AS gain,
           100 * coded_listings / nullif(listings, 0) AS coverage_pct
    FROM ({" UNION ALL ".join(_coverage_after_stage_sql(*stage) for stage in enumerate(_STAGES))})"""
