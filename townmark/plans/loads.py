"""Source file load jobs. Each overwrites its target table, so reruns are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from townmark.operators import census, checks
from townmark.plans.workspace import (
    AUTHORITY,
    DOT_QUARANTINE,
    DUPLICATE_KEYS,
    MUNICIPALITIES,
    NO_FIX_LEDGER,
    RESEARCH_QUARANTINE,
    Workspace,
)


def build_dot_tables(workspace: Workspace) -> dict[str, DataFrame]:
    """Build the output tables of the DOT load, keyed by name, with the authority table first."""
    valid_df, rejected_df = workspace.dot_file()
    return {AUTHORITY: valid_df.distinct(), DOT_QUARANTINE: rejected_df}


def build_census_tables(workspace: Workspace) -> dict[str, DataFrame]:
    """Build the output tables of the census load, keyed by name, with the municipalities first."""
    valid_df, rejected_df = workspace.census_list()
    split_worklist_df = census.find_multi_type_names(valid_df).orderBy(
        "stateabbr", "basename", "countyfipscode"
    )
    return {
        MUNICIPALITIES: valid_df.distinct(),
        "reports/census_rows_left_out": rejected_df.groupBy("reason").count(),
        "reports/dual_municipalities": split_worklist_df,
    }


def research_file_load(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Load the research team's file, overwriting the stored lookup.

    This discards all locally assigned codes; use ``rebuild_lookup`` to load and assign codes in one job.
    Rejected rows are quarantined with their reason, and duplicate keys are reported.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    valid_df, rejected_df = workspace.research_file()
    lookup_df = workspace.store_lookup(
        valid_df.distinct(), {RESEARCH_QUARANTINE: rejected_df}, NO_FIX_LEDGER
    )
    workspace.store(DUPLICATE_KEYS, checks.find_duplicate_keys(lookup_df))
    return lookup_df


def dot_file_load(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Load the DOT place-code file as the authority table, with a strict match key for each name.

    Downstream jobs match against this table. Rejected rows are quarantined with their reason.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    authority_df, _ = workspace.store_all(build_dot_tables(workspace))
    return authority_df


def census_load(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Load the municipalities from the census list of county subdivisions.

    Also writes rejected row counts by reason and the names that may need a township split.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    municipalities_df, *_ = workspace.store_all(build_census_tables(workspace))
    return municipalities_df


def dual_municipalities(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """List names with multiple municipality types in one county, as evidence for township splits."""
    return census.find_multi_type_names(
        Workspace(spark, input_dir, warehouse).municipalities()
    )
