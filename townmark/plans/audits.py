"""Data quality jobs for the lookup. None of them modifies it."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    current_timestamp,
    inline,
    lit,
    sort_array,
    struct,
)

from townmark.concurrency import run_in_parallel
from townmark.model import PLACE_KEY
from townmark.operators import checks, evidence, geography
from townmark.plans.fix_ledger import FixLedger
from townmark.plans.workspace import Workspace
from townmark.sources.tables import REFERENCES_KEY

# Result tables for full and partial runs of the validation suite.
VALIDATION = "validation"
PARTIAL_VALIDATION = "partial_validation"


def _build_validation_suite(
    workspace: Workspace, lookup: DataFrame, exempt_codes: DataFrame
) -> dict[str, Callable]:
    """Map check names to callables. Each check loads its additional inputs lazily."""
    return {
        "duplicate_lookup_keys": lambda: checks.find_duplicate_keys(lookup),
        "wrong_merges": lambda: checks.wrong_merges(lookup),
        "minted_code_collisions": lambda: checks.find_minted_collisions(
            lookup, exempt_codes
        ),
        "unconfirmed_township_splits": lambda: checks.unconfirmed_township_splits(
            lookup, workspace.municipalities()
        ),
        "inherit_conflicts": lambda: checks.inherit_conflicts(
            lookup, workspace.authority()
        ),
        "wrong_splits": lambda: checks.wrong_splits(
            lookup, workspace.read("county_adjacency")
        ),
        "split_minted_pairs": lambda: checks.split_minted_pairs(
            lookup, workspace.municipalities()
        ),
    }


def validate(
    workspace: Workspace,
    lookup: DataFrame,
    exempt_codes: DataFrame,
    only: Sequence[str] = (),
) -> DataFrame:
    """Run all checks, or those in ``only``. Write the findings, then write and return a summary.

    ``exempt_codes`` are the minted codes that are allowed to have multiple names.
    """
    suite = _build_validation_suite(workspace, lookup, exempt_codes)
    references = {}

    def run_check(check_name: str) -> DataFrame:
        table = workspace.table(f"findings/{check_name}")
        findings = table.replace(suite[check_name]())
        references[f"findings/{check_name}"] = [table.latest]
        return findings.agg(
            lit(check_name).alias("check_name"),
            count("*").alias("findings"),
            lit(table.latest).alias("findings_version"),
        )

    counts = run_in_parallel(
        workspace.spark, *(partial(run_check, name) for name in only or suite)
    )
    results = reduce(DataFrame.union, counts).withColumn("passed", col("findings") == 0)
    summary = results.agg(
        current_timestamp().alias("checked_at"),
        bool_and("passed").alias("passed"),
        sort_array(collect_list(struct(*results.columns))).alias("checks"),
    )
    summary_table = workspace.table(PARTIAL_VALIDATION if only else VALIDATION)
    return summary_table.replace(summary, properties={REFERENCES_KEY: references})


def validate_lookup(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Run all seven checks, write their findings and a summary, and return one row per check."""
    workspace = Workspace(spark, input_dir, warehouse)
    summary = validate(
        workspace, workspace.lookup(), FixLedger(workspace).deliberate_codes()
    )
    return summary.select(inline("checks")).drop("findings_version")


def verify_code_sources(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Trace every place's code to a source file or a steward's decision; 'none' is a finding."""
    workspace = Workspace(spark, input_dir, warehouse)
    source_files = workspace.authority(), workspace.research_file().accepted
    decisions = FixLedger(workspace).fixes, workspace.read("name_rulings")
    sources = evidence.trace_code_sources(workspace.lookup(), *source_files, *decisions)
    volumes = (
        workspace.resolved_combos()
        .groupBy(*PLACE_KEY)
        .agg(F.sum("listings").alias("listings"))
    )
    return sources.join(volumes, PLACE_KEY, "left").fillna({"listings": 0})


def duplicate_lookup_keys(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Find duplicate lookup keys and count the extra listings their join fan-out would produce."""
    workspace = Workspace(spark, input_dir, warehouse)
    return checks.with_join_overcount(
        checks.find_duplicate_keys(workspace.lookup()), workspace.combos()
    )


def wrong_merges(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Find the places whose names differ by more than formatting."""
    return checks.wrong_merges(Workspace(spark, input_dir, warehouse).lookup())


def minted_code_collisions(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Find the minted codes shared by multiple names, unless a manual fix allows it."""
    workspace = Workspace(spark, input_dir, warehouse)
    return checks.find_minted_collisions(
        workspace.lookup(), FixLedger(workspace).deliberate_codes()
    )


def unconfirmed_township_splits(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Find the township splits for which the census has no second municipality."""
    workspace = Workspace(spark, input_dir, warehouse)
    return checks.unconfirmed_township_splits(
        workspace.lookup(), workspace.municipalities()
    )


def inherit_conflicts(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Find the inherited codes that conflict with the DOT file."""
    workspace = Workspace(spark, input_dir, warehouse)
    return checks.inherit_conflicts(workspace.lookup(), workspace.authority())


def wrong_splits(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Find the names that have different codes in adjacent counties."""
    workspace = Workspace(spark, input_dir, warehouse)
    return checks.wrong_splits(workspace.lookup(), workspace.read("county_adjacency"))


def split_minted_pairs(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Find the townships that have separate minted codes with and without their suffix."""
    workspace = Workspace(spark, input_dir, warehouse)
    return checks.split_minted_pairs(workspace.lookup(), workspace.municipalities())


def stale_county_city_codes(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Find the rows whose ``countycitycode`` no longer matches their county and city codes."""
    return checks.find_stale_county_city_codes(
        Workspace(spark, input_dir, warehouse).lookup()
    )


def minted_sequence_gaps(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """List the sequence gaps left by reverted minted codes. These are not validation failures."""
    return checks.find_minted_sequence_gaps(
        Workspace(spark, input_dir, warehouse).lookup()
    )


def recycled_minted_codes(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Find the minted codes that were assigned to a different name in a snapshot or backup."""
    workspace = Workspace(spark, input_dir, warehouse)
    return checks.find_recycled_minted_codes(
        workspace.lookup(), workspace.saved_versions()
    )


def collision_pairs(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Classify each county pair sharing a code as one place, two towns, miscoded or unknown."""
    workspace = Workspace(spark, input_dir, warehouse)
    adjacency = workspace.read("county_adjacency")
    return geography.classify_shared_codes(
        workspace.lookup(), adjacency, workspace.municipalities()
    )


def place_county_clusters(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Cluster each place's counties by adjacency. Multiple clusters suggest distinct towns."""
    workspace = Workspace(spark, input_dir, warehouse)
    return geography.cluster_adjacent_counties(
        workspace.lookup(), workspace.read("county_adjacency")
    )


def miscoded_listings(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Find the listings whose county neither matches nor borders a census county of their town."""
    workspace = Workspace(spark, input_dir, warehouse)
    return geography.find_miscoded_listings(
        workspace.listings(),
        workspace.lookup(),
        workspace.read("county_adjacency"),
        workspace.municipalities(),
    )
