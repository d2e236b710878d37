"""Jobs that profile the listings and measure how many of them resolve to a place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from townmark.model import NAME
from townmark.operators import counties, coverage, listings, matching, places, stamping
from townmark.plans.workspace import Workspace


def listing_combos(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Count in-scope listings by state, county code and normalized city name."""
    return Workspace(spark, input_dir, warehouse).combos()


def listing_scope_audit(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Count all listings by partner and outcome: in scope, or the reason for exclusion."""
    return listings.audit_scope(Workspace(spark, input_dir, warehouse).listings())


def name_match_keys(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Return the normalized name and the four match keys for each raw city name."""
    return listings.build_spelling_keys(
        Workspace(spark, input_dir, warehouse).listings()
    )


def approx_spelling_counts(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Estimate how many distinct spellings and combos the lookup must cover in each state."""
    return listings.estimate_spellings(
        Workspace(spark, input_dir, warehouse).listings()
    )


def county_name_reconcile(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Resolve each raw county name to a FIPS code and count listings with a conflicting code."""
    workspace = Workspace(spark, input_dir, warehouse)
    return counties.reconcile_county_names(
        workspace.listings(), workspace.read("counties")
    )


def coverage_summary(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Report the share of listings that resolve to a place, per state and overall."""
    return coverage.summarize_by_state(
        Workspace(spark, input_dir, warehouse).resolved_combos()
    )


def county_coverage(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Report coverage per county and flag counties that are missing entirely from the lookup."""
    workspace = Workspace(spark, input_dir, warehouse)
    return coverage.summarize_by_county(
        workspace.resolved_combos(),
        workspace.lookup(),
        workspace.authority(),
        workspace.read("counties"),
    )


def code_provenance(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Count lookup rows and listings by code class and by the rule that assigned the code."""
    workspace = Workspace(spark, input_dir, warehouse)
    return coverage.summarize_by_provenance(workspace.lookup(), workspace.combos())


def local_code_register(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """List locally generated codes so that upstream source owners can add the missing places."""
    workspace = Workspace(spark, input_dir, warehouse)
    return places.summarize_local_codes(workspace.lookup(), workspace.resolved_combos())


def statewide_name_codes(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """List the names with a single code in their state, which can be resolved without a county."""
    lookup_df = Workspace(spark, input_dir, warehouse).lookup()
    candidates_df = matching.find_statewide_candidates(lookup_df, col("citynamenorm"))
    return candidates_df.select("stateabbr", "match_key", "offer", "source").toDF(
        *NAME, "citycode", "county"
    )


def unresolved_breakdown(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Summarize unresolved listings by match status and by the review ruling for their name."""
    workspace = Workspace(spark, input_dir, warehouse)
    combos_df = workspace.combos()
    resolved_df = stamping.resolve_combos(combos_df, workspace.keys())
    return coverage.summarize_unresolved_by_ruling(
        resolved_df, combos_df, workspace.read("name_rulings")
    )


def normalization_rule_yield(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Measure how many listings each normalization rule adds to a direct match on the DOT file."""
    workspace = Workspace(spark, input_dir, warehouse)
    return coverage.summarize_by_normalization_rule(
        workspace.listings(), workspace.authority()
    )
