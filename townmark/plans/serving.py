"""Jobs that build the dashboard data: enriched listings, the dropdown and per-place metrics.

If the warehouse has a serving table, the metrics include the updates merged into it and use its
stored place codes as long as those are consistent with the lookup.
"""

from pyspark.sql import DataFrame, SparkSession

from townmark.model import PLACE_KEY
from townmark.operators import places
from townmark.plans.workspace import Workspace
from townmark.sources.scratch import materialize
from townmark.sources.tables import REFERENCES_KEY

DASHBOARD = "place_figures"
DROPDOWN = "place_dropdown"
TOTALS = "place_totals"
MARKET = "place_market_summary"


def stamp_listings(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Enrich listings with place codes so that dashboards can filter instead of matching names.

    Previously merged updates are preserved unless the input has a newer version of the listing.
    """
    serving = Workspace(spark, input_dir, warehouse).serving
    serving.build()
    return serving.read().select("listingid", "stateabbr", "status", "citycode")


def merge_listing_updates(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Upsert a batch of updates into the serving table, building it first if it does not exist.

    The most recently modified version of each listing is kept, so out-of-order and duplicate updates
    are safe. Only the updates that are kept are written. Returns every listing with its merge action.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    if not workspace.serving.table.exists():
        workspace.serving.build()
    merged_df = workspace.serving.merge(workspace.read("listing_updates"))
    return merged_df.select(
        "listingid", "stateabbr", "status", "citycode", "modifiedat", "action"
    )


def restamp_changed_listings(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Sync the serving table with the lookup and return the listings whose place code changed.

    Only the changed keys are written. If the serving table does not exist, it is first built using
    the latest lookup snapshot.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    if not workspace.serving.table.exists():
        workspace.serving.build(workspace.last_snapshot())
    return workspace.serving.restamp()


def refresh_dashboard(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Sync the serving table with the listings, update feed and lookup, and rebuild the metrics.

    Writes the dropdown, totals and monthly market stats, then writes and returns one row of metrics
    per place. That final commit references the other three versions, for ``dashboard_tables`` to read.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    if not workspace.serving.has_current_listings():
        workspace.serving.build()
    workspace.serving.merge(workspace.read("listing_updates"))
    if not workspace.serving.has_current_stamps():
        workspace.serving.restamp()
    with workspace.serving.in_small_tasks(*PLACE_KEY, "listdate", "listprice"):
        listings_df = workspace.coded_listings()
        resolved_df = materialize(workspace.resolved_combos())
        references = workspace.store_together(
            {
                DROPDOWN: places.build_dropdown(workspace.lookup(), resolved_df),
                TOTALS: places.totals(resolved_df),
                MARKET: places.compute_monthly_market_stats(listings_df),
            }
        )
        entries_df, totals_df = (
            workspace.table(name).read(*references[name]) for name in (DROPDOWN, TOTALS)
        )
        properties = {
            "serving_version": workspace.serving.table.latest,
            REFERENCES_KEY: references,
        }
        metrics_df = places.compute_place_stats(entries_df, totals_df, listings_df)
        return workspace.table(DASHBOARD).replace(metrics_df, properties=properties)


def dashboard_tables(workspace: Workspace) -> dict[str, DataFrame]:
    """Return a consistent snapshot of the tables from the last completed ``refresh_dashboard``."""
    metrics_table = workspace.table(DASHBOARD)
    references = metrics_table.version().properties[REFERENCES_KEY]
    referenced_tables = {
        name: workspace.table(name).read(*versions)
        for name, versions in references.items()
    }
    return {DASHBOARD: metrics_table.read(), **referenced_tables}


def place_dropdown(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Build the city dropdown with one label per place, adding the county only to ambiguous names."""
    workspace = Workspace(spark, input_dir, warehouse)
    return workspace.store(
        DROPDOWN, places.build_dropdown(workspace.lookup(), workspace.resolved_combos())
    )


def audit_dropdown(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Find dropdown entries with a duplicate label, an unofficial name or a name rejected in review."""
    workspace = Workspace(spark, input_dir, warehouse)
    entries_df = materialize(
        places.build_dropdown_entries(workspace.lookup(), workspace.resolved_combos())
    )
    rulings_df = workspace.read("name_rulings")
    selections_df = workspace.read("dropdown_picks")
    return places.audit_dropdown_entries(
        entries_df, workspace.authority(), rulings_df, selections_df
    )


def dropdown_typeahead(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Return the top ten dropdown entries for each prefix that users have typed."""
    workspace = Workspace(spark, input_dir, warehouse)
    entries_df = places.build_dropdown(workspace.lookup(), workspace.resolved_combos())
    return places.build_typeahead(entries_df, workspace.read("dropdown_picks"))


def listings_for_places(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Return the listings for the places that users selected in the dropdown."""
    workspace = Workspace(spark, input_dir, warehouse)
    listings_df = workspace.coded_listings(
        places.count_picks(workspace.read("dropdown_picks"))
    )
    return listings_df.select(
        "listingid", "stateabbr", "citycode", "countyfipscode", "postalcity", "picks"
    )


def place_totals(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Count listings per place across counties, keeping distinct places with the same name separate."""
    return places.totals(Workspace(spark, input_dir, warehouse).resolved_combos())


def place_by_county(spark: SparkSession, input_dir: str, warehouse=None) -> DataFrame:
    """Count each place's listings by county, to distinguish the city proper from its postal area."""
    workspace = Workspace(spark, input_dir, warehouse)
    return places.compute_county_shares(
        workspace.resolved_combos(), workspace.read("counties")
    )


def place_market_summary(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Build the dashboard's listing counts and median prices per place and month."""
    workspace = Workspace(spark, input_dir, warehouse)
    return workspace.store(
        MARKET, places.compute_monthly_market_stats(workspace.coded_listings())
    )


def approx_place_price_quantiles(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Estimate the price quartiles of each place."""
    return places.estimate_price_quartiles(
        Workspace(spark, input_dir, warehouse).coded_listings()
    )
