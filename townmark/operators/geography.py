"""Validate, cluster and propagate place codes using county adjacency.

Two operators traverse the adjacency graph. Each collects the counties of one place or name into an
array and folds over it, which takes one shuffle regardless of path length. The arrays hold each
county in the adjacency table at most once, so their size is bounded by the county count, not by
data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from townmark.functions import notes
from townmark.model import LOOKUP_KEY, NAME, PLACE_KEY
from townmark.operators import census, edits
from townmark.operators.counties import (
    get_adjacent_county_pairs,
    collect_nearby_counties,
    with_nearby_counties,
)
from townmark.operators.joins import flag_matches, join_many_to_one
from townmark.operators.stamping import coded_listings, resolve_keys

PLACE_COUNTY_KEY = [*PLACE_KEY, "countyfipscode"]


def _get_place_counties(lookup: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return each place's counties, flagged ``home`` where the census lists the municipality."""
    spellings = census.with_census_key(edits.coded(lookup)).select(
        *PLACE_COUNTY_KEY, "census_key"
    )
    return (
        flag_matches(
            spellings.distinct(),
            census.with_municipality_census_key(municipalities),
            census.CENSUS_JOIN_KEY,
            "home",
        )
        .groupBy(*PLACE_COUNTY_KEY)
        .agg(bool_or("home").alias("home"))
    )


def classify_shared_codes(
    lookup: DataFrame, adjacency: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Classify each pair of counties that share a place code.

    Adjacent counties indicate one place spanning both. Otherwise, a census match in both means two
    towns, since a municipality lies in one county, and a match in only one means miscoded listings.
    Rows are deduplicated by place and county before the self-join, so the county count bounds the
    number of pairs per place.
    """
    counties = _get_place_counties(lookup, municipalities)
    pairs = (
        counties.toDF(*PLACE_KEY, "county_a", "census_a")
        .join(counties.toDF(*PLACE_KEY, "county_b", "census_b"), PLACE_KEY)
        .filter(col("county_a") < col("county_b"))
    )
    verdict = (
        when(col("touching"), "spanning")
        .when(col("census_a") & col("census_b"), "two_towns")
        .when(col("census_a") | col("census_b"), "miscoded")
        .otherwise("unknown")
    )
    return flag_matches(
        pairs,
        get_adjacent_county_pairs(adjacency),
        ["county_a", "county_b"],
        "touching",
    ).select(
        *PLACE_KEY,
        "county_a",
        "county_b",
        "touching",
        "census_a",
        "census_b",
        verdict.alias("verdict"),
    )


def find_miscoded_listings(
    listings: DataFrame,
    lookup: DataFrame,
    adjacency: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Return coded listings that are neither in nor adjacent to a home county of their place.

    The check runs per lookup key, so listings are joined only to the few miscoded keys.
    """
    home_counties = _get_place_counties(lookup, municipalities).filter("home")
    plausible_counties = with_nearby_counties(home_counties, adjacency).select(
        *PLACE_KEY, col("nearby").alias("countyfipscode")
    )
    miscoded_keys = (
        resolve_keys(lookup)
        .join(
            home_counties.groupBy(*PLACE_KEY).agg(
                F.min("countyfipscode").alias("home_county")
            ),
            PLACE_KEY,
        )
        .join(plausible_counties, PLACE_COUNTY_KEY, "left_anti")
    )
    return coded_listings(listings, miscoded_keys).select(
        "listingid", *PLACE_COUNTY_KEY, "home_county"
    )


def _connected_components(nodes: Column) -> Column:
    """Group an array of (county, vicinity) structs into arrays of connected counties."""

    def add_node(components: Column, node: Column) -> Column:
        def is_adjacent(component: Column) -> Column:
            return arrays_overlap(component, node["vicinity"])

        merged = array_append(
            flatten(F.filter(components, is_adjacent)), node["countyfipscode"]
        )
        return array_append(
            F.filter(components, lambda component: ~is_adjacent(component)), merged
        )

    return aggregate(nodes, array().cast("array<array<string>>"), add_node)


def cluster_adjacent_counties(lookup: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Label each of a place's counties with its ``cluster`` (connected component)."""
    counties = edits.coded(lookup).select(*PLACE_COUNTY_KEY).distinct()
    # A county missing from the adjacency table forms its own cluster, outside its place's array.
    isolated_county = when(isnull("vicinity"), col("countyfipscode"))
    clusters = (
        join_many_to_one(
            counties, collect_nearby_counties(adjacency), ["countyfipscode"]
        )
        .groupBy(*PLACE_KEY, isolated_county)
        .agg(collect_list(struct("countyfipscode", "vicinity")).alias("members"))
        .select(
            *PLACE_KEY, explode(_connected_components(col("members"))).alias("area")
        )
        .withColumn("place_clusters", count("*").over(Window.partitionBy(*PLACE_KEY)))
    )
    return clusters.select(
        *PLACE_KEY,
        explode("area").alias("countyfipscode"),
        array_min("area").alias("cluster"),
        size("area").cast("bigint").alias("cluster_counties"),
        "place_clusters",
    )


def _with_neighbor_positions(cells: Column) -> Column:
    """Replace the counties in each cell's ``vicinity`` with their 1-based positions in ``cells``."""

    def index_neighbors(cell: Column) -> Column:
        positions = transform(
            cell["vicinity"],
            lambda county: array_position(cells["countyfipscode"], county),
        )
        return cell.withField("vicinity", array_remove(positions.cast("array<int>"), 0))

    return transform(cells, index_neighbors)


def _propagate_codes_once(cells: Column, wave: Column) -> Column:
    """Assign each uncoded cell its neighbors' code if they have exactly one distinct code."""

    def update_cell(cell: Column) -> Column:
        neighbor_codes = transform(
            cell["vicinity"], lambda pos: element_at(cells, pos)["codes"]
        )
        candidate_codes = array_distinct(flatten(neighbor_codes))
        should_update = (size(cell["codes"]) == 0) & (size(candidate_codes) == 1)
        updated_cell = cell.withField("codes", candidate_codes).withField(
            "round_no", wave
        )
        return when(should_update, updated_cell).otherwise(cell)

    changed_last_round = array_contains(cells["round_no"], wave - 1)
    return when(changed_last_round, transform(cells, update_cell)).otherwise(cells)


def compute_spillover(lookup: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return uncoded keys that inherit a code from the same name via a chain of adjacent counties.

    Codes propagate breadth-first; ``round_no`` is the round that reached the key. A key reached by
    two codes in the same round stays uncoded and propagates neither.
    """
    # The min and max are enough to distinguish zero, one and multiple codes.
    min_max_codes = array_compact(array(F.min("citycode"), F.max("citycode")))
    keys = lookup.groupBy(*LOOKUP_KEY).agg(
        min_max_codes.alias("codes"), lit(0).alias("round_no")
    )
    cells = collect_list(struct("countyfipscode", "vicinity", "codes", "round_no"))
    rounds = sequence(lit(1), col("open_keys").cast("int"))
    propagated = aggregate(
        rounds, _with_neighbor_positions(col("cells")), _propagate_codes_once
    )
    return (
        join_many_to_one(
            keys, collect_nearby_counties(adjacency), ["countyfipscode"], "inner"
        )
        .groupBy(*NAME)
        .agg(cells.alias("cells"), count_if(size("codes") == 0).alias("open_keys"))
        .filter(col("open_keys").between(1, size("cells") - 1))
        .select(*NAME, inline(propagated))
        .filter(col("round_no") > 0)
        .select(*LOOKUP_KEY, array_min("codes").alias("citycode"), "round_no")
    )


def apply_spillover(lookup: DataFrame, spillover_codes: DataFrame) -> DataFrame:
    """Fill missing codes in the lookup from the output of ``compute_spillover``."""
    joined = join_many_to_one(
        lookup, spillover_codes.withColumnRenamed("citycode", "offer"), LOOKUP_KEY
    )
    new_notes = notes.append_entry(notes.SPILLOVER, "round_no")
    filled = edits.fill_missing_codes(
        joined, "spillover_by_adjacency", "offer", new_notes
    )
    return filled.drop("offer", "round_no")
