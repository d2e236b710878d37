"""Build worklists of unresolved names for data stewards to review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    json_tuple,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from townmark.functions import codes, names
from townmark.model import COUNTY_KEY, GAP, LOOKUP_KEY, NAME, UNCODED
from townmark.operators import census, similarity
from townmark.operators.corrections import filter_by_kind
from townmark.operators.counties import with_nearby_counties
from townmark.operators.edits import coded, uncoded
from townmark.operators.joins import flag_matches, join_many_to_one
from townmark.operators.ordering import with_running_total
from townmark.sources.scratch import checkpoint

# Pre-aggregate sketches into this many groups so that no single task has to merge them all.
SKETCH_GROUPS = 64


def sort_by_volume(worklist: DataFrame, key_columns: list[str]) -> DataFrame:
    """Sort by descending listing count. Breaking ties by key also avoids skew in the long tail."""
    return worklist.orderBy(desc("listings"), *key_columns)


def rank_by_volume(gaps: DataFrame) -> DataFrame:
    """Add a ``volume_rank`` by descending listing count. Ties get the same rank.

    Only distinct counts are ranked, and N listings produce fewer than sqrt(2N) of them.
    """
    gaps = checkpoint(gaps)
    volumes = gaps.groupBy("listings").count()
    ranks = with_running_total(
        volumes, "up_to", col("count"), [desc("listings")]
    ).select("listings", (col("up_to") - col("count") + 1).alias("volume_rank"))
    return join_many_to_one(gaps, ranks, ["listings"]).select(
        *gaps.columns, "volume_rank"
    )


def find_ambiguous_names(lookup: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the names that have multiple codes in a state.

    Includes counts of the rows and listings that cannot inherit a code as a result.
    """
    uncoded_counts = (
        uncoded(resolved)
        .groupBy(*NAME)
        .agg(F.sum("listings").alias("waiting_listings"))
    )
    coded_county = when(isnotnull("citycode"), col("countyfipscode"))
    return (
        lookup.groupBy(*NAME)
        .agg(
            count_distinct("citycode").alias("codes"),
            count_distinct(coded_county).alias("coded_counties"),
            count_if(isnull("citycode")).alias("uncoded_rows"),
        )
        .filter(col("codes") > 1)
        .join(uncoded_counts, NAME, "left")
        .fillna({"waiting_listings": 0})
    )


def find_mint_candidates(
    lookup: DataFrame, combos: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Return the uncoded names that have no ruling.

    A nonzero ``codes_in_state`` warns that minting a new code may be unnecessary.
    """
    code_counts = (
        coded(lookup)
        .groupBy(*NAME)
        .agg(count_distinct("citycode").alias("codes_in_state"))
    )
    return (
        uncoded(lookup)
        .select(*LOOKUP_KEY)
        .distinct()
        .join(combos, LOOKUP_KEY, "left")
        .groupBy(*NAME)
        .agg(count("*").alias("counties"), F.sum("listings").alias("listings"))
        .join(rulings.select(*NAME).distinct(), NAME, "left_anti")
        .join(code_counts, NAME, "left")
        .fillna(0)
    )


def find_township_split_candidates(
    lookup: DataFrame, combos: DataFrame, municipalities: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Return townships that share a DOT code with a census-confirmed place of the same name."""
    county_code_key = [*COUNTY_KEY, "citycode"]
    dot_codes = (
        lookup.filter(codes.is_numeric("citycode"))
        .select(*LOOKUP_KEY, "citycode")
        .distinct()
    )
    is_township = names.municipal_class("citynamenorm") == "township"
    candidates = (
        census.with_census_key(dot_codes.filter(is_township))
        .join(dot_codes.filter(~is_township), county_code_key, "left_semi")
        .join(
            census.find_separable_townships(municipalities),
            census.CENSUS_JOIN_KEY,
            "left_semi",
        )
        .join(combos, LOOKUP_KEY, "left")
        .select(*LOOKUP_KEY, "citycode", coalesce("listings", lit(0)).alias("listings"))
    )
    return flag_matches(
        candidates, filter_by_kind(fixes, "township"), LOOKUP_KEY, "approved"
    )


def _get_combos_without_code(resolved: DataFrame) -> DataFrame:
    """Return the gaps and uncoded combos, checkpointed because several searches reuse them."""
    return checkpoint(
        resolved.filter(col("status").isin(GAP, UNCODED)).select(
            *LOOKUP_KEY, "listings"
        )
    )


def _get_coded_names(lookup: DataFrame) -> DataFrame:
    return (
        coded(lookup)
        .select(*COUNTY_KEY, col("citynamenorm").alias("targetname"))
        .distinct()
    )


def find_alias_candidates(resolved: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return unresolved names that combine two coded names in their county, or abbreviate one."""
    unresolved = _get_combos_without_code(resolved)
    coded_names = _get_coded_names(lookup)
    compounds = similarity.find_compound_names(unresolved, coded_names, COUNTY_KEY)
    abbreviations = similarity.find_abbreviations(
        unresolved, coded_names, COUNTY_KEY
    ).join(compounds, LOOKUP_KEY, "left_anti")
    return (
        compounds.withColumn("kind", lit("compound"))
        .unionByName(abbreviations.withColumn("kind", lit("abbreviation")))
        .select(*LOOKUP_KEY, "targetname", "kind", "listings")
    )


def triage(
    resolved: DataFrame, lookup: DataFrame, counties: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Classify each gap and uncoded combo by its most likely ``cause``."""
    unresolved = _get_combos_without_code(resolved)
    county_city_key = ["countyfipscode", "citynamenorm"]
    coded_names = coded(lookup).select(
        col("countyfipscode").alias("nearby"), "citynamenorm"
    )
    coded_nearby = with_nearby_counties(
        unresolved.select(*county_city_key), adjacency
    ).join(coded_names.distinct(), ["nearby", "citynamenorm"], "left_semi")
    county_keys = counties.select(
        "countyfipscode", names.county_key("county").alias("county_key")
    )
    annotated = unresolved.join(
        similarity.find_single_edit_matches(
            unresolved, _get_coded_names(lookup), COUNTY_KEY
        ),
        LOOKUP_KEY,
        "left",
    ).join(county_keys, "countyfipscode", "left")
    annotated = flag_matches(annotated, coded(lookup), NAME, "coded_in_state")
    annotated = flag_matches(annotated, coded_nearby, county_city_key, "coded_nearby")
    cause = (
        when(~names.has_letter("citynamenorm"), "no_letters")
        .when(names.abbreviate("citynamenorm") == col("county_key"), "county_as_city")
        .when(col("coded_in_state"), "other_county")
        .when(col("coded_nearby"), "wrong_state")
        .when(isnotnull("nearest_name"), "misspelling")
        .otherwise("unexplained")
    )
    nearest = when(cause == "misspelling", col("nearest_name"))
    return annotated.select(
        *LOOKUP_KEY, "listings", cause.alias("cause"), nearest.alias("nearest_name")
    )


def find_frequent_names(listings: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return names found in at least a ``min_support`` fraction of listings, with estimated counts.

    A fixed-size frequent-items sketch avoids counting the long tail of invalid names. Its error is
    below 25% of ``min_support`` and the cutoff is at 75%, so every name that reaches
    ``min_support`` is returned and none below half of it is.
    """
    top_k = int(2 / min_support)
    max_tracked = int(16 / min_support)
    sketches = (
        listings.select(
            to_json(struct(*NAME)).alias("name"),
            (spark_partition_id() % SKETCH_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(name, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the combine on empty input.
    return (
        sketches.groupBy(lit("all"))
        .agg(top_items.alias("top"), F.sum("total").alias("total"))
        .select(inline("top"), "total")
        .filter(col("count") >= 0.75 * min_support * col("total"))
        .select(json_tuple("item", *NAME).alias(*NAME), col("count").alias("listings"))
    )
