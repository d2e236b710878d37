"""Build user-facing place data: listing totals, dropdown entries and price statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    get,
    isnotnull,
    left,
    length,
    lit,
    nvl2,
    percentile_approx,
    row_number,
    sequence,
    struct,
    trim,
    trunc,
    upper,
    when,
)

from townmark.functions import codes, names
from townmark.model import LOOKUP_KEY, NAME, PLACE_KEY
from townmark.operators.coverage import get_latest_rulings
from townmark.operators.edits import coded
from townmark.operators.joins import flag_matches, join_many_to_one
from townmark.operators.medians import compute_median_prices
from townmark.sources.scratch import checkpoint

# Limits the rank error of each quartile to 0.1% of a place's listings.
QUANTILE_ACCURACY = 1000

# Place key for sort-based aggregation. Spark sorts fastest with a high-cardinality first column.
PLACE_KEY_CODE_FIRST = ["citycode", "stateabbr"]

# Rulings that mark a name as not being a valid place in its state.
DISQUALIFYING_RULINGS = (
    "misspelling",
    "wrong_state",
    "county_as_city",
    "neighborhood",
    "not_a_place",
)


def totals(resolved: DataFrame) -> DataFrame:
    """Count the listings, distinct counties and distinct spellings for each place."""
    return (
        coded(resolved)
        .groupBy(*PLACE_KEY)
        .agg(
            F.sum("listings").alias("listings"),
            count_distinct("countyfipscode").alias("counties"),
            count_distinct("citynamenorm").alias("spellings"),
        )
    )


def compute_county_shares(resolved: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute each county's share of a place's listings.

    The window runs after aggregation, over one row per county instead of one per listing.
    """
    return (
        coded(resolved)
        .groupBy(*PLACE_KEY, "countyfipscode")
        .agg(F.sum("listings").alias("listings"))
        .withColumn(
            "place_listings", F.sum("listings").over(Window.partitionBy(*PLACE_KEY))
        )
        .join(counties.select("countyfipscode", "county"), "countyfipscode", "left")
        .select(*PLACE_KEY, "countyfipscode", "county", "listings", "place_listings")
        .withColumn("share", col("listings") / col("place_listings"))
    )


def summarize_local_codes(lookup: DataFrame, resolved: DataFrame) -> DataFrame:
    """Summarize places that have a minted or township code.

    Each row has the place's alphabetically first name, county count and listing count.
    """
    is_local = codes.is_minted("citycode") | codes.is_township("citycode")
    listing_counts = (
        resolved.filter(is_local)
        .groupBy(*PLACE_KEY)
        .agg(F.sum("listings").alias("listings"))
    )
    return (
        lookup.filter(is_local)
        .groupBy(*PLACE_KEY, codes.code_class("citycode").alias("code_class"))
        .agg(
            F.min("citynamenorm").alias("citynamenorm"),
            count_distinct("countyfipscode").alias("counties"),
        )
        .join(listing_counts, PLACE_KEY, "left")
        .fillna({"listings": 0})
    )


def build_dropdown_entries(lookup: DataFrame, resolved: DataFrame) -> DataFrame:
    """Build one entry per place, named after the ``citynamenorm`` of its highest-volume combo.

    The label includes the county only when another place in the state has the same name, which
    keeps labels uncluttered in the common case.
    """
    sort_key = struct(-col("listings"), "citynamenorm", "countyfipscode", "county")
    entries = checkpoint(
        coded(lookup)
        .groupBy(*LOOKUP_KEY, "citycode")
        .agg(F.min("county").alias("county"))
        .join(resolved, [*LOOKUP_KEY, "citycode"], "left")
        .fillna({"listings": 0})
        .groupBy(*PLACE_KEY)
        .agg(F.sum("listings").alias("listings"), F.min(sort_key).alias("lead"))
        .withColumn("name", names.title_case(trim("lead.citynamenorm")))
    )
    duplicate_names = (
        entries.groupBy("stateabbr", "name").count().filter(col("count") > 1)
    )
    label = nvl2(
        "count",
        format_string(
            "%s (%s Co.), %s", "name", names.title_case("lead.county"), "stateabbr"
        ),
        format_string("%s, %s", "name", "stateabbr"),
    )
    return entries.join(duplicate_names, ["stateabbr", "name"], "left").select(
        *PLACE_KEY, "name", label.alias("label"), "listings", "lead.citynamenorm"
    )


def build_dropdown(lookup: DataFrame, resolved: DataFrame) -> DataFrame:
    """Build the user-facing dropdown entries, without the internal ``citynamenorm`` column."""
    return build_dropdown_entries(lookup, resolved).drop("citynamenorm")


def count_picks(picks: DataFrame) -> DataFrame:
    return picks.groupBy(*PLACE_KEY).agg(count_distinct("pickid").alias("picks"))


def audit_dropdown_entries(
    entries: DataFrame, authority: DataFrame, rulings: DataFrame, picks: DataFrame
) -> DataFrame:
    """Audit the output of ``build_dropdown_entries``.

    Return one row per entry and ``finding``, with the number of times users picked the entry.
    """

    def with_spelling(df: DataFrame, strict_key: Column | str) -> DataFrame:
        return df.withColumn("spelling", names.replace_all(strict_key, names.HEIGHTS))

    official_names = with_spelling(authority, "citynamenorm")
    audited = with_spelling(entries, names.strict_key("citynamenorm"))
    audited = flag_matches(audited, official_names, PLACE_KEY, "has_dot_name")
    audited = flag_matches(
        audited, official_names, [*PLACE_KEY, "spelling"], "is_dot_name"
    )
    duplicate_labels = entries.groupBy("label").count().filter(col("count") > 1)
    audited = join_many_to_one(audited, duplicate_labels, ["label"], like=entries)
    findings = array(
        when(isnotnull("count"), "same_label"),
        when(col("has_dot_name") & ~col("is_dot_name"), "unofficial_name"),
        when(col("ruling").isin(*DISQUALIFYING_RULINGS), "ruled_out"),
    )
    return (
        join_many_to_one(audited, get_latest_rulings(rulings), NAME, like=entries)
        .select(
            *PLACE_KEY,
            explode(array_compact(findings)).alias("finding"),
            "label",
            "listings"
        )
        .join(count_picks(picks), PLACE_KEY, "left")
        .fillna({"picks": 0})
    )


def build_typeahead(entries: DataFrame, picks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` dropdown entries by listing count for each name prefix users typed.

    Names are truncated to the typed lengths, turning the prefix match into an equi-join. Spark
    applies the limit before the shuffle, so a one-letter prefix does not send all its candidates
    to a single task.
    """
    typed_prefixes = picks.select(
        trim(names.normalize("typedtext")).alias("prefix")
    ).distinct()
    typed_lengths = typed_prefixes.agg(collect_set(length("prefix"))).scalar()
    prefix_lengths = array_intersect(sequence(lit(1), length("name")), typed_lengths)
    name_prefixes = (
        entries.filter(col("name") != "")
        .withColumn("wanted", prefix_lengths)
        .withColumn("letters", explode("wanted"))
        .withColumn("prefix", upper(left("name", "letters")))
    )
    rank_window = Window.partitionBy("prefix").orderBy(desc("listings"), *PLACE_KEY)
    return (
        name_prefixes.join(typed_prefixes, "prefix", "left_semi")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .select("prefix", "position", *PLACE_KEY, "label")
    )


def compute_monthly_market_stats(coded_listings: DataFrame) -> DataFrame:
    """Compute listing counts and the exact median price per place and month."""
    dated = coded_listings.filter(isnotnull("listdate"))
    monthly = dated.withColumn("month", trunc("listdate", "month"))
    return compute_median_prices(monthly, [*PLACE_KEY_CODE_FIRST, "month"]).select(
        *PLACE_KEY, "month", "listings", "priced_listings", "median_price"
    )


def compute_place_stats(
    entries: DataFrame, place_totals: DataFrame, coded_listings: DataFrame
) -> DataFrame:
    """Add the county count, updated and priced listing counts, and median price to each entry."""
    update_counts = coded_listings.groupBy(*PLACE_KEY).agg(
        count("updateid").alias("updated_listings")
    )
    return (
        entries.drop("name")
        .join(place_totals.select(*PLACE_KEY, "counties"), PLACE_KEY, "left")
        .join(update_counts, PLACE_KEY, "left")
        .join(
            compute_median_prices(coded_listings, PLACE_KEY_CODE_FIRST).drop(
                "listings"
            ),
            PLACE_KEY,
            "left",
        )
        .fillna(0, ["counties", "updated_listings", "priced_listings"])
    )


def estimate_price_quartiles(coded_listings: DataFrame) -> DataFrame:
    """Estimate price quartiles per place using quantile sketches merged across tasks."""
    quartiles = percentile_approx("listprice", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        coded_listings.filter(col("listprice") > 0)
        .groupBy(*PLACE_KEY_CODE_FIRST)
        .agg(count("*").alias("priced_listings"), quartiles.alias("quartiles"))
        .select(
            *PLACE_KEY,
            "priced_listings",
            *(get("quartiles", index) for index in range(3))
        )
        .toDF(*PLACE_KEY, "priced_listings", "p25", "p50", "p75")
    )
