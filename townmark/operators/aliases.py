"""Alias resolution for alternative spellings and names of places that already have a code."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from townmark.functions import names, notes
from townmark.functions.aggregates import single_distinct_value
from townmark.model import COUNTY_KEY, LOOKUP_KEY, NAME
from townmark.operators import edits
from townmark.operators.joins import flag_matches, join_many_to_many, join_many_to_one
from townmark.sources.scratch import materialize

_PATH = ["stateabbr", "source", "target"]


def _summarize_codes(lookup: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the min and max code per group of coded rows, and the first sorted row as ``model``."""
    return (
        edits.coded(lookup)
        .groupBy(*group_cols)
        .agg(
            F.min("citycode").alias("citycode"),
            F.max("citycode").alias("greatest"),
            F.min(struct("citynamenorm", "county", "citydisplayname")).alias("model"),
        )
    )


def _filter_single_code_groups(code_summary: DataFrame) -> DataFrame:
    return code_summary.filter(col("citycode") == col("greatest")).drop("greatest")


def build_loose_alias_rows(gaps: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build lookup rows for the gaps whose loose key matches exactly one code in their county."""
    match_key = names.loose_key("citynamenorm").alias("match_key")
    matched = (
        gaps.select(*LOOKUP_KEY, match_key)
        .filter(names.has_letter("match_key"))
        .join(
            _filter_single_code_groups(
                _summarize_codes(lookup, match_key, *COUNTY_KEY)
            ),
            ["match_key", *COUNTY_KEY],
        )
        .withColumn("county", col("model.county"))
    )
    note = notes.format_entry(notes.FOLD_ALIAS, "model.citynamenorm")
    return edits.build_lookup_rows(
        matched, "add_fold_aliases", col("model.citydisplayname"), note
    )


def _get_alias_edges(rulings: DataFrame) -> DataFrame:
    aliases = rulings.filter((col("ruling") == "alias") & isnotnull("targetname"))
    return aliases.select(*NAME, "targetname").distinct()


def apply_name_aliases(
    lookup: DataFrame, gaps: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Fill missing codes and insert gap rows for alias rulings whose targets have exactly one code.

    An inserted row takes its display name from the target. Its county name comes from other rows
    in that county, falling back to the target's if the lookup has none.
    """
    step = "apply_name_aliases"
    targets = _summarize_codes(
        lookup, col("citynamenorm").alias("targetname"), "stateabbr"
    )
    candidate_codes = (
        _get_alias_edges(rulings)
        .join(targets, ["targetname", "stateabbr"])
        .groupBy(*NAME)
        .agg(
            F.min("citycode").alias("citycode"),
            F.max("greatest").alias("greatest"),
            F.min("model").alias("model"),
        )
    )
    resolved = materialize(_filter_single_code_groups(candidate_codes))
    note_args = (notes.NAME_ALIAS, "model.citynamenorm")

    joined = join_many_to_one(
        lookup, resolved.withColumnRenamed("citycode", "offer"), NAME
    )
    filled = edits.fill_missing_codes(
        joined, step, "offer", notes.append_entry(*note_args)
    ).drop("offer", "model")

    county_names = lookup.groupBy(*COUNTY_KEY).agg(F.min("county").alias("county"))
    matched = (
        gaps.join(resolved, NAME)
        .join(county_names, COUNTY_KEY, "left")
        .withColumn("county", coalesce("county", "model.county"))
    )
    new_rows = edits.build_lookup_rows(
        matched, step, col("model.citydisplayname"), notes.format_entry(*note_args)
    )
    return edits.insert(
        filled.withColumn("action", when(col("step") == step, "filled")),
        new_rows.withColumn("action", lit("added")),
    )


def _build_shortcut_paths(paths: DataFrame) -> DataFrame:
    """Join paths on an uncoded intermediate name when either endpoint outranks that name.

    Names are ranked by hash, and coded targets rank highest. A path is therefore generated only
    if an endpoint outranks every intermediate name. This covers all paths to a coded name, and
    those between each name in a cycle and the cycle's highest-ranked name. A chain of n aliases
    yields only about n log n paths instead of n squared, all found in about log n iterations.
    """
    incoming = paths.filter(~col("coded")).select(
        "stateabbr",
        "source",
        col("target").alias("via"),
        col("hops").alias("first_hops"),
    )
    outgoing = paths.withColumnRenamed("source", "via")
    join_key = ["stateabbr", "via"]
    from_higher_rank = incoming.filter(xxhash64("source") >= xxhash64("via"))
    to_higher_rank = outgoing.filter(
        col("coded") | (xxhash64("target") >= xxhash64("via"))
    )
    joined = join_many_to_many(from_higher_rank, outgoing, join_key).unionByName(
        join_many_to_many(incoming, to_higher_rank, join_key)
    )
    return joined.withColumn("hops", col("first_hops") + col("hops")).select(
        *paths.columns
    )


def _expand_paths_to_fixpoint(paths: DataFrame) -> DataFrame:
    """Add shortcuts until no new or shorter paths are found.

    Each iteration is materialized as a table. A checkpoint would preserve Spark's size estimate,
    which every self-join squares, until computing the estimate itself stalls the job.
    """
    previous_metrics = None
    while True:
        observation = Observation()
        paths = materialize(
            paths.unionByName(_build_shortcut_paths(paths))
            .groupBy(*_PATH, "coded")
            .agg(F.min("hops").alias("hops"))
            .observe(observation, count("*"), F.sum("hops"))
        )
        if observation.get == previous_metrics:
            return paths
        previous_metrics = observation.get


def resolve_alias_chains(rulings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Resolve each alias transitively through uncoded names.

    Returns the number of reachable ``codes``, the ``citycode`` if there is exactly one, the minimum
    ``hops`` to a coded name, and whether the alias is ``circular``.
    """
    target_codes = (
        edits.coded(lookup)
        .select(*NAME, "citycode")
        .withColumnRenamed("citynamenorm", "target")
    )
    edges = _get_alias_edges(rulings).toDF(*_PATH)
    paths = _expand_paths_to_fixpoint(
        flag_matches(edges, target_codes, ["stateabbr", "target"], "coded").withColumn(
            "hops", lit(1)
        )
    )
    reachable_codes = (
        paths.filter("coded")
        .join(target_codes.distinct(), ["stateabbr", "target"])
        .groupBy("stateabbr", "source")
        .agg(
            count_distinct("citycode").alias("codes"),
            single_distinct_value("citycode").alias("citycode"),
            F.min("hops").alias("hops"),
        )
    )
    reversed_paths = paths.select("stateabbr", "target", "source").toDF(*_PATH)
    cycles = paths.filter(~col("coded") | (col("source") == col("target"))).join(
        reversed_paths, _PATH, "left_semi"
    )
    alias_key = ["stateabbr", "source"]
    resolutions = (
        edges.select(*alias_key)
        .distinct()
        .join(reachable_codes, alias_key, "left")
        .fillna({"codes": 0})
    )
    flagged = flag_matches(resolutions, cycles, alias_key, "circular")
    return flagged.withColumnRenamed("source", "citynamenorm")
