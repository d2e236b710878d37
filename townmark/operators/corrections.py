"""Corrections to coded rows: steward-entered fixes, plus two automatic rules that need no ruling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    count_distinct,
    explode,
    format_string,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from townmark.functions import codes, names, notes
from townmark.functions.aggregates import sorted_distinct_values
from townmark.model import AMBIGUOUS, COUNTY_KEY, LOOKUP_KEY, NAME, PLACE_KEY
from townmark.operators import census, checks, edits
from townmark.operators.joins import flag_matches, join_many_to_one
from townmark.operators.stamping import resolve_keys


def filter_by_kind(fixes: DataFrame, kind: str) -> DataFrame:
    return fixes.filter(col("kind") == kind)


def split_by_fix_scope(
    lookup: DataFrame, fixes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the lookup into (out-of-scope, in-scope) rows for corrections.

    A row is in scope if its code is minted or a fix matches it by key or by code.
    """
    by_key = fixes.select(*LOOKUP_KEY, lit(True).alias("by_key")).distinct()
    by_code = fixes.select(
        *COUNTY_KEY, col("oldcode").alias("citycode"), lit(True).alias("by_code")
    ).distinct()
    flagged = join_many_to_one(lookup, by_key, LOOKUP_KEY)
    flagged = join_many_to_one(flagged, by_code, [*COUNTY_KEY, "citycode"], like=lookup)
    in_scope = coalesce("by_key", "by_code", codes.is_minted("citycode"), lit(False))
    columns = lookup.columns
    return flagged.filter(~in_scope).select(*columns), flagged.filter(in_scope).select(
        *columns
    )


def _get_rejected_codes(fixes: DataFrame) -> DataFrame:
    return (
        filter_by_kind(fixes, "reject")
        .select(*LOOKUP_KEY, col("oldcode").alias("citycode"))
        .distinct()
    )


def drop_rejected(lookup: DataFrame, fixes: DataFrame) -> DataFrame:
    """Drop rows whose key and code match a 'reject' fix."""
    remaining = join_many_to_one(
        lookup, _get_rejected_codes(fixes), [*LOOKUP_KEY, "citycode"], "left_anti"
    )
    return remaining.select(*lookup.columns)


def rejected_rows(lookup: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the rows that ``drop_rejected`` removes."""
    return join_many_to_one(
        lookup, _get_rejected_codes(fixes), [*LOOKUP_KEY, "citycode"], "left_semi"
    )


def with_remaining_code_count(rejected: DataFrame, remaining: DataFrame) -> DataFrame:
    """Add ``codes_left``, the number of distinct codes remaining for each rejected row's key."""
    affected = join_many_to_one(
        remaining, rejected.select(*LOOKUP_KEY).distinct(), LOOKUP_KEY, "left_semi"
    )
    code_counts = affected.groupBy(*LOOKUP_KEY).agg(
        count_distinct("citycode").alias("codes_left")
    )
    return join_many_to_one(rejected, code_counts, LOOKUP_KEY).fillna({"codes_left": 0})


def split_townships(
    lookup: DataFrame, fixes: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Assign a township its own code if a fix requests it and the census has a same-named place."""
    confirmed = (
        census.with_census_key(
            filter_by_kind(fixes, "township").select(*LOOKUP_KEY).distinct()
        )
        .join(census.find_separable_townships(municipalities), census.CENSUS_JOIN_KEY)
        .select(*LOOKUP_KEY, "township")
    )
    return edits.update(
        join_many_to_one(lookup, confirmed, LOOKUP_KEY),
        "split_townships",
        isnotnull("township") & codes.is_numeric("citycode"),
        citycode=codes.township_code("citycode"),
        citydisplayname=format_string(
            "%s TOWNSHIP (%s, %s)", "township", "county", "stateabbr"
        ),
        notes=notes.append_entry(notes.TOWNSHIP_SPLIT, "citycode"),
    ).drop("township")


def reuse_existing_codes(lookup: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace a name's minted codes, in every county, with the code from its earliest 'recode' fix."""
    recodes = (
        filter_by_kind(fixes, "recode")
        .filter(isnotnull("newcode"))
        .groupBy(*NAME)
        .agg(min_by("newcode", "fixid").alias("new_code"))
    )
    with_new_code = join_many_to_one(lookup, recodes, NAME).withColumn(
        "new_code", when(codes.is_minted("citycode"), col("new_code"))
    )
    return edits.recode(with_new_code, "reuse_existing_codes")


def split_homonyms(lookup: DataFrame, fixes: DataFrame) -> DataFrame:
    """Assign a county's rows a separate code and label from their earliest 'homonym' fix.

    A fix matches coded rows by name, or by current code if the fix has no name.
    """
    homonyms = filter_by_kind(fixes, "homonym").filter(isnotnull("newcode"))
    earliest_fix = F.min(struct("fixid", "newcode", "citydisplayname"))
    by_name = homonyms.groupBy(*LOOKUP_KEY).agg(earliest_fix.alias("by_name"))
    by_code = (
        homonyms.filter(isnull("citynamenorm"))
        .groupBy(*COUNTY_KEY, col("oldcode").alias("citycode"))
        .agg(earliest_fix.alias("by_code"))
    )
    with_name_fixes = join_many_to_one(lookup, by_name, LOOKUP_KEY)
    with_fixes = join_many_to_one(
        with_name_fixes, by_code, [*COUNTY_KEY, "citycode"], like=lookup
    )
    return edits.update(
        with_fixes.withColumn("fix", least("by_name", "by_code")),
        "split_homonyms",
        col("citycode") != col("fix.newcode"),
        citycode=col("fix.newcode"),
        citydisplayname=coalesce("fix.citydisplayname", "citydisplayname"),
        notes=notes.append_entry(notes.HOMONYM_SPLIT, "citycode"),
    ).drop("by_name", "by_code", "fix")


def plan_minted_pair_merges(lookup: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return a ``new_code`` per place to merge townships minted separately from their base name."""
    return (
        checks.find_minted_township_groups(lookup, municipalities)
        .select("stateabbr", "keep_code", explode("codes").alias("citycode"))
        .filter(col("citycode") != col("keep_code"))
        .groupBy(*PLACE_KEY)
        .agg(F.min("keep_code").alias("new_code"))
    )


def merge_minted_pairs(lookup: DataFrame, merge_plan: DataFrame) -> DataFrame:
    """Apply the merges from ``plan_minted_pair_merges`` across all counties of each place."""
    return edits.recode(
        join_many_to_one(lookup, merge_plan, PLACE_KEY), "merge_minted_pairs"
    )


def upper_case_labels(lookup: DataFrame) -> DataFrame:
    return lookup.withColumn("citydisplayname", upper("citydisplayname"))


def choose_among_codes(lookup: DataFrame, authority: DataFrame) -> DataFrame:
    """Return ``kept_code`` and ``dropped_codes`` for each key with multiple codes.

    Prefer a code that the authority assigns to the same municipality type, then one that another
    key in the county already resolves to, then the lowest code.
    """
    resolved_keys = resolve_keys(lookup)
    county_code_key = [*COUNTY_KEY, "citycode"]
    candidates = (
        edits.coded(lookup)
        .select(*LOOKUP_KEY, "citycode")
        .distinct()
        .join(
            resolved_keys.filter(col("status") == AMBIGUOUS).select(*LOOKUP_KEY),
            LOOKUP_KEY,
        )
        .withColumn("kind", names.municipal_class("citynamenorm"))
    )
    authority_kinds = authority.withColumn(
        "kind", names.municipal_class(names.normalize("cityname"))
    )
    candidates = flag_matches(
        candidates, authority_kinds, [*county_code_key, "kind"], "same_kind"
    )
    candidates = flag_matches(
        candidates, edits.coded(resolved_keys), county_code_key, "in_use"
    )
    sort_key = struct(~col("same_kind"), ~col("in_use"), "citycode")
    best_code = min_by("citycode", sort_key)
    return candidates.groupBy(*LOOKUP_KEY).agg(
        best_code.alias("kept_code"),
        array_join(
            array_remove(sorted_distinct_values("citycode"), best_code), ","
        ).alias("dropped_codes"),
    )


def keep_chosen_codes(lookup: DataFrame, choices: DataFrame) -> DataFrame:
    """Remove rows whose code was dropped by ``choose_among_codes``."""
    return (
        join_many_to_one(lookup, choices.select(*LOOKUP_KEY, "kept_code"), LOOKUP_KEY)
        .filter(coalesce(col("citycode") == col("kept_code"), lit(True)))
        .drop("kept_code")
    )
