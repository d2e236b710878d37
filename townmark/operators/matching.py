"""Matching rules that fill missing codes or add lookup rows via equi-joins on normalized names.

A fill rule takes lookup ``rows`` and a source of codes, and returns the same rows with missing
codes filled where a match exists. The source is first deduplicated to one candidate per match key,
so a rule never fans out rows or compares a county's names pairwise.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    isnotnull,
    posexplode,
    struct,
    translate,
    when,
)

from townmark.functions import names, notes
from townmark.functions.aggregates import single_distinct_value
from townmark.model import COUNTY_KEY, LOOKUP_KEY
from townmark.operators import edits
from townmark.operators.joins import join_many_to_one

# A space, plus the letters removed when abbreviating SAINT, MOUNT, TOWNSHIP and BOROUGH.
FOLDABLE_CHARS = " AGHINOSU"


class DotMatch(NamedTuple):
    """A strategy for matching normalized names against the authority table's strict keys."""

    name_key: Callable[[str], Column]
    authority_key: Callable[[str], Column]
    fill_step: str
    fill_note: str
    insert_step: str
    insert_note: str


STRICT = DotMatch(
    name_key=names.strict_key,
    authority_key=col,
    fill_step="fill_from_dot",
    fill_note=notes.STRICT_MATCH,
    insert_step="add_gaps_from_dot",
    insert_note=notes.STRICT_INSERT,
)
LOOSE = DotMatch(
    name_key=names.loose_key,
    authority_key=names.loosen,
    fill_step="fill_from_dot_loose",
    fill_note=notes.LOOSE_MATCH,
    insert_step="add_gaps_from_dot_loose",
    insert_note=notes.LOOSE_INSERT,
)


def _fill_from_candidates(
    rows: DataFrame,
    candidates: DataFrame,
    area_cols: list[str],
    key: Column,
    step: str,
    new_notes: Column,
) -> DataFrame:
    """Fill missing codes from candidates with one ``offer`` and ``source`` per area and key."""
    joined = join_many_to_one(
        rows.withColumn("match_key", key), candidates, ["match_key", *area_cols]
    )
    return edits.fill_missing_codes(joined, step, "offer", new_notes).drop(
        "match_key", "offer", "source"
    )


def _select_min_candidates(candidates: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the candidate with the lowest code per key, breaking ties by the lowest source."""
    min_candidate = F.min(struct("offer", "source")).alias("best")
    return candidates.groupBy(*key_cols).agg(min_candidate).select(*key_cols, "best.*")


def _explode_spelling_variants(
    rows: DataFrame, shortened: Column, written_out: Column
) -> DataFrame:
    """Explode each row into its ``spelling`` variants for county matching, indexed by ``form``.

    For names without ST or SAINT, the two SAINT forms add no matches beyond the form without
    spaces, so most names produce a single row.
    """
    spellings = array(
        names.without_spaces("citynamenorm"),
        when(shortened.contains("ST "), shortened),
        when(written_out.contains("SAINT "), written_out),
    )
    exploded = rows.select("*", posexplode(spellings).alias("form", "spelling"))
    return exploded.filter(isnotnull("spelling"))


def fill_county_variants(rows: DataFrame, donors: DataFrame) -> DataFrame:
    """Fill missing codes from same-county donors whose names differ in spacing or use ST for SAINT.

    This is the only rule that overwrites the notes instead of appending to them.
    """
    name = col("citynamenorm")
    join_keys = ["spelling", "form", *COUNTY_KEY]
    donor_variants = _explode_spelling_variants(
        edits.coded(donors).select(
            *LOOKUP_KEY, col("citycode").alias("offer"), name.alias("source")
        ),
        shortened=name,
        written_out=names.replace_all(name, {"ST ": "SAINT "}),
    )
    uncoded_variants = _explode_spelling_variants(
        edits.uncoded(rows)
        .select(*LOOKUP_KEY)
        .distinct()
        .withColumn("match_key", name),
        shortened=names.replace_all(name, {"SAINT ": "ST "}),
        written_out=name,
    )
    candidates = uncoded_variants.join(
        _select_min_candidates(donor_variants, join_keys), join_keys
    )
    best_candidates = _select_min_candidates(candidates, ["match_key", *COUNTY_KEY])
    note = notes.format_entry(notes.COUNTY_VARIANT, "source")
    return _fill_from_candidates(
        rows, best_candidates, COUNTY_KEY, name, "fill_county_variants", note
    )


def find_statewide_candidates(donors: DataFrame, key: Column) -> DataFrame:
    """Return match keys with exactly one code in their state, and the minimum donor county name."""
    return (
        edits.coded(donors)
        .groupBy(key.alias("match_key"), "stateabbr")
        .agg(
            single_distinct_value("citycode").alias("offer"),
            F.min("county").alias("source"),
        )
        .filter(isnotnull("offer"))
    )


def _fill_statewide(
    rows: DataFrame, donors: DataFrame, key: Column, step: str, note: str
) -> DataFrame:
    """Fill missing codes from donors in the same state, skipping keys with conflicting codes."""
    new_notes = notes.append_entry(note, "source")
    return _fill_from_candidates(
        rows,
        find_statewide_candidates(donors, key),
        ["stateabbr"],
        key,
        step,
        new_notes,
    )


def inherit_statewide(rows: DataFrame, donors: DataFrame) -> DataFrame:
    """Fill missing codes by exact name within the state, since postal cities can span counties."""
    key = col("citynamenorm")
    return _fill_statewide(rows, donors, key, "inherit_statewide", notes.INHERITED)


def fill_state_variants(rows: DataFrame, donors: DataFrame) -> DataFrame:
    """Fill missing codes from donors with the same variant key anywhere in the state."""
    key = names.variant_key("citynamenorm")
    return _fill_statewide(
        rows, donors, key, "fill_state_variants", notes.STATE_VARIANT
    )


def _filter_by_match_key(
    source: DataFrame, key: Column, target_keys: DataFrame
) -> DataFrame:
    """Semi-join ``source`` to ``target_keys`` on the area columns and ``match_key``."""
    keyed = source.withColumn("match_key", key)
    return join_many_to_one(
        keyed, target_keys.distinct(), target_keys.columns, "left_semi"
    ).drop("match_key")


def relevant_donors(donors: DataFrame, rows: DataFrame) -> DataFrame:
    """Prefilter donors to a small superset of those the three donor rules could match to ``rows``.

    Those rules normalize names only by removing characters in ``FOLDABLE_CHARS``, so removing all
    of these characters gives a blocking key that every matching pair shares.
    """
    blocking_key = translate("citynamenorm", FOLDABLE_CHARS, "")
    target_keys = rows.select(blocking_key.alias("match_key"), "stateabbr")
    return _filter_by_match_key(
        donors.select(*LOOKUP_KEY, "county", "citycode"), blocking_key, target_keys
    )


def relevant_authority(authority: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the authority rows that loosely match ``rows``, which includes all strict matches."""
    target_keys = rows.select(
        LOOSE.name_key("citynamenorm").alias("match_key"), *COUNTY_KEY
    )
    return _filter_by_match_key(
        authority, LOOSE.authority_key("citynamenorm"), target_keys
    )


def fill_from_dot(
    rows: DataFrame, authority: DataFrame, match: DotMatch = STRICT
) -> DataFrame:
    """Fill missing codes from authority rows with a matching name in the same county."""
    candidates = authority.select(
        *COUNTY_KEY,
        match.authority_key("citynamenorm").alias("match_key"),
        col("citycode").alias("offer"),
        col("cityname").alias("source"),
    )
    best_candidates = _select_min_candidates(candidates, ["match_key", *COUNTY_KEY])
    new_notes = notes.append_entry(match.fill_note, "source")
    key = match.name_key("citynamenorm")
    return _fill_from_candidates(
        rows, best_candidates, COUNTY_KEY, key, match.fill_step, new_notes
    )


def rows_from_dot(
    gaps: DataFrame, authority: DataFrame, match: DotMatch = STRICT
) -> DataFrame:
    """Build one new lookup row per gap and distinct matching authority row in the same county.

    A place listed twice in the authority table produces a duplicate key. These duplicates are
    kept for the data quality checks to report and a data steward to resolve.
    """
    keyed_authority = authority.withColumn(
        "match_key", match.authority_key("citynamenorm")
    )
    matched = (
        gaps.select(*LOOKUP_KEY, match.name_key("citynamenorm").alias("match_key"))
        .join(
            keyed_authority.drop("citynamenorm").distinct(), ["match_key", *COUNTY_KEY]
        )
        .withColumnRenamed("cityname", "source")
    )
    label = format_string(
        "%s (%s, %s)",
        names.title_case("source"),
        names.title_case("county"),
        "stateabbr",
    )
    note = notes.format_entry(match.insert_note, "source")
    return edits.build_lookup_rows(matched, match.insert_step, label, note)
