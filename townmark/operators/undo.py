"""Roll back a rule's changes, identified by its entry in the notes column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from townmark.functions import notes
from townmark.functions.aggregates import single_distinct_value
from townmark.model import LOOKUP_KEY, PLACE_KEY
from townmark.operators import edits

UNDO_STEP = "undo"
WITHDRAWAL_STEP = "withdraw_dot_codes"

# Maps each spelling-variant step to the prefix of its notes entries.
VARIANT_STEPS = {
    "fill_county_variants": notes.ANY_COUNTY_VARIANT,
    "fill_state_variants": notes.ANY_STATE_VARIANT,
}


def undo_inserts(lookup: DataFrame, note_prefix: str) -> DataFrame:
    """Delete the rows inserted by a rule, i.e. those whose notes start with ``note_prefix``."""
    return lookup.filter(~notes.starts_with(note_prefix))


def _clear_codes(lookup: DataFrame, step: str, condition: Column) -> DataFrame:
    null_code = edits.null_string()
    return edits.update(
        lookup, step, condition, citycode=null_code, countycitycode=null_code
    )


def undo_assignments(lookup: DataFrame, note_prefix: str) -> DataFrame:
    """Clear the code on rows whose notes mention a rule. The notes are kept as an audit trail."""
    return _clear_codes(lookup, UNDO_STEP, notes.contains(note_prefix))


def variant_step() -> Column:
    """Return the step that last coded a row if it is a spelling-variant step, otherwise null."""
    step_by_prefix = map_from_arrays(
        lit(list(VARIANT_STEPS.values())), lit(list(VARIANT_STEPS))
    )
    return try_element_at(step_by_prefix, notes.last_rule())


def undo_variants(lookup: DataFrame, steps: list[str]) -> DataFrame:
    """Clear the codes assigned by ``steps``, unless a later rule has modified the row."""
    flagged = lookup.withColumn(
        "undone", isnotnull("citycode") & variant_step().isin(steps)
    )
    return _clear_codes(flagged, UNDO_STEP, col("undone")).drop("undone")


def withdraw_dot_codes(lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove rows and codes last set by a DOT file. Return the new lookup and the deleted rows."""
    with_rule = lookup.withColumn("rule", notes.last_rule())
    rule = col("rule")
    was_inserted = rule.startswith(notes.ANY_DOT_INSERT)
    was_matched = rule.startswith(notes.ANY_DOT_MATCH) & isnotnull("citycode")
    remaining = _clear_codes(
        with_rule.filter(~was_inserted), WITHDRAWAL_STEP, was_matched
    )
    return remaining.drop("rule"), with_rule.filter(was_inserted).drop("rule")


def summarize_undo_impact(reverted_lookup: DataFrame, combos: DataFrame) -> DataFrame:
    """Count the listings before and after ``undo_assignments`` for each affected place."""
    cleared_code = when(col("step") == UNDO_STEP, col("old_code"))
    affected_places = (
        edits.coded(reverted_lookup.select("stateabbr", cleared_code.alias("citycode")))
        .groupBy(*PLACE_KEY)
        .agg(count("*").alias("undone_rows"))
    )
    sides = ["listings_before", "listings_after"]
    codes_by_key = reverted_lookup.groupBy(*LOOKUP_KEY).agg(
        single_distinct_value(coalesce(cleared_code, "citycode")).alias(
            "listings_before"
        ),
        single_distinct_value("citycode").alias("listings_after"),
    )
    totals = (
        codes_by_key.join(combos, LOOKUP_KEY)
        .unpivot(["stateabbr", "listings"], sides, "side", "citycode")
        .groupBy(*PLACE_KEY)
        .agg(*(F.sum(when(col("side") == s, col("listings"))).alias(s) for s in sides))
    )
    return affected_places.join(totals, PLACE_KEY, "left").fillna(0, sides)
