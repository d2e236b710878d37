"""Mint local codes for communities that no source covers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from townmark.functions import codes, notes
from townmark.model import LOOKUP_KEY, NAME
from townmark.operators import edits
from townmark.operators.counties import with_nearby_counties
from townmark.operators.joins import join_many_to_one
from townmark.operators.ordering import with_row_number
from townmark.sources.scratch import materialize

MINT_STEP = "mint_local_codes"
REUSE_STEP = "reuse_nearby_code"


def highest_number(lookup: DataFrame) -> int:
    """Return the highest sequence number among the minted codes, or 0 if there are none."""
    minted = lookup.filter(codes.is_minted("citycode"))
    return minted.agg(F.max(codes.minted_number("citycode"))).first()[0] or 0


def _get_pending_mints(
    lookup: DataFrame, rulings: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the distinct uncoded names or keys approved for minting.

    The rulings act as an allowlist, so junk names need no explicit filter.
    """
    approved = rulings.filter(col("ruling") == "mint").select(*NAME).distinct()
    return (
        edits.uncoded(lookup)
        .select(*key_cols)
        .distinct()
        .join(approved, NAME, "left_semi")
    )


def _assign_sequential_codes(distinct_names: DataFrame, offset: int) -> DataFrame:
    """Assign each name a ``new_code`` from a single sequence shared by all states."""
    numbered = with_row_number(distinct_names, "position", NAME)
    return numbered.select(
        *NAME, codes.minted_code(col("position") + offset).alias("new_code")
    )


def mint(lookup: DataFrame, rulings: DataFrame, offset: int = 0) -> DataFrame:
    """Assign new codes to the uncoded rows of approved names, numbered from ``offset + 1``.

    A name gets one code across all its counties, so a community spanning a county line is not split.
    """
    joined = join_many_to_one(
        lookup,
        _assign_sequential_codes(_get_pending_mints(lookup, rulings, NAME), offset),
        NAME,
    )
    return edits.fill_missing_codes(
        joined, MINT_STEP, "new_code", notes.append_entry(notes.MINTED)
    ).drop("new_code")


def decide_mints(
    lookup: DataFrame, rulings: DataFrame, adjacency: DataFrame, offset: int
) -> DataFrame:
    """Determine the ``action`` and ``new_code`` for each uncoded key of an approved name.

    The action is 'reused' if the name has exactly one code across that county and adjacent ones,
    'ambiguous' if it has several, and 'minted' only if it has none.
    """
    existing_codes = (
        edits.coded(lookup)
        .groupBy(*NAME, col("countyfipscode").alias("nearby"))
        .agg(F.min("citycode").alias("least"), F.max("citycode").alias("greatest"))
    )
    min_code = F.min("least")
    max_code = F.max("greatest")
    action = when(isnull(min_code), "minted").when(min_code == max_code, "reused")
    decisions = materialize(
        with_nearby_counties(_get_pending_mints(lookup, rulings, LOOKUP_KEY), adjacency)
        .join(existing_codes, [*NAME, "nearby"], "left")
        .groupBy(*LOOKUP_KEY)
        .agg(
            action.otherwise("ambiguous").alias("action"),
            when(min_code == max_code, min_code).alias("nearby_code"),
        )
    )
    needs_code = col("action") == "minted"
    new_codes = _assign_sequential_codes(
        decisions.filter(needs_code).select(*NAME).distinct(), offset
    )
    code = when(needs_code, col("new_code")).otherwise(col("nearby_code"))
    return decisions.join(new_codes, NAME, "left").select(
        *LOOKUP_KEY, "action", code.alias("new_code")
    )


def apply_mint_decisions(lookup: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply the output of ``decide_mints``, recording the ``action`` on matching uncoded rows."""
    joined = join_many_to_one(lookup, decisions, LOOKUP_KEY).withColumn(
        "action", when(isnull("citycode"), col("action"))
    )
    is_minted = col("action") == "minted"
    new_notes = when(is_minted, notes.append_entry(notes.MINTED)).otherwise(
        notes.append_entry(notes.REUSED)
    )
    step = when(is_minted, MINT_STEP).otherwise(REUSE_STEP)
    return edits.fill_missing_codes(joined, step, "new_code", new_notes).drop(
        "new_code"
    )


def find_conflicting_mints(lookup: DataFrame) -> DataFrame:
    """Return newly minted codes that also appear on a row not coded by the mint step."""
    is_newly_minted = equal_null("step", lit(MINT_STEP))
    return (
        lookup.filter(codes.is_minted("citycode"))
        .groupBy("citycode")
        .agg((bool_or(is_newly_minted) & bool_or(~is_newly_minted)).alias("clash"))
        .filter("clash")
        .drop("clash")
    )


def deliberate_codes(fixes: DataFrame) -> DataFrame:
    """Return the codes assigned by homonym fixes, which several names may intentionally share."""
    homonyms = fixes.filter((col("kind") == "homonym") & isnotnull("newcode"))
    return homonyms.select(col("newcode").alias("citycode")).distinct()


def renumbering(lookup: DataFrame, homonym_codes: DataFrame) -> DataFrame:
    """Map each name and minted ``old_code`` to a ``new_code`` in a single gap-free sequence.

    Names that share a code in ``homonym_codes`` stay grouped. Other rows are regrouped by name,
    which separates unrelated names that were assigned the same number.
    """
    assignments = (
        lookup.filter(codes.is_minted("citycode"))
        .select(*NAME, "citycode")
        .distinct()
        .join(
            homonym_codes.withColumn("kept_code", col("citycode")), "citycode", "left"
        )
        .withColumns(
            {
                "by_name": isnull("kept_code"),
                "group": coalesce("kept_code", codes.holder()),
            }
        )
    )
    group_cols = ["by_name", "group"]
    groups = assignments.groupBy(*group_cols).agg(
        F.min(codes.holder()).alias("first_holder")
    )
    return assignments.join(
        with_row_number(groups, "position", ["first_holder", *group_cols]), group_cols
    ).select(
        *NAME,
        col("citycode").alias("old_code"),
        codes.minted_code("position").alias("new_code"),
        (~col("by_name")).alias("deliberate"),
    )


def renumber(lookup: DataFrame, code_map: DataFrame) -> DataFrame:
    """Apply a ``renumbering`` map. Use only before publishing, as every minted code can change."""
    code_updates = code_map.select(*NAME, col("old_code").alias("citycode"), "new_code")
    joined = join_many_to_one(lookup, code_updates, [*NAME, "citycode"])
    return edits.recode(joined, "renumber_minted_codes")
