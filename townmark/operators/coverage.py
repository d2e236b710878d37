"""Place resolution coverage by region, step and rule. All metrics are weighted by listing count."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    translate,
    trim,
    try_divide,
    try_multiply,
    unix_date,
    when,
)

from townmark.functions import codes, names, notes
from townmark.model import CODED, COUNTY_KEY, LOOKUP_KEY, NAME
from townmark.operators.edits import coded
from townmark.operators.listings import filter_in_scope
from townmark.operators.sizing import force_shuffle_join


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage, or null when the denominator is zero."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def _sum_or_zero(col_name: str, condition: Column | None = None) -> Column:
    """Sum a column, returning 0 instead of null when no rows match."""
    value = col(col_name) if condition is None else when(condition, col(col_name))
    return coalesce(F.sum(value), lit(0))


def _listing_totals() -> list[Column]:
    return [
        _sum_or_zero("listings").alias("listings"),
        _sum_or_zero("listings", isnotnull("citycode")).alias("coded_listings"),
    ]


def summarize_by_state(resolved: DataFrame) -> DataFrame:
    """Return coverage of resolved combos per state, plus a grand total row even for empty input."""
    state_totals = resolved.groupBy("stateabbr").agg(*_listing_totals())
    grand_total = state_totals.agg(
        *(_sum_or_zero(name).alias(name) for name in ("listings", "coded_listings"))
    )
    return (
        state_totals.select(lit("state").alias("level"), "*")
        .unionByName(
            grand_total.withColumn("level", lit("all")), allowMissingColumns=True
        )
        .withColumn("coverage_pct", percent("coded_listings", "listings"))
    )


def summarize_by_county(
    resolved: DataFrame, lookup: DataFrame, authority: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return coverage for every county, with distinct name counts from the lookup and authority."""

    def count_names(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*COUNTY_KEY).agg(count_distinct("citynamenorm").alias(alias))

    missing_from_lookup = (
        (col("listings") > 0) & (col("dot_names") > 0) & (col("lookup_names") == 0)
    )
    return (
        counties.join(
            resolved.groupBy(*COUNTY_KEY).agg(*_listing_totals()), COUNTY_KEY, "left"
        )
        .join(count_names(lookup, "lookup_names"), COUNTY_KEY, "left")
        .join(count_names(authority, "dot_names"), COUNTY_KEY, "left")
        .fillna(0)
        .select(
            "countyfipscode",
            "stateabbr",
            "listings",
            "coded_listings",
            percent("coded_listings", "listings").alias("coverage_pct"),
            "lookup_names",
            "dot_names",
            missing_from_lookup.alias("missed_wholesale"),
        )
    )


def _explode_running_totals(
    totals: DataFrame, array_col: str, index_col: str, total_col: str
) -> DataFrame:
    """Explode running totals into zero-indexed rows, each with its ``gain`` over the previous one."""
    previous_total = coalesce(get(array_col, col(index_col) - 1), lit(0))
    exploded = totals.select("*", posexplode(array_col).alias(index_col, total_col))
    return exploded.withColumn("gain", col(total_col) - previous_total).drop(array_col)


def summarize_by_step(
    lookup: DataFrame, combos: DataFrame, steps: Sequence[str]
) -> DataFrame:
    """Return coverage after each lookup build step. Rows without a step count toward the first.

    No step removes a code, so every intermediate state can be derived from the final lookup and
    the combos are joined once instead of once per step.
    """
    step_names = lit(list(steps))
    step_indices = range(len(steps))
    step_no = coalesce(array_position(step_names, col("step")) - 1, lit(0))
    coded_rows = coded(lookup).withColumn("since", step_no)
    changed_counts = coded_rows.agg(
        array(*(count_if(col("since") == i) for i in step_indices))
    )
    is_coded = array(*(count_if(col("since") <= i) == 1 for i in step_indices))
    totals = (
        coded_rows.groupBy(*LOOKUP_KEY, "citycode")
        .agg(F.min("since").alias("since"))
        .groupBy(*LOOKUP_KEY)
        .agg(is_coded.alias("is_coded"))
        .join(combos, LOOKUP_KEY)
        .agg(
            array(
                *(_sum_or_zero("listings", get("is_coded", i)) for i in step_indices)
            ).alias("totals")
        )
    )
    return _explode_running_totals(
        totals, "totals", "step_no", "coded_listings"
    ).select(
        "step_no",
        get(step_names, "step_no").alias("step"),
        get(changed_counts.scalar(), "step_no").alias("changed_rows"),
        "coded_listings",
        "gain",
        percent("coded_listings", combos.agg(F.sum("listings")).scalar()).alias(
            "coverage_pct"
        ),
    )


def summarize_by_provenance(lookup: DataFrame, combos: DataFrame) -> DataFrame:
    """Count lookup rows and their listings by code class and by the last rule in their notes."""
    provenance_cols = [
        codes.code_class("citycode").alias("code_class"),
        notes.last_rule().alias("rule"),
    ]
    return (
        lookup.groupBy(*LOOKUP_KEY, *provenance_cols)
        .count()
        .join(combos, LOOKUP_KEY, "left")
        .groupBy("code_class", "rule")
        .agg(
            F.sum("count").alias("lookup_rows"),
            _sum_or_zero("listings").alias("listings"),
        )
    )


def get_latest_rulings(rulings: DataFrame) -> DataFrame:
    """Return the latest ``ruling`` per name. Null dates rank oldest; ties take the lowest value."""
    age = coalesce(-unix_date("decidedon").cast("double"), lit(float("inf")))
    return rulings.groupBy(*NAME).agg(
        min_by("ruling", struct(age, "ruling")).alias("ruling")
    )


def summarize_unresolved_by_ruling(
    resolved: DataFrame, combos: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Aggregate unresolved combos by status and by the latest ruling on their name."""
    return (
        resolved.filter(col("status") != CODED)
        .join(get_latest_rulings(rulings), NAME, "left")
        .fillna({"ruling": "unreviewed"})
        .groupBy("status", "ruling")
        .agg(count("*").alias("combos"), F.sum("listings").alias("listings"))
        .withColumn("pct", percent("listings", combos.agg(F.sum("listings")).scalar()))
    )


# The eight rules that normalize a raw name to its loose key, in the order they are applied.
_NORMALIZATION_RULES = (
    lambda text: translate(trim(text), string.ascii_lowercase, string.ascii_uppercase),
    names.letters_and_spaces,
    names.single_spaced,
    lambda text: names.replace_all(text, {"SAINT ": "ST "}),
    lambda text: names.replace_all(text, {"MOUNT ": "MT "}),
    names.unsuffix,
    lambda text: names.replace_all(text, names.HEIGHTS),
    names.without_spaces,
)


def _explode_normalization_steps(df: DataFrame, name_col: str) -> DataFrame:
    """Explode rows to show the name's ``form`` after each ``rule_no``; rule 0 is the raw name."""
    form_cols, with_forms = [name_col], df
    for rule_no, rule in enumerate(_NORMALIZATION_RULES, 1):
        with_forms = with_forms.withColumn(f"form_{rule_no}", rule(form_cols[-1]))
        form_cols.append(f"form_{rule_no}")
    return with_forms.select(
        *df.columns, posexplode(array(*form_cols)).alias("rule_no", "form")
    )


def summarize_by_normalization_rule(
    listings: DataFrame, authority: DataFrame
) -> DataFrame:
    """Count listings that match the authority directly after each successive normalization rule."""
    spelling_counts = (
        filter_in_scope(listings).groupBy(*COUNTY_KEY, "postalcity").count()
    )
    join_keys = ["form", "rule_no", *COUNTY_KEY]
    authority_forms = _explode_normalization_steps(
        authority.select(*COUNTY_KEY, "cityname").distinct(), "cityname"
    )
    rule_indices = range(len(_NORMALIZATION_RULES) + 1)
    totals = (
        _explode_normalization_steps(spelling_counts, "postalcity")
        .join(force_shuffle_join(authority_forms), join_keys, "left_semi")
        .agg(
            array(
                *(_sum_or_zero("count", col("rule_no") == i) for i in rule_indices)
            ).alias("totals")
        )
    )
    return _explode_running_totals(totals, "totals", "rule_no", "matched_listings")
