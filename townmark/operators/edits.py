"""Update and insert helpers shared by all rules that edit the lookup.

An edited lookup has two audit columns: ``step`` names the rule that last updated or inserted a
row, and ``old_code`` is the row's code before that edit. Both are null on unchanged rows, so a
stored version records its own changes without a diff against another version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from townmark.functions import codes


def null_string() -> Column:
    return lit(None).cast("string")


def with_audit_columns(lookup: DataFrame) -> DataFrame:
    """Add null audit columns to the lookup unless it already has them."""
    if "step" in lookup.columns:
        return lookup
    return lookup.withColumns(dict.fromkeys(("step", "old_code"), null_string()))


def coded(rows: DataFrame) -> DataFrame:
    return rows.filter(isnotnull("citycode"))


def uncoded(rows: DataFrame) -> DataFrame:
    return rows.filter(isnull("citycode"))


def changed(lookup: DataFrame) -> DataFrame:
    return lookup.filter(isnotnull("step"))


def update(
    lookup: DataFrame, step: str | Column, condition: Column, **assignments: Column
) -> DataFrame:
    """Update columns on matching rows. The condition and all assignments use pre-update values."""
    assignments = {"step": lit(step), "old_code": col("citycode"), **assignments}
    return with_audit_columns(lookup).withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def fill_missing_codes(
    lookup: DataFrame, step: str | Column, code_col: str, new_notes: Column
) -> DataFrame:
    """Fill missing codes from ``code_col`` where it is not null. Coded rows never change."""
    return update(
        lookup,
        step,
        isnull("citycode") & isnotnull(code_col),
        citycode=col(code_col),
        countycitycode=codes.county_city_code(code_col),
        notes=new_notes,
    )


def recode(lookup: DataFrame, step: str) -> DataFrame:
    """Overwrite only ``citycode`` with ``new_code`` where it is set, then drop ``new_code``."""
    updated = update(lookup, step, isnotnull("new_code"), citycode=col("new_code"))
    return updated.drop("new_code")


def build_lookup_rows(
    gaps: DataFrame, step: str, label: Column, note: Column
) -> DataFrame:
    """Build lookup rows from gaps that have been assigned a ``county`` and a ``citycode``."""
    return gaps.select(
        "stateabbr",
        "countyfipscode",
        "citynamenorm",
        col("citynamenorm").alias("cityname"),
        "county",
        "citycode",
        label.alias("citydisplayname"),
        note.alias("notes"),
        codes.county_city_code("citycode").alias("countycitycode"),
        null_string().alias("crosscountyflag"),
        lit(step).alias("step"),
        null_string().alias("old_code"),
    )


def insert(lookup: DataFrame, rows: DataFrame) -> DataFrame:
    return lookup.unionByName(rows, allowMissingColumns=True)
