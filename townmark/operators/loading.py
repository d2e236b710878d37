"""Validate the three source files, splitting each into accepted and rejected rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from townmark.functions import codes, names
from townmark.model import COUNTY_KEY, MATCHED_COLUMNS
from townmark.operators.counties import match_county_names

# County subdivision types that are municipalities, as opposed to districts and precincts.
MUNICIPALITY_TYPES = ("TOWNSHIP", "BOROUGH", "CITY", "TOWN", "VILLAGE")


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a source file.

    Neither is deduplicated. Rejected rows keep their source values and include a ``reason``.
    """

    accepted: DataFrame
    rejected: DataFrame


def _validate_rows(
    df: DataFrame, source_cols: list[str], rules: dict[str, Column]
) -> ValidationResult:
    """Split rows by named validation rules. The first false or null rule is the ``reason``."""
    failures = [
        when(~equal_null(rule, lit(True)), reason) for reason, rule in rules.items()
    ]
    validated = df.withColumn("reason", coalesce(*failures))
    return ValidationResult(
        validated.filter(isnull("reason")).drop("reason"),
        validated.filter(isnotnull("reason")).select(*source_cols, "reason"),
    )


def validate_research_file(raw_df: DataFrame, counties: DataFrame) -> ValidationResult:
    """Validate the research team's file and convert it to lookup rows.

    Invalid city codes, such as 'Not Found', become null. Malformed county codes are recovered
    from the county name.
    """
    is_valid_fips = codes.is_county_code("countyfipscode")
    repaired = match_county_names(raw_df, counties).withColumns(
        {
            "county_code": when(is_valid_fips, col("countyfipscode")).otherwise(
                col("found_code")
            ),
            "citynamenorm": names.normalize("cityname"),
        }
    )
    accepted, rejected = _validate_rows(
        repaired,
        raw_df.columns,
        {
            "bad_state": codes.is_state("stateabbr"),
            "no_county": isnotnull("county"),
            "no_county_code": isnotnull("county_code"),
            "no_name": names.has_letter("citynamenorm"),
        },
    )
    city_code = when(codes.is_dot_code("citycode"), col("citycode"))
    lookup = (
        accepted.withColumns(
            {"countyfipscode": col("county_code"), "citycode": city_code}
        )
        .withColumn("countycitycode", codes.county_city_code("citycode"))
        .select(*MATCHED_COLUMNS, "crosscountyflag")
    )
    return ValidationResult(lookup, rejected)


def validate_dot_file(raw_df: DataFrame) -> ValidationResult:
    """Validate the DOT file and convert it to the authority table.

    Source values are unchanged, and the strict match key is added as ``citynamenorm``.
    """
    return _validate_rows(
        raw_df.withColumn(
            "citynamenorm", names.strict_key(names.normalize("cityname"))
        ),
        raw_df.columns,
        {
            "no_state": isnotnull("stateabbr"),
            "no_county_code": isnotnull("countyfipscode"),
            "no_county": isnotnull("county"),
            "bad_code": codes.is_dot_code("citycode"),
            "no_name": names.has_letter("citynamenorm"),
        },
    )


def validate_census_list(subdivisions: DataFrame) -> ValidationResult:
    """Accept valid municipalities and split each name into ``basename`` and type (last word)."""
    name = trim("municipalityname")
    last_word = substring_index(name, " ", -1)
    accepted, rejected = _validate_rows(
        subdivisions.withColumn("municipalitytype", upper(last_word)),
        subdivisions.columns,
        {
            "no_state": isnotnull("stateabbr"),
            "no_county_code": isnotnull("countyfipscode"),
            "no_name_and_type": name.contains(" "),
            "not_a_municipality": col("municipalitytype").isin(*MUNICIPALITY_TYPES),
        },
    )
    base_name = left(name, length(name) - length(last_word) - 1)
    municipalities = accepted.select(
        *COUNTY_KEY,
        name.alias("municipalityname"),
        translate(upper(base_name), "-", " ").alias("basename"),
        "municipalitytype",
        "sourcevintage",
    )
    return ValidationResult(municipalities, rejected)
