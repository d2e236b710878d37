"""Fuzzy matching against known names. Results are hints for data stewards and never assign codes.

Each search is an equi-join on keys derived from individual names, so its cost is linear rather
than quadratic in the number of names per area. Searches take ``df`` with a ``citynamenorm`` column
and distinct ``known_names`` with a ``targetname`` column. Both must include ``area_cols``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    size,
    split,
    substr,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from townmark.functions import names
from townmark.operators.sizing import force_shuffle_join

# Prefixes with fewer letters than this match too many names to count as abbreviations.
MIN_ABBREVIATION_LENGTH = 5


def _max_name_length(known_names: DataFrame) -> Column:
    """Return the maximum known name length, used to filter out pasted text before exploding it."""
    return known_names.agg(F.max(length("targetname"))).scalar()


def _explode_deletion_variants(df: DataFrame, name_col: str) -> DataFrame:
    """Explode each row into hashes of the name and each of its single-character deletions."""
    position = col("at")
    variant = concat(left(name_col, position - 1), substr(name_col, position + 1))
    return (
        df.withColumn("at", explode(sequence(lit(1), length(name_col) + 1)))
        .withColumn("remainder", xxhash64(variant))
        .drop("at")
    )


def find_single_edit_matches(
    df: DataFrame, known_names: DataFrame, area_cols: list[str]
) -> DataFrame:
    """Find names at edit distance 1 from a known name.

    ``nearest_name`` is the alphabetically first match. Names one edit apart always share a variant
    after deleting at most one character from each (symmetric delete). The alphabet size and
    variant length bound how many distinct names can share a variant.
    """
    candidates = df.filter(length("citynamenorm") <= _max_name_length(known_names) + 1)
    return (
        _explode_deletion_variants(
            candidates.select(*area_cols, "citynamenorm"), "citynamenorm"
        )
        .join(
            force_shuffle_join(_explode_deletion_variants(known_names, "targetname")),
            ["remainder", *area_cols],
        )
        .filter(levenshtein("citynamenorm", "targetname", 1) == 1)
        .groupBy(*area_cols, "citynamenorm")
        .agg(F.min("targetname").alias("nearest_name"))
    )


def find_compound_names(
    df: DataFrame, known_names: DataFrame, area_cols: list[str]
) -> DataFrame:
    """Find names made of two space-separated known names, returning one row per ``targetname``."""
    num_spaces = size(split("citynamenorm", " ")) - 1
    splits = (
        df.filter(
            (num_spaces > 0)
            & (length("citynamenorm") <= 2 * _max_name_length(known_names) + 1)
        )
        .withColumn("space", explode(sequence(lit(1), num_spaces)))
        .withColumn("head", expr("substring_index(citynamenorm, ' ', space)"))
        .withColumn("tail", substr("citynamenorm", length("head") + 2))
    )
    for part_col in ("head", "tail"):
        targets = known_names.withColumnRenamed("targetname", part_col)
        splits = splits.join(targets, [*area_cols, part_col], "left_semi")
    parts = explode(array("head", "tail")).alias("targetname")
    return splits.select(*df.columns, parts).distinct()


def _with_words(df: DataFrame, name_col: str) -> DataFrame:
    initials = array_join(transform("words", lambda word: substring(word, 1, 1)), "")
    return df.withColumn("words", names.words(name_col)).withColumn(
        "initials", initials
    )


def _count_letters(name_col: str) -> Column:
    return length(names.without_spaces(name_col))


def find_abbreviations(
    df: DataFrame, known_names: DataFrame, area_cols: list[str]
) -> DataFrame:
    """Find names that abbreviate a known name word by word, returning one row per ``targetname``.

    A name's ``shape`` is the array of its word lengths. Each known name is truncated to the few
    shapes that occur with its initials, and the truncated words are used as a join key.
    """
    candidates = _with_words(
        df.filter(_count_letters("citynamenorm") >= MIN_ABBREVIATION_LENGTH),
        "citynamenorm",
    ).withColumn("shape", transform("words", lambda word: length(word)))
    shapes = candidates.select(*area_cols, "initials", "shape").distinct()
    truncated_names = (
        _with_words(known_names, "targetname")
        .join(shapes, [*area_cols, "initials"])
        .withColumn("words", zip_with("words", "shape", lambda word, n: left(word, n)))
    )
    return (
        candidates.join(truncated_names, [*area_cols, "initials", "shape", "words"])
        .filter(_count_letters("citynamenorm") < _count_letters("targetname"))
        .select(*df.columns, "targetname")
    )
