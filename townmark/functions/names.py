"""Name normalization and the join keys derived from normalized names.

Matching is always equality on one of these keys. They differ on purpose and are not
interchangeable. Replacements ignore word boundaries (ELMOUNT FALLS becomes ELMT FALLS), which is
harmless because both sides of a join get the same transformation. Never display a key as a label.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    split,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

# Equivalent spellings, mapped to the abbreviations used in join keys.
ABBREVIATIONS = {"SAINT ": "ST ", "MOUNT ": "MT "}
SHORT_SUFFIXES = {" TOWNSHIP": " TWP", " BOROUGH": " BORO"}
HEIGHTS = {"HEIGHTS": "HTS", "HGTS": "HTS"}

# Name suffixes that identify the municipality type.
TOWNSHIP_WORDS = ("TOWNSHIP", "TWP")
BOROUGH_WORDS = ("BOROUGH", "BORO")


def replace_all(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply plain-text replacements in order, each to every occurrence."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def letters_and_spaces(text: Column | str) -> Column:
    return regexp_replace(text, "[^A-Za-z ]", "")


def single_spaced(text: Column | str) -> Column:
    return regexp_replace(text, " {2,}", " ")


def without_spaces(text: Column | str) -> Column:
    return replace(text, lit(" "))


def normalize(raw_name: Column | str) -> Column:
    """Trim, keep only ASCII letters and spaces, collapse repeated spaces and convert to uppercase.

    Only the raw input is trimmed, so '12 Abel' keeps a leading space and '123' becomes empty. This
    runs once per listing; most names are already clean and skip both regex replacements.
    """
    trimmed = trim(raw_name)
    is_clean = rlike(raw_name, lit(r"^[A-Za-z]++(?: [A-Za-z]++)*+\z"))
    return upper(
        when(is_clean, trimmed).otherwise(single_spaced(letters_and_spaces(trimmed)))
    )


def has_letter(name: Column | str) -> Column:
    """Check whether a normalized name, or a key derived from one, is non-blank."""
    return trim(name) != ""


def abbreviate(name: Column | str) -> Column:
    return replace_all(name, ABBREVIATIONS)


def _last_word_pattern(suffixes: tuple[str, ...]) -> str:
    return rf" (?:{'|'.join(suffixes)})\z"


def unsuffix(name: Column | str) -> Column:
    """Strip a single township or borough suffix."""
    return regexp_replace(name, _last_word_pattern(TOWNSHIP_WORDS + BOROUGH_WORDS), "")


def municipal_class(name: Column | str) -> Column:
    """Classify a normalized name as 'township', 'borough' or 'plain' by its suffix."""
    return (
        when(rlike(name, lit(_last_word_pattern(TOWNSHIP_WORDS))), "township")
        .when(rlike(name, lit(_last_word_pattern(BOROUGH_WORDS))), "borough")
        .otherwise("plain")
    )


def strict_key(name: Column | str) -> Column:
    """The key of the DOT file: MOUNT ABEL TOWNSHIP meets MT ABEL."""
    return unsuffix(abbreviate(name))


def loosen(strict: Column | str) -> Column:
    """Convert a strict key to a loose key without stripping a second suffix."""
    return without_spaces(replace_all(strict, HEIGHTS))


def loose_key(name: Column | str) -> Column:
    """Normalize spacing and HEIGHTS on top of the strict key: MC ABEL HGTS matches MCABEL HTS."""
    return loosen(strict_key(name))


def variant_key(name: Column | str) -> Column:
    """Normalize spelling but keep the suffix: ABEL TWP matches ABEL TOWNSHIP but not ABEL."""
    return without_spaces(replace_all(abbreviate(name), SHORT_SUFFIXES))


def census_key(name: Column | str) -> Column:
    """Build the join key that matches the abbreviated base name of a census municipality."""
    return abbreviate(unsuffix(name))


def county_key(raw_name: Column | str) -> Column:
    """Build the join key for a raw county name: St. Abel's matches SAINT ABELS."""
    return abbreviate(normalize(raw_name))


def title_case(text: Column | str) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest."""

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))

    return array_join(transform(split(text, " "), capitalize), " ")


def words(name: Column | str) -> Column:
    """Split a name on spaces into an array of non-empty words."""
    return array_remove(split(name, " "), "")
