"""Column expressions for state, county and place codes.

A place code is a numeric DOT code, a locally minted 'L' code or a split township's 'T' code.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    isnull,
    lit,
    regexp_extract,
    rlike,
    startswith,
    when,
)

MINTED_PREFIX = "L"
TOWNSHIP_PREFIX = "T"


def is_state(state: Column | str) -> Column:
    return rlike(state, lit(r"^[A-Z]{2}\z"))


def is_county_code(code: Column | str) -> Column:
    return rlike(code, lit(r"^[0-9]{5}\z"))


def is_dot_code(code: Column | str) -> Column:
    """Check whether a source value is a valid DOT code: four or more digits and nothing else."""
    return rlike(code, lit(r"^[0-9]{4,}\z"))


def is_numeric(code: Column | str) -> Column:
    return rlike(code, lit(r"^[0-9]+\z"))


def is_minted(code: Column | str) -> Column:
    return startswith(code, lit(MINTED_PREFIX))


def is_township(code: Column | str) -> Column:
    return startswith(code, lit(TOWNSHIP_PREFIX))


def code_class(code: Column | str) -> Column:
    return (
        when(isnull(code), "uncoded")
        .when(is_minted(code), "minted")
        .when(is_township(code), "township")
        .otherwise("dot")
    )


def minted_code(number: Column | str) -> Column:
    """Format a number as a minted code, zero-padded to four digits and never truncated."""
    return format_string(f"{MINTED_PREFIX}%04d", number)


def minted_number(code: Column | str) -> Column:
    """Extract the number from a minted code. Returns null for other codes or on bigint overflow."""
    return regexp_extract(code, rf"^{MINTED_PREFIX}([0-9]{{1,18}})\z", 1).try_cast(
        "bigint"
    )


def township_code(dot_code: Column | str) -> Column:
    return concat(lit(TOWNSHIP_PREFIX), dot_code)


def county_city_code(code: Column | str) -> Column:
    """Prefix a place code with the county code. Grouping by it would split multi-county places."""
    return concat("countyfipscode", code)


def holder() -> Column:
    """Build a composite key of state and name. Each minted code should map to exactly one key."""
    return concat("stateabbr", lit("|"), "citynamenorm")
