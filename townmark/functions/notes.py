"""The provenance trail in ``notes``, which makes every assignment auditable and reversible."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    split,
    startswith,
    transform,
    try_element_at,
)

SEPARATOR = " | "

# Entry templates for each rule. These are persisted in lookup tables, so they must not change.
COUNTY_VARIANT = "spelling variant of %s"
INHERITED = "inherited from %s"
STATE_VARIANT = "variant match -> %s"
STRICT_MATCH = "DOT match: %s"
STRICT_INSERT = "added from DOT file: %s"
LOOSE_MATCH = "DOT match (loose): %s"
LOOSE_INSERT = "added from DOT file (loose): %s"
MINTED = "minted: real community, not in DOT"
TOWNSHIP_SPLIT = "minted: township split from %s per Census"
HOMONYM_SPLIT = "split: distinct town sharing DOT %s"
FOLD_ALIAS = "folded alias of %s"
NAME_ALIAS = "alias of %s"
REUSED = "reused the name's code from its own or a touching county"
SPILLOVER = "spilled over from a touching county in wave %d"
DELIVERED = "research delivery, was %s"

# Entry prefixes recognized by the provenance audit.
AUDITED_PREFIXES = (
    "spelling variant of",
    "inherited from",
    "variant match",
    "DOT match:",
    "DOT match (loose):",
    "added from DOT file:",
    "added from DOT file (loose):",
    "minted: real community",
    "minted: township split",
    "split:",
)

# Substrings matched by the validation checks and the undo jobs.
ANY_INHERITANCE = "inherited from"
ANY_DOT_MATCH = "DOT match"
ANY_DOT_INSERT = "added from DOT file"
ANY_LOOSE_INSERT = "added from DOT file (loose)"
ANY_MINT = "minted: real community"
ANY_COUNTY_VARIANT = "spelling variant of"
ANY_STATE_VARIANT = "variant match"


def format_entry(template: str, *args: Column | str) -> Column:
    return format_string(template, *args)


def append_entry(template: str, *args: Column | str) -> Column:
    """Append a formatted entry to the notes. The separator is omitted only for null notes."""
    return concat_ws(SEPARATOR, "notes", format_entry(template, *args))


def contains(substring: str) -> Column:
    """Check whether the notes contain a substring. Returns false for null notes."""
    return coalesce(F.contains("notes", lit(substring)), lit(False))


def starts_with(prefix: str) -> Column:
    """Check whether the notes start with a prefix. Returns false for null notes."""
    return coalesce(startswith("notes", lit(prefix)), lit(False))


def last_rule() -> Column:
    """Return the prefix of the last entry written by an audited rule, or 'none'."""
    prefix_pattern = "|".join(rf"\Q{prefix}\E" for prefix in AUDITED_PREFIXES)
    prefixes = transform(
        split("notes", rf"\Q{SEPARATOR}\E"),
        lambda entry: regexp_extract(entry, f"^({prefix_pattern})", 1),
    )
    return coalesce(try_element_at(array_remove(prefixes, ""), lit(-1)), lit("none"))
