"""Column groups and status values shared across the library.

The *lookup* maps a *key* (state, county code, normalized name) to a code. The same three values on
a listing are its *combo*. A *place* is identified by state and code, because codes are not unique
across states. The county is used to look up the code but is not part of the place key.
"""

LOOKUP_KEY = ["stateabbr", "countyfipscode", "citynamenorm"]
COUNTY_KEY = ["stateabbr", "countyfipscode"]
NAME = ["stateabbr", "citynamenorm"]
PLACE_KEY = ["stateabbr", "citycode"]

# Columns of a released or backed-up lookup. The working lookup has two more columns.
PUBLISHED_COLUMNS = [
    *LOOKUP_KEY,
    "cityname",
    "county",
    "citycode",
    "citydisplayname",
    "notes",
]

# Columns of the working lookup that the matching jobs output.
MATCHED_COLUMNS = [
    *LOOKUP_KEY,
    "cityname",
    "county",
    "citycode",
    "countycitycode",
    "citydisplayname",
    "notes",
]

# Output columns for jobs that fill in missing codes.
FILLED_COLUMNS = [*LOOKUP_KEY, "citycode", "countycitycode", "notes"]

# Match status of a listing against the lookup.
CODED = "coded"
UNCODED = "uncoded"
AMBIGUOUS = "ambiguous"
GAP = "gap"
OUT_OF_SCOPE = "out_of_scope"


class IntegrityError(RuntimeError):
    """Raised when a table fails a required integrity check and is not committed."""
