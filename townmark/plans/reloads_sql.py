"""DuckDB SQL equivalent of the source file reload job."""

from townmark.plans.cascade_sql import DOT_STEPS
from townmark.plans.common_sql import (
    COMBOS,
    LOOKUP_KEY,
    LAST_RULE,
    update_where,
    string_agg_distinct,
    chain_lookup_steps,
    same,
)
from townmark.plans.fixes_sql import IS_REJECTED

_IS_DOT_INSERT = f"starts_with({LAST_RULE}, 'added from DOT file')"

_WITHDRAW_DOT_CODES = update_where(
    "withdraw_dot_codes",
    f"(FROM lookup WHERE NOT {_IS_DOT_INSERT}) l",
    f"l.citycode IS NOT NULL AND starts_with({LAST_RULE}, 'DOT match')",
    citycode="NULL",
    countycitycode="NULL",
)

RELOAD_AUTHORITIES = f"""
    WITH matched AS MATERIALIZED (
        {chain_lookup_steps(_WITHDRAW_DOT_CODES, *DOT_STEPS, f"SELECT *, {IS_REJECTED} AS rejected FROM lookup l")}),
    touched AS (
        SELECT {LOOKUP_KEY} FROM place_lookup WHERE {_IS_DOT_INSERT}
        UNION SELECT {LOOKUP_KEY} FROM matched WHERE step IS NOT NULL OR rejected),
    compared AS (
        SELECT {LOOKUP_KEY},
               (SELECT {string_agg_distinct("citycode")} FROM place_lookup l WHERE {same(LOOKUP_KEY, "l", "t")})
                   AS old_codes,
               (SELECT {string_agg_distinct("citycode")} FROM matched l
                WHERE {same(LOOKUP_KEY, "l", "t")} AND NOT rejected) AS new_codes
        FROM touched t)
    SELECT compared.*,
           CASE WHEN old_codes IS NOT DISTINCT FROM new_codes THEN 'same'
                WHEN old_codes IS NULL THEN 'gained' WHEN new_codes IS NULL THEN 'lost'
                ELSE 'changed' END AS change,
           coalesce(listings, 0) AS listings
    FROM compared LEFT JOIN {COMBOS} c USING ({LOOKUP_KEY})"""
