"""DuckDB SQL equivalents of the minting, alias and undo jobs."""

from townmark.plans.common_sql import (
    COMBOS,
    COUNTY_KEY,
    FILLED_COLUMNS,
    LOOKUP_KEY,
    LAST_RULE,
    MINTED_NUMBER,
    NAME,
    PLACE_KEY,
    PUBLISHED_COLUMNS,
    ENRICHED_LISTINGS,
    select_changed_rows,
    update_where,
    filled,
    loose_key,
    append_note,
    chain_lookup_steps,
    unique_or_null,
    same,
    stamped,
    are_adjacent,
)

_APPROVED_FOR_MINTING = f"""(
    FROM lookup SEMI JOIN (FROM name_rulings WHERE ruling = 'mint') r USING ({NAME})
    WHERE citycode IS NULL)"""


def _new_codes_sql(source: str, used_codes: str) -> str:
    high_water_mark = f"(SELECT coalesce(max({MINTED_NUMBER}), 0) FROM {used_codes})"
    return f"""(
        SELECT DISTINCT {NAME},
               printf('L%04d', {high_water_mark} + dense_rank() OVER (ORDER BY {NAME})) AS code
        FROM {source})"""


MINT_STEP = filled(
    "mint_local_codes",
    f"SELECT code FROM {_new_codes_sql(_APPROVED_FOR_MINTING, 'lookup')} n WHERE {same(NAME, 'n', 'l')}",
    append_note("'minted: real community, not in DOT'"),
)
MINT_LOCAL_CODES = chain_lookup_steps(MINT_STEP, select_changed_rows(FILLED_COLUMNS))

ALL_USED_CODES = (
    "SELECT citycode FROM place_lookup UNION SELECT citycode FROM lookup_snapshots"
)


def _mint_decisions_sql(used_codes: str) -> str:
    return f"""
        WITH waiting AS (
            SELECT l.*, near.* FROM {_APPROVED_FOR_MINTING} l, LATERAL (
                SELECT count(DISTINCT c.citycode) AS codes, min(c.citycode) AS near_code
                FROM lookup c
                WHERE {same(NAME, "c", "l")} AND (c.countyfipscode = l.countyfipscode
                       OR {are_adjacent("c.countyfipscode", "l.countyfipscode")})) near)
        SELECT {LOOKUP_KEY},
               CASE codes WHEN 0 THEN 'minted' WHEN 1 THEN 'reused' ELSE 'ambiguous' END AS action,
               CASE codes WHEN 0 THEN code WHEN 1 THEN near_code END AS citycode
        FROM waiting
        LEFT JOIN {_new_codes_sql("waiting WHERE codes = 0", f"({used_codes})")} n USING ({NAME})"""


def incremental_mint_sql(used_codes: str) -> str:
    note = """if(o.action = 'minted', 'minted: real community, not in DOT',
                 'reused the name''s code from its own or a touching county')"""
    candidate_sql = f"""SELECT DISTINCT action, citycode AS code FROM ({_mint_decisions_sql(used_codes)}) m
                WHERE {same(LOOKUP_KEY, "m", "l")}"""
    return filled("mint_incremental", candidate_sql, append_note(note))


MINT_INCREMENTAL = chain_lookup_steps(_mint_decisions_sql(ALL_USED_CODES))

# Select the code of the coded rows ``c`` if it is unique, and their first row as a template.
_UNIQUE_CODE_MATCH = f"""
    SELECT {unique_or_null("c.citycode")} AS code,
           first({{'name': c.citynamenorm, 'county': c.county, 'label': c.citydisplayname}}
                 ORDER BY c.citynamenorm, c.county, c.citydisplayname NULLS FIRST) AS model
    FROM lookup c WHERE c.citycode IS NOT NULL"""


def _alias_rows_sql(
    step: str, candidate_sql: str, county: str, note_prefix: str
) -> str:
    return f"""
        SELECT {LOOKUP_KEY}, citynamenorm AS cityname, {county} AS county, o.code AS citycode,
               o.model.label AS citydisplayname, '{note_prefix} ' || o.model.name AS notes,
               '{step}' AS step
        FROM (FROM {COMBOS} g ANTI JOIN lookup USING ({LOOKUP_KEY})) l, LATERAL ({candidate_sql}) o
        WHERE o.code IS NOT NULL"""


_LOOSE_KEY_MATCH = f"""{_UNIQUE_CODE_MATCH} AND {same(COUNTY_KEY, "c", "l")}
    AND {loose_key("c.citynamenorm")} = nullif({loose_key("l.citynamenorm")}, '')"""
FOLD_ALIASES_STEP = f"""
    FROM lookup UNION ALL BY NAME
    {_alias_rows_sql("add_fold_aliases", _LOOSE_KEY_MATCH, "o.model.county", "folded alias of")}"""
ADD_FOLD_ALIASES = chain_lookup_steps(
    FOLD_ALIASES_STEP, select_changed_rows(f"{LOOKUP_KEY}, cityname, citycode, notes")
)

_ALIAS_TARGET_MATCH = f"""{_UNIQUE_CODE_MATCH} AND c.stateabbr = l.stateabbr AND c.citynamenorm IN (
    SELECT targetname FROM name_rulings r WHERE ruling = 'alias' AND {same(NAME, "r", "l")})"""
_ALIAS_COUNTY = f"""
    coalesce((SELECT min(c.county) FROM lookup c WHERE {same(COUNTY_KEY, "c", "l")}), o.model.county)"""
NAME_ALIASES_STEP = f"""
    {filled("filled", _ALIAS_TARGET_MATCH, append_note("'alias of ' || o.model.name"))}
    UNION ALL BY NAME {_alias_rows_sql("added", _ALIAS_TARGET_MATCH, _ALIAS_COUNTY, "alias of")}"""
APPLY_NAME_ALIASES = chain_lookup_steps(
    NAME_ALIASES_STEP,
    select_changed_rows(f"{LOOKUP_KEY}, citycode, step AS action, notes"),
)

ALIAS_CHAIN_RESOLUTION = f"""
    WITH RECURSIVE
    links AS (SELECT DISTINCT {NAME}, targetname FROM name_rulings
              WHERE ruling = 'alias' AND targetname IS NOT NULL),
    held AS (SELECT DISTINCT stateabbr, citynamenorm AS reached, citycode FROM place_lookup
             WHERE citycode IS NOT NULL),
    walks AS (
        SELECT {NAME}, targetname AS reached, [targetname] AS trail FROM links
        UNION ALL
        SELECT w.stateabbr, w.citynamenorm, k.targetname, list_append(trail, k.targetname)
        FROM (FROM walks ANTI JOIN held USING (stateabbr, reached)) w
        JOIN links k ON k.stateabbr = w.stateabbr AND k.citynamenorm = w.reached
        WHERE NOT list_contains(trail, k.targetname))
    SELECT {NAME}, count(DISTINCT citycode) AS codes, {unique_or_null("citycode")} AS citycode,
           (min(len(trail)) FILTER (citycode IS NOT NULL))::INTEGER AS hops,
           bool_or(reached = citynamenorm) AS circular
    FROM walks LEFT JOIN held USING (stateabbr, reached) GROUP BY {NAME}"""


def _undo_inserts_sql(note_prefix: str) -> str:
    return f"SELECT {PUBLISHED_COLUMNS} FROM place_lookup WHERE starts_with(notes, '{note_prefix}') IS NOT true"


def _undo_assignments_sql(note_prefix: str) -> str:
    has_note = f"contains(l.notes, '{note_prefix}')"
    return update_where(
        "undo", "lookup l", has_note, citycode="NULL", countycitycode="NULL"
    )


_SELECT_UNDONE_ROWS = f"SELECT {FILLED_COLUMNS}, old_code AS undone_code FROM lookup"

UNDO_DOT_INSERTS = _undo_inserts_sql("added from DOT file")
UNDO_LOOSE_DOT_INSERTS = _undo_inserts_sql("added from DOT file (loose):")
UNDO_MINTS = chain_lookup_steps(
    _undo_assignments_sql("minted: real community"), _SELECT_UNDONE_ROWS
)
UNDO_DOT_MATCHES = chain_lookup_steps(
    _undo_assignments_sql("DOT match"), _SELECT_UNDONE_ROWS
)
UNDO_INHERITANCE = chain_lookup_steps(
    _undo_assignments_sql("inherited from"),
    f"""SELECT p.*,
               (SELECT count(*) FROM {ENRICHED_LISTINGS} s WHERE {same(PLACE_KEY, "s", "p")}) AS listings_before,
               (SELECT count(*) FROM {stamped("listings", "lookup")} s
                WHERE {same(PLACE_KEY, "s", "p")}) AS listings_after
        FROM (SELECT stateabbr, old_code AS citycode, count(*) AS undone_rows FROM lookup
              WHERE old_code IS NOT NULL GROUP BY stateabbr, old_code) p""",
)

UNDO_SPELLING_VARIANTS = f"""
    SELECT {LOOKUP_KEY},
           CASE {LAST_RULE} WHEN 'spelling variant of' THEN 'fill_county_variants'
                WHEN 'variant match' THEN 'fill_state_variants' END AS step,
           citycode AS undone_code, notes, coalesce(listings, 0) AS listings
    FROM place_lookup LEFT JOIN {COMBOS} c USING ({LOOKUP_KEY})
    WHERE citycode IS NOT NULL AND step IS NOT NULL"""
