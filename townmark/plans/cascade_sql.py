"""DuckDB reference queries for the matching jobs."""

from townmark.plans.common_sql import (
    COMBOS,
    COUNTY_KEY,
    FILLED_COLUMNS,
    LOOKUP_KEY,
    MATCHED_COLUMNS,
    select_changed_rows,
    filled,
    loose_key,
    norm,
    append_note,
    chain_lookup_steps,
    unique_or_null,
    same,
    strict_key,
    title_case,
    variant_key,
)
from townmark.plans.loads_sql import DOT_AUTHORITY_SUBQUERY


def strict_match_condition(alias: str) -> str:
    return f"{same(COUNTY_KEY, 'd', alias)} AND d.citynamenorm = {strict_key(f'{alias}.citynamenorm')}"


def loose_match_condition(alias: str) -> str:
    name_condition = (
        f"{loose_key(norm('d.cityname'))} = {loose_key(f'{alias}.citynamenorm')}"
    )
    return f"{same(COUNTY_KEY, 'd', alias)} AND {name_condition}"


def _build_statewide_fill(step: str, name_condition: str, note_prefix: str) -> str:
    candidate_query = f"""
        SELECT {unique_or_null("c.citycode")} AS code, min(c.county) AS source FROM lookup c
        WHERE c.citycode IS NOT NULL AND c.stateabbr = l.stateabbr AND {name_condition}"""
    return filled(step, candidate_query, append_note(f"'{note_prefix} ' || o.source"))


def _build_dot_fill(step: str, match_condition: str, note_prefix: str) -> str:
    candidate_query = f"""
        SELECT d.citycode AS code, d.cityname AS source FROM {DOT_AUTHORITY_SUBQUERY} d WHERE {match_condition}
        ORDER BY code, source LIMIT 1"""
    return filled(step, candidate_query, append_note(f"'{note_prefix} ' || o.source"))


def _build_gap_inserts(
    step: str, combos: str, match_condition: str, note_prefix: str
) -> str:
    return f"""
        FROM lookup UNION ALL BY NAME
        SELECT g.stateabbr, g.countyfipscode, g.citynamenorm, g.citynamenorm AS cityname,
               d.county, d.citycode, g.countyfipscode || d.citycode AS countycitycode,
               printf('%s (%s, %s)', {title_case("d.cityname")}, {title_case("d.county")},
                      g.stateabbr) AS citydisplayname,
               '{note_prefix} ' || d.cityname AS notes, '{step}' AS step
        FROM (FROM {combos} c ANTI JOIN lookup USING ({LOOKUP_KEY})) g JOIN {DOT_AUTHORITY_SUBQUERY} d ON {match_condition}"""


def build_strict_inserts(combos: str) -> str:
    return _build_gap_inserts(
        "add_gaps_from_dot", combos, strict_match_condition("g"), "added from DOT file:"
    )


def build_loose_inserts(combos: str) -> str:
    note_prefix = "added from DOT file (loose):"
    return _build_gap_inserts(
        "add_gaps_from_dot_loose", combos, loose_match_condition("g"), note_prefix
    )


_COUNTY_VARIANTS = filled(
    "fill_county_variants",
    f"""SELECT c.citycode AS code, c.citynamenorm AS source FROM lookup c
        WHERE code IS NOT NULL AND {same(COUNTY_KEY, "c", "l")}
          AND (replace(source, ' ', '') = replace(l.citynamenorm, ' ', '')
               OR source = replace(l.citynamenorm, 'SAINT ', 'ST ')
               OR l.citynamenorm = replace(source, 'ST ', 'SAINT '))
        ORDER BY code, source LIMIT 1""",
    "'spelling variant of ' || o.source",
)
_INHERITANCE = _build_statewide_fill(
    "inherit_statewide", "c.citynamenorm = l.citynamenorm", "inherited from"
)
_STATE_VARIANTS = _build_statewide_fill(
    "fill_state_variants",
    f"{variant_key('c.citynamenorm')} = {variant_key('l.citynamenorm')}",
    "variant match ->",
)
_STRICT_FILL = _build_dot_fill(
    "fill_from_dot", strict_match_condition("l"), "DOT match:"
)
_LOOSE_FILL = _build_dot_fill(
    "fill_from_dot_loose", loose_match_condition("l"), "DOT match (loose):"
)

DOT_STEPS = (
    _STRICT_FILL,
    build_strict_inserts(COMBOS),
    _LOOSE_FILL,
    build_loose_inserts(COMBOS),
)
STEPS = (_COUNTY_VARIANTS, _INHERITANCE, _STATE_VARIANTS, *DOT_STEPS)

APPLY_CODES = chain_lookup_steps(*STEPS, f"SELECT {MATCHED_COLUMNS}, step FROM lookup")
FILL_COUNTY_VARIANTS = chain_lookup_steps(
    _COUNTY_VARIANTS, select_changed_rows(FILLED_COLUMNS)
)
INHERIT_STATEWIDE = chain_lookup_steps(
    _INHERITANCE, select_changed_rows(FILLED_COLUMNS)
)
FILL_STATE_VARIANTS = chain_lookup_steps(
    _STATE_VARIANTS, select_changed_rows(FILLED_COLUMNS)
)
FILL_FROM_DOT = chain_lookup_steps(_STRICT_FILL, select_changed_rows(FILLED_COLUMNS))
FILL_FROM_DOT_LOOSE = chain_lookup_steps(
    _LOOSE_FILL, select_changed_rows(FILLED_COLUMNS)
)
ADD_GAPS_FROM_DOT = chain_lookup_steps(
    build_strict_inserts(COMBOS), select_changed_rows(MATCHED_COLUMNS)
)
ADD_GAPS_FROM_DOT_LOOSE = chain_lookup_steps(
    build_loose_inserts(COMBOS), select_changed_rows(MATCHED_COLUMNS)
)
