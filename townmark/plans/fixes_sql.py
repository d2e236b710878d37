"""DuckDB reference queries for the correction jobs."""

from townmark.plans.audits_sql import HOMONYM_CODES, MINTED_PAIRS
from townmark.plans.common_sql import (
    COUNTY_KEY,
    STATE_QUALIFIED_NAME,
    LOOKUP_KEY,
    NAME,
    PUBLISHED_COLUMNS,
    census_match,
    select_changed_rows,
    update_where,
    full_upper,
    norm,
    append_note,
    chain_lookup_steps,
    unique_or_null,
    same,
)
from townmark.plans.loads_sql import DOT_AUTHORITY_SUBQUERY, MUNICIPALITIES_SUBQUERY

_CODE_CHANGE_COLUMNS = f"{LOOKUP_KEY}, old_code, citycode"


def _build_recode_step(
    step: str, candidate_query: str, where: str = "true", **values: str
) -> str:
    """Build a query that recodes each lookup row ``l`` to its candidate's ``o.code``, if any."""
    source = f"lookup l LEFT JOIN LATERAL ({candidate_query}) o ON true"
    return update_where(
        step, source, f"o.code IS NOT NULL AND {where}", citycode="o.code", **values
    )


def separable_township(alias: str) -> str:
    """Select the township's base name if the census also lists a matching borough or city."""
    return f"""(
        SELECT min(basename) FILTER (municipalitytype = 'TOWNSHIP') FROM {MUNICIPALITIES_SUBQUERY} m
        WHERE {census_match(alias)} HAVING bool_or(municipalitytype IN ('BOROUGH', 'CITY')))"""


def is_township_approved(alias: str) -> str:
    return f"EXISTS (FROM manual_fixes f WHERE kind = 'township' AND {same(LOOKUP_KEY, 'f', alias)})"


IS_REJECTED = f"""EXISTS (
    FROM manual_fixes f WHERE kind = 'reject' AND {same(LOOKUP_KEY, "f", "l")} AND oldcode = l.citycode)"""
_REJECTS = f"FROM lookup l WHERE NOT {IS_REJECTED}"

_TOWNSHIPS = _build_recode_step(
    "split_townships",
    f"SELECT 'T' || l.citycode AS code, {separable_township('l')} AS base",
    f"o.base IS NOT NULL AND regexp_full_match(l.citycode, '[0-9]+') AND {is_township_approved('l')}",
    citydisplayname="printf('%s TOWNSHIP (%s, %s)', o.base, l.county, l.stateabbr)",
    notes=append_note(
        "printf('minted: township split from %s per Census', l.citycode)"
    ),
)

_RECODES = _build_recode_step(
    "reuse_existing_codes",
    f"""SELECT newcode AS code FROM manual_fixes f
        WHERE kind = 'recode' AND newcode IS NOT NULL AND {same(NAME, "f", "l")}
        ORDER BY fixid LIMIT 1""",
    "l.citycode[1] = 'L'",
)

_HOMONYMS = _build_recode_step(
    "split_homonyms",
    f"""SELECT newcode AS code, f.citydisplayname AS label FROM manual_fixes f
        WHERE kind = 'homonym' AND newcode IS NOT NULL AND {same(COUNTY_KEY, "f", "l")}
          AND if(f.citynamenorm IS NULL, oldcode = l.citycode, f.citynamenorm = l.citynamenorm)
        ORDER BY fixid LIMIT 1""",
    "l.citycode <> o.code",
    citydisplayname="coalesce(o.label, l.citydisplayname)",
    notes=append_note("'split: distinct town sharing DOT ' || l.citycode"),
)

_RENUMBERING = _build_recode_step(
    "renumber_minted_codes",
    f"""SELECT code FROM (
            SELECT *, printf('L%04d', dense_rank() OVER (ORDER BY lead, kept NULLS LAST)) AS code
            FROM (SELECT *, if(kept IS NULL, holder, min(holder) OVER (PARTITION BY kept)) AS lead
                  FROM (SELECT DISTINCT {NAME}, citycode, {STATE_QUALIFIED_NAME} AS holder,
                               CASE WHEN citycode IN {HOMONYM_CODES} THEN citycode END AS kept
                        FROM lookup WHERE citycode[1] = 'L'))) n
        WHERE {same(NAME, "n", "l")} AND n.citycode = l.citycode""",
)

MERGES = _build_recode_step(
    "merge_minted_pairs",
    f"""SELECT min(keep_code) AS code FROM {MINTED_PAIRS} g
        WHERE g.stateabbr = l.stateabbr AND list_contains(g.codes[2:], l.citycode)""",
)

UPPER_CASE_LABELS = f"""
    SELECT * REPLACE ({full_upper("citydisplayname")} AS citydisplayname) FROM lookup"""

FIXES = (_REJECTS, _TOWNSHIPS, _RECODES, _HOMONYMS)
CORRECTIONS = (*FIXES, _RENUMBERING, UPPER_CASE_LABELS)

APPLY_MANUAL_FIXES = chain_lookup_steps(
    *CORRECTIONS, f"SELECT {PUBLISHED_COLUMNS} FROM lookup"
)
DROP_REJECTED_ROWS = chain_lookup_steps(f"""
    SELECT {LOOKUP_KEY}, citycode, notes,
           (SELECT count(DISTINCT k.citycode) FROM ({_REJECTS}) k
            WHERE {same(LOOKUP_KEY, "k", "l")}) AS codes_left
    FROM lookup l WHERE {IS_REJECTED}""")
SPLIT_TOWNSHIPS = chain_lookup_steps(
    _TOWNSHIPS, select_changed_rows(f"{_CODE_CHANGE_COLUMNS}, citydisplayname, notes")
)
REUSE_EXISTING_CODES = chain_lookup_steps(
    _RECODES, select_changed_rows(f"{_CODE_CHANGE_COLUMNS}, notes")
)
SPLIT_HOMONYMS = chain_lookup_steps(
    _HOMONYMS, select_changed_rows(f"{_CODE_CHANGE_COLUMNS}, citydisplayname, notes")
)
RENUMBER_MINTED_CODES = chain_lookup_steps(
    _RENUMBERING, select_changed_rows(_CODE_CHANGE_COLUMNS)
)
MERGE_MINTED_PAIRS = chain_lookup_steps(
    MERGES, select_changed_rows(_CODE_CHANGE_COLUMNS)
)


def _classify_name_suffix(name: str) -> str:
    return f"""CASE WHEN regexp_matches({name}, ' (TOWNSHIP|TWP)$') THEN 'township'
                    WHEN regexp_matches({name}, ' (BOROUGH|BORO)$') THEN 'borough'
                    ELSE 'plain' END"""


RESOLVE_DUPLICATE_KEYS = f"""
    WITH sole AS (SELECT {LOOKUP_KEY}, {unique_or_null("citycode")} AS citycode FROM place_lookup GROUP BY {LOOKUP_KEY}),
    judged AS (
        SELECT DISTINCT {LOOKUP_KEY}, citycode,
               EXISTS (FROM {DOT_AUTHORITY_SUBQUERY} d WHERE {same(f"{COUNTY_KEY}, citycode", "d", "l")}
                       AND {_classify_name_suffix(norm("d.cityname"))} = {_classify_name_suffix("l.citynamenorm")}) AS kin,
               EXISTS (FROM sole s WHERE {same(f"{COUNTY_KEY}, citycode", "s", "l")}
                       AND s.citynamenorm <> l.citynamenorm) AS used
        FROM place_lookup l WHERE citycode IS NOT NULL)
    SELECT {LOOKUP_KEY}, ranked[1] AS kept_code,
           array_to_string(list_sort(ranked[2:]), ',') AS dropped_codes
    FROM (SELECT {LOOKUP_KEY}, list(citycode ORDER BY kin DESC, used DESC, citycode) AS ranked
          FROM judged GROUP BY ALL)
    WHERE len(ranked) > 1"""
