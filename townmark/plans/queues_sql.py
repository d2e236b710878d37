"""DuckDB SQL equivalents of the worklist jobs."""

from townmark.plans.cascade_sql import (
    STEPS,
    loose_match_condition,
    strict_match_condition,
)
from townmark.plans.common_sql import (
    ADJACENT_COUNTIES,
    COMBOS,
    COUNTY_KEY,
    GAPS,
    LOOKUP_KEY,
    NAME,
    PLACE_KEY,
    RESOLVED_COMBOS,
    abbreviate,
    string_agg_distinct,
    norm,
    chain_lookup_steps,
    same,
    total,
)
from townmark.plans.fixes_sql import separable_township, is_township_approved
from townmark.plans.loads_sql import DOT_AUTHORITY_SUBQUERY, RESEARCH_FILE_SUBQUERY

GAP_WORKLIST = (
    f"SELECT *, rank() OVER (ORDER BY listings DESC) AS volume_rank FROM {GAPS}"
)

COVERABLE_GAPS = f"""
    SELECT g.*, count(DISTINCT d.citycode) AS dot_codes, min(d.citycode) AS dot_citycode
    FROM (FROM {COMBOS} c ANTI JOIN {RESEARCH_FILE_SUBQUERY} r USING ({LOOKUP_KEY})) g
    JOIN {DOT_AUTHORITY_SUBQUERY} d ON {strict_match_condition("g")} GROUP BY ALL"""

LOOKUP_MISSES_REPORT = f"""
    SELECT DISTINCT r.stateabbr, r.county, r.countyfipscode, r.cityname AS their_cityname,
           d.cityname AS dot_cityname, d.citycode AS dot_citycode, r.notes AS their_note
    FROM {RESEARCH_FILE_SUBQUERY} r JOIN {DOT_AUTHORITY_SUBQUERY} d ON {loose_match_condition("r")} WHERE r.citycode IS NULL"""

CROSSCOUNTYFLAG_PROFILE = f"""
    SELECT crosscountyflag, count(*) AS lookup_rows, count(*) - count(citycode) AS uncoded_rows,
           count(citycode) FILTER (crosscountyflag = span::VARCHAR) AS agreeing_rows
    FROM (SELECT *, count(DISTINCT countyfipscode) OVER (PARTITION BY {PLACE_KEY}) AS span
          FROM {RESEARCH_FILE_SUBQUERY})
    GROUP BY ALL"""

DOT_DUPLICATE_PLACES = f"""
    SELECT d.*, (SELECT {total("listings")} FROM {COMBOS} c WHERE {strict_match_condition("c")}) AS listings
    FROM (SELECT {LOOKUP_KEY}, {string_agg_distinct("citycode")} AS codes, count(DISTINCT cityname) AS spellings
          FROM {DOT_AUTHORITY_SUBQUERY} GROUP BY ALL HAVING count(DISTINCT citycode) > 1) d"""

AMBIGUOUS_STATE_NAMES = f"""
    SELECT n.*, (SELECT {total("listings", "status <> 'coded'")} FROM {RESOLVED_COMBOS} r
                 WHERE {same(NAME, "r", "n")}) AS waiting_listings
    FROM (SELECT {NAME}, count(DISTINCT citycode) AS codes,
                 count(DISTINCT countyfipscode) FILTER (citycode IS NOT NULL) AS coded_counties,
                 count(*) - count(citycode) AS uncoded_rows
          FROM place_lookup GROUP BY ALL HAVING codes > 1) n"""

_IS_TOWNSHIP = "regexp_matches(citynamenorm, ' (TOWNSHIP|TWP)$')"
TOWNSHIP_SPLIT_WORKLIST = f"""
    SELECT DISTINCT {LOOKUP_KEY}, citycode, coalesce(listings, 0) AS listings,
           {is_township_approved("l")} AS approved
    FROM place_lookup l LEFT JOIN {COMBOS} c USING ({LOOKUP_KEY})
    WHERE {_IS_TOWNSHIP} AND regexp_full_match(citycode, '[0-9]+')
      AND {separable_township("l")} IS NOT NULL
      AND EXISTS (FROM place_lookup p
                  WHERE {same(f"{COUNTY_KEY}, citycode", "p", "l")} AND NOT {_IS_TOWNSHIP})"""

MINT_CANDIDATES = chain_lookup_steps(
    *STEPS,
    f"""SELECT n.*, (SELECT count(DISTINCT citycode) FROM lookup l
                     WHERE {same(NAME, "l", "n")}) AS codes_in_state
        FROM (SELECT {NAME}, count(*) AS counties, {total("listings")} AS listings
              FROM (SELECT DISTINCT {LOOKUP_KEY} FROM lookup WHERE citycode IS NULL) k
              LEFT JOIN {COMBOS} c USING ({LOOKUP_KEY}) GROUP BY ALL) n
        ANTI JOIN name_rulings USING ({NAME})""",
)

_UNRESOLVED = f"(SELECT {LOOKUP_KEY}, listings FROM {RESOLVED_COMBOS} WHERE status IN ('gap', 'uncoded'))"
_CODED_NAMES = f"""(
    SELECT DISTINCT {COUNTY_KEY}, citynamenorm AS known FROM place_lookup WHERE citycode IS NOT NULL)"""

UNRESOLVED_TRIAGE = f"""
    SELECT {LOOKUP_KEY}, listings,
           CASE WHEN citynamenorm IN ('', ' ') THEN 'no_letters'
                WHEN {abbreviate("(citynamenorm)")} = county_name THEN 'county_as_city'
                WHEN in_state THEN 'other_county' WHEN here OR next_door THEN 'wrong_state'
                WHEN nearest IS NOT NULL THEN 'misspelling' ELSE 'unexplained' END AS cause,
           CASE WHEN cause = 'misspelling' THEN nearest END AS nearest_name
    FROM (
        SELECT u.*,
               (SELECT {abbreviate(norm("c.county"))} FROM counties c
                WHERE c.countyfipscode = u.countyfipscode) AS county_name,
               EXISTS (FROM {_CODED_NAMES} k
                       WHERE known = u.citynamenorm AND k.stateabbr = u.stateabbr) AS in_state,
               EXISTS (FROM {_CODED_NAMES} k WHERE known = u.citynamenorm
                       AND k.countyfipscode = u.countyfipscode) AS here,
               EXISTS (FROM {_CODED_NAMES} k JOIN {ADJACENT_COUNTIES} t ON t.here = k.countyfipscode
                       WHERE known = u.citynamenorm AND t.there = u.countyfipscode) AS next_door,
               (SELECT min(known) FROM {_CODED_NAMES} k
                WHERE {same(COUNTY_KEY, "k", "u")}
                  AND levenshtein(known, u.citynamenorm) = 1) AS nearest
        FROM {_UNRESOLVED} u)"""

ALIAS_CANDIDATES = f"""
    WITH pairs AS (
        SELECT *, regexp_extract_all(citynamenorm, '[^ ]+') AS short,
               regexp_extract_all(known, '[^ ]+') AS long
        FROM {_UNRESOLVED} u JOIN {_CODED_NAMES} k USING ({COUNTY_KEY})),
    compounds AS (
        SELECT DISTINCT {LOOKUP_KEY}, unnest([p.known, k.known]) AS targetname,
               'compound' AS kind, listings
        FROM (FROM pairs WHERE starts_with(citynamenorm, known)) p JOIN {_CODED_NAMES} k USING ({COUNTY_KEY})
        WHERE citynamenorm = p.known || ' ' || k.known)
    FROM compounds UNION ALL
    SELECT {LOOKUP_KEY}, known, 'abbreviation', listings FROM pairs ANTI JOIN compounds USING ({LOOKUP_KEY})
    WHERE length(replace(citynamenorm, ' ', '')) BETWEEN 5 AND length(replace(known, ' ', '')) - 1
      AND len(short) = len(long)
      AND list_bool_and([starts_with(w[2], w[1]) FOR w IN list_zip(short, long)])"""


def _trigrams_sql(column: str) -> str:
    return f"unnest([('^^' || {column} || '$')[i : i + 2] FOR i IN range(1, length({column}) + 2)])"


JUNK_NAME_SCORES = f"""
    WITH seen AS (
        SELECT {_trigrams_sql("name")} AS triple
        FROM (SELECT DISTINCT {norm("cityname")} AS name FROM {DOT_AUTHORITY_SUBQUERY}))
    SELECT citynamenorm, listings,
           avg(-ln((coalesce(t, 0) + 1) / (coalesce(c, 0) + 28))) AS junk_score
    FROM (SELECT *, {_trigrams_sql("citynamenorm")} AS triple
          FROM (SELECT citynamenorm, {total("listings")} AS listings FROM {GAPS} GROUP BY ALL)) n
    LEFT JOIN (SELECT triple, count(*) AS t FROM seen GROUP BY ALL) a USING (triple)
    LEFT JOIN (SELECT triple[:2] AS context, count(*) AS c FROM seen GROUP BY ALL) b
        ON context = n.triple[:2]
    GROUP BY ALL"""
