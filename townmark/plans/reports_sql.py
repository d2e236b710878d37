"""DuckDB SQL equivalents of the profiling and coverage jobs."""

import string

from townmark.plans.common_sql import (
    COMBOS,
    COUNTY_KEY,
    LOOKUP_KEY,
    LAST_RULE,
    NAME,
    PLACE_KEY,
    RESOLVED_COMBOS,
    SCOPE_OUTCOME,
    ENRICHED_LISTINGS,
    abbreviate,
    census_key,
    loose_key,
    norm,
    same,
    strict_key,
    total,
    strip_suffix,
    variant_key,
    with_combo,
)
from townmark.plans.loads_sql import DOT_AUTHORITY_SUBQUERY

LISTING_COMBOS = f"SELECT * FROM {COMBOS}"

LISTING_SCOPE_AUDIT = f"""
    SELECT listingsourcebusinesspartner AS partner, {SCOPE_OUTCOME} AS outcome, count(*) AS listings
    FROM listings GROUP BY ALL"""

NAME_MATCH_KEYS = f"""
    SELECT *, {strict_key("norm")} AS strict_key, {variant_key("norm")} AS variant_key,
           {loose_key("norm")} AS loose_key, {census_key("norm")} AS census_key
    FROM (SELECT postalcity, count(*) AS listings, {norm("postalcity")} AS norm
          FROM listings WHERE postalcity IS NOT NULL GROUP BY postalcity)"""

COUNTY_NAME_RECONCILE = f"""
    WITH found AS (
        SELECT t.stateorprovince, t.county, count(c.county) AS matches,
               CASE WHEN matches = 1 THEN min(c.countyfipscode) END AS code
        FROM (SELECT DISTINCT stateorprovince, county FROM listings) t
        LEFT JOIN counties c ON c.stateabbr = t.stateorprovince
             AND {abbreviate(norm("c.county"))} = {abbreviate(norm("t.county"))}
        GROUP BY t.stateorprovince, t.county)
    SELECT stateorprovince AS stateabbr, county, matches, code AS countyfipscode,
           count(*) AS listings, count(*) FILTER (l.countyfipscode IS NULL) AS missing_code,
           count(*) FILTER (l.countyfipscode <> code) AS other_code
    FROM listings l JOIN found USING (stateorprovince, county) GROUP BY ALL"""

_COVERAGE_METRICS = """
    count(in_scope) AS listings, count(citycode) AS coded_listings,
    100 * count(citycode) / nullif(count(in_scope), 0) AS coverage_pct"""

COVERAGE_SUMMARY = f"""
    SELECT if(grouping(stateabbr) = 1, 'all', 'state') AS level, stateabbr, {_COVERAGE_METRICS}
    FROM {ENRICHED_LISTINGS} WHERE in_scope GROUP BY ROLLUP (stateabbr)"""

COUNTY_COVERAGE = f"""
    SELECT *, listings > 0 AND dot_names > 0 AND lookup_names = 0 AS missed_wholesale
    FROM (
        SELECT c.*,
               (SELECT count(DISTINCT citynamenorm) FROM place_lookup l
                WHERE {same(COUNTY_KEY, "l", "c")}) AS lookup_names,
               (SELECT count(DISTINCT citynamenorm) FROM {DOT_AUTHORITY_SUBQUERY} d
                WHERE {same(COUNTY_KEY, "d", "c")}) AS dot_names
        FROM (SELECT countyfipscode, stateabbr, {_COVERAGE_METRICS}
              FROM counties LEFT JOIN (FROM {ENRICHED_LISTINGS} WHERE in_scope) s USING ({COUNTY_KEY})
              GROUP BY ALL) c)"""

CODE_PROVENANCE = f"""
    WITH origins AS (
        SELECT {LOOKUP_KEY}, count(*) AS lookup_rows,
               CASE WHEN citycode IS NULL THEN 'uncoded' WHEN citycode[1] = 'L' THEN 'minted'
                    WHEN citycode[1] = 'T' THEN 'township' ELSE 'dot' END AS code_class,
               {LAST_RULE} AS rule
        FROM place_lookup GROUP BY ALL)
    SELECT code_class, rule, {total("lookup_rows")} AS lookup_rows, {total("listings")} AS listings
    FROM origins LEFT JOIN {COMBOS} c USING ({LOOKUP_KEY}) GROUP BY ALL"""

LOCAL_CODE_REGISTER = f"""
    SELECT p.*, (SELECT count(*) FROM {ENRICHED_LISTINGS} s WHERE {same(PLACE_KEY, "s", "p")}) AS listings
    FROM (SELECT {PLACE_KEY}, if(citycode[1] = 'L', 'minted', 'township') AS code_class,
                 min(citynamenorm) AS citynamenorm, count(DISTINCT countyfipscode) AS counties
          FROM place_lookup WHERE citycode[1] IN ('L', 'T') GROUP BY ALL) p"""

STATEWIDE_NAME_CODES = f"""
    SELECT {NAME}, min(citycode) AS citycode, min(county) AS county FROM place_lookup l
    WHERE l.citycode IS NOT NULL GROUP BY {NAME} HAVING count(DISTINCT l.citycode) = 1"""

UNRESOLVED_BREAKDOWN = f"""
    SELECT status, ruling, count(*) AS combos, {total("n")} AS listings,
           100 * sum(n) / (SELECT sum(listings) FROM {COMBOS}) AS pct
    FROM (SELECT status, listings AS n,
                 coalesce((SELECT ruling FROM name_rulings r WHERE {same(NAME, "r", "c")}
                           ORDER BY decidedon DESC NULLS LAST, ruling LIMIT 1),
                          'unreviewed') AS ruling
          FROM {RESOLVED_COMBOS} c WHERE status <> 'coded')
    GROUP BY status, ruling"""

_NORMALIZATION_RULES = (
    f".trim(' ').translate('{string.ascii_lowercase}', '{string.ascii_uppercase}')",
    ".regexp_replace('[^A-Z ]', '', 'g')",
    ".regexp_replace(' +', ' ', 'g')",
    ".replace('SAINT ', 'ST ')",
    ".replace('MOUNT ', 'MT ')",
    strip_suffix(""),
    ".regexp_replace('HEIGHTS|HGTS', 'HTS', 'g')",
    ".replace(' ', '')",
)


def _match_count_after_rule_sql(rule_no: int) -> str:
    rules = "".join(_NORMALIZATION_RULES[:rule_no])
    return f"""
        SELECT {rule_no} AS rule_no, count(*) AS matched_listings FROM {with_combo("listings")} s
        SEMI JOIN {DOT_AUTHORITY_SUBQUERY} d
            ON {same(COUNTY_KEY, "d", "s")} AND (d.cityname){rules} = (s.postalcity){rules}
        WHERE in_scope"""


NORMALIZATION_RULE_YIELD = f"""
    SELECT *, matched_listings - lag(matched_listings, 1, 0) OVER (ORDER BY rule_no) AS gain
    FROM ({" UNION ALL ".join(map(_match_count_after_rule_sql, range(len(_NORMALIZATION_RULES) + 1)))})"""
