"""DuckDB SQL equivalents of the load jobs."""

from townmark.plans.common_sql import (
    MATCHED_COLUMNS,
    abbreviate,
    full_upper,
    norm,
    strict_key,
)

RESEARCH_FILE_LOAD = f"""
    SELECT DISTINCT {MATCHED_COLUMNS}, crosscountyflag
    FROM (
        SELECT * REPLACE (fips AS countyfipscode, code AS citycode, fips || code AS countycitycode)
        FROM (
            SELECT r.*, {norm("r.cityname")} AS citynamenorm,
                   CASE WHEN regexp_full_match(citycode, '[0-9]{{4,}}') THEN citycode END AS code,
                   CASE WHEN regexp_full_match(r.countyfipscode, '[0-9]{{5}}') THEN r.countyfipscode
                        ELSE (SELECT min(c.countyfipscode) FROM counties c
                              WHERE c.stateabbr = r.stateabbr
                                AND {abbreviate(norm("c.county"))}
                                  = {abbreviate(norm("r.county"))}
                              HAVING count(*) = 1) END AS fips
            FROM research_places r))
    WHERE regexp_full_match(stateabbr, '[A-Z]{{2}}') AND county IS NOT NULL
      AND countyfipscode IS NOT NULL AND regexp_matches(citynamenorm, '[A-Z]')"""

DOT_FILE_LOAD = f"""
    SELECT DISTINCT stateabbr, countyfipscode, county, cityname, citycode,
           {strict_key(norm("cityname"))} AS citynamenorm
    FROM dot_places
    WHERE stateabbr IS NOT NULL AND countyfipscode IS NOT NULL AND county IS NOT NULL
      AND regexp_full_match(citycode, '[0-9]{{4,}}') AND regexp_matches(citynamenorm, '[A-Z]')"""

CENSUS_LOAD = f"""
    SELECT DISTINCT stateabbr, countyfipscode, name AS municipalityname,
           replace({full_upper("array_to_string(words[:-2], ' ')")}, '-', ' ') AS basename,
           upper(words[-1]) AS municipalitytype, sourcevintage
    FROM (SELECT *, trim(municipalityname, ' ') AS name, string_split(name, ' ') AS words
          FROM census_subdivisions)
    WHERE stateabbr IS NOT NULL AND countyfipscode IS NOT NULL AND len(words) > 1
      AND municipalitytype IN ('TOWNSHIP', 'BOROUGH', 'CITY', 'TOWN', 'VILLAGE')"""

RESEARCH_FILE_SUBQUERY = f"({RESEARCH_FILE_LOAD})"
DOT_AUTHORITY_SUBQUERY = f"({DOT_FILE_LOAD})"
MUNICIPALITIES_SUBQUERY = f"({CENSUS_LOAD})"

DUAL_MUNICIPALITIES = f"""
    SELECT stateabbr, countyfipscode, basename, array_to_string(list_sort(kinds), ' + ') AS types
    FROM (SELECT stateabbr, countyfipscode, basename, list(municipalitytype) AS kinds
          FROM {MUNICIPALITIES_SUBQUERY} GROUP BY ALL)
    WHERE list_unique(kinds) > 1"""
