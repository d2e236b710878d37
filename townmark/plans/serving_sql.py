"""DuckDB SQL equivalents of the dashboard jobs."""

from townmark.plans.common_sql import (
    CODED_LISTINGS,
    LOOKUP_KEY,
    LATEST_SNAPSHOT,
    NAME,
    PLACE_KEY,
    RESOLVED_COMBOS,
    ENRICHED_LISTINGS,
    norm,
    count_resolved_combos,
    same,
    stamped,
    strict_key,
    title_case,
    total,
)
from townmark.plans.loads_sql import DOT_AUTHORITY_SUBQUERY

STAMP_LISTINGS = (
    f"SELECT listingid, stateabbr, status, citycode FROM {ENRICHED_LISTINGS}"
)

CURRENT_LISTINGS = """(
    FROM (FROM listings UNION ALL BY NAME FROM listing_updates)
    QUALIFY row_number() OVER (
        PARTITION BY listingid ORDER BY modifiedat DESC NULLS LAST, updateid DESC NULLS LAST
    ) = 1)"""

MERGE_LISTING_UPDATES = f"""
    SELECT listingid, stateabbr, status, citycode, modifiedat,
           CASE WHEN listingid NOT IN (SELECT listingid FROM listings) THEN 'inserted'
                WHEN updateid IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
    FROM {stamped(CURRENT_LISTINGS, "place_lookup")}"""

RESTAMP_CHANGED_LISTINGS = f"""
    SELECT listingid, n.stateabbr, o.citycode AS old_code, n.citycode AS new_code,
           CASE WHEN old_code IS NULL THEN 'gained' WHEN new_code IS NULL THEN 'lost'
                ELSE 'moved' END AS change
    FROM {stamped("listings", LATEST_SNAPSHOT)} o JOIN {ENRICHED_LISTINGS} n USING (listingid)
    WHERE old_code IS DISTINCT FROM new_code"""


def _dropdown_entries_sql(combos: str) -> str:
    return f"""(
        WITH leads AS (
            SELECT DISTINCT ON ({PLACE_KEY})
                   {PLACE_KEY}, citynamenorm, {title_case("trim(citynamenorm, ' ')")} AS name, county
            FROM place_lookup LEFT JOIN {combos} r USING ({LOOKUP_KEY}, citycode)
            WHERE citycode IS NOT NULL
            ORDER BY coalesce(listings, 0) DESC, citynamenorm, countyfipscode, county)
        SELECT {PLACE_KEY}, citynamenorm, name,
               if(count(*) OVER (PARTITION BY stateabbr, name) > 1,
                  name || ' (' || {title_case("county")} || ' Co.)', name)
               || ', ' || stateabbr AS label,
               (SELECT {total("listings")} FROM {combos} r WHERE {same(PLACE_KEY, "r", "p")})
                   AS listings
        FROM leads p)"""


PLACE_DROPDOWN = f"SELECT {PLACE_KEY}, name, label, listings FROM {_dropdown_entries_sql(RESOLVED_COMBOS)}"

_NORMALIZE_HEIGHTS = ".regexp_replace('HEIGHTS|HGTS', 'HTS', 'g')"

AUDIT_DROPDOWN = f"""
    WITH entries AS MATERIALIZED {_dropdown_entries_sql(RESOLVED_COMBOS)},
    findings AS (
        SELECT *, 'same_label' AS finding FROM entries
        QUALIFY count(*) OVER (PARTITION BY label) > 1
        UNION ALL SELECT *, 'unofficial_name' FROM entries e
        WHERE (SELECT list(d.citynamenorm{_NORMALIZE_HEIGHTS}) FROM {DOT_AUTHORITY_SUBQUERY} d
               WHERE {same(PLACE_KEY, "d", "e")}
              ).list_contains({strict_key("e.citynamenorm")}{_NORMALIZE_HEIGHTS}) IS false
        UNION ALL SELECT *, 'ruled_out' FROM entries e
        WHERE (SELECT ruling FROM name_rulings r WHERE {same(NAME, "r", "e")}
               ORDER BY decidedon DESC NULLS LAST, ruling LIMIT 1)
              IN ('misspelling', 'wrong_state', 'county_as_city', 'neighborhood', 'not_a_place'))
    SELECT {PLACE_KEY}, finding, label, listings,
           (SELECT count(DISTINCT pickid) FROM dropdown_picks p WHERE {same(PLACE_KEY, "p", "f")})
               AS picks
    FROM findings f"""

REFRESH_DASHBOARD = f"""
    WITH served AS MATERIALIZED {stamped(CURRENT_LISTINGS, "place_lookup")}
    SELECT {PLACE_KEY}, label, listings, count(DISTINCT countyfipscode) AS counties,
           count(updateid) AS updated_listings, count(*) FILTER (listprice > 0) AS priced_listings,
           median(listprice::DOUBLE) FILTER (listprice > 0) AS median_price
    FROM {_dropdown_entries_sql(count_resolved_combos("served"))} e LEFT JOIN served USING ({PLACE_KEY}) GROUP BY ALL"""

DROPDOWN_TYPEAHEAD = f"""
    SELECT prefix,
           (row_number() OVER (PARTITION BY prefix ORDER BY listings DESC, {PLACE_KEY}))::INTEGER
               AS position, {PLACE_KEY}, label
    FROM (SELECT DISTINCT trim({norm("typedtext")}, ' ') AS prefix FROM dropdown_picks) t
    JOIN ({PLACE_DROPDOWN}) d ON prefix <> '' AND starts_with(upper(name), prefix)
    QUALIFY position <= 10"""

LISTINGS_FOR_PLACES = f"""
    SELECT listingid, {PLACE_KEY}, countyfipscode, postalcity, picks FROM {CODED_LISTINGS} s
    JOIN (SELECT {PLACE_KEY}, count(DISTINCT pickid) AS picks FROM dropdown_picks GROUP BY ALL) p
    USING ({PLACE_KEY})"""

PLACE_TOTALS = f"""
    SELECT {PLACE_KEY}, count(*) AS listings, count(DISTINCT countyfipscode) AS counties,
           count(DISTINCT citynamenorm) AS spellings
    FROM {CODED_LISTINGS} GROUP BY ALL"""

PLACE_BY_COUNTY = f"""
    SELECT {PLACE_KEY}, countyfipscode, county, listings,
           (sum(listings) OVER (PARTITION BY {PLACE_KEY}))::BIGINT AS place_listings,
           listings / place_listings AS share
    FROM (SELECT {PLACE_KEY}, countyfipscode, count(*) AS listings FROM {CODED_LISTINGS} GROUP BY ALL) p
    LEFT JOIN (SELECT countyfipscode, county FROM counties) c USING (countyfipscode)"""

PLACE_MARKET_SUMMARY = f"""
    SELECT {PLACE_KEY}, date_trunc('month', listdate)::DATE AS month, count(*) AS listings,
           count(*) FILTER (listprice > 0) AS priced_listings,
           median(listprice::DOUBLE) FILTER (listprice > 0) AS median_price
    FROM {CODED_LISTINGS} WHERE listdate IS NOT NULL GROUP BY ALL"""
