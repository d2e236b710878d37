"""DuckDB SQL reference implementations of the audit jobs."""

from townmark.plans.cascade_sql import strict_match_condition
from townmark.plans.common_sql import (
    ADJACENT_COUNTIES,
    CODED_LISTINGS,
    COMBOS,
    COUNTY_KEY,
    STATE_QUALIFIED_NAME,
    LOOKUP_KEY,
    MINTED_NUMBER,
    NAME,
    PLACE_KEY,
    census_key,
    census_match,
    string_agg_distinct,
    loose_key,
    chain_lookup_steps,
    same,
    are_adjacent,
)
from townmark.plans.loads_sql import (
    DOT_AUTHORITY_SUBQUERY,
    RESEARCH_FILE_SUBQUERY,
    DUAL_MUNICIPALITIES,
    MUNICIPALITIES_SUBQUERY,
)

HOMONYM_CODES = (
    "(SELECT newcode FROM manual_fixes WHERE kind = 'homonym' AND newcode IS NOT NULL)"
)

DUPLICATE_LOOKUP_KEYS = f"""
    SELECT {LOOKUP_KEY}, count(*) AS lookup_rows, count(DISTINCT citycode) AS codes,
           coalesce(min(listings), 0) * (count(*) - 1) AS extra_listings
    FROM place_lookup LEFT JOIN {COMBOS} c USING ({LOOKUP_KEY}) GROUP BY {LOOKUP_KEY} HAVING lookup_rows > 1"""

WRONG_MERGES = f"""
    SELECT {PLACE_KEY}, count(DISTINCT {loose_key("citynamenorm")}) AS folded_names,
           {string_agg_distinct("citynamenorm")} AS names
    FROM place_lookup WHERE citycode IS NOT NULL GROUP BY {PLACE_KEY} HAVING folded_names > 1"""

MINTED_CODE_COLLISIONS = f"""
    SELECT citycode, count(DISTINCT {STATE_QUALIFIED_NAME}) AS holder_count, {string_agg_distinct(STATE_QUALIFIED_NAME)} AS holders
    FROM place_lookup WHERE citycode[1] = 'L' AND citycode NOT IN {HOMONYM_CODES}
    GROUP BY citycode HAVING holder_count > 1"""

UNCONFIRMED_TOWNSHIP_SPLITS = f"""
    SELECT {LOOKUP_KEY}, cityname, citycode FROM place_lookup l
    WHERE citycode[1] = 'T'
      AND NOT EXISTS (FROM ({DUAL_MUNICIPALITIES}) m WHERE {census_match("l")})"""

INHERIT_CONFLICTS = f"""
    SELECT DISTINCT l.stateabbr, l.countyfipscode, l.citynamenorm, l.citycode,
           d.citycode AS dot_citycode
    FROM place_lookup l JOIN {DOT_AUTHORITY_SUBQUERY} d ON {strict_match_condition("l")} AND d.citycode <> l.citycode
    WHERE contains(l.notes, 'inherited from')"""

WRONG_SPLITS = f"""
    SELECT DISTINCT {NAME}, a.countyfipscode AS county_a, a.citycode AS code_a,
           b.countyfipscode AS county_b, b.citycode AS code_b,
           starts_with(a.citycode, 'L') <> starts_with(b.citycode, 'L') AS needless_mint
    FROM place_lookup a JOIN place_lookup b USING ({NAME})
    WHERE a.citycode <> b.citycode AND a.countyfipscode < b.countyfipscode
      AND {are_adjacent("a.countyfipscode", "b.countyfipscode")}"""

MINTED_PAIRS = f"""(
    SELECT {COUNTY_KEY}, {census_key("citynamenorm")} AS census_key,
           list(DISTINCT citycode ORDER BY citycode) AS codes, min(citycode) AS keep_code
    FROM lookup l
    WHERE citycode[1] = 'L' AND (SELECT bool_and(municipalitytype = 'TOWNSHIP')
                                 FROM {MUNICIPALITIES_SUBQUERY} m WHERE {census_match("l")})
    GROUP BY ALL HAVING count(DISTINCT citynamenorm) > 1 AND count(DISTINCT citycode) > 1)"""
SPLIT_MINTED_PAIRS = chain_lookup_steps(
    f"SELECT * REPLACE (array_to_string(codes, ',') AS codes) FROM {MINTED_PAIRS}"
)

VALIDATE_LOOKUP = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS findings, count(*) = 0 AS passed FROM ({sql})"
    for name, sql in {
        "duplicate_lookup_keys": DUPLICATE_LOOKUP_KEYS,
        "wrong_merges": WRONG_MERGES,
        "minted_code_collisions": MINTED_CODE_COLLISIONS,
        "unconfirmed_township_splits": UNCONFIRMED_TOWNSHIP_SPLITS,
        "inherit_conflicts": INHERIT_CONFLICTS,
        "wrong_splits": WRONG_SPLITS,
        "split_minted_pairs": SPLIT_MINTED_PAIRS,
    }.items()
)

STALE_COUNTY_CITY_CODES = f"""
    SELECT {LOOKUP_KEY}, citycode, countycitycode, countyfipscode || citycode AS expected
    FROM place_lookup WHERE countycitycode IS DISTINCT FROM expected"""

MINTED_SEQUENCE_GAPS = f"""
    SELECT n AS after_number, lead(n) OVER (ORDER BY n) AS before_number,
           before_number - n - 1 AS missing
    FROM (SELECT DISTINCT {MINTED_NUMBER} AS n FROM place_lookup) QUALIFY missing > 0"""

RECYCLED_MINTED_CODES = f"""
    SELECT citycode, snapshotdate, min(was) AS old_holder, min(now) AS new_holder
    FROM (SELECT citycode, snapshotdate, {STATE_QUALIFIED_NAME} AS was FROM lookup_snapshots) s
    JOIN (SELECT citycode, {STATE_QUALIFIED_NAME} AS now FROM place_lookup) l USING (citycode)
    WHERE citycode[1] = 'L' GROUP BY ALL HAVING NOT bool_or(was = now)"""

_PLACE_COUNTIES = f"""(
    SELECT {PLACE_KEY}, countyfipscode,
           bool_or(EXISTS (FROM {MUNICIPALITIES_SUBQUERY} m WHERE {census_match("l")})) AS home
    FROM place_lookup l WHERE citycode IS NOT NULL GROUP BY {PLACE_KEY}, countyfipscode)"""

COLLISION_PAIRS = f"""
    SELECT *, if(touching, 'spanning',
                 ['unknown', 'miscoded', 'two_towns'][1 + census_a::INT + census_b::INT]) AS verdict
    FROM (SELECT {PLACE_KEY}, a.countyfipscode AS county_a, b.countyfipscode AS county_b,
                 {are_adjacent("a.countyfipscode", "b.countyfipscode")} AS touching,
                 a.home AS census_a, b.home AS census_b
          FROM {_PLACE_COUNTIES} a JOIN {_PLACE_COUNTIES} b USING ({PLACE_KEY})
          WHERE a.countyfipscode < b.countyfipscode)"""

PLACE_COUNTY_CLUSTERS = f"""
    WITH RECURSIVE
    spots AS (SELECT DISTINCT {PLACE_KEY}, countyfipscode FROM place_lookup WHERE citycode IS NOT NULL),
    reach AS (
        SELECT *, countyfipscode AS other FROM spots
        UNION
        SELECT r.stateabbr, r.citycode, r.countyfipscode, t.there
        FROM reach r JOIN {ADJACENT_COUNTIES} t ON t.here = r.other
        JOIN spots s ON {same(PLACE_KEY, "s", "r")} AND s.countyfipscode = t.there)
    SELECT *, count(DISTINCT cluster) OVER (PARTITION BY {PLACE_KEY}) AS place_clusters
    FROM (SELECT {PLACE_KEY}, countyfipscode, min(other) AS cluster, count(*) AS cluster_counties
          FROM reach GROUP BY ALL)"""

MISCODED_LISTINGS = f"""
    SELECT listingid, {PLACE_KEY}, s.countyfipscode, min(h.countyfipscode) AS home_county
    FROM {CODED_LISTINGS} s JOIN {_PLACE_COUNTIES} h USING ({PLACE_KEY}) WHERE h.home
    GROUP BY ALL
    HAVING NOT bool_or(h.countyfipscode = s.countyfipscode
                       OR {are_adjacent("h.countyfipscode", "s.countyfipscode")})"""

VERIFY_CODE_SOURCES = f"""
    SELECT {PLACE_KEY},
           CASE WHEN EXISTS (FROM {DOT_AUTHORITY_SUBQUERY} e WHERE {same(PLACE_KEY, "e", "p")}) THEN 'dot'
                WHEN EXISTS (FROM {RESEARCH_FILE_SUBQUERY} e WHERE {same(PLACE_KEY, "e", "p")}) THEN 'research'
                WHEN EXISTS (FROM (FROM {DOT_AUTHORITY_SUBQUERY} UNION ALL BY NAME FROM {RESEARCH_FILE_SUBQUERY}) e
                             WHERE e.stateabbr = p.stateabbr AND 'T' || e.citycode = p.citycode)
                     THEN 'township'
                WHEN EXISTS (FROM manual_fixes e WHERE kind = 'homonym'
                             AND e.stateabbr = p.stateabbr AND newcode = p.citycode) THEN 'homonym'
                WHEN p.citycode[1] = 'L' AND EXISTS (
                     FROM place_lookup e JOIN name_rulings r USING ({NAME})
                     WHERE ruling = 'mint' AND {same(PLACE_KEY, "e", "p")}) THEN 'mint'
                ELSE 'none' END AS source,
           (SELECT count(*) FROM {CODED_LISTINGS} s WHERE {same(PLACE_KEY, "s", "p")}) AS listings
    FROM (SELECT DISTINCT {PLACE_KEY} FROM place_lookup WHERE citycode IS NOT NULL) p"""
