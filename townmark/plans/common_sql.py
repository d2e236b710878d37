"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries read the input tables as views with the same names. They define the expected results
as directly as possible, using correlated subqueries and pairwise comparisons, and share no code
with the jobs. The ``lookup`` CTE that some of them reference comes from ``chain_lookup_steps``.
"""


def norm(text: str) -> str:
    letters = f"regexp_replace(trim({text}, ' '), '[^A-Za-z ]', '', 'g')"
    return f"regexp_replace(upper({letters}), ' +', ' ', 'g')"


def abbreviate(name: str) -> str:
    return f"{name}.replace('SAINT ', 'ST ').replace('MOUNT ', 'MT ')"


def strip_suffix(name: str) -> str:
    return f"{name}.regexp_replace(' (TOWNSHIP|TWP|BOROUGH|BORO)$', '')"


def strict_key(name: str) -> str:
    return strip_suffix(abbreviate(f"({name})"))


def loose_key(name: str) -> str:
    return f"{strict_key(name)}.regexp_replace('HEIGHTS|HGTS', 'HTS', 'g').replace(' ', '')"


def variant_key(name: str) -> str:
    suffix_replacements = ".replace(' TOWNSHIP', ' TWP').replace(' BOROUGH', ' BORO')"
    return f"{abbreviate(f'({name})')}{suffix_replacements}.replace(' ', '')"


def census_key(name: str) -> str:
    return abbreviate(strip_suffix(f"({name})"))


def full_upper(text: str) -> str:
    """Upper-case text and expand sharp s to SS, which DuckDB's per-character mapping misses."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def title_case(text: str) -> str:
    capitalized_word = f"{full_upper('w[1]')} || lower(w[2:])"
    return (
        f"array_to_string([{capitalized_word} FOR w IN string_split({text}, ' ')], ' ')"
    )


def append_note(entry: str) -> str:
    """Build an expression that appends an entry to the notes of lookup row ``l``."""
    return f"concat_ws(' | ', l.notes, {entry})"


def unique_or_null(column: str) -> str:
    return f"CASE WHEN count(DISTINCT {column}) = 1 THEN min({column}) END"


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::BIGINT"


def string_agg_distinct(column: str) -> str:
    return f"string_agg(DISTINCT {column}, ',' ORDER BY {column})"


def same(columns: str, left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{column} = {right}.{column}" for column in columns.split(", ")
    )


def census_match(alias: str) -> str:
    """Build the join condition between municipality ``m`` and lookup row ``alias``."""
    name_condition = (
        f"{abbreviate('(m.basename)')} = {census_key(f'{alias}.citynamenorm')}"
    )
    return f"{same(COUNTY_KEY, 'm', alias)} AND {name_condition}"


def are_adjacent(county_a: str, county_b: str) -> str:
    return f"EXISTS (FROM {ADJACENT_COUNTIES} t WHERE t.here = {county_a} AND t.there = {county_b})"


def chain_lookup_steps(*statements: str, start: str = "FROM place_lookup") -> str:
    """Chain statements so that each reads the previous result as the ``lookup`` CTE."""
    sql = f"SELECT *, NULL::VARCHAR AS step, NULL::VARCHAR AS old_code FROM ({start})"
    for statement in statements:
        sql = f"WITH lookup AS MATERIALIZED ({sql}) FROM ({statement})"
    return sql


def update_where(step: str, source: str, where: str, **values: str) -> str:
    """Select rows ``l`` from ``source``, replacing column values in those that match ``where``."""
    values = {"step": f"'{step}'", "old_code": "l.citycode", **values}
    replacements = (
        f"if({where}, {value}, l.{column}) AS {column}"
        for column, value in values.items()
    )
    return f"SELECT l.* REPLACE ({', '.join(replacements)}) FROM {source}"


def filled(step: str, candidate_query: str, notes: str) -> str:
    """Build a query that fills each uncoded row ``l`` with its candidate's ``o.code``, if any."""
    return update_where(
        step,
        f"lookup l LEFT JOIN LATERAL ({candidate_query}) o ON true",
        "l.citycode IS NULL AND o.code IS NOT NULL",
        citycode="o.code",
        countycitycode="l.countyfipscode || o.code",
        notes=notes,
    )


def select_changed_rows(columns: str) -> str:
    return f"SELECT {columns} FROM lookup WHERE step IS NOT NULL"


def with_combo(listings: str) -> str:
    return f"""(
        SELECT *, stateorprovince AS stateabbr, {norm("postalcity")} AS citynamenorm,
               {SCOPE_OUTCOME} = 'in_scope' AS in_scope
        FROM {listings})"""


def combos(listings: str) -> str:
    return f"""(
        SELECT {LOOKUP_KEY}, count(*) AS listings FROM {with_combo(listings)}
        WHERE in_scope GROUP BY ALL)"""


def stamped(listings: str, lookup: str) -> str:
    return f"""(
        SELECT s.*,
               CASE WHEN NOT in_scope THEN 'out_of_scope' WHEN codes IS NULL THEN 'gap'
                    WHEN codes = 0 THEN 'uncoded' WHEN codes = 1 THEN 'coded'
                    ELSE 'ambiguous' END AS status,
               CASE WHEN in_scope AND codes = 1 THEN code END AS citycode
        FROM {with_combo(listings)} s
        LEFT JOIN (SELECT {LOOKUP_KEY}, count(DISTINCT citycode) AS codes, min(citycode) AS code
                   FROM {lookup} GROUP BY ALL) k ON {same(LOOKUP_KEY, "s", "k")})"""


def count_resolved_combos(enriched_listings: str) -> str:
    return f"""(
        SELECT {LOOKUP_KEY}, status, citycode, count(*) AS listings FROM {enriched_listings}
        WHERE in_scope GROUP BY ALL)"""


LOOKUP_KEY = "stateabbr, countyfipscode, citynamenorm"
COUNTY_KEY = "stateabbr, countyfipscode"
NAME = "stateabbr, citynamenorm"
PLACE_KEY = "stateabbr, citycode"
PUBLISHED_COLUMNS = f"{LOOKUP_KEY}, cityname, county, citycode, citydisplayname, notes"
MATCHED_COLUMNS = (
    f"{LOOKUP_KEY}, cityname, county, citycode, countycitycode, citydisplayname, notes"
)
FILLED_COLUMNS = f"{LOOKUP_KEY}, citycode, countycitycode, notes"
STATE_QUALIFIED_NAME = "stateabbr || '|' || citynamenorm"
MINTED_NUMBER = (
    "if(regexp_full_match(citycode, 'L[0-9]{1,18}'), citycode[2:]::BIGINT, NULL)"
)

SCOPE_OUTCOME = """
    CASE WHEN propertytype IS DISTINCT FROM 'Residential' THEN 'property_type'
         WHEN isdeleted THEN 'deleted'
         WHEN oeyn THEN 'oeyn'
         WHEN coalesce(listingsourcebusinesspartner IN ('CAAR', 'CVR', 'WMB'), true) THEN 'partner'
         WHEN serviceareayn IS NOT true THEN 'service_area'
         WHEN coalesce(trim(postalcity, ' '), '') = '' THEN 'no_city'
         WHEN countyfipscode IS NULL THEN 'no_county'
         ELSE 'in_scope' END"""

LAST_RULE = """
    coalesce(flatten([
        [opening FOR opening IN [
            'spelling variant of', 'inherited from', 'variant match', 'DOT match:',
            'DOT match (loose):', 'added from DOT file:', 'added from DOT file (loose):',
            'minted: real community', 'minted: township split', 'split:']
         IF starts_with(entry, opening)]
        FOR entry IN string_split(notes, ' | ')])[-1], 'none')"""

ADJACENT_COUNTIES = """(
    SELECT countyfipscode AS here, neighborfipscode AS there FROM county_adjacency
    UNION SELECT neighborfipscode, countyfipscode FROM county_adjacency)"""

COMBOS = combos("listings")
ENRICHED_LISTINGS = stamped("listings", "place_lookup")
CODED_LISTINGS = f"(FROM {ENRICHED_LISTINGS} WHERE status = 'coded')"
RESOLVED_COMBOS = count_resolved_combos(ENRICHED_LISTINGS)
GAPS = f"(FROM {COMBOS} g ANTI JOIN place_lookup USING ({LOOKUP_KEY}))"
LATEST_SNAPSHOT = """(
    FROM lookup_snapshots WHERE snapshotdate = (SELECT max(snapshotdate) FROM lookup_snapshots))"""
