"""DuckDB reference queries for the lookup versioning jobs."""

from townmark.plans.common_sql import (
    LOOKUP_KEY,
    LATEST_SNAPSHOT,
    PUBLISHED_COLUMNS,
    update_where,
    full_upper,
    append_note,
    unique_or_null,
    same,
)
from townmark.plans.loads_sql import RESEARCH_FILE_SUBQUERY

PUBLISH_LOOKUP = f"""
    SELECT * REPLACE ({full_upper("citydisplayname")} AS citydisplayname)
    FROM (SELECT {PUBLISHED_COLUMNS} FROM place_lookup)"""

RESTORE_LOOKUP = f"SELECT {PUBLISHED_COLUMNS} FROM {LATEST_SNAPSHOT}"

SNAPSHOT_AND_RESTORE = f"""
    SELECT (dense_rank() OVER (ORDER BY snapshotdate NULLS LAST))::INTEGER AS version, {PUBLISHED_COLUMNS}
    FROM (FROM lookup_snapshots UNION ALL BY NAME FROM place_lookup)"""


def _build_diff_side(
    side: str, table: str, other_table: str, unmatched_label: str
) -> str:
    return f"""
        SELECT '{side}' AS side,
               if(EXISTS (FROM {other_table} o WHERE {same(LOOKUP_KEY, "o", "r")}),
                  'changed', '{unmatched_label}') AS change, r.*
        FROM (SELECT {PUBLISHED_COLUMNS} FROM {table} EXCEPT SELECT {PUBLISHED_COLUMNS} FROM {other_table}) r"""


LOOKUP_VERSION_DIFF = f"""
    {_build_diff_side("old", LATEST_SNAPSHOT, "place_lookup", "removed")}
    UNION ALL {_build_diff_side("new", "place_lookup", LATEST_SNAPSHOT, "added")}"""

DIFF_SAVED_VERSIONS = f"""
    WITH saved AS MATERIALIZED ({SNAPSHOT_AND_RESTORE}),
    paired AS (FROM saved, (SELECT DISTINCT version AS other FROM saved)),
    lone AS (
        SELECT version, other, {PUBLISHED_COLUMNS} FROM paired
        EXCEPT SELECT other, version, {PUBLISHED_COLUMNS} FROM paired)
    SELECT least(version, other) AS old_version, greatest(version, other) AS new_version,
           if(version < other, 'old', 'new') AS side,
           CASE WHEN EXISTS (FROM saved o WHERE o.version = r.other AND {same(LOOKUP_KEY, "o", "r")})
                THEN 'changed' WHEN version < other THEN 'removed' ELSE 'added' END AS change,
           {PUBLISHED_COLUMNS}
    FROM lone r"""

PLACE_SUCCESSORS = f"""
    WITH held AS (
        SELECT DISTINCT snapshotdate, {LOOKUP_KEY}, citycode AS old_code FROM lookup_snapshots
        WHERE citycode IS NOT NULL),
    leads AS (
        SELECT snapshotdate, h.stateabbr, old_code, l.citycode AS new_code,
               count(DISTINCT (h.countyfipscode, h.citynamenorm)) AS shared_keys
        FROM held h JOIN place_lookup l ON {same(LOOKUP_KEY, "l", "h")} AND l.citycode IS NOT NULL
        WHERE l.citycode = old_code OR NOT EXISTS (
            FROM place_lookup k WHERE {same(LOOKUP_KEY, "k", "h")} AND k.citycode = old_code)
        GROUP BY ALL)
    SELECT snapshotdate, stateabbr, old_code, new_code, coalesce(shared_keys, 0) AS shared_keys,
           CASE WHEN new_code IS NULL THEN 'retired'
                WHEN count(*) OVER (PARTITION BY snapshotdate, stateabbr, old_code) > 1 THEN 'split'
                WHEN new_code = old_code THEN 'kept'
                WHEN count(*) OVER (PARTITION BY snapshotdate, stateabbr, new_code) > 1
                THEN 'merged' ELSE 'recoded' END AS fate
    FROM (SELECT DISTINCT snapshotdate, stateabbr, old_code FROM held) p
    LEFT JOIN leads USING (snapshotdate, stateabbr, old_code)"""

LOOKUP_CODE_HISTORY = f"""
    WITH states AS (
        SELECT {LOOKUP_KEY}, snapshotdate, count(cityname) > 0 AS present, {unique_or_null("citycode")} AS code
        FROM (FROM (SELECT DISTINCT {LOOKUP_KEY} FROM lookup_snapshots),
                   (SELECT DISTINCT snapshotdate FROM lookup_snapshots)) grid
        LEFT JOIN lookup_snapshots USING ({LOOKUP_KEY}, snapshotdate) GROUP BY {LOOKUP_KEY}, snapshotdate),
    turns AS (
        FROM states WINDOW w AS (PARTITION BY {LOOKUP_KEY} ORDER BY snapshotdate)
        QUALIFY present IS DISTINCT FROM lag(present) OVER w
             OR code IS DISTINCT FROM lag(code) OVER w)
    SELECT {LOOKUP_KEY}, snapshotdate AS valid_from,
           lead(snapshotdate) OVER (PARTITION BY {LOOKUP_KEY} ORDER BY snapshotdate) AS valid_to,
           code AS citycode
    FROM turns QUALIFY present"""

MERGE_RESEARCH_DELIVERY = f"""
    SELECT {LOOKUP_KEY}, local_code, delivered_code, coalesce(local_code, delivered_code) AS citycode,
           CASE WHEN l.stateabbr IS NULL THEN 'inserted' WHEN delivered_code IS NULL THEN 'kept'
                WHEN local_code IS NULL THEN 'filled'
                WHEN local_code = delivered_code THEN 'confirmed' ELSE 'conflict' END AS action
    FROM (SELECT {LOOKUP_KEY}, {unique_or_null("citycode")} AS local_code FROM place_lookup GROUP BY {LOOKUP_KEY}) l
    FULL JOIN (SELECT {LOOKUP_KEY}, {unique_or_null("citycode")} AS delivered_code FROM {RESEARCH_FILE_SUBQUERY} GROUP BY {LOOKUP_KEY}) d
    USING ({LOOKUP_KEY})"""

_FILLED_FROM_DELIVERY = update_where(
    "merge_research_delivery",
    f"lookup l JOIN ({MERGE_RESEARCH_DELIVERY}) m ON {same(LOOKUP_KEY, 'm', 'l')}",
    "m.action = 'filled' AND l.citycode IS DISTINCT FROM m.citycode",
    citycode="m.citycode",
    countycitycode="l.countyfipscode || m.citycode",
    notes=append_note("'research delivery, was ' || coalesce(l.citycode, 'uncoded')"),
)
WITH_DELIVERY = f"""
    {_FILLED_FROM_DELIVERY} UNION ALL BY NAME FROM {RESEARCH_FILE_SUBQUERY} d ANTI JOIN lookup USING ({LOOKUP_KEY})"""
