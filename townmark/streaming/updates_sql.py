"""DuckDB SQL for the expected output of each streaming job after it processes the entire feed."""

from townmark.plans.cascade_sql import build_loose_inserts, build_strict_inserts
from townmark.plans.common_sql import (
    LOOKUP_KEY,
    PLACE_KEY,
    ENRICHED_LISTINGS,
    select_changed_rows,
    combos,
    chain_lookup_steps,
    stamped,
)
from townmark.plans.serving_sql import CURRENT_LISTINGS

_UPDATES = stamped("(SELECT DISTINCT * FROM listing_updates)", "place_lookup")

STREAM_STAMP_UPDATES = f"""
    SELECT updateid, listingid, modifiedat, stateabbr, status, citycode FROM {_UPDATES}"""

STREAM_DAILY_COVERAGE = f"""
    SELECT make_timestamp(epoch_us(modifiedat))::DATE AS day,
           listingsourcebusinesspartner AS partner,
           count(*) AS updates, count(citycode) AS coded_updates,
           count(*) FILTER (epoch_us(receivedat) - epoch_us(modifiedat) > 86400e6) AS late_updates,
           100 * count(citycode) / count(*) AS coverage_pct
    FROM {_UPDATES} WHERE in_scope GROUP BY ALL"""

STREAM_GAP_WORKLIST = f"""
    SELECT {LOOKUP_KEY}, count(*) AS updates, count(DISTINCT listingid) AS listings,
           min(receivedat) AS first_seen, max(receivedat) AS last_seen
    FROM {_UPDATES} WHERE status = 'gap' GROUP BY ALL"""

STREAM_LOOKUP_ADDITIONS = chain_lookup_steps(
    build_strict_inserts(combos("listing_updates")),
    build_loose_inserts(combos("listing_updates")),
    select_changed_rows(f"{LOOKUP_KEY}, county, citycode, citydisplayname, notes"),
)

STREAM_PLACE_TOTALS = f"""
    SELECT {PLACE_KEY}, count(*) FILTER (at_end) AS listings,
           count(*) FILTER (at_end) - count(*) FILTER (NOT at_end) AS net_change
    FROM (SELECT {PLACE_KEY}, false AS at_end FROM {ENRICHED_LISTINGS}
          UNION ALL SELECT {PLACE_KEY}, true FROM {stamped(CURRENT_LISTINGS, "place_lookup")})
    WHERE citycode IS NOT NULL GROUP BY ALL"""
