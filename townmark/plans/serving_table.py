"""The serving table: all listings with their ``status`` and ``citycode``.

The table is merge-on-read, and its large base is written once. A merge appends only the updates
to apply, and a restamp writes only the keys whose code has changed. Readers apply both deltas to
the base until they are large enough to be compacted into a new one. Each commit references all
parts of the table, so changes are atomic.
"""

from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnotnull, lit, pmod, when

from townmark.concurrency import run_in_parallel
from townmark.functions import codes
from townmark.model import OUT_OF_SCOPE, IntegrityError
from townmark.operators import changes, sizing, stamping
from townmark.operators.joins import join_many_to_one
from townmark.settings import lent
from townmark.sources.scratch import materialize

if TYPE_CHECKING:
    from townmark.plans.workspace import Workspace

SERVING = "stamped_listings"
MERGED_UPDATES = "reports/merged_updates"
RESTAMPED_KEYS = "reports/restamped_keys"

# Number of hash buckets for each state's place codes. Each task writes one file per bucket.
BUCKETS_SETTING = "spark.townmark.codeBuckets"
DEFAULT_BUCKETS = 3

# Compact after this many merges, or once merged rows exceed this fraction of the base.
MAX_MERGES = 16
MAX_MERGED_SHARE = 0.25

_LAYOUT = ["place_state", "code_bucket"]


@dataclass(frozen=True)
class _VersionMetadata:
    """Metadata for one table version. ``lookup`` identifies the lookup that all stamps match."""

    source: str | None = None
    lookup: str | None = None
    buckets: int = DEFAULT_BUCKETS
    base_rows: int = 0
    merged_rows: int = 0
    restamped_merges: int = 0
    refers: dict[str, list[int]] = field(default_factory=dict)

    @property
    def merges(self) -> list[int]:
        return self.refers.get(MERGED_UPDATES, [])


def _state_partition(state: Column) -> Column:
    return when(codes.is_state(state), state)


def _bucket(code: Column, buckets: int) -> Column:
    return pmod(F.hash(code), lit(buckets))


def _observe_row_count(rows: DataFrame, observation: Observation) -> DataFrame:
    """Attach a row count metric that is collected during the write, avoiding a second scan."""
    return rows.observe(observation, count("*").alias("rows"))


class ServingTable:
    """Listings table with a base partitioned by state and code bucket, and files sorted by code."""

    def __init__(self, workspace: "Workspace"):
        self.work = workspace
        self.table = workspace.table(SERVING)
        self.state = _VersionMetadata(**self.table.properties())
        self._keys_by_lookup: dict[str, DataFrame] = {}

    def has_current_listings(self) -> bool:
        """Return whether the table was built from the current input listings."""
        return self.table.exists() and self.state.source == self.work.inputs.digest(
            "listings"
        )

    def has_current_stamps(self) -> bool:
        return (
            self.has_current_listings()
            and self.state.lookup == self.work.lookup_identity()
        )

    def _as_written(self, partition_filter: Column | None = None) -> DataFrame:
        """Return each listing's latest row, with its original stamp and ``merge`` (base: 0)."""
        base = (
            self.table.read()
            if partition_filter is None
            else self.table.read().filter(partition_filter)
        )
        base = base.drop(*_LAYOUT).withColumn("merge", lit(0))
        if not self.state.merges:
            return base.withColumn("action", lit(changes.KEPT))
        log = self.work.table(MERGED_UPDATES)
        numbered = enumerate(self.state.merges, start=1)
        merges = [
            log.read(version).withColumn("merge", lit(n)) for n, version in numbered
        ]
        if len(merges) == 1:
            return changes.upsert(base, merges[0])
        return changes.upsert(
            base,
            changes.get_latest_merged_updates(reduce(DataFrame.unionByName, merges)),
        )

    def _restamped_keys(self) -> DataFrame | None:
        versions = self.state.refers.get(RESTAMPED_KEYS)
        return self.work.table(RESTAMPED_KEYS).read(*versions) if versions else None

    def _current(self, partition_filter: Column | None = None) -> DataFrame:
        df = self._as_written(partition_filter)
        restamped_keys = self._restamped_keys()
        if restamped_keys is None:
            return df
        return stamping.restamp(
            df, restamped_keys, col("merge") <= self.state.restamped_merges
        )

    def read(self) -> DataFrame:
        """Return all listings, each with the ``updateid`` of its current version."""
        return self._current().drop("merge", "action")

    def read_place(self, state: str, code: str) -> DataFrame:
        """Read one place's listings, pruning to the partitions of its current and former codes."""
        buckets = [_bucket(lit(code), self.state.buckets)]
        restamped_keys = self._restamped_keys()
        in_state = col("stateabbr") == state
        if restamped_keys is not None:
            previous = restamped_keys.filter(
                in_state & (col("new_code") == code)
            ).select(inline("old"))
            previous = previous.select(
                _bucket(col("old_code"), self.state.buckets)
            ).distinct()
            buckets += [lit(bucket) for (bucket,) in previous.collect()]
        partition_filter = col("place_state").eqNullSafe(_state_partition(lit(state)))
        df = self._current(partition_filter & col("code_bucket").isin(*buckets))
        return df.filter(in_state & (col("citycode") == code)).drop("merge", "action")

    def listings(self) -> DataFrame:
        """Return the current input listings with any newer merged updates applied."""
        baseline = changes.to_baseline_versions(self.work.read("listings"))
        if not self.table.exists():
            return baseline
        stored = self.read().select(*baseline.columns)
        if self.has_current_listings():
            return stored
        upserts = changes.select_updates_to_apply(
            baseline, stored.filter(isnotnull("updateid"))
        )
        return changes.upsert(baseline, upserts).drop("action")

    def in_small_tasks(self, *columns: str) -> AbstractContextManager:
        """Return a context manager that sizes tasks to sort or group these columns in memory."""
        projected = self.table.read().select(*columns)
        row_count = self.state.base_rows
        return lent(
            self.work.spark,
            sizing.build_small_task_conf(projected, row_count + self.state.merged_rows),
        )

    def _keys(self) -> DataFrame:
        """Return the working lookup's resolved keys, cached across a build and the next merge."""
        lookup_id = self.work.lookup_identity()
        if lookup_id not in self._keys_by_lookup:
            self._keys_by_lookup[lookup_id] = materialize(self.work.keys())
        return self._keys_by_lookup[lookup_id]

    def _commit(self, **overrides) -> None:
        state = replace(self.state, **overrides)
        self.table.commit(self.table.version(), asdict(state))
        self.state = state

    def _write_base(
        self, enriched: DataFrame, expected_count: int, state: _VersionMetadata
    ) -> None:
        """Write a new base and validate its row count. Sort within partitions to avoid a shuffle."""
        buckets = int(self.work.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        state_partition = when(
            col("status") != OUT_OF_SCOPE, _state_partition(col("stateabbr"))
        )
        bucketed = enriched.withColumns(
            {
                "place_state": state_partition,
                "code_bucket": _bucket(col("citycode"), buckets),
            }
        )
        observation = Observation()
        sorted_df = _observe_row_count(bucketed, observation).sortWithinPartitions(
            *_LAYOUT, "citycode"
        )
        with lent(
            self.work.spark, sizing.build_small_task_conf(sorted_df, expected_count)
        ):
            version = self.table.stage(sorted_df, partition_by=_LAYOUT)
        if (written_count := observation.get["rows"]) != expected_count:
            raise IntegrityError(
                f"{expected_count} listings became {written_count} stamped rows"
            )
        state = replace(state, buckets=buckets, base_rows=written_count)
        self.table.commit(version, asdict(state))
        self.state = state

    def build(self, previous_lookup: DataFrame | None = None) -> None:
        """Rebuild from all current listings, using ``previous_lookup`` or else the working lookup."""
        workspace, listings = self.work, self.listings()
        if previous_lookup is None:
            keys, lookup_id = self._keys(), workspace.lookup_identity()
        else:
            keys, lookup_id = stamping.resolve_keys(previous_lookup), None
        state = _VersionMetadata(workspace.inputs.digest("listings"), lookup_id)
        enriched, expected_count = run_in_parallel(
            workspace.spark,
            lambda: stamping.enrich_listings(listings, keys),
            listings.count,
        )
        self._write_base(enriched, expected_count, state)

    def _compact_if_due(self) -> None:
        state = self.state
        restamped_keys = self._restamped_keys()
        if (
            len(state.merges) > MAX_MERGES
            or state.merged_rows > MAX_MERGED_SHARE * state.base_rows
            or (
                restamped_keys is not None
                and not sizing.fits_broadcast_budget(restamped_keys)
            )
        ):
            df = self.read()
            self._write_base(
                df, df.count(), _VersionMetadata(state.source, state.lookup)
            )

    def _require_each_listing_once(
        self, upserts: DataFrame, existing: DataFrame | None
    ) -> None:
        """Raise on duplicate listing IDs. Only a base's first merge needs to check all listings.

        Later merges can only add duplicates of their own. ``existing`` has all those in the base.
        """
        ids = upserts.select("listingid")
        if existing is not None:
            existing_ids = existing.select("listingid")
            ids = ids.union(
                join_many_to_one(existing_ids, ids, ["listingid"], "left_anti")
            )
        if (
            duplicate := ids.groupBy("listingid")
            .count()
            .filter(col("count") > 1)
            .first()
        ):
            raise IntegrityError(
                f"listing {duplicate.listingid} is in the serving table twice"
            )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert updates newer than the stored rows, and return all listings with an ``action``."""
        workspace = self.work
        prev_state = self.state
        log = self.work.table(MERGED_UPDATES)
        with self.in_small_tasks("listingid", "modifiedat", "updateid"):
            stored, existing = self.read(), None
            if not prev_state.merges and not updates.isEmpty():
                existing = materialize(
                    changes.get_stored_versions(stored, updates, with_repeats=True)
                )
            upserts = materialize(
                changes.select_updates_to_apply(stored, updates, existing)
            )
        observation = Observation()
        staged = log.stage(
            _observe_row_count(
                stamping.enrich_listings(upserts, self._keys()), observation
            )
        )
        if row_count := observation.get["rows"]:
            with self.in_small_tasks("listingid"):
                self._require_each_listing_once(log.rows(staged), existing)
            log.commit(staged)
            self._commit(
                lookup=(
                    prev_state.lookup
                    if prev_state.lookup == workspace.lookup_identity()
                    else None
                ),
                merged_rows=prev_state.merged_rows + row_count,
                refers=prev_state.refers
                | {MERGED_UPDATES: [*prev_state.merges, log.latest]},
            )
        else:
            log.discard(staged)
        in_current_merge = col("merge") > len(prev_state.merges)
        action = when(in_current_merge, col("action")).otherwise(changes.KEPT)
        merged = self._current().withColumn("action", action).drop("merge")
        self._compact_if_due()
        return merged

    def restamp(self) -> DataFrame:
        """Refresh all stamps from the working lookup, and return the listings whose code changed."""
        workspace = self.work
        before = self.read()
        table = self.work.table(RESTAMPED_KEYS)
        if self.state.lookup == workspace.lookup_identity():
            return stamping.find_code_changes(
                before, stamping.find_stale_keys(before, workspace.keys()).limit(0)
            )
        stale_keys = table.replace(
            stamping.find_stale_keys(self._as_written(), workspace.keys())
        )
        references = self.state.refers | {
            RESTAMPED_KEYS: [] if stale_keys.isEmpty() else [table.latest]
        }
        if self._restamped_keys() is not None:
            stale_keys = stamping.find_stale_keys(before, workspace.keys())
        self._commit(
            lookup=workspace.lookup_identity(),
            restamped_merges=len(self.state.merges),
            refers=references,
        )
        self._compact_if_due()
        return stamping.find_code_changes(before, stale_keys)
