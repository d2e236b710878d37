"""Streaming jobs. Each processes all available feed data and returns the table it maintains.

Updates may be duplicated, out of order or months late, and must all be processed. The streams
therefore use no watermarks, and results are independent of micro-batch boundaries. Replaying a
batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from townmark.concurrency import run_in_parallel
from townmark.model import LOOKUP_KEY
from townmark.operators import changes, matching, stamping
from townmark.operators.joins import join_many_to_one
from townmark.operators.listings import count_combos
from townmark.operators.pruning import build_id_pruning_filter
from townmark.plans.workspace import Workspace
from townmark.sources.scratch import checkpoint, materialize
from townmark.sources.tables import VersionedTable
from townmark.streaming import figures
from townmark.streaming.feed import FEED_TABLE, run_available_now, read_feed

# Keep the move log's Parquet pages small, since a point lookup must read at least one full page.
LOG_PAGE_ROWS = 1000


def _read_feed_with_static(
    workspace: Workspace, static_df: DataFrame
) -> list[DataFrame]:
    """Return the feed and a static join table, materialized to avoid recomputing it per batch."""
    return run_in_parallel(
        workspace.spark, lambda: read_feed(workspace), lambda: materialize(static_df)
    )


def _read_stamped_feed(workspace: Workspace) -> DataFrame:
    return stamping.enrich_listings(
        *_read_feed_with_static(workspace, workspace.keys()),
        like=workspace.read(FEED_TABLE),
    )


def _read_sink_table(table: VersionedTable, stream: DataFrame) -> DataFrame:
    """Read a stream's sink table, or return an empty DataFrame if no batch has been written yet."""
    return (
        table.read()
        if table.exists()
        else table.spark.read.schema(stream.schema).parquet()
    )


def stream_stamp_updates(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Enrich each incoming update with its place code, exactly once."""
    workspace = Workspace(spark, input_dir, warehouse)
    enriched_updates = _read_stamped_feed(workspace).dropDuplicates(["updateid"])
    output_path = f"{workspace.warehouse}/stamped_updates"
    run_available_now(
        workspace,
        "stamp_updates",
        enriched_updates.writeStream.format("parquet").option("path", output_path),
    )
    stored_updates = spark.read.schema(enriched_updates.schema).parquet(output_path)
    return stored_updates.select(
        "updateid", "listingid", "modifiedat", "stateabbr", "status", "citycode"
    )


def stream_daily_coverage(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Track how many updates resolve to a place and how many arrive late, per day and partner.

    A late update corrects the metrics for the day on which the listing was modified.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    table = workspace.table("daily_feed_coverage")
    daily_metrics = figures.daily_coverage(_read_stamped_feed(workspace))

    def overwrite_coverage(all_days: DataFrame, _batch_id: int) -> None:
        table.replace(all_days)

    run_available_now(
        workspace,
        "daily_coverage",
        daily_metrics.writeStream.outputMode("complete").foreachBatch(
            overwrite_coverage
        ),
    )
    return _read_sink_table(table, daily_metrics)


def stream_gap_worklist(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Maintain a worklist of gaps: key combinations in the feed that have no lookup row.

    Each batch appends only the gaps it updated. The worklist is the latest row for each gap.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    table = workspace.table("feed_gaps")
    gaps = figures.aggregate_gap_metrics(_read_stamped_feed(workspace))

    def upsert_gaps(updated_gaps: DataFrame, _batch_id: int) -> None:
        table.append(updated_gaps)
        table.compact(figures.newest_sightings)

    run_available_now(
        workspace,
        "gap_worklist",
        gaps.writeStream.outputMode("update").foreachBatch(upsert_gaps),
    )
    return figures.newest_sightings(_read_sink_table(table, gaps))


def _build_rows_for_new_combos(
    updates: DataFrame, lookup: DataFrame, authority: DataFrame
) -> DataFrame:
    """Build lookup rows for new key combinations, using strict and then loose matching.

    The large lookup and authority tables are prefiltered to the batch's keys to avoid shuffling them.
    """
    combos = checkpoint(count_combos(updates))
    existing_rows = join_many_to_one(lookup, combos, LOOKUP_KEY, "left_semi")
    gaps = checkpoint(stamping.find_gaps(combos, existing_rows))
    authority = matching.relevant_authority(authority, gaps)
    strict_matches = matching.rows_from_dot(gaps, authority, matching.STRICT)
    loose_matches = matching.rows_from_dot(
        stamping.find_gaps(gaps, strict_matches), authority, matching.LOOSE
    )
    return strict_matches.unionByName(loose_matches)


def stream_lookup_additions(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Add lookup rows for new spellings in the feed that strictly or loosely match the DOT file.

    Each batch appends to the stored lookup, so later or replayed batches skip keys already added.
    Returns the rows added since another job last wrote the lookup.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    table = workspace.lookup_table
    if not table.exists():
        table.replace(workspace.lookup())
    feed, authority = _read_feed_with_static(workspace, workspace.authority())
    base_version = table.properties().get("feed_base", table.latest)

    def append_lookup_rows(updates: DataFrame, _batch_id: int) -> None:
        table.append(
            _build_rows_for_new_combos(updates, table.read(), authority),
            {"feed_base": base_version},
        )
        table.compact(lambda df: df, spare=len(table.version(base_version).folders))

    run_available_now(
        workspace, "lookup_additions", feed.writeStream.foreachBatch(append_lookup_rows)
    )
    added_rows = table.appended_since(base_version)
    return added_rows.select(
        *LOOKUP_KEY, "county", "citycode", "citydisplayname", "notes"
    )


def stream_place_totals(
    spark: SparkSession, input_dir: str, warehouse=None
) -> DataFrame:
    """Maintain listing counts per place as listings are added, moved and deleted.

    A move log records the new and previous place for each applied listing version. It is sorted by
    listing ID, so a batch reads only the Parquet pages near its IDs. Each batch appends its moves
    to the log and its per-place deltas to the totals table, which is aggregated on read.
    """
    workspace = Workspace(spark, input_dir, warehouse)
    move_log = workspace.table(
        "listing_moves", options={"parquet.page.row.count.limit": LOG_PAGE_ROWS}
    )
    totals = workspace.table("live_place_totals")
    feed, keys = _read_feed_with_static(workspace, workspace.keys())
    if not move_log.exists():
        initial_moves = changes.build_initial_moves(
            stamping.enrich_listings(workspace.read("listings"), keys)
        )
        move_log.append(changes.cluster_by_listing_id(initial_moves))
    if not totals.exists():
        totals.append(
            changes.compute_initial_totals(move_log.read()), {"booked": move_log.latest}
        )

    def update_totals(updates: DataFrame, _batch_id: int) -> None:
        pruned_log = move_log.read().filter(
            build_id_pruning_filter(updates, "listingid")
        )
        moves = changes.build_incremental_moves(
            pruned_log, stamping.enrich_listings(updates, keys)
        )
        move_log.append(moves.sortWithinPartitions("listingid"))
        pending_moves = move_log.appended_since(totals.properties()["booked"])
        totals.append(
            changes.compute_total_deltas(pending_moves), {"booked": move_log.latest}
        )
        totals.compact(changes.summed)
        move_log.compact(changes.standing_moves)

    run_available_now(
        workspace, "place_totals", feed.writeStream.foreachBatch(update_totals)
    )
    return changes.summed(totals.read())
