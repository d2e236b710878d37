"""Read the listing update feed as a checkpointed, restartable stream."""

from math import ceil
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from townmark.plans.workspace import Workspace
from townmark.settings import lent
from townmark.sources import filesystem
from townmark.sources.formats import READ_OPTIONS
from townmark.sources.schemas import SCHEMAS

FEED_TABLE = "listing_updates"

# Minimum number of micro-batches to split a backlog into, and maximum files per micro-batch.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 1000

# Target landing file size when splitting a single-file feed.
LANDING_FILE_BYTES = 128 << 20

# Duplicate updates can arrive arbitrarily late, so deduplication state retains every ID seen.
# RocksDB keeps that state on disk, and changelog checkpointing writes only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MIN_STATE_PARTITIONS = 8

_query_start_lock = Lock()


def _split_into_landing_files(
    workspace: Workspace, summary: filesystem.ContentSummary
) -> tuple[str, int]:
    """Split a single-file feed by arrival time and return the glob pattern and file count.

    An interrupted write can produce duplicates, which the feed's at-least-once delivery allows.
    """
    landing_dir = f"{workspace.warehouse}/landing/{FEED_TABLE}"
    output_dir = f"{landing_dir}/{summary.modified}-{summary.size}"
    num_files = max(BACKLOG_BATCHES, ceil(summary.size / LANDING_FILE_BYTES))
    if not filesystem.exists(workspace.spark, f"{output_dir}/_SUCCESS"):
        partitioned_df = workspace.read(FEED_TABLE).repartitionByRange(
            num_files, "receivedat", "updateid"
        )
        partitioned_df.write.parquet(output_dir, mode="append")
    return f"{landing_dir}/*", num_files


def read_feed(workspace: Workspace) -> DataFrame:
    """Stream updates from a directory as files arrive, or by replaying a single file."""
    path, file_format = workspace.inputs.locate(FEED_TABLE)
    summary = workspace.inputs.contents(FEED_TABLE)
    num_files = summary.files
    if summary.is_file:
        (path, num_files), file_format = (
            _split_into_landing_files(workspace, summary),
            "parquet",
        )
    files_per_batch = min(max(num_files // BACKLOG_BATCHES, 1), MAX_FILES_PER_BATCH)
    options = {**READ_OPTIONS[file_format], "maxFilesPerTrigger": files_per_batch}
    return workspace.spark.readStream.load(
        path, file_format, SCHEMAS[FEED_TABLE], **options
    )


def run_available_now(
    workspace: Workspace, name: str, writer: DataStreamWriter
) -> None:
    """Process all data that has arrived since the query last ran in this warehouse, then stop."""
    checkpoint_dir = f"{workspace.warehouse}/streams/{name}"
    # Each shuffle partition commits a state store in every batch, and they are never coalesced.
    num_partitions = max(
        workspace.spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
    )
    # A streaming query copies the session config when it starts.
    overrides = {**STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": num_partitions}
    with _query_start_lock, lent(workspace.spark, overrides):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
