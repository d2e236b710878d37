"""Tests that streaming results are unaffected by batching, replays, failures and restarts."""

from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.building import to_arrow_table, listing, row, update, write_inputs
from tests.comparing import assert_same_rows, connect
from tests.tangled import generate_random_tables
from townmark.plans.workspace import Workspace
from townmark.streaming import updates, updates_sql
from townmark.streaming.feed import FEED_TABLE, STATE_STORE_CONFIG

STREAMS = [name for name in vars(updates) if name.startswith("stream_")]


class UpdateFeed:
    """An input directory that receives generated updates in random order, one file at a time."""

    def __init__(self, folder: Path, num_files: int = 3):
        self.input_dir = str(folder)
        self.folder = folder / f"{FEED_TABLE}.parquet"
        self.folder.mkdir(parents=True)
        tables = generate_random_tables(seed=2)
        update_rows = tables.pop(FEED_TABLE)
        Random(5).shuffle(update_rows)
        self.waiting = [update_rows[start::num_files] for start in range(num_files)]
        for table, table_rows in tables.items():
            pq.write_table(
                to_arrow_table(table, table_rows), folder / f"{table}.parquet"
            )

    def deliver(self, num_files: int) -> None:
        for _ in range(num_files):
            path = self.folder / f"{len(self.waiting)}.parquet"
            pq.write_table(to_arrow_table(FEED_TABLE, self.waiting.pop()), path)

    def expected(self, stream: str):
        return (
            connect(self.input_dir)
            .sql(getattr(updates_sql, stream.upper()))
            .to_arrow_table()
        )


@pytest.fixture
def feed(tmp_path) -> UpdateFeed:
    return UpdateFeed(tmp_path / "inputs")


def committed_batches(warehouse: str) -> list[Path]:
    return sorted(Path(warehouse).glob("streams/*/commits/[0-9]"))


def delete_last_commit(warehouse: str) -> None:
    """Simulate a failure after a batch is written but before it is committed to the checkpoint."""
    last_commit = committed_batches(warehouse)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("stream", STREAMS)
def test_restart_replays_batch_and_ingests_new_files(
    spark, feed, warehouse, settings, stream
):
    settings("spark.sql.session.timeZone", "Pacific/Auckland")
    job = getattr(updates, stream)
    job(spark, feed.input_dir, warehouse).collect()
    feed.deliver(2)
    job(spark, feed.input_dir, warehouse)
    delete_last_commit(warehouse)
    feed.deliver(1)

    assert_same_rows(job(spark, feed.input_dir, warehouse), feed.expected(stream))
    assert len(committed_batches(warehouse)) == 3
    assert not spark.streams.active
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_CONFIG)


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        ("stream_place_totals", "live_place_totals"),
        ("stream_gap_worklist", "feed_gaps"),
    ],
)
def test_mid_batch_failure_causes_no_data_loss(
    spark, feed, warehouse, stop_at, stream, table
):
    job = getattr(updates, stream)
    feed.deliver(3)
    with stop_at(table, commit=2):
        job(spark, feed.input_dir, warehouse)
    assert_same_rows(job(spark, feed.input_dir, warehouse), feed.expected(stream))


@pytest.mark.parametrize(
    ("stream", "most_folders"),
    [
        ("stream_place_totals", {"listing_moves": 1, "live_place_totals": 1}),
        ("stream_gap_worklist", {"feed_gaps": 1}),
        ("stream_lookup_additions", {"place_lookup": 2}),
    ],
)
def test_compaction_limits_folder_count_and_preserves_rows(
    spark, feed, warehouse, monkeypatch, stream, most_folders
):
    monkeypatch.setattr("townmark.sources.tables.MAX_FOLDERS", 1)
    feed.deliver(3)
    assert_same_rows(
        getattr(updates, stream)(spark, feed.input_dir, warehouse),
        feed.expected(stream),
    )
    workspace = Workspace(spark, feed.input_dir, warehouse)
    assert {
        name: len(workspace.table(name).version().folders) for name in most_folders
    } == most_folders


def rows_read_and_written(spark) -> dict[int, tuple[int, int]]:
    """Return (input, output) record counts by stage ID, for stages retained in the status store."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark._sc._gateway.new_array(spark._jvm.double, 0)
    any_status = []
    stages = context.statusStore().stageList(
        any_status, False, False, no_quantiles, any_status
    )
    java_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {
        stage.stageId(): (stage.inputRecords(), stage.outputRecords())
        for stage in java_stages
    }


@pytest.mark.parametrize("stream", ["stream_place_totals", "stream_gap_worklist"])
def test_small_batch_has_bounded_reads_and_writes(spark, tmp_path, warehouse, stream):
    towns = ["".join(letters) for letters in product("ABCDE", repeat=4)]
    listings = [listing(n, towns[n % len(towns)]) for n in range(100_000)]
    feed_dir = tmp_path / f"{FEED_TABLE}.parquet"
    feed_dir.mkdir()
    lookup = [row(town, f"{n:04d}") for n, town in enumerate(towns[:300])]
    job = getattr(updates, stream)
    input_dir = write_inputs(tmp_path, listings=listings, place_lookup=lookup)
    backlog = [update(n, n, town, at=1) for n, town in enumerate(towns)]
    pq.write_table(to_arrow_table(FEED_TABLE, backlog), feed_dir / "backlog.parquet")
    job(spark, input_dir, warehouse)

    small_batch = [
        update(9001, 2_000, towns[0], at=2),
        update(9002, 90_000, towns[-1], at=2),
    ]
    pq.write_table(to_arrow_table(FEED_TABLE, small_batch), feed_dir / "few.parquet")
    prev_stage = max(rows_read_and_written(spark))
    result_df = job(spark, input_dir, warehouse)
    metrics = [
        rows
        for stage, rows in rows_read_and_written(spark).items()
        if stage > prev_stage
    ]
    rows_read, rows_written = map(sum, zip(*metrics, strict=True))
    assert rows_read < 5_000 and 0 < rows_written <= len(lookup) + 10
    assert_same_rows(
        result_df,
        connect(input_dir).sql(getattr(updates_sql, stream.upper())).to_arrow_table(),
    )


def test_batch_without_new_spellings_creates_no_lookup_version(spark, feed, warehouse):
    feed.deliver(1)
    updates.stream_lookup_additions(spark, feed.input_dir, warehouse)
    files_before = set(Path(warehouse, "place_lookup").rglob("*"))
    delete_last_commit(warehouse)
    updates.stream_lookup_additions(spark, feed.input_dir, warehouse)
    assert set(Path(warehouse, "place_lookup").rglob("*")) == files_before


def test_single_file_is_replayed_once_in_multiple_batches(
    spark, tangled_dir, warehouse
):
    first_run_df = updates.stream_stamp_updates(spark, tangled_dir, warehouse)
    assert_same_rows(
        updates.stream_stamp_updates(spark, tangled_dir, warehouse), first_run_df
    )
    assert len(committed_batches(warehouse)) == 3
