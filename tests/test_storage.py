"""Tests for input tables, atomic table writes, backups and the shared scratch directory."""

from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from tests.building import create_dataframe, row, values
from tests.comparing import assert_same_rows
from townmark.model import PUBLISHED_COLUMNS, IntegrityError
from townmark.plans import history, housekeeping, loads
from townmark.plans.workspace import Workspace
from townmark.sources.backups import BackupStore
from townmark.sources.inputs import InputTables
from townmark.sources.scratch import get_scratch_dir
from townmark.sources.tables import VersionedTable

# Synthetic test data: null, plus every short string of characters that file formats often corrupt.
EDGE_CASE_STRINGS = [None] + [
    "".join(text)
    for length in range(4)
    for text in product('0 ,"\\\n\r\t#é\0', repeat=length)
]


def test_every_version_stays_readable(spark, warehouse):
    table = VersionedTable(spark, warehouse)
    table.replace(spark.range(2))
    table.replace(spark.range(5, 6), properties={"remark": "second"})
    table.append(spark.range(9, 10))

    reopened = VersionedTable(spark, warehouse)
    assert [values(reopened.read(version), "id") for version in (1, 2, 3)] == [
        [0, 1],
        [5],
        [5, 9],
    ]
    assert reopened.version(2).properties == {"remark": "second"}
    assert values(reopened.appended_since(2), "id") == [9]
    assert values(reopened.appended_since(3), "id") == []


def test_partial_write_is_not_visible_to_readers(spark, warehouse):
    table = VersionedTable(spark, warehouse)
    table.replace(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).filter(isnull(assert_true(col("id") < 90)))
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert values(VersionedTable(spark, warehouse).read(), "id") == [0, 1]


def test_staged_rows_are_not_visible_until_validation_passes(spark, warehouse):
    table = VersionedTable(spark, warehouse)
    with pytest.raises(IntegrityError), table.replacing(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert not VersionedTable(spark, warehouse).exists()
        raise IntegrityError
    with pytest.raises(LookupError):
        VersionedTable(spark, warehouse).read()


def test_concurrent_writer_fails_on_commit_conflict(spark, warehouse):
    first_writer = VersionedTable(spark, warehouse)
    stale_writer = VersionedTable(spark, warehouse)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(7, 8))
    assert values(VersionedTable(spark, warehouse).read(), "id") == [0]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_edge_case_strings_round_trip(spark, warehouse, file_format):
    df = create_dataframe(
        spark,
        "place_lookup",
        *(row(text, text, notes=text) for text in EDGE_CASE_STRINGS * 2)
    )
    assert_same_rows(VersionedTable(spark, warehouse).replace(df, file_format), df)


def test_csv_input_preserves_leading_zeros(spark, tmp_path):
    lines = [
        "stateabbr,countyfipscode,county,cityname,citycode",
        'AA,00001,Fen,"Mount Elm, ",0042',
    ]
    (tmp_path / "dot_places.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    loaded_df = loads.dot_file_load(spark, str(tmp_path))
    assert values(loaded_df) == [
        ("AA", "00001", "Fen", "Mount Elm, ", "0042", "MT ELM")
    ]


def test_csv_input_with_swapped_columns_is_rejected(spark, tmp_path):
    (tmp_path / "counties.csv").write_text(
        "county,stateabbr,countyfipscode\nFen,AA,00001\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        InputTables(spark, str(tmp_path)).read("counties").collect()


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="listings.parquet"):
        InputTables(spark, str(tmp_path)).read("listings")


def test_backups_resume_without_duplicates_and_restore_without_sources(
    spark, inputs, warehouse, stop_at, tmp_path
):
    snapshots = [
        row("A", code, snapshotdate=date(2026, int(code), 1)) for code in "2112"
    ]
    folder = inputs(lookup_snapshots=snapshots, place_lookup=[row("A", "3")])
    with stop_at("lookup_backups", commit=2):
        history.snapshot_and_restore(spark, folder, warehouse)
    with pytest.raises(LookupError):
        Workspace(spark, folder, warehouse).backups().restore(2)

    for _ in range(2):
        restored_df = history.snapshot_and_restore(spark, folder, warehouse)
        codes = values(restored_df, "version", "citycode")
        assert codes == [(1, "1"), (1, "1"), (2, "2"), (2, "2"), (3, "3")]
    workspace_without_sources = Workspace(spark, str(tmp_path / "nothing"), warehouse)
    assert values(workspace_without_sources.backups().restore(2), "citycode") == [
        "2",
        "2",
    ]


def test_snapshots_are_saved_in_one_pass_and_retained_after_expiry(
    spark, inputs, warehouse
):
    snapshots = [
        row("A", str(day), snapshotdate=date(2026, 1, day)) for day in range(1, 7)
    ]
    for available_snapshots in (snapshots[:4], snapshots):
        folder = inputs(lookup_snapshots=available_snapshots)
        history.snapshot_and_restore(spark, folder, warehouse)
    report_df = housekeeping.expire_superseded_data(spark, folder, warehouse)
    assert (
        values(report_df.filter("table_name = 'lookup_backups'"), "fate")
        == ["saved"] * 3
    )
    backups = Workspace(spark, folder, warehouse).backups()
    restored_dfs = [backups.restore(version) for version in backups.numbers()]
    assert {tuple(df.columns) for df in restored_dfs} == {tuple(PUBLISHED_COLUMNS)}
    codes = ["".join(values(df, "citycode")) for df in restored_dfs]
    assert codes == ["1", "2", "3", "4", "", "5", "6"]


def test_restore_rejects_backup_with_row_count_mismatch(spark, warehouse):
    table = VersionedTable(spark, warehouse)
    lookup_df = create_dataframe(spark, "place_lookup", row("A")).select(
        *PUBLISHED_COLUMNS
    )
    table.replace(lookup_df, properties={"label": "damaged", "rows": 2})
    with pytest.raises(IntegrityError, match="1 rows, but 2 were saved"):
        BackupStore(table).restore(1)


def _session_without_checkpoints(master: str, conf: dict) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_dir(spark)
    yarn_session = _session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_dir(yarn_session) == "hdfs:///shared"


def test_scratch_dir_does_not_fall_back_to_local_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(_session_without_checkpoints("yarn", {}))
