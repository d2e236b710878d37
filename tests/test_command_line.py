"""Tests for the CLI, including jobs that share state through the warehouse."""

import pyarrow.parquet as pq
import pytest

from tests.building import to_arrow_table, listing, row
from townmark.__main__ import main
from townmark.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_writes_output_and_fails_if_path_exists(spark, inputs, tmp_path):
    input_dir = inputs(listings=[listing(1, "Abel")])
    output_dir = tmp_path / "combos"
    command = [
        "listing_combos",
        "--input",
        input_dir,
        "--output",
        str(output_dir),
        "--format",
        "csv",
    ]
    main(command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)
    (csv_file,) = output_dir.glob("*.csv")
    assert csv_file.read_text().splitlines()[1:] == ["AA,00001,ABEL,1"]


def test_logs_missing_input_column(spark, tmp_path, caplog):
    listings = to_arrow_table("listings", [listing(1, "Abel")]).drop_columns(
        "serviceareayn"
    )
    pq.write_table(listings, tmp_path / "listings.parquet")
    main(["listing_combos", "--input", str(tmp_path)])
    assert "listings.serviceareayn" in caplog.text


def test_edit_publish_and_restore(spark, inputs, warehouse, capsys):
    input_dir = inputs(
        place_lookup=[row("MOUNT ABEL")],
        dot_places=[row("MT ABEL", "0042")],
        listings=[listing(1, "Mount Abel")],
    )

    def run_job(job: str, *options: str) -> str:
        main([job, "--input", input_dir, "--warehouse", warehouse, *options])
        return capsys.readouterr().out

    for job in ("publish_lookup", "fill_from_dot", "publish_lookup"):
        run_job(job)
    assert "0042" in run_job("place_totals")
    run_job("restore_lookup", "--version", "1")
    assert "0042" not in run_job("place_totals")
    run_job("restore_lookup")
    assert "0042" in run_job("place_totals")
