"""Tests for the corpus jobs CLI."""

import pyarrow.parquet as pq
import pytest

from townmark.llm.__main__ import JOBS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_job_writes_all_output_rows(spark, sample_dir, tmp_path):
    main(
        [
            "article_texts",
            "--input",
            str(sample_dir),
            "--output",
            str(tmp_path / "articles"),
        ]
    )
    page_count = pq.read_metadata(sample_dir / "pages.parquet").num_rows
    assert pq.read_table(tmp_path / "articles").num_rows == page_count
