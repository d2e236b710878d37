"""Run a job from the command line: ``python -m townmark JOB --input DIR --warehouse DIR``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from townmark.jobs import JOBS
from townmark.operators.undo import VARIANT_STEPS
from townmark.plans.queues import HOLDOUT_START
from townmark.sources.formats import write_files
from townmark.sources.inputs import InputTables

log = logging.getLogger("townmark")


def _build_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--input", required=True, help="folder of the input tables")
    options.add_argument(
        "--warehouse", help="folder of the tables that jobs write and share"
    )
    options.add_argument(
        "--output", help="new folder for the whole result; else its top is shown"
    )
    options.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser = argparse.ArgumentParser(
        prog="townmark", description="Resolve city names to places."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        commands.add_parser(
            name, parents=[options], help=summary, description=description
        )
    commands.choices["restore_lookup"].add_argument(
        "--version", type=int, help="backup number"
    )
    commands.choices["diff_saved_versions"].add_argument(
        "--between",
        type=int,
        nargs=2,
        default=(),
        metavar="N",
        help="two backup numbers",
    )
    commands.choices["undo_spelling_variants"].add_argument(
        "--step", choices=VARIANT_STEPS
    )
    commands.choices["mint_ruling_model"].add_argument(
        "--holdout-start",
        type=date.fromisoformat,
        default=HOLDOUT_START,
        help="first day of the rulings to test on",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    name, input_dir, output, file_format = map(
        options.pop, ("job", "input", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"townmark {name}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    for column in InputTables(spark, input_dir).missing_columns():
        log.warning("the input lacks %s, which is read as null", column)
    result_df = JOBS[name](spark, input_dir, **options)
    if output:
        write_files(result_df, output, file_format)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
