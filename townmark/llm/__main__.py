"""Run a corpus job: ``python -m townmark.llm JOB --input DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from townmark.llm import jobs
from townmark.sources.formats import write_files

JOBS = (
    jobs.importance_resampling,
    jobs.host_quality_rules,
    jobs.toxicity_scores,
    jobs.ngram_jaccard_join,
    jobs.personal_data_spans,
    jobs.balanced_source_mix,
    jobs.bpe_round_trip,
    jobs.article_texts,
    jobs.nearest_embeddings,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="townmark.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        command.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"townmark {options.job.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    write_files(options.job(spark, options.input), options.output)


if __name__ == "__main__":
    main()
