"""Readers and writers for the supported file formats, always with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting with whitespace preserved. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}

# For directories that are published only once complete, and so need no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Spark reads "" as null unless nullValue is set to a sentinel, here a Unicode noncharacter.
# A header that does not match the schema raises an error instead of silently swapping columns.
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\uffff",
        "enforceSchema": "false",
    },
}


def read_files(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    return spark.read.load(paths, file_format, schema, **READ_OPTIONS[file_format])


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> None:
    """Write a DataFrame to a new directory, failing if the path already exists."""
    options = _WRITE_OPTIONS[file_format] | (options or {})
    df.write.save(
        path, file_format, "errorifexists", list(partition_by) or None, **options
    )
