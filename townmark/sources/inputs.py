"""Access to the tables in the input directory."""

from pyspark.sql import DataFrame, SparkSession

from townmark.sources import filesystem
from townmark.sources.formats import READ_OPTIONS, read_files
from townmark.sources.schemas import SCHEMAS


class InputTables:
    """Tables named ``<table>.parquet`` or ``<table>.csv``, each a file or a directory of files."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = input_dir
        self._digests: dict[str, str | None] = {}

    def _find(self, table: str) -> tuple[str, str] | None:
        for file_format in READ_OPTIONS:
            path = f"{self.folder}/{table}.{file_format}"
            if filesystem.exists(self.spark, path):
                return path, file_format
        return None

    def has(self, table: str) -> bool:
        return self._find(table) is not None

    def locate(self, table: str) -> tuple[str, str]:
        """Return the table's path and file format."""
        location = self._find(table)
        if location is None:
            raise FileNotFoundError(
                f"{self.folder} has neither {table}.parquet nor {table}.csv"
            )
        return location

    def read(self, table: str) -> DataFrame:
        path, file_format = self.locate(table)
        return read_files(self.spark, [path], SCHEMAS[table], file_format)

    def read_if_any(self, table: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it does not exist."""
        return (
            self.read(table)
            if self.has(table)
            else read_files(self.spark, [], SCHEMAS[table])
        )

    def missing_columns(self) -> list[str]:
        """Return the schema columns missing from the Parquet inputs, which are read as null."""
        missing = []
        for table in filter(self.has, SCHEMAS):
            path, file_format = self.locate(table)
            if file_format == "parquet" and self.contents(table).size > 0:
                actual_columns = {
                    name.lower() for name in self.spark.read.parquet(path).columns
                }
                expected_columns = SCHEMAS[table].names
                missing += [
                    f"{table}.{name}"
                    for name in expected_columns
                    if name not in actual_columns
                ]
        return missing

    def contents(self, table: str) -> filesystem.ContentSummary:
        path, _ = self.locate(table)
        return filesystem.contents(self.spark, path)

    def digest(self, table: str) -> str | None:
        """Return the digest of the table's files, cached on first use, or None if it is missing."""
        if table not in self._digests:
            location = self._find(table)
            self._digests[table] = location and filesystem.digest(
                self.spark, location[0]
            )
        return self._digests[table]
