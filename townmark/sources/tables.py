"""Versioned output tables with atomic commits.

Plain files cannot be updated in place safely, so every write goes to a new folder under ``data/``
and becomes visible once a manifest under ``versions/`` references it. Partial writes are never
committed. Nothing is overwritten, so earlier versions stay readable until they are expired.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from townmark.sources import filesystem
from townmark.sources.formats import NO_SUCCESS_MARKER_OPTIONS, read_files, write_files

log = logging.getLogger(__name__)

# Property listing the versions of other tables that a version references, keyed by table.
REFERENCES_KEY = "refers"

# Appended tables are compacted once they exceed this many data folders.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class TableVersion:
    """Manifest of one table version: its data folders, schema, file format and properties."""

    folders: list[str]
    schema: dict
    file_format: str
    properties: dict = field(default_factory=dict)


class VersionedTable:
    """A snapshot of a table at the time it was opened, plus this instance's own commits.

    Versions are numbered from 1. If another writer has committed since, the next commit raises
    ``FileExistsError`` to prevent a lost update. Properties named in ``lasting`` are inherited from
    the previous version unless a commit overrides them. ``options`` are passed to the file writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lasting: Sequence[str] = (),
        options: dict | None = None,
    ):
        self.spark = spark
        self.path = path
        self.lasting = lasting
        self.options = NO_SUCCESS_MARKER_OPTIONS | (options or {})
        names = filesystem.list_names(spark, f"{path}/versions")
        manifests = [name for name in names if re.fullmatch(r"\d+\.json", name)]
        self.latest = max(
            (int(name.removesuffix(".json")) for name in manifests), default=0
        )

    def exists(self) -> bool:
        return self.latest > 0

    def numbers(self) -> range:
        return range(1, self.latest + 1)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"

    def version(self, number: int | None = None) -> TableVersion:
        """Load the manifest of a committed version, defaulting to the latest."""
        number = self.latest if number is None else number
        if number not in self.numbers():
            raise LookupError(f"{self.path} has no committed version {number}")
        return TableVersion(
            **json.loads(filesystem.read_text(self.spark, self._version_file(number)))
        )

    def properties(self) -> dict:
        """Return the latest version's properties, or an empty dict before the first commit."""
        return self.version().properties if self.exists() else {}

    def rows(self, version: TableVersion) -> DataFrame:
        """Read the rows of a committed or staged version."""
        paths = [f"{self.path}/{folder}" for folder in version.folders]
        schema = StructType.fromJson(version.schema)
        return read_files(self.spark, paths, schema, version.file_format)

    def read(self, number: int | None = None) -> DataFrame:
        return self.rows(self.version(number))

    def stage(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> TableVersion:
        """Write rows to a new data folder that is invisible to readers until committed."""
        folder = "data/" + filesystem.generate_folder_name(f"{self.path}/data")
        write_files(
            rows, f"{self.path}/{folder}", file_format, partition_by, self.options
        )
        return TableVersion([folder], rows.schema.jsonValue(), file_format)

    def discard(self, staged: TableVersion) -> None:
        """Delete the data of a newly staged version that will not be committed."""
        filesystem.remove_if_owned(self.spark, f"{self.path}/{staged.folders[0]}")

    def commit(self, version: TableVersion, properties: dict | None = None) -> None:
        """Atomically commit a staged version and its properties as the latest version."""
        previous_properties = self.properties() if self.lasting else {}
        inherited = {
            name: value
            for name, value in previous_properties.items()
            if name in self.lasting
        }
        manifest = json.dumps(
            asdict(version) | {"properties": inherited | (properties or {})}
        )
        filesystem.create_text_file(
            self.spark, self._version_file(self.latest + 1), manifest
        )
        self.latest += 1
        log.info("committed version %d of %s", self.latest, self.path)

    @contextmanager
    def replacing(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Stage an overwrite, yield its rows for validation, and commit unless the block raises."""
        version = self.stage(rows)
        yield self.rows(version)
        self.commit(version)

    def replace(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        properties: dict | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result."""
        version = self.stage(rows, file_format)
        self.commit(version, properties)
        return self.rows(version)

    def append(self, rows: DataFrame, properties: dict | None = None) -> None:
        """Append rows as a new version without copying existing data.

        Empty input adds no folder, and commits a version only if the properties change.
        """
        staged = self.stage(rows)
        properties = properties or {}
        if not self.exists():
            self.commit(staged, properties)
            return
        current = self.version()
        if not self.rows(staged).isEmpty():
            self.commit(
                replace(staged, folders=current.folders + staged.folders), properties
            )
            return
        self.discard(staged)
        if current.properties | properties != current.properties:
            self.commit(current, properties)

    def appended_since(self, number: int) -> DataFrame:
        """Read the rows in data folders added since the given version."""
        version = self.version()
        previous_folders = set(self.version(number).folders)
        new_folders = [
            folder for folder in version.folders if folder not in previous_folders
        ]
        return self.rows(replace(version, folders=new_folders))

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame], spare: int = 0
    ) -> None:
        """Merge the newest folders into one if more than ``MAX_FOLDERS`` follow the first ``spare``.

        Compaction is size-tiered: an older folder is included only if it is at most twice the
        combined size of all newer ones. Each row is thus rewritten a logarithmic number of times,
        and a few small appends do not trigger a rewrite of a large table.
        """
        version = self.version()
        if len(version.folders) - spare <= MAX_FOLDERS:
            return
        paths = (f"{self.path}/{folder}" for folder in version.folders)
        sizes = [filesystem.contents(self.spark, path).size for path in paths]
        start = len(sizes) - 2
        while start > spare and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged = self.stage(
            merge_fn(self.rows(replace(version, folders=version.folders[start:])))
        )
        compacted = replace(merged, folders=version.folders[:start] + merged.folders)
        self.commit(compacted, version.properties)
