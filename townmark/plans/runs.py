"""Checkpointing for multi-stage jobs, so that they can resume after the last committed stage."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from townmark.operators import edits
from townmark.sources.tables import VersionedTable

log = logging.getLogger(__name__)


class Run:
    """A resumable job run over fixed inputs. Committed stages are skipped on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.name = folder.rpartition("/")[2]

    def stage(self, name: str, build: Callable[..., DataFrame], *args) -> DataFrame:
        """Return the stage's committed output, first committing ``build(*args)`` if there is none."""
        table = VersionedTable(self.spark, f"{self.folder}/{name}")
        if table.exists():
            log.info("resuming after %s", table.path)
            return table.read()
        return table.replace(build(*args))

    def part(self, name: str) -> "Run":
        """Return a nested run with its own namespace for stage names."""
        return Run(self.spark, f"{self.folder}/{name}")


class StagedLookup(NamedTuple):
    """The intermediate state of a lookup between two stages of a run.

    Most rows are in ``settled``, which no stage of the run can modify, so committing the lookup
    after a stage only requires writing the ``working`` rows.
    """

    settled: DataFrame
    working: DataFrame

    def whole(self) -> DataFrame:
        return edits.insert(self.settled, self.working)

    def after(
        self, run: Run, stage_name: str, transform: Callable[..., DataFrame], *args
    ) -> "StagedLookup":
        """Commit ``transform(working, *args)`` as a stage of the run and return the updated lookup."""
        return self._replace(
            working=run.stage(stage_name, transform, self.working, *args)
        )
