"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from townmark.sources.formats import NO_SUCCESS_MARKER_OPTIONS, read_files, write_files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not checkpoint_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="townmark-"))
        return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back for accurate size statistics."""
    path = f"{get_scratch_dir(rows.sparkSession)}/table-{uuid4().hex}"
    write_files(rows, path, options=NO_SUCCESS_MARKER_OPTIONS)
    return read_files(rows.sparkSession, [path], rows.schema)
