"""Materialize intermediate results in the cluster's shared checkpoint directory.

Writing them out truncates lineage in a way that survives executor loss, and gives the optimizer
accurate size statistics, so that it broadcasts them only when they are small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.files import Location

_intermediates: ContextVar["ScratchFolder | None"] = ContextVar(
    "intermediates", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
    return sc.getCheckpointDir()


class ScratchFolder(Location):
    """A uniquely named temporary directory, deleted on ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession):
        self.path = f"{shared_folder(spark).rstrip('/')}/hirelake-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def keep(self, rows: DataFrame, *, compact: bool = False) -> DataFrame:
        """Materialize ``rows`` in this directory and read them back. ``compact`` uses zstd, which suits long text."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(path, compression="zstd" if compact else None)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self.remove()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a scratch directory for one job or micro-batch and delete it on exit."""
    scratch = ScratchFolder(spark)
    try:
        yield scratch
    finally:
        scratch.discard()


@contextmanager
def freeing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete everything ``materialize`` wrote in this context on exit. Final results must be stored elsewhere."""
    with scratch_folder(spark) as scratch:
        token = _intermediates.set(scratch)
        try:
            yield
        finally:
            _intermediates.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store them until the enclosing ``freeing_intermediates`` or the application exits."""
    return (_intermediates.get() or ScratchFolder(rows.sparkSession)).keep(rows)
