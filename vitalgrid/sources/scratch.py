"""Scratch storage for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import functools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.sources import files

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalgrid-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path under the shared folder."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    folder = f"{get_shared_folder(spark)}/vitalgrid-output-{uuid.uuid4().hex}"
    log.info("No output folder given; writing to %s", folder)
    return folder


def _new_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, get_shared_folder(spark), "vitalgrid-scratch-")


_application_folder = functools.cache(_new_scratch_folder)
_block_folder: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created in the ``with`` block when it exits, rather than at application exit."""
    with closing(_new_scratch_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result."""
    folder = _block_folder.get() or _application_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back. ``compression`` defaults to the session's codec.

    This truncates lineage like a checkpoint, and also gives later steps column pruning and accurate size statistics.
    """
    return _materialize_at(df, new_scratch_path(df.sparkSession), compression)


def _materialize_at(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``stages`` in order, materializing each result and deleting it once the next one is written."""
    spark, previous_folder = df.sparkSession, None
    for stage in stages:
        folder = _new_scratch_folder(spark)
        with short_lived_scratch(spark):
            df = _materialize_at(stage(df), f"{folder.path}/rows")
        if previous_folder:
            previous_folder.close()
        previous_folder = folder
    return df
