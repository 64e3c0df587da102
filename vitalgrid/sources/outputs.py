"""Versioned outputs that are replaced atomically on rerun.

An output is a folder of numbered versions. A version is committed once its marker file exists, and readers use the
latest committed version. A failed run therefore leaves the previous result intact, and nothing is ever deleted.
Concurrent writes to the same output are not supported.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.sources import files

COMMIT_MARKER = "_FINISHED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-([\w.-]+))?")


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedOutput:
    """Manages the output versions stored under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def _started(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
            ),
        )
        return sorted(
            Version(int(match[1]), match[2] or "", f"{self.path}/{match[0]}")
            for match in matches
        )

    @functools.cached_property
    def _unused_numbers(self) -> Iterator[int]:
        return itertools.count(
            max((version.number for version in self._started()), default=0) + 1
        )

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in reversed(self._started()):
            if files.exists(self.spark, f"{version.path}/{COMMIT_MARKER}"):
                yield version

    def current(self) -> Version:
        """Return the latest committed version."""
        version = next(self.finished(), None)
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished output.")
        return version

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the ``with`` block succeeds."""
        number = next(self._unused_numbers)
        name = f"v{number:06d}-{label}" if label else f"v{number:06d}"
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', unlike {label!r}."
            )
        version = Version(number, label, f"{self.path}/{name}")
        yield version
        files.touch(self.spark, f"{version.path}/{COMMIT_MARKER}")


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Atomically replace the Parquet table at ``path`` and return a DataFrame backed by the written files."""
    with VersionedOutput(df.sparkSession, path).new_version() as version:
        df.write.parquet(version.path, partitionBy=partition_by)
    return (
        df.sparkSession.read.schema(df.schema).parquet(version.path).select(df.columns)
    )


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest table version that ``save_table`` committed at ``path``."""
    return spark.read.parquet(VersionedOutput(spark, path).current().path)
