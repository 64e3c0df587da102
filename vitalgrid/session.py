"""SparkSession creation and default configuration for vitalgrid jobs."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULTS = {
    "spark.app.name": "vitalgrid",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single row often holds a whole matrix, so limit Arrow batches by size in bytes.
    _BATCH_LIMIT: "4m",
    # One job generates more classes than the default codegen cache holds, and each epoch or micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on ``DEFAULTS``, so any other session also works."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def set_default_arrow_batch_limit(spark: SparkSession) -> None:
    """Apply the Arrow batch size limit from ``DEFAULTS`` unless the session already sets one.

    Spark would otherwise send each Python worker up to 64 MB per batch, and both the JVM and the worker hold
    several copies of it.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, DEFAULTS[_BATCH_LIMIT])


def get_arrow_batch_bytes(spark: SparkSession) -> int:
    """Return the session's maximum Arrow batch size in bytes."""
    size, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(_BATCH_LIMIT).strip().lower()
    ).groups()
    return int(size) * 1024 ** ["", *"kmgtp"].index(unit)
