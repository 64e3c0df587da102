"""Broadcast models and vocabularies, whose size is independent of the corpus size."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValueWrapper:
    """Serialises a value with cloudpickle and unpickles as that value.

    Broadcasts use plain pickle, which serialises classes by reference rather than by value.
    """

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))
