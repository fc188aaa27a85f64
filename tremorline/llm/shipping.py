"""Broadcast models to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions, which a plain broadcast pickles only by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
