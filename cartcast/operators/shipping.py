"""Serialization helpers for shipping Python code to executors."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose module is registered for pickling by value.

    By default, Spark would serialize only the name of its class, not the definition.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
