"""Broadcast a fixed-size model to the executors."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model with its class definitions and return a loader for tasks to call."""
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast_model.value)
