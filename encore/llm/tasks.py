"""Python code on executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

import encore

_HOME = os.path.dirname(os.path.dirname(os.path.abspath(encore.__file__)))


def share_package(spark: SparkSession) -> None:
    """Put this package's folder on the import path of the session's Python workers.

    Local workers then find the package wherever the session was started. On a cluster, install
    the package on the executors or pass it with ``--py-files``.
    """
    paths = spark.sparkContext.environment
    known = paths.get("PYTHONPATH", "").split(os.pathsep)
    if _HOME not in known:
        paths["PYTHONPATH"] = os.pathsep.join([_HOME, *filter(None, known)])


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str
) -> DataFrame:
    """``df.mapInArrow`` with a function of this package."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)
