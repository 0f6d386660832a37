"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table.

    The written files cut the lineage and survive lost executors, and values that depend on how
    rows were split into tasks (row numbers, task numbers) are fixed from here on.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
