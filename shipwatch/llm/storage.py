"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once as Parquet and read it back, which cuts its lineage and survives lost executors."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
