"""Intermediate results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiln.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    The plan behind it then runs once, a lost executor costs no recomputation
    of earlier steps, and later readers fetch only the columns they need.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
