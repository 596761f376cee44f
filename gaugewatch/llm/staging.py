"""Tables written once to the cluster's shared folder and read back.

A written table cuts the lineage: work that follows survives a lost executor
without repeating what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugewatch.session import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
