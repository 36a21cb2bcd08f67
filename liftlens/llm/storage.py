"""Tables written part-way through a job, so that a lost executor costs one stage and not the whole lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlens.session import run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared working folder and read it back."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
