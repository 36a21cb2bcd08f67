"""Reading input tables as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liftlens.sources.schemas import INPUT_SCHEMAS
from liftlens.sources.tables import table_path


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a file stream with its declared schema.

    A table stored as a folder is streamed file by file as files land in it;
    a table stored as one file is picked out of ``data_dir`` by name.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)
