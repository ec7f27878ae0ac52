"""Review records as an unbounded stream of arriving files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewrec.sources.schemas import REVIEW_SCHEMA


def stream_path(path: str) -> str:
    """A file-stream path for a table that is a folder or a single file.

    A folder is watched for new files. A single file is matched by a
    one-alternative glob, because the file source lists a pattern's parent
    folder rather than opening a plain file path.
    """
    if os.path.isdir(path) or "://" in path:
        return path
    parent, name = os.path.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw review records arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
