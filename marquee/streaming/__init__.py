"""Structured Streaming jobs over the landing folder.

Each landed table arrives as ``<table>*.parquet`` in one landing folder, files or
folders of part files; a stream picks up new files in landing order. Progress is
saved in a checkpoint folder, so a stopped job resumes where it stopped,
without losing or repeating rows. Jobs run with ``availableNow`` triggers:
they drain what has landed and stop, as a scheduled job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landed_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 16) -> DataFrame:
    """A streaming DataFrame over the files of one landed table."""
    landed = f"{landing_dir.rstrip('/')}/{table}*.parquet"
    return (spark.readStream.schema(spark.read.parquet(landed).schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landed))
