"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import new_run_dir


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame to the session's shared folder and read it back.

    Later steps start from the files, so a lost executor repeats only what it was doing.
    """
    path = new_run_dir(frame.sparkSession, "llm") + "/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def joinable(frame: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """A stored frame of narrow rows, marked for broadcast if it has at most ``rows`` of them."""
    return F.broadcast(frame) if frame.count() <= rows else frame
