"""Keyed merges into stored tables, written as joins.

Parquet has no MERGE, so every merge computes the rows to add or the new
version of a table as a DataFrame; the caller writes it to a new location
and never over the table it is reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.latest import first_by_key


def new_entities(batch: DataFrame, stored: DataFrame, key: str, columns: Sequence[str],
                 order: Sequence[str] = ("fetched_at", "request_id")) -> DataFrame:
    """Batch rows whose key is not stored; within the batch the first arrival wins.

    The stored row always wins: stored keys are removed with an anti-join.
    Inserting the result and running again adds nothing.
    """
    first = first_by_key(batch, [key], [c for c in columns if c != key], order=order)
    return first.join(stored.select(key), key, "left_anti").select(*columns)


def new_links(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct batch links not already stored, on the full composite key."""
    keys = list(keys)
    return batch.select(*keys).distinct().join(stored.select(*keys), keys, "left_anti")


def keyed_update(stored: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of stored rows that have an update, NULLs included.

    A match marker decides, not ``coalesce``: a NULL update value is written.
    Updates for keys that are not stored are ignored, so the row count never
    changes. ``updates`` must hold one row per key.
    """
    columns = list(columns)
    upd = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_matched"))
    joined = stored.join(upd, key, "left")
    out = [F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in stored.columns]
    return joined.select(*out)


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that differ in any column from the row of ``before`` with the same key."""
    old = before.select(key, F.struct(*before.columns).alias("_before"))
    return after.join(old, key).where(~F.struct(*before.columns).eqNullSafe(F.col("_before"))).select(*before.columns)
