"""Key rules of the catalog checked as queries instead of enforced on load.

A load never aborts on a repeated key, a repeated unique name or an orphan
link: it loads what it can and these checks report every violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rows(df: DataFrame, table: str, rule: str, key_value) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     key_value.cast("string").alias("key_value")).distinct()


def bad_keys(rejected: DataFrame, table: str) -> DataFrame:
    """Lines whose key could not be read (key_value is the line number)."""
    return _rows(rejected, table, "bad_key", F.col("line_no"))


def duplicate_keys(repeated: DataFrame, table: str, key: str) -> DataFrame:
    return _rows(repeated, table, "duplicate_key", F.col(key))


def duplicate_names(dim: DataFrame, table: str, key: str, name: str) -> DataFrame:
    """Names held by more than one key, compared exactly."""
    dup = (dim.where(F.col(name).isNotNull()).groupBy(name)
           .agg(F.count_distinct(key).alias("n")).where(F.col("n") > 1))
    return _rows(dup, table, "duplicate_name", F.col(name))


def orphans(links: DataFrame, table: str, parent: DataFrame, key: str) -> DataFrame:
    """Link rows whose ``key`` has no parent row (key_value 'movie_id:other_id')."""
    missing = links.join(parent.select(key), key, "left_anti")
    return _rows(missing, table, "orphan",
                 F.concat(F.col("movie_id").cast("string"), F.lit(":"), F.col(key).cast("string")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
