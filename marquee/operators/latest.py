"""Latest-wins and first-wins selection per key.

``groupBy(key).agg(max(struct(order..., values...)))`` picks, per key, the row
with the greatest ordering tuple. Unlike a ``row_number`` window it
aggregates partially on the map side, so a key holding a large share of all
rows (a title refetched constantly) is reduced to one row per task before the
shuffle and never lands whole in one task. Struct comparison is
lexicographic, which makes ties deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], agg) -> DataFrame:
    keys, order = list(keys), list(order)
    values = [c for c in values if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(agg(F.struct(*order, *values)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in order + values])


def latest_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  order: Sequence[str] = ("fetched_at", "request_id")) -> DataFrame:
    """Per key, the row with the latest ``order`` tuple (ties: higher request id)."""
    return _pick(df, keys, order, values, F.max)


def first_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                 order: Sequence[str] = ("fetched_at", "request_id")) -> DataFrame:
    """Per key, the row with the earliest ``order`` tuple (ties: lower request id)."""
    return _pick(df, keys, order, values, F.min)
