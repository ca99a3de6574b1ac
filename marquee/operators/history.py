"""The past values of movies: what the catalog said at any time before its last refresh.

A refresh overwrites the changing columns of a movie. Every response it was fetched from is
still landed, so the values can be told apart by the period in which they held.

A title that is refetched constantly may own a large share of all responses. Rows are therefore
compared with their neighbours within one day, and days with each other through one row each;
no task orders all rows of a movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import strict_date
from marquee.operators.latest import latest_by_key
from marquee.operators.normalize import parsed_bodies
from marquee.schemas import MOVIE_BODY
from marquee.sources.payloads import valid_responses

HISTORY_COLUMNS = ["popularity", "revenue", "status", "vote_average", "vote_count", "release_date"]


def _with_neighbour(rows: DataFrame, value: str, name: str, step: int) -> DataFrame:
    """Add ``name``: ``value`` of the movie's row before (``step`` -1) or after (1) in time; NULL if there is none.

    ``rows`` has one row per ``movie_id`` and ``fetched_at``, the latter's ``day``, and no NULL in ``value``.
    """
    edge = F.max_by if step < 0 else F.min_by
    within = Window.partitionBy("movie_id", "day").orderBy("fetched_at")
    days = Window.partitionBy("movie_id").orderBy("day")
    edges = (rows.groupBy("movie_id", "day").agg(edge(value, "fetched_at").alias("edge"))
             .select("movie_id", "day", F.lag("edge", -step).over(days).alias("edge")))
    return (rows.withColumn(name, F.lag(value, -step).over(within)).join(edges, ["movie_id", "day"])
            .withColumn(name, F.coalesce(name, "edge")).drop("edge"))


def movie_history(movie_responses: DataFrame) -> DataFrame:
    """Per movie, the periods in which its changing columns kept their values.

    A period starts with the first response that differs from the one before and ends
    (``valid_to``) where the next one starts; the last has no end. Of responses fetched at the same time
    the one with the highest request id counts. Late rows take their place by ``fetched_at``.
    """
    body = T.StructType([f for f in MOVIE_BODY if f.name in HISTORY_COLUMNS])
    valid = valid_responses(movie_responses).withColumn("at", F.struct("movie_id", "fetched_at", "request_id"))
    m = F.col("m")
    values = [strict_date(m[c]).alias(c) if c == "release_date" else m[c].alias(c) for c in HISTORY_COLUMNS]
    read = parsed_bodies(valid, "at", body, "m").select("at.*", F.struct(*values).alias("held"))
    states = latest_by_key(read, ["movie_id", "fetched_at"], ["held"], order=("request_id",)).select(
        "movie_id", "fetched_at", F.to_date("fetched_at").alias("day"), "held")
    starts = _with_neighbour(states, "held", "before", -1).where(~F.col("held").eqNullSafe(F.col("before"))).drop("before")
    return _with_neighbour(starts, "fetched_at", "valid_to", 1).select(
        "movie_id", F.col("fetched_at").alias("valid_from"), "valid_to", *[F.col("held")[c].alias(c) for c in HISTORY_COLUMNS])
