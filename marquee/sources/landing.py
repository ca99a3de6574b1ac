"""The landing zone: raw API responses stored one row per HTTP response.

Each landed table holds ``request_id``, an optional subject id taken from the
request, ``fetched_at`` (event time), ``landed_at`` and the raw JSON ``body``.
Tables are read lazily from ``<root>/<name>.parquet`` so that filters and
column selections reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Landed detail tables and the column that names their subject in the request.
DETAIL_SUBJECTS = {
    "movie_responses": "movie_id",
    "credit_responses": "movie_id",
    "keyword_responses": "movie_id",
    "person_responses": "person_id",
    "company_responses": "company_id",
    "keyword_detail_responses": "keyword_id",
}

OTHER_TABLES = ["genre_responses", "discover_pages", "movie_snapshot", "people_snapshot",
                "predict_requests", "search_requests"]


def kind_of(table: str) -> str:
    """``movie_responses`` -> ``movie``."""
    return table.removesuffix("_responses")


@dataclass(frozen=True)
class Landing:
    """A folder of landed tables."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in DETAIL_SUBJECTS or name in OTHER_TABLES:
            return self.table(name)
        raise AttributeError(name)
