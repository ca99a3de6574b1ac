"""CSV exports and CSV-based backfills of the catalog.

* :func:`snapshot_export` writes the movies of one release window with
  their top-billed actors, genres, companies and details as six CSV tables,
  replacing earlier files.
* :func:`csv_append` appends batches of movie rows to a headed CSV table.
* :func:`backfill_keywords` / :func:`backfill_people` derive the links of all
  stored movies from landed responses, then the dimension rows those links
  need, and append both to CSV tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import discovery as D
from marquee.operators import normalize as N
from marquee.sources import csv as CSV
from marquee.sources.landing import Landing

ACTORS = schemas.struct_of(("actor_id", schemas.L), ("gender", schemas.I), ("name", schemas.S),
                         ("popularity", schemas.D))
MOVIE_ACTORS = schemas.struct_of(("movie_id", schemas.L), ("actor_id", schemas.L))


def snapshot_export(landing: Landing, out: str, first_day: dt.date = dt.date(2025, 10, 1),
                    last_day: dt.date = dt.date(2025, 10, 31)) -> dict[str, DataFrame]:
    """Write six CSV tables for the movies listed in a release window; returns them read back."""
    spark = landing.spark
    listed = D.discover_ids(landing.discover_pages, first_day, last_day).select("movie_id").distinct()
    cur = N.current_movies(landing.movie_responses).join(listed, "movie_id", "left_semi")
    movies = N.details_from_current(cur)
    cast = N.top_billed_cast(landing.credit_responses).join(listed, "movie_id", "left_semi") \
        .join(movies.select("movie_id"), "movie_id", "left_semi")
    genres = N.genres_from_current(cur)
    companies = N.productions_from_current(cur)
    actors = N.actor_details(landing.person_responses).join(
        cast.select("actor_id").distinct(), "actor_id", "left_semi")
    productions = N.production_details(landing.company_responses).join(
        companies.select("production_id").distinct(), "production_id", "left_semi")
    tables = {
        "movies": (movies, schemas.MOVIES), "movie_actors": (cast, MOVIE_ACTORS),
        "actors": (actors, ACTORS), "movie_genres": (genres, schemas.MOVIE_GENRES),
        "movie_productions": (companies, schemas.MOVIE_PRODUCTIONS),
        "productions": (productions, schemas.PRODUCTIONS),
    }
    for name, (df, _) in tables.items():
        CSV.overwrite_csv(df, f"{out}/{name}")
    return {name: CSV.read_csv_table(spark, f"{out}/{name}", schema) for name, (_, schema) in tables.items()}


def csv_append(batches: list[DataFrame], path: str) -> DataFrame:
    """Append each batch to the headed CSV table at ``path`` (created by the first)."""
    spark = batches[0].sparkSession
    for batch in batches:
        CSV.append_csv(batch, path)
    return CSV.read_csv_table(spark, path, schemas.MOVIES)


def movie_details_fetched(responses: DataFrame, before: str | None = None, since: str | None = None) -> DataFrame:
    """movie_details computed only from responses fetched in a time range."""
    rows = responses
    if before:
        rows = rows.where(F.col("fetched_at") < F.lit(before).cast("timestamp_ntz"))
    if since:
        rows = rows.where(F.col("fetched_at") >= F.lit(since).cast("timestamp_ntz"))
    return N.movie_details(rows)


def backfill_keywords(landing: Landing, stored_ids: DataFrame, out: str) -> DataFrame:
    """Keyword links of every stored movie, then their keyword rows, appended to CSV tables."""
    links = N.movie_keywords(landing.keyword_responses).join(stored_ids, "movie_id", "left_semi")
    links.write.mode("overwrite").parquet(f"{out}/_staged/movie_keywords")
    links = landing.spark.read.parquet(f"{out}/_staged/movie_keywords")
    keywords = N.keyword_details(landing.keyword_detail_responses).join(
        links.select("keyword_id").distinct(), "keyword_id", "left_semi")
    CSV.append_csv(links, f"{out}/movie_keywords")
    CSV.append_csv(keywords, f"{out}/keywords")
    return links


def backfill_people(landing: Landing, stored_ids: DataFrame, out: str) -> DataFrame:
    """Credit links of every stored movie, then their people rows, appended to CSV tables."""
    links = N.movie_people(landing.credit_responses).join(stored_ids, "movie_id", "left_semi")
    links.write.mode("overwrite").parquet(f"{out}/_staged/movie_people")
    links = landing.spark.read.parquet(f"{out}/_staged/movie_people")
    people = N.person_details(landing.person_responses).join(
        links.select("person_id").distinct(), "person_id", "left_semi")
    CSV.append_csv(links, f"{out}/movie_people")
    CSV.append_csv(people, f"{out}/people")
    return links

