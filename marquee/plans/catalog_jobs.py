"""Jobs that build and maintain the stored catalog.

The stored catalog is a folder with one Parquet table per catalog table.

* :func:`bootstrap_load` types the CSV exports of movies and people, seeds
  the four roles and writes all ten tables (empty ones with their schema).
* :func:`incremental_ingest` adds newly discovered movies that pass the
  budget gate, with their links and unseen people, companies, keywords and
  genres. All new rows are staged (written) before the first append,
  so no anti-join sees its own output, and ``movies`` is appended last: a
  rerun after a crash re-derives the missing links of movies that are not
  stored yet, and a complete rerun adds nothing.
* :func:`catalog_refresh` applies keyed updates to a copy of the catalog and
  writes only the parts of it that change, never over the files it reads.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import catalog as C
from marquee.operators import discovery as D
from marquee.operators import merge as M
from marquee.operators import normalize as N
from marquee.sources import snapshots as S
from marquee.sources.landing import Landing
from marquee.sources.tables import KeyedTable, read_if_stored

# Tables written by the ingest, in append order: dimensions, links, movies last.
INGEST_ORDER = ["genres", "people", "productions", "keywords",
                "movie_genres", "movie_productions", "movie_keywords", "movie_people", "movies"]
AUDITED = ["movies", "movie_genres", "movie_productions", "movie_keywords", "movie_people",
           "people", "productions", "keywords"]
DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR = 2026, 2036


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema, _ = schemas.CATALOG_TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.CATALOG_TABLES[name][0])


# ---------------------------------------------------------------- bootstrap

def bootstrap_tables(landing: Landing) -> dict[str, DataFrame]:
    spark = landing.spark
    tables = {name: empty_table(spark, name) for name in schemas.CATALOG_TABLES}
    tables["movies"] = S.load_movies(landing.movie_snapshot)
    tables["people"] = S.load_people(landing.people_snapshot)
    tables["roles"] = C.roles_table(spark)
    return tables


def bootstrap_load(landing: Landing, catalog_path: str) -> C.Catalog:
    """Write the typed catalog of the CSV exports, or add what a stored one lacks.

    Stored rows stay as they are, so loading twice equals loading once and a live
    catalog keeps what was ingested since. Rejected lines and repeated keys are written
    to ``_report`` beside the tables.
    """
    for name, df in bootstrap_tables(landing).items():
        stored = read_if_stored(landing.spark, f"{catalog_path}/{name}")
        if stored is not None:
            keys = schemas.CATALOG_TABLES[name][1]
            df = df.join(stored.select(*keys), keys, "left_anti")
        _typed(df, name).write.mode("append").parquet(f"{catalog_path}/{name}")
    rejected = reduce(DataFrame.unionByName, [
        S.rejected_lines(landing.movie_snapshot, "movie_id").withColumn("table_name", F.lit("movies")),
        S.rejected_lines(landing.people_snapshot, "person_id").withColumn("table_name", F.lit("people"))])
    repeated = reduce(DataFrame.unionByName, [
        S.repeated_keys(landing.movie_snapshot, "movie_id").withColumnRenamed("movie_id", "id")
        .withColumn("table_name", F.lit("movies")),
        S.repeated_keys(landing.people_snapshot, "person_id").withColumnRenamed("person_id", "id")
        .withColumn("table_name", F.lit("people"))])
    rejected.write.mode("overwrite").parquet(f"{catalog_path}/_report/rejected_lines")
    repeated.write.mode("overwrite").parquet(f"{catalog_path}/_report/repeated_keys")
    return C.Catalog.read(landing.spark, catalog_path)


# ---------------------------------------------------------------- ingest

def discovered_years(pages: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(movie_id, year) with the first year whose windows list the id."""
    listed = D.discover_ids(pages, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))
    return listed.groupBy("movie_id").agg(F.min(F.year("start_date")).alias("year"))


def _pending_path(catalog_path: str, name: str) -> str:
    return f"{catalog_path}/_pending/{name}"


def incremental_ingest(landing: Landing, catalog_path: str, staging_path: str,
                       first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR) -> dict[str, DataFrame]:
    """Append new rows to the stored catalog; returns the staged rows read back.

    Each stage is written before the next one reads it: admitted movies, their links, the
    dimension rows these name, then the links that have both. A link whose person, company,
    keyword or genre has no row yet waits in ``_pending`` beside the tables and is added by the
    first run that finds the row. Besides the catalog columns, movies and links carry ``year``,
    the first year whose discovery windows listed the movie: the year in which a
    year-by-year run would insert it.
    """
    spark = landing.spark
    stored = C.Catalog.read(spark, catalog_path)
    staged: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{staging_path}/{name}")
        staged[name] = spark.read.parquet(f"{staging_path}/{name}")
        return staged[name]

    found = discovered_years(landing.discover_pages, first_year, last_year).join(
        stored.movies.select("movie_id"), "movie_id", "left_anti")
    current = N.current_movies(landing.movie_responses.join(found.select("movie_id"), "movie_id", "left_semi"))
    admitted = stage("admitted", current.where(F.coalesce("m.budget", F.lit(0.0)) > C.MIN_BUDGET).join(found, "movie_id"))
    ids = admitted.select("movie_id", "year")
    stage("movies", N.details_from_current(admitted).join(ids, "movie_id"))
    derived = {
        "movie_genres": N.genres_from_current(admitted),
        "movie_productions": N.productions_from_current(admitted),
        "movie_keywords": N.movie_keywords(landing.keyword_responses.join(ids, "movie_id", "left_semi")),
        "movie_people": N.movie_people(landing.credit_responses.join(ids, "movie_id", "left_semi")),
    }
    details = {
        "genres": ("movie_genres", "genre_id", lambda: N.genre_list(landing.genre_responses)),
        "people": ("movie_people", "person_id", lambda: N.person_details(landing.person_responses)),
        "productions": ("movie_productions", "production_id", lambda: N.production_details(landing.company_responses)),
        "keywords": ("movie_keywords", "keyword_id", lambda: N.keyword_details(landing.keyword_detail_responses)),
    }
    for dimension, (name, key, current_rows) in details.items():
        keys = schemas.CATALOG_TABLES[name][1]
        links = stage(f"derived_{name}", derived[name].join(ids, "movie_id")).withColumn("waited", F.lit(False))
        pending = read_if_stored(spark, _pending_path(catalog_path, name))
        if pending is not None:
            links = links.unionByName(pending.select(*links.columns[:-1], F.lit(True).alias("waited")))
        wanted = (links.groupBy(*keys).agg(F.min("year").alias("year"), F.max("waited").alias("waited"))
                  .join(getattr(stored, name).select(*keys), keys, "left_anti"))
        known = getattr(stored, dimension).select(key)
        rows = current_rows().join(known, key, "left_anti")
        if dimension != "genres":  # the genre list is kept whole, the others as far as links name them
            rows = rows.join(wanted.groupBy(key).agg(F.min("year").alias("year")), key)
        known = known.unionByName(stage(dimension, rows).select(key))
        stage(name, wanted.join(known, key, "left_semi"))
        stage(f"held_{name}", wanted.join(known, key, "left_anti"))
    for name in INGEST_ORDER:
        if name == "movies":  # last, and after the waiting links are noted: a rerun then finishes what is missing
            for link, _, _ in details.values():
                (staged[f"held_{link}"].drop("waited").write.mode("overwrite")
                 .parquet(_pending_path(catalog_path, link)))
        _typed(staged[name], name).write.mode("append").parquet(f"{catalog_path}/{name}")
    return staged


def load_audit(staged: dict[str, DataFrame], spark: SparkSession, first_year: int = DEFAULT_FIRST_YEAR,
               last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """(year, table_name, staged, inserted) for every year and audited table, zeros included.

    Rows carry the year a year-by-year run would derive them in. ``staged``
    counts the link rows of the year's admitted movies as derived, ``inserted``
    those of them that were not stored before, including links that still wait
    for a dimension row. Dimension keys already stored, or inserted in an
    earlier year, were removed while staging.
    """
    def inserted(name: str) -> DataFrame:
        if f"held_{name}" not in staged:
            return staged[name]
        return staged[name].unionByName(staged[f"held_{name}"]).where("NOT waited")

    def per_year(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.groupBy("year").agg(F.count(F.lit(1)).alias(column)).withColumn("table_name", F.lit(name))

    staged_counts = reduce(DataFrame.unionByName, [
        per_year(staged.get(f"derived_{name}", staged[name]), name, "staged") for name in AUDITED])
    inserted_counts = reduce(DataFrame.unionByName, [per_year(inserted(name), name, "inserted") for name in AUDITED])
    grid = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year")).select(
        "year", F.explode(F.array(*[F.lit(t) for t in AUDITED])).alias("table_name"))
    joined = (grid.join(staged_counts, ["year", "table_name"], "left")
              .join(inserted_counts, ["year", "table_name"], "left"))
    return joined.select("year", "table_name", F.coalesce("staged", F.lit(0)).cast("long").alias("staged"),
                         F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"))


# ---------------------------------------------------------------- refresh

def refreshed_tables(landing: Landing, stored: C.Catalog, add_genres: bool = True, refresh_movies: bool = True,
                     refresh_people: bool = True) -> dict[str, DataFrame]:
    """The catalog after a refresh (lazy): new genres, cohort movies and credited people updated."""
    out = stored.tables()
    if add_genres:
        new = N.genre_list(landing.genre_responses).join(stored.genres.select("genre_id"), "genre_id", "left_anti")
        out["genres"] = stored.genres.unionByName(new)
    cohort = C.refresh_cohort(stored.movies)
    if refresh_movies:
        updates = N.movie_details(landing.movie_responses).join(cohort, "movie_id", "left_semi")
        out["movies"] = M.keyed_update(stored.movies, updates, "movie_id", schemas.CHANGING_MOVIE_COLUMNS)
    if refresh_people:
        credited = (N.movie_people(landing.credit_responses).join(cohort, "movie_id", "left_semi")
                    .select("person_id").distinct())
        updates = (N.person_details(landing.person_responses).join(credited, "person_id", "left_semi")
                   .select("person_id", F.when(~F.isnan("popularity"), F.col("popularity")).alias("popularity")))
        out["people"] = M.keyed_update(stored.people, updates, "person_id", ["popularity"])
    return out


def catalog_refresh(landing: Landing, catalog_path: str, new_path: str, buckets: int = 16, **switches) -> C.Catalog:
    """Keep a refreshed copy of the catalog at ``new_path``; the input catalog is left as it was.

    The first refresh copies all tables. Movies and people are dealt to ``buckets`` by key, and a refresh rewrites only
    the buckets in which a row changed. Rows that the input has gained since the last refresh are added.
    """
    spark = landing.spark

    def staged(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{new_path}/_staged/{name}")
        return spark.read.parquet(f"{new_path}/_staged/{name}")

    def add_missing(name: str, rows: DataFrame) -> None:
        keys = schemas.CATALOG_TABLES[name][1]
        if name in keyed:
            new = staged(name, rows.join(keyed[name].read().select(*keys), keys, "left_anti"))
            keyed[name].replace(new, new)
            return
        known = read_if_stored(spark, f"{new_path}/{name}")
        rows = rows if known is None else staged(name, rows.join(known.select(*keys), keys, "left_anti"))
        _typed(rows, name).write.mode("append").parquet(f"{new_path}/{name}")

    keyed = {name: KeyedTable(spark, f"{new_path}/{name}", schemas.CATALOG_TABLES[name][0], key, buckets)
             for name, key in C.KEYED_WHEN_REFRESHED.items()}
    for name, rows in C.Catalog.read(spark, catalog_path).tables().items():
        add_missing(name, rows)
    stored = C.Catalog.read(spark, new_path)
    refreshed = refreshed_tables(landing, stored, **switches)
    changes = {}  # all worked out before the first is written: people depend on the movies as stored
    for name, key in C.KEYED_WHEN_REFRESHED.items():
        if refreshed[name] is not getattr(stored, name):
            changes[name] = staged(f"changed_{name}", M.changed_rows(getattr(stored, name), refreshed[name], key))
    add_missing("genres", refreshed["genres"])
    for name in reversed(changes):
        keyed[name].replace(changes[name], changes[name])
    return C.Catalog.read(spark, new_path)


def build_catalog(landing: Landing, root: str) -> C.Catalog:
    """Bootstrap, ingest with the default years, then refresh with every switch on."""
    bootstrap_load(landing, f"{root}/stored")
    incremental_ingest(landing, f"{root}/stored", f"{root}/staging")
    return catalog_refresh(landing, f"{root}/stored", f"{root}/current")


# ---------------------------------------------------------------- backfills

def backfill_revenue_status(landing: Landing, stored_movies: DataFrame) -> DataFrame:
    """Stored movies with revenue and status refilled for the budget cohort."""
    cohort = C.backfill_cohort(stored_movies).select("movie_id")
    updates = N.movie_details(landing.movie_responses).join(cohort, "movie_id", "left_semi")
    return M.keyed_update(stored_movies, updates, "movie_id", ["revenue", "status"])
