"""The catalog and the queries it answers.

A :class:`Catalog` bundles the ten catalog tables. It is built either from
landed responses (each table is the current state the responses describe)
or from stored Parquet tables. Queries take the tables they need, so the
same code serves both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions import text as tx
from marquee.operators import normalize as N
from marquee.sources.landing import Landing
from marquee.sources.tables import KeyedTable

# Targets a model can be trained for.
TARGETS = ("revenue", "popularity", "vote_average")

# Training cohort thresholds: all comparisons strict, a NULL fails.
MIN_BUDGET = 50000
MIN_REVENUE = 50000
MIN_VOTES = 100
RELEASED_AFTER = dt.date(2000, 1, 1)

TOP_IN_PRODUCTION = 10

# Tables that a refreshed catalog keeps in buckets, with their keys.
KEYED_WHEN_REFRESHED = {"movies": "movie_id", "people": "person_id"}


@dataclass
class Catalog:
    movies: DataFrame
    genres: DataFrame
    productions: DataFrame
    people: DataFrame
    keywords: DataFrame
    roles: DataFrame
    movie_genres: DataFrame
    movie_productions: DataFrame
    movie_people: DataFrame
    movie_keywords: DataFrame

    @classmethod
    def from_landing(cls, landing: Landing) -> "Catalog":
        """The current catalog as described by the landed responses."""
        cur = N.current_movies(landing.movie_responses)
        return cls(
            movies=N.details_from_current(cur),
            genres=N.genre_list(landing.genre_responses),
            productions=N.production_details(landing.company_responses),
            people=N.person_details(landing.person_responses),
            keywords=N.keyword_details(landing.keyword_detail_responses),
            roles=roles_table(landing.spark),
            movie_genres=N.genres_from_current(cur),
            movie_productions=N.productions_from_current(cur),
            movie_people=N.movie_people(landing.credit_responses),
            movie_keywords=N.movie_keywords(landing.keyword_responses),
        )

    @classmethod
    def of_training_films(cls, landing: Landing, path: str) -> "Catalog":
        """The landed catalog with only those films that models learn from, and their links.

        Movie responses are parsed once, and what they say of these films is stored in the new folder ``path``. Credits and
        keywords of other films are dropped before they are parsed.
        """
        films = N.details_from_current(N.current_movies(landing.movie_responses), "m")
        cohort_filter(films).select("movie_id", "m").write.parquet(path)
        cur = landing.spark.read.parquet(path)

        def of_films(responses: DataFrame) -> DataFrame:
            return responses.join(cur.select("movie_id"), "movie_id", "left_semi")

        return replace(cls.from_landing(landing), movies=N.details_from_current(cur), movie_genres=N.genres_from_current(cur),
                       movie_productions=N.productions_from_current(cur), movie_people=N.movie_people(of_films(landing.credit_responses)),
                       movie_keywords=N.movie_keywords(of_films(landing.keyword_responses)))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Catalog":
        """Catalog stored as one Parquet table per folder under ``path``."""
        def table(name: str) -> DataFrame:
            if name in KEYED_WHEN_REFRESHED:
                keyed = KeyedTable(spark, f"{path}/{name}", schemas.CATALOG_TABLES[name][0], KEYED_WHEN_REFRESHED[name])
                if keyed.stored():
                    return keyed.read()
            return spark.read.parquet(f"{path}/{name}")

        return cls(**{f.name: table(f.name) for f in fields(cls)})

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def write(self, path: str) -> None:
        for name, df in self.tables().items():
            schema, _ = schemas.CATALOG_TABLES[name]
            df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(f"{path}/{name}")


def roles_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(schemas.ROLE_SEED, schemas.ROLES)


# ---------------------------------------------------------------- counting

def movie_count(movies: DataFrame) -> DataFrame:
    return movies.agg(F.count_distinct("movie_id").alias("movie_count"))


# ---------------------------------------------------------------- title lookup

def _searchable(needle: str) -> Column:
    """Whether a phrase has more than white space."""
    return F.col(needle).isNotNull() & ~F.col(needle).rlike(r"^\s*$")


def title_match(requests: DataFrame, movies: DataFrame, key: str = "request_id",
                phrase: str = "movie_title") -> DataFrame:
    """(request key, movie_id) for titles containing the whole phrase, ignoring case.

    A blank phrase and a NULL title match nothing. Routed through the n-gram
    index (see :mod:`marquee.functions.text`) so no request is compared
    with every title.
    """
    needles = requests.select(key, tx.folded(F.col(phrase)).alias("needle")).where(_searchable("needle"))
    titles = movies.select("movie_id", "title").where(F.col("title").isNotNull())
    index = tx.title_grams(titles, "movie_id", "title")
    wanted = needles.select(key, F.explode(tx.needle_grams(F.col("needle"))).alias("g"))
    routed = tx.route_needles(wanted, key, "g", index)
    candidates = routed.join(index, "gram").select(key, "movie_id")
    checked = (candidates.join(needles, key).join(titles, "movie_id")
               .where(F.contains(tx.folded(F.col("title")), F.col("needle"))))
    return checked.select(key, "movie_id")


def first_title_match(requests: DataFrame, movies: DataFrame, key: str = "request_id",
                      phrase: str = "movie_title") -> DataFrame:
    """The lowest-id matching movie per request, with its title.

    Matches as in :func:`title_match`, whose pairs are never formed: each wanted phrase
    looks up the lowest id among the titles that hold it.
    """
    needles = requests.select(key, tx.folded(F.col(phrase)).alias("needle")).where(_searchable("needle"))
    holders = tx.first_holders(needles.select("needle"), movies.select("movie_id", "title"), "movie_id", "title")
    first = needles.join(holders, "needle").groupBy(key).agg(F.min("movie_id").alias("movie_id")).where(F.col(key).isNotNull())
    return first.join(movies.select("movie_id", "title"), "movie_id").select(key, "movie_id", "title")


def search_words(query) -> F.Column:
    """Folded words of a search, split on white space; empty for a blank query."""
    return F.filter(F.split(tx.folded(query), r"\s+"), lambda w: F.length(w) > 0)


def title_search(searches: DataFrame, movies: DataFrame, key: str = "search_id",
                 query: str = "query") -> DataFrame:
    """(search key, movie_id, title) for titles holding every word of the query.

    Words match anywhere, in any order and possibly overlapping. A blank
    query is invalid and returns nothing (see :func:`invalid_searches`).
    """
    words = (searches.select(key, search_words(F.col(query)).alias("words"))
             .where(F.size("words") > 0))
    titles = movies.select("movie_id", "title").where(F.col("title").isNotNull())
    index = tx.title_grams(titles, "movie_id", "title")
    wanted = words.select(key, F.explode(F.flatten(F.transform("words", tx.needle_grams))).alias("g"))
    routed = tx.route_needles(wanted, key, "g", index)
    candidates = routed.join(index, "gram").select(key, "movie_id")
    checked = (candidates.join(words, key).join(titles, "movie_id")
               .where(F.forall("words", lambda w: F.contains(tx.folded(F.col("title")), w))))
    return checked.select(key, "movie_id", "title")


def invalid_searches(searches: DataFrame, query: str = "query") -> DataFrame:
    """Searches with no words (blank or white space only), as given, with the reason."""
    return searches.where(F.size(search_words(F.col(query))) == 0).withColumn("reason", F.lit("no_words"))


# ---------------------------------------------------------------- ranking

def top_in_production(movies: DataFrame, n: int = TOP_IN_PRODUCTION) -> DataFrame:
    """The ``n`` most popular movies whose status ends with ``Production``.

    Unknown popularity sorts first (as in the stored database's descending
    order), ties by id. ``orderBy().limit()`` plans as a distributed top-k.
    """
    order = [F.col("popularity").desc_nulls_first(), F.col("movie_id").asc()]
    top = (movies.where(F.col("status").endswith("Production"))
           .orderBy(*order).limit(n)
           .select("movie_id", "title", "popularity", "budget", "status", "release_date"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "movie_id", "title", "popularity", "budget", "status", "release_date")


# ---------------------------------------------------------------- per-movie arrays

def _sorted_ids(links: DataFrame, column: str, alias: str) -> DataFrame:
    return links.where(F.col(column).isNotNull()).groupBy("movie_id").agg(
        F.array_sort(F.collect_set(column)).alias(alias))


def movie_id_arrays(catalog: Catalog) -> DataFrame:
    """Per movie, the sorted distinct ids of its genres, people, keywords and companies.

    Each bridge is aggregated to one row per movie before it is joined, so
    the four bridges are never multiplied together.
    """
    empty = F.array().cast(T.ArrayType(T.LongType()))
    out = catalog.movies.select("movie_id")
    for links, column, alias in [(catalog.movie_genres, "genre_id", "genres"),
                                 (catalog.movie_people, "person_id", "actors"),
                                 (catalog.movie_keywords, "keyword_id", "keywords"),
                                 (catalog.movie_productions, "production_id", "productions")]:
        out = out.join(_sorted_ids(links, column, alias), "movie_id", "left")
    return out.select("movie_id", *[F.coalesce(c, empty).alias(c) for c in ["genres", "actors", "keywords", "productions"]])


def movie_profile(catalog: Catalog) -> DataFrame:
    """Scoring profile per movie: base attributes plus the four id arrays."""
    base = catalog.movies.select("movie_id", "title", "budget", "runtime", "release_date", "original_language")
    return base.join(movie_id_arrays(catalog), "movie_id")


# ---------------------------------------------------------------- cohorts

def check_target(target: str) -> str:
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {', '.join(TARGETS)}")
    return target


def target_projection(movies: DataFrame, target: str) -> DataFrame:
    """(movie_id, target) for every movie; only the three known targets are allowed."""
    check_target(target)
    return movies.select("movie_id", F.col(target).cast("double").alias("target"))


def cohort_filter(movies: DataFrame, with_status: bool = True) -> DataFrame:
    cond = ((F.col("budget") > MIN_BUDGET) & (F.col("revenue") > MIN_REVENUE)
            & (F.col("vote_count") > MIN_VOTES) & (F.col("release_date") > F.lit(RELEASED_AFTER)))
    if with_status:
        cond = cond & (F.col("status") == "Released")
    return movies.where(cond)


def cohort_movies(movies: DataFrame, target: str) -> DataFrame:
    """Training cohort movies with all their columns plus ``target``; NULL targets dropped."""
    check_target(target)
    return (cohort_filter(movies).withColumn("target", F.col(target).cast("double"))
            .where(F.col("target").isNotNull()))


def training_cohort(movies: DataFrame, target: str) -> DataFrame:
    return cohort_movies(movies, target).select("movie_id", "target")


def refresh_cohort(movies: DataFrame) -> DataFrame:
    """Movies whose changing columns get refreshed: the cohort rules without status."""
    return cohort_filter(movies, with_status=False).select("movie_id")


def backfill_cohort(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("budget") > MIN_BUDGET).select("movie_id", "budget")


def budget_gate(movies: DataFrame) -> DataFrame:
    """Movies admitted by budget; a missing budget counts as zero."""
    return movies.where(F.coalesce("budget", F.lit(0.0)) > MIN_BUDGET).select("movie_id", "budget")


# ---------------------------------------------------------------- wide relation

def training_join(catalog: Catalog, target: str) -> DataFrame:
    """Cohort movies left-joined to every genre, credit, company and keyword link.

    This is the wide relation the features are defined over. It multiplies
    the four bridges per movie, so the feature jobs never build it; they use
    per-movie counts instead (see :mod:`marquee.operators.features`).
    """
    cohort = cohort_movies(catalog.movies, target).select(
        "movie_id", "title", "release_date", "runtime", "original_language", "budget", "target")
    credits = catalog.movie_people.join(
        catalog.people.select("person_id", F.col("popularity").alias("person_popularity")), "person_id", "left")
    companies = catalog.movie_productions.join(
        catalog.productions.select("production_id", F.col("origin_country").alias("production_country")),
        "production_id", "left")
    wide = (cohort.join(catalog.movie_genres, "movie_id", "left")
            .join(credits, "movie_id", "left")
            .join(companies, "movie_id", "left")
            .join(catalog.movie_keywords, "movie_id", "left"))
    return wide.select("movie_id", "title", "release_date", "runtime", "original_language", "budget", "target",
                       "genre_id", "person_id", "person_popularity", "role_id", "production_id",
                       "production_country", "keyword_id")


def collapse_to_movie(wide: DataFrame) -> DataFrame:
    """One row per movie of the wide relation with its first non-null base values."""
    cols = ["budget", "runtime", "release_date", "original_language", "target"]
    return wide.groupBy("movie_id").agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


# ---------------------------------------------------------------- calendar and scaling

def calendar_columns(release_date) -> list:
    m = F.month(release_date)
    angle = F.lit(2.0) * F.pi() * m / F.lit(12.0)
    return [F.year(release_date).alias("year"), F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos")]


def calendar_features(movies: DataFrame) -> DataFrame:
    """Release year and month as a point on the unit circle."""
    return movies.select("movie_id", *calendar_columns(F.col("release_date")))


# Fixed scaling constants used at scoring time when no fitted statistics exist:
# (budget - 50,000,000) / 100,000,000, (runtime - 110) / 20, (year - 2010) / 10.
FIXED_SCALING = {"budget": (50_000_000.0, 100_000_000.0), "runtime": (110.0, 20.0), "year": (2010.0, 10.0)}


def fixed_scaling(movies: DataFrame) -> DataFrame:
    year = F.year("release_date")
    vals = {"budget": F.col("budget"), "runtime": F.col("runtime"), "year": year}
    return movies.select("movie_id", *[
        F.coalesce((vals[c] - F.lit(c0)) / F.lit(s), F.lit(0.0)).alias(f"{c}_s")
        for c, (c0, s) in FIXED_SCALING.items()])
