"""Ingest that runs after every delivery and changes only what the delivery touches.

Each landed table is a stream. A micro-batch is reduced to the current response per subject and noted
as a change. Once the streams are drained, all changes are merged into keyed tables of current responses, so
that these are rewritten once per delivery, not per micro-batch. The latest response wins, so the order of
arrival does not matter. ``apply_changes`` then derives the rows of the touched
movies anew: a newer response replaces or withdraws what an older one had added, with its links and
the people, companies and keywords that only those links named. So the catalog always
equals one ingest of everything that has landed.

Links are stored whether or not the row they name has arrived; reading the catalog leaves
out those that still wait.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators import catalog as C
from marquee.operators import discovery as D
from marquee.operators import normalize as N
from marquee.operators.latest import latest_by_key
from marquee.plans.catalog_jobs import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, discovered_years
from marquee.sources.payloads import is_object, valid_responses
from marquee.sources.tables import KeyedTable, read_if_stored
from marquee.streaming import landed_stream

CURRENT = T.StructType([T.StructField("id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
                        T.StructField("request_id", T.LongType()), T.StructField("body", T.StringType())])
LISTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("year", T.IntegerType())])

# Landed table -> the column that names the subject of a usable response.
SUBJECTS = {"movie_responses": "movie_id", "credit_responses": "movie_id", "keyword_responses": "movie_id",
            "person_responses": "body_id", "company_responses": "body_id", "keyword_detail_responses": "body_id"}

# Dimension table -> its link table, key, landed table and the rows of current responses.
DIMENSIONS: dict[str, tuple[str, str, str, Callable[[DataFrame], DataFrame]]] = {
    "people": ("movie_people", "person_id", "person_responses", N.person_details),
    "productions": ("movie_productions", "production_id", "company_responses", N.production_details),
    "keywords": ("movie_keywords", "keyword_id", "keyword_detail_responses", N.keyword_details),
}


class ChangeIngest:
    """The state of one ingest under ``work``, on top of the loaded catalog at ``catalog_path``, which it only reads."""

    def __init__(self, spark: SparkSession, catalog_path: str, work: str, buckets: int = 16,
                 first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR):
        self.spark, self.work, self.years = spark, work.rstrip("/"), (first_year, last_year)
        self.loaded = C.Catalog.read(spark, catalog_path)
        table = lambda name, schema, key: KeyedTable(spark, f"{self.work}/tables/{name}", schema, key, buckets)
        self.current = {name: table(f"current_{name}", CURRENT, "id") for name in [*SUBJECTS, "genre_responses"]}
        self.current["discover_pages"] = table("listed", LISTED, "id")
        keys = {name: key for name, (_, key, _, _) in DIMENSIONS.items()}
        self.added = {name: table(name, schema, keys.get(name, "movie_id"))
                      for name, (schema, _) in schemas.CATALOG_TABLES.items() if name not in ("roles", "genres")}

    # ------------------------------------------------------------ taking in deliveries

    def _reduced(self, name: str, batch: DataFrame) -> DataFrame:
        """One row per subject of a micro-batch."""
        if name == "discover_pages":
            return discovered_years(batch, *self.years).withColumnRenamed("movie_id", "id")
        if name == "genre_responses":  # one list for all
            lists = F.from_json("body", schemas.GENRE_LIST_BODY).getField("genres")
            return latest_by_key(batch.where(is_object(F.col("body")) & lists.isNotNull()).withColumn("id", F.lit(0).cast("long")),
                                 ["id"], ["body"])
        return latest_by_key(valid_responses(batch).withColumn("id", F.col(SUBJECTS[name])), ["id"], ["body"])

    def _merged(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.min("year").alias("year")) if name == "discover_pages" else latest_by_key(rows, ["id"], ["body"])

    def _unapplied(self) -> dict[str, DataFrame | None]:
        """Per landed table, the changes that the catalog does not have yet; None if nothing has landed."""
        done = read_if_stored(self.spark, f"{self.work}/applied")
        last = {} if done is None else dict(done.groupBy("name").agg(F.max("batch")).collect())  # one row per landed table
        logs = {name: read_if_stored(self.spark, f"{self.work}/changes/{name}") for name in self.current}
        return {name: None if log is None else log.where(F.col("batch") > last.get(name, -1)) for name, log in logs.items()}

    def take_in(self, landing_dir: str, files_per_batch: int = 16) -> None:
        """Drain what has landed since the last call. A stopped call resumes at the micro-batch it was in.

        Changes are merged until they are applied; merging them again changes nothing.
        """
        for name in self.current:
            def note(batch: DataFrame, batch_id: int, name=name) -> None:
                self._reduced(name, batch).write.mode("overwrite").parquet(f"{self.work}/changes/{name}/batch={batch_id}")

            (landed_stream(self.spark, landing_dir, name, files_per_batch).writeStream.foreachBatch(note)
             .option("checkpointLocation", f"{self.work}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination())
        for name, changes in self._unapplied().items():
            if changes is not None:
                table, new = self.current[name], changes.drop("batch")
                known = table.read().join(new.select("id"), "id", "left_semi")
                table.replace(new, self._merged(name, known.unionByName(new)))

    # ------------------------------------------------------------ deriving the catalog

    def _stage(self, run: int, name: str, rows: DataFrame, mode: str = "overwrite") -> DataFrame:
        path = f"{self.work}/runs/run={run}/{name}"
        rows.write.mode(mode).parquet(path)
        return self.spark.read.parquet(path)

    def _responses(self, name: str, ids: DataFrame, key: str) -> DataFrame:
        """Current responses of some subjects, as landed ones."""
        rows = self.current[name].read().join(ids.select(F.col(key).alias("id")), "id", "left_semi")
        return rows.withColumnRenamed("id", "movie_id" if SUBJECTS[name] == "movie_id" else "subject_id")

    def apply_changes(self) -> None:
        """Bring the catalog up to date with all changes not applied yet.

        Progress is noted last, so that a stopped call is done again in full.
        """
        done = read_if_stored(self.spark, f"{self.work}/applied")
        run = 0 if done is None else done.agg(F.max("run")).first()[0] + 1
        changed, seen = {}, []
        for name, log in self._unapplied().items():
            log = self.spark.createDataFrame([], "id long, batch int") if log is None else log.select("id", "batch")
            changed[name] = log.select("id").distinct()
            seen.append(log.groupBy().agg(F.max("batch").alias("batch")).where("batch IS NOT NULL").select(F.lit(name).alias("name"), "batch"))

        of_movies = [changed[name] for name in ("discover_pages", "movie_responses", "credit_responses", "keyword_responses")]
        movies = self._stage(run, "touched_movies", reduce(DataFrame.unionAll, of_movies).distinct().withColumnRenamed("id", "movie_id")
                             .join(self.loaded.movies.select("movie_id"), "movie_id", "left_anti"))
        listed = self.current["discover_pages"].read().select(F.col("id").alias("movie_id")).join(movies, "movie_id", "left_semi")
        admitted = self._stage(run, "admitted", N.current_movies(self._responses("movie_responses", listed, "movie_id"))
                               .where(F.coalesce("m.budget", F.lit(0.0)) > C.MIN_BUDGET))
        links = {
            "movie_genres": N.genres_from_current(admitted),
            "movie_productions": N.productions_from_current(admitted),
            "movie_keywords": N.movie_keywords(self._responses("keyword_responses", admitted, "movie_id")),
            "movie_people": N.movie_people(self._responses("credit_responses", admitted, "movie_id")),
        }
        self.added["movie_genres"].replace(movies, self._stage(run, "movie_genres", links["movie_genres"]))
        for name, (link, key, responses, details) in DIMENSIONS.items():
            new = self._stage(run, link, links[link])
            before = self.added[link].read().join(movies, "movie_id", "left_semi")
            named = reduce(DataFrame.unionAll, [before.select(key), new.select(key), changed[responses].select(F.col("id").alias(key))])
            # Appended: a call that was stopped after the links were replaced finds the old ones here.
            touched = self._stage(run, f"touched_{name}", named.distinct(), mode="append").distinct()
            self.added[link].replace(movies, new)
            wanted = (touched.join(self.added[link].read(), key, "left_semi")
                      .join(getattr(self.loaded, name).select(key), key, "left_anti"))
            self.added[name].replace(touched, self._stage(run, name, details(self._responses(responses, wanted, key))))
        self.added["movies"].replace(movies, self._stage(run, "movies", N.details_from_current(admitted)))
        reduce(DataFrame.unionAll, seen).withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{self.work}/applied")

    def catalog(self) -> C.Catalog:
        """The loaded catalog with all that was ingested."""
        tables = self.loaded.tables()
        genres = N.genre_list(self.current["genre_responses"].read())
        tables["genres"] = tables["genres"].unionByName(genres.join(tables["genres"].select("genre_id"), "genre_id", "left_anti"))
        for name, table in self.added.items():
            if name in ("movies", *DIMENSIONS):
                tables[name] = tables[name].unionByName(table.read())
        for name, key in [("movie_genres", "genre_id"), *[(link, key) for link, key, _, _ in DIMENSIONS.values()]]:
            parent = next(t for t in ("genres", *DIMENSIONS) if key in tables[t].columns)
            complete = self.added[name].read().join(tables[parent].select(key), key, "left_semi")
            tables[name] = tables[name].unionByName(complete).distinct()
        return C.Catalog(**tables)


def resumable_ingest(spark: SparkSession, landing_dir: str, catalog_path: str, work: str, files_per_batch: int = 16,
                     buckets: int = 16) -> C.Catalog:
    """Take in what has landed, apply it, and return the catalog. Call it after any delivery, with the same ``work``."""
    ingest = ChangeIngest(spark, catalog_path, work, buckets)
    ingest.take_in(landing_dir, files_per_batch)
    ingest.apply_changes()
    return ingest.catalog()
