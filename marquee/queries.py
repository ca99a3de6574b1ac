"""Ready-to-run queries over a folder of landed tables.

Each function takes a session and the folder that holds the landed tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write
tables do so under the session's working folder and return what they read
back. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import catalog as C
from marquee.operators import constraints as K
from marquee.models import backtest as BT
from marquee.operators import discovery as D
from marquee.operators import features as FE
from marquee.operators import history as H
from marquee.operators import merge as M
from marquee.operators import normalize as N
from marquee.plans import backlog as B
from marquee.plans import catalog_jobs as CJ
from marquee.plans import export_load as EL
from marquee.plans import exports as EX
from marquee.plans import prediction as PR
from marquee.session import new_run_dir, work_dir
from marquee.streaming import ingest as SI
from marquee.streaming import jobs as SJ
from marquee.sources import jdbc as JD
from marquee.sources import payloads as P
from marquee.sources import snapshots as S
from marquee.sources.landing import Landing

# Responses fetched before this instant form the stored side of the link-insert job.
LINK_INSERT_CUTOFF = "2026-01-01 00:00:00"


def _landing(spark: SparkSession, folder: str) -> Landing:
    return Landing(spark, folder)


def _catalog(spark: SparkSession, folder: str) -> C.Catalog:
    return C.Catalog.from_landing(_landing(spark, folder))


def _training_catalog(spark: SparkSession, folder: str) -> C.Catalog:
    return C.Catalog.of_training_films(_landing(spark, folder), new_run_dir(spark, "training") + "/films")


# ------------------------------------------------------------ payloads and normalisation

def payload_scan(spark: SparkSession, folder: str) -> DataFrame:
    return P.payload_scan(_landing(spark, folder))


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable responses, written to a quarantine table and read back."""
    path = f"{new_run_dir(spark, 'quarantine')}/rejects"
    P.write_quarantine(P.payload_rejects(_landing(spark, folder)), path)
    return spark.read.parquet(path).select("kind", "request_id", "subject_id", "reason")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many responses the quarantine table holds per kind, reason and landing day."""
    return P.quarantine_summary(_landing(spark, folder), payload_rejects(spark, folder))


def movie_snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Key fields of all exports that are no integers."""
    landing = _landing(spark, folder)
    return S.rejected_keys(landing.movie_snapshot, landing.people_snapshot, landing.table("export_records"))


def invalid_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches without words."""
    return C.invalid_searches(_landing(spark, folder).table("search_requests")).select(
        "search_id", "requested_at", "query", "reason")


def _written(frame: DataFrame, path: str, mode: str = "error") -> DataFrame:
    frame.write.mode(mode).parquet(path)
    return frame.sparkSession.read.parquet(path)


def _append_new(spark: SparkSession, stored: DataFrame, new) -> DataFrame:
    """Store a table, append the rows that ``new`` finds missing in it, and return those rows."""
    root = new_run_dir(spark, "insert")
    table = _written(stored, f"{root}/table")
    added = _written(new(table), f"{root}/new")
    _written(added, f"{root}/table", "append")
    return added


def movie_details(spark: SparkSession, folder: str) -> DataFrame:
    return N.movie_details(_landing(spark, folder).movie_responses)


def genre_list(spark: SparkSession, folder: str) -> DataFrame:
    return N.genre_list(_landing(spark, folder).genre_responses)


def person_details(spark: SparkSession, folder: str) -> DataFrame:
    return N.person_details(_landing(spark, folder).person_responses)


def actor_details(spark: SparkSession, folder: str) -> DataFrame:
    return N.actor_details(_landing(spark, folder).person_responses)


def production_details(spark: SparkSession, folder: str) -> DataFrame:
    return N.production_details(_landing(spark, folder).company_responses)


def keyword_details(spark: SparkSession, folder: str) -> DataFrame:
    return N.keyword_details(_landing(spark, folder).keyword_detail_responses)


def movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    return N.movie_genres(_landing(spark, folder).movie_responses)


def movie_productions(spark: SparkSession, folder: str) -> DataFrame:
    return N.movie_productions(_landing(spark, folder).movie_responses)


def movie_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return N.movie_keywords(_landing(spark, folder).keyword_responses)


def top_billed_cast(spark: SparkSession, folder: str) -> DataFrame:
    return N.top_billed_cast(_landing(spark, folder).credit_responses)


def movie_people(spark: SparkSession, folder: str) -> DataFrame:
    return N.movie_people(_landing(spark, folder).credit_responses)


# ------------------------------------------------------------ catalog queries

def movie_count(spark: SparkSession, folder: str) -> DataFrame:
    return C.movie_count(movie_details(spark, folder))


def title_match(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    return C.title_match(landing.predict_requests, N.movie_details(landing.movie_responses))


def first_title_match(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    return C.first_title_match(landing.predict_requests, N.movie_details(landing.movie_responses))


def title_search(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    return C.title_search(landing.search_requests, N.movie_details(landing.movie_responses))


def top_in_production(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_in_production(movie_details(spark, folder))


def movie_id_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return C.movie_id_arrays(_catalog(spark, folder))


def movie_profile(spark: SparkSession, folder: str) -> DataFrame:
    return C.movie_profile(_catalog(spark, folder))


def training_cohort(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return C.training_cohort(movie_details(spark, folder), target)


def target_projection(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return C.target_projection(movie_details(spark, folder), target)


def training_join(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return C.training_join(_catalog(spark, folder), target)


def collapse_to_movie(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return C.collapse_to_movie(training_join(spark, folder, target))


def budget_gate(spark: SparkSession, folder: str) -> DataFrame:
    return C.budget_gate(movie_details(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return C.calendar_features(movie_details(spark, folder))


def fixed_scaling(spark: SparkSession, folder: str) -> DataFrame:
    return C.fixed_scaling(movie_details(spark, folder))


# ------------------------------------------------------------ stored catalog (exports)

def stored_movies(spark: SparkSession, folder: str) -> DataFrame:
    return S.load_movies(_landing(spark, folder).movie_snapshot)


def stored_people(spark: SparkSession, folder: str) -> DataFrame:
    return S.load_people(_landing(spark, folder).people_snapshot)


def lenient_dates(spark: SparkSession, folder: str) -> DataFrame:
    return S.lenient_dates(_landing(spark, folder).people_snapshot)


def refresh_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return C.refresh_cohort(stored_movies(spark, folder))


def backfill_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return C.backfill_cohort(stored_movies(spark, folder))


def people_to_refresh(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    cohort = C.refresh_cohort(S.load_movies(landing.movie_snapshot))
    links = N.movie_people(landing.credit_responses)
    return links.join(cohort, "movie_id", "left_semi").select("person_id").distinct()


def key_exists(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    referenced = N.movie_people(landing.credit_responses).select("person_id").distinct()
    stored = S.stored_ids(landing.people_snapshot, "person_id").withColumn("_stored", F.lit(True))
    return (referenced.join(stored, "person_id", "left")
            .select("person_id", F.coalesce("_stored", F.lit(False)).alias("stored")))


def update_movies(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    stored = S.load_movies(landing.movie_snapshot)
    updates = N.movie_details(landing.movie_responses)
    updated = M.keyed_update(stored, updates, "movie_id", schemas.CHANGING_MOVIE_COLUMNS)
    return _written(updated, f"{new_run_dir(spark, 'update')}/movies")


def update_people(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    stored = S.load_people(landing.people_snapshot)
    updates = N.person_details(landing.person_responses).select(
        "person_id", F.when(~F.isnan("popularity"), F.col("popularity")).alias("popularity"))
    return _written(M.keyed_update(stored, updates, "person_id", ["popularity"]), f"{new_run_dir(spark, 'update')}/people")


def insert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Append people whose id is not stored, each from its first usable response; returns them."""
    landing = _landing(spark, folder)
    batch = P.valid_responses(landing.person_responses)

    def new(people: DataFrame) -> DataFrame:
        rows = M.new_entities(batch, people.select(F.col("person_id").alias("body_id")), "body_id", ["body_id", "body"])
        return N.people_from_parsed(N.parsed_bodies(rows, "body_id", schemas.PERSON_BODY, "b"))

    return _append_new(spark, S.load_people(landing.people_snapshot), new)


def insert_links(spark: SparkSession, folder: str) -> DataFrame:
    """Append the credit links of responses fetched after the cutoff that earlier ones lack; returns them."""
    landing = _landing(spark, folder)
    valid = P.valid_responses(landing.credit_responses)
    before = F.col("fetched_at") < F.lit(LINK_INSERT_CUTOFF).cast("timestamp_ntz")
    stored = N.people_links_of(valid.where(before))
    batch = N.people_links_of(valid.where(~before))
    keys = ["movie_id", "person_id", "role_id"]
    return _append_new(spark, stored.select(*keys).distinct(), lambda links: M.new_links(batch, links, keys))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    cat = C.Catalog.from_landing(landing)
    ms, ps = landing.movie_snapshot, landing.people_snapshot
    return K.union_all([
        K.bad_keys(S.rejected_lines(ms, "movie_id"), "movies"),
        K.bad_keys(S.rejected_lines(ps, "person_id"), "people"),
        K.duplicate_keys(S.repeated_keys(ms, "movie_id"), "movies", "movie_id"),
        K.duplicate_keys(S.repeated_keys(ps, "person_id"), "people", "person_id"),
        K.duplicate_names(cat.keywords, "keywords", "keyword_id", "keyword_name"),
        K.orphans(cat.movie_genres, "movie_genres", cat.genres, "genre_id"),
        K.orphans(cat.movie_productions, "movie_productions", cat.productions, "production_id"),
        K.orphans(cat.movie_keywords, "movie_keywords", cat.keywords, "keyword_id"),
        K.orphans(cat.movie_people, "movie_people", cat.people, "person_id"),
    ])


def movie_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.movie_history(_landing(spark, folder).movie_responses)


def load_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ten exported files into a catalog of stored movies, people and roles; returns all its links."""
    landing = _landing(spark, folder)
    root = new_run_dir(spark, "exports")
    for name in ("movies", "people", "roles"):
        _written(CJ.bootstrap_tables(landing)[name], f"{root}/catalog/{name}")
    EL.load_exports(landing.table("export_records"), f"{root}/catalog", f"{root}/staging")
    return EL.stored_links(spark, f"{root}/catalog")


# ------------------------------------------------------------ discovery

def discover_ids(spark: SparkSession, folder: str) -> DataFrame:
    return D.discover_ids(_landing(spark, folder).discover_pages)


def discover_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return D.discover_by_country(_landing(spark, folder).discover_pages)


def union_discovered(spark: SparkSession, folder: str) -> DataFrame:
    return D.union_discovered(discover_ids(spark, folder))


def new_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    return D.new_movie_ids(D.discover_ids(landing.discover_pages), S.stored_ids(landing.movie_snapshot, "movie_id"))


def approx_discovered_count(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_discovered_count(_landing(spark, folder).discover_pages)


def admitted_movies(landing: Landing) -> DataFrame:
    """Newly discovered movies (default range) that pass the budget gate: movie_details rows."""
    new = D.new_movie_ids(D.discover_ids(landing.discover_pages), S.stored_ids(landing.movie_snapshot, "movie_id"))
    details = N.movie_details(landing.movie_responses)
    gated = C.budget_gate(details).select("movie_id")
    return details.join(new, "movie_id", "left_semi").join(gated, "movie_id", "left_semi")


def new_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    admitted = admitted_movies(landing).select("movie_id")
    people = (N.movie_people(landing.credit_responses).join(admitted, "movie_id", "left_semi")
              .select(F.col("person_id").alias("id")).distinct()
              .join(S.stored_ids(landing.people_snapshot, "person_id").withColumnRenamed("person_id", "id"),
                    "id", "left_anti"))
    companies = (N.movie_productions(landing.movie_responses).join(admitted, "movie_id", "left_semi")
                 .select(F.col("production_id").alias("id")).distinct())
    keywords = (N.movie_keywords(landing.keyword_responses).join(admitted, "movie_id", "left_semi")
                .select(F.col("keyword_id").alias("id")).distinct())
    return K.union_all([people.select(F.lit("person").alias("kind"), "id"),
                        companies.select(F.lit("company").alias("kind"), "id"),
                        keywords.select(F.lit("keyword").alias("kind"), "id")])


def fetch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return B.fetch_backlog(_landing(spark, folder), f"{new_run_dir(spark, 'backlog')}/current")


# ------------------------------------------------------------ features

def _revenue_profile(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return FE.cohort_profile(_catalog(spark, folder), target)


def top_k_vocabulary(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return FE.top_k_vocabulary(_revenue_profile(spark, folder, target))


def multi_hot(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    profile = _revenue_profile(spark, folder, target)
    return FE.multi_hot(profile, FE.FeatureEstimator().fit(profile))


def standardize(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return FE.standardize(C.cohort_movies(_catalog(spark, folder).movies, target))


def language_one_hot(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    cohort = C.cohort_movies(_catalog(spark, folder).movies, target)
    return FE.language_one_hot(cohort, FE.language_vocabulary(cohort))


def feature_matrix(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    profile = _revenue_profile(spark, folder, target)
    return FE.FeatureEstimator().fit(profile).transform(profile).select("movie_id", "features", "target")


def train_test_split(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return FE.train_test_split(training_cohort(spark, folder, target))


def target_summary(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return FE.target_summary(training_cohort(spark, folder, target), target)


def regression_metrics(spark: SparkSession, folder: str, target: str = "revenue") -> DataFrame:
    return FE.regression_metrics(FE.baseline_predictions(training_cohort(spark, folder, target)))


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog movie laid out with the features fitted on the revenue cohort."""
    catalog = _catalog(spark, folder)
    fitted = FE.FeatureEstimator().fit(FE.cohort_profile(catalog, "revenue"))
    return fitted.transform(C.movie_profile(catalog)).select("movie_id", "features")


# ------------------------------------------------------------ models


# ------------------------------------------------------------ jobs

def bootstrap_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into a new stored catalog; returns its movies."""
    root = new_run_dir(spark, "bootstrap")
    return CJ.bootstrap_load(_landing(spark, folder), f"{root}/catalog").movies


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap, then ingest newly discovered movies; returns the admitted movies."""
    landing = _landing(spark, folder)
    root = new_run_dir(spark, "ingest")
    CJ.bootstrap_load(landing, f"{root}/catalog")
    staged = CJ.incremental_ingest(landing, f"{root}/catalog", f"{root}/staging")
    return staged["movies"].select(*schemas.MOVIE_COLUMNS)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    root = new_run_dir(spark, "ingest")
    CJ.bootstrap_load(landing, f"{root}/catalog")
    staged = CJ.incremental_ingest(landing, f"{root}/catalog", f"{root}/staging")
    return CJ.load_audit(staged, spark)


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap, then refresh with every switch on; returns the refreshed movies."""
    landing = _landing(spark, folder)
    root = new_run_dir(spark, "refresh")
    CJ.bootstrap_load(landing, f"{root}/stored")
    return CJ.catalog_refresh(landing, f"{root}/stored", f"{root}/current").movies


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return CJ.build_catalog(_landing(spark, folder), new_run_dir(spark, "build")).movies


def backfill_revenue_status(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    root = new_run_dir(spark, "backfill")
    stored = CJ.bootstrap_load(landing, f"{root}/catalog").movies
    updated = CJ.backfill_revenue_status(landing, stored)
    updated.write.mode("overwrite").parquet(f"{root}/movies_backfilled")
    return spark.read.parquet(f"{root}/movies_backfilled").select("movie_id", "revenue", "status")


def backfill_keywords(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    stored = S.stored_ids(landing.movie_snapshot, "movie_id")
    return EX.backfill_keywords(landing, stored, new_run_dir(spark, "backfill-keywords"))


def backfill_people(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    stored = S.stored_ids(landing.movie_snapshot, "movie_id")
    return EX.backfill_people(landing, stored, new_run_dir(spark, "backfill-people"))


def snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    return EX.snapshot_export(_landing(spark, folder), new_run_dir(spark, "export"))["movies"]


def csv_append(spark: SparkSession, folder: str) -> DataFrame:
    """Movie rows of responses fetched before and after 2026-01-01, appended as two batches."""
    responses = _landing(spark, folder).movie_responses
    batches = [EX.movie_details_fetched(responses, before=LINK_INSERT_CUTOFF),
               EX.movie_details_fetched(responses, since=LINK_INSERT_CUTOFF)]
    return EX.csv_append(batches, f"{new_run_dir(spark, 'csv-append')}/movies")


# ------------------------------------------------------------ streaming

def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the movie response stream of ``folder`` into the current movie table."""
    root = new_run_dir(spark, "stream-upsert")
    return SJ.upsert_current_movies(spark, folder, f"{root}/movies", f"{root}/checkpoint", f"{root}/quarantine")


def stream_discovered_ids(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "stream-discovered")
    return SJ.accumulate_discovered(spark, folder, f"{root}/discovered", f"{root}/checkpoint")


def resumable_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap, then ingest from the landing streams; returns the movies the ingest added."""
    root = new_run_dir(spark, "stream-ingest")
    stored = CJ.bootstrap_load(_landing(spark, folder), f"{root}/catalog").movies.select("movie_id")
    return SI.resumable_ingest(spark, folder, f"{root}/catalog", f"{root}/work").movies.join(stored, "movie_id", "left_anti")


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which monthly discovery windows have all their pages, so that the next crawl can ask for the others."""
    return D.window_coverage(_landing(spark, folder).discover_pages)


def sql_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's training query as SQL over the catalog views, partitioned on movie_id."""
    return JD.catalog_sql_scan(spark, _catalog(spark, folder), JD.TRAINING_MOVIES_SQL, "movie_id")
