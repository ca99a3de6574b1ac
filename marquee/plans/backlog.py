"""What the next crawl has to request: records the catalog needs and no usable response has brought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators import discovery as D
from marquee.operators import normalize as N
from marquee.operators.constraints import union_all
from marquee.sources import snapshots as S
from marquee.sources.landing import Landing
from marquee.sources.payloads import detail_rows, valid_responses


def fetch_backlog(landing: Landing, staging_path: str) -> DataFrame:
    """(kind, id, attempts, last_attempt) of every record still to be fetched.

    Wanted are the details of newly discovered movies; credits and keywords of those that pass the
    budget gate; and the people, companies and keywords that these name and the catalog does not
    hold. ``attempts`` counts the requests made so far, usable or not. The current responses of
    discovered movies are written to ``staging_path`` first, since every kind starts from them.
    """
    found = D.new_movie_ids(D.discover_ids(landing.discover_pages), S.stored_ids(landing.movie_snapshot, "movie_id"))
    current = N.current_movies(landing.movie_responses.join(found, "movie_id", "left_semi"))
    current.select("movie_id", F.struct("m.budget", "m.production_companies").alias("m")).write.parquet(staging_path)
    current = landing.spark.read.parquet(staging_path)
    admitted = current.where(F.coalesce("m.budget", F.lit(0.0)) > C.MIN_BUDGET)
    ids = admitted.select("movie_id")

    def missing(kind: str, wanted: DataFrame, key: str, *present: DataFrame) -> DataFrame:
        wanted = wanted.select(F.col(key).alias("id")).distinct()
        for held in present:
            wanted = wanted.join(held.toDF("id"), "id", "left_anti")
        return wanted.select(F.lit(kind).alias("kind"), "id")

    def usable(responses: DataFrame, key: str = "body_id") -> DataFrame:
        return valid_responses(responses).select(key)

    def of_admitted(responses: DataFrame) -> DataFrame:
        return responses.join(ids, "movie_id", "left_semi")

    backlog = union_all([
        missing("movie", found, "movie_id", current.select("movie_id")),
        missing("credit", ids, "movie_id", usable(landing.credit_responses, "movie_id")),
        missing("keyword", ids, "movie_id", usable(landing.keyword_responses, "movie_id")),
        missing("person", N.movie_people(of_admitted(landing.credit_responses)), "person_id",
                S.stored_ids(landing.people_snapshot, "person_id"), usable(landing.person_responses)),
        missing("company", N.productions_from_current(admitted), "production_id", usable(landing.company_responses)),
        missing("keyword_detail", N.movie_keywords(of_admitted(landing.keyword_responses)), "keyword_id",
                usable(landing.keyword_detail_responses)),
    ])
    # One row per request first, so that copies of a delivery count once and a busy subject is spread out.
    requests = (detail_rows(landing).groupBy("kind", F.col("subject_id").alias("id"), "request_id")
                .agg(F.max("fetched_at").alias("fetched_at")))
    attempts = requests.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt"))
    return (backlog.join(attempts, ["kind", "id"], "left")
            .select("kind", "id", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_attempt"))
