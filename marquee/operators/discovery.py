"""Discovery listings: which movie ids the release-date crawl found.

A discovery page lists the ids of movies released in one calendar-month
window, optionally for one origin country. Pages are landed as they are
fetched: error and truncated pages are skipped, a delivery landed twice
counts once, but separate crawls of the same window all count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import DISCOVER_BODY
from marquee.sources.payloads import is_object

DEFAULT_FIRST_DAY = dt.date(2026, 1, 1)
DEFAULT_LAST_DAY = dt.date(2036, 12, 31)


def _pages_in_range(pages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Pages whose requested window lies inside [first_day, last_day] (pushed to the scan)."""
    return pages.where((F.col("start_date") >= F.lit(first_day)) & (F.col("end_date") <= F.lit(last_day)))


def _listed(pages: DataFrame) -> DataFrame:
    """One row per listed entry of each usable page, copies of a delivery once.

    The parse and explode run first and the de-duplication works on the
    narrow (request_id, position) rows, so page bodies never cross a shuffle.
    """
    parsed = pages.where(is_object(F.col("body"))).select("request_id", "start_date", "end_date", "country", "page",
                          F.from_json("body", DISCOVER_BODY).getField("results").alias("results"))
    entries = (parsed.where(F.col("results").isNotNull())
               .select("request_id", "start_date", "end_date", "country", "page",
                       F.posexplode("results").alias("pos", "entry"))
               .select("request_id", "start_date", "end_date", "country", "page", "pos",
                       F.col("entry.id").alias("movie_id")))
    return entries.dropDuplicates(["request_id", "pos"]).where(F.col("movie_id").isNotNull())


def discover_ids(pages: DataFrame, first_day: dt.date = DEFAULT_FIRST_DAY,
                 last_day: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Listed movie ids of all-country pages in the range, repeats kept."""
    scoped = _pages_in_range(pages, first_day, last_day).where(F.col("country").isNull())
    return _listed(scoped).select("movie_id", "request_id", "start_date", "end_date", "page")


def discover_by_country(pages: DataFrame, first_day: dt.date = DEFAULT_FIRST_DAY,
                        last_day: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Per origin country: entries listed and distinct ids, zeros for all-invalid countries."""
    scoped = _pages_in_range(pages, first_day, last_day).where(F.col("country").isNotNull())
    counts = _listed(scoped).groupBy("country").agg(
        F.count(F.lit(1)).alias("listed"), F.count_distinct("movie_id").alias("distinct_ids"))
    countries = scoped.select("country").distinct()
    return (countries.join(counts, "country", "left")
            .select("country", F.coalesce("listed", F.lit(0)).alias("listed"),
                    F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids")))


def union_discovered(discovered: DataFrame) -> DataFrame:
    """Distinct (year of the window start, movie_id)."""
    return discovered.select(F.year("start_date").alias("year"), "movie_id").distinct()


def new_movie_ids(discovered: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Distinct discovered ids not yet held by the stored catalog."""
    return discovered.select("movie_id").distinct().join(stored_ids.select("movie_id"), "movie_id", "left_anti")


def approx_discovered_count(pages: DataFrame, first_day: dt.date = dt.date(2000, 1, 1),
                            last_day: dt.date = DEFAULT_LAST_DAY, rsd: float = 0.02) -> DataFrame:
    """Exact and HyperLogLog++ estimates of distinct ids per monthly window.

    The estimate is a mergeable sketch: it aggregates partially per task and
    never holds the id set of a window in one place.
    """
    listed = discover_ids(pages, first_day, last_day)
    return listed.groupBy("start_date", "end_date").agg(
        F.count_distinct("movie_id").alias("exact_ids"),
        F.approx_count_distinct("movie_id", rsd).alias("approx_ids"))


def month_windows(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """(start_date, end_date) of each month of the years: the windows that discovery crawls."""
    days = F.sequence(F.lit(dt.date(first_year, 1, 1)), F.lit(dt.date(last_year, 12, 1)), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(days).alias("start_date")).withColumn("end_date", F.last_day("start_date"))


def window_coverage(pages: DataFrame, first_year: int = DEFAULT_FIRST_DAY.year, last_year: int = DEFAULT_LAST_DAY.year) -> DataFrame:
    """Per month window: usable pages landed, pages the latest one announced (null if none landed), and whether all are there."""
    usable = pages.where(F.col("country").isNull() & is_object(F.col("body"))).select(
        "start_date", "end_date", "page", F.struct("fetched_at", "request_id", F.get_json_object("body", "$.total_pages").cast("int").alias("n")).alias("said"))
    landed = usable.groupBy("start_date", "end_date").agg(F.collect_set("page").alias("pages"), F.max("said").getField("n").alias("announced"))
    return (month_windows(pages.sparkSession, first_year, last_year).join(landed, ["start_date", "end_date"], "left")
            .select("start_date", "end_date", F.coalesce(F.size("pages"), F.lit(0)).alias("landed"), "announced",
                    F.coalesce(F.size(F.filter("pages", lambda p: p <= F.col("announced"))) >= F.col("announced"), F.lit(False)).alias("complete")))
