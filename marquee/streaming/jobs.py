"""Streaming jobs that keep one table: current movies, discovered ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import discovery as D
from marquee.operators import normalize as N
from marquee.operators.latest import latest_by_key
from marquee.sources.payloads import is_object, reject_reason, valid_responses
from marquee.streaming import landed_stream


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete versions under ``path`` (folders ``batch=<id>`` with _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    versions = [v for v in _committed_versions(spark, path) if before is None or v < before]
    return spark.read.parquet(f"{path}/batch={versions[-1]}") if versions else None


# ---------------------------------------------------------------- current movies

def upsert_current_movies(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                          quarantine_path: str, files_per_batch: int = 16) -> DataFrame:
    """Keep the latest usable response per movie from the movie response stream.

    Each micro-batch reduces its rows to the latest response per movie, merges
    them with the current version by the same latest-wins rule (which does
    not depend on arrival order, so late and repeated deliveries change
    nothing) and writes the result as a new version named by the batch id. A
    replayed batch rewrites its own version, so a restart is idempotent.
    Unusable bodies go to the quarantine table. Returns the movies table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("reason", reject_reason(F.col("body"))).where(F.col("reason").isNotNull())
         .select("request_id", "movie_id", "fetched_at", "landed_at", "reason")
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}"))
        winners = latest_by_key(valid_responses(batch), ["movie_id"], ["body"])
        previous = current_version(spark, table_path, before=batch_id)
        if previous is not None:
            winners = latest_by_key(previous.unionByName(winners), ["movie_id"], ["body"])
        winners.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    query = (landed_stream(spark, landing_dir, "movie_responses", files_per_batch)
             .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = current_version(spark, table_path)
    if current is None:
        return spark.createDataFrame([], schemas.MOVIES)
    return N.details_from_current(N.parsed_bodies(current, "movie_id", schemas.MOVIE_BODY, "m"))


# ---------------------------------------------------------------- discovered ids

def accumulate_discovered(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                          first_day: dt.date = D.DEFAULT_FIRST_DAY, last_day: dt.date = D.DEFAULT_LAST_DAY,
                          files_per_batch: int = 16) -> DataFrame:
    """Distinct (year, movie_id) of discovery pages as they land.

    A streaming ``dropDuplicates`` keeps the seen keys in the state store and
    the file sink commits each batch exactly once, so arrival order,
    repeated deliveries and restarts leave the same result.
    """
    pages = landed_stream(spark, landing_dir, "discover_pages", files_per_batch)
    scoped = pages.where((F.col("start_date") >= F.lit(first_day)) & (F.col("end_date") <= F.lit(last_day))
                         & F.col("country").isNull() & is_object(F.col("body")))
    entries = (scoped.select("start_date", F.from_json("body", schemas.DISCOVER_BODY).getField("results").alias("r"))
               .select(F.year("start_date").alias("year"), F.explode("r.id").alias("movie_id"))
               .where(F.col("movie_id").isNotNull())
               .dropDuplicates(["year", "movie_id"]))
    query = (entries.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))
    query.awaitTermination()
    return spark.read.parquet(out_path)
