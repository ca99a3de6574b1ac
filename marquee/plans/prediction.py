"""Answering title prediction requests as one plan over a table of requests.

Each request names a title phrase, a target and a model (``xgb`` when
missing). Requests are validated, matched to the lowest-id title holding
the phrase, and scored with the saved model for their (model, target) pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.models.training import DEFAULT_MODEL, MODEL_KINDS, ModelStore
from marquee.operators.catalog import TARGETS, Catalog, first_title_match, movie_profile
from marquee.session import work_dir


def predict_by_title(requests: DataFrame, catalog: Catalog, store: ModelStore) -> DataFrame:
    """One row per request with its status: ok, bad_target, bad_model or not_found."""
    req = requests.select("request_id", "movie_title", "target",
                          F.coalesce("model", F.lit(DEFAULT_MODEL)).alias("model"))
    invalid = (F.when(~F.coalesce(F.col("target").isin(list(TARGETS)), F.lit(False)), F.lit("bad_target"))
               .when(~F.col("model").isin(list(MODEL_KINDS)), F.lit("bad_model")))
    req = req.withColumn("_invalid", invalid)
    valid = req.where(F.col("_invalid").isNull())
    work_dir(store.spark)
    # Titles are matched once and profiles built once, however many models score them.
    matched = first_title_match(valid, catalog.movies).select(
        "request_id", "movie_id", F.col("title").alias("_title")).checkpoint()
    scored = valid.join(matched, "request_id").select("request_id", "movie_id", "model", "target")
    # The pairs are bounded by the saved models (three kinds times three targets).
    pairs = [(r["model"], r["target"]) for r in scored.select("model", "target").distinct().collect()]
    profile = movie_profile(catalog).join(scored.select("movie_id").distinct(), "movie_id", "left_semi").checkpoint()
    preds = []
    for kind, target in pairs:
        wanted = scored.where((F.col("model") == kind) & (F.col("target") == target)).select("movie_id").distinct()
        movies = profile.join(wanted, "movie_id", "left_semi")
        preds.append(store.load(kind, target).transform(movies).select(
            "movie_id", F.lit(kind).alias("model"), F.lit(target).alias("target"),
            F.col("prediction").cast("double").alias("prediction")))
    details = catalog.movies.select("movie_id", "budget", F.col("original_language").alias("language"),
                                    "release_date")
    out = req.join(matched, "request_id", "left").join(details, "movie_id", "left")
    if preds:
        out = out.join(reduce(DataFrame.unionByName, preds), ["movie_id", "model", "target"], "left")
    else:
        out = out.withColumn("prediction", F.lit(None).cast("double"))
    status = F.coalesce(F.col("_invalid"), F.when(F.col("_title").isNull(), F.lit("not_found")), F.lit("ok"))
    ok = status == "ok"
    return out.select(
        "request_id", status.alias("status"),
        F.when(ok, F.col("movie_id")).alias("movie_id"), F.when(ok, F.col("_title")).alias("movie_title"),
        F.when(ok, F.col("budget")).alias("budget"), F.when(ok, F.col("language")).alias("language"),
        F.when(ok, F.col("release_date")).alias("release_date"), "target", "model",
        F.when(ok, F.col("prediction")).alias("prediction"))
