"""How well forecasts would have done: train on films released before a day, score the later ones."""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.models.training import DEFAULT_MODEL, check_model, regressor
from marquee.operators.catalog import TARGETS, Catalog
from marquee.operators.constraints import union_all
from marquee.operators.features import FeatureEstimator, profile_of_target, shared_profile

DEFAULT_CUTOFF = dt.date(2020, 1, 1)
# Training rows per partition. Sampling in the tree models depends on how rows are dealt and
# ordered, so both follow from the training films alone.
PARTITION_ROWS = 50_000


def forecast_backtest(catalog: Catalog, models_path: str, staging_path: str, kind: str = DEFAULT_MODEL,
                      cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """(target, movie_id, actual, baseline, prediction) of every cohort film not released before ``cutoff``.

    Scaling, languages and vocabularies are fitted on the earlier films only, like the model, so later
    films change no forecast but their own. Each model is saved with them to ``{models_path}/{kind}/{target}`` and
    read back for scoring. The films are derived once for all targets, whose models are then fitted at the same time. ``baseline`` is the mean of the earlier films. Raises ValueError if there are none.
    """
    check_model(kind)
    earlier = F.coalesce(F.col("release_date") < F.lit(cutoff), F.lit(False))
    shared_profile(catalog).withColumn("earlier", earlier).write.parquet(staging_path)
    stored = catalog.movies.sparkSession.read.parquet(staging_path)

    def forecasts(target: str) -> DataFrame:
        films = profile_of_target(stored, target)
        known = films.where("earlier")
        count, mean = known.agg(F.count(F.lit(1)), F.avg("target")).first()
        if not count:
            raise ValueError(f"no film of the {target} cohort was released before {cutoff}")
        known = known.repartition(math.ceil(count / PARTITION_ROWS), "movie_id").sortWithinPartitions("movie_id").cache()
        features = FeatureEstimator().fit(known)
        fitted = PipelineModel(stages=[features, regressor(kind).fit(features.transform(known))])
        known.unpersist()
        fitted.write().overwrite().save(f"{models_path}/{kind}/{target}")
        saved = PipelineModel.load(f"{models_path}/{kind}/{target}")
        return saved.transform(films.where("NOT earlier")).select(
            F.lit(target).alias("target"), "movie_id", F.col("target").cast("double").alias("actual"),
            F.lit(float(mean)).alias("baseline"), F.col("prediction").cast("double").alias("prediction"))

    with ThreadPoolExecutor(len(TARGETS)) as threads:
        return union_all(list(threads.map(forecasts, TARGETS)))
