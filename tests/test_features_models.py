"""Feature and model laws at sf0.01, checked against brute force."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee import queries as Q
from marquee.models.backtest import forecast_backtest
from marquee.operators import catalog as C
from marquee.operators import features as FE
from marquee.sources.landing import Landing


@pytest.fixture(scope="module")
def cat(spark, sf001):
    return C.Catalog.from_landing(Landing(spark, sf001))


@pytest.fixture(scope="module")
def profile(cat):
    return FE.cohort_profile(cat, "revenue").cache()


def test_vocabulary_equals_counting_the_wide_join(cat, profile):
    wide = C.training_join(cat, "revenue")
    got = {(r.family, r["rank"]): (r.id, r.weight) for r in FE.top_k_vocabulary(profile).collect()}
    for family, column in [("genre", "genre_id"), ("keyword", "keyword_id"), ("person", "person_id"),
                           ("production", "production_id")]:
        counts = wide.where(F.col(column).isNotNull()).groupBy(column).count()
        ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), column)))
        want = {(family, r["rank"]): (r[column], r["count"]) for r in ranked.where("rank <= 50").collect()}
        assert {k: v for k, v in got.items() if k[0] == family} == want


def test_training_films_are_parsed_once(spark, cat, sf001, tmp_path):
    """The films and links are those of the whole catalog, without reading the movie responses again."""
    training = FE.shared_profile(C.Catalog.of_training_films(Landing(spark, sf001), str(tmp_path / "films")))
    assert not [file for file in training.inputFiles() if "movie_responses" in file]
    found, expected = ({r.movie_id: r.asDict() | {"credits": sorted(r.credits)} for r in films.collect()} for films in (training, FE.shared_profile(cat)))
    assert found and found == expected


def test_standardize_law_and_feature_layout(profile):
    model = FE.FeatureEstimator().fit(profile)
    z = FE.standardize(profile).toPandas()
    stats = profile.select("budget", "runtime", F.year("release_date").alias("year")).toPandas()
    for c in ["budget", "runtime", "year"]:
        x = stats[c].dropna()
        expected = (x - x.mean()) / (x.std(ddof=0) or 1.0)
        assert np.allclose(sorted(z.loc[stats[c].notna().values, f"{c}_z"]), sorted(expected))
    rows = model.transform(profile).select("features").collect()
    assert {len(r.features) for r in rows} == {len(model.feature_names())}
    assert model.feature_names()[:5] == ["budget", "runtime", "year", "month_sin", "month_cos"]


def test_scoring_layout_equals_training_layout(cat, profile):
    model = FE.FeatureEstimator().fit(profile)
    train = {r.movie_id: r.features for r in model.transform(profile).select("movie_id", "features").collect()}
    score = {r.movie_id: r.features for r in model.transform(C.movie_profile(cat)).select("movie_id", "features").collect()}
    assert train and all(np.allclose(score[m], v) for m, v in train.items())


def test_split_is_stable_and_about_a_fifth(spark, sf001):
    split = Q.train_test_split(spark, sf001).toPandas()
    share = (split.split == "test").mean()
    assert 0.1 < share < 0.3
    again = Q.train_test_split(spark, sf001).toPandas()
    assert split.sort_values("movie_id").split.tolist() == again.sort_values("movie_id").split.tolist()


def test_later_films_change_no_other_forecast(cat, tmp_path):
    forecasts = forecast_backtest(cat, str(tmp_path / "m1"), str(tmp_path / "f1"), "lr").toPandas()
    fewer = replace(cat, movies=cat.movies.where("release_date < DATE'2020-01-01' OR movie_id % 2 = 0"))
    again = forecast_backtest(fewer, str(tmp_path / "m2"), str(tmp_path / "f2"), "lr").toPandas()
    assert set(forecasts.target) == set(C.TARGETS) and forecasts.prediction.notna().all()
    both = forecasts.merge(again, on=["target", "movie_id"], suffixes=("", "_again"))
    assert len(both) == len(again) < len(forecasts)
    assert np.allclose(both.prediction, both.prediction_again, rtol=1e-6)
    assert np.allclose(both.baseline, both.baseline_again)
    with pytest.raises(ValueError):
        forecast_backtest(cat, str(tmp_path / "m3"), str(tmp_path / "f3"), "lr", cutoff=date(1900, 1, 1))


def test_shared_profile_holds_every_cohort(spark, small):
    """Films derived once for all targets, also when one of their targets is unknown."""
    catalog = C.Catalog.from_landing(Landing(spark, small))
    catalog.movies = catalog.movies.withColumn("popularity", F.when(F.col("movie_id") % 2 == 0, F.col("popularity"))).cache()
    shared = FE.shared_profile(catalog).cache()
    for target in C.TARGETS:
        expected = FE.cohort_profile(catalog, target)
        columns = [F.sort_array(c).alias(c) if c == "credits" else c for c in expected.columns]
        found = FE.profile_of_target(shared, target).select(*columns).orderBy("movie_id").collect()
        assert found and found == expected.select(*columns).orderBy("movie_id").collect()
