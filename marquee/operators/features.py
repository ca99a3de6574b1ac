"""Features for the regression models, built per movie without the wide join.

The feature vector of a movie is, in order: z-scores of budget, runtime and
release year; month of release as sine and cosine; one indicator per
original language seen in the training cohort; one indicator per vocabulary
id of the genre, keyword, person and production families.

Vocabularies are the 50 ids of each family carrying the most rows of the
wide training relation (cohort x genres x credits x companies x keywords).
That relation multiplies the four bridges per movie; instead, a link row of
family f is weighted by the product of ``max(1, n_g)`` over the movie's row
counts n_g in the other families, which counts exactly the wide rows that
carry it, from one row per movie.

The fitted state (scaling statistics, languages, vocabularies) lives in the
:class:`FeatureModel` transformer and is saved with every trained model, so a
movie gets the same vector in training and in scoring.
"""

from __future__ import annotations

from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.catalog import TARGETS, Catalog, calendar_columns, check_target, cohort_filter, cohort_movies

# (family, profile array column, link table, id column); also the vector order.
FAMILIES = [
    ("genre", "genres", "movie_genres", "genre_id"),
    ("keyword", "keywords", "movie_keywords", "keyword_id"),
    ("person", "actors", "movie_people", "person_id"),
    ("production", "productions", "movie_productions", "production_id"),
]
NUMERIC = ["budget", "runtime", "year"]
BASE_FEATURES = ["budget", "runtime", "year", "month_sin", "month_cos"]
TOP_K = 50
# Share of movies placed in the test split, and the hex threshold that gives it:
# the first 8 hex digits of md5('<seed>:<movie_id>') below 0x33333333 (= 0.2 * 16^8).
TEST_THRESHOLD = "33333333"
DEFAULT_SEED = 42

_LONGS = T.ArrayType(T.LongType())


# ---------------------------------------------------------------- per-movie profile

def link_arrays(catalog: Catalog, movies: DataFrame) -> DataFrame:
    """Per movie of ``movies``: sorted distinct ids per family, plus ``credits``.

    ``credits`` lists a person once per credit link (an actor who also directs
    appears twice) because the vocabulary weights count link rows.
    """
    keys = movies.select("movie_id")
    out = movies
    for _, column, table, id_col in FAMILIES:
        links = getattr(catalog, table).join(keys, "movie_id", "left_semi").where(F.col(id_col).isNotNull())
        aggs = [F.array_sort(F.collect_set(id_col)).alias(column)]
        if column == "actors":
            aggs.append(F.collect_list(id_col).alias("credits"))
        out = out.join(links.groupBy("movie_id").agg(*aggs), "movie_id", "left")
    empty = F.array().cast(_LONGS)
    fill = [c for _, c, _, _ in FAMILIES] + ["credits"]
    return out.select(*[F.coalesce(c, empty).alias(c) if c in fill else F.col(c) for c in out.columns])


def cohort_profile(catalog: Catalog, target: str) -> DataFrame:
    """Cohort movies with base attributes, target and link arrays."""
    cohort = cohort_movies(catalog.movies, target).select(
        "movie_id", "budget", "runtime", "release_date", "original_language", "target")
    return link_arrays(catalog, cohort)


def shared_profile(catalog: Catalog) -> DataFrame:
    """The films of all targets' cohorts, with a column per target; see :func:`profile_of_target`."""
    cohort = cohort_filter(catalog.movies).select(
        "movie_id", "budget", "runtime", "release_date", "original_language", *TARGETS)
    return link_arrays(catalog, cohort)


def profile_of_target(shared: DataFrame, target: str) -> DataFrame:
    """The rows of :func:`cohort_profile`, taken from a shared profile."""
    return shared.withColumn("target", F.col(check_target(target)).cast("double")).where("target IS NOT NULL").drop(*TARGETS)


# ---------------------------------------------------------------- vocabularies

def weighted_ids(profile: DataFrame) -> DataFrame:
    """(family, id, weight): rows of the wide relation carrying each id.

    One pass: every movie emits (family, id, weight) entries for all four
    families from a single explode, and a grouped sum adds them up (with
    map-side partial aggregation, so frequent ids never pile up in a task).
    """
    def source(column: str) -> str:
        return "credits" if column == "actors" else column

    sizes = {c: F.greatest(F.lit(1), F.size(source(c)).cast("long")) for _, c, _, _ in FAMILIES}
    parts = []
    for family, column, _, _ in FAMILIES:
        others = reduce(lambda a, b: a * b, [sz for c, sz in sizes.items() if c != column])
        parts.append(F.transform(source(column), _weighted_entry(family, others)))
    return (profile.select(F.inline(F.concat(*parts)))
            .groupBy("family", "id").agg(F.sum("w").alias("weight")))


def _weighted_entry(family: str, weight: Column):
    def entry(x: Column) -> Column:
        return F.struct(F.lit(family).alias("family"), x.alias("id"), weight.alias("w"))
    return entry


def top_k_vocabulary(profile: DataFrame, k: int = TOP_K, buckets: int = 64) -> DataFrame:
    """(family, rank, id, weight): the ``k`` heaviest ids per family, ties to the lower id.

    A two-level top-k: ids are first ranked within (family, hash bucket) and
    cut to ``k`` each, then the at most ``buckets * k`` survivors per family
    are ranked. No task ever holds all the ids of a family.
    """
    weights = weighted_ids(profile)
    order = [F.col("weight").desc(), F.col("id").asc()]
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets))
    local = (weights.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("family", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("family").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("family", "rank", "id", "weight")


# ---------------------------------------------------------------- fitted transformer

class _FeatureParams(Params):
    means = Param(Params._dummy(), "means", "means of budget, runtime, year", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "population deviations of budget, runtime, year (0 -> 1)",
                   TypeConverters.toListFloat)
    languages = Param(Params._dummy(), "languages", "sorted language vocabulary", TypeConverters.toListString)
    genreVocab = Param(Params._dummy(), "genreVocab", "genre ids in vector order", TypeConverters.toListInt)
    keywordVocab = Param(Params._dummy(), "keywordVocab", "keyword ids in vector order", TypeConverters.toListInt)
    personVocab = Param(Params._dummy(), "personVocab", "person ids in vector order", TypeConverters.toListInt)
    productionVocab = Param(Params._dummy(), "productionVocab", "production ids in vector order",
                            TypeConverters.toListInt)
    topK = Param(Params._dummy(), "topK", "vocabulary size per family", TypeConverters.toInt)

    def vocab(self, family: str) -> list[int]:
        return self.getOrDefault(getattr(self, f"{family}Vocab"))


class FeatureModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Lays movies out in the fitted feature order.

    Input columns: budget, runtime, release_date, original_language and the
    four id arrays (genres, keywords, actors, productions). Adds ``features``
    (array<double>) and ``feature_vector`` (ML vector). Unseen languages and
    ids are ignored; NULLs give 0. All expressions are built-in, so the
    layout runs inside whole-stage code generation.
    """

    @keyword_only
    def __init__(self, means=None, scales=None, languages=None, genreVocab=None, keywordVocab=None,
                 personVocab=None, productionVocab=None, topK=TOP_K):
        super().__init__()
        self._set(**self._input_kwargs)

    def feature_names(self) -> list[str]:
        names = list(BASE_FEATURES) + [f"lang_{lang}" for lang in self.getOrDefault(self.languages)]
        for family, _, _, _ in FAMILIES:
            names += [f"{family}_id_{i}" for i in self.vocab(family)]
        return names

    def feature_columns(self) -> Column:
        means, scales = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        values = {"budget": F.col("budget"), "runtime": F.col("runtime"), "year": F.year("release_date")}
        z = [F.coalesce((values[c].cast("double") - F.lit(m)) / F.lit(s), F.lit(0.0))
             for c, m, s in zip(NUMERIC, means, scales)]
        _, month_sin, month_cos = calendar_columns(F.col("release_date"))
        base = F.array(*z, F.coalesce(month_sin, F.lit(0.0)), F.coalesce(month_cos, F.lit(0.0)))
        parts = [base, self._indicators(F.col("original_language"), self.getOrDefault(self.languages),
                                        lambda have, v: have == v, T.StringType())]
        for family, column, _, _ in FAMILIES:
            parts.append(self._indicators(F.col(column), self.vocab(family),
                                          lambda have, v: F.array_contains(have, v), T.LongType()))
        return F.concat(*parts)

    @staticmethod
    def _indicators(have: Column, vocab: list, test, dtype) -> Column:
        if not vocab:
            return F.array().cast(T.ArrayType(T.DoubleType()))
        lits = F.array(*[F.lit(v).cast(dtype) for v in vocab])
        return F.transform(lits, lambda v: F.when(F.coalesce(test(have, v), F.lit(False)), 1.0).otherwise(0.0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset.withColumn("features", self.feature_columns())
        return out.withColumn("feature_vector", array_to_vector("features"))


class FeatureEstimator(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits scaling statistics, languages and vocabularies on a cohort profile.

    Only aggregates reach the driver: six numbers, the language list and at
    most ``topK`` ids per family.
    """

    @keyword_only
    def __init__(self, topK=TOP_K):
        super().__init__()
        self._setDefault(topK=TOP_K)
        self._set(**self._input_kwargs)

    def _fit(self, profile: DataFrame) -> FeatureModel:
        cached_here = not profile.is_cached
        if cached_here:
            profile.cache()
        means, scales = fitted_scaling(profile)
        languages = language_vocabulary(profile)
        vocab = {family: [] for family, _, _, _ in FAMILIES}
        for row in top_k_vocabulary(profile, self.getOrDefault(self.topK)).orderBy("family", "rank").collect():
            vocab[row["family"]].append(int(row["id"]))
        for ids in vocab.values():
            ids.sort()  # the chosen ids stand in ascending order in the vector
        if cached_here:
            profile.unpersist()
        return FeatureModel(means=means, scales=scales, languages=languages,
                            genreVocab=vocab["genre"], keywordVocab=vocab["keyword"],
                            personVocab=vocab["person"], productionVocab=vocab["production"],
                            topK=self.getOrDefault(self.topK))


def scaling_statistics(profile: DataFrame) -> DataFrame:
    """Mean and population deviation of budget, runtime and year over non-null values."""
    values = {"budget": F.col("budget"), "runtime": F.col("runtime"), "year": F.year("release_date")}
    aggs = []
    for c in NUMERIC:
        aggs += [F.avg(values[c]).alias(f"{c}_mean"), F.stddev_pop(values[c]).alias(f"{c}_sd")]
    return profile.agg(*aggs)


def fitted_scaling(profile: DataFrame) -> tuple[list[float], list[float]]:
    """Means and deviations of the numeric columns; 0 and 1 where there are none."""
    stats = scaling_statistics(profile).first()
    return ([float(stats[f"{c}_mean"]) if stats[f"{c}_mean"] is not None else 0.0 for c in NUMERIC],
            [float(stats[f"{c}_sd"]) if stats[f"{c}_sd"] else 1.0 for c in NUMERIC])


def language_vocabulary(profile: DataFrame) -> list[str]:
    """Distinct non-null languages of the cohort, sorted (a bounded code list)."""
    rows = profile.where(F.col("original_language").isNotNull()).select("original_language").distinct().collect()
    return sorted(r[0] for r in rows)


# ---------------------------------------------------------------- query forms

def standardize(cohort: DataFrame) -> DataFrame:
    """(movie_id, budget_z, runtime_z, year_z) of cohort movies, with the cohort's own statistics."""
    values = {"budget": F.col("budget"), "runtime": F.col("runtime"), "year": F.year("release_date")}
    means, scales = fitted_scaling(cohort)
    return cohort.select("movie_id", *[
        F.coalesce((values[c].cast("double") - F.lit(m)) / F.lit(sd), F.lit(0.0)).alias(f"{c}_z")
        for c, m, sd in zip(NUMERIC, means, scales)])


def language_one_hot(profile: DataFrame, languages: list[str]) -> DataFrame:
    """(movie_id, feature, value) for each cohort movie and vocabulary language."""
    if not languages:
        return profile.select("movie_id", F.lit(None).cast("string").alias("feature"),
                              F.lit(None).cast("int").alias("value")).limit(0)
    pairs = F.transform(F.array(*[F.lit(x) for x in languages]),
                        lambda v: F.struct(F.concat(F.lit("lang_"), v).alias("feature"),
                                           F.coalesce((F.col("original_language") == v).cast("int"),
                                                      F.lit(0)).alias("value")))
    return profile.select("movie_id", F.inline(pairs))


def _indicator_entry(family: str, column: str):
    def entry(v: Column) -> Column:
        return F.struct(F.concat(F.lit(f"{family}_id_"), v.cast("string")).alias("feature"),
                        F.array_contains(F.col(column), v).cast("int").alias("value"))
    return entry


def multi_hot(profile: DataFrame, model: FeatureModel) -> DataFrame:
    """(movie_id, feature, value) for each cohort movie and vocabulary id."""
    parts = []
    for family, column, _, _ in FAMILIES:
        vocab = model.vocab(family)
        if not vocab:
            continue
        parts.append(F.transform(F.array(*[F.lit(v).cast("long") for v in vocab]), _indicator_entry(family, column)))
    if not parts:
        return profile.select("movie_id", F.lit(None).cast("string").alias("feature"),
                              F.lit(None).cast("int").alias("value")).limit(0)
    return profile.select("movie_id", F.inline(F.concat(*parts)))


def split_column(seed: int = DEFAULT_SEED) -> Column:
    """'test' for about a fifth of movies, stable per movie id and seed."""
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("movie_id").cast("string"))), 1, 8)
    return F.when(digest < F.lit(TEST_THRESHOLD), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(movies: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return movies.select("movie_id", split_column(seed).alias("split"))


def target_summary(cohort: DataFrame, target: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split sizes and target statistics of a (movie_id, target) cohort."""
    s = split_column(seed)
    return cohort.agg(
        F.lit(target).alias("target"),
        F.count_if(s == "train").alias("n_train"), F.count_if(s == "test").alias("n_test"),
        F.avg("target").alias("target_mean"), F.stddev_samp("target").alias("target_std"),
        F.min("target").alias("target_min"), F.max("target").alias("target_max"))


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """(split, n, rmse, mae, r2) of (split, target, prediction) rows.

    The total sum of squares is n times the split's population variance of
    the target, which Spark computes with a numerically stable update.
    """
    err = F.col("prediction") - F.col("target")
    agg = predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.var_pop("target").alias("var"))
    r2 = F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var"))
    return agg.select("split", "n", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def baseline_predictions(cohort: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every movie predicted with the mean target of the train movies (one scalar)."""
    with_split = cohort.withColumn("split", split_column(seed))
    mean = with_split.where(F.col("split") == "train").agg(F.avg("target")).first()[0]
    return with_split.withColumn("prediction", F.lit(mean).cast("double"))
