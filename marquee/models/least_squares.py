"""Ordinary least squares with a free intercept and the minimum-norm solution.

The normal equations need only the centred Gram matrix X'X and X'y, whose
size is the feature count squared, not the row count. Each task sums its
rows' cross products with NumPy (``mapInPandas``); Spark adds the partial
sums in a grouped aggregation, and the driver solves the small system with a
pseudo-inverse. Collinear features (language indicators and the intercept)
or features constant on the training rows then get the minimum-norm
coefficients instead of a failed or arbitrary solve.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Eigenvalues of the centred Gram matrix below this share of the largest are
# treated as zero (numerical noise of exactly dependent columns).
RELATIVE_TOLERANCE = 1e-10


def partial_sums(features_col: str, label_col: str):
    """A ``mapInPandas`` function summing a task's rows into the normal equations.

    It emits n, the sums of x and y and X'X (upper triangle) as (i, j, value)
    rows. Built as a closure so executors need nothing but NumPy and pandas.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        n, sx, sy, xtx, xty, d = 0, None, 0.0, None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[features_col].to_numpy()).astype(float)
            y = pdf[label_col].to_numpy(dtype=float)
            if d is None:
                d = x.shape[1]
                sx, xtx, xty = np.zeros(d), np.zeros((d, d)), np.zeros(d)
            n += len(y)
            sx += x.sum(axis=0)
            sy += y.sum()
            xtx += x.T @ x
            xty += x.T @ y
        if d is None:
            return
        rows_i, rows_j = np.triu_indices(d)
        # Row -1 carries the sums of x, the sum of y and n; row -2 carries X'y.
        yield pd.DataFrame({"i": rows_i, "j": rows_j, "v": xtx[rows_i, rows_j]})
        yield pd.DataFrame({"i": np.full(d, -2), "j": np.arange(d), "v": xty})
        yield pd.DataFrame({"i": np.full(d + 2, -1), "j": np.arange(d + 2), "v": np.concatenate([sx, [sy, n]])})

    return run


class LeastSquaresModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    coefficients = Param(Params._dummy(), "coefficients", "coefficients in feature order", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", predictionCol="prediction", coefficients=None, intercept=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coef = F.array(*[F.lit(float(c)) for c in self.getOrDefault(self.coefficients)])
        feats = F.col(self.getFeaturesCol())
        dot = F.aggregate(F.zip_with(feats, coef, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return dataset.withColumn(self.getPredictionCol(), dot + F.lit(float(self.getOrDefault(self.intercept))))


class LeastSquares(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol,
                   DefaultParamsReadable, DefaultParamsWritable):
    """Fits on an ``array<double>`` features column and a double label column."""

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        rows = dataset.select(fcol, lcol).where(F.col(lcol).isNotNull())
        sums = (rows.mapInPandas(partial_sums(fcol, lcol), "i long, j long, v double")
                .groupBy("i", "j").agg(F.sum("v").alias("v")).collect())
        if not sums:
            raise ValueError("no rows to fit")
        d = max(int(r["j"]) for r in sums if r["i"] == -2) + 1
        xtx, xty, stats = np.zeros((d, d)), np.zeros(d), np.zeros(d + 2)
        for r in sums:
            i, j, v = int(r["i"]), int(r["j"]), float(r["v"])
            if i >= 0:
                xtx[i, j] = xtx[j, i] = v
            elif i == -2:
                xty[j] = v
            else:
                stats[j] = v
        n = stats[d + 1]
        mx, my = stats[:d] / n, stats[d] / n
        gram = xtx - n * np.outer(mx, mx)
        cross = xty - n * mx * my
        coef = minimum_norm_solve(gram, cross)
        intercept = my - float(mx @ coef)
        return LeastSquaresModel(featuresCol=fcol, predictionCol=self.getPredictionCol(),
                                 coefficients=coef.tolist(), intercept=intercept)


def minimum_norm_solve(gram: np.ndarray, cross: np.ndarray) -> np.ndarray:
    """Minimum-norm b with gram @ b = cross for a symmetric positive semi-definite gram."""
    vals, vecs = np.linalg.eigh(gram)
    keep = vals > RELATIVE_TOLERANCE * max(vals.max(), 0.0) if vals.size else vals > 0
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ cross))
