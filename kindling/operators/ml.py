"""Machine-learning steps on MLlib: assemble, scale, cluster, classify, evaluate.

Training runs as distributed aggregations (tree aggregates of gradients or
cluster sums); only model parameters reach the driver.  Vectors are turned
into ``array<double>`` columns for results.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.operators.relational import split_valid

#: Far more than k-means needs; reaching it gives a warning.
MAX_ITERATIONS = 1000


def assemble(df: DataFrame, inputs: Sequence[str], out: str = "features") -> tuple[DataFrame, DataFrame]:
    """(rows with ``out`` = dense vector of ``inputs`` in order, rows with a null input).

    Rows with a missing value are set aside rather than failing the job.
    """
    complete = F.lit(True)
    for c in inputs:
        complete = complete & F.col(c).isNotNull()
    valid, quarantined = split_valid(df, complete)
    assembler = VectorAssembler(inputCols=list(inputs), outputCol=out, handleInvalid="keep")
    return assembler.transform(valid), quarantined


def dense(cols: Sequence[str]) -> Column:
    """Dense vector of numeric columns (every element kept, zeros included)."""
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))


def scale(df: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
    """Divide each element by its sample standard deviation over all rows, without centring.

    An element with no spread (or a single row) scales to 0.0.
    """
    model = StandardScaler(inputCol=col, outputCol=out, withMean=False, withStd=True).fit(df)
    return model.transform(df)


def fit_kmeans(df: DataFrame, k: int = 2, seed: int = 1, col: str = "features", max_iter: int = MAX_ITERATIONS) -> KMeansModel:
    """k-means|| initialisation and Lloyd iterations until the centres stand still, Euclidean distance."""
    return _converged(KMeans(k=k, seed=seed, featuresCol=col, maxIter=max_iter).fit(df), max_iter)


def _converged(model: KMeansModel, max_iter: int) -> KMeansModel:
    if model.summary.numIter >= max_iter:
        warnings.warn(f"k-means stopped after {max_iter} iterations before its centres stood still", stacklevel=3)
    return model


def with_centers(model: KMeansModel, scored: DataFrame, out: str = "center") -> DataFrame:
    """Add the centre of each row's cluster as an array; the ``k`` centres are literals."""
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    return scored.withColumn(out, centers[F.col("prediction")])


def clustering_cost(df: DataFrame, col: str = "features", center: str = "center") -> float | None:
    """Sum over all rows of the squared Euclidean distance to their centre; None without rows."""
    squares = F.zip_with(vector_to_array(col), center, lambda x, c: (x - c) * (x - c))
    return df.agg(F.sum(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))).first()[0]


def silhouette(df: DataFrame, col: str = "features", cluster: str = "prediction") -> float | None:
    """Mean silhouette with squared Euclidean distance; None with fewer than two clusters.

    MLlib computes it from per-cluster sums, so the cost is linear in the rows.
    """
    n_clusters = df.select(cluster).distinct().limit(2).count()
    if n_clusters < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol=col, predictionCol=cluster, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(df))


def fit_logistic(df: DataFrame, label: str = "label", col: str = "features",
                 reg: float = 0.01, max_iter: int = 10) -> LogisticRegressionModel:
    """Binomial logistic regression with an intercept, L2 penalty ``reg``, standardised features."""
    return LogisticRegression(
        featuresCol=col, labelCol=label, regParam=reg, elasticNetParam=0.0, maxIter=max_iter,
        family="binomial", standardization=True, fitIntercept=True,
    ).fit(df)


def area_under_roc(scored: DataFrame, label: str = "label", col: str = "probability") -> float | None:
    """Chance that a row of label 1 scores above one of label 0, ties counting half; None without both labels."""
    if scored.select(label).distinct().limit(2).count() < 2:
        return None
    # no bins: every distinct score is a threshold of its own
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=col, numBins=0)
    return float(evaluator.evaluate(scored))


def fit_cluster_pipeline(df: DataFrame, inputs: Sequence[str], k: int = 2, seed: int = 1,
                         scale_features: bool = True) -> PipelineModel:
    """Assemble ``inputs``, scale them (optional) and cluster with k-means, as one pipeline."""
    stages = [VectorAssembler(inputCols=list(inputs), outputCol="features")]
    if scale_features:
        stages.append(StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True))
    stages.append(KMeans(k=k, seed=seed, featuresCol="scaled" if scale_features else "features", maxIter=MAX_ITERATIONS))
    model = Pipeline(stages=stages).fit(df)
    _converged(model.stages[-1], MAX_ITERATIONS)
    return model


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col), "float64")
