"""Feature-row jobs: assemble, scale, describe, round-trip through LIBSVM,
cluster with k-means and classify with logistic regression.

``feature_rows`` holds a 0/1 ``label`` and four numeric features on different
scales; any feature may be missing, and such rows are set aside.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.operators import ml
from kindling.session import run_folder
from kindling.sources.libsvm import read_libsvm, write_libsvm
from kindling.sources.parquet import write_parquet
from kindling.sources.tables import read_table

FEATURES = ["feature1", "feature2", "feature3", "feature4"]


def assembled(spark: SparkSession, root: str, inputs: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows with a ``features`` vector, quarantined rows with a missing feature)."""
    rows = read_table(spark, root, "feature_rows")
    return ml.assemble(rows, inputs or FEATURES)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors of complete rows; rows with a missing feature go to a quarantine table."""
    valid, quarantined = assembled(spark, root)
    write_parquet(quarantined, f"{run_folder(spark, 'assemble_features')}/quarantine", mode="overwrite")
    return valid.select("row_id", "label", ml.as_array("features").alias("features"))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature divided by its sample standard deviation (not centred)."""
    valid, _ = assembled(spark, root)
    return ml.scale(valid).select("row_id", ml.as_array("scaled").alias("scaled"))


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per label: row count, feature means and sample standard deviations."""
    valid, _ = assembled(spark, root)
    return valid.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in FEATURES]).alias("mean"),
        F.array(*[F.stddev_samp(c) for c in FEATURES]).alias("std"),
    )


def libsvm_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the assembled rows as LIBSVM text and read them back with four features."""
    valid, _ = assembled(spark, root)
    path = f"{run_folder(spark, 'libsvm_round_trip')}/rows.libsvm"
    write_libsvm(valid.select("label", ml.dense(FEATURES).alias("features")), path)
    back = read_libsvm(spark, path, num_features=len(FEATURES))
    return back.select("label", ml.as_array("features").alias("features"))


def _kmeans(spark: SparkSession, root: str):
    valid, _ = assembled(spark, root)
    model = ml.fit_kmeans(valid, k=2, seed=1)
    return valid, model


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Two-cluster k-means (seed 1) on the unscaled features; each row with its cluster centre."""
    valid, model = _kmeans(spark, root)
    scored = model.transform(valid)
    return ml.with_centers(model, scored).select("row_id", F.col("prediction").cast("int"), "center")


def silhouette_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette (squared Euclidean) of the rows grouped by label."""
    valid, _ = assembled(spark, root)
    score = ml.silhouette(valid, cluster="label")
    return _one_row(valid, {"silhouette": score})


def kmeans_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette and training cost of two-cluster k-means (seed 1)."""
    valid, model = _kmeans(spark, root)
    scored = ml.with_centers(model, model.transform(valid))
    return _one_row(valid, {"silhouette": ml.silhouette(scored), "cost": ml.clustering_cost(scored)})


def logistic_regression_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fit binomial logistic regression (L2 0.01, 10 iterations) and score the training rows."""
    valid, _ = assembled(spark, root)
    model = ml.fit_logistic(valid, reg=0.01, max_iter=10)
    scored = model.transform(valid)
    return scored.select("row_id", ml.as_array("probability")[1].alias("probability"), "prediction")


def holdout_classifier_quality(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and AUC of the label classifier, saved and loaded again, on rows it was not trained on.

    Every fifth ``row_id`` is held out.  Rows with a missing or non-finite
    feature take no part.
    """
    valid, _ = assembled(spark, root)
    finite = F.forall(F.array(*FEATURES), lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = valid.where(finite).withColumn("held_out", F.col("row_id") % 5 == 0)
    path = f"{run_folder(spark, 'holdout_classifier_quality')}/model"
    ml.fit_logistic(valid.where("not held_out"), reg=0.01, max_iter=10).write().save(path)
    scored = LogisticRegressionModel.load(path).transform(valid)
    auc = ml.area_under_roc(scored.where("held_out"))
    right = (F.col("prediction") == F.col("label")).cast("double")
    return scored.agg(
        F.count_if(~F.col("held_out")).alias("n_train"),
        F.count_if("held_out").alias("n_test"),
        F.avg(F.when(F.col("held_out"), right)).alias("accuracy"),
        F.lit(auc).cast("double").alias("auc"),
    )


def scaled_kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline of assemble (feature1, feature2), scale and two-cluster k-means; the model is saved."""
    rows = read_table(spark, root, "feature_rows").where(
        F.col("feature1").isNotNull() & F.col("feature2").isNotNull()
    )
    model = ml.fit_cluster_pipeline(rows, ["feature1", "feature2"], k=2, seed=1)
    model.write().save(f"{run_folder(spark, 'scaled_kmeans_clusters')}/pipeline")
    return model.transform(rows).select(
        "row_id", ml.as_array("scaled").alias("scaled"), F.col("prediction").cast("int")
    )


def _one_row(rows: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """One row of driver-side scalars next to the row count of ``rows``."""
    counted = rows.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(*[F.lit(v).cast("double").alias(k) for k, v in values.items()], "n_rows")
