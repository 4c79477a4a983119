"""Machine-learning steps on the snippet's four-point sample and laws that
hold on the feature table (nearest centres, silhouette, probabilities)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindling.operators import ml
from kindling.plans import features

SAMPLE = [(0.0, 0.0, 0.0), (0.0, 0.0, 2.0), (1.0, 10.0, 0.0), (1.0, 10.0, 2.0)]


@pytest.fixture()
def sample(spark):
    df = spark.createDataFrame(SAMPLE, "label double, feature1 double, feature2 double").coalesce(1)
    valid, _ = ml.assemble(df, ["feature1", "feature2"])
    return valid


def test_kmeans_on_sample(sample):
    model = ml.fit_kmeans(sample, k=2, seed=1)
    centers = sorted(tuple(c) for c in model.clusterCenters())
    assert centers == [pytest.approx((0.0, 1.0)), pytest.approx((10.0, 1.0))]
    assert model.summary.trainingCost == pytest.approx(4.0)
    assert ml.silhouette(model.transform(sample)) == pytest.approx(0.960784, abs=1e-6)


def test_logistic_on_sample(sample):
    scored = ml.fit_logistic(sample).transform(sample)
    assert all(r.label == r.prediction for r in scored.collect())


def test_scaler_divides_by_sample_std(sample):
    rows = ml.scale(sample).select("features", "scaled").collect()
    for r in rows:
        f, s = r.features.toArray(), r.scaled.toArray()
        assert s[0] == pytest.approx(f[0] / 5.773503, abs=1e-6)
        assert s[1] == pytest.approx(f[1] / 1.154701, abs=1e-6)


def test_assemble_sets_aside_rows_with_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "a double, b double")
    valid, bad = ml.assemble(df, ["a", "b"])
    assert valid.count() == 1 and bad.count() == 1


def _matrix(rows, col):
    return np.array([list(r[col]) for r in rows])


def test_scale_features_exact(spark, sf001):
    base = features.assemble_features(spark, sf001).orderBy("row_id").collect()
    scaled = features.scale_features(spark, sf001).orderBy("row_id").collect()
    x = _matrix(base, "features")
    std = x.std(axis=0, ddof=1)
    expected = np.where(std > 0, x / np.where(std > 0, std, 1), 0.0)
    assert np.allclose(_matrix(scaled, "scaled"), expected, rtol=1e-9, atol=0)


def test_feature_stats_against_numpy(spark, sf001):
    base = features.assemble_features(spark, sf001).collect()
    stats = {r.label: r for r in features.feature_stats(spark, sf001).collect()}
    for label, r in stats.items():
        x = np.array([list(b.features) for b in base if b.label == label])
        assert r.n == len(x)
        assert np.allclose(r.mean, x.mean(axis=0), rtol=1e-9)
        assert np.allclose(r.std, x.std(axis=0, ddof=1), rtol=1e-9)


def _silhouette(x, labels):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    scores = []
    for i, lab in enumerate(labels):
        same = labels == lab
        if same.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, labels == o].mean() for o in set(labels) if o != lab)
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_silhouette_by_label_brute_force(spark, sf0001):
    rows = features.assemble_features(spark, sf0001).collect()
    x, labels = _matrix(rows, "features"), np.array([r.label for r in rows])
    got = features.silhouette_by_label(spark, sf0001).collect()[0]
    assert got.n_rows == len(rows)
    assert got.silhouette == pytest.approx(_silhouette(x, labels), rel=1e-9)


def test_kmeans_laws(spark, sf001):
    rows = features.kmeans_clusters(spark, sf001).collect()
    base = {r.row_id: np.array(r.features) for r in features.assemble_features(spark, sf001).collect()}
    centers = {r.prediction: np.array(r.center) for r in rows}
    assert set(centers) == {0, 1}
    members = {0: [], 1: []}
    for r in rows:
        x = base[r.row_id]
        dists = {k: ((x - c) ** 2).sum() for k, c in centers.items()}
        assert dists[r.prediction] <= min(dists.values()) * (1 + 1e-12)
        members[r.prediction].append(x)
    for k, c in centers.items():
        assert np.allclose(c, np.mean(members[k], axis=0), rtol=1e-3)
    summary = features.kmeans_silhouette(spark, sf001).collect()[0]
    assert -1 <= summary.silhouette <= 1 and summary.n_rows == len(rows)
    cost = sum(((base[r.row_id] - centers[r.prediction]) ** 2).sum() for r in rows)
    assert summary.cost == pytest.approx(cost, rel=1e-6)


def test_logistic_laws(spark, sf001):
    rows = features.logistic_regression_scores(spark, sf001).collect()
    labels = {r.row_id: r.label for r in features.assemble_features(spark, sf001).collect()}
    assert all(0 < r.probability < 1 and r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    accuracy = np.mean([labels[r.row_id] == r.prediction for r in rows])
    majority = max(np.mean(list(labels.values())), 1 - np.mean(list(labels.values())))
    assert accuracy >= majority


def test_scaled_kmeans_laws(spark, sf001):
    rows = features.scaled_kmeans_clusters(spark, sf001).collect()
    x = np.array([r.scaled for r in rows])
    pred = np.array([r.prediction for r in rows])
    assert set(pred) == {0, 1}
    means = {k: x[pred == k].mean(axis=0) for k in (0, 1)}
    for xi, k in zip(x, pred):
        own, other = ((xi - means[k]) ** 2).sum(), ((xi - means[1 - k]) ** 2).sum()
        assert own <= other * (1 + 1e-4) + 1e-12


def test_libsvm_round_trip_exact(spark, sf001):
    back = sorted((r.label, tuple(r.features)) for r in features.libsvm_round_trip(spark, sf001).collect())
    base = sorted((r.label, tuple(r.features)) for r in features.assemble_features(spark, sf001).collect())
    assert back == base


def test_vectors_become_arrays(spark, sample):
    assert sample.select(ml.as_array("features").alias("a")).schema["a"].dataType.simpleString() == "array<double>"
    assert sample.where(F.col("label") == 1.0).count() == 2


def test_scaling_a_single_row_gives_zeros(spark):
    df = spark.createDataFrame([(1.0, 3.0, 0.0)], "label double, feature1 double, feature2 double")
    valid, _ = ml.assemble(df, ["feature1", "feature2"])
    scaled = ml.scale(valid).select(ml.as_array("scaled").alias("s")).collect()[0].s
    assert list(scaled) == [0.0, 0.0]


def test_single_label_and_single_row_edges(spark, scratch):
    rows = [(1, 1.0, 1.0, 2.0, 3.0, 4.0), (2, 1.0, 2.0, None, 3.0, 4.0), (3, 1.0, 5.0, 1.0, 0.0, 4.0)]
    spark.createDataFrame(
        rows, "row_id long, label double, feature1 double, feature2 double, feature3 double, feature4 double"
    ).write.parquet(f"{scratch}/feature_rows.parquet")
    score = features.silhouette_by_label(spark, scratch).collect()[0]
    assert score.silhouette is None and score.n_rows == 2
    spark.createDataFrame([rows[0]], "row_id long, label double, feature1 double, feature2 double, "
                          "feature3 double, feature4 double").write.parquet(f"{scratch}/one/feature_rows.parquet")
    stats = features.feature_stats(spark, f"{scratch}/one").collect()[0]
    assert stats.n == 1 and list(stats.mean) == [1.0, 2.0, 3.0, 4.0] and list(stats.std) == [None] * 4


def test_area_under_roc_counts_pairs(spark):
    rows = [(1, 0.9), (1, 0.4), (1, 0.4), (0, 0.4), (0, 0.1), (0, 0.95), (1, 0.2)]
    scored = spark.createDataFrame(rows, "label int, probability double")
    ones, zeros = ([s for y, s in rows if y == label] for label in (1, 0))
    pairs = [(a > b) + 0.5 * (a == b) for a in ones for b in zeros]
    assert ml.area_under_roc(scored) == pytest.approx(sum(pairs) / len(pairs))
    assert ml.area_under_roc(scored.where("label = 1")) is None


def test_held_out_rows_are_judged_by_a_model_fitted_without_them(spark, sf001):
    row = features.holdout_classifier_quality(spark, sf001).first()
    valid = features.assemble_features(spark, sf001)
    assert (row.n_test, row.n_train) == (valid.where("row_id % 5 = 0").count(), valid.where("row_id % 5 <> 0").count())
    assert 0.5 < row.accuracy <= 1 and 0.5 < row.auc <= 1
