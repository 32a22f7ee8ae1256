"""Model jobs on small tables: fused features, boosting that resumes, grid search, evaluation."""

import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from dinerlens.operators import boosting, models
from dinerlens.plans import feature_jobs, model_jobs, search_jobs
from dinerlens.sources import storage


def test_fusion_learns_from_text_and_keeps_photos_without_a_vector(spark):
    rows = [(f"p{i}", "test" if i % 5 == 0 else "train", i % 2, ("cheap tacos", "grand cellar")[i % 2],
             None if i % 3 else [0.1] * 64) for i in range(200)]
    data = spark.createDataFrame(rows, "photo_id string, split string, tier int, summary string, vector array<float>")
    scored = model_jobs.fuse_and_classify(data).join(data.select("photo_id", "tier"), "photo_id").collect()
    assert len(scored) == 200
    assert all(r.prediction == r.tier for r in scored)


def test_boosting_weights_missed_minority_rows_and_resumes(spark):
    # Four rows of which the best stump misses the one minority row on the left.
    train = spark.createDataFrame([(0.0, 1.0), (0.0, 0.0), (0.0, 0.0), (1.0, 0.0)], "x double, label double")
    folder = f"{storage.shared_root(spark)}/boosting-test"
    first = boosting.boost(spark, train, ["x"], rounds=1, cost_factor=2.0, state_dir=folder)
    assert first[0].alpha == pytest.approx(0.549306, abs=1e-6) and first[0].error == pytest.approx(0.25)
    # A made-up state of a stopped run: its round is taken over, not found again.
    stopped = f"{storage.shared_root(spark)}/boosting-stopped"
    kept = {"round": 0, "feature": 0, "threshold": 0.5, "direction": -1, "alpha": 0.125, "error": 0.4}
    storage.write_small_text(spark, f"{stopped}/r0000.json", json.dumps(kept))
    resumed = boosting.boost(spark, train, ["x"], rounds=2, cost_factor=2.0, state_dir=stopped)
    assert resumed[0].alpha == 0.125
    assert boosting.boost(spark, train, ["x"], rounds=2, cost_factor=2.0, state_dir=stopped) == resumed


def test_grid_search_saves_its_best_model(spark, sf001):
    found = model_jobs.grid_search(spark, sf001, folds=2, trees=(3,), depths=(2,)).collect()
    assert len(found) == 8 and [r.weighted_f1 for r in found] == sorted((r.weighted_f1 for r in found), reverse=True)
    assert found[0].model and not any(r.model for r in found[1:])
    frame = model_jobs.usefulness_frame(spark, sf001)
    assert PipelineModel.load(found[0].model).transform(frame).select("prediction").distinct().count() == 2


def test_importances_reach_every_input_feature(spark, sf001):
    found = model_jobs.feature_importance(spark, sf001).collect()
    assert {r.feature for r in found} == set(model_jobs.FEATURES)
    assert sum(r.importance for r in found) == pytest.approx(1)


def test_evaluation_has_every_part(spark, sf001):
    found = model_jobs.evaluate_classifier(spark, sf001).toPandas()
    assert set(found["part"]) == {"report", "confusion", "roc", "pr", "summary", "importance", "explanation"}
    labelled = feature_jobs.split_labels(spark, sf001)
    assert found.loc[found["part"] == "confusion", "value"].sum() == labelled.count()
    tests = labelled.where(F.col("split") == "test").count()
    assert (found["part"] == "explanation").sum() == 3 * tests


def test_stored_table_is_created_cleared_and_dropped(spark, sf0001):
    documents = search_jobs.search_index_documents(spark, sf0001).count()
    found = [tuple(r) for r in search_jobs.index_lifecycle(spark, sf0001).collect()]
    assert found == [(1, "create", True, 0), (2, "build", True, documents), (3, "clear", True, 0),
                     (4, "build", True, documents), (5, "drop", False, None)]


def test_every_review_is_explained(spark, sf0001):
    found = model_jobs.local_explanations(spark, sf0001).toPandas()
    reviews = spark.read.parquet(f"{sf0001}/review.parquet").select("review_id").distinct().count()
    assert found["review_id"].nunique() == reviews and (found.groupby("review_id").size() == 10).all()
    assert found["text"].notna().any() and found["weight"].notna().all()


def test_parts_of_a_forest_equal_smaller_forests(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(Vectors.dense(x), float(x[0] + x[1] * x[2] + rng.normal(0, 0.3) > 0.7)) for x in rng.random((600, 4))]
    table = spark.createDataFrame(rows, ["features", "label"]).persist()
    # Without draws of rows and features, a tree depends on its depth only.
    fit = lambda depth: RandomForestClassifier(numTrees=1, maxDepth=depth, bootstrap=False, featureSubsetStrategy="all").fit(table)
    whole = fit(6)
    whole.write().save(f"{tmp_path}/forest")
    found = models.smaller_forests(whole, f"{tmp_path}/forest", table, (1,), (1, 3, 6))
    for depth in (1, 3, 6):
        expected = fit(depth).transform(table).groupBy("label", "prediction").count().collect()
        assert sorted(found[1, depth]) == sorted(map(tuple, expected))


def test_models_of_all_folds_are_scored_in_one_pass(spark):
    rows = [(Vectors.dense([i % 5 - 2.0, i % 3 - 1.0]), float(i % 2), i % 3, i / 50) for i in range(50)]
    table = spark.createDataFrame(rows, ["features", "label", "fold", "_u"]).repartition(7)
    fitted = [(0.3, 0, np.array([1.0, 0.5]), 0.1), (1.0, 2, np.array([-1.0, 2.0]), -0.2)]
    expected = {}
    for size, f, weights, intercept in fitted:
        for x, label, fold, u in rows:
            if fold == f or u < size:
                key = (size, f, "val" if fold == f else "train", label, float(x.dot(weights) + intercept > 0))
                expected[key] = expected.get(key, 0) + 1
    found = model_jobs._fold_predictions(table, fitted).collect()
    assert {tuple(r)[:5]: r["count"] for r in found} == expected
