"""Ranked reviews, the model's inputs and features, and the weights of boosting rounds."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from dinerlens.operators import boosting, features, usefulness
from dinerlens.operators.table_features import TableFeatures
from dinerlens.plans import feature_jobs, model_jobs, usefulness_jobs
from dinerlens.sources import storage


def test_every_review_is_ranked_within_its_business(spark, sf001):
    found = usefulness_jobs.rank_reviews(spark, sf001).toPandas()
    reviews = spark.read.parquet(f"{sf001}/review.parquet").dropDuplicates(["review_id"])
    assert sorted(found["review_id"]) == sorted(r.review_id for r in reviews.select("review_id").collect())
    assert found["probability"].between(0, 1).all() and set(found["split"].dropna()) == {"train", "test"}
    for _, group in found.groupby("business_id"):
        ordered = group.sort_values(["probability", "review_id"], ascending=[False, True])
        assert ordered["rank"].tolist() == list(range(1, len(group) + 1))


def test_models_learn_from_the_inputs_they_are_given(spark):
    """Made-up reviews: the wording tells the label, the numbers say nothing."""
    rows = [(f"r{i}", "b", ("good tips", "just noise")[i % 2] + f" w{i % 7}", None, "casual", 3.0, None, 4.0, 1,
             *([1.0] * 6), float(1 - i % 2)) for i in range(60)]
    names = ["review_id", "business_id", "text", *usefulness.BUCKETS, *usefulness.PLAIN_NUMBERS, *usefulness.SKEWED_NUMBERS,
             "label"]
    kinds = ["string"] * 5 + ["double"] * 3 + ["int"] + ["double"] * 7
    train = spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    share = {}
    for inputs in usefulness.INPUTS:
        scored = usefulness.usefulness(usefulness.fit_usefulness(train, inputs, c=10), train).join(train, "review_id")
        share[inputs] = scored.agg(F.avg(((F.col("probability") > 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert share == {"numbers": 0.5, "text": 1.0, "both": 1.0}


def test_table_features_are_the_same_after_saving(spark, tmp_path):
    train = spark.createDataFrame([(1.0, "a", 7), (3.0, "b", None), (None, "b", None), (float("nan"), None, None)],
                                  "x double, c string, features int").drop("features").withColumn("empty", F.lit(None).cast("int"))
    stage = TableFeatures(numbers=["x", "empty"], categories=["c"])
    Pipeline(stages=[stage]).fit(train).write().save(str(tmp_path / "model"))
    new = spark.createDataFrame([(4.0, "a", 1), (None, "new", 2), (2.0, None, 3)], "x double, c string, empty int")
    found = PipelineModel.load(str(tmp_path / "model")).transform(new)
    assert found.columns == [*new.columns, "features"] and found.drop("features").collect() == new.collect()
    deviation = math.sqrt(0.5)
    assert [list(r.features) for r in found.collect()] == [
        pytest.approx([2 / deviation, 0, 1, 0]), [0, 0, 0, 0], [0, 0, 0, 1]]


def test_log_scaling_leaves_missing_values_missing(spark, sf001):
    rows = spark.createDataFrame([(-2.0,), (0.0,), (5.0,), (None,), (-9.0,)], "x double")
    train = rows.limit(3)
    logged = features.apply_log(rows, features.fit_log_shift(train, ["x"]))
    stats = features.fit_standard(features.apply_log(train, features.fit_log_shift(train, ["x"])), ["x"])
    found = [r.x for r in features.apply_standard(logged, stats).collect()]
    assert found[:3] == pytest.approx([-1.191558, -0.063874, 1.255432], abs=1e-6) and found[3:] == [None, None]
    scaled = feature_jobs.log_scale_skewed(spark, sf001)
    missing = feature_jobs.model_rows(spark, sf001).where("region_income is null").count()
    assert missing and scaled.where("column_name = 'region_income' and scaled is null").count() == missing


def test_round_weights_follow_the_cost_rule(spark):
    """Four equal rows of which the stump misses the one minority row."""
    train = spark.createDataFrame([(1, 0.0, 1.0), (2, 0.0, 0.0), (3, 0.0, 0.0), (4, 1.0, 0.0)], "id int, x double, label double")
    stumps = boosting.boost(spark, train, ["x"], rounds=1, cost_factor=2.0)
    found = {r.id: r.weights for r in boosting.round_weights(train, stumps, ["x"], "id", cost_factor=2.0).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4)] == [0.25] * 4
    assert [found[i][1] for i in (1, 2, 3, 4)] == pytest.approx([1 / 2, 1 / 6, 1 / 6, 1 / 6], abs=1e-6)


def test_a_boosting_round_sums_weights_by_bin_in_its_tasks(spark):
    rows = spark.createDataFrame([(float(i % 4), float(i % 3), 1.0 if i % 2 else -1.0, 1.0) for i in range(120)],
                                 "x double, z double, _y double, _w0 double").repartition(3)
    base = boosting._binned(rows, ["x", "z"], [[0.0, 1.0, 2.0], [0.0, 1.0]])
    assert base.count() == 120
    missed = boosting.Stump(0, 0, 1.0, 1, 0.5, 0.25)
    found = {(r.j, r.b, r._y): r.w for r in boosting._weight_sums(base, [4, 3], ([(missed, 1)], 1.0, 2.0)).collect()}
    wanted: dict = {}
    for i in range(120):
        right = (i % 4 > 1) == (i % 2 == 1)
        weight = math.exp(0.5 * (0 if right else 2 if i % 2 else 1))
        for cell in ((0, i % 4, 1.0 if i % 2 else -1.0), (1, i % 3, 1.0 if i % 2 else -1.0)):
            wanted[cell] = wanted.get(cell, 0) + weight
    assert found == pytest.approx(wanted)


def test_weights_of_many_rounds_are_found_in_one_pass(spark):
    train = spark.createDataFrame([(i, float(i % 10), float(i % 3 == 0)) for i in range(60)], "id int, x double, label double")
    stumps = [boosting.Stump(i, 0, float(i % 9), 1, 0.01 * (i % 5), 0.4) for i in range(50)]
    found = {r.id: r.weights for r in boosting.round_weights(train, stumps, ["x"], "id", cost_factor=2.0).collect()}
    logs = {i: [0.0] for i in range(60)}
    for i, total in logs.items():
        for s in stumps:
            right = (i % 10 > s.threshold) == (i % 3 == 0)
            total.append(total[-1] + s.alpha * (0 if right else 2 if i % 3 == 0 else 1))
    for place in (0, 1, 25, 50):
        whole = sum(math.exp(total[place]) for total in logs.values())
        assert [found[i][place] for i in logs] == pytest.approx([math.exp(total[place]) / whole for total in logs.values()])


def test_boosting_stores_the_weights_of_each_round(spark, sf0001):
    frame, stumps = model_jobs._boosted(spark, sf0001, 2.0, rounds=2)
    root = f"{storage.shared_root(spark)}/boosting"
    folders = [f"{root}/{name}/weights" for name in storage.list_names(spark, root)]
    [stored] = [path for path in map(lambda f: storage.latest_snapshot(spark, f), folders) if path]
    weights = spark.read.parquet(stored)
    assert weights.count() == frame.where("split = 'train'").count()
    assert weights.where(F.size("weights") != len(stumps) + 1).isEmpty()
    assert weights.agg(F.sum(F.element_at("weights", -1))).first()[0] == pytest.approx(1)
    assert model_jobs._vote_output(frame, stumps).count() == frame.count()
