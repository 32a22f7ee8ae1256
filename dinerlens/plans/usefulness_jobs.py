"""Jobs around one model of review usefulness: ranking, scoring of arriving reviews, comparison."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.operators import usefulness as U
from dinerlens.operators.models import POSITIVE
from dinerlens.operators.ranking import group_rank
from dinerlens.plans import feature_jobs as FJ
from dinerlens.sources import storage
from dinerlens.sources import tables as T


def _inputs(spark: SparkSession, root: str, reviews: DataFrame) -> DataFrame:
    tables = T.businesses(spark, root), T.reviewers(spark, root), T.read_table(spark, root, "zip_income")
    return U.review_inputs(reviews, *tables)


def _labelled(spark: SparkSession, root: str, labels: DataFrame) -> DataFrame:
    """Model inputs of the labelled reviews with label and split."""
    label = (F.col("useful_category") == POSITIVE).cast("double").alias("label")
    labels = labels.select("review_id", "split", label)
    return _inputs(spark, root, T.reviews(spark, root).join(labels.select("review_id"), "review_id")).join(labels, "review_id")


def saved_model(spark: SparkSession, root: str, labels: DataFrame) -> str:
    """Fit the model on the train rows of ``labels``, save it with all its preparation and return its folder."""
    path = f"{storage.shared_root(spark)}/models/usefulness/{storage.new_snapshot_name()}"
    U.fit_usefulness(_labelled(spark, root, labels).where("split = 'train'")).write().save(path)
    return path


def rank_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review with its probability of being found useful and its rank within its business.

    The model reads the text, the stars and numbers about the business and the user; it is
    fitted on the train part of the labelled reviews. Missing values are filled, so new reviews
    and those of unknown users or businesses are ranked too. Ranks count from 1 by probability,
    then review_id, and a business with very many reviews is ranked by many tasks.
    """
    labels = FJ.split_labels(spark, root)
    model = PipelineModel.load(saved_model(spark, root, labels))
    scored = storage.checkpoint_table(U.usefulness(model, _inputs(spark, root, T.reviews(spark, root))))
    ordered = scored.withColumn("_least", -F.col("probability"))
    ranked = group_rank(ordered, ["business_id"], ["_least", "review_id"])
    return ranked.join(labels.select("review_id", "split"), "review_id", "left").select(
        "review_id", "business_id", "split", "probability", F.col("rank").cast("int").alias("rank"))


def _f1(right: int, labelled: int, others_wrong: int) -> float:
    return 2 * right / (right + labelled + others_wrong) if right else 0.0


def compare_review_models(spark: SparkSession, root: str) -> DataFrame:
    """Test results of three usefulness models, fitted on numbers, on the text and on both.

    inputs, test rows of each label and how many of them are predicted right, accuracy, F1
    weighted by label, and the exact area under the ROC curve (NULL with one label only).
    """
    rows = storage.checkpoint_table(_labelled(spark, root, FJ.split_labels(spark, root)))
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    found = []
    for inputs in U.INPUTS:
        scored = U.usefulness(U.fit_usefulness(train, inputs), test).join(test.select("review_id", "label"), "review_id")
        scored = storage.checkpoint_table(scored)
        more, chosen = F.col("label") == 1, F.col("probability") > 0.5
        counts = scored.agg(*(F.count_if(x) for x in (more, ~more, more & chosen, ~more & ~chosen))).first()
        positive, negative, hits, rejections = counts
        total = positive + negative
        f1 = positive * _f1(hits, positive, negative - rejections) + negative * _f1(rejections, negative, positive - hits)
        found.append((
            inputs, *counts, (hits + rejections) / total if total else None, f1 / total if total else None,
            area.evaluate(scored) if positive and negative else None,
        ))
    return spark.createDataFrame(found, (
        "inputs string, more_useful long, less_useful long, more_right long, less_right long, accuracy double, "
        "weighted_f1 double, roc_auc double"))
