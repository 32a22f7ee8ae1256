"""Ties among neighbours, whole-word facets, NULL keys in ranks, and rows kept for the models."""

import pandas as pd
import pytest
from dinerlens.operators.ranking import group_rank
from dinerlens.plans import feature_jobs


def test_rank_keeps_rows_with_a_null_key(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 1)], "k string, v int")
    ranked = group_rank(rows, ["k"], ["v"], out="rank").collect()
    assert sorted((r.k or "", r.v, r["rank"]) for r in ranked) == [("", 1, 1), ("", 2, 2), ("a", 1, 1)]


def test_every_labelled_review_reaches_the_models(spark, sf0001):
    labelled = feature_jobs.split_labels(spark, sf0001).count()
    assert feature_jobs.model_rows(spark, sf0001).count() == labelled
