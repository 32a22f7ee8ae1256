"""Review streams store or score each review once, also across restarts."""

import pytest
from pyspark.sql import functions as F

from dinerlens.operators import usefulness as U
from dinerlens.streaming.review_files import review_stream, score_reviews, store_reviews

# Reviews made up for the test.
FIRST = (
    '{"review_id": "r1", "business_id": "b", "date": "2020-01-01T00:00:00Z", "text": "x"}\n'
    '{"review_id": "r1", "business_id": "b", "date": "2020-01-01T00:00:00Z", "text": "x"}\n'
    '{"review_id": "undated", "business_id": "b", "text": ""}\n'
)
SECOND = (
    '{"review_id": "old", "business_id": "b", "date": "2015-01-01T00:00:00Z"}\n'
    '{"review_id": "r1", "business_id": "b", "date": "2020-01-01T00:00:00Z", "text": "x"}\n'
    '{"business_id": "b", "text": "no id"}\n'
)


def _ids(spark, folder):
    return sorted(r.review_id for r in spark.read.parquet(str(folder)).collect())


def test_each_review_is_stored_once_across_restarts(spark, tmp_path):
    source, table, progress = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "progress")
    source.mkdir()
    run = lambda: store_reviews(review_stream(spark, str(source), files_per_batch=1), table, progress).awaitTermination()
    (source / "a.json").write_text(FIRST)
    run()
    assert _ids(spark, table) == ["r1", "undated"]
    (source / "b.json").write_text(SECOND)
    (source / "c.json").write_text(FIRST)
    run()
    run()
    assert _ids(spark, table) == ["old", "r1", "undated"]


@pytest.fixture(scope="module")
def site(spark, sf001):
    return tuple(spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("business", "reviewer", "zip_income"))


def test_arriving_reviews_get_the_scores_of_the_saved_model(spark, sf001, site, tmp_path):
    business, reviewer, income = site
    tables = business, reviewer.dropDuplicates(["user_id"]), income
    reviews = spark.read.parquet(f"{sf001}/review.parquet").limit(300)
    train = U.review_inputs(reviews, *tables).withColumn("label", (F.col("stars") > 3).cast("double")).na.fill(0, ["label"])
    path = str(tmp_path / "model")
    U.fit_usefulness(train).write().save(path)
    model = U.PipelineModel.load(path)
    reviews.repartition(3).write.parquet(str(tmp_path / "in"))
    stream = review_stream(spark, str(tmp_path / "in"), "parquet", files_per_batch=1)
    table = str(tmp_path / "scores")
    score_reviews(stream, tables, model, table, str(tmp_path / "progress")).awaitTermination()
    found = {r.review_id: (r.probability, r.prediction) for r in spark.read.parquet(table).collect()}
    whole = U.usefulness(model, U.review_inputs(reviews.dropDuplicates(["review_id"]), *tables)).collect()
    assert len(found) == len(whole)
    for row in whole:
        probability, prediction = found[row.review_id]
        assert probability == pytest.approx(row.probability) and 0 <= probability <= 1
        assert prediction == ("more useful" if probability > 0.5 else "less useful")
