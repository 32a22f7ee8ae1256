"""Text features cover every review, fitted on the train rows."""

import pytest
from dinerlens.plans import feature_jobs
from dinerlens.sources import tables as T


@pytest.mark.parametrize(
    "job",
    [feature_jobs.sentiment_polarity
     ],
)
def test_every_review_has_one_row(spark, sf0001, job):
    rows = job(spark, sf0001).toPandas()
    reviews = T.reviews(spark, sf0001).select("review_id").toPandas()
    assert sorted(rows["review_id"]) == sorted(reviews["review_id"])
    assert rows.drop(columns=["tfidf"], errors="ignore").notna().all().all()
