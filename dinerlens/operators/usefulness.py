"""A model of how useful readers find a review, from its text and the numbers around it."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.operators import reviews as R
from dinerlens.operators.broadcast import broadcast_if_small
from dinerlens.operators.table_features import TableFeatures
from dinerlens.sources.tables import COMPLIMENT_COLUMNS

PLAIN_NUMBERS = ["stars", "average_stars", "business_stars", "parking_count"]
# Long-tailed numbers, which enter on a logarithmic scale.
SKEWED_NUMBERS = ["user_review_count", "fans", "business_review_count", "user_total_votes", "user_total_compliments",
                  "region_income"]
BUCKETS = ["price_bucket", "attire_bucket"]
INPUTS = ("numbers", "text", "both")
# Most frequent words of the train reviews that the model may weigh.
MODEL_WORDS = 8000


def review_inputs(reviews: DataFrame, business: DataFrame, reviewer: DataFrame, zip_income: DataFrame) -> DataFrame:
    """The model's inputs for each of ``reviews``, which may be a stream: ids, text, numbers and buckets.

    Values that are missing, or that an unknown business or user would give, are NULL.
    """
    income = broadcast_if_small(R.first_income_per_zip(zip_income))
    places = R.business_features(business).join(income, "zip_code", "left")
    places = places.select(
        "business_id", "business_stars", "business_review_count", *BUCKETS,
        sum(F.col(c) for c in R.PARKING_FLAG_COLUMNS).alias("parking_count"),
        ((F.col("families_median_income") + F.col("families_mean_income")) / 2).alias("region_income"),
    )
    users = reviewer.select(
        "user_id", "average_stars", "fans", F.col("review_count").alias("user_review_count"),
        F.col("useful").alias("user_useful"),
        sum(F.coalesce(F.col(c), F.lit(0)) for c in COMPLIMENT_COLUMNS).alias("user_total_compliments"),
    )
    rows = reviews.select("review_id", "business_id", "user_id", "text", "stars", "useful")
    rows = rows.join(places, "business_id", "left").join(users, "user_id", "left")
    rows = rows.withColumn("user_total_votes", F.col("user_useful") - F.col("useful"))
    return rows.select(
        "review_id", "business_id", F.coalesce("text", F.lit("")).alias("text"), *BUCKETS, *PLAIN_NUMBERS,
        *(F.asinh(F.col(c).cast("double")).alias(c) for c in SKEWED_NUMBERS),
    )


def fit_usefulness(train: DataFrame, inputs: str = "both", c: float = 0.5) -> PipelineModel:
    """Fit all preparation and an L1 logistic regression on ``train`` (``review_inputs`` and label 0 or 1).

    The objective is c times the sum of log losses plus the sum of absolute weights. ``inputs``
    is one of ``INPUTS``.
    """
    rows = train.persist()
    stages = []
    if inputs != "text":
        stages.append(TableFeatures(numbers=PLAIN_NUMBERS + SKEWED_NUMBERS, categories=BUCKETS, outputCol="numbers"))
    if inputs != "numbers":
        stages += [
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
            CountVectorizer(inputCol="words", outputCol="uses", vocabSize=MODEL_WORDS, minDF=2),
            IDF(inputCol="uses", outputCol="weighted"),
            Normalizer(inputCol="weighted", outputCol="wording"),
        ]
    columns = {"numbers": ["numbers"], "text": ["wording"], "both": ["numbers", "wording"]}[inputs]
    stages += [
        VectorAssembler(inputCols=columns, outputCol="features"),
        LogisticRegression(regParam=1 / (c * max(1, rows.count())), elasticNetParam=1.0, standardization=False,
                           maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def usefulness(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """review_id, business_id and the probability of 'more useful' for each of ``rows``."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(rows).select("review_id", "business_id", probability)
