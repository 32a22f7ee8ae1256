"""Feature jobs over labelled reviews: scaling, imputation, encodings and text features.

Every fitted step learns from the train rows of the seeded 80/20 split of labelled
reviews and is applied to all rows.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dinerlens.operators import features as FE
from dinerlens.operators import reviews as R
from dinerlens.operators import text_features as TF
from dinerlens.operators.broadcast import broadcast_if_small
from dinerlens.operators.table_features import TableFeatures
from dinerlens.plans import review_jobs as RJ
from dinerlens.sources import storage
from dinerlens.sources import tables as T

# Skewed count features that get a log transform before standardising.
SKEWED_COLUMNS = [
    "business_review_count", "user_review_count", "fans", "user_total_votes", "user_total_compliments",
    "region_income",
]
LOGGED_COLUMNS = [f"{c}_log" for c in SKEWED_COLUMNS]
# Features of the usefulness models: the scaled numbers, then the log-scaled skewed ones.
MODEL_FEATURE_COLUMNS = [*R.MODEL_NUMERIC_COLUMNS, *LOGGED_COLUMNS]


def split_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled reviews with their seeded train/test split, checkpointed to the shared
    folder because every fitted step reads it several times."""
    return storage.checkpoint_table(RJ.stratified_split(spark, root))


def _long(df: DataFrame, columns: list[str], value_type: str = "double", name: str = "scaled") -> DataFrame:
    return df.select(
        "review_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias(name))
                            for c in columns])).alias("s"),
    ).select("review_id", "s.column_name", f"s.{name}")


def numeric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled reviews with the thirteen numeric model columns (rows with any
    missing value dropped) and their split."""
    numeric = RJ.coerce_numeric_dropna(spark, root)
    return numeric.join(split_labels(spark, root), "review_id", "inner")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    rows = numeric_rows(spark, root)
    stats = FE.fit_standard(rows.filter(F.col("split") == "train"), R.MODEL_NUMERIC_COLUMNS)
    return _long(FE.apply_standard(rows, stats), R.MODEL_NUMERIC_COLUMNS)


def model_rows(spark: SparkSession, root: str, complete: bool = False, unlabelled: bool = False) -> DataFrame:
    """Every labelled review with numeric values, derived features, buckets and split.

    One plan: the split labels cut the review table down first, then businesses, their
    income and reviewers are looked up. A review whose business, income or reviewer is
    unknown keeps NULL there; ``complete`` leaves out reviews with a missing number, and
    ``unlabelled`` adds the reviews without a label, whose category and split are NULL.
    Checkpointed, as every fitted step reads it again.
    """
    income = broadcast_if_small(R.first_income_per_zip(T.read_table(spark, root, "zip_income")))
    business = R.business_features(T.businesses(spark, root)).join(income, "zip_code", "left")
    users = R._renamed(T.reviewers(spark, root), R.REVIEWER_COLUMNS)
    labels = split_labels(spark, root).select("review_id", "useful_category", "split")
    reviews = T.reviews(spark, root).select(R.REVIEW_COLUMNS).drop("text")
    joined = reviews.join(labels, "review_id", "left" if unlabelled else "inner").join(business, "business_id", "left").join(
        users, "user_id", "left"
    )
    number = R.keep_numeric if complete else R.numeric_or_null
    kept = number(joined, R.MODEL_NUMERIC_COLUMNS)
    compliments = sum(F.coalesce(F.col(c), F.lit(0)) for c in T.COMPLIMENT_COLUMNS)
    rows = kept.select(
        "review_id", "business_id", "useful_category", "split", *R.MODEL_NUMERIC_COLUMNS,
        (F.col("user_useful") - F.col("useful")).alias("user_total_votes"),
        compliments.cast("bigint").alias("user_total_compliments"),
        sum(F.col(c) for c in R.PARKING_FLAG_COLUMNS).cast("int").alias("parking_count"),
        sum(F.col(c) for c in R.AMBIENCE_FLAG_COLUMNS).cast("int").alias("ambience_count"),
        ((F.col("families_median_income") + F.col("families_mean_income")) / 2).alias("region_income"),
        "price_bucket", "attire_bucket",
        R.encode_binary("price_bucket", "cheap").alias("price_binary"),
        R.encode_binary("attire_bucket", "casual").alias("attire_binary"),
    )
    return storage.checkpoint_table(rows)


def log_scale_skewed(spark: SparkSession, root: str) -> DataFrame:
    rows = model_rows(spark, root)
    train = rows.filter(F.col("split") == "train")
    shifts = FE.fit_log_shift(train, SKEWED_COLUMNS)
    logged = FE.apply_log(rows, shifts)
    stats = FE.fit_standard(logged.filter(F.col("split") == "train"), SKEWED_COLUMNS)
    return _long(FE.apply_standard(logged, stats), SKEWED_COLUMNS)


def scaled_model_features(rows: DataFrame) -> DataFrame:
    """Add the model's scaled features, fitted on the train rows. A missing value takes the mean, 0."""
    rows = rows.withColumns({logged: F.col(c) for logged, c in zip(LOGGED_COLUMNS, SKEWED_COLUMNS)})
    shifts = FE.fit_log_shift(rows.filter(F.col("split") == "train"), LOGGED_COLUMNS)
    logged = FE.apply_log(rows, shifts)
    stats = FE.fit_standard(logged.filter(F.col("split") == "train"), MODEL_FEATURE_COLUMNS)
    return FE.apply_standard(logged, stats).fillna(0.0, subset=MODEL_FEATURE_COLUMNS)


IMPUTE_NUMERIC = ["stars", "business_stars", "average_stars"]
IMPUTE_CATEGORICAL = ["price_bucket", "attire_bucket"]


def _bucket_rows(spark: SparkSession, root: str) -> DataFrame:
    joined = RJ.join_review_star(spark, root).select("review_id", "business_id", *IMPUTE_NUMERIC)
    business = T.businesses(spark, root)
    buckets = R.bucket_price(business).join(R.bucket_attire(business), "business_id")
    return (
        split_labels(spark, root)
        .join(joined, "review_id", "inner")
        .join(buckets.select("business_id", *IMPUTE_CATEGORICAL), "business_id", "left")
    )


def impute_mean_mode(spark: SparkSession, root: str) -> DataFrame:
    rows = _bucket_rows(spark, root)
    fills = FE.fit_impute(rows.filter(F.col("split") == "train"), IMPUTE_NUMERIC, IMPUTE_CATEGORICAL)
    filled = FE.apply_impute(rows, fills, IMPUTE_NUMERIC)
    return _long(filled, IMPUTE_NUMERIC + IMPUTE_CATEGORICAL, "string", "value")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    rows = _bucket_rows(spark, root)
    train = rows.filter(F.col("split") == "train")
    parts = []
    for c in IMPUTE_CATEGORICAL:
        cats = FE.fit_categories(train, c, include_null=True)
        cols = FE.one_hot_columns(c, cats)
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(v).cast("string").alias("category"),
                            col.alias("indicator")) for v, col in zip(cats, cols)]
        if entries:
            parts.append(rows.select("review_id", F.explode(F.array(*entries)).alias("s")).select("review_id", "s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """One vector per labelled review: all numeric columns (missing ones take the train mean, then
    standardised), in the order of ``model_rows``, then an indicator per price and attire bucket."""
    rows = model_rows(spark, root).drop("price_binary", "attire_binary")
    numeric = [f.name for f in rows.schema.fields if isinstance(f.dataType, NumericType)]
    model = TableFeatures(numbers=numeric, categories=IMPUTE_CATEGORICAL).fit(rows.filter(F.col("split") == "train"))
    return model.transform(rows).select("review_id", vector_to_array("features").alias("features"))


# --- text ---------------------------------------------------------------------------


def _labelled_text(spark: SparkSession, root: str) -> DataFrame:
    text = T.reviews(spark, root).select("review_id", "text", "stars")
    return split_labels(spark, root).join(text, "review_id", "inner")


def all_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Text and stars of every review; ``split`` is 'train' for the reviews that models are fitted on."""
    text = T.reviews(spark, root).select("review_id", "text", "stars")
    return text.join(split_labels(spark, root).select("review_id", "split"), "review_id", "left")


def tokenize_ngrams(spark: SparkSession, root: str) -> DataFrame:
    r = T.reviews(spark, root).select("review_id", "text")
    return TF.tokens_without_stop_words(r, _stop_words(spark)).select("review_id", "unigrams", "bigrams")


def _stop_words(spark: SparkSession) -> list[str]:
    return list(TF.ENGLISH_STOP_WORDS)


def _counts_and_vocab(texts: DataFrame, size: int):
    """Term counts of all ``texts``, the vocabulary of the train rows, and how many those are."""
    rows = TF.tokens_without_stop_words(texts, list(TF.ENGLISH_STOP_WORDS))
    counts = storage.checkpoint_table(TF.term_counts(rows, keep=("split",)))
    vocab = TF.fit_vocabulary(counts.filter(F.col("split") == "train"), size)
    return counts.drop("split"), vocab, texts.filter(F.col("split") == "train").count()


def count_vectorize(spark: SparkSession, root: str, size: int = 1000) -> DataFrame:
    counts, vocab, _ = _counts_and_vocab(_labelled_text(spark, root), size)
    return TF.count_vectorize(counts, vocab).select("review_id", "term", "idx", F.col("count").cast("long"))


def tfidf(spark: SparkSession, root: str, size: int = 500) -> DataFrame:
    return text_tfidf(_labelled_text(spark, root), size)


def text_tfidf(texts: DataFrame, size: int = 500) -> DataFrame:
    """TF-IDF weights of ``texts`` (review_id, text, split) over the train rows' vocabulary."""
    counts, vocab, n_train = _counts_and_vocab(texts, size)
    return TF.tfidf(counts, vocab, n_train)


def sequence_encode(spark: SparkSession, root: str) -> DataFrame:
    rows = _labelled_text(spark, root).withColumn("words", TF.sequence_words())
    vocab = TF.fit_word_ids(rows.filter(F.col("split") == "train"))
    return TF.encode_sequences(rows, vocab)


def sentiment_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Polarity of every review from a lexicon learned on the train reviews' stars."""
    return text_polarity(all_review_text(spark, root))


def text_polarity(texts: DataFrame) -> DataFrame:
    """Polarity of ``texts`` (review_id, text, stars, split) from a lexicon of the train rows.

    The lexicon is stored first: its true size then decides whether it is sent to the tasks
    that read the texts, so that their words need not be shuffled to meet it.
    """
    spark = texts.sparkSession
    lexicon = TF.fit_lexicon(texts.filter(F.col("split") == "train"))
    stored = spark.read.parquet(storage.write_snapshot(lexicon, f"{storage.shared_root(spark)}/lexicons"))
    return TF.sentiment_polarity(texts, stored)
