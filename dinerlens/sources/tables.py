"""Access to the site's tables stored as ``<root>/<name>.parquet``.

Loaders return lazy DataFrames; column pruning and filters written later in a plan
reach the Parquet scan. Helpers here also remove exact copies, which the review and
reviewer exports contain: copies share their key, so deduplicating on the key is the
same as deduplicating whole rows and shuffles only the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SITE_TABLES = (
    "business",
    "reviewer",
    "review",
    "photo",
    "photo_file",
    "vector_store",
    "search_query",
    "review_summary",
    "split_manifest",
    "dish_score",
    "zip_income",
    "dish_class",
)

COMPLIMENT_COLUMNS = [
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the site from a folder of Parquet files."""
    return spark.read.parquet(table_path(root, name))


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Drop exact repeated rows of a table whose copies share ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def reviews(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews, values as stored (NaN stars stay NaN)."""
    return distinct_by_key(read_table(spark, root, "review"), "review_id")


def reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviewers."""
    return distinct_by_key(read_table(spark, root, "reviewer"), "user_id")


def businesses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "business")


def vectors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored vectors (copies share kind, item_id and slot)."""
    return distinct_by_key(read_table(spark, root, "vector_store"), ["kind", "item_id", "slot"])
