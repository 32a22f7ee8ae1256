"""Small helpers the text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split that never changes."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(divisor))


def labelled_sample(labels: DataFrame, label: str, folds: int, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents (doc_id, label) outside fold 0.

    Repeated labels of one document count once (the largest wins); rows without an id or a
    label are left out. Which rows are taken follows a hash of the id, so a rerun or a
    retried task takes the same ones.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    usable = usable.where(id_remainder(F.col("doc_id"), folds) != 0)
    return (
        usable.groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
