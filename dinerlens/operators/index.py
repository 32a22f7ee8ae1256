"""The stored search document table: create, build, upsert, delete, summarise, drop.

Documents live in a Spark table of the session's catalog and warehouse, partitioned by a
hash of business_id. A build is one write. Upserts and deletes rewrite only the partitions
that hold a listed business, whatever the size of the table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinerlens.sources import storage

DEFAULT_PARTS = 16
VECTOR_DIMENSIONS = 64
PART, PARTS_PROPERTY = "part", "document_parts"
INPUTS = ("business.parquet", "photo.parquet", "vector_store.parquet", "review_summary.parquet")


def default_table(spark: SparkSession, root: str) -> str:
    """The table of this application for the documents of ``root``; changed input files give a new name."""
    place = f"{root.rstrip('/')} {spark.sparkContext.applicationId}"
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"search_documents_{digest}_{storage.folder_version(spark, root, INPUTS)}"


def create_table(spark: SparkSession, name: str, columns: StructType, parts: int = DEFAULT_PARTS) -> None:
    """An empty document table with ``columns``; Spark refuses a name in use."""
    fields = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
    spark.sql(f"CREATE TABLE {name} ({fields}, {PART} INT) USING parquet "
              f"OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY ({PART}) "
              f"TBLPROPERTIES ('{PARTS_PROPERTY}' = '{parts}')")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE {name}")


def clear_table(spark: SparkSession, name: str) -> None:
    """Drop the table and create it again with the same columns and number of partitions."""
    columns, parts = read_table(spark, name).schema, _parts(spark, name)
    drop_table(spark, name)
    create_table(spark, name, columns, parts)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).drop(PART)


def build_table(documents: DataFrame, name: str, parts: int = DEFAULT_PARTS) -> DataFrame:
    """Write ``documents`` as table ``name`` unless it holds some already; returns the stored documents.

    A write that stops before its end leaves the table empty, so that the next call writes it
    whole: no document is stored twice.
    """
    spark = documents.sparkSession
    if not spark.catalog.tableExists(name):
        create_table(spark, name, documents.schema, parts)
    if spark.table(name).isEmpty():
        _write_parts(documents, name)
    return read_table(spark, name)


def _parts(spark: SparkSession, name: str) -> int:
    return int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{PARTS_PROPERTY}')").first()["value"])


def _part(spark: SparkSession, name: str) -> Column:
    return F.pmod(F.xxhash64("business_id"), F.lit(_parts(spark, name))).cast("int")


def _write_parts(documents: DataFrame, name: str) -> None:
    """Replace the partitions that ``documents`` fall into; all others stay as they are."""
    spark = documents.sparkSession
    columns = read_table(spark, name).columns
    # Rebalancing brings a partition's rows together and splits large partitions over tasks.
    rows = documents.select(*columns, _part(spark, name).alias(PART)).hint("rebalance", PART)
    rows.write.insertInto(name, overwrite=True)


def _touched(spark: SparkSession, name: str, ids: DataFrame) -> DataFrame:
    """The stored documents of the partitions that the businesses of ``ids`` fall into."""
    parts = [r[0] for r in ids.select(_part(spark, name)).distinct().collect()]
    return spark.table(name).where(F.col(PART).isin(parts))


def index_stats(docs: DataFrame) -> DataFrame:
    """Document count, mean rating, number of top-level fields and stored bytes of a stored table."""
    size_bytes = (
        docs.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    )
    counts = docs.agg(F.count(F.lit(1)).alias("doc_count"), F.avg("rating").alias("mean_rating"))
    return counts.select(
        F.col("doc_count").cast("long"), "mean_rating",
        F.lit(len(docs.columns)).cast("int").alias("field_count"),
        F.lit(size_bytes).cast("long").alias("size_bytes"),
    )


def index_facets(docs: DataFrame, top: int = 10) -> DataFrame:
    """Documents per price string, and the ``top`` most common whole category strings."""
    from dinerlens.operators.ranking import top_k_per_group

    price = docs.groupBy(F.col("price_range").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    cats = docs.filter(F.col("cuisine").isNotNull()).groupBy(F.col("cuisine").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    order = [F.col("count").desc(), F.col("value").asc()]
    price_ranked = top_k_per_group(price.withColumn("facet", F.lit("price")), ["facet"], order, 1 << 30)
    cat_ranked = top_k_per_group(cats.withColumn("facet", F.lit("category")), ["facet"], order, top)
    return price_ranked.unionByName(cat_ranked).select(
        "facet", "rank", "value", F.col("count").cast("long")
    )


def lookup(docs: DataFrame, business_id: str | None) -> DataFrame:
    return docs.filter(F.col("business_id") == F.lit(business_id))


def _valid_vectors(col: str, dims: int):
    return F.coalesce(F.forall(F.col(col), lambda v: F.size(v) == dims), F.lit(True))


def check_batch(new: DataFrame, dims: int = VECTOR_DIMENSIONS) -> DataFrame:
    """``new`` documents with the ``reason`` why one cannot be stored, else NULL.

    A document fails when its business_id is NULL, a vector does not have ``dims`` elements,
    or its id appears twice in the batch (both rows fail).
    """
    repeats = new.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"))
    counted = new.join(repeats, new["business_id"].eqNullSafe(repeats["business_id"]), "left").drop(
        repeats["business_id"]
    )
    reason = (
        F.when(F.col("business_id").isNull(), "null_business_id")
        .when(F.col("_n") > 1, "repeated_business_id")
        .when(~(_valid_vectors("text_embeddings", dims) & _valid_vectors("photo_embeddings", dims)), "bad_dimensions")
    )
    return counted.withColumn("reason", reason).drop("_n")


def upsert(name: str, new: DataFrame, dims: int = VECTOR_DIMENSIONS) -> tuple[DataFrame, DataFrame]:
    """Replace or add documents of table ``name`` by business_id.

    Returns ``(table, failures)``: the stored documents with their ``source`` (``new`` for those
    of this batch, else ``old``) and the refused ones with the ``reason``. A valid new document
    replaces the old one whole. Storing the same batch again gives the same table.
    """
    spark = new.sparkSession
    # The batch may be read from the table itself, so it is stored before the table changes.
    checked = storage.checkpoint_table(check_batch(new, dims))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    kept = _touched(spark, name, good).drop(PART).join(good.select("business_id"), "business_id", "left_anti")
    _write_parts(kept.unionByName(good), name)
    marks = good.select("business_id", F.lit("new").alias("source"))
    table = read_table(spark, name).join(marks, "business_id", "left").fillna("old", ["source"])
    return table, checked.where(F.col("reason").isNotNull())


def delete(name: str, ids: DataFrame) -> DataFrame:
    """Remove the businesses listed in ``ids`` (column business_id) from table ``name``; returns the rest.

    Unknown, repeated and NULL ids are ignored.
    """
    spark = ids.sparkSession
    listed = storage.checkpoint_table(ids.select("business_id").where(F.col("business_id").isNotNull()).distinct())
    touched = _touched(spark, name, listed)
    kept = touched.join(listed, "business_id", "left_anti")
    parts_of = lambda rows: {r[0] for r in rows.select(PART).distinct().collect()}
    emptied = parts_of(touched) - parts_of(kept)
    _write_parts(kept.drop(PART), name)
    # A partition without any row left is not replaced by the write.
    for part in sorted(emptied):
        spark.sql(f"ALTER TABLE {name} DROP PARTITION ({PART} = {part})")
    return read_table(spark, name)
