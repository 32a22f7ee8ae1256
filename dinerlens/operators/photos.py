"""Photo metadata jobs: files, captions, price tiers, summaries and split lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.functions import attributes as A

# Image file names: these extensions in any case.
IMAGE_FILE_PATTERN = r"(?i)\.(png|jpg|jpeg|bmp|tiff)$"
# Scene labels and their fixed class codes.
SCENE_CODES = [("inside", 0), ("outside", 1), ("food", 2), ("drink", 3), ("menu", 4)]
# A caption is usable when it holds a character that is not Unicode white space.
NON_BLANK_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def image_files(listing: DataFrame) -> DataFrame:
    """Image files of a folder listing (path, content): path, photo_id, content.

    photo_id is the file name without folder and last extension; names starting
    with '_' or '-' are kept (they are read from the listing table, not skipped
    the way Spark's file sources skip such names).
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return listing.filter(F.col("path").rlike(IMAGE_FILE_PATTERN)).select(
        "path", F.regexp_replace(name, r"\.[^.]*$", "").alias("photo_id"), "content"
    )


def expected_path(photo_id: str = "photo_id", folder: str = "photos", ext: str = ".jpg"):
    return F.concat(F.lit(f"{folder}/"), F.col(photo_id), F.lit(ext))


def mark_existing(photo: DataFrame, listing: DataFrame) -> DataFrame:
    """Photos with ``exists`` = a file ``photos/<photo_id>.jpg`` is listed."""
    paths = listing.select(F.col("path").alias("_path")).withColumn("_hit", F.lit(True))
    joined = photo.withColumn("_path", expected_path()).join(paths, "_path", "left")
    return joined.withColumn("exists", F.coalesce(F.col("_hit"), F.lit(False))).drop("_path", "_hit")


def existing_photos(photo: DataFrame, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(photos whose file exists, photos whose file is missing)."""
    paths = listing.select(F.col("path").alias("_path"))
    keyed = photo.withColumn("_path", expected_path())
    return (
        keyed.join(paths, "_path", "left_semi").drop("_path"),
        keyed.join(paths, "_path", "left_anti").drop("_path"),
    )


def caption_pairs(photo: DataFrame, listing: DataFrame) -> DataFrame:
    """(photo_id, caption) with a non-empty id, a non-blank caption and an existing file."""
    kept = photo.filter((F.col("photo_id") != "") & F.col("caption").rlike(NON_BLANK_PATTERN))
    present, _ = existing_photos(kept, listing)
    return present.select("photo_id", "caption")


def photo_prices(photo: DataFrame, business: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Food photos with an integer price 1-4 from their business, and the dropped ones.

    Returns ``(kept, dropped)``; dropped rows carry ``reason`` ('unknown_business',
    'no_attributes' or 'no_price').
    """
    food = photo.filter(F.col("label") == "food")
    b = business.select("business_id", F.col("attributes").alias("_attrs"), F.lit(True).alias("_known"))
    joined = food.join(b, "business_id", "left").withColumn(
        "price", A.price_level(A.attribute("_attrs", A.PRICE_ATTRIBUTE))
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_business")
        .when(F.col("_attrs").isNull(), "no_attributes")
        .when(F.col("price").isNull(), "no_price")
    )
    joined = joined.withColumn("reason", reason).drop("_attrs", "_known")
    return joined.filter(F.col("reason").isNull()).drop("reason"), joined.filter(F.col("reason").isNotNull())


def recode_price_tier(df: DataFrame) -> DataFrame:
    """tier2: 1, 2 -> 0 and 3, 4 -> 1; tier3: 1 -> 0, 2 -> 1, 3 and 4 -> 2."""
    p = F.col("price")
    return df.withColumn("tier2", F.when(p <= 2, 0).otherwise(1).cast("int")).withColumn(
        "tier3", F.when(p == 1, 0).when(p == 2, 1).otherwise(2).cast("int")
    )


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """The split list as (split, business_id, position), first position per id."""
    stacked = manifest.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train_ids").alias("ids")),
                F.struct(F.lit("val").alias("split"), F.col("val_ids").alias("ids")),
                F.struct(F.lit("test").alias("split"), F.col("test_ids").alias("ids")),
            )
        ).alias("s")
    )
    exploded = stacked.select("s.split", F.posexplode("s.ids").alias("position", "business_id"))
    return exploded.groupBy("split", "business_id").agg(F.min("position").cast("int").alias("position"))


def split_by_manifest(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per (row, split) whose list holds the row's business_id."""
    return df.join(manifest_entries(manifest).select("split", "business_id"), "business_id", "inner")


def scene_code(label: str = "label"):
    code = F.lit(None).cast("int")
    for name, value in reversed(SCENE_CODES):
        code = F.when(F.col(label) == name, F.lit(value)).otherwise(code)
    return code
