"""Search documents: one per business, holding profile sentences, photos and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlens.functions import attributes as A
from dinerlens.operators.ranking import top_k_per_group

# Price words of the profile sentence, by raw price string.
PRICE_WORDS = [("1", "budget-friendly"), ("2", "moderately priced"), ("3", "upscale"), ("4", "fine dining")]

# Rating sentence endings, by the lowest rating of each tier.
RATING_ENDINGS = [
    (4.5, "it's one of the highest-rated establishments in the area."),
    (4.0, "it's very well-reviewed by customers."),
    (3.5, "it receives generally positive reviews."),
]
RATING_ENDING_OTHERWISE = "it provides a casual dining experience."

REJECT_REASONS = ["null_name", "null_address", "null_categories", "null_stars", "null_caption"]


def profile_sentences(business: DataFrame) -> DataFrame:
    """The two sentences describing each business for text search.

    ``{name} is a {price} {cuisines} restaurant located at {address}.`` and, unless
    stars is 0, ``With a rating of {stars} stars, {ending} `` (note the trailing space).
    """
    raw = A.attribute("attributes", A.PRICE_ATTRIBUTE)
    price = F.lit("")
    for code, word in reversed(PRICE_WORDS):
        price = F.when(raw == code, F.lit(word)).otherwise(price)
    cuisines = F.replace(F.coalesce(F.col("categories"), F.lit("")), F.lit(","), F.lit(" and "))
    first = F.concat(
        F.coalesce(F.col("name"), F.lit("")), F.lit(" is a "), price, F.lit(" "), cuisines,
        F.lit(" restaurant located at "), F.coalesce(F.col("address"), F.lit("")), F.lit("."),
    )
    ending = F.lit(RATING_ENDING_OTHERWISE)
    for low, text in reversed(RATING_ENDINGS):
        ending = F.when(F.col("stars") >= low, F.lit(text)).otherwise(ending)
    second = F.concat(F.lit("With a rating of "), F.col("stars").cast("string"), F.lit(" stars, "), ending, F.lit(" "))
    sentences = F.when(F.col("stars") == 0, F.array(first)).otherwise(F.array(first, second))
    return business.select("business_id", sentences.alias("profile_text_list"))


def validate_documents(business: DataFrame, photo: DataFrame) -> DataFrame:
    """Businesses with a photo, each with the first reason it cannot be a document.

    Accepted businesses get a NULL reason. A business is rejected when its name,
    address, categories or stars is NULL, or when one of its photos has a NULL caption.
    """
    per_business = photo.groupBy("business_id").agg(
        F.max(F.col("caption").isNull().cast("int")).alias("_null_caption")
    )
    b = business.join(per_business, "business_id", "inner")
    reason = (
        F.when(F.col("name").isNull(), "null_name")
        .when(F.col("address").isNull(), "null_address")
        .when(F.col("categories").isNull(), "null_categories")
        .when(F.col("stars").isNull(), "null_stars")
        .when(F.col("_null_caption") == 1, "null_caption")
    )
    return b.select("business_id", reason.alias("reject_reason"))


def photo_vectors(vectors: DataFrame) -> DataFrame:
    """Stored photo vectors keyed by photo_id (vectors must be free of copies)."""
    return vectors.filter((F.col("kind") == "photo") & (F.col("slot") == 0)).select(
        F.col("item_id").alias("photo_id"), "vector"
    )


def profile_vectors(vectors: DataFrame) -> DataFrame:
    """Stored profile vectors keyed by business_id with their slot."""
    return vectors.filter(F.col("kind") == "profile").select(
        F.col("item_id").alias("business_id"), "slot", "vector"
    )


def embedded_photos(photo: DataFrame, vectors: DataFrame) -> DataFrame:
    """Photos holding a stored vector: photo_id, business_id, caption, ord, vector."""
    return photo.select("photo_id", "business_id", "caption", "ord").join(photo_vectors(vectors), "photo_id", "inner")


def collect_photos(photo: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per business, aligned lists of photo ids, captions and vectors in ord order."""
    grouped = embedded_photos(photo, vectors).groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct("ord", "photo_id", "caption", "vector"))).alias("_p")
    )
    return grouped.select(
        "business_id",
        F.col("_p.photo_id").alias("photo_ids"),
        F.col("_p.caption").alias("captions"),
        F.col("_p.vector").alias("vectors"),
    )


def accepted_businesses(business: DataFrame, photo: DataFrame) -> DataFrame:
    return validate_documents(business, photo).filter(F.col("reject_reason").isNull()).select("business_id")


def search_documents(business: DataFrame, photo: DataFrame, vectors: DataFrame) -> DataFrame:
    """The document table: accepted businesses with at least one embedded photo.

    Columns: business_id, name, address, cuisine, rating, price_range,
    profile_text_list, photo_ids, captions, n_text_vectors, n_photo_vectors,
    text_embeddings, photo_embeddings (vectors in slot and ord order).
    """
    accepted = accepted_businesses(business, photo)
    photos = collect_photos(photo, vectors).join(accepted, "business_id", "left_semi")
    texts = profile_vectors(vectors).groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "vector"))).alias("_t")
    )
    meta = business.select(
        "business_id", "name", "address",
        F.col("categories").alias("cuisine"),
        F.col("stars").alias("rating"),
        F.coalesce(A.attribute("attributes", A.PRICE_ATTRIBUTE), F.lit("")).alias("price_range"),
    )
    profiles = profile_sentences(business)
    docs = (
        meta.join(photos, "business_id", "inner")
        .join(profiles, "business_id", "left")
        .join(texts, "business_id", "left")
    )
    text_embeddings = F.coalesce(F.col("_t.vector"), F.array().cast("array<array<float>>"))
    return docs.select(
        "business_id", "name", "address", "cuisine", "rating", "price_range", "profile_text_list",
        "photo_ids", "captions",
        F.size(text_embeddings).cast("int").alias("n_text_vectors"),
        F.size("vectors").cast("int").alias("n_photo_vectors"),
        text_embeddings.alias("text_embeddings"),
        F.col("vectors").alias("photo_embeddings"),
    )


DOCUMENT_COLUMNS = [
    "business_id", "name", "address", "cuisine", "rating", "price_range", "profile_text_list",
    "photo_ids", "captions", "n_text_vectors", "n_photo_vectors",
]


def document_vectors(
    business: DataFrame, photo: DataFrame, vectors: DataFrame, max_text: int = 10, max_photo: int = 50
) -> tuple[DataFrame, DataFrame]:
    """The searchable vectors and document facets, without collecting lists.

    Returns ``(doc_vectors, doc_meta)``: doc_vectors has business_id, modality
    ('text' or 'photo'), pos (1-based, slot or ord order) and vector, keeping text
    positions up to ``max_text`` and photo positions up to ``max_photo``; doc_meta
    has business_id, categories, price_range and rating of every document. Every map
    task passes on at most ``max_photo`` photos of a business, so one with very many
    photos costs no more than others.
    """
    accepted = accepted_businesses(business, photo)
    photos = embedded_photos(photo, vectors).join(accepted, "business_id", "left_semi")
    first = top_k_per_group(photos, ["business_id"], [F.col("ord"), F.col("photo_id")], max_photo, out="pos")
    photo_rows = first.select("business_id", F.lit("photo").alias("modality"), "pos", "vector")
    doc_ids = photos.select("business_id").distinct()
    texts = profile_vectors(vectors).join(doc_ids, "business_id", "left_semi")
    text_rows = (
        texts.withColumn("pos", F.row_number().over(Window.partitionBy("business_id").orderBy("slot")))
        .filter(F.col("pos") <= max_text)
        .select("business_id", F.lit("text").alias("modality"), F.col("pos").cast("int"), "vector")
    )
    meta = business.join(doc_ids, "business_id", "left_semi").select(
        "business_id", "categories",
        F.coalesce(A.attribute("attributes", A.PRICE_ATTRIBUTE), F.lit("")).alias("price_range"),
        F.col("stars").alias("rating"),
    )
    return photo_rows.unionByName(text_rows), meta
