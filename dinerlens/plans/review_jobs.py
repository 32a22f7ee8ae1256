"""Review usefulness jobs: staging, the star join, labels, flags, income and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.functions import attributes as A
from dinerlens.functions.text import normalize_zip as zip5
from dinerlens.operators import reviews as R
from dinerlens.operators.broadcast import broadcast_if_small
from dinerlens.sources import tables as T


def join_review_star(spark: SparkSession, root: str) -> DataFrame:
    return R.join_review_star(T.reviews(spark, root), T.businesses(spark, root), T.reviewers(spark, root))


JOIN_REVIEW_STAR_SQL = """
WITH r AS (SELECT DISTINCT * FROM review), u AS (SELECT DISTINCT * FROM reviewer)
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.useful, r.funny, r.cool, r.text, r.date,
       b.name AS business_name, b.address, b.city, b.state, b.postal_code, b.latitude, b.longitude,
       b.stars AS business_stars, b.review_count AS business_review_count, b.is_open, b.categories,
       u.name AS user_name, u.review_count AS user_review_count, u.useful AS user_useful,
       u.funny AS user_funny, u.cool AS user_cool, u.fans, u.average_stars,
       u.compliment_hot, u.compliment_more, u.compliment_profile, u.compliment_cute, u.compliment_list,
       u.compliment_note, u.compliment_plain, u.compliment_cool, u.compliment_funny, u.compliment_writer,
       u.compliment_photos
FROM r LEFT JOIN business b ON r.business_id = b.business_id
       LEFT JOIN u ON r.user_id = u.user_id
"""


def group_quantiles(spark: SparkSession, root: str) -> DataFrame:
    r = T.reviews(spark, root).select("review_id", "business_id", "useful")
    return R.group_quantiles(r).select("review_id", "business_id", "useful", "p40", "p60")


GROUP_QUANTILES_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, useful FROM review WHERE useful IS NOT NULL)
SELECT review_id, business_id, useful,
       quantile_cont(useful, 0.4) OVER (PARTITION BY business_id) AS p40,
       quantile_cont(useful, 0.6) OVER (PARTITION BY business_id) AS p60
FROM r
"""


def semi_join_min_group(spark: SparkSession, root: str) -> DataFrame:
    r = T.reviews(spark, root).select("review_id", "business_id", "user_id")
    return R.semi_join_min_group(r)


SEMI_JOIN_MIN_GROUP_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, user_id FROM review)
SELECT review_id, business_id, user_id FROM r
WHERE business_id IN (SELECT business_id FROM r GROUP BY business_id HAVING count(user_id) >= 10)
"""


def usefulness_label(spark: SparkSession, root: str) -> DataFrame:
    r = T.reviews(spark, root).select("review_id", "business_id", "user_id", "useful")
    return R.usefulness_label(r).select("review_id", "business_id", "useful", "p40", "p60", "useful_category")


USEFULNESS_LABEL_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, user_id, useful FROM review),
ok AS (SELECT business_id FROM r GROUP BY business_id HAVING count(user_id) >= 10),
v AS (SELECT * FROM r WHERE useful > 0 AND business_id IN (SELECT business_id FROM ok)),
q AS (SELECT *, quantile_cont(useful, 0.4) OVER (PARTITION BY business_id) AS p40,
                quantile_cont(useful, 0.6) OVER (PARTITION BY business_id) AS p60 FROM v)
SELECT review_id, business_id, useful, p40, p60,
       CASE WHEN useful < round(p40, 9) THEN 'less useful' ELSE 'more useful' END AS useful_category
FROM q WHERE useful < round(p40, 9) OR useful > round(p60, 9)
"""


def expand_flags(spark: SparkSession, root: str) -> DataFrame:
    return R.expand_flags(T.businesses(spark, root))


def extract_attributes(spark: SparkSession, root: str) -> DataFrame:
    return R.extract_attributes(T.businesses(spark, root))


EXTRACT_ATTRIBUTES_SQL = """
SELECT business_id, attributes['BusinessParking'] AS parking, attributes['Ambience'] AS ambience,
       attributes['RestaurantsAttire'] AS attire, attributes['RestaurantsPriceRange2'] AS price
FROM business
"""


def parse_dict_literal(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_dict_attributes(T.businesses(spark, root))


def bucket_price(spark: SparkSession, root: str) -> DataFrame:
    return R.bucket_price(T.businesses(spark, root))


BUCKET_PRICE_SQL = """
SELECT business_id, attributes['RestaurantsPriceRange2'] AS price_raw,
       CASE WHEN TRY_CAST(attributes['RestaurantsPriceRange2'] AS DOUBLE) IN (1, 2) THEN 'cheap'
            WHEN TRY_CAST(attributes['RestaurantsPriceRange2'] AS DOUBLE) IN (3, 4) THEN 'expensive' END
         AS price_bucket
FROM business
"""


def bucket_attire(spark: SparkSession, root: str) -> DataFrame:
    return R.bucket_attire(T.businesses(spark, root))


BUCKET_ATTIRE_SQL = """
WITH a AS (SELECT business_id, attributes['RestaurantsAttire'] AS attire_raw FROM business),
s AS (SELECT *, regexp_replace(regexp_replace(attire_raw, '^u', ''), '^''(.*)''$|^"(.*)"$', '\\1\\2') AS v FROM a)
SELECT business_id, attire_raw,
       CASE WHEN attire_raw IS NULL OR v = '' OR v = 'None' THEN NULL
            WHEN contains(lower(v), 'casual') THEN 'casual' ELSE 'formal' END AS attire_bucket
FROM s
"""


def normalize_zip(spark: SparkSession, root: str) -> DataFrame:
    b = T.businesses(spark, root)
    return b.select("business_id", "postal_code", zip5(F.col("postal_code")).alias("zip_code"))


NORMALIZE_ZIP_SQL = """
SELECT business_id, postal_code,
       CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS zip_code
FROM business
"""


def join_zip_income(spark: SparkSession, root: str) -> DataFrame:
    joined = R.join_zip_income(T.businesses(spark, root), T.read_table(spark, root, "zip_income"))
    return joined.select("business_id", "zip_code", "families_median_income", "families_mean_income")


JOIN_ZIP_INCOME_SQL = """
WITH z AS (
  SELECT CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip_code, ord,
         families_median_income, families_mean_income
  FROM zip_income
  WHERE year = 2021 AND families_median_income IS NOT NULL AND families_mean_income IS NOT NULL),
f AS (SELECT * FROM z QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY ord) = 1),
b AS (SELECT business_id, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0')
                               ELSE postal_code END AS zip_code FROM business)
SELECT b.business_id, b.zip_code, f.families_median_income, f.families_mean_income
FROM b JOIN f ON b.zip_code = f.zip_code
"""


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_keep_first(T.read_table(spark, root, "zip_income"), ["zip", "year"])


DEDUPE_KEEP_FIRST_SQL = """
SELECT ord, zip, year, families_median_income, families_mean_income FROM zip_income
QUALIFY row_number() OVER (PARTITION BY zip, year ORDER BY ord) = 1
"""


def coerce_numeric_dropna(spark: SparkSession, root: str) -> DataFrame:
    return R.coerce_numeric_dropna(join_review_star(spark, root))


COERCE_NUMERIC_DROPNA_SQL = """
WITH j AS (""" + JOIN_REVIEW_STAR_SQL + """),
c AS (SELECT review_id, CAST(stars AS DOUBLE) stars, CAST(useful AS DOUBLE) useful,
             CAST(funny AS DOUBLE) funny, CAST(cool AS DOUBLE) cool,
             CAST(business_stars AS DOUBLE) business_stars,
             CAST(business_review_count AS DOUBLE) business_review_count,
             CAST(user_review_count AS DOUBLE) user_review_count, CAST(user_useful AS DOUBLE) user_useful,
             CAST(fans AS DOUBLE) fans, CAST(average_stars AS DOUBLE) average_stars,
             CAST(latitude AS DOUBLE) latitude, CAST(longitude AS DOUBLE) longitude,
             CAST(is_open AS DOUBLE) is_open FROM j)
SELECT * FROM c
WHERE COLUMNS(* EXCLUDE (review_id)) IS NOT NULL AND NOT isnan(COLUMNS(* EXCLUDE (review_id)))
"""


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    return R.project_columns(join_review_star(spark, root))


PROJECT_COLUMNS_SQL = """
WITH j AS (""" + JOIN_REVIEW_STAR_SQL + """)
SELECT review_id, text, stars, user_review_count, average_stars, fans, business_stars, business_review_count
FROM j
"""


def _joined_with_income(spark: SparkSession, root: str) -> DataFrame:
    joined = join_review_star(spark, root)
    income = broadcast_if_small(R.first_income_per_zip(T.read_table(spark, root, "zip_income")))
    return joined.withColumn("zip_code", zip5(F.col("postal_code"))).join(income, "zip_code", "inner")


def review_derived_features(spark: SparkSession, root: str) -> DataFrame:
    known = _joined_with_income(spark, root).filter(F.col("user_name").isNotNull())
    known = known.join(T.reviewers(spark, root).select("user_id"), "user_id", "left_semi")
    feats = R.derived_features(known, R.expand_flags(T.businesses(spark, root)))
    return feats.select(
        "review_id", "user_total_votes", "user_total_compliments", "parking_count", "ambience_count",
        "region_income",
    )


# Columns of the labelled review table, in output order.
REVIEW_DATASET_COLUMNS = (
    ["review_id", "business_id", "user_id", "text", "date"]
    + R.MODEL_NUMERIC_COLUMNS
    + ["p40", "p60", "useful_category", "zip_code", "families_median_income", "families_mean_income",
       "region_income", "user_total_votes", "user_total_compliments", "parking_count", "ambience_count"]
    + R.PARKING_FLAG_COLUMNS
    + R.AMBIENCE_FLAG_COLUMNS
    + ["price_raw", "price_bucket", "attire_raw", "attire_bucket", "price_binary", "attire_binary"]
)


def review_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The labelled, feature-complete review table for usefulness classification.

    Business-level work (ZIP income, flags, price and attire buckets) is done once on
    the business table. Reviews are joined to businesses with an income row (inner),
    labelled within their business (reviews by unknown users count towards group
    sizes and cut points), then joined to their reviewers; rows with a missing model
    number are dropped last, which removes reviews by unknown users.
    """
    income = broadcast_if_small(R.first_income_per_zip(T.read_table(spark, root, "zip_income")))
    b = R.business_features(T.businesses(spark, root)).join(income, "zip_code", "inner")
    reviews = T.reviews(spark, root).select(R.REVIEW_COLUMNS)
    labelled = R.usefulness_label(reviews.join(b, "business_id", "inner"))
    users = R._renamed(T.reviewers(spark, root), R.REVIEWER_COLUMNS)
    kept = R.keep_numeric(labelled.join(users, "user_id", "left"), R.MODEL_NUMERIC_COLUMNS)
    compliments = sum(F.coalesce(F.col(c), F.lit(0)) for c in T.COMPLIMENT_COLUMNS)
    out = (
        kept.withColumn("user_total_votes", F.col("user_useful") - F.col("useful"))
        .withColumn("user_total_compliments", compliments.cast("bigint"))
        .withColumn("parking_count", sum(F.col(c) for c in R.PARKING_FLAG_COLUMNS).cast("int"))
        .withColumn("ambience_count", sum(F.col(c) for c in R.AMBIENCE_FLAG_COLUMNS).cast("int"))
        .withColumn("region_income", (F.col("families_median_income") + F.col("families_mean_income")) / 2)
        .withColumn("price_binary", R.encode_binary("price_bucket", "cheap"))
        .withColumn("attire_binary", R.encode_binary("attire_bucket", "casual"))
    )
    return out.select(REVIEW_DATASET_COLUMNS)



# --- profiles, counts and histograms -------------------------------------------------

PROFILED_TABLES = ("review", "reviewer", "business", "photo", "zip_income")


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.profiling import profile_table as profile

    out = None
    for name in PROFILED_TABLES:
        p = profile(T.read_table(spark, root, name), name)
        out = p if out is None else out.unionByName(p)
    return out


# The profiled tables' columns as stored, key first; the map column counts NULLs only.
PROFILE_SQL_COLUMNS = {
    "review": ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"],
    "reviewer": ["user_id", "name", "review_count", "member_since", "useful", "funny", "cool", "fans",
                 "average_stars"] + T.COMPLIMENT_COLUMNS,
    "business": ["business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
                 "stars", "review_count", "is_open", "categories", "attributes"],
    "photo": ["photo_id", "business_id", "caption", "label", "ord"],
    "zip_income": ["ord", "zip", "year", "families_median_income", "families_mean_income"],
}
PROFILE_SQL_MAP_COLUMNS = {("business", "attributes")}


def _profile_table_sql() -> str:
    parts = []
    for table, columns in PROFILE_SQL_COLUMNS.items():
        for c in columns:
            distinct = "NULL" if (table, c) in PROFILE_SQL_MAP_COLUMNS else f'count(DISTINCT "{c}")'
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f'count(*) - count("{c}") AS nulls, CAST({distinct} AS BIGINT) AS distinct, '
                f'count(*) - count(DISTINCT "{columns[0]}") AS duplicates FROM {table}'
            )
    return "\nUNION ALL ".join(parts)


PROFILE_TABLE_SQL = _profile_table_sql()


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.profiling import value_counts as counts

    stars = counts(T.read_table(spark, root, "review"), ["stars"], "review.")
    labels = counts(T.read_table(spark, root, "photo"), ["label"], "photo.")
    return stars.unionByName(labels)


VALUE_COUNTS_SQL = """
WITH v AS (SELECT 'review.stars' AS column_name,
                  replace(CAST(stars AS VARCHAR), 'nan', 'NaN') AS value
           FROM review WHERE stars IS NOT NULL
           UNION ALL SELECT 'photo.label', label FROM photo WHERE label IS NOT NULL)
SELECT column_name, value, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM v GROUP BY 1, 2
"""

HISTOGRAM_COLUMNS = ["review_count", "useful", "fans", "average_stars"]


def histogram(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.scores import equal_width_histogram

    return equal_width_histogram(T.read_table(spark, root, "reviewer"), HISTOGRAM_COLUMNS, 50)


HISTOGRAM_SQL = """
WITH v AS (SELECT 'review_count' AS column_name, CAST(review_count AS DOUBLE) AS v FROM reviewer
           UNION ALL SELECT 'useful', CAST(useful AS DOUBLE) FROM reviewer
           UNION ALL SELECT 'fans', CAST(fans AS DOUBLE) FROM reviewer
           UNION ALL SELECT 'average_stars', average_stars FROM reviewer),
r AS (SELECT column_name, min(v) AS mn, max(v) AS mx FROM v WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY 1),
b AS (SELECT v.column_name, CASE WHEN r.mx = r.mn THEN 0
                                 ELSE least(CAST(floor((v.v - r.mn) / ((r.mx - r.mn) / 50)) AS INTEGER), 49) END AS bin
      FROM v JOIN r USING (column_name) WHERE v.v IS NOT NULL AND NOT isnan(v.v)),
g AS (SELECT r.column_name, CAST(i.bin AS INTEGER) AS bin, r.mn, r.mx FROM r, range(50) i(bin))
SELECT g.column_name, g.bin, g.mn + g.bin * ((g.mx - g.mn) / 50) AS lo,
       CASE WHEN g.bin = 49 THEN g.mx ELSE g.mn + (g.bin + 1) * ((g.mx - g.mn) / 50) END AS hi,
       (SELECT count(*) FROM b WHERE b.column_name = g.column_name AND b.bin = g.bin) AS count
FROM g
"""


# --- labelled review samples ---------------------------------------------------------


def labelled_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews labelled within their business (review table only)."""
    return usefulness_label(spark, root)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.sampling import stratified_split as split

    return split(labelled_reviews(spark, root), "useful_category", "review_id").select(
        "review_id", "useful_category", "split"
    )


def stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.sampling import stratified_sample as sample

    train = stratified_split(spark, root).filter(F.col("split") == "train")
    return sample(train, "useful_category", "review_id", 0.1).select("review_id", "useful_category")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.sampling import stratified_folds as folds

    return folds(labelled_reviews(spark, root), "useful_category", "review_id").select(
        "review_id", "useful_category", "fold"
    )


def undersample_random(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.sampling import undersample

    return undersample(labelled_reviews(spark, root), "useful_category", "review_id").select(
        "review_id", "useful_category"
    )


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.sampling import class_weights as weights

    return weights(labelled_reviews(spark, root), "useful_category")


CLASS_WEIGHTS_SQL = """
WITH l AS (""" + USEFULNESS_LABEL_SQL + """)
SELECT useful_category, count(*) AS rows,
       (SELECT count(*) FROM l) / ((SELECT count(DISTINCT useful_category) FROM l) * count(*)) AS weight
FROM l GROUP BY 1
"""


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    from dinerlens.operators.features import category_codes

    business = T.businesses(spark, root)
    buckets = R.bucket_price(business).join(R.bucket_attire(business), "business_id")
    labels = labelled_reviews(spark, root)
    return (
        category_codes(buckets, "price_bucket")
        .unionByName(category_codes(buckets, "attire_bucket"))
        .unionByName(category_codes(labels, "useful_category"))
    )


# --- staging and sinks ---------------------------------------------------------------


def stage_review_tables(spark: SparkSession, root: str) -> DataFrame:
    """Persist typed review, reviewer and business tables in the shared folder."""
    from dinerlens.sources import files, storage

    def typed(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(T.table_path(root, name))

    sources = {
        "review": (typed("review", files.REVIEW_SCHEMA), "review_id", False),
        "reviewer": (typed("reviewer", files.REVIEWER_SCHEMA), "user_id", True),
        "business": (typed("business", files.BUSINESS_SCHEMA), "business_id", True),
    }
    return files.stage_tables(spark, sources, f"{storage.shared_root(spark)}/staged")


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the review table as header CSV (overwrite) and read it back typed."""
    import uuid

    from dinerlens.sources import files, storage

    path = f"{storage.shared_root(spark)}/csv_sink/{uuid.uuid4().hex}"
    review = T.read_table(spark, root, "review")
    files.write_csv(review, path, "overwrite")
    return files.read_csv(spark, path, review.schema)


SINK_CSV_SQL = "SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM review"


def _flag_sql(column: str, key: str) -> str:
    pair = rf"""[{{,]\s*('{key}'|"{key}")\s*:\s*True\s*[,}}]"""
    return f"CASE WHEN regexp_matches({column}, '{_sql_quote(A.FLAT_DICT_PATTERN)}') " \
           f"AND regexp_matches({column}, '{_sql_quote(pair)}') THEN 1 ELSE 0 END"


def _sql_quote(text: str) -> str:
    return text.replace("'", "''")


def _flags_sql() -> str:
    parking = ",\n       ".join(f"{_flag_sql('p', k)} AS parking_{k}" for k in A.PARKING_KEYS)
    ambience = ",\n       ".join(f"{_flag_sql('m', k)} AS ambience_{k}" for k in A.AMBIENCE_KEYS)
    strip = "regexp_replace(regexp_replace({}, '^\"(.*)\"$', '\\1', 's'), '^u', '')"
    return f"""
WITH a AS (SELECT business_id,
                  coalesce({strip.format("attributes['BusinessParking']")}, '') AS p,
                  coalesce({strip.format("attributes['Ambience']")}, '') AS m
           FROM business)
SELECT business_id,
       {parking},
       {ambience}
FROM a
"""


EXPAND_FLAGS_SQL = _flags_sql()

REVIEW_DERIVED_FEATURES_SQL = """
WITH f AS (""" + EXPAND_FLAGS_SQL + """),
z AS (""" + JOIN_ZIP_INCOME_SQL + """),
r AS (SELECT DISTINCT review_id, user_id, business_id, useful FROM review),
u AS (SELECT DISTINCT * FROM reviewer)
SELECT r.review_id, u.useful - r.useful AS user_total_votes,
       coalesce(u.compliment_hot, 0) + coalesce(u.compliment_more, 0) + coalesce(u.compliment_profile, 0)
       + coalesce(u.compliment_cute, 0) + coalesce(u.compliment_list, 0) + coalesce(u.compliment_note, 0)
       + coalesce(u.compliment_plain, 0) + coalesce(u.compliment_cool, 0) + coalesce(u.compliment_funny, 0)
       + coalesce(u.compliment_writer, 0) + coalesce(u.compliment_photos, 0) AS user_total_compliments,
       f.parking_garage + f.parking_street + f.parking_validated + f.parking_lot + f.parking_valet AS parking_count,
       f.ambience_touristy + f.ambience_hipster + f.ambience_romantic + f.ambience_divey + f.ambience_intimate
       + f.ambience_trendy + f.ambience_upscale + f.ambience_classy + f.ambience_casual AS ambience_count,
       (z.families_median_income + z.families_mean_income) / 2 AS region_income
FROM r JOIN z ON r.business_id = z.business_id JOIN u ON r.user_id = u.user_id
JOIN f ON f.business_id = r.business_id
"""


def _review_dataset_sql() -> str:
    numeric = {
        "stars": "r.stars", "useful": "r.useful", "funny": "r.funny", "cool": "r.cool",
        "business_stars": "b.stars", "business_review_count": "b.review_count",
        "user_review_count": "u.review_count", "user_useful": "u.useful", "fans": "u.fans",
        "average_stars": "u.average_stars", "latitude": "b.latitude", "longitude": "b.longitude",
        "is_open": "b.is_open",
    }
    casts = ",\n       ".join(f"TRY_CAST({numeric[c]} AS DOUBLE) AS {c}" for c in R.MODEL_NUMERIC_COLUMNS)
    usable = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in R.MODEL_NUMERIC_COLUMNS)
    compliments = " + ".join(f"coalesce(u.{c}, 0)" for c in T.COMPLIMENT_COLUMNS)
    flags = R.PARKING_FLAG_COLUMNS + R.AMBIENCE_FLAG_COLUMNS
    return f"""
WITH l AS ({USEFULNESS_LABEL_SQL}),
r AS (SELECT DISTINCT * FROM review),
u AS (SELECT DISTINCT * FROM reviewer),
z AS ({JOIN_ZIP_INCOME_SQL}),
f AS ({EXPAND_FLAGS_SQL}),
p AS ({BUCKET_PRICE_SQL}),
a AS ({BUCKET_ATTIRE_SQL}),
j AS (
SELECT r.review_id, r.business_id, r.user_id, r.text, r.date,
       {casts},
       l.p40, l.p60, l.useful_category, z.zip_code, z.families_median_income, z.families_mean_income,
       (z.families_median_income + z.families_mean_income) / 2 AS region_income,
       {compliments} AS user_total_compliments,
       {" + ".join(f"f.{c}" for c in R.PARKING_FLAG_COLUMNS)} AS parking_count,
       {" + ".join(f"f.{c}" for c in R.AMBIENCE_FLAG_COLUMNS)} AS ambience_count,
       {", ".join(f"f.{c}" for c in flags)},
       p.price_raw, p.price_bucket, a.attire_raw, a.attire_bucket,
       CASE WHEN p.price_bucket IS NULL THEN NULL WHEN p.price_bucket = 'cheap' THEN 0 ELSE 1 END AS price_binary,
       CASE WHEN a.attire_bucket IS NULL THEN NULL WHEN a.attire_bucket = 'casual' THEN 0 ELSE 1 END AS attire_binary
FROM l JOIN r ON r.review_id = l.review_id
       JOIN business b ON b.business_id = r.business_id
       JOIN z ON z.business_id = r.business_id
       JOIN f ON f.business_id = r.business_id
       JOIN p ON p.business_id = r.business_id
       JOIN a ON a.business_id = r.business_id
       LEFT JOIN u ON u.user_id = r.user_id)
SELECT {", ".join(c if c != "user_total_votes" else "user_useful - useful AS user_total_votes" for c in REVIEW_DATASET_COLUMNS)}
FROM j WHERE {usable}
"""


# The labelled review table stated in SQL: the usefulness labels, the ZIP income,
# flag and bucket statements above, joined as the job joins them.
REVIEW_DATASET_SQL = _review_dataset_sql()
