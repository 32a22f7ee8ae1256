"""Review usefulness: the star join, ZIP income, per-business vote cut points and labels.

Skew: one business can hold a tenth of all reviews and one reviewer a fiftieth.
Everything per business here is a grouped aggregate (map-side partial aggregation,
so a hot business never sits whole in one task) joined back on the key; the joins
rely on adaptive execution to broadcast small sides and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.functions import attributes as A
from dinerlens.functions.text import normalize_zip
from dinerlens.operators.broadcast import broadcast_if_small
from dinerlens.sources.tables import COMPLIMENT_COLUMNS

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]

BUSINESS_COLUMNS = [
    ("business_id", "business_id"),
    ("name", "business_name"),
    ("address", "address"),
    ("city", "city"),
    ("state", "state"),
    ("postal_code", "postal_code"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("stars", "business_stars"),
    ("review_count", "business_review_count"),
    ("is_open", "is_open"),
    ("categories", "categories"),
    ("attributes", "attributes"),
]

REVIEWER_COLUMNS = [
    ("user_id", "user_id"),
    ("name", "user_name"),
    ("review_count", "user_review_count"),
    ("useful", "user_useful"),
    ("funny", "user_funny"),
    ("cool", "user_cool"),
    ("fans", "fans"),
    ("average_stars", "average_stars"),
] + [(c, c) for c in COMPLIMENT_COLUMNS]

JOINED_COLUMNS = (
    REVIEW_COLUMNS
    + [new for _, new in BUSINESS_COLUMNS[1:]]
    + [new for _, new in REVIEWER_COLUMNS[1:]]
)

# Numeric columns of the joined table that modelling needs, cast to double.
MODEL_NUMERIC_COLUMNS = [
    "stars", "useful", "funny", "cool", "business_stars", "business_review_count",
    "user_review_count", "user_useful", "fans", "average_stars", "latitude", "longitude", "is_open",
]

PARKING_FLAG_COLUMNS = [f"parking_{k}" for k in A.PARKING_KEYS]
AMBIENCE_FLAG_COLUMNS = [f"ambience_{k}" for k in A.AMBIENCE_KEYS]


def _renamed(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    return df.select([F.col(old).alias(new) for old, new in pairs])


def join_review_star(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """review LEFT JOIN business LEFT JOIN reviewer with clashing names prefixed.

    Inputs must already be free of exact copies. Reviews with an unknown business,
    an unknown user or a NULL user_id keep NULLs on that side.
    """
    r = review.select(REVIEW_COLUMNS)
    b = _renamed(business, BUSINESS_COLUMNS)
    u = _renamed(reviewer, REVIEWER_COLUMNS)
    return r.join(b, "business_id", "left").join(u, "user_id", "left").select(JOINED_COLUMNS)


def first_income_per_zip(zip_income: DataFrame, year: int = 2021) -> DataFrame:
    """Income rows of one year, keyed by five-digit ZIP.

    ZIPs are left-padded, rows with a NULL income are dropped, then the first
    remaining row per ZIP in file order (``ord``) is kept.
    """
    rows = (
        zip_income.filter(F.col("year") == year)
        .withColumn("zip_code", normalize_zip(F.col("zip")))
        .filter(F.col("families_median_income").isNotNull() & F.col("families_mean_income").isNotNull())
    )
    first = rows.groupBy("zip_code").agg(
        F.min_by(F.struct("families_median_income", "families_mean_income"), F.col("ord")).alias("r")
    )
    return first.select("zip_code", "r.families_median_income", "r.families_mean_income")


def join_zip_income(business: DataFrame, zip_income: DataFrame, year: int = 2021) -> DataFrame:
    """Businesses with their ZIP's income (inner join on the padded ZIP).

    The income side has at most one row per five-character ZIP code and does not
    grow with the review data, so it is broadcast.
    """
    income = broadcast_if_small(first_income_per_zip(zip_income, year))
    return (
        business.withColumn("zip_code", normalize_zip(F.col("postal_code")))
        .join(income, "zip_code", "inner")
    )


def dedupe_keep_first(df: DataFrame, keys: list[str], order: str = "ord") -> DataFrame:
    """First row per key by ``order`` (file order), all columns unchanged.

    An aggregate with ``min_by`` rather than a window, so it combines map-side.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(df.columns)


def semi_join_min_group(review: DataFrame, key: str = "business_id", min_known: int = 10) -> DataFrame:
    """Reviews of groups holding at least ``min_known`` reviews with a known user id."""
    sizes = review.groupBy(key).agg(F.count("user_id").alias("_known")).filter(F.col("_known") >= min_known)
    return review.join(sizes.select(key), key, "left_semi")


def group_quantiles(
    review: DataFrame, key: str = "business_id", value: str = "useful", probs: tuple[float, float] = (0.4, 0.6)
) -> DataFrame:
    """Attach each group's exact, linearly interpolated quantiles of ``value``.

    ``percentile`` keeps a value -> count map per group, so integer votes combine
    map-side and a hot group costs one small map per task, not its rows.
    """
    cuts = (
        review.filter(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.percentile(F.col(value), list(probs)).alias("_p"))
        .select(key, F.col("_p")[0].alias("p40"), F.col("_p")[1].alias("p60"))
    )
    return review.filter(F.col(value).isNotNull()).join(cuts, key, "inner")


def usefulness_label(
    review: DataFrame,
    key: str = "business_id",
    min_known: int = 10,
    low: float = 0.4,
    high: float = 0.6,
) -> DataFrame:
    """Label reviews as 'less useful' or 'more useful' within their own business.

    In order: keep groups with at least ``min_known`` reviews whose user_id is
    known (all votes count); keep reviews with useful > 0; take the group's ``low``
    and ``high`` quantiles of those votes; below the low cut is 'less useful', above
    the high cut 'more useful', the rest is dropped. One aggregate gives both the
    group size and the cut points. Cuts are rounded to nine places before the strict
    comparisons so that float noise never flips a label.
    """
    voted = F.when(F.col("useful") > 0, F.col("useful"))
    stats = (
        review.groupBy(key)
        .agg(F.count("user_id").alias("_known"), F.percentile(voted, [low, high]).alias("_p"))
        .filter((F.col("_known") >= min_known) & F.col("_p").isNotNull())
        .select(key, F.col("_p")[0].alias("p40"), F.col("_p")[1].alias("p60"))
    )
    label = (
        F.when(F.col("useful") < F.round("p40", 9), F.lit("less useful"))
        .when(F.col("useful") > F.round("p60", 9), F.lit("more useful"))
    )
    return (
        review.filter(F.col("useful") > 0)
        .join(stats, key, "inner")
        .withColumn("useful_category", label)
        .filter(F.col("useful_category").isNotNull())
    )


def flag_columns() -> list:
    """The fourteen 0/1 parking and ambience flag expressions over ``attributes``."""
    parking = A.parse_dict_literal(A.attribute("attributes", A.PARKING_ATTRIBUTE))
    ambience = A.parse_dict_literal(A.attribute("attributes", A.AMBIENCE_ATTRIBUTE))
    return [A.flag(parking, k).alias(f"parking_{k}") for k in A.PARKING_KEYS] + [
        A.flag(ambience, k).alias(f"ambience_{k}") for k in A.AMBIENCE_KEYS
    ]


def bucket_columns() -> list:
    """Raw and bucketed price and attire expressions over ``attributes``."""
    price = A.attribute("attributes", A.PRICE_ATTRIBUTE)
    attire = A.attribute("attributes", A.ATTIRE_ATTRIBUTE)
    return [
        price.alias("price_raw"), A.price_bucket(price).alias("price_bucket"),
        attire.alias("attire_raw"), A.attire_bucket(attire).alias("attire_bucket"),
    ]


def business_features(business: DataFrame) -> DataFrame:
    """Business columns renamed for the star join plus ZIP code, flags and buckets,
    all computed in one projection of the business table."""
    renamed = [F.col(old).alias(new) for old, new in BUSINESS_COLUMNS]
    return business.select(
        *renamed, normalize_zip(F.col("postal_code")).alias("zip_code"), *flag_columns(), *bucket_columns()
    )


def expand_flags(business: DataFrame) -> DataFrame:
    """Fourteen 0/1 parking and ambience flags per business."""
    return business.select("business_id", *flag_columns())


def extract_attributes(business: DataFrame) -> DataFrame:
    """Raw parking, ambience, attire and price strings of each business."""
    return business.select(
        "business_id",
        A.attribute("attributes", A.PARKING_ATTRIBUTE).alias("parking"),
        A.attribute("attributes", A.AMBIENCE_ATTRIBUTE).alias("ambience"),
        A.attribute("attributes", A.ATTIRE_ATTRIBUTE).alias("attire"),
        A.attribute("attributes", A.PRICE_ATTRIBUTE).alias("price"),
    )


def parse_dict_attributes(business: DataFrame) -> DataFrame:
    """One row per business and dict-valued attribute with its parsed map."""
    stacked = business.select(
        "business_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("attribute"), A.attribute("attributes", name).alias("raw"))
                    for name in (A.PARKING_ATTRIBUTE, A.AMBIENCE_ATTRIBUTE)
                ]
            )
        ).alias("a"),
    )
    return stacked.select("business_id", "a.attribute", A.parse_dict_literal(F.col("a.raw")).alias("parsed"))


def bucket_price(business: DataFrame) -> DataFrame:
    raw = A.attribute("attributes", A.PRICE_ATTRIBUTE)
    return business.select("business_id", raw.alias("price_raw"), A.price_bucket(raw).alias("price_bucket"))


def bucket_attire(business: DataFrame) -> DataFrame:
    raw = A.attribute("attributes", A.ATTIRE_ATTRIBUTE)
    return business.select("business_id", raw.alias("attire_raw"), A.attire_bucket(raw).alias("attire_bucket"))


def coerce_numeric_dropna(joined: DataFrame, columns: list[str] | None = None, key: str = "review_id") -> DataFrame:
    """Cast model columns to double; drop rows where any is NULL, NaN or unparsable."""
    cols = columns or MODEL_NUMERIC_COLUMNS
    cast = joined.select(key, *[F.col(c).try_cast("double").alias(c) for c in cols])
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cast.filter(keep)


def keep_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast model columns to double in place and keep rows where all are usable
    (the same rule as ``coerce_numeric_dropna``, without a join back)."""
    cols = columns or MODEL_NUMERIC_COLUMNS
    out = df
    for c in cols:
        out = out.withColumn(c, F.col(c).try_cast("double"))
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return out.filter(keep)


def numeric_or_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast columns to double in place; values that aren't numbers become NULL and every row stays."""
    for c in columns:
        value = F.col(c).try_cast("double")
        df = df.withColumn(c, F.when(~F.isnan(value), value))
    return df


def project_columns(joined: DataFrame) -> DataFrame:
    """Modelling columns of the joined reviews, ids and raw votes dropped."""
    return joined.select(
        "review_id", "text", "stars", "user_review_count", "average_stars", "fans",
        "business_stars", "business_review_count",
    )


def derived_features(joined: DataFrame, flags: DataFrame) -> DataFrame:
    """Prior user votes, total compliments, parking and ambience counts, region income.

    ``joined`` carries the star join plus the income columns; ``flags`` is
    ``expand_flags`` output (one row per business).
    """
    compliments = sum(F.coalesce(F.col(c), F.lit(0)) for c in COMPLIMENT_COLUMNS)
    parking = sum(F.col(c) for c in PARKING_FLAG_COLUMNS)
    ambience = sum(F.col(c) for c in AMBIENCE_FLAG_COLUMNS)
    return (
        joined.join(flags, "business_id", "left")
        .withColumn("user_total_votes", F.col("user_useful") - F.col("useful"))
        .withColumn("user_total_compliments", compliments.cast("bigint"))
        .withColumn("parking_count", F.coalesce(parking, F.lit(0)).cast("int"))
        .withColumn("ambience_count", F.coalesce(ambience, F.lit(0)).cast("int"))
        .withColumn("region_income", (F.col("families_median_income") + F.col("families_mean_income")) / 2)
    )


def encode_binary(bucket: str, zero: str) -> F.Column:
    """0 for ``zero``, 1 for the other non-NULL value, NULL kept."""
    c = F.col(bucket)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c == zero, 0).otherwise(1)
