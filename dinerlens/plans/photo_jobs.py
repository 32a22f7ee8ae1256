"""Photo jobs: file checks, price tiers, balanced splits, pseudo labels and their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.operators import metrics as M
from dinerlens.operators import photos as P
from dinerlens.operators import sampling as SM
from dinerlens.operators import scores as SC
from dinerlens.operators.broadcast import broadcast_if_small
from dinerlens.sources import storage
from dinerlens.sources import tables as TB

N_DISH_CLASSES = 101


def _photo(spark, root):
    return TB.read_table(spark, root, "photo")


def _files(spark, root):
    return TB.read_table(spark, root, "photo_file")


def scan_image_files(spark: SparkSession, root: str) -> DataFrame:
    return P.image_files(_files(spark, root))


SCAN_IMAGE_FILES_SQL = """
SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.[^.]*$', '') AS photo_id, content
FROM photo_file WHERE regexp_matches(lower(path), '\\.(png|jpg|jpeg|bmp|tiff)$')
"""


def semi_join_existing_photos(spark: SparkSession, root: str) -> DataFrame:
    return P.mark_existing(_photo(spark, root), _files(spark, root)).select("photo_id", "business_id", "label", "exists")


SEMI_JOIN_EXISTING_PHOTOS_SQL = """
SELECT photo_id, business_id, label,
       EXISTS (SELECT 1 FROM photo_file f WHERE f.path = 'photos/' || p.photo_id || '.jpg') AS exists
FROM photo p
"""


def missing_photos(spark: SparkSession, root: str) -> DataFrame:
    """The photos whose image file is missing."""
    return P.existing_photos(_photo(spark, root), _files(spark, root))[1]


MISSING_PHOTOS_SQL = """
SELECT photo_id, business_id, caption, label, ord FROM photo p
WHERE NOT EXISTS (SELECT 1 FROM photo_file f WHERE f.path = 'photos/' || p.photo_id || '.jpg')
"""


def filter_caption_pairs(spark: SparkSession, root: str) -> DataFrame:
    return P.caption_pairs(_photo(spark, root), _files(spark, root))


# Blank captions: only Unicode white space (tab to carriage return, U+0085 and the
# separator categories) and the information separators U+001C-U+001F.
FILTER_CAPTION_PAIRS_SQL = r"""
SELECT photo_id, caption FROM photo p
WHERE photo_id <> '' AND regexp_matches(caption, '[^\t-\r\x{85}\pZ\x{1c}-\x{1f}]')
  AND EXISTS (SELECT 1 FROM photo_file f WHERE f.path = 'photos/' || p.photo_id || '.jpg')
"""


def join_photo_price(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = P.photo_prices(_photo(spark, root), TB.businesses(spark, root))
    return kept.select("photo_id", "business_id", "price")


def photo_price_drops(spark: SparkSession, root: str) -> DataFrame:
    """Food photos dropped for lack of a usable price, counted by reason."""
    _, dropped = P.photo_prices(_photo(spark, root), TB.businesses(spark, root))
    return dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("photos"))


# A usable price is a whole number 1-4, as in JOIN_PHOTO_PRICE_SQL.
PHOTO_PRICE_DROPS_SQL = """
WITH j AS (SELECT b.business_id AS known, b.attributes,
                  TRY_CAST(b.attributes['RestaurantsPriceRange2'] AS DOUBLE) AS d
           FROM photo p LEFT JOIN business b ON p.business_id = b.business_id WHERE p.label = 'food'),
r AS (SELECT CASE WHEN known IS NULL THEN 'unknown_business' WHEN attributes IS NULL THEN 'no_attributes'
                  WHEN d IS NULL OR NOT (d BETWEEN 1 AND 4 AND d = floor(d)) THEN 'no_price' END AS reason FROM j)
SELECT reason, count(*) AS photos FROM r WHERE reason IS NOT NULL GROUP BY reason
"""


JOIN_PHOTO_PRICE_SQL = """
WITH j AS (SELECT p.photo_id, p.business_id, TRY_CAST(b.attributes['RestaurantsPriceRange2'] AS DOUBLE) AS d
           FROM photo p JOIN business b ON p.business_id = b.business_id WHERE p.label = 'food')
SELECT photo_id, business_id, CAST(d AS INTEGER) AS price FROM j WHERE d BETWEEN 1 AND 4 AND d = floor(d)
"""


def recode_price_tier(spark: SparkSession, root: str) -> DataFrame:
    return P.recode_price_tier(join_photo_price(spark, root)).select("photo_id", "price", "tier2", "tier3")


RECODE_PRICE_TIER_SQL = """
WITH j AS (""" + JOIN_PHOTO_PRICE_SQL + """)
SELECT photo_id, price, CASE WHEN price <= 2 THEN 0 ELSE 1 END AS tier2,
       CASE WHEN price = 1 THEN 0 WHEN price = 2 THEN 1 ELSE 2 END AS tier3 FROM j
"""


def join_photo_summary(spark: SparkSession, root: str) -> DataFrame:
    s = TB.read_table(spark, root, "review_summary")
    return _photo(spark, root).join(s, "business_id", "left").select("photo_id", "business_id", "summary")


JOIN_PHOTO_SUMMARY_SQL = """
SELECT p.photo_id, p.business_id, s.summary FROM photo p LEFT JOIN review_summary s ON p.business_id = s.business_id
"""


def split_by_manifest(spark: SparkSession, root: str) -> DataFrame:
    m = TB.read_table(spark, root, "split_manifest")
    return P.split_by_manifest(_photo(spark, root), m).select("photo_id", "business_id", "split")


_MANIFEST_SQL = """
SELECT split, business_id, CAST(min(pos) AS INTEGER) AS position FROM (
  SELECT 'train' AS split, unnest(train_ids) AS business_id, generate_subscripts(train_ids, 1) - 1 AS pos FROM split_manifest
  UNION ALL SELECT 'val', unnest(val_ids), generate_subscripts(val_ids, 1) - 1 FROM split_manifest
  UNION ALL SELECT 'test', unnest(test_ids), generate_subscripts(test_ids, 1) - 1 FROM split_manifest)
GROUP BY 1, 2
"""

SPLIT_BY_MANIFEST_SQL = """
WITH m AS (""" + _MANIFEST_SQL + """)
SELECT p.photo_id, p.business_id, m.split FROM photo p JOIN m ON p.business_id = m.business_id
"""


def scan_split_manifest(spark: SparkSession, root: str) -> DataFrame:
    return P.manifest_entries(TB.read_table(spark, root, "split_manifest"))


SCAN_SPLIT_MANIFEST_SQL = _MANIFEST_SQL


def scan_class_list(spark: SparkSession, root: str) -> DataFrame:
    c = TB.read_table(spark, root, "dish_class")
    return c.select(F.col("line").cast("int").alias("class_id"), F.col("name").alias("class_name"))


SCAN_CLASS_LIST_SQL = "SELECT CAST(line AS INTEGER) AS class_id, name AS class_name FROM dish_class"


def photo_dataset_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The balanced price-tier dataset and its side outputs (drop counts)."""
    photo, files, business = _photo(spark, root), _files(spark, root), TB.businesses(spark, root)
    food = photo.filter(F.col("label") == "food")
    present, missing = P.existing_photos(food, files)
    priced, no_price = P.photo_prices(present, business)
    tiered = priced.withColumn("tier", F.when(F.col("price") <= 2, 0).otherwise(1).cast("int"))
    balanced = SM.balance_to_class(tiered, "tier", "photo_id")
    summaries = TB.read_table(spark, root, "review_summary")
    with_summary = balanced.join(summaries, "business_id", "left")
    split = P.split_by_manifest(with_summary, TB.read_table(spark, root, "split_manifest"))
    drops = missing.select(F.lit("missing_file").alias("reason")).unionByName(no_price.select("reason"))
    return {
        "dataset": split.select("photo_id", "business_id", "price", "tier", "summary", "split"),
        "drops": drops.groupBy("reason").agg(F.count(F.lit(1)).alias("photos")),
    }


def photo_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the photo dataset; returns the written table."""
    frames = photo_dataset_frames(spark, root)
    base = f"{storage.shared_root(spark)}/photo_dataset"
    path = storage.write_snapshot(frames["dataset"], f"{base}/dataset")
    storage.write_snapshot(frames["drops"], f"{base}/drops")
    return spark.read.parquet(path)


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    classes = broadcast_if_small(scan_class_list(spark, root))
    dish = (
        TB.read_table(spark, root, "dish_score").filter(F.col("true_class").isNotNull())
        .join(classes, F.col("true_class") == F.col("class_id"), "left")
        .select(F.lit("dish").alias("kind"), "photo_id", F.col("true_class").cast("int").alias("code"),
                F.col("class_name").alias("name"))
    )
    scene = _photo(spark, root).select(
        F.lit("scene").alias("kind"), "photo_id", P.scene_code("label").alias("code"), F.col("label").alias("name")
    )
    return dish.unionByName(scene)


DECODE_LABELS_SQL = """
SELECT 'dish' AS kind, s.photo_id, s.true_class AS code, c.name
FROM dish_score s LEFT JOIN dish_class c ON c.line = s.true_class WHERE s.true_class IS NOT NULL
UNION ALL
SELECT 'scene', photo_id, CASE label WHEN 'inside' THEN 0 WHEN 'outside' THEN 1 WHEN 'food' THEN 2
                               WHEN 'drink' THEN 3 WHEN 'menu' THEN 4 END, label FROM photo
"""


def predict_from_scores(spark: SparkSession, root: str) -> DataFrame:
    return SC.predict_from_scores(TB.read_table(spark, root, "dish_score")).select("photo_id", "prediction", "confidence")


_PREDICT_SQL = """
SELECT photo_id, true_class, prediction, exp(mx - mx) / se AS confidence FROM (
  SELECT photo_id, true_class, list_position(logits, list_max(logits)) - 1 AS prediction,
         list_max(CAST(logits AS DOUBLE[])) AS mx,
         list_sum(list_transform(CAST(logits AS DOUBLE[]), lambda x: exp(x - list_max(CAST(logits AS DOUBLE[]))))) AS se
  FROM dish_score)
"""

PREDICT_FROM_SCORES_SQL = "SELECT photo_id, CAST(prediction AS INTEGER) AS prediction, confidence FROM (" + _PREDICT_SQL + ")"


def pseudo_label_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every stored food-photo score with its prediction, confidence and class name,
    joined to the photo by photo_id (never by position)."""
    scored = SC.predict_from_scores(TB.read_table(spark, root, "dish_score"))
    classes = broadcast_if_small(scan_class_list(spark, root))
    photo = _photo(spark, root).select("photo_id", "business_id", "caption", "label")
    return (
        scored.join(photo, "photo_id", "left")
        .join(classes, F.col("prediction") == F.col("class_id"), "left")
        .select("photo_id", "business_id", "caption", "label", "prediction", "confidence",
                F.col("class_name").alias("prediction_name"), "true_class")
    )


def pseudo_label(spark: SparkSession, root: str) -> DataFrame:
    """Write the pseudo-label table and return it as written."""
    path = storage.write_snapshot(pseudo_label_frame(spark, root), f"{storage.shared_root(spark)}/pseudo_label")
    return spark.read.parquet(path).drop("true_class")


PSEUDO_LABEL_SQL = """
WITH s AS (""" + _PREDICT_SQL + """)
SELECT s.photo_id, p.business_id, p.caption, p.label, CAST(s.prediction AS INTEGER) AS prediction, s.confidence,
       c.name AS prediction_name
FROM s LEFT JOIN photo p ON p.photo_id = s.photo_id LEFT JOIN dish_class c ON c.line = s.prediction
"""


SURE = 0.9


def restaurant_dishes(spark: SparkSession, root: str) -> DataFrame:
    """The dishes each restaurant serves, as recognised in its food photos.

    One row per business and predicted dish: photos of it, those with a confidence of at least
    0.9, and the highest confidence. Photos of unknown businesses are left out.
    """
    business = TB.businesses(spark, root).select("business_id", "name")
    dishes = pseudo_label(spark, root).groupBy("business_id", "prediction").agg(
        F.first("prediction_name").alias("prediction_name"), F.count("*").alias("photos"),
        F.count_if(F.col("confidence") >= SURE).alias("sure_photos"), F.max("confidence").alias("best_confidence"),
    )
    return dishes.join(business, "business_id").select(
        "business_id", "name", "prediction", "prediction_name", "photos", "sure_photos", "best_confidence")


RESTAURANT_DISHES_SQL = """
SELECT b.business_id, b.name, p.prediction, p.prediction_name, count(*) AS photos,
       count(*) FILTER (p.confidence >= 0.9) AS sure_photos, max(p.confidence) AS best_confidence
FROM (""" + PSEUDO_LABEL_SQL + """) p JOIN business b ON b.business_id = p.business_id
GROUP BY ALL
"""


def filter_confidence_band(
    spark: SparkSession, root: str, low: float = 0.5, high: float = 0.9, n: int = 5, class_id: int | None = None
) -> DataFrame:
    df = pseudo_label_frame(spark, root).filter(F.col("confidence").between(low, high))
    if class_id is not None:
        df = df.filter(F.col("prediction") == class_id)
    picked = df.orderBy(SM.seeded_order("photo_id"), "photo_id").limit(n)
    return picked.select("photo_id", "prediction", "confidence")


def confidence_coverage(spark: SparkSession, root: str) -> DataFrame:
    return SC.confidence_coverage(pseudo_label_frame(spark, root))


CONFIDENCE_COVERAGE_SQL = """
WITH s AS (""" + _PREDICT_SQL + """)
SELECT count(*) AS total, count(*) FILTER (WHERE confidence BETWEEN 0.9 AND 1) AS high,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE confidence BETWEEN 0.9 AND 1)) / count(*) END AS share
FROM s
"""


def confidence_density(spark: SparkSession, root: str) -> DataFrame:
    return SC.histogram_with_density(pseudo_label_frame(spark, root), "confidence", 30)


CONFIDENCE_DENSITY_SQL = """
WITH s AS (""" + _PREDICT_SQL + """),
x AS (SELECT confidence AS x FROM s WHERE confidence IS NOT NULL AND NOT isnan(confidence)),
p AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM x),
b AS (SELECT range AS bin FROM range(30))
SELECT CAST(b.bin AS INTEGER) AS bin, p.lo + b.bin * p.w AS lo,
       CASE WHEN b.bin = 29 THEN p.hi ELSE p.lo + (b.bin + 1) * p.w END AS hi,
       (SELECT count(*) FROM x
        WHERE CASE WHEN p.w > 0 THEN least(floor((x.x - p.lo) / p.w), 29) ELSE 0 END = b.bin) AS count,
       CASE WHEN p.h > 0 THEN
         (SELECT avg(exp(-0.5 * pow((p.lo + (b.bin + 0.5) * p.w - x.x) / p.h, 2)) / (p.h * sqrt(2 * pi()))) FROM x)
       END AS density
FROM b, p
"""


def top_k_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return SC.top_k_accuracy(TB.read_table(spark, root, "dish_score"))


TOP_K_ACCURACY_SQL = """
WITH r AS (
  SELECT 1 + len(list_filter(logits, lambda x: x > logits[true_class + 1]))
           + len(list_filter(list_zip(logits, range(0, len(logits))),
                             lambda z: z[1] = logits[true_class + 1] AND z[2] < true_class)) AS rk
  FROM dish_score WHERE true_class IS NOT NULL)
SELECT k, (SELECT count(*) FROM r) AS n, (SELECT avg(CASE WHEN rk <= k THEN 1.0 ELSE 0.0 END) FROM r) AS accuracy
FROM (VALUES (1), (5)) t(k)
"""


def _labelled_predictions(spark: SparkSession, root: str) -> DataFrame:
    return pseudo_label_frame(spark, root).filter(F.col("true_class").isNotNull()).select(
        "photo_id", F.col("true_class").alias("label"), "prediction", F.col("confidence").alias("score")
    )


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return M.classification_report(_labelled_predictions(spark, root))


CLASSIFICATION_REPORT_SQL = """
WITH s AS (""" + _PREDICT_SQL + """),
l AS (SELECT CAST(true_class AS INTEGER) AS a, CAST(prediction AS INTEGER) AS p FROM s WHERE true_class IS NOT NULL),
k AS (SELECT a AS k FROM l UNION SELECT p FROM l),
c AS (SELECT k.k, (SELECT count(*) FROM l WHERE l.a = k.k AND l.p = k.k) AS tp,
             (SELECT count(*) FROM l WHERE l.p = k.k) AS predicted,
             (SELECT count(*) FROM l WHERE l.a = k.k) AS support FROM k),
m AS (SELECT CAST(k AS VARCHAR) AS class, CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS precision,
             CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall, support FROM c),
f AS (SELECT class, precision, recall,
             CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
             support FROM m),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE a = p) AS hits FROM l)
SELECT class, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', hits / n, hits / n, hits / n, n FROM t
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return M.confusion_matrix(_labelled_predictions(spark, root), N_DISH_CLASSES)


CONFUSION_MATRIX_SQL = """
WITH s AS (""" + _PREDICT_SQL + """), l AS (SELECT true_class AS a, prediction AS p FROM s WHERE true_class IS NOT NULL)
SELECT a.i AS actual, b.i AS predicted, (SELECT count(*) FROM l WHERE l.a = a.i AND l.p = b.i) AS count
FROM range(101) a(i), range(101) b(i)
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_curve(_labelled_predictions(spark, root), "score", F.col("prediction") == F.col("label"))


ROC_AUC_SQL = """
WITH s AS (""" + _PREDICT_SQL + """),
l AS (SELECT confidence AS score, CASE WHEN prediction = true_class THEN 1 ELSE 0 END AS pos
      FROM s WHERE true_class IS NOT NULL),
g AS (SELECT score AS threshold, sum(pos) AS pos, count(*) - sum(pos) AS neg FROM l GROUP BY score),
t AS (SELECT sum(pos) AS np, sum(neg) AS nn FROM g),
c AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS cp,
             sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM g),
pts AS (SELECT threshold, CASE WHEN nn = 0 THEN 0 ELSE cn / nn END AS fpr, CASE WHEN np = 0 THEN 0 ELSE cp / np END AS tpr,
               CASE WHEN nn = 0 THEN 0 ELSE neg / nn END
               * (CASE WHEN np = 0 THEN 0 ELSE (cp - pos) / np END + CASE WHEN np = 0 THEN 0 ELSE cp / np END) / 2
               AS area FROM c, t),
a AS (SELECT coalesce(sum(area), 0) AS auc FROM pts)
SELECT threshold, fpr, tpr, auc FROM pts, a
UNION ALL SELECT 'inf'::DOUBLE, 0, 0, auc FROM a
"""


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.pr_curve(_labelled_predictions(spark, root), "score", F.col("prediction") == F.col("label"))


PR_CURVE_SQL = """
WITH s AS (""" + _PREDICT_SQL + """),
l AS (SELECT confidence AS t, CASE WHEN prediction = true_class THEN 1 ELSE 0 END AS y FROM s WHERE true_class IS NOT NULL),
g AS (SELECT t, sum(y) AS pos, sum(1 - y) AS neg FROM l GROUP BY t),
c AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn FROM g)
SELECT t AS threshold, cp / (cp + cn) AS precision,
       CASE WHEN (SELECT sum(y) FROM l) > 0 THEN cp / (SELECT sum(y) FROM l) ELSE 0 END AS recall FROM c
"""


def tune_threshold(spark: SparkSession, root: str) -> DataFrame:
    return M.tune_threshold(_labelled_predictions(spark, root), "score", F.col("prediction") == F.col("label"))


def cap_per_class(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return SM.cap_per_class(_photo(spark, root), "label", "photo_id", n).select("photo_id", "label")


def union_all(spark: SparkSession, root: str) -> DataFrame:
    photo = _photo(spark, root)
    small = SM.cap_per_class(photo, "label", "photo_id", 5).select(F.lit("cap_5").alias("source"), "photo_id", "label")
    large = SM.cap_per_class(photo, "label", "photo_id", 10_000).select(
        F.lit("cap_10000").alias("source"), "photo_id", "label"
    )
    return small.unionByName(large)


def downsample_proportional(spark: SparkSession, root: str, target: int = 10_000) -> DataFrame:
    return SM.downsample_proportional(_photo(spark, root), "label", "photo_id", target).select("photo_id", "label")


def balance_to_class(spark: SparkSession, root: str) -> DataFrame:
    tiers = P.recode_price_tier(join_photo_price(spark, root)).withColumn("tier", F.col("tier3"))
    return SM.balance_to_class(tiers, "tier", "photo_id").select("photo_id", "tier")


def stratified_split_3way(spark: SparkSession, root: str) -> DataFrame:
    tiers = P.recode_price_tier(join_photo_price(spark, root))
    return SM.stratified_split_3way(tiers, "tier2", "photo_id").select("photo_id", "tier2", "split")


def group_split(spark: SparkSession, root: str) -> DataFrame:
    food = _photo(spark, root).filter(F.col("label") == "food")
    return SM.group_split(food, "business_id").select("photo_id", "business_id", "split")


def photo_dataset_drops(spark: SparkSession, root: str) -> DataFrame:
    """Food photos left out of the photo dataset, counted by reason."""
    return photo_dataset_frames(spark, root)["drops"]
