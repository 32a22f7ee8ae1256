"""Search jobs: documents, profile text, ranked search in each mode, facets, index upkeep."""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlens.functions import attributes as A
from dinerlens.functions import vectors as V
from dinerlens.functions.text import alnum_tokens, is_image_query
from dinerlens.operators import documents as D
from dinerlens.operators import index as IX
from dinerlens.operators import search as S
from dinerlens.operators.broadcast import broadcast_if_small
from dinerlens.operators.ranking import top_k_per_group
from dinerlens.sources import storage
from dinerlens.sources import tables as TB


def _inputs(spark: SparkSession, root: str):
    return TB.businesses(spark, root), TB.read_table(spark, root, "photo"), TB.vectors(spark, root)


def profile_text(spark: SparkSession, root: str) -> DataFrame:
    return D.profile_sentences(TB.businesses(spark, root))


PROFILE_TEXT_SQL = """
WITH s AS (
  SELECT business_id, stars,
         name || ' is a ' || CASE attributes['RestaurantsPriceRange2'] WHEN '1' THEN 'budget-friendly'
                                  WHEN '2' THEN 'moderately priced' WHEN '3' THEN 'upscale'
                                  WHEN '4' THEN 'fine dining' ELSE '' END
              || ' ' || coalesce(replace(categories, ',', ' and '), '') || ' restaurant located at '
              || address || '.' AS first,
         'With a rating of ' || CAST(stars AS VARCHAR) || ' stars, '
              || CASE WHEN stars >= 4.5 THEN 'it''s one of the highest-rated establishments in the area.'
                      WHEN stars >= 4.0 THEN 'it''s very well-reviewed by customers.'
                      WHEN stars >= 3.5 THEN 'it receives generally positive reviews.'
                      ELSE 'it provides a casual dining experience.' END || ' ' AS second
  FROM business)
SELECT business_id, CASE WHEN stars = 0 THEN [first] ELSE [first, second] END AS profile_text_list FROM s
"""


def validate_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.validate_documents(TB.businesses(spark, root), TB.read_table(spark, root, "photo"))


VALIDATE_DOCUMENTS_SQL = """
WITH p AS (SELECT business_id, max(CASE WHEN caption IS NULL THEN 1 ELSE 0 END) AS nc FROM photo GROUP BY 1)
SELECT b.business_id,
       CASE WHEN b.name IS NULL THEN 'null_name' WHEN b.address IS NULL THEN 'null_address'
            WHEN b.categories IS NULL THEN 'null_categories' WHEN b.stars IS NULL THEN 'null_stars'
            WHEN p.nc = 1 THEN 'null_caption' END AS reject_reason
FROM business b JOIN p ON b.business_id = p.business_id
"""


def collect_photos(spark: SparkSession, root: str) -> DataFrame:
    return D.collect_photos(TB.read_table(spark, root, "photo"), TB.vectors(spark, root))


COLLECT_PHOTOS_SQL = """
WITH v AS (SELECT DISTINCT item_id AS photo_id, vector FROM vector_store WHERE kind = 'photo' AND slot = 0),
e AS (SELECT p.business_id, p.ord, p.photo_id, p.caption, v.vector FROM photo p JOIN v ON v.photo_id = p.photo_id)
SELECT business_id, list(photo_id ORDER BY ord) AS photo_ids, list(caption ORDER BY ord) AS captions,
       list(vector ORDER BY ord) AS vectors
FROM e GROUP BY business_id
"""


def join_business_photos(spark: SparkSession, root: str) -> DataFrame:
    business, photo, vectors = _inputs(spark, root)
    photos = D.collect_photos(photo, vectors)
    return business.join(photos, "business_id", "inner").select(
        "business_id", "name", F.size("photo_ids").cast("int").alias("n_photos")
    )


JOIN_BUSINESS_PHOTOS_SQL = """
WITH v AS (SELECT DISTINCT item_id FROM vector_store WHERE kind = 'photo' AND slot = 0),
p AS (SELECT business_id, count(*) AS n FROM photo JOIN v ON photo.photo_id = v.item_id GROUP BY 1)
SELECT b.business_id, b.name, CAST(p.n AS INTEGER) AS n_photos FROM business b JOIN p ON b.business_id = p.business_id
"""


def search_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """The full document table (with vectors), computed without writing it."""
    return D.search_documents(*_inputs(spark, root))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The full document table, written once for all jobs of an application."""
    return IX.build_table(search_index_documents(spark, root), IX.default_table(spark, root))


def build_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored document table, or find it built, and return its documents."""
    return stored_documents(spark, root).select(D.DOCUMENT_COLUMNS)


BUILD_SEARCH_INDEX_SQL = """
WITH pt AS (""" + PROFILE_TEXT_SQL + """),
cp AS (""" + COLLECT_PHOTOS_SQL + """),
vs AS (SELECT DISTINCT kind, item_id, slot FROM vector_store),
tv AS (SELECT item_id AS business_id, count(*) AS n FROM vs WHERE kind = 'profile' GROUP BY 1),
pc AS (SELECT business_id, max(CASE WHEN caption IS NULL THEN 1 ELSE 0 END) AS nc FROM photo GROUP BY 1)
SELECT b.business_id, b.name, b.address, b.categories AS cuisine, b.stars AS rating,
       coalesce(b.attributes['RestaurantsPriceRange2'], '') AS price_range, pt.profile_text_list,
       cp.photo_ids, cp.captions, CAST(coalesce(tv.n, 0) AS INTEGER) AS n_text_vectors,
       CAST(len(cp.photo_ids) AS INTEGER) AS n_photo_vectors
FROM business b JOIN cp ON cp.business_id = b.business_id JOIN pc ON pc.business_id = b.business_id
     LEFT JOIN pt ON pt.business_id = b.business_id LEFT JOIN tv ON tv.business_id = b.business_id
WHERE b.name IS NOT NULL AND b.address IS NOT NULL AND b.categories IS NOT NULL AND b.stars IS NOT NULL
  AND pc.nc = 0
"""


def _docs(spark: SparkSession, root: str) -> DataFrame:
    """Facets and searchable vectors of every document, computed once and stored."""
    return storage.checkpoint_table(S.pack_documents(*D.document_vectors(*_inputs(spark, root))))


def _queries(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_table(spark, root, "search_query")


def search_same_modal(spark: SparkSession, root: str) -> DataFrame:
    return S.search(S.prepare_queries(_queries(spark, root), mode="same", facets=False), _docs(spark, root), k=10)


def search_cross_modal(spark: SparkSession, root: str) -> DataFrame:
    return S.search(S.prepare_queries(_queries(spark, root), mode="cross", facets=False), _docs(spark, root), k=10)


def search_filtered(spark: SparkSession, root: str) -> DataFrame:
    return S.search(S.prepare_queries(_queries(spark, root), mode="same", facets=True), _docs(spark, root), k=10)


def search_batch(spark: SparkSession, root: str) -> DataFrame:
    return S.search(S.prepare_queries(_queries(spark, root), mode=None, facets=True), _docs(spark, root), k=10)


def route_query(spark: SparkSession, root: str) -> DataFrame:
    q = _queries(spark, root)
    files = TB.read_table(spark, root, "photo_file").select(F.col("path").alias("query")).distinct()
    found = q.join(files.withColumn("_found", F.lit(True)), "query", "left")
    image = is_image_query(F.col("query"))
    return found.select(
        "query_id",
        F.when(image, "image").otherwise("text").alias("route"),
        F.when(image & F.col("_found").isNull(), "missing_image").alias("error"),
    )


ROUTE_QUERY_SQL = """
SELECT q.query_id,
       CASE WHEN regexp_matches(lower(q.query), '\\.(png|jpg|jpeg|gif|bmp)$') THEN 'image' ELSE 'text' END AS route,
       CASE WHEN regexp_matches(lower(q.query), '\\.(png|jpg|jpeg|gif|bmp)$')
             AND NOT EXISTS (SELECT 1 FROM photo_file f WHERE f.path = q.query) THEN 'missing_image' END AS error
FROM search_query q
"""


def _tokens_by_id(rows: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """Each ``key`` once for every token of its ``text``, with all its tokens as ``out``."""
    tokens = rows.select(key, F.explode(alnum_tokens(F.col(text))).alias("token"))
    return tokens.groupBy(key).agg(F.collect_set("token").alias(out)).withColumn("token", F.explode(out))


def filter_cuisine_match(spark: SparkSession, root: str) -> DataFrame:
    """Query-business pairs that share a cuisine token.

    A pair that shares several tokens is kept where it meets on the smallest of them, so
    pairs are never shuffled to find the repeated ones.
    """
    q = _tokens_by_id(_queries(spark, root).filter(F.col("cuisine") != "None"), "query_id", "cuisine", "asked")
    b = _tokens_by_id(TB.businesses(spark, root), "business_id", "categories", "served")
    pairs = q.join(b, "token", "inner")
    return pairs.filter(F.col("token") == F.array_min(F.array_intersect("asked", "served"))).select("query_id", "business_id")


FILTER_CUISINE_MATCH_SQL = """
WITH q AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(cuisine), '[[:alnum:]]+')) AS t
           FROM search_query WHERE cuisine <> 'None'),
b AS (SELECT DISTINCT business_id, unnest(regexp_extract_all(lower(categories), '[[:alnum:]]+')) AS t
      FROM business WHERE categories IS NOT NULL)
SELECT DISTINCT q.query_id, b.business_id FROM q JOIN b ON q.t = b.t
"""


def filter_price_rating(spark: SparkSession, root: str, pairs_per_task: int = 10_000_000) -> DataFrame:
    """Query-business pairs passing price and minimum-rating facets, as an equi-join.

    Queries and businesses meet on a price (``*``: no filter) and a whole star (-1: no
    filter): a query asks for the whole stars of its rating, and a business stands under
    every whole star up to its own. The exact rating then decides, whatever its steps.

    Businesses are dealt to tasks by the number of possible pairs, and each meets all its
    queries in a row. So files name it once for all of them, and stay small for very many pairs.
    """
    most = 6
    star = lambda rating: F.greatest(F.lit(0), F.least(F.lit(most), F.floor(F.nanvl(rating, F.lit(float(most)))))).cast("int")
    queries, businesses = _queries(spark, root), TB.businesses(spark, root)
    tasks = max(1, -(-queries.count() * businesses.count() // pairs_per_task))
    q = queries.filter(F.col("rating").isNotNull()).select(
        "query_id", "rating",
        F.when(F.col("price_range") == "None", F.lit("*")).otherwise(F.col("price_range")).alias("price_key"),
        F.when(F.col("rating") == -1, F.lit(-1)).otherwise(star(F.col("rating"))).alias("star"),
    )
    up_to = F.when(F.col("stars").isNotNull(), F.sequence(F.lit(0), star(F.col("stars"))))
    b = businesses.select(
        "business_id", "stars", A.attribute("attributes", A.PRICE_ATTRIBUTE).alias("price"),
    ).repartition(tasks, "business_id").select(
        "business_id", "stars", "price",
        F.explode(F.concat(F.array(F.lit(-1)), F.coalesce(up_to, F.array().cast("array<int>")))).alias("star"),
    ).select("business_id", "stars", "star", F.explode(F.array(F.lit("*"), F.col("price"))).alias("price_key"))
    return (
        b.join(broadcast_if_small(q), ["price_key", "star"])
        .filter((F.col("star") == -1) | (F.col("stars") >= F.col("rating")))
        .select("query_id", "business_id")
    )


FILTER_PRICE_RATING_SQL = """
SELECT q.query_id, b.business_id FROM search_query q, business b
WHERE (q.price_range = 'None' OR q.price_range = b.attributes['RestaurantsPriceRange2'])
  AND (q.rating = -1 OR b.stars >= q.rating)
"""

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _pair_block(key, vdf: pd.DataFrame, qdf: pd.DataFrame) -> pd.DataFrame:
    if vdf.empty or qdf.empty:
        return pd.DataFrame(columns=_PAIR_SCHEMA.fieldNames(), dtype=object)
    Vm = S._unit_rows(np.stack(vdf["vector"].to_numpy()).astype(np.float64))
    Qm = S._unit_rows(np.stack(qdf["qvec"].to_numpy()).astype(np.float64))
    sc = Qm @ Vm.T + 1.0
    nq, nv = sc.shape
    return pd.DataFrame(
        {
            "query_id": np.repeat(qdf["query_id"].to_numpy(), nv),
            "item_id": np.tile(vdf["item_id"].to_numpy(), nq),
            "slot": np.tile(vdf["slot"].to_numpy(), nq),
            "score": sc.ravel(),
        }
    )


def cosine_score(
    spark: SparkSession, root: str, vectors_per_block: int = 2_000, queries_per_block: int = 1_000
) -> DataFrame:
    """Cosine + 1 of every query vector against every stored profile vector.

    The result is the full query x vector grid by definition. Both sides are cut into
    blocks and each pair of blocks is one matrix product, so a task holds two million
    scores at a time however many queries and vectors there are.
    """
    q = _queries(spark, root).filter(F.col("vector").isNotNull()).select(
        F.col("query_id").cast("long"), F.col("vector").alias("qvec")
    )
    v = TB.vectors(spark, root).filter(F.col("kind") == "profile").select("item_id", "slot", "vector")
    v_blocks, q_blocks = (max(1, -(-df.count() // rows)) for df, rows in ((v, vectors_per_block), (q, queries_per_block)))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    v = v.withColumn("v_blk", F.pmod(F.xxhash64("item_id", "slot"), F.lit(v_blocks))).withColumn("q_blk", every(q_blocks))
    q = q.withColumn("q_blk", F.pmod(F.xxhash64("query_id"), F.lit(q_blocks))).withColumn("v_blk", every(v_blocks))
    return v.groupBy("v_blk", "q_blk").cogroup(q.groupBy("v_blk", "q_blk")).applyInPandas(_pair_block, schema=_PAIR_SCHEMA)


COSINE_SCORE_SQL = """
WITH v AS (SELECT DISTINCT item_id, slot, vector FROM vector_store WHERE kind = 'profile')
SELECT q.query_id, v.item_id, v.slot,
       list_dot_product(CAST(q.vector AS DOUBLE[]), CAST(v.vector AS DOUBLE[]))
       / (sqrt(list_dot_product(CAST(q.vector AS DOUBLE[]), CAST(q.vector AS DOUBLE[])))
          * sqrt(list_dot_product(CAST(v.vector AS DOUBLE[]), CAST(v.vector AS DOUBLE[])))) + 1 AS score
FROM search_query q, v WHERE q.vector IS NOT NULL
"""


def l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    v = TB.vectors(spark, root).withColumn("_n", V.norm(F.col("vector")))
    unit = F.transform(V.as_double(F.col("vector")), lambda x: F.try_divide(x, F.when(F.col("_n") != 0, F.col("_n"))))
    return v.select("kind", "item_id", "slot", unit.alias("unit"))


L2_NORMALIZE_SQL = """
WITH v AS (SELECT DISTINCT kind, item_id, slot, CAST(vector AS DOUBLE[]) AS x FROM vector_store),
n AS (SELECT *, sqrt(list_sum(list_transform(x, lambda e: e * e))) AS nrm FROM v)
SELECT kind, item_id, slot,
       list_transform(x, lambda e: CASE WHEN nrm = 0 THEN NULL ELSE e / nrm END) AS unit
FROM n
"""


def _search_modes(documents: DataFrame, runs: list[tuple[str, DataFrame]], k: int) -> DataFrame:
    """Hits of several named sets of prepared queries over the same documents, in one search."""
    requests = reduce(DataFrame.unionByName, [q.withColumn("mode", F.lit(mode)) for mode, q in runs])
    hits = S.search(requests, documents, k=k, keys=("mode", "query_id"))
    return hits.join(documents.select("business_id", "categories", "rating", "price_range"), "business_id")


def shannon_diversity(spark: SparkSession, root: str) -> DataFrame:
    q = _queries(spark, root)
    runs = [(mode, S.prepare_queries(q, mode=mode, facets=True)) for mode in ("same", "cross")]
    div = S.diversity(_search_modes(_docs(spark, root), runs, k=10), "categories", "mode")
    modes = spark.createDataFrame([("same",), ("cross",)], "mode string")
    return modes.join(div, "mode", "left").select(
        "mode", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("diversity", F.lit(0.0)).alias("diversity"),
    )


MODE_MEASURES = ["mean_hits", "mean_hits_capped", "diversity", "mean_top_score"]


def compare_search_modes(spark: SparkSession, root: str, k: int = 10, shown: int = 5) -> DataFrame:
    """Six search modes side by side over the request table, in one table of three parts.

    Text requests run four modes (same or cross, with or without facets); image
    requests run two (same and cross, facets off, as images carry no facets).

    - ``mode``: queries, hits, mean hits per query over all queries, mean hits counting
      at most five per query over queries with hits, category diversity and mean top score;
    - ``pair``: each of these measures in ``mode`` minus its value in ``other_mode``, for
      every two modes of the same request kind;
    - ``hit``: the first ``shown`` documents of every query in every mode.

    Columns that a part does not have are NULL.
    """
    q = _queries(spark, root).filter(F.col("vector").isNotNull())
    kinds = {"text": q.filter(~is_image_query(F.col("query"))), "image": q.filter(is_image_query(F.col("query")))}
    settings = [("text", "same", False), ("text", "cross", False), ("text", "same", True), ("text", "cross", True),
                ("image", "same", False), ("image", "cross", False)]
    runs = [(f"{kind}_{mode}{'_facets' if facets else ''}", S.prepare_queries(kinds[kind], mode=mode, facets=facets))
            for kind, mode, facets in settings]
    hits = storage.checkpoint_table(_search_modes(_docs(spark, root), runs, k))
    modes = storage.checkpoint_table(_mode_measures(hits, [mode for mode, _ in runs], q))

    first, second = modes.alias("a"), modes.alias("b")
    pairs = first.join(second, (F.col("a.kind") == F.col("b.kind")) & (F.col("a.mode") != F.col("b.mode"))).select(
        F.lit("pair").alias("part"), "a.mode", "a.kind", F.col("b.mode").alias("other_mode"),
        *[(F.col(f"a.{c}") - F.col(f"b.{c}")).alias(c) for c in MODE_MEASURES],
    )
    names = TB.businesses(spark, root).select("business_id", "name")
    top = hits.filter(F.col("rank") <= shown).join(names, "business_id").select(
        F.lit("hit").alias("part"), "mode", F.split_part("mode", F.lit("_"), F.lit(1)).alias("kind"), "query_id", "rank",
        "business_id", "name", "categories", "rating", "price_range", "score",
    )
    parts = [modes.withColumn("part", F.lit("mode")), pairs, top]
    columns = ["part", "mode", "kind", "other_mode", "queries", "hits", *MODE_MEASURES, "query_id", "rank", "business_id",
               "name", "categories", "rating", "price_range", "score"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(columns)


def _mode_measures(hits: DataFrame, modes: list[str], queries: DataFrame) -> DataFrame:
    """Hit counts, diversity and top scores of every mode, with 0 hits where it found nothing."""
    kind = F.when(is_image_query(F.col("query")), "image").otherwise("text")
    asked = queries.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("queries"))
    per_query = hits.groupBy("mode", "query_id").agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("top"))
    summary = per_query.groupBy("mode").agg(
        F.sum("n").alias("hits"), F.avg(F.least(F.col("n"), F.lit(5))).alias("mean_hits_capped"),
        F.avg("top").alias("mean_top_score"),
    )
    names = queries.sparkSession.createDataFrame([(m, m.split("_")[0]) for m in modes], "mode string, kind string")
    return (
        names.join(asked, "kind", "left").join(summary, "mode", "left")
        .join(S.diversity(hits, "categories", "mode").drop("hits"), "mode", "left")
        .select(
            "mode", "kind", F.coalesce("queries", F.lit(0)).cast("long").alias("queries"),
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
            F.try_divide(F.coalesce("hits", F.lit(0)), F.col("queries")).alias("mean_hits"), "mean_hits_capped",
            F.coalesce("diversity", F.lit(0.0)).alias("diversity"), "mean_top_score",
        )
    )


def recent_reviews(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    r = TB.reviews(spark, root).filter(F.col("date").isNotNull()).select("review_id", "business_id", "text", "date")
    top = top_k_per_group(r, ["business_id"], [F.col("date").desc(), F.col("review_id").asc()], n)
    grouped = top.groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_r")
    )
    return grouped.select(
        "business_id",
        F.size("_r").cast("int").alias("n"),
        F.array_join(F.transform("_r", lambda x: F.concat(F.lit('"'), x["text"], F.lit('"'))), " ").alias("recent"),
    )


RECENT_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, text, date FROM review WHERE date IS NOT NULL),
t AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY date DESC, review_id) AS rn FROM r)
SELECT business_id, CAST(count(*) AS INTEGER) AS n,
       string_agg('"' || text || '"', ' ' ORDER BY rn) AS recent
FROM t WHERE rn <= 3 GROUP BY business_id
"""


def limit_rows(spark: SparkSession, root: str, photos: int = 2000, businesses: int = 1999) -> DataFrame:
    p = TB.read_table(spark, root, "photo").select(F.col("photo_id").alias("id")).orderBy("id").limit(photos)
    b = TB.businesses(spark, root).select(F.col("business_id").alias("id")).orderBy("id").limit(businesses)
    return p.select(F.lit("photo").alias("kind"), "id").unionByName(b.select(F.lit("business").alias("kind"), "id"))


LIMIT_ROWS_SQL = """
(SELECT 'photo' AS kind, photo_id AS id FROM photo ORDER BY photo_id LIMIT 2000)
UNION ALL
(SELECT 'business' AS kind, business_id AS id FROM business ORDER BY business_id LIMIT 1999)
"""


def index_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Create, build, clear, build again and drop a stored search table under a new name.

    One row per step with the state right after it: whether the table is found, and its
    number of documents (NULL once dropped). Each build reads the input tables anew.
    """
    name = f"search_documents_{uuid.uuid4().hex}"
    build = lambda: IX.build_table(search_index_documents(spark, root), name)
    steps = [
        ("create", lambda: IX.create_table(spark, name, search_index_documents(spark, root).schema)), ("build", build),
        ("clear", lambda: IX.clear_table(spark, name)), ("build", build), ("drop", lambda: IX.drop_table(spark, name)),
    ]
    states = []
    for number, (action, act) in enumerate(steps, 1):
        act()
        found = spark.catalog.tableExists(name)
        states.append((number, action, found, spark.table(name).count() if found else None))
    return spark.createDataFrame(states, "step int, action string, table_exists boolean, documents long")


INDEX_LIFECYCLE_SQL = """
WITH d AS (SELECT count(*) AS n FROM (""" + BUILD_SEARCH_INDEX_SQL + """))
SELECT 1 AS step, 'create' AS action, true AS table_exists, 0 AS documents
UNION ALL SELECT 2, 'build', true, n FROM d
UNION ALL SELECT 3, 'clear', true, 0
UNION ALL SELECT 4, 'build', true, n FROM d
UNION ALL SELECT 5, 'drop', false, NULL
"""


def index_stats(spark: SparkSession, root: str) -> DataFrame:
    return IX.index_stats(stored_documents(spark, root))


# The document count and mean rating of the stored table; its field count and size
# depend on the storage layout and are not stated.
INDEX_STATS_SQL = """
WITH v AS (SELECT DISTINCT item_id FROM vector_store WHERE kind = 'photo' AND slot = 0),
e AS (SELECT DISTINCT p.business_id FROM photo p JOIN v ON p.photo_id = v.item_id),
pc AS (SELECT business_id, max(CASE WHEN caption IS NULL THEN 1 ELSE 0 END) AS nc FROM photo GROUP BY 1),
d AS (SELECT b.stars AS rating
      FROM business b JOIN e ON e.business_id = b.business_id JOIN pc ON pc.business_id = b.business_id
      WHERE b.name IS NOT NULL AND b.address IS NOT NULL AND b.categories IS NOT NULL
        AND b.stars IS NOT NULL AND pc.nc = 0)
SELECT count(*) AS doc_count, avg(rating) AS mean_rating FROM d
"""


def index_facets(spark: SparkSession, root: str) -> DataFrame:
    return IX.index_facets(search_index_documents(spark, root))


# Documents are the accepted businesses (no NULL name, address, categories or stars,
# no photo with a NULL caption) that have at least one photo with a stored vector.
INDEX_FACETS_SQL = """
WITH v AS (SELECT DISTINCT item_id FROM vector_store WHERE kind = 'photo' AND slot = 0),
e AS (SELECT DISTINCT p.business_id FROM photo p JOIN v ON p.photo_id = v.item_id),
pc AS (SELECT business_id, max(CASE WHEN caption IS NULL THEN 1 ELSE 0 END) AS nc FROM photo GROUP BY 1),
d AS (SELECT b.categories AS cuisine, coalesce(b.attributes['RestaurantsPriceRange2'], '') AS price_range
      FROM business b JOIN e ON e.business_id = b.business_id JOIN pc ON pc.business_id = b.business_id
      WHERE b.name IS NOT NULL AND b.address IS NOT NULL AND b.categories IS NOT NULL
        AND b.stars IS NOT NULL AND pc.nc = 0),
u AS (SELECT 'price' AS facet, price_range AS value, count(*) AS count FROM d GROUP BY 2
      UNION ALL SELECT 'category', cuisine, count(*) FROM d GROUP BY 2),
r AS (SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY count DESC, value ASC) AS INTEGER) AS rank,
             value, count FROM u)
SELECT facet, rank, value, count FROM r WHERE facet = 'price' OR rank <= 10
"""


def lookup_by_id(spark: SparkSession, root: str, business_id: str | None = None) -> DataFrame:
    """One document by id; without an id, the document with the smallest id (found in
    the same plan: a join with the one-row minimum, no round trip through the driver)."""
    docs = search_index_documents(spark, root)
    if business_id is None:
        smallest = docs.agg(F.min("business_id").alias("business_id"))
        return docs.join(smallest, "business_id", "inner").select("business_id", "name", "rating")
    return IX.lookup(docs, business_id).select("business_id", "name", "rating")


# Without an id the job looks up the smallest document id; the documents are stated
# as in INDEX_FACETS_SQL.
LOOKUP_BY_ID_SQL = """
WITH v AS (SELECT DISTINCT item_id FROM vector_store WHERE kind = 'photo' AND slot = 0),
e AS (SELECT DISTINCT p.business_id FROM photo p JOIN v ON p.photo_id = v.item_id),
pc AS (SELECT business_id, max(CASE WHEN caption IS NULL THEN 1 ELSE 0 END) AS nc FROM photo GROUP BY 1),
d AS (SELECT b.business_id, b.name, b.stars AS rating
      FROM business b JOIN e ON e.business_id = b.business_id JOIN pc ON pc.business_id = b.business_id
      WHERE b.name IS NOT NULL AND b.address IS NOT NULL AND b.categories IS NOT NULL
        AND b.stars IS NOT NULL AND pc.nc = 0)
SELECT business_id, name, rating FROM d WHERE business_id = (SELECT min(business_id) FROM d)
"""


def _search_sql(mode: str | None, facets: bool) -> str:
    """SQL stating the ranked search result by brute force (every query x vector)."""
    if mode == "cross":
        elig = "(v.modality = 'text' AND v.pos <= 10) OR (v.modality = 'photo' AND v.pos <= 50)"
    elif mode == "same":
        elig = ("(NOT q.is_image AND v.modality = 'text' AND v.pos <= 10) OR "
                "(q.is_image AND v.modality = 'photo' AND v.pos <= 10)")
    else:
        elig = ("(q.cross AND ((v.modality = 'text' AND v.pos <= 10) OR (v.modality = 'photo' AND v.pos <= 50))) OR "
                "(NOT q.cross AND ((NOT q.is_image AND v.modality = 'text' AND v.pos <= 10) OR "
                "(q.is_image AND v.modality = 'photo' AND v.pos <= 10)))")
    facet = "TRUE"
    if facets:
        facet = """(q.cuisine = 'None' OR len(list_intersect(
                      regexp_extract_all(lower(q.cuisine), '[[:alnum:]]+'),
                      regexp_extract_all(lower(m.categories), '[[:alnum:]]+'))) > 0)
                AND (q.price_range = 'None' OR q.price_range = m.price_range)
                AND (q.rating = -1 OR m.rating >= q.rating)"""
    return f"""
WITH vs AS (SELECT DISTINCT kind, item_id, slot, vector FROM vector_store),
pc AS (SELECT business_id, max(CASE WHEN caption IS NULL THEN 1 ELSE 0 END) nc FROM photo GROUP BY 1),
ok AS (SELECT b.business_id FROM business b JOIN pc ON b.business_id = pc.business_id
       WHERE b.name IS NOT NULL AND b.address IS NOT NULL AND b.categories IS NOT NULL
         AND b.stars IS NOT NULL AND pc.nc = 0),
ph AS (SELECT p.business_id, p.photo_id, p.ord, vs.vector FROM photo p
       JOIN vs ON vs.kind = 'photo' AND vs.slot = 0 AND vs.item_id = p.photo_id
       WHERE p.business_id IN (SELECT business_id FROM ok)),
docs AS (SELECT DISTINCT business_id FROM ph),
v AS (SELECT business_id, 'photo' AS modality,
             row_number() OVER (PARTITION BY business_id ORDER BY ord, photo_id) AS pos, vector FROM ph
      UNION ALL
      SELECT item_id, 'text', row_number() OVER (PARTITION BY item_id ORDER BY slot), vector FROM vs
      WHERE kind = 'profile' AND item_id IN (SELECT business_id FROM docs)),
m AS (SELECT business_id, categories, coalesce(attributes['RestaurantsPriceRange2'], '') AS price_range,
             stars AS rating FROM business WHERE business_id IN (SELECT business_id FROM docs)),
q AS (SELECT *, regexp_matches(lower(query), '\\.(png|jpg|jpeg|gif|bmp)$') AS is_image,
             coalesce(cross_modal, false) AS cross FROM search_query WHERE vector IS NOT NULL),
s AS (SELECT q.query_id, v.business_id,
             max(list_dot_product(CAST(q.vector AS DOUBLE[]), CAST(v.vector AS DOUBLE[]))
                 / (sqrt(list_dot_product(CAST(q.vector AS DOUBLE[]), CAST(q.vector AS DOUBLE[])))
                    * sqrt(list_dot_product(CAST(v.vector AS DOUBLE[]), CAST(v.vector AS DOUBLE[])))) + 1) AS score
      FROM q JOIN v ON ({elig}) JOIN m ON m.business_id = v.business_id
      WHERE {facet}
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, business_id) AS rank
      FROM s WHERE score > 0)
SELECT query_id, CAST(rank AS INTEGER) AS rank, business_id, score FROM r WHERE rank <= 10
"""


SEARCH_SAME_MODAL_SQL = _search_sql("same", False)
SEARCH_CROSS_MODAL_SQL = _search_sql("cross", False)
SEARCH_FILTERED_SQL = _search_sql("same", True)
SEARCH_BATCH_SQL = _search_sql(None, True)

# Category diversity of the faceted top-ten hits of every query, run once in each mode.
SHANNON_DIVERSITY_SQL = f"""
WITH h AS (SELECT 'same' AS mode, business_id FROM ({_search_sql("same", True)})
           UNION ALL SELECT 'cross', business_id FROM ({_search_sql("cross", True)})),
c AS (SELECT h.mode, b.categories, count(*) AS n FROM h JOIN business b ON b.business_id = h.business_id GROUP BY 1, 2),
p AS (SELECT mode, n, n / sum(n) OVER (PARTITION BY mode) AS share, sum(n) OVER (PARTITION BY mode) AS total FROM c),
d AS (SELECT mode, max(total) AS hits, -sum(share * ln(share)) AS diversity FROM p GROUP BY mode),
modes AS (SELECT 'same' AS mode UNION ALL SELECT 'cross')
SELECT modes.mode, CAST(coalesce(d.hits, 0) AS BIGINT) AS hits, coalesce(d.diversity, 0) AS diversity
FROM modes LEFT JOIN d ON d.mode = modes.mode
"""
