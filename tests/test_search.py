"""Search semantics: slot limits, facets before top-k, ties and token matches."""

from pyspark.sql import functions as F
from dinerlens.plans import search_jobs


def _queries(spark, rows):
    df = spark.createDataFrame(rows, "query_id bigint, query string, cross_modal boolean, cuisine string, "
                                     "price_range string, rating double, vector array<float>")
    return df


def test_profile_sentences(spark):
    from dinerlens.operators.documents import profile_sentences

    b = spark.createDataFrame([("x", "Luna", "1 Main St", "Pizza, Italian", 4.0, {"RestaurantsPriceRange2": "2"})],
                              "business_id string, name string, address string, categories string, stars double, "
                              "attributes map<string,string>")
    assert profile_sentences(b).first().profile_text_list == [
        "Luna is a moderately priced Pizza and  Italian restaurant located at 1 Main St.",
        "With a rating of 4.0 stars, it's very well-reviewed by customers. ",
    ]


def test_second_build_stores_no_document_twice(spark, sf0001):
    import uuid

    from dinerlens.operators import index as IX
    from dinerlens.plans import search_jobs

    docs, name = search_jobs.search_index_documents(spark, sf0001), f"documents_{uuid.uuid4().hex}"
    # As left by a build that stopped before its write ended.
    IX.create_table(spark, name, docs.schema)
    for _ in range(2):
        stored = IX.build_table(docs, name)
        assert stored.count() == stored.select("business_id").distinct().count() == docs.count() > 0


def test_modes_are_compared_over_the_same_documents(spark, sf0001):
    from dinerlens.plans import search_jobs

    rows = search_jobs.compare_search_modes(spark, sf0001, k=10, shown=3).collect()
    modes = {r["mode"]: r for r in rows if r.part == "mode"}
    assert len(modes) == 6
    pairs = [r for r in rows if r.part == "pair"]
    assert len(pairs) == 4 * 3 + 2
    for r in pairs:
        assert abs(r.diversity - (modes[r["mode"]].diversity - modes[r.other_mode].diversity)) < 1e-9
    plain = {(r.query_id, r["rank"], r.business_id) for r in search_jobs.search_cross_modal(spark, sf0001).collect()}
    shown = {(r.query_id, r["rank"], r.business_id) for r in rows if r.part == "hit" and r["mode"] in ("text_cross", "image_cross")}
    assert shown == {hit for hit in plain if hit[1] <= 3}


def test_cosine_grid_is_whole_for_any_block_size(spark, sf0001):
    from dinerlens.plans import search_jobs

    rows = lambda **sizes: {(r.query_id, r.item_id, r.slot, round(r.score, 9)) for r in
                            search_jobs.cosine_score(spark, sf0001, **sizes).collect()}
    assert rows() == rows(vectors_per_block=7, queries_per_block=1) != set()


def test_cuisine_pairs_are_not_shuffled_to_drop_repeats(spark, tmp_path):
    spark.createDataFrame([(1, "Latin American"), (2, "None"), (3, "thai"), (1, "Latin American")], "query_id long, cuisine string").write.parquet(
        f"{tmp_path}/search_query.parquet")
    places = [("a", "American (New), Latin American"), ("b", "Americana, Thai"), ("c", None), ("a", "American (New), Latin American")]
    spark.createDataFrame(places, "business_id string, categories string").write.parquet(f"{tmp_path}/business.parquet")
    pairs = search_jobs.filter_cuisine_match(spark, str(tmp_path))
    assert sorted(map(tuple, pairs.collect())) == [(1, "a"), (3, "b")]
    # Nothing is grouped or dealt out again once the pairs are made.
    above_join = pairs._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "Aggregate" not in above_join


def test_each_business_meets_all_its_queries_in_a_row(spark, tmp_path):
    asked = [(i, ("None", "1", "2")[i % 3], (-1.0, 2.5, 4.0)[i % 2 + i % 4 // 3]) for i in range(30)]
    places = [(f"b{i}", float(i % 5 + 1), {"RestaurantsPriceRange2": str(i % 3)}) for i in range(40)]
    spark.createDataFrame(asked, "query_id long, price_range string, rating double").write.parquet(f"{tmp_path}/search_query.parquet")
    spark.createDataFrame(places, "business_id string, stars double, attributes map<string, string>").write.parquet(
        f"{tmp_path}/business.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = [tuple(r) for r in search_jobs.filter_price_rating(spark, str(tmp_path), pairs_per_task=300).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(found) == sorted((q, b) for q, price, rating in asked for b, stars, has in places
                                   if price in ("None", *has.values()) and (rating == -1 or stars >= rating))
    names = [b for _, b in found]
    assert 1 + sum(a != b for a, b in zip(names, names[1:])) == len(set(names))
