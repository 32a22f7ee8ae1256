"""Exact sample sizes, skew-safe ranks, and metric values against worked examples."""

import math

from pyspark.sql import functions as F

from dinerlens.operators import metrics as M
from dinerlens.operators import sampling as SM
from dinerlens.operators.ranking import group_rank


def _labelled(spark, sizes):
    rows = [(f"{lab}-{i}", lab) for lab, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "id string, label string")


def test_group_rank_matches_row_number(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("id"),
                                  F.when(F.col("id") % 10 < 8, "hot").otherwise("cold").alias("g"),
                                  (F.col("id") * 7919 % 1000).alias("v"))
    got = {r.id: r.rank for r in group_rank(df, ["g"], ["v", "id"]).collect()}
    pdf = df.toPandas().sort_values(["g", "v", "id"])
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf["id"], pdf["r"]))


def test_stratified_split_sizes(spark):
    df = _labelled(spark, {"a": 57, "b": 31, "c": 12})
    out = SM.stratified_split(df, "label", "id").groupBy("label", "split").count().collect()
    test = {r.label: r["count"] for r in out if r.split == "test"}
    assert sum(test.values()) == math.ceil(0.2 * 100)
    assert test == {"a": 12, "b": 6, "c": 2}


def test_three_way_split_sizes(spark):
    df = _labelled(spark, {"a": 70, "b": 30})
    out = {(r.label, r.split): r["count"] for r in SM.stratified_split_3way(df, "label", "id").groupBy(
        "label", "split").count().collect()}
    assert out[("a", "train")] + out[("b", "train")] == 85
    assert sum(v for (lab, s), v in out.items() if s == "val") == 10


def test_downsample_example(spark):
    df = _labelled(spark, {"a": 5, "b": 3, "c": 2})
    got = {r.label: r["count"] for r in SM.downsample_proportional(df, "label", "id", 5).groupBy("label").count().collect()}
    assert got == {"a": 2, "b": 1, "c": 1}


def test_folds_balanced_and_seeded(spark):
    df = _labelled(spark, {"a": 23, "b": 11})
    f1 = {r.id: r.fold for r in SM.stratified_folds(df, "label", "id").collect()}
    f2 = {r.id: r.fold for r in SM.stratified_folds(df.repartition(7), "label", "id").collect()}
    assert f1 == f2
    for lab in ("a", "b"):
        sizes = [sum(1 for k, v in f1.items() if k.startswith(lab) and v == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_balance_and_undersample(spark):
    df = spark.createDataFrame([(f"p{i}", t) for i, t in enumerate([0] * 9 + [1] * 3 + [2] * 4)], "id string, tier int")
    got = {r.tier: r["count"] for r in SM.balance_to_class(df, "tier", "id").groupBy("tier").count().collect()}
    assert got == {0: 4, 1: 3, 2: 4}
    under = {r.tier: r["count"] for r in SM.undersample(df, "tier", "id").groupBy("tier").count().collect()}
    assert under == {0: 3, 1: 3, 2: 3}


def _binary(spark):
    return spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")


def test_roc_auc_example(spark):
    roc = M.roc_curve(_binary(spark), "s", F.col("y") == 1)
    assert round(roc.first().auc, 6) == 0.75
    assert roc.count() == 5


def test_tune_threshold_example(spark):
    best = M.tune_threshold(_binary(spark), "s", F.col("y") == 1).first()
    assert abs(best.threshold - 5 / 49) < 1e-12 and round(best.macro_f1, 6) == 0.733333


def test_tune_threshold_empty(spark):
    empty = spark.createDataFrame([], "y int, s double")
    assert tuple(M.tune_threshold(empty, "s", F.col("y") == 1).first()) == (0.5, 0.0)


def test_classification_report_brute_force(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (2, 2)]
    rep = {r["class"]: r for r in M.classification_report(
        spark.createDataFrame(pairs, "label int, prediction int")).collect()}
    tp1, fp1, fn1 = 2, 2, 0
    p, r = tp1 / (tp1 + fp1), tp1 / (tp1 + fn1)
    assert round(rep["1"].f1, 9) == round(2 * p * r / (p + r), 9)
    assert rep["accuracy"].precision == 4 / 6
    assert rep["macro avg"].support == 6


def test_group_rank_after_shuffle_with_wide_rows(spark):
    """Ranks stay exact when the input comes out of a shuffle and carries wide
    columns the rank itself does not need."""
    base = spark.range(4000).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 997).alias("v"),
        F.array_repeat(F.lit(1.0), 64).alias("wide"),
    )
    shuffled = base.repartition(13, "v").join(base.select("id").repartition(5), "id")
    pdf = base.select("id", "g", "v").toPandas().sort_values(["g", "v", "id"])
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    want = dict(zip(pdf["id"], pdf["r"]))
    for _ in range(2):
        got = {r.id: r.rank for r in group_rank(shuffled, ["g"], ["v", "id"], partitions=11).select("id", "rank").collect()}
        assert got == want


def test_a_split_with_stored_labels_computes_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # One id comes twice, one row has no label and one no id.
    rows = [(f"r{i}", "a" if i % 4 else "b", i) for i in range(60)] + [("r1", "a", 7), ("none", None, 8), (None, "b", 9)]
    table = spark.createDataFrame(rows, "id string, label string, more int")
    costly = table.mapInPandas(count, table.schema)
    found = SM.stratified_split(costly, "label", "id", labels=table.select("id", "label")).collect()
    assert read.value == len(rows)
    assert sorted(found, key=repr) == sorted(SM.stratified_split(table, "label", "id").collect(), key=repr)
    ids = [row.id for row in found]
    assert ids.count("r1") == 4 and ids.count(None) == 1 and "none" not in ids
