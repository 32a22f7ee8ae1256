"""Scaling, log shift, TF-IDF, stop-word tokens, sequences and boosting arithmetic."""

from pyspark.sql import functions as F
from dinerlens.operators import features as FE


def test_log_scale_example(spark):
    df = spark.createDataFrame([(-2.0,), (0.0,), (5.0,)], "x double")
    shifts = FE.fit_log_shift(df, ["x"])
    assert shifts == {"x": 3.0}
    logged = FE.apply_log(df, shifts)
    stats = FE.fit_standard(logged, ["x"])
    got = [round(r.x, 6) for r in FE.apply_standard(logged, stats).orderBy("x").collect()]
    assert got == [-1.191558, -0.063874, 1.255432]


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [r.x for r in FE.apply_standard(df, FE.fit_standard(df, ["x"])).collect()] == [0.0, 0.0]


def test_boosting_learns_planted_signal(spark, tmp_path):
    from dinerlens.operators import boosting as B

    rows = [(float(i), float((i * 37) % 11), 1.0 if i >= 60 else 0.0) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    stumps = B.boost(spark, df, ["a", "b"], rounds=5, state_dir=str(tmp_path / "s"))
    voted = B.boosted_votes(df, stumps, ["a", "b"])
    acc = voted.select(F.avg(((F.col("total") >= 0).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc == 1.0
    resumed = B.boost(spark, df, ["a", "b"], rounds=5, state_dir=str(tmp_path / "s"))
    assert [s.alpha for s in resumed] == [s.alpha for s in stumps]


def test_category_codes_number_sorted_distinct_values(spark):
    from dinerlens.operators.features import category_codes

    values = ["b", "a", None, "b", "Z", "é", "a", "日本", None, "ab"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = {r["value"]: r["code"] for r in category_codes(df, "c").collect()}
    expected = sorted({v for v in values if v is not None}, key=lambda v: v.encode("utf-8"))
    assert got == {v: i for i, v in enumerate(expected)}
    assert category_codes(df.filter("c IS NULL"), "c").count() == 0
