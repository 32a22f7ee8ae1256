"""Edge cases of the review labelling, attribute parsing and income joins."""

import pytest
from pyspark.sql import functions as F

from dinerlens.functions import attributes as A
from dinerlens.functions.text import normalize_zip
from dinerlens.operators import reviews as R


def _reviews(spark, votes, business="b1", users=True):
    rows = [(f"r{i:03d}", business, f"u{i}" if users else None, v) for i, v in enumerate(votes)]
    return spark.createDataFrame(rows, "review_id string, business_id string, user_id string, useful bigint")


def _labels(df):
    out = R.usefulness_label(df).select("useful", "p40", "p60", "useful_category").collect()
    return sorted((r.useful, r.useful_category) for r in out), {(round(r.p40, 6), round(r.p60, 6)) for r in out}


def test_votes_one_to_ten(spark):
    labels, cuts = _labels(_reviews(spark, list(range(1, 11))))
    assert cuts == {(4.6, 6.4)}
    assert [v for v, c in labels if c == "less useful"] == [1, 2, 3, 4]
    assert [v for v, c in labels if c == "more useful"] == [7, 8, 9, 10]


def test_small_or_flat_groups_give_nothing(spark):
    assert _labels(_reviews(spark, list(range(1, 10))))[0] == []
    assert _labels(_reviews(spark, [3] * 10))[0] == []


def test_zero_votes_count_for_size_not_cuts(spark):
    labels, cuts = _labels(_reviews(spark, [0] * 8 + [1, 5]))
    assert cuts == {(2.6, 3.4)}
    assert labels == [(1, "less useful"), (5, "more useful")]


def test_exact_cut_values_are_dropped(spark):
    labels, cuts = _labels(_reviews(spark, [0] * 4 + [1, 2, 3, 4, 5, 6]))
    assert cuts == {(3.0, 4.0)}
    assert 3 not in [v for v, _ in labels] and 4 not in [v for v, _ in labels]


def test_null_users_do_not_count_towards_group_size(spark):
    assert _labels(_reviews(spark, list(range(1, 11)), users=False))[0] == []


def test_hot_group_survives_repartition(spark):
    df = _reviews(spark, [i % 17 for i in range(2000)]).repartition(16)
    a = sorted(r.review_id for r in R.usefulness_label(df).collect())
    b = sorted(r.review_id for r in R.usefulness_label(df.coalesce(1)).collect())
    assert a == b and a


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("{'garage': False, 'lot': True, 'valet': None}", {"lot": 1}),
        ("None", {}),
        ("{}", {}),
        ("{broken", {}),
        (None, {}),
        ("u{'street': True}", {"street": 1}),
        ("\"{'valet': True}\"", {"valet": 1}),
        ("{'lot': True, 'lot': False}", {}),
    ],
)
def test_parking_flags(spark, raw, expected):
    df = spark.createDataFrame([("b1", {"BusinessParking": raw} if raw is not None else None)],
                               "business_id string, attributes map<string,string>")
    row = R.expand_flags(df).first().asDict()
    for k in A.PARKING_KEYS:
        assert row[f"parking_{k}"] == expected.get(k, 0), k


def test_dict_literal_values_as_text(spark):
    df = spark.createDataFrame([("{'a': True, 'b': None, 'c': 2.0, 'd': 'x y'}",)], "s string")
    parsed = df.select(A.parse_dict_literal(F.col("s")).alias("m")).first().m
    assert parsed == {"a": "True", "b": "None", "c": "2.0", "d": "x y"}


def test_zip_padding(spark):
    df = spark.createDataFrame([("501",), ("",), ("T5J 1B9",), ("123456",)], "z string")
    assert [r[0] for r in df.select(normalize_zip(F.col("z"))).collect()] == ["00501", "00000", "T5J 1B9", "123456"]


def test_first_usable_income_row_wins(spark):
    income = spark.createDataFrame(
        [(1, "00501", 2021, None, 5.0), (2, "501", 2021, 10.0, 20.0), (3, "00501", 2021, 30.0, 40.0),
         (4, "00501", 2020, 1.0, 1.0)],
        "ord bigint, zip string, year int, families_median_income double, families_mean_income double",
    )
    row = R.first_income_per_zip(income).first()
    assert (row.zip_code, row.families_median_income, row.families_mean_income) == ("00501", 10.0, 20.0)


@pytest.mark.parametrize(
    "raw,price", [("2", "cheap"), ("2.0", "cheap"), ("4", "expensive"), ("5", None), ("None", None), (None, None)]
)
def test_price_bucket(spark, raw, price):
    df = spark.createDataFrame([(raw,)], "r string")
    assert df.select(A.price_bucket(F.col("r"))).first()[0] == price


@pytest.mark.parametrize(
    "raw,attire",
    [("u'casual'", "casual"), ("'dressy'", "formal"), ("None", None), ("'None'", None), (None, None),
     ("u'Casual'", "casual")],
)
def test_attire_bucket(spark, raw, attire):
    df = spark.createDataFrame([(raw,)], "r string")
    assert df.select(A.attire_bucket(F.col("r"))).first()[0] == attire


def test_flagship_has_no_missing_model_numbers(spark, sf0001):
    from dinerlens.plans import review_jobs

    df = review_jobs.review_dataset(spark, sf0001)
    assert df.count() > 0
    bad = df.filter(" OR ".join(f"{c} IS NULL" for c in R.MODEL_NUMERIC_COLUMNS)).count()
    assert bad == 0
    assert set(r[0] for r in df.select("useful_category").distinct().collect()) <= {"less useful", "more useful"}
