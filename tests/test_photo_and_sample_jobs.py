"""Sampling, splitting and imputing jobs: sizes, membership and fills, checked on the rows themselves."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dinerlens.plans import feature_jobs, photo_jobs, review_jobs
from dinerlens.sources import tables


def test_capped_samples_take_existing_photos_and_union_keeps_copies(spark, sf001):
    labels = {r.photo_id: r.label for r in tables.read_table(spark, sf001, "photo").select("photo_id", "label").collect()}
    sizes = Counter(labels.values())
    rows = photo_jobs.union_all(spark, sf001).collect()
    by_source = defaultdict(list)
    for r in rows:
        assert labels[r.photo_id] == r.label
        by_source[r.source].append(r)
    counts = sorted((Counter(r.label for r in part) for part in by_source.values()), key=lambda c: c.total())
    assert counts == [{c: min(5, n) for c, n in sizes.items()}, {c: min(10_000, n) for c, n in sizes.items()}]
    for part in by_source.values():
        assert len({r.photo_id for r in part}) == len(part)


def test_groups_stay_in_one_split(spark, sf001):
    rows = photo_jobs.group_split(spark, sf001).collect()
    splits = defaultdict(set)
    for r in rows:
        splits[r.business_id].add(r.split)
    assert all(len(s) == 1 for s in splits.values())
    n, found = len(splits), Counter(next(iter(s)) for s in splits.values())
    train, val = int(0.9 * n + 1e-9), int(0.05 * n + 1e-9)
    assert (found["train"], found["val"], found["test"]) == (train, val, n - train - val)


def test_tenth_of_each_class_comes_from_train_rows(spark, sf001):
    split = review_jobs.stratified_split(spark, sf001)
    train = {r.review_id: r.useful_category for r in split.filter(F.col("split") == "train").collect()}
    rows = review_jobs.stratified_sample(spark, sf001).collect()
    assert len({r.review_id for r in rows}) == len(rows)
    assert all(train[r.review_id] == r.useful_category for r in rows)
    for label, size in Counter(train.values()).items():
        assert abs(sum(r.useful_category == label for r in rows) - 0.1 * size) < 1


def test_confidence_band_holds_its_bounds(spark, sf001):
    labels = {r.photo_id: r for r in photo_jobs.pseudo_label(spark, sf001).collect()}
    rows = photo_jobs.filter_confidence_band(spark, sf001).collect()
    assert len(rows) == min(5, sum(0.5 <= r.confidence <= 0.9 for r in labels.values()))
    assert all(0.5 <= r.confidence <= 0.9 for r in rows)
    assert all(labels[r.photo_id].confidence == pytest.approx(r.confidence) for r in rows)


def test_photo_dataset_is_balanced_before_joins(spark, sf001):
    rows = photo_jobs.photo_dataset(spark, sf001).select("photo_id", "price", "tier").distinct().collect()
    assert rows and all(r.tier == (r.price > 2) for r in rows)
    assert len({r.photo_id for r in rows}) == len(rows)


def test_missing_values_take_train_fills_and_known_ones_stay(spark, sf001):
    source = {r.review_id: r for r in feature_jobs._bucket_rows(spark, sf001).collect()}
    train = [r for r in source.values() if r.split == "train"]
    filled = feature_jobs.impute_mean_mode(spark, sf001).collect()
    assert len(filled) == 5 * len(source)
    for column in ("stars", "business_stars", "average_stars"):
        known = [r[column] for r in train if r[column] is not None and r[column] == r[column]]
        mean = sum(known) / len(known)
        for r in (r for r in filled if r.column_name == column):
            value = source[r.review_id][column]
            assert float(r.value) == pytest.approx(mean if value is None or value != value else value)
    for column in ("price_bucket", "attire_bucket"):
        counts = Counter(r[column] for r in train if r[column] is not None)
        mode = min(counts, key=lambda v: (-counts[v], v))
        assert all(r.value == (source[r.review_id][column] or mode) for r in filled if r.column_name == column)


def test_indicators_mark_the_row_s_own_category(spark, sf001):
    source = {r.review_id: r for r in feature_jobs._bucket_rows(spark, sf001).collect()}
    rows = feature_jobs.one_hot(spark, sf001).collect()
    assert all(r.indicator == (source[r.review_id][r.column_name] == r.category) for r in rows)
    categories = {(r.column_name, r.category) for r in rows}
    assert categories == {(c, r[c]) for r in source.values() if r.split == "train" for c in ("price_bucket", "attire_bucket")}
    assert len(rows) == len(categories) * len(source)
