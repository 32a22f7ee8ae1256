"""Line checks, document upserts and saved models: what is kept, what is refused and why."""

import uuid

import pytest
from pyspark.sql import functions as F

from dinerlens.operators import index
from dinerlens.plans import feature_jobs, model_jobs
from dinerlens.sources import files


def test_lines_are_numbered_over_files_and_pieces(spark, tmp_path):
    expected = []
    for name, count in (("a.txt", 900), ("b.txt", 1), ("c.txt", 400)):
        lines = [f"{name} {i} {'x' * (i % 40)}" for i in range(count)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected += lines
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = files.numbered_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in found] == expected
    assert [r.line_no for r in found] == list(range(1, len(expected) + 1))


def test_checked_lines_are_stored_apart(spark, tmp_path):
    # Made up: one good record, a cut one, one without an id, and a value that isn't an object.
    (tmp_path / "in.json").write_text('{"review_id": "r"}\n{"review_id": "c\n{"other": 1}\n[1]\n')
    checked = files.read_jsonl_tolerant(spark, str(tmp_path / "in.json"), "review_id STRING", ["review_id"])
    accepted, rejected = files.store_checked_lines(checked, str(tmp_path / "out"))
    assert [tuple(r) for r in accepted.collect()] == [(1, "r")]
    assert [(r.line_no, r.status, r.line) for r in rejected.orderBy("line_no").collect()] == [
        (2, "malformed", '{"review_id": "c'), (3, "missing_id", '{"other": 1}'), (4, "malformed", "[1]")]


DOCUMENT = ("business_id string, name string, text_embeddings array<array<float>>, "
            "photo_embeddings array<array<float>>")
VECTOR = [[0.5] * 64]


def stored_parts(spark, name):
    """Files of each partition of a stored table."""
    rows = spark.table(name).select("part", "_metadata.file_path").distinct().collect()
    return {part: {r.file_path for r in rows if r.part == part} for part in {r.part for r in rows}}


def test_upsert_stores_documents_and_refuses_bad_ones(spark):
    name = f"documents_{uuid.uuid4().hex}"
    old = spark.createDataFrame([(i, f"old {i}", VECTOR, VECTOR) for i in "abdefghij"], DOCUMENT)
    index.build_table(old, name)
    before = stored_parts(spark, name)
    batch = [("b", "new b", VECTOR, VECTOR), ("c", "new c", [], VECTOR), (None, "no id", VECTOR, VECTOR),
             ("short", "bad", VECTOR, [[1.0]]), ("twice", "one", VECTOR, VECTOR), ("twice", "two", VECTOR, VECTOR)]
    new = spark.createDataFrame(batch, DOCUMENT)
    expected = {(i, f"old {i}", "old") for i in "adefghij"} | {("b", "new b", "new"), ("c", "new c", "new")}
    for _ in range(2):
        table, failures = index.upsert(name, new)
        assert sorted((r.business_id, r.name, r.source) for r in table.collect()) == sorted(expected)
        assert sorted((r.business_id or "", r.reason) for r in failures.collect()) == [
            ("", "null_business_id"), ("short", "bad_dimensions"), ("twice", "repeated_business_id"),
            ("twice", "repeated_business_id")]
    after = stored_parts(spark, name)
    assert len({p for p in before if before[p] != after[p]}) <= 2 < len(before)


def test_a_batch_may_come_from_the_table_it_changes(spark):
    name = f"documents_{uuid.uuid4().hex}"
    stored = index.build_table(spark.createDataFrame([(i, i, VECTOR, VECTOR) for i in "abc"], DOCUMENT), name)
    table, _ = index.upsert(name, stored.withColumn("name", F.concat("name", F.lit("!"))))
    assert sorted(r.name for r in table.collect()) == ["a!", "b!", "c!"]


def test_delete_empties_partitions_and_ignores_unknown_ids(spark):
    name = f"documents_{uuid.uuid4().hex}"
    index.build_table(spark.createDataFrame([(i, i, VECTOR, VECTOR) for i in "abcdef"], DOCUMENT), name)
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "business_id string")
    assert sorted(r[0] for r in index.delete(name, ids("a", "a", "none", None)).collect()) == list("bcdef")
    assert sorted(r[0] for r in index.delete(name, ids()).collect()) == list("bcdef")
    assert index.delete(name, ids(*"bcdef")).count() == 0


def test_saved_model_predicts_alike_in_a_new_session(spark, sf0001):
    rows = model_jobs.model_save_load(spark, sf0001).collect()
    assert rows and all(r.before == r.after for r in rows)


def test_assembled_features_hold_every_number_scaled_on_train_rows(spark, sf0001):
    split = feature_jobs.split_labels(spark, sf0001).select("review_id", "split")
    rows = feature_jobs.assemble_features(spark, sf0001).join(split, "review_id").toPandas()
    assert len(rows) == split.count() and rows["features"].map(len).nunique() == 1
    train = rows[rows["split"] == "train"]["features"].tolist()
    for column in list(zip(*train, strict=True))[:18]:
        mean = sum(column) / len(column)
        spread = sum((x - mean) ** 2 for x in column) / len(column)
        assert mean == pytest.approx(0, abs=1e-6) and (spread == pytest.approx(1) or not any(column))
    assert {x for features in train for x in features[18:]} <= {0.0, 1.0}
