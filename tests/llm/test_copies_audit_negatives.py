"""Exact copies, the filter audit and hard negatives against SQL and small brute-force versions."""

import os
from itertools import permutations

import numpy as np
import pytest
from oracle import compare
from pyspark.sql import functions as F

from dinerlens.llm import exact_copies, filter_audit, hard_negatives

JOBS = [
    (exact_copies.document_copies, exact_copies.DOCUMENT_COPIES_SQL),
    (filter_audit.document_filter_audit, filter_audit.DOCUMENT_FILTER_AUDIT_SQL),
    (hard_negatives.embedding_negatives, hard_negatives.HARD_NEGATIVES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda part: getattr(part, "__name__", ""))
def test_job_equals_its_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip(f"no folder {folder}")
    same, report = compare(job(spark, root), sql, root)
    assert same, report


@pytest.fixture(scope="module")
def texts(spark):
    long = "word " * 300_000
    rows = [(1, "Same"), (2, "same"), (3, "same"), (3, "same"), (None, "same"), (4, None), (5, ""), (6, "ÉCOLE"),
            (7, "école"), (8, long), (9, long + "x"), (10, long), (None, "alone"), (11, "same ")]
    return spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, kept string, hash int")


def _groups(frame):
    return sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in frame.collect())


def test_copy_groups_keep_exactly_one_row(texts):
    found = _groups(exact_copies.copy_groups(texts, F.col("text"), ["hash", "kept"]))
    assert [row for row in found if row[0] in (2, 3)].count((3, 2, 4, False)) == 2
    assert (2, 2, 4, True) in found and (1, 1, 1, True) in found
    assert (0, 2, 4, False) in found and (0, 0, 1, True) in found
    assert (4, 4, 2, True) in found and (5, 4, 2, False) in found
    assert (8, 8, 2, True) in found and (9, 9, 1, True) in found and (10, 8, 2, False) in found
    largest = _groups(exact_copies.copy_groups(texts, exact_copies.lower_ascii(F.col("text")), largest=True))
    assert [row[3] for row in largest if row[0] == 3].count(True) == 1
    assert (1, 3, 5, False) in largest and (6, 6, 1, True) in largest and (7, 7, 1, True) in largest


def test_texts_that_share_a_hash_are_told_apart(texts):
    """A digest of the length only makes most hashes collide."""
    weak = exact_copies.copy_groups(texts, F.col("text"), digest=F.length)
    assert _groups(weak) == _groups(exact_copies.copy_groups(texts, F.col("text")))


def test_drop_copies_returns_whole_rows(texts):
    left = exact_copies.drop_copies(texts, F.col("text"))
    assert left.columns == texts.columns
    assert sorted(row.doc_id or 0 for row in left.collect()) == [0, 1, 2, 4, 6, 7, 8, 9, 11]


def test_a_hot_group_and_an_empty_table(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("t"), (F.col("id") / 2).cast("int").cast("string"))).alias("text"))
    found = exact_copies.copy_groups(rows, F.col("text"))
    assert found.count() == 6000
    assert found.where("kept").count() == rows.select("text").distinct().count()
    assert found.where("group_size = 2000 and keep_id = 0").count() == 2000
    assert exact_copies.copy_groups(rows.limit(0), F.col("text")).count() == 0
    assert exact_copies.drop_copies(rows.limit(0), F.col("text")).count() == 0


def test_audit_equals_filters_applied_in_order(spark):
    rng = np.random.default_rng(3)
    rows = [(["x", "y", None][rng.integers(3)], *(bool(b) for b in rng.integers(0, 2, 5))) for _ in range(200)]
    rows += rows[:20] + [("x", None, False, None, True, False)]
    docs = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, good boolean, step boolean")
    filters = {name: F.col(name.lower()) for name in "ABC"}
    found = filter_audit.audit_filters(docs, filters, F.col("part"), {"good_lost": F.col("good")}).collect()
    assert len(found) == 3 * 6 * 3
    removed_in_all = {}
    for part in ("x", "y", ""):
        for order in permutations("ABC"):
            left = [row for row in rows if (row[0] or "") == part]
            for step, name in enumerate(order, 1):
                place = 1 + "ABC".index(name)
                gone = [row for row in left if row[place]]
                left = [row for row in left if not row[place]]
                [row] = [r for r in found if (r.part, r.filter_order, r.step) == (part, "".join(order), step)]
                assert (row.kept, row.removed, row.good_lost) == (len(left), len(gone), sum(bool(g[4]) for g in gone))
                failing = [r for r in rows if (r[0] or "") == part and r[place]]
                assert row.redundant == len(failing) - len(gone)
                assert row.unique_fails == sum(not any(r[i] for i in (1, 2, 3) if i != place) for r in failing)
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
    assert all(r.shapley == removed_in_all[r.part, r.filter_order[r.step - 1]] for r in found)


def test_audit_of_an_empty_table_and_too_many_filters(spark):
    docs = spark.createDataFrame([], "part string, a boolean")
    assert filter_audit.audit_filters(docs, {"A": F.col("a")}, F.col("part"), {}).count() == 0
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit_filters(docs, {str(i): F.col("a") for i in range(8)}, F.col("part"), {})


def _brute_force(rows, asked):
    found = set()
    for anchor, label, vector in asked:
        scored = sorted({(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor})
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("size", [3, 2**26])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    """Small values make many ties; large ones need more than a double holds."""
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 40)
    rng = np.random.default_rng(size)
    rows = [(i, int(rng.integers(3)), [int(x) for x in rng.integers(-size // 3, size, 4)]) for i in range(400)]
    rows += rows[:50]
    odd = [(None, 1, [1, 1, 1, 1]), (900, None, [1, 1, 1, 1]), (901, 1, None)]
    schema = "vec_id long, label int, vector array<long>, anchor_id int"
    table = spark.createDataFrame([(*row, 7) for row in rows + odd], schema).repartition(5)
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0 or vec_id is null"))
    assert {tuple(r) for r in found.collect()} == _brute_force(rows, [row for row in rows[:400] if row[0] % 10 == 0])
    assert found.count() == len(set(map(tuple, found.collect())))


def test_hard_negatives_of_nothing(spark):
    rows = spark.createDataFrame([(1, 1, [1, 2]), (2, 1, [])], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(rows, rows).count() == 0
    assert hard_negatives.hard_negatives(rows, rows.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), rows).count() == 0
