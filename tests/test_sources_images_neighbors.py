"""File round trips, damaged lines, staging refusals, images and exact neighbours."""

import numpy as np
import pandas as pd
import pytest
from dinerlens.sources import files


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # made up for the test: quotes, commas, newlines, edge spaces, Unicode, NULL vs empty
    rows = [("1", 'he said "hi", then\nleft '), ("2", ""), ("3", None), ("4", "  ünïcode ✓ 漢字")]
    df = spark.createDataFrame(rows, "k string, t string")
    path = str(tmp_path / "out")
    files.write_csv(df, path, "overwrite")
    files.write_csv(df, path, "append")
    back = sorted((r.k, r.t) for r in files.read_csv(spark, path, df.schema).collect())
    assert back == sorted(rows + rows, key=lambda r: (r[0], r[1] or ""))


def test_tolerant_jsonl_statuses(spark, tmp_path):
    # made up for the test: good, cut, non-object and id-less lines
    lines = ['{"review_id": "a", "business_id": "b"}', '{"review_id": "c", "busi', "[1]",
             '{"business_id": "b"}', '{"review_id": "a", "business_id": "b"}']
    p = tmp_path / "x.json"
    p.write_text("\n".join(lines) + "\n")
    out = files.read_jsonl_tolerant(spark, str(p), "review_id STRING, business_id STRING", ["review_id", "business_id"])
    got = [(r.line_no, r.status) for r in out.orderBy("line_no").collect()]
    assert got == [(1, "ok"), (2, "malformed"), (3, "malformed"), (4, "missing_id"), (5, "ok")]


def test_strict_jsonl_fails_on_bad_line(spark, tmp_path):
    p = tmp_path / "b.json"
    p.write_text('{"business_id": "x"}\n{"business_id": \n')
    with pytest.raises(Exception):
        files.read_jsonl(spark, str(p), files.BUSINESS_JSON_SCHEMA).collect()


def test_staging_refuses_conflicting_keys(spark, tmp_path):
    users = spark.createDataFrame([("u1", 1), ("u1", 2)], "user_id string, n int")
    with pytest.raises(files.DuplicateKeyError):
        files.stage_tables(spark, {"reviewer": (users, "user_id", True)}, str(tmp_path / "st"))
    assert not (tmp_path / "st").exists()


def test_staging_twice_replaces(spark, tmp_path):
    users = spark.createDataFrame([("u1", 1), ("u1", 1), ("u2", 3)], "user_id string, n int")
    for _ in range(2):
        stats = files.stage_tables(spark, {"reviewer": (users, "user_id", True)}, str(tmp_path / "st")).first()
    assert (stats.rows, stats.distinct_keys) == (2, 2)
    assert files.read_staged(spark, str(tmp_path / "st"), "reviewer").count() == 2
