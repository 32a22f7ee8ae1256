"""Exact copies of texts, grouped by a 128-bit hash and confirmed byte by byte.

Rows meet through the hash of their text. Grouping by hash and text then shows whether any
hash stands for several texts; where it does, its rows are told apart by the text itself.
Copies are combined inside each task first, so a text that fills a third of the table
reaches the shuffle once per task. Groups that hold many rows are few, so they are
broadcast, and only the rows of small groups are shuffled to theirs.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlens.llm.tables import read_table
from dinerlens.sources.storage import checkpoint_table

# A group with more than this part of all rows is broadcast; there are fewer such groups than parts.
PARTS = 1000
GROUP = ["hash", "variant"]

DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""


def content_hash(text: Column) -> Column:
    """128 bits of the bytes of a text."""
    return F.unhex(F.md5(text.cast("binary")))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _shared_hashes(texts: DataFrame) -> DataFrame:
    """Hashes that stand for several texts; bytes are compared when texts are grouped."""
    return texts.groupBy("hash", "body").agg(F.count("*")).groupBy("hash").count().where("count > 1").select("hash")


def _told_apart(texts: DataFrame) -> DataFrame:
    """``texts`` with column variant: 0, or the number of the text among those that share its hash."""
    shared = checkpoint_table(_shared_hashes(texts))
    if shared.isEmpty():
        return texts.withColumn("variant", F.lit(0))
    bodies = texts.join(shared, "hash", "left_semi").select("hash", "body").distinct()
    number = F.row_number().over(Window.partitionBy("hash").orderBy("body"))
    return texts.join(bodies.withColumn("variant", number), ["hash", "body"], "left").fillna(0, ["variant"])


def copy_groups(
    docs: DataFrame,
    text: Column,
    carry: Sequence[str] = (),
    stable_id: str = "doc_id",
    largest: bool = False,
    digest: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``carry``, keep_id, group_size and kept.

    Rows whose ``text`` is equal form a group; NULL counts as empty. The row with the smallest
    ``stable_id`` stays (the ``largest`` one if asked for), and keep_id is its id. A row without
    an id stays only if the whole group has none. Exactly one row of a group stays, also where
    an id repeats. Columns in ``carry`` named like the three new ones are left out.
    """
    added = ["keep_id", "group_size", "kept"]
    names = [name for name in dict.fromkeys([stable_id, *carry]) if name not in added]
    texts = docs.select(
        F.struct(*names).alias("row"), F.col(stable_id).alias("id"), F.coalesce(text, F.lit("")).alias("body")
    ).withColumn("hash", digest(F.col("body")))
    rows = _told_apart(texts).select("row", "id", *GROUP, F.monotonically_increasing_id().alias("tie"))
    rows = checkpoint_table(rows)
    known = F.col("id").isNotNull() if largest else F.col("id").isNull()
    best = (F.max if largest else F.min)(F.struct(known.alias("known"), "id", "tie")).alias("best")
    groups = rows.groupBy(*GROUP).agg(F.count("*").alias("size"), best).where("size > 1")

    many = F.col("size") * PARTS > rows.count()
    heavy = F.broadcast(groups.where(many))
    light = rows.join(heavy, GROUP, "left_anti").join(groups.where(~many), GROUP, "left")
    alone = F.col("size").isNull()
    return rows.join(heavy, GROUP).unionByName(light).select(
        "row.*",
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("tie") == F.col("best.tie"))).alias("kept"),
    )


def drop_copies(docs: DataFrame, text: Column, stable_id: str = "doc_id", largest: bool = False) -> DataFrame:
    """Whole rows of ``docs``, one of each group of equal texts, chosen as in ``copy_groups``."""
    known = F.col("id").isNotNull() if largest else F.col("id").isNull()
    order = F.struct(known, "id")
    body = F.coalesce(text, F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(stable_id).alias("id"), body.alias("body"))
    chosen = (F.max_by if largest else F.min_by)("row", order).alias("row")
    return rows.groupBy(content_hash(F.col("body")), "body").agg(chosen).select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, letters A-Z in either case being equal.

    doc_id, keep_id (the largest id of the group, whose row stays), group_size, kept and
    text_sha256 (of the text in lower case). NULL texts are empty ones.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    docs = read_table(spark, root, "documents").select("doc_id", text.alias("text"))
    docs = docs.withColumn("text_sha256", F.sha2("text", 256))
    return copy_groups(docs, F.col("text"), ["text_sha256"], largest=True).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
