"""Seeded, exact-size sampling, splitting and class balancing.

Rows are ordered by a seeded hash of their id (identical on every run and under
any partitioning); per-class quotas are computed on a table with one row per class
using integer arithmetic (floor of the share, leftovers to the largest remainders,
ties by class) and broadcast after a check that there are at most ``MAX_CLASSES`` classes. Ranks within a
class use ``group_rank``, so a class holding most rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlens.operators.broadcast import bounded_table
from dinerlens.operators.ranking import group_rank

DEFAULT_SEED = 42
# Most classes a per-class quota table may hold before it is refused as a broadcast side.
MAX_CLASSES = 10_000


def seeded_order(id_col: str, seed: int = DEFAULT_SEED) -> Column:
    """A pseudo-random but fixed order key for rows with id ``id_col``."""
    return F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))


def allocate(counts: DataFrame, label: str, total: Column, size: str = "_size", out: str = "_quota") -> DataFrame:
    """Split ``total`` rows over classes in proportion to ``size``.

    Each class gets floor(total * size / n); the leftover goes one row each to the
    classes with the largest remainders, ties by class value. ``total`` is an
    expression over the whole-table count ``_n``.
    """
    whole = Window.partitionBy()
    c = counts.withColumn("_n", F.sum(size).over(whole)).withColumn("_total", total.cast("long"))
    c = c.withColumn("_num", F.col("_total") * F.col(size))
    c = c.withColumn("_floor", F.when(F.col("_n") > 0, F.floor(F.col("_num") / F.col("_n"))).otherwise(0).cast("long"))
    c = c.withColumn("_rem", F.col("_num") - F.col("_floor") * F.col("_n"))
    c = c.withColumn("_left", F.col("_total") - F.sum("_floor").over(whole))
    c = c.withColumn("_rk", F.row_number().over(Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())))
    c = c.withColumn(out, F.col("_floor") + F.when(F.col("_rk") <= F.col("_left"), 1).otherwise(0))
    return c.drop("_n", "_total", "_num", "_floor", "_rem", "_left", "_rk")


def ranked(df: DataFrame, label: str, id_col: str, seed: int = DEFAULT_SEED, out: str = "_r",
           labels: DataFrame | None = None) -> DataFrame:
    """Add the 1-based seeded rank of each row within its class (``labels``: see ``stratified_split``)."""
    hashed = lambda rows: rows.withColumn("_h", seeded_order(id_col, seed))
    narrow = None if labels is None else hashed(labels)
    return group_rank(hashed(df), [label], ["_h", id_col], out=out, narrow=narrow).drop("_h")


def stratified_split(
    df: DataFrame, label: str, id_col: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): ceil(test_fraction * n) test rows, class shares kept.

    ``labels`` may be a stored table of the label and id of the same rows. Classes are then
    counted and ranked from it, and a costly ``df`` is computed only once, for the result.
    """
    counts = allocate(class_counts(df if labels is None else labels, label), label,
                      F.ceil(F.lit(test_fraction) * F.col("_n")))
    r = ranked(df, label, id_col, seed, labels=labels).join(bounded_table(counts.select(label, "_quota"), MAX_CLASSES, "class quotas"), label)
    return r.withColumn("split", F.when(F.col("_r") <= F.col("_quota"), "test").otherwise("train")).drop(
        "_r", "_quota"
    )


def stratified_split_3way(
    df: DataFrame,
    label: str,
    id_col: str,
    train_fraction: float = 0.85,
    val_fraction: float = 0.10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` in train/val/test: floor(train_fraction * n) train rows, the rest
    divided in the ratio val / (val + test), each cut keeping class shares."""
    test_fraction = 1.0 - train_fraction
    counts = allocate(class_counts(df, label), label, F.floor(F.lit(train_fraction) * F.col("_n")), out="_train")
    counts = counts.withColumn("_rest", F.col("_size") - F.col("_train"))
    counts = allocate(
        counts, label, F.floor(F.lit(val_fraction / test_fraction) * F.col("_n")), size="_rest", out="_val"
    )
    r = ranked(df, label, id_col, seed).join(bounded_table(counts.select(label, "_train", "_val"), MAX_CLASSES, "class quotas"), label)
    split = (
        F.when(F.col("_r") <= F.col("_train"), "train")
        .when(F.col("_r") <= F.col("_train") + F.col("_val"), "val")
        .otherwise("test")
    )
    return r.withColumn("split", split).drop("_r", "_train", "_val")


def stratified_sample(df: DataFrame, label: str, id_col: str, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """floor(fraction * n) rows, shared over classes by largest remainders."""
    counts = allocate(class_counts(df, label), label, F.floor(F.lit(fraction) * F.col("_n")))
    r = ranked(df, label, id_col, seed + 1).join(bounded_table(counts.select(label, "_quota"), MAX_CLASSES, "class quotas"), label)
    return r.filter(F.col("_r") <= F.col("_quota")).drop("_r", "_quota")


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class fold sizes differ by at most one."""
    r = ranked(df, label, id_col, seed + 2)
    return r.withColumn("fold", ((F.col("_r") - 1) % k).cast("int")).drop("_r")


def cap_per_class(df: DataFrame, label: str, id_col: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``n`` seeded-random rows per class."""
    return ranked(df, label, id_col, seed).filter(F.col("_r") <= n).drop("_r")


def downsample_proportional(df: DataFrame, label: str, id_col: str, target: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each class keeps min(floor(size / n * target), size) rows; the total may fall short."""
    counts = class_counts(df, label).withColumn("_n", F.sum("_size").over(Window.partitionBy()))
    counts = counts.withColumn(
        "_quota", F.least(F.floor(F.col("_size") * F.lit(target) / F.col("_n")), F.col("_size"))
    )
    r = ranked(df, label, id_col, seed).join(bounded_table(counts.select(label, "_quota"), MAX_CLASSES, "class quotas"), label)
    return r.filter(F.col("_r") <= F.col("_quota")).drop("_r", "_quota")


def balance_to_class(df: DataFrame, label: str, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Lower classes keep min(size, m) rows where m is the size of the highest class,
    which is kept whole."""
    counts = class_counts(df, label)
    top = counts.withColumn("_top", F.max(label).over(Window.partitionBy()))
    top = top.withColumn("_m", F.max(F.when(F.col(label) == F.col("_top"), F.col("_size"))).over(Window.partitionBy()))
    quota = top.withColumn(
        "_quota", F.when(F.col(label) == F.col("_top"), F.col("_size")).otherwise(F.least("_size", "_m"))
    )
    r = ranked(df, label, id_col, seed).join(bounded_table(quota.select(label, "_quota"), MAX_CLASSES, "class quotas"), label)
    return r.filter(F.col("_r") <= F.col("_quota")).drop("_r", "_quota")


def undersample(df: DataFrame, label: str, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every class keeps exactly as many rows as the smallest class."""
    counts = class_counts(df, label).withColumn("_quota", F.min("_size").over(Window.partitionBy()))
    r = ranked(df, label, id_col, seed).join(bounded_table(counts.select(label, "_quota"), MAX_CLASSES, "class quotas"), label)
    return r.filter(F.col("_r") <= F.col("_quota")).drop("_r", "_quota")


def group_split(
    df: DataFrame, group: str, train_fraction: float = 0.9, val_fraction: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split distinct groups (not rows) train/val/test, then attach the split to rows.

    train takes floor(train_fraction * n) groups, val floor(val_fraction * n), test the rest.
    """
    groups = df.select(group).distinct().withColumn("_all", F.lit(0))
    r = group_rank(groups.withColumn("_h", seeded_order(group, seed)), ["_all"], ["_h", group], out="_r")
    r = r.withColumn("_n", F.lit(groups.count()))
    split = (
        F.when(F.col("_r") <= F.floor(F.lit(train_fraction) * F.col("_n")), "train")
        .when(F.col("_r") <= F.floor(F.lit(train_fraction) * F.col("_n")) + F.floor(F.lit(val_fraction) * F.col("_n")), "val")
        .otherwise("test")
    )
    return df.join(r.select(group, split.alias("split")), group, "inner")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes * class size)."""
    counts = class_counts(df, label)
    whole = Window.partitionBy()
    return counts.select(
        label,
        F.col("_size").cast("long").alias("rows"),
        (F.sum("_size").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("_size"))).alias("weight"),
    )
