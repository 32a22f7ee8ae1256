"""Evaluation tables: reports, confusion matrices, ROC and PR curves, thresholds, epochs.

All metrics start from a grouped count (label x prediction, or per distinct score),
so the data is reduced map-side before anything is combined. Curve running sums
use ``running_sums``: range-partitioned local sums plus per-partition offsets, so no
single task sees every distinct score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlens.operators.broadcast import bounded_table


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1, support; plus accuracy, macro and weighted averages."""
    pairs = df.groupBy(F.col(label).cast("string").alias("a"), F.col(prediction).cast("string").alias("p")).agg(
        F.count(F.lit(1)).alias("c")
    )
    by_actual = pairs.groupBy(F.col("a").alias("class")).agg(
        F.sum("c").alias("support"), F.sum(F.when(F.col("a") == F.col("p"), F.col("c"))).alias("tp")
    )
    by_pred = pairs.groupBy(F.col("p").alias("class")).agg(F.sum("c").alias("predicted"))
    per = by_actual.join(by_pred, "class", "full").select(
        "class",
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    per = per.withColumn("precision", _safe_div(F.col("tp"), F.col("predicted"))).withColumn(
        "recall", _safe_div(F.col("tp"), F.col("support"))
    )
    per = per.withColumn(
        "f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    classes = per.select("class", "precision", "recall", "f1", F.col("support").cast("long"))
    totals = per.agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
    )
    acc = _safe_div(F.col("tp"), F.col("n"))
    extra = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), F.col("n").cast("long").alias("support")),
                F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                         F.col("mf").alias("f1"), F.col("n").cast("long").alias("support")),
                F.struct(F.lit("weighted avg").alias("class"), F.col("wp").alias("precision"),
                         F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").cast("long").alias("support")),
            )
        ).alias("s")
    ).select("s.*")
    return classes.unionByName(extra)


def confusion_matrix(df: DataFrame, n_classes: int, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts for every (actual, predicted) pair of classes 0..n-1, zero cells included."""
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    spark = df.sparkSession
    grid = spark.range(n_classes).select(F.col("id").cast("int").alias("actual")).withColumn(
        "predicted", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1)))
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def running_sums(df: DataFrame, order: Column, values: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows up to and including this one
    in ``order`` (which must be total). Range-partitioned so it scales past one task;
    the ranged table is checkpointed with its partition ids so local sums and
    partition offsets come from the same range partitioning."""
    from dinerlens.sources.storage import checkpoint_table

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint_table(df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged
    for v in values:
        local = local.withColumn(f"_l_{v}", F.sum(v).over(local_w))
    totals = ranged.groupBy("_part").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    out = local.join(bounded_table(offsets, n, "partition offsets"), "_part")
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"_l_{v}") + F.col(f"_o_{v}")).drop(f"_l_{v}", f"_o_{v}")
    return out.drop("_part")


def _score_counts(df: DataFrame, score: str, positive: Column) -> DataFrame:
    return df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )


def roc_curve(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """ROC points per distinct score (descending) plus a first (0, 0) point at
    threshold +inf, each row carrying the trapezoid area under the curve."""
    counts = running_sums(_score_counts(df, score, positive), F.col("threshold").desc(), ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = totals["P"] or 0, totals["N"] or 0
    pts = counts.select(
        "threshold",
        _safe_div(F.col("cum_neg"), F.lit(N)).alias("fpr"),
        _safe_div(F.col("cum_pos"), F.lit(P)).alias("tpr"),
        (
            _safe_div(F.col("neg"), F.lit(N)) * (_safe_div(F.col("cum_pos") - F.col("pos"), F.lit(P))
                                                 + _safe_div(F.col("cum_pos"), F.lit(P))) / 2
        ).alias("_area"),
    )
    auc = pts.agg(F.sum("_area")).first()[0] or 0.0
    first = df.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return first.unionByName(pts.drop("_area")).withColumn("auc", F.lit(float(auc)))


def pr_curve(df: DataFrame, score: str, positive: Column) -> DataFrame:
    counts = running_sums(_score_counts(df, score, positive), F.col("threshold").desc(), ["pos", "neg"])
    P = counts.agg(F.sum("pos")).first()[0] or 0
    return counts.select(
        "threshold",
        _safe_div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        _safe_div(F.col("cum_pos"), F.lit(P)).alias("recall"),
    )


def tune_threshold(df: DataFrame, score: str, positive: Column, steps: int = 49) -> DataFrame:
    """The threshold t = i/steps (i = 0..steps) with the best macro F1 when predicting
    positive for score >= t; the lowest t wins ties; no rows gives (0.5, 0)."""
    s = F.col(score).cast("double")
    b = F.floor(s * steps)
    b = F.when((b + 1) / steps <= s, b + 1).when(b / steps > s, b - 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(-1)), F.lit(steps)).cast("int")
    per = df.filter(s.isNotNull()).groupBy(b.alias("b")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )
    spark = df.sparkSession
    grid = spark.range(steps + 1).select(F.col("id").cast("int").alias("i"))
    # Rows in bucket b are predicted positive for every threshold index i <= b.
    joined = grid.join(bounded_table(per, steps + 2, "score buckets"), F.col("b") >= F.col("i"), "left").groupBy("i").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"), F.coalesce(F.sum("neg"), F.lit(0)).alias("fp")
    )
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = tot["P"] or 0, tot["N"] or 0
    if P + N == 0:
        return spark.createDataFrame([(0.5, 0.0)], "threshold double, macro_f1 double")
    fn = F.lit(P) - F.col("tp")
    tn = F.lit(N) - F.col("fp")
    f1_pos = _safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + fn)
    f1_neg = _safe_div(2 * tn, 2 * tn + fn + F.col("fp"))
    scored = joined.select((F.col("i") / steps).alias("threshold"), ((f1_pos + f1_neg) / 2).alias("macro_f1"))
    return scored.orderBy(F.round("macro_f1", 12).desc(), F.col("threshold").asc()).limit(1)


def epoch_metrics(df: DataFrame) -> DataFrame:
    """Loss (mean -ln p over rows) and accuracy per (epoch, split); ``best`` marks the
    validation epoch with the lowest loss, earliest on ties.

    Input columns: epoch, split, p_true (probability of the true label), correct.
    """
    per = df.groupBy("epoch", "split").agg(
        F.avg(-F.log(F.greatest(F.col("p_true"), F.lit(1e-300)))).alias("loss"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
    )
    best = per.filter(F.col("split") == "val").orderBy(F.col("loss").asc(), F.col("epoch").asc()).limit(1).select(
        "epoch", "split", F.lit(True).alias("_best")
    )
    return per.join(best, ["epoch", "split"], "left").select(
        F.col("epoch").cast("int"), "split", "loss", "accuracy", F.coalesce("_best", F.lit(False)).alias("best")
    )
