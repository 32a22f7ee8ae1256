"""Distributed model fitting and scoring with ``pyspark.ml``.

Training frames are persisted once before fitting (estimators make many passes);
predictions come back as plain columns (class, probability) so downstream metrics
stay ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.operators.broadcast import bounded_table
from dinerlens.operators.sampling import MAX_CLASSES, class_weights

POSITIVE = "more useful"
NEGATIVE = "less useful"


def with_features(df: DataFrame, columns: list[str], out: str = "features", intercept_column: bool = False) -> DataFrame:
    cols = list(columns)
    if intercept_column:
        df = df.withColumn("_one", F.lit(1.0))
        cols.append("_one")
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def binary_label(df: DataFrame, category: str = "useful_category", positive: str = POSITIVE) -> DataFrame:
    return df.withColumn("label", (F.col(category) == positive).cast("double"))


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight`` = n / (classes * class size)."""
    w = class_weights(train, label).select(label, F.col("weight"))
    return train.join(bounded_table(w, MAX_CLASSES, "class weights"), label, "inner")


def fit_logistic_l2(train: DataFrame, c: float, n_rows: int) -> LogisticRegression:
    """Logistic regression minimising sum(log loss) + ||w||^2 / (2C), intercept
    penalised like a weight (a constant feature instead of a free intercept)."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0,
        fitIntercept=False, standardization=False, maxIter=500, tol=1e-10,
    ).fit(train)


def fit_forest(train: DataFrame, trees: int = 80, depth: int = 10, seed: int = 42):
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=seed,
    ).fit(train)


def _shares_at_depth(nodes: pd.DataFrame, depth: int) -> list[float]:
    """By leaf of one tree, the share of the positive class had the tree been grown to ``depth`` only."""
    left, right, told, share = (nodes[c].tolist() for c in ("leftChild", "rightChild", "prediction", "share"))
    found: list[float] = []

    def visit(node: int, levels: int) -> float | None:
        """Add the node's leaves; its prediction if it is itself a leaf at that depth."""
        if left[node] < 0:
            found.append(share[node])
            return told[node]
        first = len(found)
        a, b = visit(left[node], levels - 1), visit(right[node], levels - 1)
        # Leaves that predict the same are joined in a tree of any depth.
        if levels > 0 and (a is None or a != b):
            return None
        found[first:] = [share[node]] * (len(found) - first)
        return told[node]

    visit(0, depth)
    return found


def smaller_forests(model, path: str, held: DataFrame, trees: tuple, depths: tuple) -> dict[tuple[int, int], list]:
    """(label, prediction, count) over ``held`` for each number of trees and depth up to those of a binary forest.

    The first trees of a forest are a smaller forest, and a tree cut at a depth is the tree grown to it, so
    one fit serves all. ``path`` is the folder the forest was saved in.
    """
    node = F.col("nodeData")
    stats = node["impurityStats"]
    nodes = held.sparkSession.read.parquet(f"{path}/data").select(
        "treeID", node["id"].alias("id"), node["leftChild"].alias("leftChild"), node["rightChild"].alias("rightChild"),
        node["prediction"].alias("prediction"), (stats[1] / (stats[0] + stats[1])).alias("share"))
    grown = [part for _, part in nodes.toPandas().sort_values(["treeID", "id"]).groupby("treeID")]
    shares = {}
    for depth in depths:
        cut = [_shares_at_depth(part, depth) for part in grown]
        shares[depth] = np.array([tree + [0.0] * (max(map(len, cut)) - len(tree)) for tree in cut])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            leaves = np.stack(batch["leaves"].to_numpy()).astype(int)
            for depth, table in shares.items():
                sums = table[np.arange(len(table)), leaves].cumsum(axis=1)
                for n in trees:
                    told = pd.DataFrame({"label": batch["label"], "prediction": (sums[:, n - 1] > n / 2).astype(float)})
                    yield told.value_counts().reset_index(name="rows").assign(n=n, depth=depth)

    leaves = model.setLeafCol("_leaves").transform(held).select("label", vector_to_array("_leaves").alias("leaves"))
    scored = leaves.mapInPandas(score, "label double, prediction double, rows long, n int, depth int")
    counts: dict[tuple[int, int], list] = {(n, depth): [] for n in trees for depth in depths}
    for n, depth, *count in scored.groupBy("n", "depth", "label", "prediction").agg(F.sum("rows")).collect():
        counts[n, depth].append(tuple(count))
    return counts


def fit_gbt(train: DataFrame, rounds: int = 100, depth: int = 5, rate: float = 0.1, rows: float = 0.6,
            columns: float = 0.7, seed: int = 42):
    return GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=depth, stepSize=rate,
        subsamplingRate=rows, featureSubsetStrategy=str(columns), seed=seed, lossType="logistic",
    ).fit(train)


def binary_predictions(model, df: DataFrame, id_cols: list[str], positive: str = POSITIVE,
                       negative: str = NEGATIVE) -> DataFrame:
    """id columns, prediction (class name) and probability of the positive class
    (prediction positive when that probability exceeds 0.5)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *id_cols,
        F.when(p > 0.5, F.lit(positive)).otherwise(F.lit(negative)).alias("prediction"),
        p.alias("probability"),
    )


def fit_multinomial(train: DataFrame, reg: float = 1e-4, max_iter: int = 200):
    return LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", regParam=reg, elasticNetParam=0.0,
        maxIter=max_iter, tol=1e-9,
    ).fit(train)


def vector_features(df: DataFrame, column: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.transform(F.col(column), lambda x: x.cast("double"))))


def save_pipeline(model, path: str) -> str:
    PipelineModel(stages=[model]).write().save(path)
    return path


def load_pipeline(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """A saved model, loaded by ``spark`` or else by the active session."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


__all__ = [
    "Pipeline", "with_features", "binary_label", "balanced_weights", "fit_logistic_l2", "fit_forest", "fit_gbt",
    "binary_predictions", "fit_multinomial", "vector_features", "save_pipeline", "load_pipeline",
]
