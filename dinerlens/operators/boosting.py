"""Boosted decision stumps (AdaBoost and its cost-sensitive form) on Spark.

Every training row is stored once as the bins of its features. Each round is one pass over
these: a task sums the current weights of its rows by (feature, bin, label), and the sums of
all tasks give a table of features x bins x 2 cells from which the best stump (feature,
threshold, direction) is chosen on the driver. Row weights follow from the stumps so far
(``w0 * exp(sum of alpha * cost)``); they are checkpointed with the bins to the shared folder
every few rounds. Round parameters are written as they are found, so a stopped run resumes
from the last finished round.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.sources import storage


@dataclass
class Stump:
    round: int
    feature: int
    threshold: float
    direction: int  # vote +1 when (x > threshold) == (direction == 1)
    alpha: float
    error: float


def candidate_thresholds(train: DataFrame, features: list[str], bins: int = 32) -> list[list[float]]:
    """Approximate quantile cut points per feature (computed once)."""
    probs = [i / bins for i in range(1, bins)]
    row = train.agg(*[F.percentile_approx(c, probs, 10000).alias(f"q{i}") for i, c in enumerate(features)]).first()
    return [sorted(set(row[f"q{i}"] or [])) for i in range(len(features))]


def vote(stump: Stump, features: list[str]) -> Column:
    above = F.col(features[stump.feature]) > F.lit(stump.threshold)
    pos = above if stump.direction == 1 else ~above
    return F.when(pos, F.lit(1.0)).otherwise(F.lit(-1.0))


def _cost(stump: Stump, features: list[str], label_sign: Column, minority_sign: float | None, cost_factor: float):
    right = vote(stump, features) == label_sign
    if minority_sign is None:
        return F.when(right, F.lit(-1.0)).otherwise(F.lit(1.0))
    missed_minority = (~right) & (label_sign == F.lit(minority_sign))
    return F.when(right, F.lit(0.0)).when(missed_minority, F.lit(cost_factor)).otherwise(F.lit(1.0))


def weight_expr(stumps: list[Stump], features: list[str], label_sign: Column, minority_sign, cost_factor) -> Column:
    total = F.lit(0.0)
    for s in stumps:
        total = total + F.lit(s.alpha) * _cost(s, features, label_sign, minority_sign, cost_factor)
    return F.exp(total)


def _binned(rows: DataFrame, features: list[str], thresholds: list[list[float]]) -> DataFrame:
    """_bins, the number of cut points below each feature's value, with _y and _w0."""
    cuts = [np.array(c, np.float64) for c in thresholds]

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Missing numbers lie above every cut point.
            values = [np.searchsorted(c, batch.column(j).to_numpy(zero_copy_only=False)) for j, c in enumerate(cuts)]
            flat = pa.array(np.stack(values, axis=1).astype(np.int16).ravel())
            places = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(places, flat), batch.column(len(cuts)), batch.column(len(cuts) + 1)],
                names=["_bins", "_y", "_w0"],
            )

    numbers = [F.col(c).cast("double").alias(f"_x{j}") for j, c in enumerate(features)]
    return rows.select(*numbers, "_y", "_w0").mapInArrow(bins, "_bins array<smallint>, _y double, _w0 double")


def _row_weights(
    bins: np.ndarray, y: np.ndarray, start: np.ndarray, stumps: list[tuple[Stump, int]], minority_sign: float | None,
    cost_factor: float,
) -> np.ndarray:
    """``start`` times exp(sum of alpha * cost); each stump comes with the number of its cut point."""
    total = np.zeros(len(y))
    for stump, cut in stumps:
        right = ((bins[:, stump.feature] > cut) == (stump.direction == 1)) == (y > 0)
        if minority_sign is None:
            total += np.where(right, -stump.alpha, stump.alpha)
        else:
            total += stump.alpha * np.where(right, 0.0, np.where(y == minority_sign, cost_factor, 1.0))
    return start * np.exp(total)


def _weight_sums(base: DataFrame, sizes: list[int], rule: tuple) -> DataFrame:
    """Current weights summed by feature j, bin b and label _y; ``rule`` ends the arguments of ``_row_weights``."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [np.zeros(2 * size) for size in sizes]
        for batch in filter(len, batches):
            bins, y, start = _arrays(batch)
            weights = _row_weights(bins, y, start, *rule)
            for j, cell in enumerate(cells):
                cell += np.bincount(2 * bins[:, j].astype(np.int64) + (y > 0), weights, len(cell))
        for j, cell in enumerate(cells):
            held = np.flatnonzero(cell)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(held), j, np.int32)), pa.array((held // 2).astype(np.int32)),
                 pa.array(2.0 * (held % 2) - 1), pa.array(cell[held])],
                names=["j", "b", "_y", "w"],
            )

    return base.mapInArrow(sums, "j int, b int, _y double, w double").groupBy("j", "b", "_y").agg(F.sum("w").alias("w"))


def _reweighted(base: DataFrame, rule: tuple) -> DataFrame:
    """``base`` with the current weights as _w0."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            weights = pa.array(_row_weights(*_arrays(batch), *rule))
            yield pa.RecordBatch.from_arrays([batch.column("_bins"), batch.column("_y"), weights], names=["_bins", "_y", "_w0"])

    return base.mapInArrow(change, base.schema)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bins = batch.column("_bins").flatten().to_numpy().reshape(len(batch), -1)
    return bins, batch.column("_y").to_numpy(), batch.column("_w0").to_numpy()


def _best_stump(hist: list, thresholds: list[list[float]], total_pos: float, total_neg: float, rnd: int):
    """Choose feature, cut and direction with the least weighted error."""
    best = None
    by_feature: dict[int, dict[int, list[float]]] = {}
    for j, b, y, w in hist:
        by_feature.setdefault(j, {}).setdefault(b, [0.0, 0.0])[0 if y < 0 else 1] += w
    total = total_pos + total_neg
    for j, cuts in enumerate(thresholds):
        cells = by_feature.get(j, {})
        neg_le = pos_le = 0.0
        for b in range(len(cuts)):
            n, p = cells.get(b, [0.0, 0.0])
            neg_le += n
            pos_le += p
            # direction 1: vote +1 above the cut; errors are positives at or below and negatives above.
            err_up = (pos_le + (total_neg - neg_le)) / total
            err_down = 1.0 - err_up
            for err, d in ((err_up, 1), (err_down, -1)):
                key = (round(err, 12), j, b, -d)
                if best is None or key < best[0]:
                    best = (key, Stump(rnd, j, float(cuts[b]), d, 0.0, err))
    return best[1] if best else None


def boost(
    spark: SparkSession,
    train: DataFrame,
    features: list[str],
    label: str = "label",
    rounds: int = 50,
    cost_factor: float | None = None,
    state_dir: str | None = None,
    checkpoint_every: int = 10,
    bins: int = 32,
) -> list[Stump]:
    """Fit boosted stumps; ``label`` is 1.0 for the positive class and 0.0 otherwise.

    Without ``cost_factor`` this is discrete AdaBoost (alpha = ln((1-e)/e) / 2,
    weights times exp(+-alpha)). With it, the cost-sensitive rule: stop when e >= 0.5,
    alpha = ln((1-e)/(e+1e-10)) / 2, weights times exp(alpha * c) where c is 0 when
    right, ``cost_factor`` for a missed minority row and 1 otherwise.
    """
    stumps: list[Stump] = []
    finished = False
    if state_dir:
        names = storage.list_names(spark, state_dir)
        rounds_done = sorted(n for n in names if n.startswith("r") and n.endswith(".json"))
        stumps = [Stump(**json.loads(storage.read_small_text(spark, f"{state_dir}/{n}"))) for n in rounds_done]
        finished = "finished.json" in names
    if finished:
        return stumps
    thresholds = candidate_thresholds(train, features, bins)
    sign = F.when(F.col(label) > 0.5, F.lit(1.0)).otherwise(F.lit(-1.0))
    data = train.select(*features, sign.alias("_y"))
    minority_sign = None
    if cost_factor is not None:
        counts = {r[0]: r[1] for r in data.groupBy("_y").count().collect()}
        minority_sign = min(counts, key=lambda k: (counts[k], k)) if counts else 1.0
    cost = cost_factor or 1.0
    # Rounds of a stopped run may have other cut points, so their weights come from the values themselves.
    taken = weight_expr(stumps, features, F.col("_y"), minority_sign, cost)
    base = _binned(data.withColumn("_w0", taken), features, thresholds)
    if checkpoint_every:
        base = storage.checkpoint_table(base)
    ck = len(stumps)
    while len(stumps) < rounds:
        rnd = len(stumps)
        rule = ([(s, thresholds[s.feature].index(s.threshold)) for s in stumps[ck:]], minority_sign, cost)
        if checkpoint_every and rnd - ck >= checkpoint_every:
            moved = _reweighted(base, rule)
            total = moved.agg(F.sum("_w0")).first()[0] or 1.0
            base = storage.checkpoint_table(moved.withColumn("_w0", F.col("_w0") / F.lit(total)))
            ck, rule = rnd, ([], minority_sign, cost)
        hist_df = _weight_sums(base, [len(cuts) + 1 for cuts in thresholds], rule)
        hist = [(r["j"], r["b"], r["_y"], r["w"]) for r in hist_df.collect()]
        n_feat = max(len(features), 1)
        tot_pos = sum(h[3] for h in hist if h[2] > 0) / n_feat
        tot_neg = sum(h[3] for h in hist if h[2] < 0) / n_feat
        if tot_pos + tot_neg == 0:
            break
        stump = _best_stump(hist, thresholds, tot_pos, tot_neg, rnd)
        if stump is None:
            break
        e = stump.error
        if cost_factor is not None:
            if e >= 0.5:
                break
            stump.alpha = 0.5 * math.log((1 - e) / (e + 1e-10))
        else:
            e = min(max(e, 1e-10), 1 - 1e-10)
            stump.alpha = 0.5 * math.log((1 - e) / e)
        stumps.append(stump)
        if state_dir:
            storage.write_small_text(spark, f"{state_dir}/r{rnd:04d}.json", json.dumps(asdict(stump)))
        if cost_factor is None and stump.error <= 1e-10:
            break
    if state_dir:
        storage.write_small_text(spark, f"{state_dir}/finished.json", json.dumps({"rounds": len(stumps)}))
    return stumps


def round_weights(
    train: DataFrame, stumps: list[Stump], features: list[str], key: str, label: str = "label",
    cost_factor: float | None = None,
) -> DataFrame:
    """``key`` and the row's weight at the start and after each round; each round's weights sum to 1."""
    sign = F.when(F.col(label) > 0.5, F.lit(1.0)).otherwise(F.lit(-1.0))
    counts = {r[0]: r[1] for r in train.groupBy(sign).count().collect()}
    smaller = min(counts, key=lambda k: (counts[k], k)) if counts and cost_factor is not None else None
    costs = F.array(*(F.lit(s.alpha) * _cost(s, features, sign, smaller, cost_factor or 1.0) for s in stumps))
    # One running sum over the rounds: a column for each round would repeat the terms of all rounds before it.
    logs = F.aggregate(
        costs.cast("array<double>"), F.array(F.lit(0.0)),
        lambda done, cost: F.concat(done, F.array(F.element_at(done, -1) + cost)),
    )
    rows = train.select(key, F.transform(logs, F.exp).alias("weights"))
    sums = rows.select(F.posexplode("weights").alias("i", "w")).groupBy("i").agg(F.sum("w").alias("total")).collect()
    totals = F.array(*(F.lit(t or 1.0) for _, t in sorted(map(tuple, sums))))
    return rows.select(key, F.zip_with("weights", totals, lambda w, total: w / total).alias("weights"))


def boosted_votes(df: DataFrame, stumps: list[Stump], features: list[str]) -> DataFrame:
    """Add ``total`` = sum of alpha * vote and ``probability`` of the positive class
    (alpha share of positive votes)."""
    total = F.lit(0.0)
    pos = F.lit(0.0)
    for s in stumps:
        v = vote(s, features)
        total = total + F.lit(s.alpha) * v
        pos = pos + F.when(v > 0, F.lit(s.alpha)).otherwise(F.lit(0.0))
    alpha_sum = sum(s.alpha for s in stumps)
    return df.withColumn("total", total).withColumn(
        "probability", (pos / F.lit(alpha_sum)) if alpha_sum else F.lit(0.5)
    )
