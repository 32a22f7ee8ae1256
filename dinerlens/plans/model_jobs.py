"""Model jobs: usefulness classifiers, boosting, photo heads, fusion, evaluation."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from itertools import product
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.operators import boosting as B
from dinerlens.operators import documents as D
from dinerlens.operators import encoders as EN
from dinerlens.operators import index as IX
from dinerlens.operators import metrics as M
from dinerlens.operators import models as MO
from dinerlens.operators import neighbors as NB
from dinerlens.operators import reviews as RV
from dinerlens.operators import sampling as SM
from dinerlens.operators.broadcast import broadcast_if_small
from dinerlens.plans import feature_jobs as FJ
from dinerlens.plans import photo_jobs as PJ
from dinerlens.sources import storage
from dinerlens.sources import tables as T

FEATURES = FJ.MODEL_FEATURE_COLUMNS


def usefulness_frame(spark: SparkSession, root: str, unlabelled: bool = False) -> DataFrame:
    """Scaled model features, binary label and split per labelled review, or per review, persisted."""
    rows = FJ.scaled_model_features(FJ.model_rows(spark, root, unlabelled=unlabelled))
    rows = MO.binary_label(rows).select("review_id", "split", "useful_category", "label", *FEATURES)
    return MO.with_features(rows, FEATURES).persist()


def _model_dir(spark: SparkSession, name: str) -> str:
    return f"{storage.shared_root(spark)}/models/{name}/{uuid.uuid4().hex}"


def _logistic(spark: SparkSession, root: str, c: float = 0.05) -> tuple:
    """The fitted L2 logistic model and the frame it scores."""
    frame = MO.with_features(usefulness_frame(spark, root).drop("features"), FEATURES, intercept_column=True)
    train = frame.filter(F.col("split") == "train").persist()
    model = MO.fit_logistic_l2(train, c, train.count())
    MO.save_pipeline(model, _model_dir(spark, "logistic"))
    return model, frame


def train_logistic(spark: SparkSession, root: str, c: float = 0.05) -> DataFrame:
    return MO.binary_predictions(*_logistic(spark, root, c), ["review_id", "split"])


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    frame = usefulness_frame(spark, root)
    train = MO.balanced_weights(frame.filter(F.col("split") == "train"))
    model = MO.fit_forest(train)
    MO.save_pipeline(model, _model_dir(spark, "forest"))
    return MO.binary_predictions(model, frame, ["review_id", "split"])


def train_gbt(spark: SparkSession, root: str) -> DataFrame:
    frame = usefulness_frame(spark, root)
    model = MO.fit_gbt(frame.filter(F.col("split") == "train"))
    return MO.binary_predictions(model, frame, ["review_id", "split"])


BOOSTING_INPUTS = ("review.parquet", "reviewer.parquet", "business.parquet", "zip_income.parquet")


def _boosted(spark: SparkSession, root: str, cost_factor: float | None, rounds: int = 50) -> tuple[DataFrame, list]:
    """The model frame and its boosted stumps.

    Rounds and, with costs, the row weights of each round are kept in a folder named by the input files and the settings, so a stopped run
    goes on after its last round and a finished model isn't trained again.
    """
    frame = usefulness_frame(spark, root)
    train = frame.filter(F.col("split") == "train")
    settings = hashlib.sha1(repr((root, FEATURES, rounds, cost_factor)).encode()).hexdigest()[:12]
    version = storage.folder_version(spark, root, BOOSTING_INPUTS)
    folder = f"{storage.shared_root(spark)}/boosting/{version}-{settings}"
    stumps = B.boost(spark, train, FEATURES, rounds=rounds, cost_factor=cost_factor, state_dir=folder)
    if cost_factor is not None and storage.latest_snapshot(spark, f"{folder}/weights") is None:
        storage.write_snapshot(B.round_weights(train, stumps, FEATURES, "review_id", cost_factor=cost_factor),
                               f"{folder}/weights")
    return frame, stumps


def _vote_output(frame: DataFrame, stumps) -> DataFrame:
    voted = B.boosted_votes(frame, stumps, FEATURES)
    return voted.select(
        "review_id", "split",
        F.when(F.col("total") >= 0, F.lit(MO.POSITIVE)).otherwise(F.lit(MO.NEGATIVE)).alias("prediction"),
        "probability",
    )


def train_adaboost(spark: SparkSession, root: str) -> DataFrame:
    frame, stumps = _boosted(spark, root, None)
    return _vote_output(frame, stumps)


def train_adacost(spark: SparkSession, root: str) -> DataFrame:
    frame, stumps = _boosted(spark, root, 2.0)
    return _vote_output(frame, stumps)


def weighted_vote(spark: SparkSession, root: str) -> DataFrame:
    """Per review, the alpha-weighted sum of the cost-sensitive stumps' votes."""
    return B.boosted_votes(*_boosted(spark, root, 2.0), FEATURES).select(
        "review_id", "total",
        F.when(F.col("total") >= 0, F.lit(MO.POSITIVE)).otherwise(F.lit(MO.NEGATIVE)).alias("prediction"),
    )


def feature_importance(spark: SparkSession, root: str, top: int = 20, components: int = 8) -> DataFrame:
    """The forest's importances by input feature, largest first.

    The forest sees principal components; each passes its importance on to the input
    features in proportion to their absolute loadings, so importances still sum to 1.
    """
    frame = usefulness_frame(spark, root)
    train = MO.balanced_weights(frame.filter(F.col("split") == "train"))
    pca = PCA(k=components, inputCol="features", outputCol="reduced").fit(train)
    model = MO.fit_forest(pca.transform(train).drop("features").withColumnRenamed("reduced", "features"))
    loadings = np.abs(pca.pc.toArray())
    imp = (loadings / loadings.sum(axis=0)) @ model.featureImportances.toArray()
    rows = sorted(zip(FEATURES, imp), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame(
        [(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)], "rank int, feature string, importance double"
    )


def _weighted_f1(counts: list) -> float:
    """Support-weighted F1 from (label, prediction, count) rows."""
    labels = sorted({c[0] for c in counts} | {c[1] for c in counts})
    n = sum(c[2] for c in counts)
    total = 0.0
    for lab in labels:
        tp = sum(c[2] for c in counts if c[0] == lab and c[1] == lab)
        pred = sum(c[2] for c in counts if c[1] == lab)
        sup = sum(c[2] for c in counts if c[0] == lab)
        p = tp / pred if pred else 0.0
        r = tp / sup if sup else 0.0
        total += (2 * p * r / (p + r) if p + r else 0.0) * sup
    return total / n if n else 0.0


def _fold_predictions(folded: DataFrame, models: list[tuple]) -> DataFrame:
    """Rows counted by size, k, part, label and prediction for all ``models`` (size, fold, weights, intercept).

    ``part`` is ``val`` for the model's fold and ``train`` for the rows it was fitted on; others are left out.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            x = np.stack(batch["features"].to_numpy())
            for size, f, weights, intercept in models:
                held = batch["fold"] == f
                told = pd.DataFrame({
                    "part": np.where(held, "val", "train"), "label": batch["label"],
                    "prediction": (x @ weights + intercept > 0).astype(float),
                })[held | (batch["_u"] < size)]
                yield told.value_counts().reset_index(name="rows").assign(size=float(size), k=f)

    rows = folded.select("fold", "_u", "label", vector_to_array("features").alias("features"))
    scored = rows.mapInPandas(score, "size double, k int, part string, label double, prediction double, rows long")
    return scored.groupBy("size", "k", "part", "label", "prediction").agg(F.sum("rows").alias("count"))


def learning_curve(spark: SparkSession, root: str, sizes=(0.2, 0.4, 0.6, 0.8, 1.0), k: int = 5) -> DataFrame:
    """Mean train and validation weighted F1 of the L2 logistic model over k folds
    at growing shares of each fold's training rows (a seeded share of rows).

    Several models are fitted at a time, as one small fit leaves most of a cluster idle, and
    all are scored in one pass over the rows.
    """
    frame = usefulness_frame(spark, root).filter(F.col("split") == "train")
    folded = storage.checkpoint_table(
        SM.stratified_folds(frame, "useful_category", "review_id", k).withColumn(
            "_u", F.pmod(SM.seeded_order("review_id", 7), F.lit(1 << 30)) / float(1 << 30)
        )
    )
    settings = [(size, f) for size in sizes for f in range(k)]
    used = [(F.col("fold") != f) & (F.col("_u") < size) for size, f in settings]
    rows_used = folded.agg(*(F.count_if(rows).alias(f"n{i}") for i, rows in enumerate(used))).first()
    fits = [(size, f, rows, n) for (size, f), rows, n in zip(settings, used, rows_used) if n]

    def fit(size: float, f: int, rows: Column, n: int) -> tuple:
        model = MO.LogisticRegression(
            featuresCol="features", labelCol="label", regParam=1.0 / (0.05 * n), fitIntercept=True,
            standardization=False, maxIter=100, tol=1e-6,
        ).fit(folded.filter(rows))
        return size, f, model.coefficients.toArray(), model.intercept

    with ThreadPool(4) as pool:
        models = pool.starmap(fit, fits, chunksize=1)
    counts = _fold_predictions(folded, models).collect()
    groups: dict = {}
    for r in counts:
        groups.setdefault((r["size"], r["k"], r["part"]), []).append((r["label"], r["prediction"], r["count"]))
    rows = {}
    for (size, f, part), c in groups.items():
        rows.setdefault(size, {"train": [], "val": []})[part].append(_weighted_f1(c))
    out = [(float(sz), sum(v["train"]) / len(v["train"]), sum(v["val"]) / len(v["val"])) for sz, v in rows.items()]
    return spark.createDataFrame(out, "size double, train_f1 double, val_f1 double")


def _forest_inputs(train: DataFrame, sampler: str, reduction: str) -> tuple[DataFrame, list]:
    """Training rows after sampling, with class weights, and the stages that reduce their features."""
    rows = SM.undersample(train, "label", "review_id") if sampler == "undersample" else train
    rows = storage.checkpoint_table(MO.balanced_weights(rows).withColumn("unit", F.lit(1.0)))
    stages = [PCA(k=5, inputCol="features", outputCol="inputs").fit(rows)] if reduction == "pca5" else []
    return PipelineModel(stages).transform(rows), stages


def grid_search(spark: SparkSession, root: str, folds: int = 5, trees: tuple = (10, 40, 80),
                depths: tuple = (3, 6, 10)) -> DataFrame:
    """Five-fold search over 72 forest settings, scored by weighted F1, best first.

    Settings: sampler (none, undersample) x reduction (all features, PCA to 5) x trees x
    depth x class weights (none, balanced). Sampling, weights and the PCA are fitted on each
    fold's training rows only, so every setting is scored on the same untouched rows. One
    forest of the most trees and the greatest depth scores all smaller ones, which are parts of it. The
    best setting is fitted again on all training rows and saved; ``model`` is its folder.
    """
    frame = usefulness_frame(spark, root).filter(F.col("split") == "train")
    frame = storage.checkpoint_table(SM.stratified_folds(frame, "useful_category", "review_id", folds))

    def forest(reduction: str, n: int, depth: int, weights: str) -> RandomForestClassifier:
        return RandomForestClassifier(featuresCol="inputs" if reduction == "pca5" else "features", labelCol="label",
                                      numTrees=n, maxDepth=depth, weightCol=weights, seed=42)

    scores: dict[tuple, list[float]] = {}
    with ThreadPool(8) as pool:
        inputs = list(product(("none", "undersample"), ("all", "pca5")))
        settings = [(*i, *s) for i, s in product(inputs, product(trees, depths, ("unit", "weight")))]
        # Undersampled classes are equal, so balanced weights are all 1 and give the same forest.
        same = {(*i, w): (*i, "unit" if i[0] == "undersample" else w) for i, w in product(inputs, ("unit", "weight"))}
        for fold in range(folds):
            train, held = frame.filter(F.col("fold") != fold), frame.filter(F.col("fold") == fold)
            ready = dict(zip(inputs, pool.starmap(lambda s, r: _forest_inputs(train, s, r), inputs)))

            def score(sampler: str, reduction: str, weights: str) -> dict:
                rows, stages = ready[sampler, reduction]
                model = forest(reduction, max(trees), max(depths), weights).fit(rows)
                path = _model_dir(spark, "grid_search")
                model.write().save(path)
                return MO.smaller_forests(model, path, PipelineModel(stages).transform(held), trees, depths)

            distinct = sorted(set(same.values()))
            found = dict(zip(distinct, pool.starmap(score, distinct, chunksize=1)))
            for setting in settings:
                sampler, reduction, n, depth, weights = setting
                counts = found[same[sampler, reduction, weights]][n, depth]
                scores.setdefault(setting, []).append(_weighted_f1(counts))
    ranked = sorted((-float(np.mean(s)), setting) for setting, s in scores.items())
    best = ranked[0][1]
    rows, stages = _forest_inputs(frame, *best[:2])
    path = _model_dir(spark, "grid_search")
    PipelineModel([*stages, forest(*best[1:]).fit(rows)]).write().save(path)
    return spark.createDataFrame(
        [(*setting, -score, path if setting == best else None) for score, setting in ranked],
        "sampler string, reduction string, trees int, depth int, weights string, weighted_f1 double, model string",
    )


# --- photo heads ----------------------------------------------------------------------

SCENE_LABELS = ["drink", "food", "inside", "menu", "outside"]


def _scene_rows(spark: SparkSession, root: str) -> DataFrame:
    photos = T.read_table(spark, root, "photo").select("photo_id", "label", "ord")
    vecs = D.photo_vectors(T.vectors(spark, root))
    rows = photos.join(vecs, "photo_id", "inner")
    labels = storage.checkpoint_table(rows.select("photo_id", "label"))
    rows = SM.stratified_split(rows, "label", "photo_id", labels=labels)
    code = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(SCENE_LABELS))):
        code = F.when(F.col("label") == name, F.lit(float(i))).otherwise(code)
    return MO.vector_features(rows.withColumn("label_name", F.col("label")).withColumn("label", code), "vector")


def _scene_predictions(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    names = F.array(*[F.lit(n) for n in SCENE_LABELS])
    return scored.select(
        "photo_id", "split",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("prediction"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )


def train_embedding_head(spark: SparkSession, root: str) -> DataFrame:
    rows = _scene_rows(spark, root).persist()
    model = MO.fit_multinomial(rows.filter(F.col("split") == "train"))
    return _scene_predictions(model, rows)


def model_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Fit the scene head, save it with its metric history, then load and apply it in a new session.

    The new session shares nothing with the first but the files: model, history and photos.
    """
    folder = _model_dir(spark, "scene_head")
    photos = storage.write_snapshot(_scene_rows(spark, root), f"{folder}/photos")
    rows = spark.read.parquet(photos)
    model = MO.fit_multinomial(rows.filter(F.col("split") == "train"))
    MO.save_pipeline(model, f"{folder}/model")
    history = [(i + 1, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]
    spark.createDataFrame(history, "iteration int, objective double").write.parquet(f"{folder}/history")

    later = spark.newSession()
    restored = [tuple(r) for r in later.read.parquet(f"{folder}/history").orderBy("iteration").collect()]
    if restored != history:
        raise ValueError("metric history changed through save and load")
    rescored = _scene_predictions(MO.load_pipeline(f"{folder}/model", later), later.read.parquet(photos))
    after = spark.read.parquet(storage.write_snapshot(rescored, f"{folder}/predictions"))
    before = _scene_predictions(model, rows).select("photo_id", F.col("prediction").alias("before"))
    return before.join(after.select("photo_id", F.col("prediction").alias("after")), "photo_id", "inner")


def epoch_metrics(spark: SparkSession, root: str, epochs: int = 5, step: int = 3) -> DataFrame:
    """Per-epoch loss and accuracy of the scene head, an epoch being ``step`` more
    solver iterations; the 20% test rows act as the validation split."""
    rows = _scene_rows(spark, root).persist()
    train = rows.filter(F.col("split") == "train")
    parts = []
    for e in range(1, epochs + 1):
        model = MO.fit_multinomial(train, max_iter=e * step)
        scored = model.transform(rows)
        parts.append(scored.select(
            F.lit(e).alias("epoch"),
            F.when(F.col("split") == "test", "val").otherwise("train").alias("split"),
            F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1).alias("p_true"),
            (F.col("prediction") == F.col("label")).alias("correct"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return M.epoch_metrics(out)


def train_dish_head(spark: SparkSession, root: str) -> DataFrame:
    scores = T.read_table(spark, root, "dish_score")
    labelled = scores.filter(F.col("true_class").isNotNull())
    split = SM.stratified_split(labelled, "true_class", "photo_id").select("photo_id", "split")
    rows = MO.vector_features(scores, "logits").join(split, "photo_id", "left").withColumn(
        "label", F.col("true_class").cast("double")
    ).persist()
    model = MO.fit_multinomial(rows.filter(F.col("split") == "train"))
    classes = broadcast_if_small(PJ.scan_class_list(spark, root))
    scored = model.transform(rows).select("photo_id", F.col("prediction").cast("int").alias("prediction"))
    return scored.join(classes, F.col("prediction") == F.col("class_id"), "left").select(
        "photo_id", "prediction", F.col("class_name").alias("prediction_name")
    )


def train_fusion(spark: SparkSession, root: str) -> DataFrame:
    """Price tier from the photo vector joined with a hashed vector of the summary.

    A photo without a stored vector, or without a summary, has zeros in that part.
    """
    data = PJ.photo_dataset_frames(spark, root)["dataset"]
    return fuse_and_classify(data.join(D.photo_vectors(T.vectors(spark, root)), "photo_id", "left"))


def fuse_and_classify(rows: DataFrame) -> DataFrame:
    """Fit on the train rows of (photo_id, split, tier, summary, vector) and score all rows."""
    no_vector = F.array_repeat(F.lit(0.0).cast("float"), IX.VECTOR_DIMENSIONS)
    rows = EN.hashed_text_vectors(rows, "summary", "text_vector")
    # The last feature is constant: it takes the place of a free intercept.
    fused = rows.withColumn("fused", F.concat(F.coalesce("vector", no_vector), "text_vector", F.array(F.lit(1.0))))
    fused = storage.checkpoint_table(
        MO.vector_features(fused, "fused").select("photo_id", "split", F.col("tier").cast("double").alias("label"), "features")
    )
    train = fused.filter(F.col("split") == "train")
    model = MO.fit_logistic_l2(train, 1.0, train.count())
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(fused).select(
        "photo_id", "split", (p > 0.5).cast("int").alias("prediction"), p.alias("probability")
    )


def embed_text(spark: SparkSession, root: str, make_encoder: Callable | None = None) -> DataFrame:
    """Vectors of review texts, profile sentences and queries, by the encoder that
    ``make_encoder`` loads in each worker (see ``encoders.encoded_text``) or else hashed ones."""
    reviews = T.reviews(spark, root).select(F.lit("review").alias("source"), F.col("review_id").alias("id"),
                                             F.col("text"))
    profiles = D.profile_sentences(T.businesses(spark, root)).select(
        F.lit("profile").alias("source"), F.col("business_id").alias("id"),
        F.array_join("profile_text_list", " ").alias("text"))
    queries = T.read_table(spark, root, "search_query").select(
        F.lit("query").alias("source"), F.col("query_id").cast("string").alias("id"), F.col("query").alias("text"))
    texts = reviews.unionByName(profiles).unionByName(queries)
    vectors = EN.encoded_text(texts, "text", make_encoder) if make_encoder else EN.hashed_text_vectors(texts, "text")
    return vectors.select("source", "id", "vector")


# --- evaluation -----------------------------------------------------------------------


def _long_metrics(rows: DataFrame, split: str, part: str, name, metrics: list[str]) -> DataFrame:
    """One (split, part, name, metric, value) row per metric column."""
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return rows.select(F.lit(split).alias("split"), F.lit(part).alias("part"), name.cast("string").alias("name"),
                       F.explode(F.array(*entries)).alias("_m")).select("split", "part", "name", "_m.*")


def evaluate_classifier(spark: SparkSession, root: str, reasons: int = 3) -> DataFrame:
    """Everything about the L2 logistic model in one table of (split, part, name, metric, value).

    Parts: ``report`` (per class), ``confusion`` (name: actual class, metric: predicted class),
    ``roc`` and ``pr`` (points by threshold), ``summary`` (AUC, best threshold and its macro F1),
    ``importance`` (weight per scaled feature) and ``explanation`` (per test review, the
    ``reasons`` features that moved its log-odds most, and by how much).
    """
    model, frame = _logistic(spark, root)
    preds = storage.checkpoint_table(
        MO.binary_predictions(model, frame, ["review_id", "split", "useful_category", *FEATURES])
    )
    test, positive = preds.filter(F.col("split") == "test"), F.col("useful_category") == MO.POSITIVE
    parts = []
    for split in ("train", "test"):
        rows = preds.filter(F.col("split") == split)
        report = M.classification_report(rows, "useful_category", "prediction")
        parts.append(_long_metrics(report, split, "report", F.col("class"), ["precision", "recall", "f1", "support"]))
        parts.append(rows.groupBy("useful_category", "prediction").count().select(
            F.lit(split), F.lit("confusion"), "useful_category", "prediction", F.col("count").cast("double")))
    roc = storage.checkpoint_table(M.roc_curve(test, "probability", positive))
    parts.append(_long_metrics(roc, "test", "roc", F.col("threshold"), ["fpr", "tpr"]))
    curve = M.pr_curve(test, "probability", positive)
    parts.append(_long_metrics(curve, "test", "pr", F.col("threshold"), ["precision", "recall"]))
    parts.append(_long_metrics(roc.limit(1), "test", "summary", F.lit("roc"), ["auc"]))
    best = M.tune_threshold(test, "probability", positive)
    parts.append(_long_metrics(best, "test", "summary", F.lit("threshold"), ["threshold", "macro_f1"]))
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    parts.append(spark.createDataFrame([("train", "importance", f, "weight", w) for f, w in weights.items()],
                                       "split string, part string, name string, metric string, value double"))
    moved = F.array(*[F.struct(F.abs(F.col(f) * w).alias("size"), F.lit(f).alias("metric"),
                               (F.col(f) * w).alias("value")) for f, w in weights.items()])
    most = F.slice(F.sort_array(moved, asc=False), 1, reasons)
    parts.append(test.select(F.lit("test"), F.lit("explanation"), "review_id", F.explode(most).alias("_e")).select(
        "test", "explanation", "review_id", "_e.metric", "_e.value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _surrogate_weights(x: np.ndarray, coefficients: np.ndarray, seed: int, samples: int) -> np.ndarray:
    """Weights of a ridge fit to the logistic model's scores around ``x``, near copies counting more.

    ``coefficients`` end with the constant's. The first copy is ``x`` itself, the others have
    normal noise drawn from ``seed``, so a retried task draws the same.
    """
    moved = np.random.default_rng(seed).standard_normal((samples, len(x)))
    moved[0] = 0
    scores = 1 / (1 + np.exp(-((x + moved) @ coefficients[:-1] + coefficients[-1])))
    width = 0.75 * np.sqrt(len(x))
    near = np.sqrt(np.exp(-(moved**2).sum(axis=1) / width**2))
    a = np.c_[moved, np.ones(samples)] * near[:, None]
    return np.linalg.solve(a.T @ a + np.eye(a.shape[1]), a.T @ (scores * near))[:-1]


def local_explanations(spark: SparkSession, root: str, samples: int = 200, top: int = 10) -> DataFrame:
    """Per review, labelled or not, the ten features with the largest local-surrogate weights.

    The logistic model is fitted on the train rows. Each review is perturbed ``samples`` times
    (Gaussian noise per feature, fixed by its id), the model scores the copies, and a weighted
    ridge fit gives each feature's local contribution, all within the task that reads the review.
    """
    frame = MO.with_features(usefulness_frame(spark, root, unlabelled=True).drop("features"), FEATURES,
                             intercept_column=True)
    train = frame.filter(F.col("split") == "train")
    coefficients = MO.fit_logistic_l2(train, 0.05, train.count()).coefficients.toArray()

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            values = batch[FEATURES].to_numpy(dtype=float)
            weights = np.array([_surrogate_weights(x, coefficients, seed, samples)
                                for x, seed in zip(values, batch["seed"].to_numpy(np.int64).view(np.uint64).tolist())])
            order = np.argsort(-np.abs(weights), axis=1, kind="stable")[:, :top]
            yield pd.DataFrame({
                "review_id": np.repeat(batch["review_id"].to_numpy(), order.shape[1]),
                "rank": np.tile(np.arange(1, order.shape[1] + 1), len(batch)),
                "feature": np.array(FEATURES)[order].ravel(),
                "weight": np.take_along_axis(weights, order, axis=1).ravel(),
            })

    expl = frame.select("review_id", F.xxhash64("review_id").alias("seed"), *FEATURES).mapInPandas(
        explain, "review_id string, rank int, feature string, weight double")
    text = T.reviews(spark, root).select("review_id", "text")
    return expl.join(text, "review_id", "left")


# --- neighbours -------------------------------------------------------------------------


BINARY_TARGETS = ["price_binary", "attire_binary"]


def _neighbour_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = FJ.model_rows(spark, root, complete=True)
    vec = F.array(*[F.col(c).cast("double") for c in RV.MODEL_NUMERIC_COLUMNS])
    return rows.select("review_id", "split", "useful_category", *BINARY_TARGETS, vec.alias("x"))


def knn_impute(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Missing price and attire codes filled by the majority of the 5 nearest known
    train rows (unscaled numeric predictors)."""
    rows = storage.checkpoint_table(_neighbour_rows(spark, root))
    out = rows.select("review_id", *BINARY_TARGETS)
    for col in BINARY_TARGETS:
        refs = rows.filter((F.col("split") == "train") & F.col(col).isNotNull())
        missing = rows.filter(F.col(col).isNull())
        nn = NB.knn_join(missing, refs, "x", k, "review_id", "review_id", payload=[col])
        filled = NB.majority_vote(nn, col).select(F.col("qid").alias("review_id"), F.col(col).alias(f"_f_{col}"))
        out = out.join(filled, "review_id", "left").withColumn(col, F.coalesce(F.col(col), F.col(f"_f_{col}"))).drop(
            f"_f_{col}"
        )
    return out.select("review_id", F.col("price_binary").cast("int"), F.col("attire_binary").cast("int"))


def knn_cv_accuracy(spark: SparkSession, root: str, k: int = 5, folds: int = 5) -> DataFrame:
    rows = storage.checkpoint_table(_neighbour_rows(spark, root))
    out = None
    for col in BINARY_TARGETS:
        known = rows.filter((F.col("split") == "train") & F.col(col).isNotNull())
        # Stored, as the neighbour join reads it several times and the scores once more.
        folded = storage.checkpoint_table(
            SM.stratified_folds(known.select("review_id", "x", col), col, "review_id", folds))
        nn = NB.knn_join(folded, folded, "x", k, "review_id", "review_id", payload=[col], group="fold")
        pred = NB.majority_vote(nn, col).select(F.col("qid").alias("review_id"), F.col(col).alias("_pred"))
        scored = folded.join(pred, "review_id").groupBy("fold").agg(
            F.avg((F.col("_pred") == F.col(col)).cast("double")).alias("accuracy")
        )
        mean = scored.agg(F.avg("accuracy").alias("accuracy")).select(F.lit(-1).alias("fold"), "accuracy")
        part = scored.unionByName(mean).select(F.lit(col).alias("column_name"), F.col("fold").cast("int"), "accuracy")
        out = part if out is None else out.unionByName(part)
    return out


def _resample_rows(spark: SparkSession, root: str) -> DataFrame:
    labelled = FJ.split_labels(spark, root).select("review_id", "useful_category")
    numeric = FJ.RJ.coerce_numeric_dropna(spark, root)
    vec = F.array(*[F.col(c) for c in RV.MODEL_NUMERIC_COLUMNS])
    return storage.checkpoint_table(labelled.join(numeric, "review_id").select("review_id", "useful_category",
                                                                              vec.alias("features")))


def oversample_smote(spark: SparkSession, root: str) -> DataFrame:
    return NB.smote(_resample_rows(spark, root), "useful_category", "review_id", "features")


def oversample_adasyn(spark: SparkSession, root: str) -> DataFrame:
    rows = _resample_rows(spark, root)
    counts = sorted(((r[1], r[0]) for r in rows.groupBy("useful_category").count().collect()))
    if len(counts) < 2:
        return rows.select(F.lit(False).alias("synthetic"), "useful_category", "features")
    return NB.adasyn(rows, "useful_category", "review_id", "features", counts[0][1], counts[-1][1])
