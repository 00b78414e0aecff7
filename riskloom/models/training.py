"""Training and comparison of the four class-weighted classifiers.

Every model sees the same stratified split and the same standardisation fitted
on the training rows.  Logistic regression, the decision tree and the random
forest use balanced weights; boosted trees weigh risky rows n_safe / n_risky.
The winner is the model with the highest F1 on the held-out rows (ties to the
alphabetically first name).

MLlib's objectives and tree learners are used as they are, but for boosted trees:

* logistic regression minimises ``sum_i w_i logloss_i + 0.5 |beta|^2`` (the L2
  penalty with C = 1, intercept unpenalised) by setting
  ``regParam = 1 / sum(w)`` with ``standardization=False``;
* the decision tree is grown to MLlib's depth limit (30);
* boosted trees are first-order gradient boosting with log loss (``boosting``).

The deep learners (tree and forest) cache node ids between levels
(``cacheNodeIds``), which keeps deep trees from being shipped to the executors
at every level; the session's checkpoint folder bounds that cache's lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.boosting import fit_boosted_trees
from riskloom.models.features import KEY, LABEL
from riskloom.models.scaling import collect_stats, scaled_name, scaler_stats, scaling_sql
from riskloom.models.weights import class_weights, with_weight

SEED = 42
LOGISTIC = "Logistic Regression"
TREE = "Decision Tree"
FOREST = "Random Forest"
BOOSTED = "Boosted Trees"
MODEL_NAMES = [LOGISTIC, TREE, FOREST, BOOSTED]

# The most feature rows of one task, and the fewest for which another task pays.
MOST_ROWS = 250_000
FEWEST_ROWS = 25_000


@dataclass(frozen=True)
class ModelSettings:
    """Full-size defaults; callers may pass smaller, stated settings."""

    logistic_max_iter: int = 1000
    logistic_tol: float = 1e-10
    tree_max_depth: int = 30
    tree_max_bins: int = 256
    forest_trees: int = 100
    forest_max_depth: int = 6
    boost_rounds: int = 100
    boost_depth: int = 6
    boost_rate: float = 0.3
    models: tuple[str, ...] = field(default=tuple(MODEL_NAMES))


def assembler(n_features: int) -> VectorAssembler:
    return VectorAssembler(inputCols=[scaled_name(i) for i in range(n_features)], outputCol="features")


def scaler_stage(stats: list[tuple[str, float, float]]) -> SQLTransformer:
    return SQLTransformer(statement=scaling_sql(stats))


def make_classifier(name: str, settings: ModelSettings, weight_sum: float | None = None):
    common = dict(featuresCol="features", labelCol=LABEL, weightCol="weight")
    if name == LOGISTIC:
        return LogisticRegression(
            maxIter=settings.logistic_max_iter, tol=settings.logistic_tol,
            regParam=1.0 / weight_sum, elasticNetParam=0.0, standardization=False,
            fitIntercept=True, family="binomial", **common,
        )
    if name == TREE:
        return DecisionTreeClassifier(maxDepth=settings.tree_max_depth, maxBins=settings.tree_max_bins,
                                      impurity="gini", seed=SEED, cacheNodeIds=True, **common)
    if name == FOREST:
        return RandomForestClassifier(numTrees=settings.forest_trees, maxDepth=settings.forest_max_depth,
                                      maxBins=settings.tree_max_bins, featureSubsetStrategy="sqrt",
                                      bootstrap=True, impurity="gini", seed=SEED, cacheNodeIds=True, **common)
    raise ValueError(f"unknown model {name!r}")


def spread(rows: DataFrame, n: int, key: str = KEY) -> DataFrame:
    """``rows``, ``n`` in all, dealt by ``key`` over enough tasks for all cores and for a task's memory.

    Feature rows take very little space in a file, so many of them would be read by
    one task, but a learner holds them at a hundred times that size.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(ceil(n / MOST_ROWS), min(cores, n // FEWEST_ROWS))
    return rows.repartition(parts, key).sortWithinPartitions(key) if parts > 1 else rows


def weight_kind(name: str) -> str:
    return "positive_weight" if name == BOOSTED else "balanced_weight"


def fit_models(train: DataFrame, stats: list[tuple[str, float, float]], names: Sequence[str],
               settings: ModelSettings) -> dict[str, PipelineModel]:
    """Fit scaler projection + assembler + classifier on ``train`` for each of ``names``.

    The learners read their rows several times, so these are scaled once for all and
    kept meanwhile.
    """
    weights = class_weights(train, LABEL)
    kinds = sorted({weight_kind(name) for name in names})
    # The weight totals (the logistic penalty's scale) follow from the class counts.
    totals = weights.agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(kind)).alias(kind) for kind in kinds]).first()
    weighted = train
    for kind in kinds:
        weighted = with_weight(weighted, weights, kind).withColumnRenamed("weight", f"_{kind}")
    prepare = PipelineModel([scaler_stage(stats), assembler(len(stats))])
    rows = prepare.transform(spread(weighted, totals["n"] or 0)).select("features", LABEL, *[f"_{kind}" for kind in kinds]).persist()
    fitted = {}
    try:
        for name in names:
            own = rows.select("features", LABEL, F.col(f"_{weight_kind(name)}").alias("weight"))
            if name == BOOSTED:
                model = fit_boosted_trees(own, LABEL, settings.boost_rounds, settings.boost_depth, settings.boost_rate,
                                          settings.tree_max_bins, SEED)
            else:
                model = make_classifier(name, settings, float(totals[weight_kind(name)]) if name == LOGISTIC else None).fit(own)
            fitted[name] = PipelineModel([*prepare.stages, model])
    finally:
        rows.unpersist()
    return fitted


def fit_scaled_model(train: DataFrame, features: list[str], name: str, settings: ModelSettings,
                     stats: list[tuple[str, float, float]] | None = None) -> PipelineModel:
    """Fit one model on ``train``.

    ``stats`` defaults to statistics of ``train`` itself.
    """
    if stats is None:
        stats = collect_stats(scaler_stats(train, features))
    return fit_models(train, stats, [name], settings)[name]


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Hard 0/1 predictions next to the ``keep`` columns."""
    return model.transform(df).select(*keep, F.col("prediction").cast("int").alias("prediction"))


def risk(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """The probability of being risky next to the ``keep`` columns."""
    return model.transform(df).select(*keep, vector_to_array("probability")[1].alias("risk"))


def logistic_coefficients(model: PipelineModel, features: list[str]) -> DataFrame:
    """(feature, coefficient) rows plus the intercept, from a fitted pipeline."""
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return SparkSession.getActiveSession().createDataFrame(rows, "feature string, coefficient double")


@dataclass
class Comparison:
    """Result of ``compare_models``: metrics, fitted models and shared inputs."""

    metrics: DataFrame
    models: dict[str, PipelineModel]
    stats: list[tuple[str, float, float]]
    features: list[str]
    best: str


def compare_models(train: DataFrame, test: DataFrame, features: list[str],
                   settings: ModelSettings = ModelSettings()) -> Comparison:
    """Fit every model on ``train``, score ``test`` and tabulate the metrics.

    The test predictions of all models are unioned and evaluated in one aggregate.
    """
    from riskloom.models.metrics import best_model, evaluate

    stats = collect_stats(scaler_stats(train, features))
    fitted = fit_models(train, stats, settings.models, settings)
    scored = None
    for name, model in fitted.items():
        p = predict(model, test, [LABEL]).select(F.lit(name).alias("model"), F.col(LABEL).alias("label"), "prediction")
        scored = p if scored is None else scored.unionByName(p)
    metrics = evaluate(scored, "model").select("model", "accuracy", "precision", "recall", "f1", "roc_auc")
    metrics = train.sparkSession.createDataFrame(metrics.collect(), metrics.schema)  # one row for each model
    best = best_model(metrics).first()["model"]
    return Comparison(
        metrics.withColumn("selected", F.col("model") == F.lit(best)), fitted, stats, features, best
    )
