"""Feature table, split, scaling, training, selection and batch scoring.

Training settings default to the full model sizes in ``ModelSettings``.
The selected model is saved once per session and tables folder as a bundle
under the session's checkpoint folder; scoring jobs load that bundle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import registry as RG
from riskloom.models import training as T
from riskloom.models.bundle import ModelBundle, load_model, save_model
from riskloom.models import features as FT
from riskloom.models.features import KEY, LABEL, feature_columns, table_columns
from riskloom.models.metrics import cutoff_table
from riskloom.models.sampling import stratified_split as split_rows
from riskloom.models.scaling import scaler_stats as stats_of
from riskloom.models.early_warning import fit_early_warning, warning_inputs
from riskloom.operators import requests as RQ
from riskloom.operators.cleaning import first_by_key
from riskloom.operators.explanations import explain_rejections as explained
from riskloom.operators.labels import account_months
from riskloom.operators.predictions import utc_day
from riskloom.plans.common import applications, credit_record, labelled
from riskloom.plans.decisions import append_decisions, form_levels, requests, valid_request_candidates
from riskloom.session import new_work_dir, stored
from riskloom.sources.csv import write_headered_csv
from riskloom.sources.tables import read_table

class Selection(NamedTuple):
    """The last model selection: its folder, the saved winner and all fitted models."""

    folder: str
    bundle: ModelBundle
    comparison: T.Comparison


# Per application, tables folder and settings.
_SELECTED: dict[tuple[str, str, T.ModelSettings], Selection] = {}


def feature_table(spark: SparkSession, root: str):
    """(feature table, vocabulary table, Vocabulary) of the labelled applicants."""
    return FT.prepare_feature_table(applications(spark, root), credit_record(spark, root))


def prepare_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One numeric row per labelled applicant: ID, inputs, TARGET, years, dummies."""
    table, _, _ = feature_table(spark, root)
    return table


def request_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid, distinct scoring requests encoded as model features.

    The dummy vocabulary is the one fitted on the labelled applicants, so the
    columns are exactly the model's inputs in training order.
    """
    _, _, vocab = feature_table(spark, root)
    checked = RQ.with_reasons(requests(spark, root), form_levels(spark, root))
    return RQ.request_features(checked.where("valid"), feature_columns(vocab), vocab.dummy_columns()).distinct()


def split_features(spark: SparkSession, root: str):
    """Feature table with a ``split`` column, stored, plus the vocabulary."""
    table, _, vocab = feature_table(spark, root)
    return stored(T.spread(split_rows(table, LABEL, KEY), table.count()), "split-features"), vocab


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """(ID, TARGET, split) for every labelled applicant."""
    return split_rows(labelled(spark, root, []).select(KEY, LABEL), LABEL, KEY)


def scaler_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of every feature over all feature rows."""
    table, _, vocab = feature_table(spark, root)
    layout = table_columns(vocab)
    feats = feature_columns(vocab)
    return stats_of(table, feats, [layout.index(f) + 1 for f in feats])


def train_logistic(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Coefficients of the balanced, L2-penalised logistic regression fitted
    on all feature rows standardised with their own statistics."""
    table, _, vocab = feature_table(spark, root)
    feats = feature_columns(vocab)
    model = T.fit_scaled_model(table, feats, T.LOGISTIC, settings)
    return T.logistic_coefficients(model, feats)


def _fit_one(spark: SparkSession, root: str, name: str, settings: T.ModelSettings) -> DataFrame:
    rows, vocab = split_features(spark, root)
    feats = feature_columns(vocab)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = T.fit_scaled_model(train, feats, name, settings)
    return T.predict(model, test, [KEY, LABEL])


def train_decision_tree(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Test-row predictions of the balanced decision tree."""
    return _fit_one(spark, root, T.TREE, settings)


def train_random_forest(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Test-row predictions of the balanced random forest."""
    return _fit_one(spark, root, T.FOREST, settings)


def train_boosted_trees(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Test-row predictions of boosted trees with the risky-class weight."""
    return _fit_one(spark, root, T.BOOSTED, settings)


def select_model(spark: SparkSession, root: str, out_dir: str,
                 settings: T.ModelSettings = T.ModelSettings()) -> tuple[T.Comparison, ModelBundle]:
    """Fit all models, compare them on the test rows and save the winner.

    Writes under ``out_dir``: ``bundle/`` (pipeline and manifest),
    ``comparison/`` (headered CSV) and ``registry/`` (one row per model:
    name, algorithm, accuracy to three places, artifact path or null).
    """
    rows, vocab = split_features(spark, root)
    feats = feature_columns(vocab)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    comparison = T.compare_models(train, test, feats, settings)
    bundle = ModelBundle(comparison.models[comparison.best], comparison.best, feats, vocab, comparison.stats)
    bundle_path = f"{out_dir}/bundle"
    save_model(bundle, bundle_path)
    write_headered_csv(comparison.metrics.coalesce(1), f"{out_dir}/comparison")
    registry = comparison.metrics.select(
        F.concat(F.col("model"), F.lit(" Model")).alias("model_name"),
        F.col("model").alias("algorithm_type"),
        F.round("accuracy", 3).alias("accuracy"),
        F.when(F.col("selected"), F.lit(bundle_path)).alias("model_file"),
    )
    registry.write.mode("append").parquet(f"{out_dir}/registry")
    return comparison, bundle


def selection(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> Selection:
    """The last model selection for ``root`` in this session, training once when
    there is none."""
    key = (spark.sparkContext.applicationId, root, settings)
    if key not in _SELECTED:
        out = new_work_dir(spark, "model")
        comparison, bundle = select_model(spark, root, out, settings)
        _SELECTED[key] = Selection(out, bundle, comparison)
    return _SELECTED[key]


def selected_model_dir(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> str:
    """Folder of the last model selection for ``root`` in this session."""
    return selection(spark, root, settings).folder


def selected_bundle_path(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> str:
    """Path of the saved best model for ``root``."""
    return f"{selected_model_dir(spark, root, settings)}/bundle"


def train_and_select_model(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Comparison of the four classifiers with the selected one flagged."""
    out = new_work_dir(spark, "model")
    comparison, bundle = select_model(spark, root, out, settings)
    _SELECTED[(spark.sparkContext.applicationId, root, settings)] = Selection(out, bundle, comparison)
    return comparison.metrics


def model_registry(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Registry rows of the last model selection: one per trained model with
    its name, algorithm, accuracy to three places and artifact path (null for
    models that were not saved)."""
    return spark.read.parquet(f"{selected_model_dir(spark, root, settings)}/registry")


def model_bundle_roundtrip(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Predictions of the in-memory winner and of its reloaded bundle, per
    labelled applicant; the two must agree on every row.  The session's last
    selection is used (trained first when there is none)."""
    out, bundle, _ = selection(spark, root, settings)
    loaded = load_model(spark, f"{out}/bundle")
    table, _, _ = feature_table(spark, root)
    saved = T.predict(bundle.model, table, [KEY]).withColumnRenamed("prediction", "prediction_saved")
    again = T.predict(loaded.model, table, [KEY]).withColumnRenamed("prediction", "prediction_loaded")
    return saved.join(again, KEY)


def score_request_batch(spark: SparkSession, root: str, out_path: str | None = None,
                        settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Decision or rejection reasons for every distinct scoring request.

    Loads the saved bundle once, scores in one narrow plan and writes the
    decisions as a Parquet table (under the work folder unless ``out_path``).
    """
    bundle = load_model(spark, selected_bundle_path(spark, root, settings))
    # Copies are identical, so rows are scored where they lie and only the
    # small decision rows are deduplicated.
    scored = RQ.score_requests(requests(spark, root), bundle, form_levels(spark, root)).distinct()
    out_path = out_path or new_work_dir(spark, "decisions") + "/decisions"
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_requests_lenient(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Decisions on every distinct request that the web handler would answer,
    whatever the form's ranges and options, by the saved best model."""
    bundle = load_model(spark, selected_bundle_path(spark, root, settings))
    return RQ.score_requests_lenient(requests(spark, root), bundle).distinct()


def explain_rejections(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """The answers that counted against each rejected request, by the saved best model."""
    bundle = load_model(spark, selected_bundle_path(spark, root, settings))
    checked = RQ.with_reasons(requests(spark, root), form_levels(spark, root)).where("valid")
    encoded = RQ.request_features(checked, bundle.features, bundle.vocabulary.dummy_columns())
    return explained(encoded.dropDuplicates(["request_id"]), bundle)


def early_warning_model(spark: SparkSession, root: str, out_path: str | None = None,
                        settings: T.ModelSettings = T.ModelSettings(), horizon: int = 12) -> DataFrame:
    """Chance of a default within a year for the accounts of the last month whose outcome is known.

    The model is fitted on months at least a year older.  Under ``out_path`` (a
    new work folder unless given) it is saved as ``model``, and ``current_risk``
    holds the chance of every account that is open in the latest month.
    """
    out_path = out_path or new_work_dir(spark, "early-warning")
    months = stored(account_months(credit_record(spark, root), horizon), "account-months")
    latest = credit_record(spark, root).agg(F.max("MONTHS_BALANCE")).first()[0]
    tested = months.where(F.col("as_of_month") <= latest - horizon).agg(F.max("as_of_month")).first()[0]
    applicants = stored(first_by_key(applications(spark, root), KEY), "first-applications")
    model, vocabulary = fit_early_warning(months.where(F.col("as_of_month") <= tested - horizon), applicants, settings)
    model.write().save(f"{out_path}/model")

    def chances(month: int, keep: list[str]) -> DataFrame:
        rows = warning_inputs(months.where(F.col("as_of_month") == month), applicants, vocabulary)
        return T.risk(model, rows, keep).withColumnRenamed("risk", "default_risk")

    chances(latest, [KEY]).write.parquet(f"{out_path}/current_risk")
    return chances(tested, [KEY, LABEL])


# How the registry names the algorithm of each model.
ALGORITHMS = {T.LOGISTIC: "Logistic Regression", T.TREE: "Decision Tree", T.FOREST: "Random Forest", T.BOOSTED: "Gradient Boosted Trees"}


def register_selection(spark: SparkSession, run: Selection, registry: str) -> dict[str, int]:
    """Append the models of a training run to ``registry``; new ids by model name."""
    accuracy = {r["model"]: r["accuracy"] for r in run.comparison.metrics.collect()}
    names = [name for name in ALGORITHMS if name in accuracy]
    return dict(zip(names, RG.register(spark, registry, [
        (f"{name} Model", ALGORITHMS[name], round(accuracy[name], 3), f"{run.folder}/bundle" if name == run.comparison.best else None) for name in names])))


def register_trained_models(spark: SparkSession, root: str, registry: str | None = None,
                            settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """The registry after the models of the last training run were appended.

    Without a ``registry`` folder a new one starts from the registered models.
    """
    if registry is None:
        registry = new_work_dir(spark, "registry")
        RG.start_registry(read_table(spark, root, "ml_model"), registry)
    new = register_selection(spark, selection(spark, root, settings), registry)
    return RG.read_registry(spark, registry).withColumn("is_new", F.col("model_id").isin(*new.values()))


def append_new_decisions(spark: SparkSession, root: str, store: str | None = None,
                         settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Score the first valid request of every new applicant and append the decisions.

    Without a ``store`` folder a new one starts from the stored decisions.  Each
    decision names the registered model that made it.
    """
    if store is None:
        store = f"{new_work_dir(spark, 'prediction-store')}/decisions"
        read_table(spark, root, "approval_prediction").write.parquet(store)
    run = selection(spark, root, settings)
    registry = new_work_dir(spark, "registry")
    RG.start_registry(read_table(spark, root, "ml_model"), registry)
    model_id = register_selection(spark, run, registry)[run.comparison.best]
    bundle, levels = load_model(spark, f"{run.folder}/bundle"), form_levels(spark, root)

    def decide(kept: DataFrame) -> DataFrame:
        sent = requests(spark, root).join(kept.select("request_id"), "request_id", "left_semi")
        return RQ.score_requests(sent, bundle, levels).distinct()

    added = append_decisions(spark, store, valid_request_candidates(spark, root), decide, model_id)
    return added.select("request_id", "applicant_id", "prediction_id")


def approval_cutoff_table(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """What cut-offs from 5 to 95 per cent would approve, reject and miss, for each trained model."""
    models = selection(spark, root, settings).comparison.models
    rows, _ = split_features(spark, root)
    test = rows.where(F.col("split") == "test")
    scored = [T.risk(model, test, [LABEL]).select(F.lit(name).alias("model"), "risk", F.col(LABEL).alias("label")) for name, model in models.items()]
    return cutoff_table(reduce(DataFrame.unionByName, scored), range(5, 100, 5))


def daily_rejection_share_by_model(spark: SparkSession, root: str, settings: T.ModelSettings = T.ModelSettings()) -> DataFrame:
    """Share of each day's valid requests that every trained model would reject.

    The requests are checked and encoded once for all models.
    """
    run = selection(spark, root, settings)
    checked = RQ.with_reasons(requests(spark, root), form_levels(spark, root)).where("valid").withColumn("day", utc_day(F.col("submitted_at")))
    encoded = RQ.request_features(checked, run.bundle.features, run.bundle.vocabulary.dummy_columns(), keep=["day"])
    rows = stored(encoded.dropDuplicates(["request_id"]), "encoded-requests")
    decided = [T.predict(model, rows, ["day"]).withColumn("model", F.lit(name)) for name, model in run.comparison.models.items()]
    counts = reduce(DataFrame.unionByName, decided).groupBy("day", "model").agg(F.count("*").alias("n"), F.sum("prediction").alias("rejected"))
    return counts.withColumn("rejection_share", F.col("rejected") / F.col("n"))
