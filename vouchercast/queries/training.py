"""Train, tune and evaluate models on the training receipts."""

import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vouchercast.functions.values import predicted_label
from vouchercast.layout import LABEL_BY_TARGET, TARGETS
from vouchercast.models.candidates import (
    Candidate,
    make_forest_candidate,
    logistic,
    tree,
)
from vouchercast.models.exact_trees import exact_rules, trees_from_rules
from vouchercast.models.model import Model
from vouchercast.models.neural import (
    EPOCH_SCHEMA,
    FEEDFORWARD,
    SEQUENCE,
    Recipe,
    train_networks,
)
from vouchercast.models.scoring import score_by_model
from vouchercast.models.store import ModelStore
from vouchercast.operators.preparation import fit_preprocessor, with_compact_inputs
from vouchercast.operators.splits import key_columns
from vouchercast.plans import backtest, experiments
from vouchercast.plans.feature_build import build_scoring_table, build_training_features
from vouchercast.plans.model_inputs import ModelInputs
from vouchercast.plans.prediction import predict
from vouchercast.plans.selection import select_models
from vouchercast.plans.training import (
    ClassicTrainer,
    ensure_ensemble,
    train_classic,
    train_neural,
    train_with_curves,
)
from vouchercast.queries.common import new_outputs, open_tables, training_rows
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.runtime.workspace import (
    materialise,
    new_workspace_folder,
    get_workspace,
)
from vouchercast.sources.feature_tables import read_counted_features
from vouchercast.tuning.grids import FOREST_GRID, LOGISTIC_GRID, TREE_GRID, best_trial

DEFAULT_TARGET = "repur30"


def train_classic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a forest, a tree and a logistic regression per target; save and evaluate each best fit."""
    return train_classic(
        _build_model_inputs_from_table(spark, data_dir),
        _get_shared_model_set(spark, data_dir),
    )


def train_neural_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate a feed-forward network and a stacked LSTM per target."""
    return train_neural(
        _build_model_inputs_from_table(spark, data_dir),
        _get_shared_model_set(spark, data_dir),
    )


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ten networks, and return their loss and accuracy per epoch."""
    return train_with_curves(
        _build_model_inputs_from_table(spark, data_dir),
        _get_shared_model_set(spark, data_dir),
    )


def model_set_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained and trained ensembles, and release the more accurate one per target.

    Models that this application has already trained on the same data are reused, not retrained.
    """
    tables = open_tables(spark, data_dir)
    outputs = new_outputs(spark)
    build_training_features(tables, outputs)
    return select_models(outputs, tables, _get_shared_model_set(spark, data_dir))


def predict_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for the scoring receipts with newly trained models and write them to CSV.

    Models that this application has already trained on the same data are reused, not retrained.
    """
    tables = open_tables(spark, data_dir)
    outputs = new_outputs(spark)
    model_store = _get_shared_model_set(spark, data_dir)
    build_training_features(tables, outputs)
    ensure_ensemble(
        materialise(read_counted_features(outputs.training_table)), model_store
    )
    build_scoring_table(tables, outputs)
    return predict(tables["scoring_receipts"], outputs, model_store.load())


def random_forest(
    spark: SparkSession, data_dir: str, max_depth: int = 10, max_features: int = 3
) -> DataFrame:
    """Fit a 100-tree forest (entropy criterion) per target and score the train and test splits."""
    return _fit_classic(spark, data_dir, make_forest_candidate(max_depth, max_features))


def exact_random_forest(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    max_depth: int = 40,
    max_features: int = 3,
) -> DataFrame:
    """Fit and save 100 deep trees (entropy, exact thresholds); score the train and test splits."""
    inputs = _build_model_inputs(spark, data_dir, [target])
    trainer = ClassicTrainer(inputs.training, inputs.preparations)
    forest = trainer.fit_stored(
        target, make_forest_candidate(max_depth, max_features), exact=True
    )
    new_outputs(spark).models().add_forest(forest)
    examples_df = inputs.examples.selectExpr(
        "id", f"{LABEL_BY_TARGET[target]} AS label", "split", "features"
    )
    return _with_predictions(forest.with_probability(examples_df))


def decision_tree(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Fit a shallow tree (entropy criterion) per target and score the train and test splits."""
    return _fit_classic(spark, data_dir, tree(max_depth))


def exact_tree_rules(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    max_depth: int = 40,
) -> DataFrame:
    """Fit and save a tree with exact thresholds on all training rows, and return its nodes."""
    training_df = training_rows(
        open_tables(spark, data_dir), [LABEL_BY_TARGET[target], "features", "copies"]
    )
    preprocessor = fit_preprocessor(training_df)
    candidate = tree(max_depth)
    labelled_df = training_df.selectExpr(
        "*", f"'{target}' AS target", f"{LABEL_BY_TARGET[target]} AS label"
    )
    inputs_df = materialise(
        with_compact_inputs(labelled_df, "target", {target: preprocessor})
    )
    rules_df = exact_rules(inputs_df, candidate)
    model = Model(
        "dt", target, trees_from_rules(rules_df), preprocessor, candidate.settings()
    )
    new_outputs(spark).models().add([model])
    return rules_df.drop("tree_no")


def logistic_regression(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Fit an L2-regularised logistic regression per target and score the train and test splits."""
    return _fit_classic(spark, data_dir, logistic(c))


def feedforward_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with 50 hidden units per target and score the train and test splits."""
    return _fit_networks(spark, data_dir, FEEDFORWARD, TARGETS)


def sequence_classifier(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Train a stacked LSTM on one target's daily sequences and score the train and test splits."""
    return _fit_networks(spark, data_dir, SEQUENCE, [target])


def forest_grid_search(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Cross-validate 72 random forests, then refit and save the best."""
    return _search(
        spark, data_dir, target, FOREST_GRID, max_depth="int", max_features="int"
    )


def tree_grid_search(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Cross-validate 22 decision trees, then refit and save the best."""
    return _search(
        spark, data_dir, target, TREE_GRID, criterion="string", max_depth="int"
    )


def logistic_grid_search(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Cross-validate 18 logistic regressions, then refit and save the best."""
    return _search(spark, data_dir, target, LOGISTIC_GRID, penalty="string", c="double")


def logistic_penalty_path(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the coefficients for each of the 18 penalty settings, fitted on all training rows."""
    training_df = training_rows(open_tables(spark, data_dir))
    return experiments.penalty_path(training_df, target, LOGISTIC_GRID)


def network_training_resume(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    stop_after: int = 50,
) -> DataFrame:
    """Train and save a feed-forward network with one checkpoint resume; return per-epoch losses."""
    inputs = _build_model_inputs(spark, data_dir, [target])
    outputs = new_outputs(spark)
    for recipe in (replace(FEEDFORWARD, epochs=stop_after), FEEDFORWARD):
        models, history = train_networks(
            inputs.training, inputs.preparations, recipe, outputs.folder / "checkpoints"
        )
    outputs.models().add(models)
    return create_small_dataframe(spark, history, EPOCH_SCHEMA).drop(
        "target", "fit_accuracy"
    )


def trained_ensemble_holdout(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Fit a forest, network and LSTM on the train split; score all rows with each and the mean."""
    inputs = _build_model_inputs(spark, data_dir, [target])
    scores_df = experiments.ensemble_holdout(
        inputs, new_workspace_folder(spark, "test-accuracy")
    )
    return scores_df.select(
        *key_columns(),
        "label",
        "split",
        "p_rf",
        "p_nn",
        "p_lstm",
        "probability",
        "predicted",
    )


def rebalancing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no rebalancing, oversampling, and oversampling with cleaning on the test split."""
    return experiments.rebalancing_effect(training_rows(open_tables(spark, data_dir)))


def order_leakage_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics using spend over all orders versus point-in-time spend at receipt."""
    tables = open_tables(spark, data_dir)
    return experiments.order_leakage_effect(
        training_rows(tables), tables["order_history"]
    )


def monthly_backtest(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Backtest on each month's receipts with a model fitted only on earlier months."""
    return backtest.run_monthly_backtest(
        training_rows(open_tables(spark, data_dir)), target
    )


def _build_model_inputs(
    spark: SparkSession, data_dir: str, targets: list[str]
) -> ModelInputs:
    return ModelInputs.prepare(training_rows(open_tables(spark, data_dir)), targets)


def _build_model_inputs_from_table(spark: SparkSession, data_dir: str) -> ModelInputs:
    outputs = new_outputs(spark)
    build_training_features(open_tables(spark, data_dir), outputs)
    return ModelInputs.from_table(outputs.training_table)


def _get_shared_model_set(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return the model store shared by this application's queries on the same input directory."""
    digest = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
    return ModelStore(get_workspace(spark) / f"models-{digest}")


def _fit_classic(spark: SparkSession, data_dir: str, candidate: Candidate) -> DataFrame:
    inputs = _build_model_inputs(spark, data_dir, TARGETS)
    trainer = ClassicTrainer(inputs.training, inputs.preparations)
    return _score_splits(inputs, trainer.fit((target, candidate) for target in TARGETS))


def _fit_networks(
    spark: SparkSession, data_dir: str, recipe: Recipe, targets: list[str]
) -> DataFrame:
    inputs = _build_model_inputs(spark, data_dir, targets)
    models, _ = train_networks(inputs.training, inputs.preparations, recipe)
    return _score_splits(inputs, models)


def _score_splits(inputs: ModelInputs, models: Sequence[Model]) -> DataFrame:
    return _with_predictions(score_by_model(inputs.examples, models))


def _with_predictions(scores_df: DataFrame) -> DataFrame:
    predicted_col = predicted_label(scores_df["probability"]).alias("predicted")
    return scores_df.select(
        "target", *key_columns(), "label", "split", "probability", predicted_col
    )


def _search(
    spark: SparkSession,
    data_dir: str,
    target: str,
    grid: Sequence[Candidate],
    **shown: str,
) -> DataFrame:
    """Run a grid search, refit and save the best model, and return one row per trial.

    ``shown`` maps the hyperparameters to include in the result to their Spark SQL types.
    """
    inputs = _build_model_inputs(spark, data_dir, [target])
    trainer = ClassicTrainer(inputs.training, inputs.preparations)
    (trials,) = trainer.search(grid).values()
    best = best_trial(trials)
    model_store = new_outputs(spark).models()
    if best.candidate.family == "rf":
        model_store.add_forest(trainer.fit_stored(target, best.candidate))
    else:
        model_store.add(trainer.fit([(target, best.candidate)]))

    rows = [
        (candidate_no, *(getattr(trial.candidate, name) for name in shown))
        + (trial.fold_accuracies, trial.mean_accuracy, trial is best)
        for candidate_no, trial in enumerate(trials)
    ]
    params_ddl = ", ".join(f"{name} {data_type}" for name, data_type in shown.items())
    results_ddl = "fold_accuracies array<double>, mean_accuracy double, is_best boolean"
    return create_small_dataframe(
        spark, rows, f"candidate_no int, {params_ddl}, {results_ddl}"
    )
