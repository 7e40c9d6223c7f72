"""Tune, fit, evaluate and save the models."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace
from threading import Semaphore

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.layout import (
    EXTRA_FEATURES,
    EARLIER_ORDERS,
    LABELS,
    RECEIPT_KEY,
    TARGETS,
)
from vouchercast.models.candidates import Candidate
from vouchercast.models.exact_trees import exact_rules, stored_trees
from vouchercast.models.mllib import fit_with_mllib, fits_the_driver, forests_at_once
from vouchercast.models.model import TREE_FAMILIES, Model, ModelParts
from vouchercast.models.neural import EPOCH_SCHEMA, RECIPES, Recipe, train_networks
from vouchercast.models.scoring import score_by_model, score_labelled_rows
from vouchercast.models.store import ModelStore
from vouchercast.models.stored_forest import (
    DistributedForest,
    collect_trees,
    assemble_trees,
)
from vouchercast.models.tree_levels import fit_single_trees
from vouchercast.operators.metrics import ALL_ROWS, CORRECT_ROWS, confusion
from vouchercast.operators.preparation import Preprocessor, with_compact_inputs
from vouchercast.operators.splits import assign_stratified_folds
from vouchercast.plans.model_inputs import ModelInputs
from vouchercast.runtime.frames import create_small_dataframe, union_all
from vouchercast.runtime.session import (
    map_concurrently,
    get_parallelism,
    run_concurrently,
)
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.tables import write_table
from vouchercast.tuning.grids import (
    FOREST_GRID,
    FULL_GRID,
    Trial,
    best_trial,
    cross_validate,
)
from vouchercast.tuning.tree_search import forest_rules

# Model store subfolder for the networks' per-epoch losses. Spark skips it when reading the models.
HISTORY_FOLDER = "_history"

CLASSIC_REPORT_SCHEMA = (
    "target string, family string, max_depth int, max_features int, criterion string, c double, "
    "penalty string, cv_accuracy double, test_rows bigint, test_correct bigint, "
    "test_accuracy double"
)
NEURAL_REPORT_SCHEMA = (
    "target string, family string, weights int, epochs int, train_rows bigint, test_rows bigint, "
    "train_accuracy double, test_accuracy double"
)
CURVE_COLUMNS = [
    "target",
    "family",
    "epoch",
    "fit_rows",
    "validation_rows",
    "fit_loss",
    "fit_accuracy",
    "validation_loss",
    "validation_accuracy",
]


class ClassicTrainer:
    """Tune and fit non-neural models on each target's preprocessed training rows."""

    def __init__(self, training: DataFrame, preprocessors: Mapping[str, Preprocessor]):
        self._preparations = preprocessors
        labelled_df = training.select("target", "id", "label", "features")
        self._rows = materialise(
            with_compact_inputs(labelled_df, "target", preprocessors)
        )
        self._counts = dict(sorted(self._rows.groupBy("target").count().collect()))
        self._forests = Semaphore(
            forests_at_once(training.sparkSession, self._counts.values())
        )

    def search(self, grid: Sequence[Candidate]) -> dict[tuple[str, str], list[Trial]]:
        """Cross-validate the grid and return the trials by target and family."""
        num_partitions = get_parallelism(self._rows.sparkSession)
        folds_df = (
            assign_stratified_folds(self._rows)
            .drop("id")
            .repartition(num_partitions, "row_no")
        )
        return cross_validate(materialise(folds_df), self._counts, grid)

    def fit(
        self, specs: Iterable[tuple[str, Candidate]], exact: bool = False
    ) -> list[Model]:
        """Fit each ``(target, candidate)`` pair on all of the target's training rows.

        If ``exact``, trees and forests evaluate every split threshold instead of only bin edges.
        """
        specs = list(specs)
        tree_specs = [spec for spec in specs if spec[1].family == "dt" and not exact]
        other_specs = [spec for spec in specs if spec not in tree_specs]
        tree_parts, other_parts = run_concurrently(
            lambda: (
                fit_single_trees(self._rows, self._counts, tree_specs)
                if tree_specs
                else []
            ),
            lambda: map_concurrently(
                lambda spec: self._fit_alone(*spec, exact), other_specs
            ),
        )
        parts = dict(zip(tree_specs + other_specs, tree_parts + other_parts))
        return [
            Model(
                candidate.family,
                target,
                parts[target, candidate],
                self._preparations[target],
                candidate.settings(),
            )
            for target, candidate in specs
        ]

    def fit_stored(
        self, target: str, candidate: Candidate, exact: bool = False
    ) -> DistributedForest:
        """Fit a forest on all of the target's training rows without collecting its trees."""
        trees_df = self._grow(target, candidate, exact)
        return DistributedForest(
            target, trees_df, self._preparations[target], candidate.settings()
        )

    def _fit_alone(self, target: str, candidate: Candidate, exact: bool) -> ModelParts:
        row_count = self._counts[target]
        if candidate.family in TREE_FAMILIES and (
            exact or not fits_the_driver(row_count, candidate)
        ):
            return collect_trees(self._grow(target, candidate, exact))
        with self._forests if candidate.family == "rf" else nullcontext():
            return fit_with_mllib(self._rows_of(target), row_count, candidate)

    def _grow(self, target: str, candidate: Candidate, exact: bool) -> DataFrame:
        train_df = self._rows_of(target).selectExpr(
            "*", "xxhash64(id) AS row_no", "1 AS copies"
        )
        if exact:
            return stored_trees(exact_rules(train_df, candidate))
        return assemble_trees(forest_rules(train_df, self._counts[target], candidate))

    def _rows_of(self, target: str) -> DataFrame:
        return self._rows.where(F.col("target") == target)


def train_classic(
    inputs: ModelInputs,
    store: ModelStore,
    grid: Sequence[Candidate] = FULL_GRID,
    exact_trees: bool = False,
) -> DataFrame:
    """Tune each family in the grid per target, then refit, save and evaluate the best models."""
    models, best_trials = _tune_hyperparameters(inputs, grid, exact_trees)
    store.add(_with_training_metadata(models, inputs))

    test_counts = _count_correct_predictions(score_by_model(inputs.test, models))
    report = []
    for key, trial in best_trials.items():
        best, (row_count, correct) = trial.candidate, test_counts[key]
        params = best.max_depth, best.max_features, best.criterion, best.c, best.penalty
        report.append(
            (
                *key,
                *params,
                trial.mean_accuracy,
                row_count,
                correct,
                correct / row_count,
            )
        )
    return create_small_dataframe(store.folder.spark, report, CLASSIC_REPORT_SCHEMA)


def train_neural(
    inputs: ModelInputs, store: ModelStore, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Train, save and evaluate one network per recipe and target, and save its training history."""
    models = _fit_networks(inputs, store, recipes)
    store.add(_with_training_metadata(models, inputs))

    scored_dfs = [
        score_labelled_rows(inputs.training, models),
        score_by_model(inputs.test, models),
    ]
    train_counts, test_counts = map_concurrently(_count_correct_predictions, scored_dfs)
    report = []
    for model in models:
        key = model.target, model.family
        row_counts = [total for total, _ in (train_counts[key], test_counts[key])]
        accuracies = [
            100 * correct / total
            for total, correct in (train_counts[key], test_counts[key])
        ]
        report.append(
            (*key, model.size, model.settings["epochs"], *row_counts, *accuracies)
        )
    return create_small_dataframe(store.folder.spark, report, NEURAL_REPORT_SCHEMA)


def train_with_curves(
    inputs: ModelInputs, store: ModelStore, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Train and save the networks, recording training and validation metrics after each epoch."""
    tracked_recipes = [replace(recipe, track_fit_loss=True) for recipe in recipes]
    store.add(
        _with_training_metadata(_fit_networks(inputs, store, tracked_recipes), inputs)
    )
    return load_training_curves(store)


def load_training_curves(store: ModelStore) -> DataFrame:
    """Return the per-epoch loss and accuracy of each stored network that has a training history."""
    spark = store.folder.spark
    curve_dfs = [create_small_dataframe(spark, [], f"{EPOCH_SCHEMA}, family string")]
    for name, settings in store.settings().items():
        if run_name := settings.get("history"):
            family, _, target = name.partition("_")
            run_dir = store.folder / HISTORY_FOLDER / family / run_name
            history_df = (
                spark.read.schema(EPOCH_SCHEMA)
                .parquet(run_dir.path)
                .where(f"target = '{target}'")
            )
            curve_dfs.append(history_df.withColumn("family", F.lit(family)))
    return union_all(curve_dfs).select(*CURVE_COLUMNS)


def ensure_ensemble(
    features_df: DataFrame,
    store: ModelStore,
    forest_grid: Sequence[Candidate] = FOREST_GRID,
    recipes: Sequence[Recipe] = RECIPES,
    prior_orders_only: bool = False,
) -> None:
    """Train the ensemble families that are missing from the store or were trained on other data."""
    fingerprint = compute_fingerprint(features_df)
    settings = store.settings()

    def is_stale(family: str) -> bool:
        fingerprints = (
            settings.get(f"{family}_{target}", {}).get("trained_on")
            for target in TARGETS
        )
        return any(saved != fingerprint for saved in fingerprints)

    needs_forests = is_stale("rf")
    stale_recipes = [recipe for recipe in recipes if is_stale(recipe.family)]
    if needs_forests or stale_recipes:
        inputs = replace(
            ModelInputs.prepare(features_df), earlier_orders=prior_orders_only
        )
        forests, networks = run_concurrently(
            lambda: (
                _tune_hyperparameters(inputs, forest_grid)[0] if needs_forests else []
            ),
            lambda: _fit_networks(inputs, store, stale_recipes),
        )
        store.add(_with_training_metadata(forests + networks, inputs))


def compute_fingerprint(features_df: DataFrame) -> str:
    """Return a digest of the deduplicated training rows' keys, labels, features and copy counts."""
    digest = F.bit_xor(F.xxhash64(*RECEIPT_KEY, *LABELS, "features", "copies"))
    row_count, hex_digest = features_df.agg(F.sum("copies"), F.hex(digest)).collect()[0]
    return f"{row_count} rows, digest {hex_digest}"


def _tune_hyperparameters(
    inputs: ModelInputs, grid: Sequence[Candidate], exact_trees: bool = False
) -> tuple[list[Model], dict[tuple[str, str], Trial]]:
    """Run a grid search; return the refitted best models and their trials by target and family."""
    trainer = ClassicTrainer(inputs.training, inputs.preparations)
    best_trials = {
        key: best_trial(trials) for key, trials in trainer.search(grid).items()
    }
    specs = [(target, trial.candidate) for (target, _), trial in best_trials.items()]
    return trainer.fit(specs, exact_trees), best_trials


def _fit_networks(
    inputs: ModelInputs, store: ModelStore, recipes: Sequence[Recipe]
) -> list[Model]:
    """Train the recipes concurrently and write their training histories to the model store."""

    def train_recipe(recipe: Recipe) -> list[Model]:
        models, history = train_networks(inputs.training, inputs.preparations, recipe)
        history_df = create_small_dataframe(store.folder.spark, history, EPOCH_SCHEMA)
        run_dir = (store.folder / HISTORY_FOLDER / recipe.family).new_run()
        write_table(history_df, run_dir)
        return [
            replace(model, settings=model.settings | {"history": run_dir.name})
            for model in models
        ]

    return [
        model for models in map_concurrently(train_recipe, recipes) for model in models
    ]


def _with_training_metadata(models: list[Model], inputs: ModelInputs) -> list[Model]:
    metadata = {
        "trained_on": compute_fingerprint(inputs.counted),
        EARLIER_ORDERS: inputs.earlier_orders,
    }
    metadata[EXTRA_FEATURES] = list(map(list, inputs.additions))
    return [replace(model, settings=model.settings | metadata) for model in models]


def _count_correct_predictions(
    scored: DataFrame,
) -> dict[tuple[str, str], tuple[int, int]]:
    """Return the total and correct prediction counts by target and family."""
    confusion_df = confusion(scored, ["target", "family"])
    rows = confusion_df.selectExpr("target", "family", ALL_ROWS, CORRECT_ROWS).collect()
    return {
        (target, family): (total, correct) for target, family, total, correct in rows
    }
