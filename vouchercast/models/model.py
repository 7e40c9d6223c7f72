"""A common representation for storing and scoring fitted and pretrained models of every family."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa

from vouchercast.layout import (
    EXTRA_FEATURES,
    REDUCED_WIDTH,
    EARLIER_ORDERS,
    FEATURES,
    TIMESTEP_WIDTH,
    ExtraFeature,
)
from vouchercast.models.networks import logistic, logits_by_pass
from vouchercast.models.tree_growth import pick
from vouchercast.operators.preparation import Preprocessor

TREE_FAMILIES = ["rf", "dt"]
CLASSIC_FAMILIES = [*TREE_FAMILIES, "lr"]
NEURAL_FAMILIES = ["nn", "lstm"]
ENSEMBLE_FAMILIES = ["rf", "nn", "lstm"]

# A tree is one array per field, indexed by node. Node 0 is the root; a leaf's children are -1.
NODE_FIELDS = ["feature", "threshold", "left_child", "right_child", "probability"]

# A model's trees or layers, each a dict of named arrays.
ModelParts = list[dict[str, np.ndarray]]

# Inference batch size for networks, small enough to keep the working set in the CPU cache.
PREDICT_BATCH_ROWS = 128

# Models are collected to the driver and sent to every task. Exceeding this parameter count raises
# an error; models are never pruned to fit.
MAX_MODEL_NUMBERS = 50_000_000


class InvalidModelError(ValueError):
    """A model is missing, too large, or incompatible with the feature layout."""


@dataclass(frozen=True, eq=False)
class Model:
    """A classifier for one target, together with its input preprocessor.

    ``parts`` are the trees or the layers; a logistic regression is a single dense layer.
    ``settings`` records the training configuration as JSON values.
    """

    family: str
    target: str
    parts: ModelParts
    preparation: Preprocessor | None = None
    settings: dict = field(default_factory=dict)

    def __post_init__(self):
        matches_width = (
            _trees_match_width if self.family in TREE_FAMILIES else _layers_match_width
        )
        width = get_input_width(self.family, self.preparation)
        if not self.parts or not matches_width(self.parts, width):
            raise InvalidModelError(f"{self.name} does not take {width} inputs")

    @property
    def name(self) -> str:
        """The model's name within its set, also used for its probability column."""
        return f"{self.family}_{self.target}"

    @property
    def size(self) -> int:
        """The node count for tree models, otherwise the number of weights and biases."""
        return (
            self.numbers // len(NODE_FIELDS)
            if self.family in TREE_FAMILIES
            else self.numbers
        )

    @property
    def numbers(self) -> int:
        """The total parameter count across all arrays in ``parts``."""
        return sum(values.size for part in self.parts for values in part.values())

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of unscaled features."""
        if self.family != "lstm":
            return self.compact_probability(self.preparation.compact(features))
        sequences = map(self.preparation.sequences, _split_into_batches(features))
        return logistic(logits_by_pass(self.parts, sequences))

    def compact_probability(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for preprocessed rows. Not for LSTM models."""
        if self.family in TREE_FAMILIES:
            # Round so that ties are preserved regardless of floating-point summation order.
            return np.round(
                sum_leaf_probabilities(self.parts, inputs) / len(self.parts), 13
            )
        return logistic(logits_by_pass(self.parts, _split_into_batches(inputs)))


def probabilities(
    models: Iterable[Model], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each model's probabilities, caching compact inputs across identical preprocessors."""
    input_cache = {}
    for model in models:
        if model.family == "lstm":
            yield model.probability(features)
            continue
        cache_key = tuple(
            values.tobytes() for values in vars(model.preparation).values()
        )
        if cache_key not in input_cache:
            input_cache[cache_key] = model.preparation.compact(features)
        yield model.compact_probability(input_cache[cache_key])


def check_model_size(n_params: int) -> None:
    """Raise if models with ``n_params`` parameters are too large to collect or send to tasks."""
    if n_params > MAX_MODEL_NUMBERS:
        raise InvalidModelError(
            f"the models hold {n_params:,} numbers, and at most {MAX_MODEL_NUMBERS:,} fit in a task;"
            " use fewer targets at a time, or shallower trees"
        )


def get_input_width(family: str, preprocessor: Preprocessor | None = None) -> int:
    """Return a model family's number of inputs per row, or per timestep for the LSTM."""
    n_extra_features = len(preprocessor.low) - len(FEATURES) if preprocessor else 0
    return n_extra_features + (TIMESTEP_WIDTH if family == "lstm" else REDUCED_WIDTH)


def sum_leaf_probabilities(trees: ModelParts, inputs: np.ndarray) -> np.ndarray:
    """Sum the leaf probabilities across all trees for each preprocessed row."""
    column_major = np.asfortranarray(inputs)
    return sum(_predict_tree(tree, column_major) for tree in trees)


def predict_mean_probability(
    models: Sequence[Model], features: np.ndarray
) -> np.ndarray:
    """Return the unweighted mean of the models' probabilities for each row of unscaled features."""
    return sum(model.probability(features) for model in models) / len(models)


def prepare_inputs(
    family: str, preprocessor: Preprocessor, features: np.ndarray
) -> np.ndarray:
    """Preprocess unscaled features into sequences for the LSTM, or compact vectors otherwise."""
    return (
        preprocessor.sequences(features)
        if family == "lstm"
        else preprocessor.compact(features)
    )


def build_tree(nodes: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """Build a tree from rows in node order, filling null (unused) fields with -1."""
    return {name: np.asarray(nodes[name].fill_null(-1)) for name in NODE_FIELDS}


def with_preprocessor(
    models: Iterable[Model], preprocessor: Preprocessor | None
) -> list[Model]:
    """Return copies of the models that all use ``preprocessor``."""
    return [replace(model, preparation=preprocessor) for model in models]


def requires_point_in_time_spend(
    models: Iterable[Model], expected: bool | None = None
) -> bool:
    """Return whether the models were trained on spend before each receipt rather than all spend.

    Raises if the models disagree with each other or with ``expected``. Pretrained models accept
    either mode.
    """
    modes = {expected, *(model.settings.get(EARLIER_ORDERS) for model in models)} - {
        None
    }
    if len(modes) > 1:
        raise InvalidModelError(
            "the models and features disagree on counting only earlier orders"
        )
    return any(modes)


def get_required_extra_features(
    models: Iterable[Model], expected: Sequence[ExtraFeature] | None = None
) -> list[ExtraFeature]:
    """Return the models' extra features, which must match across models and with ``expected``."""
    feature_lists = [model.settings.get(EXTRA_FEATURES, []) for model in models]
    layouts = {
        tuple(map(tuple, extras))
        for extras in [*feature_lists, expected]
        if extras is not None
    }
    if len(layouts) > 1:
        raise InvalidModelError(
            "the models and features disagree on the added features"
        )
    return [ExtraFeature(*fields) for layout in layouts for fields in layout]


def require_models(
    models: Iterable[Model], families: Iterable[str], targets: list[str]
) -> list[Model]:
    """Return one model per family and target, raising if any is missing."""
    by_name = {model.name: model for model in models}
    required_names = [f"{family}_{target}" for family in families for target in targets]
    if missing := [name for name in required_names if name not in by_name]:
        raise InvalidModelError(f"missing models: {', '.join(missing)}")
    return [by_name[name] for name in required_names]


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(PREDICT_BATCH_ROWS, len(rows), PREDICT_BATCH_ROWS))


def _predict_tree(tree: dict[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Traverse the tree level by level for all rows and return each row's leaf probability."""
    feature, threshold, left, right, probability = (tree[name] for name in NODE_FIELDS)
    is_leaf = left < 0
    rows = np.arange(len(inputs))
    predictions = np.empty(len(inputs))
    columns = np.ascontiguousarray(inputs.T)
    # Leaves point to themselves, so finished rows can stay until enough are worth filtering out.
    children = np.where(is_leaf, np.arange(len(left)), [right, left]).T.ravel()
    feature = np.where(is_leaf, 0, feature).astype(np.intp)
    column_offsets = feature * len(rows)
    node_ids = pick(children, (columns[feature[0]] <= threshold[0]).astype(np.intp))
    for _ in range(len(left)):
        at_leaf = is_leaf.take(node_ids)
        if 3 * np.count_nonzero(at_leaf) >= len(node_ids):
            predictions[rows] = pick(probability, node_ids)
            active = np.flatnonzero(~at_leaf)
            if not len(active):
                return predictions
            node_ids = pick(node_ids, active)
            rows = pick(rows, active)
        flat_indices = pick(column_offsets, node_ids)
        flat_indices += rows
        goes_left = pick(columns, flat_indices) <= pick(threshold, node_ids)
        node_ids += node_ids
        node_ids += goes_left
        node_ids = pick(children, node_ids)
    raise InvalidModelError("a tree's children form a cycle")


def _trees_match_width(trees: ModelParts, width: int) -> bool:
    split_features = np.concatenate(
        [tree["feature"][tree["left_child"] >= 0] for tree in trees]
    )
    return bool(np.all((split_features >= 0) & (split_features < width)))


def _layers_match_width(layers: ModelParts, width: int) -> bool:
    output_widths = [
        len(layer.get("recurrent_kernel", layer["bias"])) for layer in layers
    ]
    return [width, *output_widths] == [*(len(layer["kernel"]) for layer in layers), 1]
