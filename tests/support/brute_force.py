"""Naive reference implementations of the numeric steps. They share no code with the library."""

from functools import cached_property

import numpy as np
import pandas as pd

from tests.support.compare import to_matrix
from vouchercast.layout import LABEL_BY_TARGET, RECEIPT_KEY
from vouchercast.queries.sql import load_statement

FAMILIES = ["rf", "nn", "lstm"]


def sigmoid(values):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def roc_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return (
        np.mean(
            [np.sign(score - negatives).mean() + 1 for score in scores[labels == 1]]
        )
        / 2
    )


def nearest(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k nearest other points and their distances; the lower index wins ties."""
    indices, distances = [], []
    for i, point in enumerate(points):
        squared_distances = np.square(points - point).sum(axis=1)
        order = np.argsort(squared_distances, kind="stable")
        indices.append(order[order != i][:k].copy())
        distances.append(np.sqrt(squared_distances[indices[-1]]))
    return np.array(indices), np.array(distances)


def fit_ridge_logistic(inputs: np.ndarray, labels, c: float = 1.0):
    """Fit with :func:`fit_ridge_logits` and return a function that predicts probabilities."""
    predict_logits = fit_ridge_logits(inputs, labels, c)
    return lambda rows: sigmoid(predict_logits(rows))


def fit_ridge_logits(inputs: np.ndarray, labels, c: float = 1.0):
    """Fit ridge logistic regression by Newton's method and return a function that predicts logits."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([1.0] * inputs.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = sigmoid(design @ weights)
        gradient = c * design.T @ (p - np.asarray(labels)) + penalty @ weights
        weights -= np.linalg.solve(
            c * (design.T * p * (1 - p)) @ design + penalty, gradient
        )
    return lambda rows: rows @ weights[:-1] + weights[-1]


class ReferencePreprocessor:
    """Min-max scaling, and PCA computed by singular value decomposition."""

    def __init__(self, features: np.ndarray):
        self.low = features.min(axis=0)
        span = np.ptp(features, axis=0)
        self.span = np.where(span == 0, 1, span)
        daily = self.scale(features)[:, 7:193]
        self.means = daily.mean(axis=0)
        _, singular_values, components = np.linalg.svd(
            daily - self.means, full_matrices=False
        )
        self.variances = singular_values**2 / (len(features) - 1)
        self.loadings = np.array(
            [v * np.sign(v[np.abs(v).argmax()]) for v in components[:2]]
        )

    def scale(self, features):
        return (features - self.low) / self.span

    def compact(self, features):
        x = self.scale(features)
        return np.hstack(
            [x[:, :7], x[:, 193:], (x[:, 7:193] - self.means) @ self.loadings.T]
        )

    def days(self, features) -> list[np.ndarray]:
        x = self.scale(features)
        return [
            np.hstack(
                [
                    x[:, [7 + lag]],
                    x[:, 38 + 5 * lag : 43 + 5 * lag],
                    x[:, :7],
                    x[:, 193:],
                ]
            )
            for lag in range(30, -1, -1)
        ]


def run_lstm(layers: list[dict], sequence: list[np.ndarray]) -> np.ndarray:
    """Run a standard LSTM forward pass, one layer at a time."""
    *recurrent_layers, output_layer = layers
    for layer in recurrent_layers:
        h = c = np.zeros((len(sequence[0]), len(layer["recurrent_kernel"])))
        inputs, sequence = sequence, []
        for x in inputs:
            z = x @ layer["kernel"] + h @ layer["recurrent_kernel"] + layer["bias"]
            i, f, g, o = np.split(z, 4, axis=1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            sequence.append(h)
    return sigmoid(sequence[-1] @ output_layer["kernel"] + output_layer["bias"])[:, 0]


def _predict_tree(nodes: list[dict], node_index: int, inputs: np.ndarray):
    node = nodes[node_index]
    if node["probability"] is not None:
        return node["probability"]
    left, right = (
        _predict_tree(nodes, node[side], inputs)
        for side in ("left_child", "right_child")
    )
    return np.where(inputs[:, node["feature"]] <= node["threshold"], left, right)


class ReferencePipeline:
    """Expected feature rows and pretrained scores for the tables in a DuckDB connection."""

    def __init__(self, db):
        self._db = db

    def sql(self, query: str) -> pd.DataFrame:
        return self._db.sql(query).to_arrow_table().to_pandas()

    @cached_property
    def training(self) -> pd.DataFrame:
        return self.sql(load_statement("training_features")).sort_values(
            RECEIPT_KEY, ignore_index=True
        )

    @cached_property
    def distinct_training(self) -> pd.DataFrame:
        return self.training.drop_duplicates(RECEIPT_KEY, ignore_index=True)

    @cached_property
    def scoring(self) -> pd.DataFrame:
        return self.sql(load_statement("scoring_features"))

    @cached_property
    def preparation(self) -> ReferencePreprocessor:
        return ReferencePreprocessor(to_matrix(self.training.features))

    @cached_property
    def training_scores(self) -> pd.DataFrame:
        return self._scores(self.training, self.preparation)

    @cached_property
    def scoring_scores(self) -> pd.DataFrame:
        return self._scores(self.scoring, self.preparation)

    @cached_property
    def refitted_scores(self) -> pd.DataFrame:
        return self._scores(
            self.scoring, ReferencePreprocessor(to_matrix(self.scoring.features))
        )

    def changed_scores(
        self, rows: pd.DataFrame, overrides: dict[int, float], targets=LABEL_BY_TARGET
    ):
        """Score the rows after applying ``overrides``, a mapping of feature index to value."""
        features = to_matrix(rows.features)
        features[:, list(overrides)] = list(overrides.values())
        return self._scores(
            rows.assign(features=list(features)), self.preparation, targets
        )

    def labelled_receipts(
        self, scores: pd.DataFrame, join_keys: list[str], distinct: bool
    ):
        """Left join the scoring receipts to the predicted labels in ``scores``."""
        labels = scores[scores.target == "voucher"][join_keys].reset_index(drop=True)
        for target, name in LABEL_BY_TARGET.items():
            labels[name] = scores[scores.target == target].predicted.to_numpy()
        self._db.register("predicted", labels.drop_duplicates() if distinct else labels)
        join_query = (
            f"FROM scoring_receipts LEFT JOIN predicted USING ({', '.join(join_keys)})"
        )
        return self._db.sql(join_query).to_arrow_table()

    def _scores(
        self,
        rows: pd.DataFrame,
        preprocessor: ReferencePreprocessor,
        targets=LABEL_BY_TARGET,
    ) -> pd.DataFrame:
        """Return one scored row per target and feature row, including duplicates."""
        features = to_matrix(rows.features)
        reduced_features = preprocessor.compact(features)
        sequence = preprocessor.days(features)
        parts = []
        for target in targets:
            trees = self._db.sql(
                f"SELECT nodes FROM pretrained_trees WHERE target_name = '{target}'"
            )
            hidden = reduced_features
            for layer in self._layers("nn", target):
                hidden = sigmoid(hidden @ layer["kernel"] + layer["bias"])
            part = rows[RECEIPT_KEY].assign(
                target=target,
                label=rows.get(LABEL_BY_TARGET[target]),
                p_rf=np.mean(
                    [
                        _predict_tree(nodes, 0, reduced_features)
                        for (nodes,) in trees.fetchall()
                    ],
                    axis=0,
                ),
                p_nn=hidden[:, 0],
                p_lstm=run_lstm(self._layers("lstm", target), sequence),
            )
            parts.append(
                part.assign(probability=(part.p_rf + part.p_nn + part.p_lstm) / 3)
            )
        scores = pd.concat(parts, ignore_index=True)
        return scores.assign(predicted=(scores.probability > 0.5).astype("int32"))

    def _layers(self, family: str, target: str) -> list[dict]:
        layer_rows = self.sql(
            f"FROM pretrained_layers WHERE model_family = '{family}' AND target_name = '{target}' "
            "ORDER BY layer_no"
        )
        return [
            {
                name: row[name].reshape(-1, len(row["bias"]))
                for name in ("kernel", "recurrent_kernel", "bias")
                if row[name] is not None
            }
            for _, row in layer_rows.iterrows()
        ]
