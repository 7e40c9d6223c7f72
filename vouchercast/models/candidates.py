"""Hyperparameter candidates for random forests, decision trees and logistic regression."""

from dataclasses import asdict, dataclass

# MLlib's maximum tree depth and its default number of bins per feature.
MAX_TREE_DEPTH = 30
MAX_BINS = 32


@dataclass(frozen=True)
class Candidate:
    """One hyperparameter configuration for a model family. Fields that do not apply are None."""

    family: str
    max_depth: int | None = None
    max_features: int | None = None
    criterion: str | None = None
    trees: int | None = None
    c: float | None = None
    penalty: str | None = None

    def settings(self) -> dict:
        """Return the fields that apply to this model family."""
        return {
            name: value for name, value in asdict(self).items() if value is not None
        }


def make_forest_candidate(
    max_depth: int = 10, max_features: int = 3, trees: int = 100
) -> Candidate:
    """Configure a bootstrapped entropy forest that considers ``max_features`` features per split."""
    return Candidate("rf", max_depth, max_features, "entropy", trees)


def tree(max_depth: int = 3, criterion: str = "entropy") -> Candidate:
    """Configure a decision tree with the ``entropy`` or ``gini`` split criterion."""
    return Candidate("dt", max_depth, criterion=criterion)


def logistic(c: float = 1.0, penalty: str = "l2") -> Candidate:
    """Configure a logistic regression.

    The objective is ``c`` times the summed log loss plus an ``l1`` or ``l2`` penalty on the weights.
    """
    return Candidate("lr", c=c, penalty=penalty)
