"""Output locations for the jobs of one deployment."""

from vouchercast.models.store import ModelStore, ModelRegistry
from vouchercast.runtime.folders import Location
from vouchercast.sources.stores import LagStore, OrderTotalsStore

TRAINED = "trained"
PRETRAINED = "pretrained"
CHOSEN = "chosen"


class Outputs:
    """The fixed layout of an output folder, which holds the only state shared between jobs."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.lag_store = LagStore(folder / "lag_store")
        self.order_totals = OrderTotalsStore(folder / "order_totals")
        self.training_table = folder / "training_features"
        self.scoring_table = folder / "scoring_features"
        self.training_csv = folder / "training_features.csv"
        self.scoring_csv = folder / "scoring_features.csv"
        self.predictions = folder / "predictions.csv"
        self.calibrated_scores = folder / "calibrated_scores.csv"
        self.pipelines = folder / "pipelines"
        self.daily_predictions = folder / "daily_predictions"
        self.quarantine = folder / "quarantine"
        self.undated_receipts = self.quarantine / "undated_receipts"

    def models(self, name: str = TRAINED) -> ModelStore:
        """Return the named model store, using its current version if it has been released."""
        registry = self.releases(name)
        version = registry.current()
        return ModelStore(version / "models" if version else registry.folder)

    def releases(self, name: str = CHOSEN) -> ModelRegistry:
        """Return the registry of released versions of the named model store."""
        return ModelRegistry(self.folder / "models" / name)
