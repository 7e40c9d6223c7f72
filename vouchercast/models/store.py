"""Save and load model sets, and import pretrained models from their source tables."""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vouchercast.layout import EXTRA_FEATURES, EVENTS, FEATURES, TARGETS
from vouchercast.models.model import (
    ENSEMBLE_FAMILIES,
    InvalidModelError,
    Model,
    check_model_size,
    require_models,
    build_tree,
)
from vouchercast.models.stored_forest import (
    TREE_SCHEMA,
    DistributedForest,
    serialize_tree,
    unpack_tree,
)
from vouchercast.operators.preparation import Preprocessor
from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.runtime.session import map_concurrently
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.tables import Tables, write_table

# One row per array. Part -1 is the preprocessor; its rows also hold the model's JSON description.
_SCHEMA = (
    "family string, target string, part int, name string, dtype string, shape array<int>, "
    "numbers array<double>, description string"
)
_PREPROCESSOR_PART = -1
_ARRAYS_PER_BATCH = 50


class ModelStore:
    """A model set stored as Parquet, partitioned by family and target.

    Each model is stored with its scaling, its components and the event order of its features, so
    scoring needs only this directory. Multiple sets can be stored side by side under their names.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def replace(self, models: Sequence[Model]) -> None:
        """Overwrite the entire model set with the given models."""
        self._write(models, "static")

    def add(self, models: Sequence[Model]) -> None:
        """Upsert the models, overwriting only partitions with the same family and target."""
        self._write(models, "dynamic")

    def add_forest(self, forest: DistributedForest) -> None:
        """Upsert a forest like :meth:`add`, writing its trees directly from the executors."""
        key = forest.family, forest.target
        preprocessor_df = create_small_dataframe(
            self.folder.spark, _serialize_preprocessor(forest), _SCHEMA
        )
        schema = to_arrow_schema(preprocessor_df.schema)

        def explode_tree_arrays(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, nodes in zip(batch["part"].to_pylist(), batch["nodes"]):
                    rows = _serialize_arrays((*key, part), unpack_tree(nodes))
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

        self._save(
            preprocessor_df.union(
                forest.trees.mapInArrow(explode_tree_arrays, _SCHEMA)
            ),
            "dynamic",
        )

    def open_forest(self, target: str) -> DistributedForest:
        """Load a target's forest of any size for scoring, without collecting its trees."""

        def pack_tree(arrays: pa.Table) -> pa.Table:
            (parts,) = _deserialize_arrays(arrays)[0].values()
            return serialize_tree(*parts.popitem())

        key = DistributedForest.family, target
        forest_df = self._rows().where(
            (F.col("family") == key[0]) & (F.col("target") == target)
        )
        parts, descriptions = _deserialize_arrays(
            forest_df.where(F.col("part") == _PREPROCESSOR_PART).toArrow()
        )
        if key not in descriptions:
            raise InvalidModelError(f"missing models: {'_'.join(key)}")
        preprocessor = _deserialize_preprocessor(
            *key, parts[key][_PREPROCESSOR_PART], descriptions[key]
        )
        grouped_by_tree = forest_df.where(F.col("part") != _PREPROCESSOR_PART).groupBy(
            "part"
        )
        trees_df = materialise(grouped_by_tree.applyInArrow(pack_tree, TREE_SCHEMA))
        return DistributedForest(
            target, trees_df, preprocessor, descriptions[key]["settings"]
        )

    def settings(self) -> dict[str, dict]:
        """Return each saved model's settings, keyed by model name, without loading any weights."""
        if not self.folder.exists():
            return {}
        preprocessors_df = self._rows().where(F.col("part") == _PREPROCESSOR_PART)
        descriptions_df = preprocessors_df.select("family", "target", "description")
        return {
            f"{family}_{target}": json.loads(description_json)["settings"]
            for family, target, description_json in descriptions_df.collect()
        }

    def load(
        self, families: list[str] = ENSEMBLE_FAMILIES, targets: list[str] = TARGETS
    ) -> list[Model]:
        """Load one model per family and target, raising if any is missing or incompatible."""
        if not self.folder.exists():
            raise InvalidModelError(f"there is no model set at {self.folder.path}")
        arrays_df = self._rows().where(
            F.col("family").isin(families) & F.col("target").isin(targets)
        )
        parts, descriptions = _deserialize_arrays(
            _collect_with_size_check(arrays_df, "size(numbers)").sort_by("part")
        )
        models = [
            _deserialize_model(*key, parts[key], descriptions[key])
            for key in descriptions
        ]
        return require_models(models, families, targets)

    def _rows(self) -> DataFrame:
        return self.folder.spark.read.schema(_SCHEMA).parquet(self.folder.path)

    def _write(self, models: Sequence[Model], overwrite_mode: str) -> None:
        rows = []
        for model in models:
            rows += _serialize_preprocessor(model)
            for part, arrays in enumerate(model.parts):
                rows += _serialize_arrays((model.family, model.target, part), arrays)
        arrays_df = create_small_dataframe(
            self.folder.spark, rows, _SCHEMA, _ARRAYS_PER_BATCH
        )
        self._save(
            arrays_df.repartition(len(models), "family", "target"), overwrite_mode
        )

    def _save(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(
            self.folder.path, mode="overwrite", partitionBy=["family", "target"]
        )


class ModelRegistry:
    """Versioned model sets, each stored with the comparison that led to its release.

    A version is written to a new directory and committed only once a numbered release entry
    references it, so an interrupted publish leaves the previous version active.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def publish(self, models: Sequence[Model], comparison_df: DataFrame) -> DataFrame:
        """Publish the models as the current version, and return the stored comparison."""
        version_dir = self.folder.new_run()
        ModelStore(version_dir / "models").add(models)
        stored_df = write_table(comparison_df, version_dir / "comparison")
        latest_release = self._last_entry()
        release_number = (
            int(latest_release.name.removesuffix(".json")) + 1 if latest_release else 1
        )
        (self.folder / "releases" / f"{release_number:08d}.json").publish_json(
            {"folder": version_dir.name}
        )
        return stored_df

    def current(self) -> Location | None:
        """Return the directory with the current ``models`` and ``comparison``, if there is one."""
        latest_release = self._last_entry()
        return (
            self.folder / latest_release.read_json()["folder"]
            if latest_release
            else None
        )

    def _last_entry(self) -> Location | None:
        return self.folder.last("releases/[0-9]*.json")


def import_pretrained_models(
    tables: Tables,
    families: list[str] = ENSEMBLE_FAMILIES,
    targets: list[str] = TARGETS,
) -> list[Model]:
    """Import pretrained models from the tree and layer tables. They have no preprocessor."""
    importers = {"pretrained_trees": _import_forests} if "rf" in families else {}
    if set(families) - {"rf"}:
        importers["pretrained_layers"] = _import_networks
    model_lists = map_concurrently(
        lambda name: importers[name](tables[name]), importers
    )
    return require_models(
        [model for models in model_lists for model in models], families, targets
    )


def _import_forests(trees: DataFrame) -> list[Model]:
    table = _collect_with_size_check(trees, "5 * size(nodes)").sort_by("tree_name")
    forests = defaultdict(list)
    for target, nodes in zip(table["target_name"].to_pylist(), table["nodes"]):
        forests[target].append(
            build_tree(pa.RecordBatch.from_struct_array(nodes.values))
        )
    return [Model("rf", target, forest) for target, forest in forests.items()]


def _import_networks(layers: DataFrame) -> list[Model]:
    param_count_sql = (
        "size(kernel) + size(bias) + coalesce(array_size(recurrent_kernel), 0)"
    )
    table = _collect_with_size_check(layers, param_count_sql).sort_by("layer_no")
    networks = defaultdict(list)
    for row in table.to_pandas().itertuples():
        layer = {"kernel": row.kernel.reshape(row.inputs, -1), "bias": row.bias}
        if row.recurrent_kernel is not None:
            layer["recurrent_kernel"] = row.recurrent_kernel.reshape(row.units, -1)
        networks[row.model_family, row.target_name].append(layer)
    return [
        Model(family, target, parts) for (family, target), parts in networks.items()
    ]


def _serialize_preprocessor(model: Model | DistributedForest) -> list[tuple]:
    description_json = json.dumps({"events": EVENTS, "settings": model.settings})
    return _serialize_arrays(
        (model.family, model.target, _PREPROCESSOR_PART),
        vars(model.preparation),
        description_json,
    )


def _serialize_arrays(
    place: tuple, arrays: Mapping[str, np.ndarray], description_json: str | None = None
) -> list[tuple]:
    return [
        (
            *place,
            name,
            array.dtype.name,
            array.shape,
            np.asarray(array, float).ravel(),
            description_json,
        )
        for name, array in arrays.items()
    ]


def _deserialize_arrays(table: pa.Table) -> tuple[dict, dict]:
    """Return the saved arrays and the model descriptions, both keyed by ``(family, target)``.

    Each model's arrays are nested by part, then by name.
    """
    parts = defaultdict(lambda: defaultdict(dict))
    descriptions = {}
    for row, flat_array in zip(
        table.drop_columns("numbers").to_pylist(), table["numbers"]
    ):
        key = row["family"], row["target"]
        array = flat_array.values.to_numpy().astype(row["dtype"]).reshape(row["shape"])
        parts[key][row["part"]][row["name"]] = array
        if row["description"]:
            descriptions[key] = json.loads(row["description"])
    return parts, descriptions


def _deserialize_model(
    family: str, target: str, parts: dict[int, dict], description: dict
) -> Model:
    preprocessor = _deserialize_preprocessor(
        family, target, parts.pop(_PREPROCESSOR_PART), description
    )
    return Model(
        family, target, list(parts.values()), preprocessor, description["settings"]
    )


def _deserialize_preprocessor(
    family: str, target: str, arrays: dict, description: dict
) -> Preprocessor:
    preprocessor = Preprocessor(**arrays)
    num_features = len(FEATURES) + len(description["settings"].get(EXTRA_FEATURES, []))
    if description["events"] != EVENTS or len(preprocessor.low) != num_features:
        raise InvalidModelError(
            f"{family}_{target} expects {len(preprocessor.low)} features with the events "
            f"{description['events']}, not {num_features} with {EVENTS}"
        )
    return preprocessor


def _collect_with_size_check(rows: DataFrame, param_count_sql: str) -> pa.Table:
    check_model_size(
        rows.selectExpr(f"coalesce(sum({param_count_sql}), 0)").collect()[0][0]
    )
    return rows.toArrow()
