"""Build the stored feature tables, and refresh the scoring features incrementally."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from vouchercast.functions.dates import receipt_date
from vouchercast.layout import ANCHOR_KEY, EXTENSIBLE_TABLES, RECEIPT_KEY, ExtraFeature
from vouchercast.operators.events import (
    with_anchor_date,
    pivot_events,
    build_event_vocabulary,
)
from vouchercast.operators.features import (
    LookupTables,
    with_point_in_time_spend,
    build_receipt_features,
)
from vouchercast.operators.skew import HotKeys
from vouchercast.plans.outputs import Outputs
from vouchercast.runtime.folders import Location
from vouchercast.runtime.session import map_concurrently, run_concurrently
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.feature_tables import (
    RESERVED_COLUMNS,
    export_feature_table,
    write_feature_table,
)
from vouchercast.sources.ledger import LedgerTable
from vouchercast.sources.schemas import is_numeric, get_table_schema
from vouchercast.sources.tables import Tables

_LOG = logging.getLogger(__name__)


def build_lag_store(tables: Tables, outputs: Outputs) -> None:
    """Overwrite the lag store with event sums aggregated from the raw logs."""
    outputs.lag_store.rebuild(tables["view_logs"])


def classify_extra_columns(tables: Tables) -> tuple[list[ExtraFeature], list[str]]:
    """Classify the undeclared profile and promotion columns as extra features or skipped columns.

    Numeric columns become features, in schema order. Colliding names get the table name as a prefix.
    """
    extra_features = []
    skipped_columns = []
    used_names = set(RESERVED_COLUMNS)
    for table in EXTENSIBLE_TABLES:
        declared_columns = get_table_schema(table).names
        for field in (
            field
            for field in tables[table].schema
            if field.name not in declared_columns
        ):
            if not is_numeric(field):
                skipped_columns.append(f"{table}.{field.name}")
                continue
            name = field.name
            while name.lower() in used_names:
                name = f"{table}_{name}"
            used_names.add(name.lower())
            extra_features.append(
                ExtraFeature(table, field.name, field.dataType.simpleString(), name)
            )
    return extra_features, skipped_columns


def resolve_extra_features(tables: Tables, extra_columns: bool) -> list[ExtraFeature]:
    """Return the features from :func:`classify_extra_columns` if enabled; warn of skipped columns."""
    extra_features, skipped_columns = (
        classify_extra_columns(tables) if extra_columns else ([], [])
    )
    if skipped_columns:
        _LOG.warning(
            "left out of the features, as they are not numbers: %s",
            ", ".join(skipped_columns),
        )
    return extra_features


def build_training_table(
    tables: Tables,
    outputs: Outputs,
    point_in_time_spend: bool = False,
    extra_features: Sequence[ExtraFeature] = (),
) -> None:
    """Overwrite the labelled feature table. Event sums come from the lag store.

    With ``point_in_time_spend``, spend counts only the orders placed before each receipt. This
    setting and ``extra_features`` are stored with the table and with the models trained on it.
    """
    options = point_in_time_spend, extra_features
    counted = build_features_from_store(
        tables["training_receipts"], tables, outputs, *options
    )
    write_feature_table(counted, outputs.training_table, *options)


def build_scoring_table(
    tables: Tables,
    outputs: Outputs,
    point_in_time_spend: bool = False,
    extra_features: Sequence[ExtraFeature] = (),
) -> None:
    """Overwrite the unlabelled feature table, using the same logic as the training table."""
    options = point_in_time_spend, extra_features
    counted = build_features_from_store(
        tables["scoring_receipts"], tables, outputs, *options
    )
    write_feature_table(counted, outputs.scoring_table, *options)


def build_training_features(
    tables: Tables,
    outputs: Outputs,
    point_in_time_spend: bool = False,
    extra_columns: bool = False,
) -> None:
    """Build everything that training needs: the lag store, then the training table."""
    build_lag_store(tables, outputs)
    build_training_table(
        tables,
        outputs,
        point_in_time_spend,
        resolve_extra_features(tables, extra_columns),
    )


def export_feature_tables(outputs: Outputs) -> None:
    """Export each existing feature table to CSV, overwriting its previous export."""
    csv_by_table = {
        outputs.training_table: outputs.training_csv,
        outputs.scoring_table: outputs.scoring_csv,
    }
    existing_tables = [table for table in csv_by_table if table.exists()]
    if not existing_tables:
        raise FileNotFoundError(f"{outputs.folder.path} holds no feature table")
    map_concurrently(
        lambda table: export_feature_table(table, csv_by_table[table]), existing_tables
    )


def pivot_with_saved_vocabulary(
    logs: DataFrame, vocabulary_folder: Location
) -> DataFrame:
    """Pivot on event name. The first run saves the vocabulary so later runs keep the same schema."""
    vocabulary = LedgerTable(vocabulary_folder)
    if not vocabulary.exists():
        vocabulary.replace(build_event_vocabulary(logs))
    return pivot_events(logs, vocabulary.read())


class LiveFeatureTable:
    """One row of features per scoring receipt, refreshed as log rows and orders arrive."""

    def __init__(self, tables: Tables, outputs: Outputs):
        self._tables, self._outputs = tables, outputs
        self.table = LedgerTable(outputs.folder / "live_features", RECEIPT_KEY)

    def rebuild(self, logs: DataFrame, orders: DataFrame) -> None:
        """Rebuild the lag store, order totals and feature table from the given logs and orders."""
        run_concurrently(
            lambda: self._outputs.lag_store.rebuild(logs),
            lambda: self._outputs.order_totals.rebuild(orders),
        )
        self.table.replace(self._features(self._tables["scoring_receipts"]))

    def refresh(self, delivery_id: str, logs: DataFrame, orders: DataFrame) -> bool:
        """Merge a delivery into the stores and upsert the receipts whose anchor or user it affects.

        Writes to all three tables are idempotent per delivery, so a failed refresh is safe to retry.
        """
        if self.table.has_delivery(delivery_id):
            return False
        run_concurrently(
            lambda: self._outputs.lag_store.merge(delivery_id, logs),
            lambda: self._outputs.order_totals.merge(delivery_id, orders),
        )
        receipts = self._tables["scoring_receipts"].withColumn(
            "anchor_date", receipt_date()
        )
        hot_users = HotKeys(receipts, ["userid"])
        matched_by_anchor, matched_by_user = (
            hot_users.join(
                receipts, updates.select(*join_key).distinct(), join_key, "left_semi"
            )
            for updates, join_key in [
                (with_anchor_date(logs), ANCHOR_KEY),
                (orders, ["userid"]),
            ]
        )
        affected_receipts = materialise(matched_by_anchor.unionByName(matched_by_user))
        return self.table.deliver(delivery_id, self._features(affected_receipts))

    def _features(self, receipts: DataFrame) -> DataFrame:
        aggregates = (
            self._outputs.lag_store.read_for(receipts),
            self._outputs.order_totals.read(),
        )
        counted = build_receipt_features(
            receipts, LookupTables.of(self._tables, *aggregates).for_batch(receipts)
        )
        return counted.select(*RECEIPT_KEY, "features")


def build_features_from_store(
    receipts: DataFrame,
    tables: Tables,
    outputs: Outputs,
    point_in_time_spend: bool = False,
    extra_features: Sequence[ExtraFeature] = (),
) -> DataFrame:
    """Build counted feature rows for the given receipts, with event sums from the lag store."""
    # Four steps read the receipts, so materialise them to parse the source export only once.
    receipts = materialise(receipts)
    lookups = LookupTables.of(tables, outputs.lag_store.read_for(receipts))
    counted = build_receipt_features(
        receipts, replace(lookups, additions=extra_features)
    )
    if point_in_time_spend:
        return with_point_in_time_spend(materialise(counted), tables["order_history"])
    return counted
