"""Build features, train models and label receipts, from an input folder into an output folder."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from vouchercast.layout import TARGETS
from vouchercast.models.neural import QUICK_RECIPES, RECIPES
from vouchercast.plans.calibration import calibrate, run_calibrated_scoring
from vouchercast.plans.feature_build import (
    LiveFeatureTable,
    build_training_features,
    export_feature_tables,
)
from vouchercast.plans.ingest import ingest_exports, ingest_lag_logs, validate_inputs
from vouchercast.plans.model_inputs import ModelInputs
from vouchercast.plans.outputs import TRAINED, Outputs
from vouchercast.plans.prediction import DailyPredictions, Labeller, run_prediction
from vouchercast.plans.rollover import append_matured_receipts
from vouchercast.plans.selection import select_models
from vouchercast.plans.stages import full_run
from vouchercast.plans.training import train_classic, train_neural
from vouchercast.runtime.folders import Location
from vouchercast.runtime.session import build_session
from vouchercast.sources.csv_files import CsvExports
from vouchercast.sources.ledger import LedgerTable
from vouchercast.sources.tables import ParquetTables, Tables
from vouchercast.streaming import aggregates, receipts
from vouchercast.streaming.running import read_parquet_stream
from vouchercast.tuning.grids import FULL_GRID, QUICK_GRID

MAX_REPORT_ROWS = 100
STREAMS = [
    "lag-sums",
    "order-totals",
    "complete-anchors",
    "matches",
    "labels",
    "accuracy",
]


class Commands:
    """One method per command, run with the parsed options."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = build_session()
        self.tables = self._open(options.input)
        self.outputs = Outputs(Location(self.spark, options.output))

    def ingest(self) -> None:
        """Load CSV exports into typed tables below OUTPUT/tables, quarantining bad lines."""
        if not isinstance(self.tables, CsvExports):
            raise SystemExit("ingest reads CSV exports; leave out --format parquet")
        typed = self.outputs.folder / "tables"
        quarantine = self.outputs.quarantine / "ingest"
        ingest_exports(self.tables, typed, quarantine)
        ingest_lag_logs(
            self.tables, typed / "view_logs.parquet", quarantine / "view_logs"
        )

    def validate(self) -> None:
        """Count and quarantine the input rows that break a rule."""
        _show_report(validate_inputs(self.tables, self.outputs.quarantine / "rules"))

    def features(self) -> None:
        """Build the lag store and the training feature table."""
        rules = self.options.earlier_orders, self.options.extra_columns
        build_training_features(self.tables, self.outputs, *rules)

    def bucket(self) -> None:
        """Copy the lag store into buckets by anchor, so that feature builds need not shuffle it."""
        made = self.outputs.lag_store.bucket(self.options.buckets)
        print("copied the lag store" if made else "the copy is still current")

    def rollover(self) -> None:
        """Append the scoring receipts whose outcomes are known to the training feature table."""
        print(
            f"added {append_matured_receipts(self.tables, self.outputs, self.options.as_of)} receipts"
        )

    def export(self) -> None:
        """Write the feature tables that have been built as CSV, with a leading row index."""
        export_feature_tables(self.outputs)

    def train(self) -> None:
        """Tune, train, test and save models from the training feature table."""
        options = self.options
        prepare = ModelInputs.from_table
        table = self.outputs.training_table
        if options.features_csv:
            prepare = ModelInputs.from_csv
            table = Location(self.spark, options.features_csv)
        inputs = prepare(table, options.targets, options.recall)
        models, (grid, recipes) = self.outputs.models(options.model_set), self._effort()
        if options.track_fit:
            recipes = [replace(recipe, track_fit_loss=True) for recipe in recipes]
        if options.only != "neural":
            _show_report(train_classic(inputs, models, grid, options.exact_trees))
        if options.only != "classic":
            _show_report(train_neural(inputs, models, recipes))

    def select(self) -> None:
        """Release the better of the trained and the pretrained ensembles as the set "chosen"."""
        trained, (grid, recipes) = (
            self.outputs.models(self.options.model_set),
            self._effort(),
        )
        forests = [candidate for candidate in grid if candidate.family == "rf"]
        _show_report(
            select_models(self.outputs, self._pretrained(), trained, forests, recipes)
        )

    def predict(self) -> None:
        """Build the scoring feature table and write the labelled receipts as CSV."""
        run_prediction(
            self.tables,
            self.outputs,
            self._pretrained(),
            self.options.model_set,
            self.options.by_promotion,
            self.options.earlier_orders or None,
        )

    def calibrate(self) -> None:
        """Save the ensemble as a pipeline that corrects its probabilities by the test half."""
        saved = self.outputs.models(self.options.model_set)
        calibrate(self.outputs, saved.load(targets=self.options.targets))

    def score(self) -> None:
        """Write each scoring receipt's plain and calibrated probabilities as CSV."""
        run_calibrated_scoring(self.tables, self.outputs)

    def run(self) -> None:
        """Run all stages from the raw inputs to the predictions, skipping the finished ones."""
        stages = full_run(
            self.tables, self.outputs, *self._effort(), self.options.extra_columns
        )
        stages.run(self.options.stages)
        _show_report(stages.report())

    def backfill(self) -> None:
        """Write predictions into one folder per receipt date, skipping the finished dates."""
        written = DailyPredictions(self.outputs.daily_predictions).backfill(
            self.tables["scoring_receipts"],
            self._labeller(),
            self.outputs.undated_receipts,
            self.options.first,
            self.options.last,
            self.options.redo,
        )
        print(f"wrote {len(written)} dates")

    def refresh(self) -> None:
        """Build the live scoring features, or merge a delivery of logs and orders into them."""
        live = LiveFeatureTable(self.tables, self.outputs)
        if not self.options.delivery:
            live.rebuild(self.tables["view_logs"], self.tables["order_history"])
            return
        name = Location(self.spark, self.options.delivery).name
        new = self._open(self.options.delivery)
        merged = live.refresh(name, new["view_logs"], new["order_history"])
        print(f"merged {name}" if merged else f"{name} was merged before")

    def stream(self) -> None:
        """Keep an output current from the Parquet files that arrive in INBOX/<table>."""
        name, outputs = self.options.name, self.outputs
        folder = outputs.folder / "streams" / name

        def arriving(table: str) -> DataFrame:
            return read_parquet_stream(
                Location(self.spark, self.options.inbox) / table, table
            )

        match name:
            case "lag-sums":
                job = aggregates.keep_lag_sums
                arguments = [arriving("view_logs"), outputs.lag_store]
            case "order-totals":
                job = aggregates.keep_order_totals
                arguments = [arriving("order_history"), outputs.order_totals]
            case "complete-anchors":
                job = aggregates.announce_complete_anchors
                arguments = [arriving("view_logs"), LedgerTable(folder)]
            case "matches":
                job = receipts.match_receipt_activity
                terms = self.tables["voucher_mechanics"]
                streams = [arriving("scoring_receipts"), arriving("receipt_activity")]
                arguments = [*streams, terms, folder]
            case "labels":
                job = receipts.label_arriving_receipts
                arguments = [
                    arriving("scoring_receipts"),
                    self._labeller(),
                    LedgerTable(folder),
                ]
            case _:
                job = receipts.AccuracyMonitor(folder).watch
                arguments = [arriving("training_receipts"), self._labeller()]
        job(*arguments, interval=self.options.interval).awaitTermination()

    def _open(self, path: str) -> Tables:
        folder = Location(self.spark, path)
        if self.options.format == "parquet":
            return ParquetTables(folder)
        file_names = dict(pair.split("=", 1) for pair in self.options.file)
        reading = (
            self.options.splittable,
            self.options.by_name,
            self.options.extra_columns,
        )
        return CsvExports(folder, file_names, *reading)

    def _effort(self) -> tuple:
        return (
            (QUICK_GRID, QUICK_RECIPES) if self.options.quick else (FULL_GRID, RECIPES)
        )

    def _pretrained(self) -> Tables | None:
        path = self.options.pretrained
        return ParquetTables(Location(self.spark, path)) if path else None

    def _labeller(self) -> Labeller:
        if model_tables := self._pretrained():
            return Labeller.pretrained(self.tables, model_tables=model_tables)
        models = self.outputs.models(self.options.model_set).load()
        return Labeller.of(self.tables, self.outputs.lag_store, models)


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their options."""
    parser = argparse.ArgumentParser(prog="vouchercast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        method: Callable, scores: bool = False, trains: bool = False
    ) -> Callable:
        summary = method.__doc__
        options = commands.add_parser(
            method.__name__, help=summary, description=summary
        )
        options.set_defaults(method=method)
        option = options.add_argument
        option("--input", required=True, help="folder of the input tables")
        option(
            "--output", required=True, help="folder of stores, models and predictions"
        )
        option(
            "--format",
            choices=["csv", "parquet"],
            default="csv",
            help="of the input tables",
        )
        option(
            "--file",
            action="append",
            default=[],
            metavar="TABLE=FILE",
            help="another CSV name",
        )
        option(
            "--splittable",
            nargs="+",
            default=[],
            help="CSV tables without breaks in values",
        )
        option(
            "--by-name",
            action="store_true",
            help="allow extra CSV columns and any order",
        )
        option(
            "--extra-columns",
            action="store_true",
            help="use further profile, voucher columns",
        )
        if scores:
            option(
                "--model-set", default=TRAINED, help="name of the saved models to use"
            )
            option(
                "--pretrained",
                metavar="FOLDER",
                help="use this folder's pretrained tables",
            )
        if trains:
            option(
                "--quick",
                action="store_true",
                help="small grids and few epochs, as a trial",
            )
        return option

    earlier_orders = {
        "action": "store_true",
        "help": "count spend only before each receipt",
    }
    command(Commands.ingest)
    command(Commands.validate)
    command(Commands.features)("--earlier-orders", **earlier_orders)
    command(Commands.bucket)(
        "--buckets", type=int, required=True, help="about one per 128 MB"
    )
    command(Commands.rollover)(
        "--as-of", type=date.fromisoformat, required=True, help="a UTC day"
    )
    command(Commands.export)

    option = command(Commands.train, trains=True)
    option("--only", choices=["classic", "neural"], help="train just these families")
    option("--targets", nargs="+", choices=TARGETS, default=TARGETS)
    option("--model-set", default=TRAINED, help="name to save the models under")
    option(
        "--neighbour-recall",
        dest="recall",
        type=float,
        default=1,
        help="below 1, approximate",
    )
    option(
        "--exact-trees",
        action="store_true",
        help="refit trees and forests without bins",
    )
    option(
        "--track-fit",
        action="store_true",
        help="measure the LSTM's fitted rows each epoch too",
    )
    option(
        "--features-csv",
        metavar="FOLDER",
        help="train on this CSV export of the feature table",
    )

    option = command(Commands.select, trains=True)
    option("--model-set", default=TRAINED, help="name of the trained models")
    option(
        "--pretrained",
        required=True,
        metavar="FOLDER",
        help="folder of the pretrained tables",
    )

    option = command(Commands.predict, scores=True)
    option(
        "--by-promotion",
        action="store_true",
        help="attach labels by user and promotion",
    )
    option("--earlier-orders", **earlier_orders)

    option = command(Commands.calibrate)
    option("--model-set", default=TRAINED, help="name of the saved models")
    option("--targets", nargs="+", choices=TARGETS, default=TARGETS)

    command(Commands.score)
    command(Commands.run, trains=True)(
        "--stages", nargs="+", help="run only these stages"
    )

    option = command(Commands.backfill, scores=True)
    option(
        "--first", type=date.fromisoformat, default=date.min, help="first receipt date"
    )
    option(
        "--last", type=date.fromisoformat, default=date.max, help="last receipt date"
    )
    option("--redo", action="store_true", help="replace finished dates as well")

    command(Commands.refresh)(
        "--delivery", metavar="FOLDER", help="new logs and orders to merge"
    )

    option = command(Commands.stream, scores=True)
    option("name", choices=STREAMS)
    option(
        "--inbox", required=True, help="folder with one subfolder per arriving table"
    )
    option(
        "--interval",
        help='keep running, e.g. "5 minutes"; by default, catch up and stop',
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    options.method(Commands(options))


def _show_report(report: DataFrame) -> None:
    report.show(MAX_REPORT_ROWS, truncate=False)
