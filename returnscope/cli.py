"""Command-line interface with one subcommand per batch job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from returnscope.operators.conversion import convert_types
from returnscope.operators.frames import materialize_locally
from returnscope.operators.quality import QualityRules, check_datasets
from returnscope.plans import ingestion, modelling, scoring, training
from returnscope.plans.application import run_application
from returnscope.plans.cohort_report import report_cohorts
from returnscope.plans.exploration import explore
from returnscope.schema import PREDICTION
from returnscope.session import build_session
from returnscope.sources import outputs
from returnscope.sources.order_files import read_order_lines

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by ``argv`` and print a summary of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("returnscope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"returnscope {options.command}"
    )
    options.job(spark, options).show(_MAX_DISPLAY_ROWS, truncate=60)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV exports into typed tables, setting malformed records aside."""
    paths = {"train": options.history, "test": options.new_lines}
    return (
        ingestion.ingest_files(spark, paths, options.output).groupBy("dataset").count()
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count quality violations, and separate the failing lines from the clean ones."""
    paths = {"train": options.history, "test": options.new_lines}
    datasets = {name: read_order_lines(spark, path) for name, path in paths.items()}
    rules = QualityRules(options.as_of)
    report = check_datasets(datasets, rules)
    outputs.write_report(report, f"{options.output}/violations")
    ingestion.quarantine(datasets, options.output, rules)
    return report


def _explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile a history and test which features relate to returns."""
    return explore(spark, options.history, options.output)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare classifiers, tune the best one and save it."""
    return training.train(spark, options.history, options.output, options.config)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Predict the returns of new lines with a saved model."""
    paths = options.history, options.new_lines, options.model, options.output
    return (
        scoring.score(spark, *paths, options.config.dates).groupBy(PREDICTION).count()
    )


def _drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure how far the model's inputs for new lines lie from those of the history."""
    paths = options.history, options.new_lines
    lines = (
        convert_types(read_order_lines(spark, path), options.config.dates)
        for path in paths
    )
    report = materialize_locally(scoring.report_drift(*lines))
    outputs.write_report(report, f"{options.output}/drift")
    return report


def _encodings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save a model for each of the seven category encodings, and compare them."""
    history = convert_types(
        read_order_lines(spark, options.history), options.config.dates
    )
    return modelling.compare_encodings(history, options.output)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Describe the lines predicted returned and those predicted kept."""
    return report_cohorts(spark, options.predictions, options.output)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, score and report, continuing with the first unfinished stage."""
    paths = options.history, options.new_lines, options.output
    return run_application(spark, *paths, options.config)


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune five model families on the compact features, and score new lines with the winner."""
    paths = options.history, options.new_lines, options.output
    search_config = replace(modelling.FAMILY_SEARCH, draws=options.draws)
    scored_df = modelling.search_and_score(spark, *paths, search_config)
    return scored_df.groupBy("model_name", PREDICTION).count()


def _backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit on earlier lines, predict later ones with leak-free features, and measure that."""
    backtest = modelling.Backtest.run(
        read_order_lines(spark, options.history), options.cutoff
    )
    outputs.write_parquet(backtest.predictions(), f"{options.output}/backtest")
    return backtest.metrics()


def _read_config(path: str) -> training.TrainingConfig:
    return training.TrainingConfig.from_json(
        json.loads(Path(path).read_text(encoding="utf-8"))
    )


_OPTIONS = {
    "history": {"required": True, "help": "labelled order lines, as CSV or Parquet"},
    "new-lines": {
        "required": True,
        "help": "order lines to predict, as CSV or Parquet",
    },
    "model": {"required": True, "help": "the folder 'model' that training published"},
    "predictions": {"required": True, "help": "scored lines, as CSV or Parquet"},
    "output": {"required": True, "help": "the folder to publish results in"},
    "config": {
        "type": _read_config,
        "default": training.TrainingConfig(),
        "help": "a JSON file of date forms, features, encoding, learners and search",
    },
    "as-of": {
        "type": date.fromisoformat,
        "help": "later dates are wrong (default: today)",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day to predict",
    },
    "draws": {
        "type": int,
        "default": modelling.FAMILY_SEARCH.draws,
        "help": "tries per family",
    },
}

_COMMANDS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "ingest": (_ingest, ["history", "new-lines"]),
    "check": (_check, ["history", "new-lines", "as-of"]),
    "explore": (_explore, ["history"]),
    "train": (_train, ["history", "config"]),
    "score": (_score, ["history", "new-lines", "model", "config"]),
    "drift": (_drift, ["history", "new-lines", "config"]),
    "report": (_report, ["predictions"]),
    "run": (_run, ["history", "new-lines", "config"]),
    "search": (_search, ["history", "new-lines", "draws"]),
    "encodings": (_encodings, ["history", "config"]),
    "backtest": (_backtest, ["history", "cutoff"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "returnscope", description="Explain and predict returns."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in (*options, "output"):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
