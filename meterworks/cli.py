"""Command-line interface with one subcommand per job.

Each command is a function that takes a SparkSession first. Its remaining parameters become
positional arguments, or options if they have a default.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from meterworks.domain import DEFAULT_TARIFF, SAMPLING_SECONDS, SPLIT_DATE
from meterworks.errors import ModelUnavailableError
from meterworks.jobs import detect, forecast, inspect_model, preprocess, reports, train
from meterworks.jobs import store as store_jobs
from meterworks.jobs.build import Build
from meterworks.jobs.refresh import Refresh
from meterworks.models.detector import has_detector, load_detector
from meterworks.models.forecasting import DAY_AHEAD
from meterworks.models.registry import load_model
from meterworks.models.training import CANDIDATES, LEARNERS
from meterworks.session import get_or_create_session
from meterworks.sources.landing import unpack_archive
from meterworks.sources.processed import read_processed
from meterworks.sources.store import ReadingStore
from meterworks.sources.tables import read_parquet
from meterworks.sources.versions import superseded
from meterworks.streaming.feed import FeedJob, subscribe
from meterworks.streaming.ingest import FeedStatus, IngestJob
from meterworks.streaming.monitor import LiveMonitor, NextHourForecast
from meterworks.streaming.views import DistinctReadings, HourlyEnergy, LiveBuffer

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., object]] = {}


def command(name: str) -> Callable:
    """Register a function as the command ``name``."""
    return lambda func: COMMANDS.setdefault(name, func)


@command("unpack")
def _unpack(spark: SparkSession, archive: str, landing: str) -> None:
    """Extract a table of archived exports into a directory of CSV files."""
    unpack_archive(read_parquet(spark, archive, like="csv_files"), landing)


@command("preprocess")
def _preprocess(spark: SparkSession, landing: str, processed: str, report: str) -> None:
    """Validate and clean a directory of raw CSV files and write the processed dataset."""
    preprocess.preprocess(spark, landing, processed, report)


@command("train")
def _train(
    spark: SparkSession,
    processed: str,
    model: str,
    candidates: str = ",".join(CANDIDATES),
    split_date: str = SPLIT_DATE,
    metric: Literal["mae", "rmse", "r2", "mape"] = "rmse",
    sampling_minutes: int = SAMPLING_SECONDS // 60,
) -> DataFrame:
    """Compare the candidate load models and save the best one."""
    names = candidates.split(",")
    if not set(names) <= set(LEARNERS):
        raise ValueError(
            f"Candidates must be among {', '.join(LEARNERS)}: {candidates}"
        )
    learners = {name: LEARNERS[name] for name in names}
    return train.train(
        spark, processed, model, learners, split_date, metric, 60 * sampling_minutes
    )


@command("describe-model")
def _describe_model(
    spark: SparkSession, model: str, table: Literal["winner", "candidates"] = "winner"
) -> DataFrame:
    """Show the saved best model, or every candidate's metrics and the training timestamp."""
    func = (
        inspect_model.describe_model
        if table == "winner"
        else inspect_model.candidate_metrics
    )
    return func(spark, model)


@command("diagnose")
def _diagnose(
    spark: SparkSession, processed: str, model: str, report: str, readings: int = 0
) -> DataFrame:
    """Save the model's errors on the held-out period, or on each meter's latest readings."""
    return inspect_model.diagnose(spark, processed, model, report, readings or None)


@command("train-per-meter")
def _train_per_meter(
    spark: SparkSession,
    processed: str,
    models: str,
    kind: Literal["best", "linear"] = "best",
    split_date: str = SPLIT_DATE,
) -> None:
    """Train and save a separate load model for each meter."""
    job = train.choose_per_meter if kind == "best" else train.train_linear_per_meter
    job(spark, processed, models, split_date=split_date)


@command("detect")
def _detect(spark: SparkSession, processed: str, detector: str, labelled: str) -> None:
    """Fit and save the anomaly detector, and label every reading."""
    detect.detect(spark, processed, detector, labelled)


@command("forecast")
def _forecast(
    spark: SparkSession,
    processed: str,
    model: str,
    output: str,
    horizon: int | None = None,
) -> None:
    """Forecast every meter with the saved model. The horizon defaults to one day."""
    forecast.forecast(spark, processed, model, output, horizon)


@command("forecast-per-meter")
def _forecast_per_meter(
    spark: SparkSession,
    processed: str,
    models: str,
    output: str,
    horizon: int = DAY_AHEAD,
) -> None:
    """Forecast every meter with its own saved model."""
    forecast.forecast_per_meter(spark, processed, models, output, horizon)


@command("build")
def _build(
    spark: SparkSession, landing: str, output: str, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Run preprocess, train, detect and forecast, or resume an interrupted build."""
    return Build(spark, landing, output, split_date=split_date).run()


@command("upload")
def _upload(spark: SparkSession, uploads: str, store: str, report: str) -> str:
    """Insert batches of readings into the live store."""
    batches = read_parquet(spark, uploads, like="reading_uploads")
    return f"{store_jobs.upload(batches, store, report)} rows written"


@command("clear")
def _clear(spark: SparkSession, store: str) -> str:
    """Delete all rows from the live store."""
    return f"{ReadingStore(spark, store).clear()} rows removed"


@command("compact")
def _compact(spark: SparkSession, store: str) -> None:
    """Compact the live store into a few large files."""
    ReadingStore(spark, store).compact()


@command("superseded")
def _superseded(spark: SparkSession, output: str) -> str:
    """List an output's superseded version directories, which are safe to delete."""
    return "\n".join(superseded(spark, output))


@command("export")
def _export(spark: SparkSession, store: str, output: str) -> None:
    """Export the live store as CSV."""
    store_jobs.export_csv(ReadingStore(spark, store).read(), output)


@command("sample")
def _sample(spark: SparkSession, raw: str, output: str, rows: int = 500) -> None:
    """Save the earliest raw readings as a CSV sample."""
    store_jobs.save_sample(read_parquet(spark, raw, like="raw_readings"), output, rows)


@command("merge")
def _merge(spark: SparkSession, store: str, processed: str, report: str) -> None:
    """Merge the live store into the processed dataset."""
    store_jobs.merge(ReadingStore(spark, store).read(), processed, report)


@command("report-range")
def _report_range(
    spark: SparkSession, processed: str, first_day: str, last_day: str, report: str
) -> None:
    """Save the historical analysis for a date range."""
    history = read_processed(spark, processed, first_day, last_day)
    reports.range_report(history, first_day, last_day).save(spark, report)


@command("report-cost")
def _report_cost(
    spark: SparkSession,
    processed: str,
    settings: str,
    report: str,
    tariff: float = DEFAULT_TARIFF,
) -> None:
    """Save the cost estimates and the rejected meters."""
    tariffs = read_parquet(spark, settings, like="meter_settings")
    reports.build_cost_report(read_processed(spark, processed), tariffs, tariff).save(
        spark, report
    )


@command("report-features")
def _report_features(spark: SparkSession, processed: str, report: str) -> None:
    """Save the model features and a report of excluded rows and meters."""
    reports.build_feature_report(read_processed(spark, processed)).save(spark, report)


@command("report-evaluation")
def _report_evaluation(spark: SparkSession, forecast_log: str, report: str) -> None:
    """Save the evaluation metrics and best models from the forecast log."""
    forecasts = read_parquet(spark, forecast_log, like="forecast_log")
    reports.build_evaluation_report(forecasts).save(spark, report)


def _run_stream(job: FeedJob, feed: str, every: str) -> DataFrame:
    """Run the stream with trigger interval ``every`` until stopped, or until caught up if unset."""
    job.run(subscribe(job.spark, feed), every or None)
    return job.read()


@command("ingest")
def _ingest(
    spark: SparkSession,
    feed: str,
    store: str,
    folder: str,
    detector: str = "",
    every: str = "",
) -> DataFrame:
    """Stream valid readings into the live store, scoring them if a detector is given."""
    model = load_detector(spark, detector) if detector else None
    return _run_stream(
        IngestJob(spark, folder, ReadingStore(spark, store), model), feed, every
    )


@command("monitor")
def _monitor(
    spark: SparkSession,
    feed: str,
    store: str,
    folder: str,
    detector: str = "",
    tariff: float = DEFAULT_TARIFF,
    every: str = "",
) -> DataFrame:
    """Ingest the feed and maintain the status and totals of each meter's latest readings."""
    model = (
        load_detector(spark, detector)
        if detector and has_detector(spark, detector)
        else None
    )
    if model is None:
        log.warning("There is no detector, so readings pass unscored.")
    job = LiveMonitor(spark, folder, ReadingStore(spark, store), model, tariff)
    return _run_stream(job, feed, every)


@command("next-hour")
def _next_hour(
    spark: SparkSession, feed: str, model: str, folder: str, every: str = ""
) -> DataFrame:
    """Maintain a next-hour forecast for each meter in the live feed."""
    return _run_stream(
        NextHourForecast(spark, folder, load_model(spark, model)), feed, every
    )


@command("refresh")
def _refresh(
    spark: SparkSession,
    feed: str,
    store: str,
    processed: str,
    model: str,
    detector: str,
    output: str,
) -> DataFrame:
    """Ingest the feed, merge the store, label the new readings and forecast the next day."""
    return Refresh(spark, store, processed, model, detector, output).run(
        subscribe(spark, feed)
    )


@command("follow")
def _follow_table(
    spark: SparkSession,
    table: Literal["status", "distinct", "hourly", "buffer"],
    feed: str,
    folder: str,
    every: str = "",
) -> DataFrame:
    """Maintain a view of the feed's counters, distinct readings, hourly energy or live buffers."""
    job_classes = {
        "status": FeedStatus,
        "distinct": DistinctReadings,
        "hourly": HourlyEnergy,
        "buffer": LiveBuffer,
    }
    return _run_stream(job_classes[table](spark, folder), feed, every)


@command("query")
def _query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame | None:
    """Run a query such as usage.daily_consumption; show it or write a new Parquet directory."""
    module_name, _, func_name = name.partition(".")
    try:
        query = getattr(import_module(f"meterworks.queries.{module_name}"), func_name)
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(f"There is no query {name} in meterworks.queries.") from None
    result = query(spark, data_dir)
    return result.write.parquet(output) if output else result


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meterworks", description="Spark jobs for meter readings."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        _, *parameters = inspect.signature(func).parameters.values()
        for parameter in parameters:
            hint = parameter.annotation
            default = parameter.default
            hint_args = get_args(hint) or [hint]
            opts = (
                {"choices": hint_args}
                if get_origin(hint) is Literal
                else {"type": hint_args[0]}
            )
            if default is parameter.empty:
                subparser.add_argument(parameter.name, **opts)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=default, help=f"default: {default!r}", **opts
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterworks").setLevel(logging.INFO)
    try:
        result = COMMANDS[args.pop("command")](get_or_create_session(), **args)
    except (
        FileNotFoundError,
        FileExistsError,
        ModelUnavailableError,
        ValueError,
    ) as exc:
        print(f"meterworks: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
    return 0
