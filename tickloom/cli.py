"""Command-line interface with one subcommand per job."""

import datetime as dt
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickloom.jobs import database
from tickloom.jobs.clean import clean_raw_files
from tickloom.jobs.daily import daily_update
from tickloom.jobs.features import compute_features, publish_snapshot, refresh_features
from tickloom.jobs.fetch import HISTORY_YEARS, fetch_raw_bars
from tickloom.jobs.load import compact_bars, load_bars, upsert_bars
from tickloom.jobs.reports import Reports, save_reports
from tickloom.jobs.train import score_latest, train_and_compare, train_and_save
from tickloom.jobs.workflow import JOBS, TradeFeed, Workflow, Workspace
from tickloom.operators.bars import ticker_history
from tickloom.operators.dataset import training_rows
from tickloom.operators.rows import Universe, rows_per_ticker, tracked_tickers
from tickloom.operators.splits import SPLITTERS, TRAIN_RATIO
from tickloom.plans.catalog import QUERIES
from tickloom.session import build_session, with_shuffle_partitions
from tickloom.sources.database import Database
from tickloom.sources.table import Run, Table, read_rows
from tickloom.streaming.feeds import read_download_stream, read_parquet_stream
from tickloom.streaming.online import OnlineTrainingStream
from tickloom.streaming.revisions import (
    FeatureStream,
    ModelMetricsStream,
    RawFileStream,
)
from tickloom.streaming.signals import LivePredictionStream, PriceAlertStream
from tickloom.streaming.trades import (
    DailyBarStream,
    FinalBarStream,
    TradeIndicatorStream,
)

STREAMS = {
    "daily-bars": DailyBarStream,
    "intraday-bars": FinalBarStream,
    "trade-indicators": TradeIndicatorStream,
    "raw-files": RawFileStream,
    "features": FeatureStream,
    "model-metrics": ModelMetricsStream,
    "alerts": PriceAlertStream,
    "predictions": LivePredictionStream,
    "online-training": OnlineTrainingStream,
}

OPTIONS = {
    "--tickers": {"nargs": "+", "help": "work on these tickers (default: all)"},
    "--symbols": {
        "help": "work on the tickers that this symbol table marks as tracked"
    },
    "--trades": {"help": "the trade feed, as Parquet"},
    "--actions": {"help": "the corporate actions, as Parquet"},
    "--as-of": {
        "type": dt.date.fromisoformat,
        "help": "the last day of the history, as YYYY-MM-DD",
    },
    "--years": {
        "type": int,
        "default": HISTORY_YEARS,
        "help": "the length of the history",
    },
    "--raw": {"help": "the folder of <ticker>.csv files"},
    "--clean": {"help": "the folder of <ticker>.clean.csv files"},
    "--date-pattern": {"help": "a Spark date pattern, where raw dates are not ISO"},
    "--strict": {
        "action": "store_true",
        "help": "stop at a file without a date column",
    },
    "--bars": {"help": "the bar table"},
    "--features": {"help": "the feature table"},
    "--models": {"help": "the folder of saved models"},
    "--log": {"help": "the table of logged predictions"},
    "--output": {"help": "the table to replace"},
    "--mode": {"choices": ("append", "overwrite"), "default": "append"},
    "--run-name": {"help": "names this run; give the same name again to resume it"},
    "--ratio": {
        "type": float,
        "default": TRAIN_RATIO,
        "help": "the share of rows that train",
    },
    "--split": {"choices": tuple(SPLITTERS), "default": "positional"},
    "--workspace": {"help": "the folder of the job's tables and its progress"},
    "--jobs": {"nargs": "+", "choices": JOBS, "default": JOBS},
    "--inbox": {
        "nargs": "+",
        "help": "the folder that files land in, one for each input of the stream",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--finish": {
        "action": "store_true",
        "help": "the feed has ended: also emit the intraday bars that are open",
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed at a stream's first start (default: the shuffle partitions)",
    },
    "--data": {"help": "the folder of the input tables"},
    "stream": {"choices": tuple(STREAMS)},
    "query": {
        "choices": tuple(QUERIES),
        "metavar": "query",
        "help": ", ".join(QUERIES),
    },
    "ticker": {},
}
UNIVERSE_OPTIONS = "--tickers --symbols"

type Handler = Callable[[SparkSession, Namespace], Reports | None]

COMMANDS: dict[str, tuple[Handler, list[str], list[str]]] = {}


def command(
    name: str, required_args: str, optional_args: str = ""
) -> Callable[[Handler], Handler]:
    """Register a subcommand with its required and optional arguments from `OPTIONS`."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, required_args.split(), optional_args.split())
        return handler

    return register


def _resolve_universe(spark: SparkSession, args: Namespace) -> Universe:
    return (
        tracked_tickers(read_rows(spark, args.symbols))
        if args.symbols
        else args.tickers
    )


def _get_named_run(args: Namespace) -> Run | None:
    return Run(f"run {args.run_name}") if args.run_name else None


def _get_configured_database(spark: SparkSession) -> Database:
    db = Database.from_environment(spark)
    if db is None:
        raise SystemExit(
            "name the tables, or a database by DB_URL or by DB_HOST and DB_NAME"
        )
    return db


@command(
    "run",
    "--workspace --run-name",
    f"{UNIVERSE_OPTIONS} --jobs --trades --actions --as-of --mode --ratio --split",
)
def _run(spark: SparkSession, args: Namespace) -> Reports:
    """Run all five jobs or a subset in order, resuming an interrupted run."""
    feed = None
    if args.trades and args.actions and args.as_of:
        feed = TradeFeed(
            read_rows(spark, args.trades), read_rows(spark, args.actions), args.as_of
        )
    workspace = Workspace(spark, args.workspace)
    Workflow(
        workspace,
        args.run_name,
        _resolve_universe(spark, args),
        feed,
        args.mode,
        args.ratio,
        args.split,
    ).run(args.jobs)
    return (
        {"scorecard": workspace.report("train", "scorecard")}
        if "train" in args.jobs
        else {}
    )


@command("fetch", "--trades --actions --as-of --raw", f"{UNIVERSE_OPTIONS} --years")
def _fetch(spark: SparkSession, args: Namespace) -> Reports:
    """Job 1: aggregate trades into daily bars and write them to the raw zone."""
    trades = read_rows(spark, args.trades)
    actions = read_rows(spark, args.actions)
    return fetch_raw_bars(
        trades,
        actions,
        _resolve_universe(spark, args),
        args.as_of,
        args.raw,
        args.years,
    )


@command("clean", "--raw --clean", f"{UNIVERSE_OPTIONS} --date-pattern --strict")
def _clean(spark: SparkSession, args: Namespace) -> Reports:
    """Job 2: clean the raw files."""
    return clean_raw_files(
        spark,
        _resolve_universe(spark, args),
        args.raw,
        args.clean,
        args.date_pattern,
        args.strict,
    )


@command("load", "--clean", f"--bars {UNIVERSE_OPTIONS} --mode --run-name")
def _load(spark: SparkSession, args: Namespace) -> Reports:
    """Job 3: load the clean files into the bar table, in the database by default."""
    if not args.bars:
        if args.mode != "append":
            raise SystemExit("a load into the database can only append")
        return database.load_bars(
            _get_configured_database(spark),
            _resolve_universe(spark, args),
            args.clean,
            args.run_name,
        )
    return load_bars(
        _resolve_universe(spark, args),
        args.clean,
        Table(spark, args.bars),
        args.mode,
        _get_named_run(args),
    )


@command("features", "--bars --features", f"{UNIVERSE_OPTIONS} --mode --run-name")
def _features(spark: SparkSession, args: Namespace) -> Reports:
    """Job 4: compute the feature table."""
    bars = read_rows(spark, args.bars)
    table = Table(spark, args.features)
    return compute_features(
        bars, _resolve_universe(spark, args), table, args.mode, _get_named_run(args)
    )


@command("train", "", "--bars --features --ratio --split")
def _train(spark: SparkSession, args: Namespace) -> Reports:
    """Job 5: train both classifiers and compare them on held-out rows, by default from the database."""
    if not args.bars and not args.features:
        return database.train(_get_configured_database(spark), args.ratio, args.split)
    if not (args.bars and args.features):
        raise SystemExit("give both --bars and --features, or neither")
    return train_and_compare(
        read_rows(spark, args.features),
        read_rows(spark, args.bars),
        args.ratio,
        args.split,
    )


@command("upsert", "--clean --bars", UNIVERSE_OPTIONS)
def _upsert(spark: SparkSession, args: Namespace) -> Reports:
    """Merge the clean files into the bar table by ticker and date."""
    return upsert_bars(
        _resolve_universe(spark, args), args.clean, Table(spark, args.bars)
    )


@command("update", "--clean --bars --features --models --log", UNIVERSE_OPTIONS)
def _update(spark: SparkSession, args: Namespace) -> Reports:
    """Run the daily update: upsert the clean files, refresh the features and log predictions for new bars."""
    bars, features, prediction_log = (
        Table(spark, path) for path in (args.bars, args.features, args.log)
    )
    return daily_update(
        _resolve_universe(spark, args),
        args.clean,
        bars,
        features,
        args.models,
        prediction_log,
    )


@command("compact", "--bars", "--output")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate to the latest bar per ticker and date, in place unless an output is given."""
    compact_bars(read_rows(spark, args.bars), Table(spark, args.output or args.bars))


@command("refresh", "--bars --features", UNIVERSE_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> Reports:
    """Incrementally update the feature table for bars loaded since the last refresh."""
    return refresh_features(
        read_rows(spark, args.bars),
        _resolve_universe(spark, args),
        Table(spark, args.features),
    )


@command("snapshot", "--bars --output", UNIVERSE_OPTIONS)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Publish each ticker's latest feature row."""
    publish_snapshot(
        read_rows(spark, args.bars),
        _resolve_universe(spark, args),
        Table(spark, args.output),
    )


@command("save-models", "--bars --features --models")
def _save_models(spark: SparkSession, args: Namespace) -> None:
    """Fit both classifiers on all labelled history and save them."""
    train_and_save(
        training_rows(read_rows(spark, args.features), read_rows(spark, args.bars)),
        args.models,
    )


@command("score", "--features --models --output")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict the next-day direction for each ticker's latest bar with the saved models."""
    score_latest(
        read_rows(spark, args.features), args.models, Table(spark, args.output)
    )


@command("database", "", f"--bars {UNIVERSE_OPTIONS}")
def _database(spark: SparkSession, args: Namespace) -> Reports:
    """Copy any given bars to the database configured in the environment, then compute its feature table."""
    db = _get_configured_database(spark)
    if args.bars:
        database.store_bars(
            db, read_rows(spark, args.bars), _resolve_universe(spark, args)
        )
    database.store_features(db, _resolve_universe(spark, args))
    return {"rows_per_ticker": rows_per_ticker(db.read(database.FEATURE_ROWS))}


@command("history", "ticker", "--bars")
def _history(spark: SparkSession, args: Namespace) -> Reports:
    """Show one ticker's bars in date order, by default from the database."""
    if not args.bars:
        return {
            "history": database.history(_get_configured_database(spark), args.ticker)
        }
    return {"history": ticker_history(read_rows(spark, args.bars), args.ticker)}


@command(
    "stream",
    "stream --workspace --inbox",
    f"{UNIVERSE_OPTIONS} --models --every --finish --state-partitions",
)
def _stream(spark: SparkSession, args: Namespace) -> Reports:
    """Run a streaming job over the files that have arrived since its last run."""
    stream_cls = STREAMS[args.stream]
    if args.finish and (args.every or stream_cls is not FinalBarStream):
        raise SystemExit("--finish ends the stream intraday-bars, and excludes --every")
    if args.state_partitions:
        spark = with_shuffle_partitions(spark, args.state_partitions)
    options = {"universe": _resolve_universe(spark, args), "model_folder": args.models}
    stream_kwargs = {
        name: value for name, value in options.items() if value is not None
    }
    try:
        inspect.signature(stream_cls).bind(spark, args.workspace, **stream_kwargs)
    except TypeError as exc:
        raise SystemExit(f"stream {args.stream}: {exc}") from None
    job = stream_cls(spark, args.workspace, **stream_kwargs)
    input_streams = [
        (
            read_download_stream(spark, folder)
            if name == "raw_files"
            else read_parquet_stream(spark, folder, name)
        )
        for name, folder in zip(job.inputs, args.inbox, strict=True)
    ]
    if args.every:
        job.writer(*input_streams).trigger(
            processingTime=args.every
        ).start().awaitTermination()
    else:
        job.drain(*input_streams)
    if args.finish:
        job.finish()
    return {args.stream: job.result()}


@command("query", "query --data")
def _query(spark: SparkSession, args: Namespace) -> Reports:
    """Run a predefined query over a folder of input tables."""
    return {args.query: QUERIES[args.query](spark, args.data)}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom",
        description="Market bars, features and direction models on Spark.",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required_args, optional_args) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in required_args + optional_args:
            extra_kwargs = (
                {"required": option in required_args} if option.startswith("--") else {}
            )
            subparser.add_argument(option, **OPTIONS[option], **extra_kwargs)
        subparser.add_argument(
            "--reports", help="also save the whole reports as tables in this folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    reports = args.handler(spark, args) or {}
    if args.reports and reports:
        reports = save_reports(spark, reports, args.reports)
    for name, df in reports.items():
        print(name)
        df.show(truncate=False)
