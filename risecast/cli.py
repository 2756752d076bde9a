"""The command line: one command for each job that a scheduler would start."""

import argparse
import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.learning.models import Boosted, Forest
from risecast.learning.packages import Package
from risecast.operators.listing import listed_symbols
from risecast.operators.signals import final_scores, format_signal_report
from risecast.plans import daily, landing
from risecast.plans.export import export_folder
from risecast.plans.outputs import OutputPaths
from risecast.plans.progress import STAGES
from risecast.plans.stores import BarStore, TrainingStore
from risecast.queries.catalog import QUERIES
from risecast.queries.inputs import read_series, read_signals
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.session import build_session
from risecast.sources import dataset_json
from risecast.sources.scratch import cached
from risecast.sources.tables import read_table, stream_table
from risecast.sources.vendor import VendorConfig
from risecast.streaming.alerts import TargetAlerts
from risecast.streaming.feed_monitor import FeedMonitor
from risecast.streaming.histories import LiveHistories
from risecast.streaming.labels import LiveLabels
from risecast.streaming.runner import await_all, start_store_stream
from risecast.streaming.scoring import start_scoring
from risecast.streaming.scoring_rows import LiveScoringRows

# Stores supported by the ``follow`` command: name -> (store class, source table).
LIVE_STORES = {
    "histories": (LiveHistories, "history_responses"),
    "bars": (BarStore, "daily_bars"),
    "scoring_rows": (LiveScoringRows, "daily_bars"),
    "labels": (LiveLabels, "daily_bars"),
    "feed": (FeedMonitor, "daily_bars"),
}
MODEL_NAMES = (Forest.published_as, Boosted.published_as)
MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.job(SparkSession.getActiveSession() or build_session(), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="risecast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., None], *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg)
        return subparser

    fetch = add_command("fetch", _fetch, "data_dir")
    fetch.add_argument(
        "--listing-url", required=True, help="may hold {board}, {page} and {size}"
    )
    fetch.add_argument(
        "--history-url", required=True, help="may hold {symbol}, {begin} and {end}"
    )
    fetch.add_argument("--session-url", help="a page to visit first, for its cookies")
    fetch.add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    fetch.add_argument("--boards", nargs="+", default=[""], help="the lists to crawl")
    fetch.add_argument("--connections", type=int, default=VendorConfig.connections)
    fetch.add_argument(
        "--resume", action="store_true", help="fetch what the last crawl lacks"
    )
    fetch.add_argument(
        "--since", type=datetime.datetime.fromisoformat, help="resume from then on"
    )

    run = add_command("run", _run, "data_dir", "output_dir")
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )

    build = add_command("datasets", _build_datasets, "data_dir", "output_dir")
    train = add_command("train", _train, "output_dir")
    train.add_argument("--json", nargs=2, metavar=("TRAINING_DIR", "SCORING_DIR"))
    train.add_argument(
        "--save-models", metavar="MODELS_DIR", help="a new folder for the winners"
    )

    export = add_command("export", _export, "data_dir", "folder")
    refresh = add_command("refresh", _refresh, "data_dir", "store_dir")

    today = datetime.date.today()
    for dated_parser in (run, build, train):
        dated_parser.add_argument(
            "--date", type=datetime.date.fromisoformat, default=today
        )
    for labelling_parser in (run, build, export, refresh):
        labelling_parser.add_argument(
            "--factor", type=float, default=TEN_PERCENT_RULE.factor
        )
        labelling_parser.add_argument(
            "--horizon", type=int, default=TEN_PERCENT_RULE.horizon
        )

    follow = add_command("follow", _follow, "data_dir", "store_dir")
    follow.add_argument("--store", required=True, choices=LIVE_STORES)
    alert = add_command("alert", _alert, "data_dir", "store_dir")
    score = add_command("score", _score, "data_dir", "models_dir", "store_dir")
    score.add_argument("--model", choices=MODEL_NAMES, default=Boosted.published_as)
    for stream_parser in (follow, alert, score):
        stream_parser.add_argument(
            "--interval", help='like "5 minutes"; default: end when caught up'
        )

    query = add_command("query", _query, "data_dir")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument(
        "--output", help="a new folder for all rows; default: print the first ones"
    )
    return parser


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the vendor's symbol list and each symbol's history."""
    vendor = VendorConfig(
        options.listing_url,
        options.history_url,
        options.session_url,
        dict(options.header),
        options.connections,
    )
    if options.resume:
        symbols = landing.symbols_to_fetch(spark, options.data_dir, options.since)
    else:
        crawls = landing.create_crawls(spark, options.boards)
        pages = landing.ingest_listings(crawls, vendor, options.data_dir)
        _print_fetch_summary("pages", pages)
        symbols = listed_symbols(pages)
    _print_fetch_summary(
        "histories", landing.ingest_histories(symbols, vendor, options.data_dir)
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Go from the landed responses to the day's published signals."""
    daily_run = daily.DailyRun(
        spark,
        options.data_dir,
        options.output_dir,
        options.date,
        _build_rise_rule(options),
    )
    print(
        "stages run:",
        ", ".join(daily_run.run(options.stages, options.resume)) or "none",
    )
    if daily_run.is_finished("signals"):
        _print_signals(daily_run.scores(), daily_run.outputs)


def _build_datasets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the training and scoring sets from a raw folder of history files."""
    outputs = OutputPaths(options.output_dir)
    daily.build_sets(
        spark, options.data_dir, outputs, options.date, _build_rise_rule(options)
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune both models on the stored sets, or on JSON ones, and publish their signals."""
    outputs = OutputPaths(options.output_dir)
    if options.json:
        training_df = dataset_json.read_training_json(spark, options.json[0])
        scoring_df = dataset_json.read_scoring_json(spark, options.json[1])
    else:
        training_df, scoring_df = daily.finished_sets(spark, outputs, options.date)
    scores = daily.publish_signals(
        training_df, scoring_df, outputs, options.date, options.save_models
    )
    _print_signals(scores, outputs)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the bars, both sets and the published results as a folder of plain JSON files."""
    scores = final_scores(read_table(spark, options.data_dir, "past_scores"))
    export_folder(
        read_series(spark, options.data_dir),
        scores,
        options.folder,
        _build_rise_rule(options),
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the bar updates to a stored training set, which is built first if it is new."""
    store = TrainingStore(spark, options.store_dir, _build_rise_rule(options))
    daily_bars = read_table(spark, options.data_dir, "daily_bars")
    if not store.table.last_commit():
        store.create(daily_bars)
    changes = store.refresh(
        daily_bars, read_table(spark, options.data_dir, "bar_updates")
    )
    changes.groupBy("change_kind").count().show()


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a store current as files land in its table."""
    store_cls, table = LIVE_STORES[options.store]
    stream = stream_table(spark, options.data_dir, table)
    start_store_stream(
        stream, store_cls(spark, options.store_dir), options.interval
    ).awaitTermination()


def _alert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Watch the published signals, and store an alert when a bar update makes one hit."""
    alerts = TargetAlerts(spark, options.store_dir)
    daily_bars = read_table(spark, options.data_dir, "daily_bars")
    existing_updates = read_table(spark, options.data_dir, "bar_updates")
    alerts.watch(read_signals(spark, options.data_dir), daily_bars, existing_updates)
    update_stream = stream_table(spark, options.data_dir, "bar_updates")
    start_store_stream(update_stream, alerts, options.interval).awaitTermination()
    _print_preview(alerts.read(), f"alerts, all stored in {options.store_dir}")


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score rows with a saved model as they land, and publish the predicted rises."""
    model = Package.load(f"{options.models_dir}/{options.model}")
    stream = stream_table(spark, options.data_dir, "scoring_rows")
    await_all(start_scoring(stream, model, options.store_dir, options.interval))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    result_df = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _print_preview(result_df, "rows; --output keeps them all")


def _build_rise_rule(options: argparse.Namespace) -> RiseRule:
    return RiseRule(factor=options.factor, horizon=options.horizon)


def _print_signals(scores: DataFrame, outputs: OutputPaths) -> None:
    signals = format_signal_report(scores).orderBy(F.desc("p_rise"), "index")
    for model in MODEL_NAMES:
        lines = signals.filter(F.col("model") == model).select("line")
        _print_preview(
            lines, f"signals, all published in {outputs.results}/model={model}"
        )


def _print_preview(df: DataFrame, description: str) -> None:
    with cached(df):
        print(df.count(), description)
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_fetch_summary(kind: str, responses: DataFrame) -> None:
    total, failed = responses.selectExpr("count(*)", "count(error)").first()
    print(f"{kind}: {total} requested, {failed} failed")
