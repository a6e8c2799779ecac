"""Command-line interface. Run with ``python -m namepulse <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import namepulse
from namepulse import plans
from namepulse.models import DEFAULT_SPACY_MODEL, spacy_model
from namepulse.operators import stored_counts, tagger
from namepulse.operators.aliases import ALIASES_SCHEMA, Aliases
from namepulse.operators.chain_training import DEFAULT_EPOCHS
from namepulse.operators.dictionary import Dictionary
from namepulse.operators.extraction import Extractor
from namepulse.operators.recognizer import ModelExtractor
from namepulse.pipeline import Pipeline, RunningPipeline
from namepulse.schemas import TABLE_SCHEMAS
from namepulse.settings import (
    ARTICLES_TOPIC,
    COUNTS_TOPIC,
    POLL_INTERVAL,
    MAX_TEXT_CHARS,
    TOP_N,
    Windowing,
)
from namepulse.sources.daily import DailyStore, read_counts
from namepulse.sources.landing import LAYOUTS, MAX_FILES, Landing
from namepulse.sources.tables import create_file_stream_reader
from namepulse.sources.topics import Broker, FolderBroker, KafkaBroker
from namepulse.sources.versioned import VersionedTable
from namepulse.sources.workspace import Workspace
from namepulse.streaming import counting, leaders
from namepulse.streaming.articles import start_dead_letters
from namepulse.streaming.indexing import index_with_retention
from namepulse.streaming.lag import BoundedConsumer, LagMonitor
from namepulse.streaming.runner import MAX_LAG_MESSAGES, ROCKSDB_SETTINGS, supervise

log = logging.getLogger("namepulse")

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **ROCKSDB_SETTINGS,
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs in ``namepulse.plans`` by name. Each maps a table directory to a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        jobs |= {name: getattr(module, name) for name in getattr(module, "__all__", ())}
    return jobs


def _duration(text: str) -> timedelta:
    if not any(char.isalpha() for char in text):
        raise argparse.ArgumentTypeError(f"{text!r} needs a unit, as in '2 minutes'")
    return pd.Timedelta(text).to_pytimedelta()


def _instant(text: str) -> datetime:
    parsed = pd.Timestamp(text).to_pydatetime()
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _text_bound(text: str) -> int | None:
    return None if text == "none" else int(text)


def _create_broker(spark: SparkSession, args: argparse.Namespace) -> Broker:
    if args.kafka:
        return KafkaBroker(spark, args.kafka, args.max_offsets)
    return FolderBroker(
        spark, f"{args.home}/topics", args.max_files, report_position=True
    )


def _create_lag_monitor(
    spark: SparkSession, args: argparse.Namespace
) -> AbstractContextManager:
    """Watch every stage that reads a topic. The bounded consumer has a monitor of its own."""
    if "max_lag" not in args or args.action is _consume:
        return nullcontext()
    folder_broker = None if args.kafka else _create_broker(spark, args)
    return LagMonitor(args.max_lag, folders=folder_broker).watching(spark)


def _pipeline(spark: SparkSession, args: argparse.Namespace) -> Pipeline:
    window_config = (
        Windowing(args.window, args.slide, args.delay)
        if "window" in args
        else Windowing()
    )
    return Pipeline(
        spark,
        args.home,
        _create_broker(spark, args),
        args.table,
        args.once,
        window_config,
    )


def _create_running_pipeline(
    spark: SparkSession, args: argparse.Namespace
) -> RunningPipeline:
    echo = "echo" in args and args.echo
    return RunningPipeline(
        spark, args.home, _create_broker(spark, args), args.table, args.once, echo
    )


def _create_extractor(spark: SparkSession, args: argparse.Namespace) -> Extractor:
    if args.gazetteer:
        gazetteer = spark.read.schema(TABLE_SCHEMAS["gazetteer"]).parquet(
            args.gazetteer
        )
        return Dictionary(gazetteer, Workspace(spark, "dictionary"))
    if args.tagger:
        return tagger.Tagger.load(args.tagger)
    if args.model:
        return ModelExtractor(pkgutil.resolve_name(args.model))
    return ModelExtractor(spacy_model(args.spacy))


def _create_landing_source(spark: SparkSession, args: argparse.Namespace) -> Landing:
    return Landing(spark, args.answers, args.layout, args.max_files)


def _get_ranking_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Return the keyword arguments shared by the windowed and running-count rankings."""
    aliases = (
        Aliases(spark.read.schema(ALIASES_SCHEMA).parquet(args.aliases))
        if args.aliases
        else None
    )
    return {
        "n": args.top,
        "where": F.expr(args.where) if args.where else None,
        "aliases": aliases,
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish articles from the API responses in the landing zone as messages."""
    supervise(
        _pipeline(spark, args).ingest(
            _create_landing_source(spark, args), args.every, args.quarantine
        )
    )


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract entities from article messages and publish the counts for each closed window."""
    extractor = _create_extractor(spark, args)
    supervise(_pipeline(spark, args).count(extractor, args.starting, args.max_chars))


def _take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume counting from the published counts after a lost checkpoint or a window change."""
    extractor = _create_extractor(spark, args)
    supervise(_pipeline(spark, args).take_over(extractor, args.name, args.max_chars))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count late mentions that arrived after their windows closed, for use with rank --repaired."""
    supervise(_pipeline(spark, args).repair())


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write count messages to the daily table."""
    pipeline = _pipeline(spark, args)
    echo_queries = [pipeline.echo(args.echo_rows)] if args.echo else []
    if args.keep_days is None:
        supervise(pipeline.index(), *echo_queries)
        return
    messages = pipeline.broker.read_stream(COUNTS_TOPIC)
    store = DailyStore(spark, pipeline.table)
    index_with_retention(
        messages, store, pipeline.run_of("index"), args.keep_days, *echo_queries
    )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up old days of the daily table into totals, and print the files safe to delete."""
    store = DailyStore(spark, _pipeline(spark, args).table)
    store.expire(args.before)
    for file in store.obsolete_files():
        print(file)


def _aliases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find stored entity names that are variants of one another, for use with rank --aliases."""
    counts = read_counts(spark, _pipeline(spark, args).table)
    Aliases.of_counts(counts, Workspace(spark, "aliases")).names.write.parquet(
        args.output
    )


def _rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the most mentioned entities in the daily table."""
    options = {
        name: getattr(args, name)
        for name in ("start", "end", "latest_only", "repaired")
    }
    _pipeline(spark, args).rank(**options, **_get_ranking_options(spark, args)).show(
        args.top, truncate=False
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, count and index together; with --once, then print the ranking."""
    _run_stages(_pipeline(spark, args), args)


def _run_stages(pipeline: Pipeline | RunningPipeline, args: argparse.Namespace) -> None:
    spark = pipeline.spark
    pipeline.run(
        _create_landing_source(spark, args),
        _create_extractor(spark, args),
        args.every,
        args.max_chars,
    )
    pipeline.rank(args.top).show(args.top, truncate=False)


def _recount(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute all counts from the retained article messages, alongside the streaming job."""
    pipeline = _pipeline(spark, args)
    messages = pipeline.broker.read(ARTICLES_TOPIC)
    output = VersionedTable(spark, args.output)
    counting.recount(
        messages,
        _create_extractor(spark, args),
        output,
        pipeline.windowing,
        args.max_chars,
    )


def _running_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each entity's running count whenever it changes."""
    extractor = _create_extractor(spark, args)
    supervise(
        _create_running_pipeline(spark, args).count(
            extractor, "earliest", args.max_chars
        )
    )


def _running_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the latest running count for each entity."""
    supervise(_create_running_pipeline(spark, args).index())


def _running_rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the entities with the highest stored running counts."""
    _create_running_pipeline(spark, args).rank(
        **_get_ranking_options(spark, args)
    ).show(args.top, truncate=False)


def _running(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, running-counts and running-index together; with --once, print the ranking."""
    _run_stages(_create_running_pipeline(spark, args), args)


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode article messages at a bounded rate, and log and store each partition's lag."""
    pipeline = _pipeline(spark, args)
    if args.messages:
        messages = (
            create_file_stream_reader(spark)
            .schema(TABLE_SCHEMAS["article_messages"])
            .parquet(args.messages)
        )
    else:
        messages = pipeline.broker.read_stream(ARTICLES_TOPIC)
    consumer = BoundedConsumer(spark, args.output, args.limit, args.max_lag)
    consumer.run(messages, pipeline.run_of("consume", args.every))


def _live_rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously update a stored ranking, either all-time or over a sliding --span window."""
    pipeline = _pipeline(spark, args)
    messages = pipeline.broker.read_stream(COUNTS_TOPIC)
    if args.span:
        sliding_top_n = leaders.SlidingTopN(spark, args.output, args.span, args.top)
        supervise(
            sliding_top_n.start(messages, pipeline.run_of("moving-rank", args.every))
        )
    else:
        ranking_table = VersionedTable(spark, f"{args.output}/ranking")
        run_config = pipeline.run_of("live-rank", args.every)
        supervise(
            leaders.start_live_ranking(messages, ranking_table, run_config, args.top)
        )


def _dead_letters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the article messages into a clean topic and a dead-letter topic."""
    pipeline = _pipeline(spark, args)
    messages = pipeline.broker.read_stream(ARTICLES_TOPIC)
    supervise(
        start_dead_letters(messages, pipeline.broker, pipeline.run_of("dead-letters"))
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the daily table, keeping only the latest record for each window and entity."""
    counts = read_counts(spark, _pipeline(spark, args).table)
    stored_counts.compact(counts, VersionedTable(spark, args.output, "day"))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a tagger on labelled texts and save it, for use with --tagger."""
    annotated = spark.read.schema(TABLE_SCHEMAS["annotated_texts"]).parquet(
        args.annotated
    )
    examples = tagger.build_examples_from_offsets(annotated)
    tagger.Tagger.fit(examples, Workspace(spark, "training"), args.passes).save(
        args.output
    )


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of tables."""
    result = discover_jobs()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _stage_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--home", required=True, help="shared folder for checkpoints and topics"
    )
    parser.add_argument(
        "--table", help="folder of the daily table, if not under --home"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="keep the topics in Kafka")
    parser.add_argument(
        "--max-offsets", type=int, help="most Kafka messages per micro-batch"
    )
    parser.add_argument(
        "--max-files", type=int, default=MAX_FILES, help="files per delivery"
    )
    parser.add_argument(
        "--max-lag",
        type=int,
        default=MAX_LAG_MESSAGES,
        help="warn beyond so many messages",
    )
    parser.add_argument(
        "--once", action="store_true", help="handle what is waiting, then stop"
    )


def _answer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--answers", required=True, help="folder in which the answers land"
    )
    parser.add_argument("--layout", choices=LAYOUTS, default="parquet")
    parser.add_argument(
        "--every", type=_duration, default=POLL_INTERVAL, help="pause between looks"
    )


def _window_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--window", type=_duration, default=Windowing.length)
    parser.add_argument("--slide", type=_duration, default=Windowing.slide)
    parser.add_argument(
        "--delay", type=_duration, help="allowed lateness; by default one window"
    )


def _extractor_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-chars", type=_text_bound, default=MAX_TEXT_CHARS, help="or 'none'"
    )
    extractor_group = parser.add_mutually_exclusive_group()
    extractor_group.add_argument(
        "--spacy", default=DEFAULT_SPACY_MODEL, help="a spaCy model (the default)"
    )
    extractor_group.add_argument(
        "--gazetteer", help="Parquet table of surface and entity_type"
    )
    extractor_group.add_argument(
        "--tagger", help="folder of a model saved by the train command"
    )
    extractor_group.add_argument(
        "--model", metavar="MODULE:LOADER", help="a recognizer of your own"
    )


def _top_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--top", type=int, default=TOP_N, help="number of names")


def _view_options(parser: argparse.ArgumentParser) -> None:
    _top_option(parser)
    parser.add_argument(
        "--where", help="a Spark SQL condition, such as \"entity_type = 'ORG'\""
    )
    parser.add_argument("--aliases", help="folder written by the aliases command")


def _echo_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--echo", action="store_true", help="also print the stored records"
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("namepulse", description=namepulse.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        subparser.add_argument(
            "--conf", action="append", default=[], help="a Spark KEY=VALUE setting"
        )
        return subparser

    counting_options = (_stage_options, _extractor_options, _window_options)
    add_command("run", _run, *counting_options, _answer_options, _top_option)

    ingest = add_command("ingest", _ingest, _stage_options, _answer_options)
    ingest.add_argument(
        "--quarantine", action="store_true", help="publish what is turned away"
    )

    count = add_command("count", _count, *counting_options)
    count.add_argument("--starting", choices=("earliest", "latest"), default="latest")

    take_over = add_command("take-over", _take_over, *counting_options)
    take_over.add_argument(
        "--name", required=True, help="what to save the new progress under"
    )

    index = add_command("index", _index, _stage_options, _echo_option)
    index.add_argument(
        "--keep-days", type=int, help="fold older days into totals, once a day"
    )
    index.add_argument(
        "--echo-rows", type=int, help="print only so many of each micro-batch"
    )

    expire = add_command("expire", _expire, _stage_options)
    expire.add_argument(
        "--before", type=date.fromisoformat, required=True, help="first day kept"
    )

    rank = add_command("rank", _rank, _stage_options, _view_options)
    rank.add_argument(
        "--start", type=_instant, help="first emission time, by default in UTC"
    )
    rank.add_argument(
        "--end", type=_instant, help="end of the emission times, excluded"
    )
    rank.add_argument(
        "--latest-only", action="store_true", help="add redelivered counts once"
    )
    rank.add_argument(
        "--repaired", action="store_true", help="add the recovered late mentions"
    )

    live_rank = add_command(
        "live-rank", _live_rank, _stage_options, _top_option, _output_option
    )
    live_rank.add_argument("--span", type=_duration, help="such as '24 hours'")
    live_rank.add_argument("--every", type=_duration, help="time between refreshes")

    consume = add_command("consume", _consume, _stage_options, _output_option)
    consume.add_argument(
        "--limit", type=int, required=True, help="per partition and delivery"
    )
    consume.add_argument(
        "--messages", help="a folder of messages to read in place of the topic"
    )
    consume.add_argument("--every", type=_duration, help="time between deliveries")

    running_options = (_stage_options, _extractor_options, _answer_options)
    add_command("running", _running, *running_options, _echo_option, _top_option)
    add_command("running-counts", _running_counts, _stage_options, _extractor_options)
    add_command("running-index", _running_index, _stage_options, _echo_option)
    add_command("running-rank", _running_rank, _stage_options, _view_options)

    add_command("repair", _repair, _stage_options)
    add_command("aliases", _aliases, _stage_options, _output_option)
    add_command("recount", _recount, *counting_options, _output_option)
    add_command("dead-letters", _dead_letters, _stage_options)
    add_command("compact", _compact, _stage_options, _output_option)

    train = add_command("train", _train, _output_option)
    train.add_argument("annotated", help="labelled texts")
    train.add_argument(
        "--passes",
        type=int,
        default=DEFAULT_EPOCHS,
        help="gradient steps over all texts",
    )

    job = add_command("job", _job)
    job.add_argument("name", choices=sorted(discover_jobs()), metavar="name")
    job.add_argument("data_dir", help="folder of the tables")
    job.add_argument(
        "--output", help="write the result here instead of printing its first rows"
    )
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = _SESSION_DEFAULTS | dict(
        setting.split("=", 1) for setting in args.conf
    )
    builder = SparkSession.builder.appName(f"namepulse {args.command}").config(
        map=spark_conf
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    # Cluster managers request shutdown with SIGTERM, so handle it like Ctrl-C.
    previous_handler = signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        with _create_lag_monitor(spark, args):
            args.action(spark, args)
    except KeyboardInterrupt:
        log.info("stopped; the next start continues from the saved progress")
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
