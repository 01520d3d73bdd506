"""The command line: ``python -m oilwake --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.functions.tickers import market_from_ticker
from oilwake.markets import WATCHED_KEYWORDS
from oilwake.operators.sentiment import daily_sentiment, with_sentiment
from oilwake.operators.sentiment_rules import make_rule_scorer
from oilwake.plans.analytics import update_derived_tables
from oilwake.plans.daily import run_daily_signals
from oilwake.plans.foundation import ALL_LOADS, FOUNDATION_LOADS, run_data_foundation
from oilwake.plans.loads import LoadOptions
from oilwake.plans.validation import validate_store
from oilwake.queries.catalogue import all_queries
from oilwake.schemas import (
    NEWS_EVENTS,
    SCORES,
    SECTOR_MAP,
    SENTIMENT_MODIFIERS,
    UNIVERSE,
)
from oilwake.session import build_session
from oilwake.sinks.html_report import HtmlReport, report_pages
from oilwake.sinks.report import CsvReport
from oilwake.sinks.store import Store
from oilwake.sources.files import RESPONSE_TABLES, land_response_files
from oilwake.sources.landing import Landing
from oilwake.streaming.jobs import STREAMS
from oilwake.streaming.runner import await_stream

CliArgs = argparse.Namespace


def init(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Create the eight tables, empty or as copies of Parquet exports."""
    seed = Landing(spark, options.seed) if options.seed else None
    store = Store(spark, options.store, seed)
    before = Store(spark, options.store).snapshot()
    store.create_tables(copy_seeds=True)
    return store.growth_since(before).orderBy("table_name")


def land(spark: SparkSession, options: CliArgs) -> None:
    """Add downloaded files to the landing folder."""
    tags = {name: getattr(options, name) for name in ("source", "market", "sector")}
    land_response_files(
        Landing(spark, options.landing), options.files, options.kind, **tags
    )


def load(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Merge landed downloads into the tables: the five basic loads, or the named ones."""
    store = Store(spark, options.store)
    landing = Landing(spark, options.landing)
    tickers = options.tickers and spark.createDataFrame(
        zip(options.tickers), "ticker string"
    )
    scorer = with_sentiment
    if options.full_rules:
        scorer = make_rule_scorer(landing.read_or_empty(SENTIMENT_MODIFIERS))
    scope = LoadOptions(tickers, options.start, options.end, options.keywords, scorer)
    growth = run_data_foundation(
        store, landing, options.names or FOUNDATION_LOADS, scope
    )
    return growth.orderBy("table_name")


def daily(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Load what is new, update the derived tables and write the day's ranking as CSV."""
    store = Store(spark, options.store)
    landing = Landing(spark, options.landing)
    ranking = run_daily_signals(store, landing, CsvReport(spark, options.report))
    return ranking.orderBy("rank", "market")


def refresh(spark: SparkSession, options: CliArgs) -> None:
    """After a load or a stream, update the indicators and scores that it affects."""
    store = Store(spark, options.store)
    update_derived_tables(store, daily_sentiment(store.read(NEWS_EVENTS)))


def validate(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Test the stored tables, and write out the keys of the rows that fail."""
    sector_map = Landing(spark, options.landing).read(SECTOR_MAP)
    summary = validate_store(Store(spark, options.store), sector_map, options.failures)
    return summary.orderBy("table_name", "rule")


def stream(spark: SparkSession, options: CliArgs) -> None:
    """Run a streaming job from where it last stopped."""
    store = Store(spark, options.store)
    landing = Landing(spark, options.landing)
    query = STREAMS[options.name].start(
        landing, store, options.interval, options.files_per_batch
    )
    await_stream(query)


def sql(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Answer a Spark SQL question about the stored tables."""
    return Store(spark, options.store).sql(options.question)


def page(spark: SparkSession, options: CliArgs) -> None:
    """Print one date's top stocks as an HTML page."""
    store = Store(spark, options.store)
    scores = store.read(SCORES).filter(F.col("date") == options.date)
    found = report_pages(
        scores.withColumn("market", market_from_ticker()), store.read(UNIVERSE)
    )
    if (row := found.first()) is None:
        raise SystemExit(f"There are no scores for {options.date}")
    print(row["page"])


def pages(spark: SparkSession, options: CliArgs) -> None:
    """Write every date's top stocks to a folder of web pages with an index."""
    store = Store(spark, options.store)
    scores = store.read(SCORES).withColumn("market", market_from_ticker())
    HtmlReport(spark, options.report).write(scores, store.read(UNIVERSE))


def superseded(spark: SparkSession, options: CliArgs) -> None:
    """Print the folders that no table needs any more, for a retention job to clear."""
    for table in Store(spark, options.store).written_tables().values():
        for path in table.superseded_folders():
            print(path)


def compact(spark: SparkSession, options: CliArgs) -> None:
    """Rewrite a table into well-sized files, after many small writes."""
    tables = Store(spark, options.store).written_tables()
    if (table := tables.get(options.table)) is None:
        raise SystemExit(
            f"There is no table {options.table}; choose from {sorted(tables)}"
        )
    table.compact()


def query(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Run a ready-made query on a folder of tables, which it leaves unchanged."""
    return all_queries()[options.name](spark, options.data)


def build_parser() -> argparse.ArgumentParser:
    store, landing, result = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    store.add_argument("--store", required=True, help="the folder of the keyed tables")
    landing.add_argument(
        "--landing", required=True, help="the folder of downloads and settings"
    )
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="otherwise, how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="oilwake", description="Daily market data on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        about = {"help": run.__doc__, "description": run.__doc__}
        command = commands.add_parser(run.__name__, parents=shared, **about)
        command.set_defaults(run=run)
        return command

    add(init, store, result).add_argument(
        "--seed", help="a folder of <table>.parquet exports"
    )

    command = add(land, landing)
    command.add_argument("kind", choices=RESPONSE_TABLES)
    command.add_argument("files", help="a file, a folder or a pattern")
    command.add_argument("--source", default="", help="the series id, provider or feed")
    command.add_argument("--market", help="for index_csv: the market of the series")
    command.add_argument("--sector", help="for index_csv: the sector of the series")

    command = add(load, landing, store, result)
    command.add_argument("names", nargs="*", metavar="LOAD", help=", ".join(ALL_LOADS))
    command.add_argument(
        "--tickers", nargs="+", help="load these instead of the lists' members"
    )
    command.add_argument("--start", type=date.fromisoformat, default=date.min)
    command.add_argument(
        "--end", type=date.fromisoformat, help="exclusive, but inclusive for oil"
    )
    command.add_argument("--keywords", nargs="+", default=WATCHED_KEYWORDS)
    command.add_argument(
        "--full-rules", action="store_true", help="score news by the full rules"
    )

    command = add(daily, landing, store, result)
    command.add_argument("--report", required=True, help="the folder of the CSV report")

    command = add(validate, landing, store, result)
    command.add_argument(
        "--failures", required=True, help="a new folder for the failing keys"
    )

    command = add(stream, landing, store)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--interval", help="poll this often, e.g. '1 minute', instead of ending"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )

    add(sql, store, result).add_argument("question")
    add(page, store).add_argument("date", type=date.fromisoformat)
    add(pages, store).add_argument(
        "--report", required=True, help="the folder of the pages"
    )
    add(refresh, store)
    add(superseded, store)
    add(compact, store).add_argument("table")

    command = add(query, result)
    command.add_argument("name", choices=all_queries(), metavar="QUERY")
    command.add_argument(
        "--data", required=True, help="the folder of <table>.parquet tables"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(function).splitlines()[0]}"
        for name, function in all_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("oilwake").setLevel(logging.INFO)
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
