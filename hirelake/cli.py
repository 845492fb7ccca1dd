"""Command-line interface: ``python -m hirelake <command>``."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from hashlib import sha256
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from hirelake.operators import dashboard, explorer
from hirelake.operators.cleaning import PROCESSORS, Processor
from hirelake.operators.filters import PostingFilter
from hirelake.operators.loads import LOAD_MODES
from hirelake.operators.search import stemmed_search
from hirelake.plans import analytic, clean, end_to_end, ingest, sync
from hirelake.plans.lake import Lake
from hirelake.queries.catalog import QUERIES
from hirelake.schemas import DIMENSION, INPUT_TABLES
from hirelake.session import get_session
from hirelake.sources.csv_files import export_csv
from hirelake.sources.health import build_health_report
from hirelake.sources.inputs import Inputs
from hirelake.sources.table import MissingTableError, Table
from hirelake.sources.targets import DatabaseTarget, ServingTarget
from hirelake.sources.term_files import read_term_file
from hirelake.streaming import feed, monitors, postings
from hirelake.streaming.runner import RUN_INTERVAL_SECONDS, read_file_stream

log = logging.getLogger(__name__)

# The URL contains a password, so it is read from the environment instead of the command line.
DATABASE_URL_VARIABLE = "HIRELAKE_DATABASE_URL"

# Streaming job name -> (job function, source table, whether it also reads other inputs).
_STREAMS = {
    "feed-to-dimension": (feed.feed_to_dimension, "feed_pages", True),
    "ingest": (feed.ingest_responses, "feed_pages", True),
    "publications": (postings.record_publications, "raw_postings", False),
    "latest": (postings.keep_latest, "raw_postings", False),
    "serving": (postings.keep_serving, "clean_postings", False),
    "high-water-marks": (monitors.keep_high_water_marks, "raw_postings", False),
    "ingest-volume": (monitors.keep_ingest_volume, "raw_postings", False),
    "market-trends": (monitors.keep_market_trends, "clean_postings", False),
    "skills-monitor": (monitors.keep_skills_monitor, "raw_postings", True),
}


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _load_processors(module: str) -> dict[str, Processor]:
    return {**PROCESSORS, **import_module(module).PROCESSORS}


_ARGUMENTS = {
    "--lake": {"required": True, "help": "root folder of the lake's tables"},
    "--inputs": {"required": True, "help": "folder of the landed input tables"},
    "--mode": {
        "choices": LOAD_MODES,
        "default": "auto",
        "help": "auto leaves the mode to each load",
    },
    "--chained": {
        "action": "store_true",
        "help": "resume each load from the pending one before it",
    },
    "--resume": {
        "action": "store_true",
        "help": "resume each board from the lake's stored checkpoint",
    },
    "--processors": {
        "type": _load_processors,
        "default": PROCESSORS,
        "help": "module whose PROCESSORS adds to them",
    },
    "--run-time": {
        "type": _parse_utc_timestamp,
        "default": "now",
        "help": "ISO 8601, UTC unless it names a zone",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "load day; that of the run time by default",
    },
    "--first-day": {"type": date.fromisoformat, "default": clean.FIRST_LOAD_DAY},
    "--tables": {
        "nargs": "+",
        "choices": analytic.ANALYTIC_TABLES,
        "default": list(analytic.ANALYTIC_TABLES),
    },
    "--target": {
        "choices": ("lake", "database"),
        "default": "lake",
        "help": f"see ${DATABASE_URL_VARIABLE}",
    },
    "--skip-sync": {"action": "store_true"},
    "--interval": {
        "type": int,
        "default": RUN_INTERVAL_SECONDS,
        "help": "seconds between batches",
    },
    "--once": {"action": "store_true", "help": "process what has landed, then stop"},
    "--files-per-batch": {"type": int},
    "--area": {},
    "--seniorities": {"nargs": "+", "help": "labels such as Júnior"},
    "--work-modes": {"nargs": "+"},
    "--companies": {"nargs": "+"},
    "--date-from": {"type": date.fromisoformat},
    "--date-to": {"type": date.fromisoformat},
    "--pattern": {"help": "regular expression to look for in the chosen text columns"},
    "--columns": {"nargs": "+", "default": explorer.DEFAULT_COLUMNS},
    "--csv": {"help": "new folder to export all matching rows to"},
    "layer": {"choices": ("raw", "clean")},
    "path": {},
    "board": {},
    "words": {},
    "job": {"choices": _STREAMS},
    "query": {"choices": QUERIES, "metavar": "query"},
}
_FILTER_OPTIONS = "--area --seniorities --work-modes --date-from --date-to --companies"

Command = Callable[[Namespace], DataFrame | int | None]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(usage: str) -> Callable[[Command], Command]:
    """Register a subcommand from its usage string. Commands return a DataFrame to show, an exit code or None."""
    name, *arguments = usage.split()

    def register(command: Command) -> Command:
        _COMMANDS[name] = command, arguments
        return command

    return register


def _get_serving_target(args: Namespace) -> ServingTarget | None:
    if args.target == "lake":
        return args.lake.serving
    if not (url := os.environ.get(DATABASE_URL_VARIABLE)):
        return None
    database_id = sha256(url.rpartition("@")[2].partition("?")[0].encode()).hexdigest()[
        :16
    ]
    return DatabaseTarget.from_url(
        url, Table(args.spark, f"{args.lake.root}/sent/{database_id}")
    )


def _read_filtered_postings(args: Namespace) -> DataFrame:
    posting_filter = PostingFilter(
        args.area,
        args.seniorities,
        args.work_modes,
        args.date_from,
        args.date_to,
        args.companies,
    )
    return posting_filter.apply(args.lake.posting_dimension.read_or_empty(DIMENSION))


def _sort_errors_first(report_df: DataFrame) -> DataFrame:
    return report_df.orderBy(
        expr("status <> 'error'"),
        desc("processed_postings"),
        "source_name",
        "load_date",
    )


@_register_command(
    "run --lake --inputs --mode --run-time --target --skip-sync --resume --processors"
)
def _run(args: Namespace) -> int:
    """Run ingest, cleaning, the analytic tables and the sync once."""
    options = (
        args.mode,
        _get_serving_target(args),
        args.skip_sync,
        args.processors,
        args.resume,
    )
    return end_to_end.run_end_to_end(
        args.lake, args.inputs, args.run_time, *options
    ).exit_code


@_register_command("ingest --lake --inputs --mode --chained --resume")
def _ingest(args: Namespace) -> DataFrame:
    """Load the pending feed responses into the raw layer."""
    return ingest.ingest(
        args.lake, args.inputs, args.mode, args.chained, resume=args.resume
    )


@_register_command("clean --lake --inputs --day --run-time --processors")
def _clean(args: Namespace) -> DataFrame:
    """Append one load day to the clean layer."""
    load_date = args.day or args.run_time.date()
    return _sort_errors_first(
        clean.clean_day(
            args.lake, args.inputs, load_date, args.run_time, args.processors
        )
    )


@_register_command("rebuild --lake --inputs --first-day --run-time --processors")
def _rebuild(args: Namespace) -> DataFrame:
    """Rebuild the clean layer from a range of load days."""
    return _sort_errors_first(
        clean.rebuild_clean(
            args.lake, args.inputs, args.run_time, args.first_day, args.processors
        )
    )


@_register_command("merge --lake --inputs --first-day --run-time --processors")
def _merge(args: Namespace) -> DataFrame:
    """Merge a range of load days into the clean layer by key."""
    return _sort_errors_first(
        clean.merge_clean(
            args.lake, args.inputs, args.run_time, args.first_day, args.processors
        )
    )


@_register_command("analytic --lake --tables --run-time")
def _analytic(args: Namespace) -> DataFrame:
    """Overwrite the analytic tables."""
    analytic.build_analytic_tables(args.lake, args.run_time.date(), args.tables)
    return analytic.summarize_analytic_partitions(args.lake)


@_register_command("sync --lake --inputs --target")
def _sync(args: Namespace) -> int:
    """Upsert the posting dimension into the serving table, and bring the search index up to date."""
    target = _get_serving_target(args)
    if target is None:
        log.error("%s is not set", DATABASE_URL_VARIABLE)
        return 1
    sync.sync_lake(args.lake, args.inputs, target)
    return 0


@_register_command("stream job --lake --inputs --interval --once --files-per-batch")
def _stream(args: Namespace) -> None:
    """Follow a folder of landed files with a streaming job."""
    job, table, reads_inputs = _STREAMS[args.job]
    inputs = args.inputs
    stream_df = read_file_stream(
        args.spark,
        inputs.path(table),
        INPUT_TABLES[table],
        inputs.file_format,
        args.files_per_batch,
    )
    sources = (stream_df, inputs) if reads_inputs else (stream_df,)
    job(*sources, args.lake, None if args.once else args.interval).awaitTermination()


@_register_command(f"figures --lake --run-time {_FILTER_OPTIONS}")
def _figures(args: Namespace) -> DataFrame:
    """Show the headline figures of the filtered postings."""
    filtered_df = _read_filtered_postings(args).withColumn("filter_id", lit(0))
    filter_ids_df = args.spark.range(1).toDF("filter_id")
    return dashboard.compute_kpis(
        filtered_df, filter_ids_df, args.run_time.date()
    ).drop("filter_id")


@_register_command("panels --lake --inputs")
def _panels(args: Namespace) -> DataFrame:
    """Show the dashboard's breakdowns for every saved filter."""
    panels_df = analytic.dashboard_panels(args.lake, args.inputs.read("saved_filters"))
    return panels_df.orderBy("filter_id", "panel", "label_rank", "label")


@_register_command(f"explore --lake --pattern --columns --csv {_FILTER_OPTIONS}")
def _explore(args: Namespace) -> DataFrame:
    """Filter and search the postings; preview them, or export them as CSV."""
    matches_df = explorer.select_display_columns(
        explorer.search(_read_filtered_postings(args), args.pattern, args.columns),
        args.columns,
    )
    preview = explorer.build_preview(
        export_csv(matches_df, args.csv) if args.csv else matches_df
    )
    print(f"{preview.total:,} postings")
    return preview.rows


@_register_command("index --lake --inputs")
def _index(args: Namespace) -> None:
    """Build the word index of the lake's serving table."""
    sync.build_search_index(args.lake, args.inputs)


@_register_command("search words --lake --inputs")
def _search(args: Namespace) -> DataFrame:
    """Find the served postings that hold all the words, in any inflection."""
    searches_df = (
        args.spark.range(1).toDF("search_id").withColumn("search_text", lit(args.words))
    )
    hits_df = stemmed_search(
        args.lake.stem_index.read(),
        args.inputs.read_optional("stop_words"),
        searches_df,
    )
    return hits_df.drop("search_id").orderBy(desc("score"), "posting_id")


@_register_command("query query --inputs")
def _query(args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    return QUERIES[args.query](args.spark, args.inputs.folder)


@_register_command("import layer path --lake")
def _import(args: Namespace) -> None:
    """Append existing Parquet files to a layer."""
    args.lake.tables[args.layer].append(
        args.spark.read.parquet(args.path, mergeSchema=True)
    )


@_register_command("import-terms path --inputs")
def _import_terms(args: Namespace) -> None:
    """Create the input table of term lists from a YAML or JSON file."""
    read_term_file(args.spark, args.path).write.save(
        args.inputs.path("term_lists"), args.inputs.file_format
    )


@_register_command("checkpoints --lake")
def _checkpoints(args: Namespace) -> DataFrame:
    """Show each board's checkpoint."""
    return args.lake.checkpoints.read().orderBy("source_name")


@_register_command("clear-checkpoint board --lake")
def _clear_checkpoint(args: Namespace) -> None:
    """Forget a board's checkpoint, so that its next load is full."""
    args.lake.checkpoints.clear(args.board)


@_register_command("health --lake")
def _health(args: Namespace) -> DataFrame:
    """Show the rows, files, size and last change of every table."""
    return build_health_report(args.lake.tables).orderBy(desc("present"), "layer_name")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hirelake", description="A job-postings lake on Spark."
    )
    parser.add_argument(
        "--input-format", default="parquet", help="file format of the input tables"
    )
    parser.add_argument(
        "--response-folder",
        help="folder of bare response files to read instead of feed_pages",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    args.spark = get_session()
    if "lake" in args:
        args.lake = Lake(args.spark, args.lake)
    if "inputs" in args:
        args.inputs = Inputs(
            args.spark, args.inputs, args.input_format, args.response_folder
        )
    try:
        result = args.command(args)
    except MissingTableError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=60)
        return 0
    return result or 0
