"""Event studies of index additions and deletions, from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from indexwake.errors import DataQualityError
from indexwake.functions.dates import DATE_FORMATS
from indexwake.plans.catalog import get_all_jobs
from indexwake.session import build_session
from indexwake.sources.bar_store import CleanBarStore
from indexwake.sources.bars import read_raw_bars
from indexwake.sources.feeds import clean_corrections
from indexwake.sources.files import read_parquet, write_parquet
from indexwake.study.hedges import DEFAULT_BENCHMARK, HEDGE_NAMES
from indexwake.study.outliers import DEFAULT_THRESHOLD
from indexwake.study.runner import EventStudy, StudyConfig

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 if an input is missing or invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("indexwake").setLevel(options.log_level)
    try:
        options.command(options)
    except (DataQualityError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_study_command(options: argparse.Namespace) -> None:
    config = StudyConfig(
        events_path=options.events,
        bars_path=options.bars,
        output_dir=options.output_dir,
        outlier_threshold=options.outlier_threshold,
        hedge=options.hedge,
        hedge_symbol=options.hedge_symbol,
        sheet=(
            int(options.sheet)
            if options.sheet.isdecimal()
            else options.sheet.removeprefix("=")
        ),
        keep=options.keep,
        date_formats=(*DATE_FORMATS, *options.date_format),
        bars_version=options.bars_version,
    )
    spark = build_session(options.master)
    result = EventStudy(config).run(spark, with_summary=not options.no_summary)
    display_df = (
        result.flagged
        if options.no_summary
        else result.summary.orderBy("classification")
    )
    display_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _store(options: argparse.Namespace) -> None:
    if options.add and not options.bars:
        options.refuse("--add names a delivery of --bars")
    if options.buckets is not None and not (options.bars or options.compact):
        options.refuse("--buckets goes with --bars or --compact")
    spark = build_session(options.master)
    store = CleanBarStore(spark, options.folder)
    formats = (*DATE_FORMATS, *options.date_format)
    if options.add:
        store.add(read_raw_bars(spark, options.bars), options.add, date_formats=formats)
    elif options.bars:
        raw_bars = read_raw_bars(spark, options.bars)
        store.build(raw_bars, date_formats=formats, buckets=options.buckets)
    elif options.corrections:
        store.correct(
            clean_corrections(read_parquet(spark, options.corrections, "corrections"))
        )
    elif options.compact:
        store.compact(options.buckets)
    elif options.restore is not None:
        store.restore(options.restore)
    for folder in store.unused_folders(options.keep_versions):
        log.info("The store no longer uses %s", folder)
    for state in store.history():
        print(f"{state.version}: {state.operation}")


def _run_job_command(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output_dir} if job_writes_output else {}
    result = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.output_dir and not job_writes_output:
        result = write_parquet(result, options.output_dir, f"{options.job}.parquet")
    result.show(MAX_DISPLAY_ROWS)


def _list_jobs_command(options: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="indexwake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not given by spark-submit"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True)

    study_parser = subparsers.add_parser(
        "study", help="run the study on events and daily bars"
    )
    study_parser.set_defaults(command=_run_study_command)
    study_parser.add_argument(
        "--events", required=True, help="xlsx files, or a Parquet table"
    )
    study_parser.add_argument(
        "--bars", required=True, help="daily bars in Parquet, or a bar store"
    )
    study_parser.add_argument(
        "--bars-version", type=int, help="an earlier version of the bar store"
    )
    study_parser.add_argument(
        "--output-dir", help="where to write the actions and the summary as CSV"
    )
    study_parser.add_argument(
        "--sheet",
        default="0",
        help="a position from 0, or a name; =2024 is a name of digits",
    )
    study_parser.add_argument(
        "--keep", action="append", default=[], help="a further column of the events"
    )
    study_parser.add_argument("--hedge", default=HEDGE_NAMES[0], choices=HEDGE_NAMES)
    study_parser.add_argument("--hedge-symbol", default=DEFAULT_BENCHMARK)
    study_parser.add_argument(
        "--outlier-threshold", default=DEFAULT_THRESHOLD, type=float
    )
    study_parser.add_argument(
        "--no-summary", action="store_true", help="only flag; write nothing"
    )

    store_parser = subparsers.add_parser(
        "store", help="keep a store of clean bars, and list its versions"
    )
    store_parser.set_defaults(command=_store, refuse=store_parser.error)
    store_parser.add_argument("folder", help="the store to build, change or list")
    operation_group = store_parser.add_mutually_exclusive_group()
    operation_group.add_argument(
        "--bars", help="daily bars in Parquet, to build it from or to add"
    )
    operation_group.add_argument(
        "--corrections", help="a price feed in Parquet, to apply to it"
    )
    operation_group.add_argument(
        "--compact", action="store_true", help="write it into one new part"
    )
    operation_group.add_argument(
        "--restore", type=int, metavar="VERSION", help="undo all later versions"
    )
    layout_group = store_parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--add", metavar="NAME", help="add the bars as the delivery of this name"
    )
    layout_group.add_argument(
        "--buckets", type=int, help="buckets of symbols, if not chosen by size"
    )
    store_parser.add_argument(
        "--keep-versions",
        type=int,
        default=1,
        help="how many to spare in listing unused folders",
    )

    for subparser in (study_parser, store_parser):
        subparser.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="a further form, such as M/d/yyyy",
        )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    run_parser.set_defaults(command=_run_job_command)
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir", help="where to write the job's outputs, or else its result"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs_command
    )
    return parser
