"""Clean, validate, normalize and audit CSV deliveries with Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tidystar.catalog import QUERIES
from tidystar.jobs.audit.upkeep import purge_runs
from tidystar.jobs.cleaning import clean_file
from tidystar.jobs.crime.model import load_crime_model, merge_reports
from tidystar.jobs.crime.places import merge_stored_locations
from tidystar.jobs.inbox.inferred import run_with_inferred_types
from tidystar.jobs.inbox.loading import load_deliveries
from tidystar.jobs.inbox.runs import run_inbox
from tidystar.jobs.inbox.validation import ANSWER_RULES, run_validated
from tidystar.jobs.parking import cleaning as parking
from tidystar.jobs.parking.extracts import merge_extracts
from tidystar.jobs.parking.model import load_parking_model
from tidystar.jobs.social import cleaning as social
from tidystar.jobs.social.star import normalize_file, raw_to_star
from tidystar.jobs.social.stored_star import merge_answers
from tidystar.jobs.social.validation import load_validated
from tidystar.jobs.traffic.model import (
    delete_collisions,
    load_traffic_model,
    merge_revisions,
)
from tidystar.models.audit import FILES
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.inbox import INBOX_FILES
from tidystar.models.parking import METER_INVENTORY
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.models.spec import Table
from tidystar.models.traffic import TRAFFIC_CRASHES
from tidystar.session import get_session
from tidystar.sources.deliveries import read_deliveries
from tidystar.sources.store import TableStore
from tidystar.sources.tables import read_parquet
from tidystar.streaming import answers, deliveries, reports, run_log
from tidystar.streaming.runner import TriggerConfig

FILE_JOBS = {
    "clean-parking": (parking.clean_meter_file, parking.CATEGORY),
    "clean-social": (social.clean_answer_file, social.CATEGORY),
    "validate-social": (load_validated, social.CATEGORY),
    "raw-to-star": (raw_to_star, social.CATEGORY),
}

LOADS = {
    "load-parking": (load_parking_model, METER_INVENTORY),
    "load-crime": (load_crime_model, CRIME_INCIDENTS),
    "load-traffic": (load_traffic_model, TRAFFIC_CRASHES),
    "run-inbox": (run_inbox, INBOX_FILES),
}

MERGES = {
    "merge-parking": (merge_extracts, METER_INVENTORY),
    "merge-social": (merge_answers, SOCIAL_SURVEY),
    "merge-crime": (merge_reports, CRIME_INCIDENTS),
    "merge-traffic": (merge_revisions, TRAFFIC_CRASHES),
}

PURGES = {"purge-audit": purge_runs, "purge-traffic": delete_collisions}

STREAMS = {
    "watch-inbox": deliveries.watch_inbox,
    "watch-star": answers.normalize_answers,
    "watch-rules": answers.validate_answers,
    "watch-casualties": reports.total_casualties,
}

_ARGUMENTS = {
    "source": {"help": "the input file or folder"},
    "target": {"help": "the output folder"},
    "files": {"help": "the Parquet table of registered files"},
    "errors": {"help": "the folder in which record errors land"},
    "table": {"help": "the name of a table in the store"},
    "--store": {"required": True, "help": "the folder of the table store to write to"},
    "--checkpoint": {
        "required": True,
        "help": "the folder for the stream's progress and state",
    },
    "--category": {"help": "the category under which the run is audited"},
    "--infer-types": {
        "action": "store_true",
        "help": "type the columns by their values instead of keeping text",
    },
    "--count-distinct": {
        "action": "store_true",
        "help": "also audit the number of different records",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set bad records aside instead of keeping them",
    },
    "--increments": {
        "type": int,
        "default": 1,
        "help": "how many commits to spread the new batches over",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the first date or time to keep",
    },
    "--every": {
        "help": "keep running at this interval, like '1 minute', instead of stopping when caught up"
    },
}


def _open_store(args: argparse.Namespace) -> TableStore:
    return TableStore(get_session(), args.store)


def _read_feed(args: argparse.Namespace, table: Table) -> DataFrame:
    return read_parquet(get_session(), args.source, table)


def _get_trigger_config(args: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(interval=args.every)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:33} {_get_doc_summary(query)}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = QUERIES[args.name](get_session(), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_deliveries(args: argparse.Namespace) -> DataFrame:
    return read_deliveries(_open_store(args), args.source, args.category)


def _clean(args: argparse.Namespace) -> None:
    options = {"infer_types": args.infer_types, "count_distinct": args.count_distinct}
    clean_file(get_session(), args.source, args.category, _open_store(args), **options)


def _validate(args: argparse.Namespace) -> None:
    run_validated(
        _open_store(args),
        _read_deliveries(args),
        args.category,
        ANSWER_RULES,
        quarantine=args.quarantine,
    )


def _watch_parking(args: argparse.Namespace) -> None:
    deliveries.watch_meter_files(
        args.source,
        args.target,
        _open_store(args),
        args.category,
        _get_trigger_config(args),
    ).awaitTermination()


def _watch_police(args: argparse.Namespace) -> None:
    stream = reports.deduplicate_police_records(
        get_session(),
        args.source,
        args.target,
        args.checkpoint,
        _get_trigger_config(args),
    )
    stream.awaitTermination()


def _watch_retries(args: argparse.Namespace) -> None:
    files = read_parquet(get_session(), args.files, FILES)
    run_log.track_retries(
        args.source, files, _open_store(args), _get_trigger_config(args)
    ).awaitTermination()


def _watch_errors(args: argparse.Namespace) -> None:
    run_log.track_error_rates(
        args.source, args.errors, _open_store(args), _get_trigger_config(args)
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidystar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, arg_names: str, handler: Callable, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(job=job, run=handler, **defaults)
        return subparser

    clean_parser = add_command(
        "clean", clean_file, "source --store --infer-types --count-distinct", _clean
    )
    type_files_parser = add_command(
        "type-files",
        run_with_inferred_types,
        "source --store",
        lambda a: a.job(_open_store(a), _read_deliveries(a)),
    )
    for subparser in (clean_parser, type_files_parser):
        subparser.add_argument("--category", required=True, **_ARGUMENTS["--category"])
    add_command(
        "load-files",
        load_deliveries,
        "source --store",
        lambda a: a.job(_open_store(a), _read_deliveries(a)),
        category="",
    )
    add_command(
        "validate-files",
        run_validated,
        "source --store --category --quarantine",
        _validate,
        category=social.CATEGORY,
    )
    for name, (job, category) in FILE_JOBS.items():
        arg_names = "source --store --category"
        add_command(
            name,
            job,
            arg_names,
            lambda a: a.job(get_session(), a.source, _open_store(a), a.category),
            category=category,
        )
    add_command(
        "normalize-social",
        normalize_file,
        "source target",
        lambda a: a.job(get_session(), a.source, a.target),
    )
    for name, (job, feed) in LOADS.items():
        add_command(
            name,
            job,
            "source --store",
            lambda a: a.job(_open_store(a), _read_feed(a, a.feed)),
            feed=feed,
        )
    for name, (job, feed) in MERGES.items():
        arg_names = "source --store --increments"
        add_command(
            name,
            job,
            arg_names,
            lambda a: a.job(_open_store(a), _read_feed(a, a.feed), a.increments),
            feed=feed,
        )
    for name, job in PURGES.items():
        add_command(
            name,
            job,
            "--store --before",
            lambda a: a.job(_open_store(a), a.before).show(),
        )
    for name, job in STREAMS.items():
        add_command(
            name,
            job,
            "source --store --every",
            lambda a: a.job(
                a.source, _open_store(a), _get_trigger_config(a)
            ).awaitTermination(),
        )
    arg_names = "source target --store --category --every"
    add_command(
        "watch-parking",
        deliveries.watch_meter_files,
        arg_names,
        _watch_parking,
        category=parking.CATEGORY,
    )
    add_command(
        "watch-police",
        reports.deduplicate_police_records,
        "source target --checkpoint --every",
        _watch_police,
    )
    add_command(
        "watch-retries",
        run_log.track_retries,
        "source files --store --every",
        _watch_retries,
    )
    add_command(
        "watch-errors",
        run_log.track_error_rates,
        "source errors --store --every",
        _watch_errors,
    )
    add_command(
        "merge-locations",
        merge_stored_locations,
        "--store",
        lambda a: a.job(_open_store(a)),
    )
    add_command(
        "compact",
        TableStore.compact,
        "table --store",
        lambda a: a.job(_open_store(a), a.table),
    )
    add_command("list", _list_queries, "", _list_queries)
    query_parser = add_command("query", _run_query, "", _run_query)
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query_parser.add_argument("source", help="the folder that holds <table>.parquet")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(args)
