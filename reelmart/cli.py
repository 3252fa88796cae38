"""Command-line interface that runs one job or query per invocation, from any scheduler.

The exit status is 1 if a job failed to load a date or manifest, even if the others succeeded, and
2 if an option, setting or table is missing.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from inspect import getdoc, signature

from reelmart import catalogue
from reelmart.commands import COMMANDS, IncompleteLoad, MissingSetting
from reelmart.feeds.charts import WEEK_MODES
from reelmart.reports.dashboards import REPORTS
from reelmart.runtime import get_or_create_session
from reelmart.sources.datasets import DataFolder
from reelmart.sources.warehouse import (
    MART_SCHEMA,
    RAW_SCHEMA,
    MissingTableError,
    Warehouse,
)

log = logging.getLogger(__name__)


def _parse_date_range(text: str) -> list[date]:
    """Parse a single date or an inclusive ``FIRST..LAST`` range into a list of dates."""
    first, _, last = text.partition("..")
    start = date.fromisoformat(first)
    end = date.fromisoformat(last or first)
    if end < start:
        raise argparse.ArgumentTypeError(f"{text} ends before it starts")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


# Maps each command parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "warehouse": (
        "--warehouse",
        {"required": True, "help": "folder of tables and checkpoints"},
    ),
    "inputs": ("--data", {"help": "folder of the inputs; default: WAREHOUSE/inputs"}),
    "dates": (
        "--date",
        {
            "type": _parse_date_range,
            "action": "extend",
            "help": "YYYY-MM-DD or FIRST..LAST; default: all",
        },
    ),
    "week_mode": (
        "--week-mode",
        {
            "choices": WEEK_MODES,
            "default": "0",
            "help": "full week (default), weekend or weekdays",
        },
    ),
    "reports": (
        "--report",
        {
            "choices": REPORTS,
            "action": "append",
            "metavar": "NAME",
            "help": "default: %(choices)s",
        },
    ),
    "service_url": (
        "--service-url",
        {"required": True, "help": "base URL of the services"},
    ),
    "workers": ("--workers", {"type": int, "default": 8, "help": "requests in flight"}),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "default": 1_000, "help": "most files in one batch"},
    ),
}


def _get_doc_summary(function: Callable) -> str:
    return getdoc(function).partition("\n")[0]


def _list_queries(options: argparse.Namespace) -> None:
    queries = catalogue.queries()
    if options.name:
        print(getdoc(queries[options.name]))
        return
    for name, query in queries.items():
        print(f"{name:30}{_get_doc_summary(query)}")


def _run_query(options: argparse.Namespace) -> None:
    query = catalogue.queries()[options.name]
    parameters = signature(query).parameters.values()
    date_params = [
        parameter.name for parameter in parameters if parameter.annotation is date
    ]
    if options.cutoff and not date_params:
        raise MissingSetting(f"{options.name} has no date for --cutoff to set.")
    cutoff_kwargs = dict.fromkeys(date_params, options.cutoff) if options.cutoff else {}
    result = query(
        get_or_create_session(f"reelmart {options.name}"), options.data, **cutoff_kwargs
    )
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    spark = get_or_create_session(f"reelmart {options.command}")
    job = COMMANDS[options.command]
    job_kwargs = {name: getattr(options, name) for name in signature(job).parameters}
    warehouse = Warehouse(
        spark, options.warehouse, options.raw_schema, options.mart_schema
    )
    job_kwargs["warehouse"] = warehouse
    if "inputs" in job_kwargs:
        job_kwargs["inputs"] = DataFolder(
            spark, options.inputs or warehouse.path("inputs")
        )
    job(**job_kwargs)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=getdoc(job)
        )
        for parameter in signature(job).parameters:
            flag, settings = _OPTIONS[parameter]
            job_parser.add_argument(flag, dest=parameter, **settings)
        job_parser.add_argument(
            "--raw-schema", default=RAW_SCHEMA, help="default: %(default)s"
        )
        job_parser.add_argument(
            "--mart-schema", default=MART_SCHEMA, help="default: %(default)s"
        )
        job_parser.set_defaults(run=_run_job)

    query_parser = subparsers.add_parser(
        "query", help="Run a report, audit or step on a data folder."
    )
    query_parser.add_argument("name", choices=catalogue.queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of inputs, or WAREHOUSE/raw_data"
    )
    query_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="the as-of or split date, if any"
    )
    query_parser.add_argument(
        "--out", help="new folder for the result as Parquet; default: show it"
    )
    query_parser.set_defaults(run=_run_query)

    list_parser = subparsers.add_parser(
        "list", help="List the queries, or describe one."
    )
    list_parser.add_argument(
        "name", nargs="?", choices=catalogue.queries(), metavar="NAME"
    )
    list_parser.set_defaults(run=_list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        options.run(options)
    except (IncompleteLoad, MissingSetting, MissingTableError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, IncompleteLoad) else 2
    return 0
