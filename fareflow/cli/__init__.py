"""Command-line interface with one subcommand per job, for interactive and scheduled runs.

Each command is a function in `jobs`, `checks` or `reports` that calls the library with the given paths.
Its name, docstring and parameters become the subcommand's name, help text and options.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from fareflow.cli import checks, jobs, reports
from fareflow.plans.month_run import Stage
from fareflow.session import build_session
from fareflow.slices import DateSlice
from fareflow.sources.landing import FILE_FORMATS

# Parameter name -> keyword arguments for `add_argument`.
OPTIONS = {
    "root": {"help": "folder that holds all layers"},
    "landing": {"help": "landing area, with one folder ingest_month=YYYY-MM per month"},
    "bronze": {"help": "Bronze table"},
    "silver": {"help": "Silver table"},
    "gold": {"help": "Gold table"},
    "gold_daily": {"help": "Gold daily table"},
    "gold_by_zone": {"help": "Gold table by pickup zone"},
    "zones": {"help": "zone lookup: its CSV file, or the stored dimension"},
    "revision": {"help": "CSV file of the revised zone lookup"},
    "editions": {
        "help": "Parquet table of whole zone lookups, each with the date valid_from"
    },
    "history": {"help": "stored history of the zones"},
    "trips": {"help": "table with one row per trip"},
    "sketches": {"help": "folder of the daily sketches"},
    "requests": {
        "help": "Parquet table with request_id, event_date, start_date, end_date and ingest_month"
    },
    "dimension": {"help": "stored zone dimension"},
    "quarantine": {"help": "table for what is rejected"},
    "model_path": {"help": "folder of the saved model"},
    "source": {
        "help": "landing area for the stream 'bronze', Bronze table for the others"
    },
    "output": {"help": "folder to write the whole result to"},
    "checkpoint": {"help": "folder on shared storage for the stream's progress"},
    "interval": {
        "help": "time between batches, such as '1 minute'; without it, catch up and end"
    },
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
    "month": {"help": "YYYY-MM"},
    "months": {"nargs": "+", "help": "one or more of YYYY-MM"},
    "start_date": {"help": "from this date, YYYY-MM-DD"},
    "end_date": {"help": "through this date"},
    "vendor": {"type": int, "help": "id of the meter vendor"},
    "min_scatter": {
        "type": float,
        "help": "skip dates with fewer than so many times the files they need",
    },
    "file_format": {"choices": FILE_FORMATS, "help": "format of the landed files"},
    "source_system": {"help": "value of the audit column _source_system"},
    "replace": {
        "action": "store_true",
        "help": "replace the month instead of appending to it",
    },
    "restate": {
        "action": "store_true",
        "help": "also empty the dates that no longer have trips",
    },
    "latest_load": {
        "action": "store_true",
        "help": "of a month that was appended again, take the last load only",
    },
    "rebuild": {
        "action": "store_true",
        "help": "run every stage again, even if it is up to date",
    },
    "strict": {"action": "store_true", "help": "fail if a constraint is broken"},
    "stop_after": {"type": Stage, "choices": list(Stage), "help": "last stage to run"},
    "subject": {"choices": sorted(reports.AUDITS), "help": "what to audit"},
    "measure": {"choices": sorted(reports.ROLLUPS), "help": "what to estimate"},
    "report": {
        "choices": sorted(reports.REPORTS | reports.ZONE_REPORTS),
        "help": "which report",
    },
    "model": {"choices": sorted(reports.MODELS), "help": "which model"},
    "job": {"choices": sorted(jobs.STREAMS), "help": "which stream"},
}

# Options that are combined into the `dates` parameter.
SLICE_OPTIONS = {
    "event_date": "only this date, YYYY-MM-DD",
    "start_date": "from this date",
    "end_date": "through this date",
    "ingest_month": "only this month, YYYY-MM",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fareflow", description="Cab-trip data on Spark."
    )
    return add_subcommands(
        parser, (*jobs.COMMANDS, *checks.COMMANDS, *reports.COMMANDS), OPTIONS
    )


def add_subcommands(
    parser: argparse.ArgumentParser,
    commands: Sequence[Callable],
    options: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """Add a subcommand for each function. Its first parameter is the SparkSession; `options` configures the rest."""
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        name = _to_kebab_case(command.__name__)
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter, options)
    return parser


def _add_option(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    options: Mapping[str, dict],
) -> None:
    if parameter.name == "dates":
        group = parser.add_argument_group(
            "dates", "A date beats a range and a range beats a month. Default: all."
        )
        for name, help_text in SLICE_OPTIONS.items():
            group.add_argument(f"--{_to_kebab_case(name)}", help=help_text)
    else:
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **kwargs, **options[parameter.name]
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(build_parser(), argv)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> int:
    """Run one command. The exit code is 1 for invalid input and 2 for a usage error."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareflow").setLevel(logging.INFO)
    try:
        if SLICE_OPTIONS.keys() <= options.keys():
            options["dates"] = DateSlice.from_options(
                **{name: options.pop(name) for name in SLICE_OPTIONS}
            )
        command(
            build_session(f"fareflow {_to_kebab_case(command.__name__)}"), **options
        )
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"fareflow: {error}", file=sys.stderr)
        return 1
    return 0
