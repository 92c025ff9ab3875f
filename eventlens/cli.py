"""Command-line interface: ``python -m eventlens <command> --input ... --output ...``."""

import argparse
import inspect
import types
from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from eventlens.catalog import BATCH_JOBS, STREAM_JOBS
from eventlens.plans.marketing.archive import archive_marketing_stream
from eventlens.session import build_session
from eventlens.sources.ingest import ingest_files
from eventlens.sources.lines import read_log_files
from eventlens.sources.logs import DATASETS, Log
from eventlens.storage.sinks import SinkFormat, publish, write_results
from eventlens.storage.tables import Table
from eventlens.streaming.job import StreamJob
from eventlens.streaming.runner import JobRun, RunOptions

# Help text for shared options. Command-specific options are documented in the command's description.
_OPTION_HELP = {
    "mode": "replay streams stored logs and drops nothing, live applies the lateness limit, batch does not stream",
    "input_format": "typed Parquet, headerless CSV files, or a Parquet table of raw lines",
    "quarantine": "set malformed lines aside instead of failing",
    "files_per_batch": "the most files in one micro-batch",
    "interval": "keep running, with this many seconds between micro-batches",
    "drain": "the live input is finished: close all windows and waits, for good",
    "print_to": "also print settled rows as labelled lines; this finishes a replay for good",
    "labels": "OUTPUT=LABEL for other labels than the job's own, or OUTPUT= for none",
    "lateness": "seconds to wait for stragglers",
    "allowed_lateness": "seconds for which stragglers still correct a closed window",
    "size": "window length in seconds",
    "slide": "seconds between window starts",
    "top": "places in a ranking",
    "keys": "columns to count by",
    "limit": "clicks allowed per day",
    "grace": "clicks beyond the limit that do not yet cause a warning",
    "span": "seconds that a burst lasts after its first failure",
    "within": "the time limit in seconds",
    "timeout": "seconds in which an order must be paid",
    "early": "seconds that a receipt may precede its payment",
    "late": "seconds that a receipt may follow its payment",
    "gateway_users": "addresses with more accounts than this are public and ignored",
    "precision": "base-2 logarithm of the sketch size",
    "size_log2": "base-2 logarithm of the bitmap size",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Streams started with ``--interval`` run until they fail or are stopped."""
    values = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session(
        f"eventlens {values['command']}"
    )
    values["handler"](spark, values)
    if values.get("interval") is not None:
        spark.streams.awaitAnyTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "eventlens", description="Analytics for the event logs of an online shop."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, target: Callable, handler: Callable, paths: Sequence[str]
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(target)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(handler=partial(handler, target))
        for path in paths:
            is_only_input = len(paths) <= 2 and path == paths[0]
            subparser.add_argument(
                "--input" if is_only_input else _to_cli_flag(path),
                dest=path,
                required=True,
                metavar="PATH",
            )
        _add_keyword_options(subparser, target)
        return subparser

    for name, job in STREAM_JOBS.items():
        _add_keyword_options(
            add_command(
                name, job, _run_stream_job, [*(log.name for log in job.logs), "output"]
            ),
            RunOptions,
        )
    for name, function in BATCH_JOBS.items():
        subparser = add_command(
            name,
            function,
            _run_batch_job,
            list(dict.fromkeys([*_get_positional_names(function), "output"])),
        )
        subparser.add_argument(
            "--input-format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of the event logs",
        )
    tools = {
        "ingest": ingest_files,
        "marketing_stream_archive": archive_marketing_stream,
        "show": show,
        "export": export,
        "compact": compact,
    }
    for name, function in tools.items():
        add_command(name, function, _run_tool, _get_positional_names(function)[1:])
    return parser


def show(spark: SparkSession, table: str, *, rows: int = 20) -> None:
    """Print the first rows of a result table."""
    Table(spark, table).read().show(rows, truncate=False)


def export(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    sink: SinkFormat = "csv",
    label: str | None = None,
) -> None:
    """Export the current snapshot of a result table to plain files for other tools."""
    write_results(Table(spark, table).read(), output, sink, label)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a result table's commits into one, and print the superseded folders."""
    result_table = Table(spark, table)
    result_table.compact()
    print(*result_table.superseded(), sep="\n")


def _run_stream_job(
    job_type: type[StreamJob], spark: SparkSession, values: dict
) -> None:
    job, options = (
        target(**_get_keyword_args(target, values)) for target in (job_type, RunOptions)
    )
    JobRun(
        spark, job, [values[log.name] for log in job.logs], values["output"], options
    ).start()


def _run_batch_job(function: Callable, spark: SparkSession, values: dict) -> None:
    def resolve_arg(name: str) -> DataFrame | str:
        path, dataset = values[name], DATASETS.get(name)
        if name == "output":
            return path
        if isinstance(dataset, Log) and values["input_format"] == "csv":
            return read_log_files(spark, dataset, path)
        return dataset.read(spark, path) if dataset else spark.read.parquet(path)

    result = function(
        *map(resolve_arg, _get_positional_names(function)),
        **_get_keyword_args(function, values),
    )
    if "output" not in _get_positional_names(function):
        publish(result, values["output"])


def _run_tool(function: Callable, spark: SparkSession, values: dict) -> None:
    function(
        spark,
        *(values[name] for name in _get_positional_names(function)[1:]),
        **_get_keyword_args(function, values),
    )


def _add_keyword_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add a CLI option for each keyword-only parameter, inferring its type from the annotation."""
    for param in _get_keyword_params(target):
        annotation = param.annotation
        type_args = get_args(param.annotation)
        if annotation is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(annotation) is tuple:
            option_kwargs = {"type": type_args[0], "nargs": "*"}
        elif get_origin(annotation) is Literal:
            option_kwargs = {"choices": type_args}
        else:
            option_kwargs = {
                "type": (
                    type_args[0]
                    if isinstance(annotation, types.UnionType)
                    else annotation
                )
            }
        if param.default is param.empty:
            option_kwargs["required"] = True
        else:
            help_text = f"{_OPTION_HELP.get(param.name, '')} (default: %(default)s)"
            option_kwargs |= {"default": param.default, "help": help_text}
        parser.add_argument(_to_cli_flag(param.name), **option_kwargs)


def _get_keyword_args(target: Callable, values: dict) -> dict:
    kwargs = {param.name: values[param.name] for param in _get_keyword_params(target)}
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in kwargs.items()
    }


def _get_keyword_params(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_positional_names(target: Callable) -> list[str]:
    return [
        param.name
        for param in inspect.signature(target).parameters.values()
        if param.kind is not param.KEYWORD_ONLY
    ]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
