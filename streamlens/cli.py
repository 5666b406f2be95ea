"""Command-line interface: ``python -m streamlens`` with ``query NAME ...``, ``stream NAME ...`` or ``held ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from streamlens import catalog
from streamlens.plans.downloads.checkpoints import held_windows
from streamlens.plans.topics.offsets import resume_from_group_offsets
from streamlens.session import build_session, scoped_settings
from streamlens.sources.tables import FOLDER_SETTINGS, GROUP_COMMITS
from streamlens.sources.topics import Topic
from streamlens.streaming.job import TRIGGER_INTERVAL_MS
from streamlens.streaming.replay import DELIVERIES_KEY

SAVE_HELP = "write the result to this new Parquet folder instead of showing its start"


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = (),
) -> None:
    arguments = _build_parser(modules).parse_args(argv)
    options = {
        name: getattr(arguments, name)
        for name in _get_keyword_defaults(arguments.function)
    }
    arguments.command(spark or build_session(arguments.master), arguments, options)


def _run_query(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> None:
    output_args = [arguments.output] if "output" in arguments else []
    with _override_settings(spark, {DELIVERIES_KEY: arguments.deliveries}):
        result = arguments.function(spark, arguments.data, *output_args, **options)
    _save_or_show(result, arguments.save)


def _run_report(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> None:
    _save_or_show(
        arguments.function(spark, arguments.checkpoint, **options), arguments.save
    )


def _save_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=80)


def _run_stream(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> None:
    source = arguments.source
    if getattr(arguments, "topic", None):
        source = Topic(
            source,
            arguments.topic,
            arguments.group,
            arguments.start,
            dict(arguments.option),
        )
    if getattr(arguments, "commits", None):
        if not (arguments.topic and arguments.group):
            raise SystemExit("--commits needs --topic and --group")
        commits = spark.read.schema(GROUP_COMMITS.schema).parquet(arguments.commits)
        source = resume_from_group_offsets(source, source.stored(spark), commits)
    limits = {
        "maxBytesPerTrigger": arguments.max_batch_bytes,
        "maxFileAge": arguments.max_file_age,
    }
    with _override_settings(
        spark, {FOLDER_SETTINGS[option]: value for option, value in limits.items()}
    ):
        job = arguments.function(
            spark, source, arguments.output, arguments.checkpoint, **options
        )

    if arguments.once or arguments.finish:
        job.catch_up()
    else:
        job.run(arguments.interval_ms)
    if arguments.finish:
        job.end_input()
        job.catch_up()


def _override_settings(
    spark: SparkSession, settings: dict[str, object]
) -> AbstractContextManager:
    return scoped_settings(
        spark,
        {name: str(value) for name, value in settings.items() if value is not None},
    )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="streamlens", description="Monitor and analyse logs and event streams."
    )
    parser.add_argument(
        "--master", help="Spark master, where spark-submit has not set one"
    )
    modes = parser.add_subparsers(required=True)

    queries = modes.add_parser(
        "query", help="run a job on stored tables"
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in catalog.discover_queries(modules).items():
        command = _add_command(queries, name, query, _run_query)
        command.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        command.add_argument("--save", help=SAVE_HELP)
        command.add_argument(
            "--deliveries",
            type=int,
            help="if the query replays a stream, cut it into so many parts",
        )
        if "output" in inspect.signature(query).parameters:
            command.add_argument(
                "--output", help="folder for the files that the job writes"
            )

    jobs = modes.add_parser("stream", help="run a streaming job").add_subparsers(
        required=True, metavar="NAME"
    )
    for name, job in catalog.discover_streaming_jobs(modules).items():
        _add_stream_arguments(
            _add_command(jobs, name, job, _run_stream),
            _get_accepted_types(job, "source"),
        )

    held_command = _add_command(modes, "held", held_windows, _run_report)
    held_command.add_argument(
        "--checkpoint", required=True, help="checkpoint folder of the stopped monitor"
    )
    held_command.add_argument("--save", help=SAVE_HELP)
    return parser


def _add_command(
    subparsers, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with one option for each keyword-only parameter of ``function``."""
    description = inspect.getdoc(function).replace("``", "'")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function, command=handler)
    for option, default in _get_keyword_defaults(function).items():
        option_type = _get_accepted_types(function, option)[0]
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if option_type is bool
            else {"type": option_type}
        )
        if option_type is Topic:
            kwargs = {
                "type": lambda text: Topic(*text.rsplit("/", 1)),
                "metavar": "LOCATION/TOPIC",
            }
        command.add_argument(
            f"--{option.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )
    return command


def _add_stream_arguments(
    command: argparse.ArgumentParser, source_types: tuple[type, ...]
) -> None:
    command.add_argument(
        "--source",
        required=True,
        help="folder of Parquet input, or kafka://host:port for a topic",
    )
    command.add_argument("--output", required=True, help="folder for the job's outputs")
    command.add_argument(
        "--checkpoint", required=True, help="folder from which a stopped job resumes"
    )
    command.add_argument(
        "--max-batch-bytes",
        type=int,
        help="take a folder's files, oldest first, this much at a time",
    )
    command.add_argument(
        "--max-file-age",
        help="skip a folder's files this much older than its newest, such as 7d",
    )
    if Topic in source_types:
        command.add_argument(
            "--topic",
            required=str not in source_types,
            help="read this topic at the source",
        )
        command.add_argument("--group", help="consumer group name")
        command.add_argument(
            "--commits",
            help="Parquet table of offset commits; start where the group left off",
        )
        command.add_argument(
            "--start",
            type=_start,
            default="latest",
            help='latest (default), earliest, or offsets such as {"0": 17}',
        )
        command.add_argument(
            "--option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="Kafka source option",
        )
    mode = command.add_mutually_exclusive_group()
    mode.add_argument(
        "--interval-ms",
        type=int,
        default=TRIGGER_INTERVAL_MS,
        help="pause between micro-batches",
    )
    mode.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    mode.add_argument(
        "--finish",
        action="store_true",
        help="as --once, and close all that is open; this is final",
    )


def _start(text: str) -> str | dict[int, int]:
    if text in ("earliest", "latest"):
        return text
    return {
        int(partition): int(offset) for partition, offset in json.loads(text).items()
    }


def _get_keyword_defaults(function: Callable) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _get_accepted_types(function: Callable, parameter: str) -> tuple[type, ...]:
    hint = typing.get_type_hints(function)[parameter]
    return typing.get_args(hint) or (hint,)
