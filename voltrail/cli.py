"""Command-line interface for the telemetry application, word count, status snapshot and built-in queries."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from voltrail.codes import STATUS_TOPIC, SUMS_TOPIC, MetricCodes
from voltrail.plans.catalog import all_queries
from voltrail.session import build_session
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import open_sink
from voltrail.sources.kafka import Topic
from voltrail.sources.schemas import (
    TABLE_SCHEMAS,
    TEXT_LINES_SCHEMA,
    VEHICLE_MESSAGES_SCHEMA,
)
from voltrail.sources.streams import read_stream
from voltrail.sources.tables import backlog_batch_bytes
from voltrail.streaming.app import (
    ALL_JOBS,
    DEFAULT_JOBS,
    REGISTRY_JOBS,
    Job,
    fan_out,
    output_location,
    uses_shared_decoder,
    start_application,
    takeover_jobs,
)
from voltrail.streaming.retention import start_retained_sums
from voltrail.streaming.run import Run, await_jobs
from voltrail.streaming.status import status_snapshot, status_table
from voltrail.streaming.words import start_word_count_feed
from voltrail.telemetry.messages import require_readable


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("voltrail").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _run_telemetry(args: argparse.Namespace) -> None:
    """Feed the telemetry stream to several jobs, each publishing to its own output."""
    spark = build_session("voltrail telemetry")
    messages = read_stream(
        spark, args.source, VEHICLE_MESSAGES_SCHEMA, args.batch_limit
    )
    if args.strict:
        messages = require_readable(messages)
    codes = MetricCodes(
        **{field.name: getattr(args, field.name) for field in fields(MetricCodes)}
    )
    jobs = _build_jobs(spark, args)
    run = _build_run_config(args)
    decode_once = uses_shared_decoder(spark, run)
    if decode_once is None:
        decode_once = len(jobs) > 1 and args.max_lateness is None
    elif decode_once and args.max_lateness is not None:
        raise SystemExit(
            "This run began without --max-lateness and keeps no raw messages. Use a new restart folder."
        )
    batch_bytes = backlog_batch_bytes(spark) if Topic.parse(args.source) else None
    start_jobs = (
        partial(start_application, batch_bytes=batch_bytes) if decode_once else fan_out
    )
    with _stop_on_signal() as stop_event:
        await_jobs(
            *start_jobs(messages, args.outputs, run, jobs, codes), stop=stop_event
        )


def _build_jobs(spark: SparkSession, args: argparse.Namespace) -> dict[str, Job]:
    available_jobs = {
        **ALL_JOBS,
        **takeover_jobs(spark, args.outputs, args.restore_statuses, args.restore_sums),
    }
    if args.max_lateness is not None:
        expired_sink = open_sink(output_location(args.outputs, "expired"))
        available_jobs[SUMS_TOPIC] = partial(
            start_retained_sums,
            expired_sink=expired_sink,
            retention_ms=args.max_lateness,
        )
    if args.vehicles:
        vehicles = spark.read.schema(TABLE_SCHEMAS["vehicles"]).parquet(args.vehicles)
        available_jobs |= {
            name: partial(job, vehicles=vehicles) for name, job in REGISTRY_JOBS.items()
        }
    if missing_jobs := [name for name in args.jobs if name not in available_jobs]:
        raise SystemExit(f"--vehicles is needed for {' and '.join(missing_jobs)}.")
    return {name: available_jobs[name] for name in args.jobs}


def _parse_duration_ms(duration: str) -> int:
    if duration.strip().isdigit():
        raise argparse.ArgumentTypeError("give a unit, as in '90 minutes'")
    return pd.Timedelta(duration) // pd.Timedelta(milliseconds=1)


def _run_word_count(args: argparse.Namespace) -> None:
    """Publish a running count of every word in a text stream."""
    lines = read_stream(
        build_session("voltrail word count"),
        args.source,
        TEXT_LINES_SCHEMA,
        args.batch_limit,
    )
    with _stop_on_signal() as stop_event:
        await_jobs(
            start_word_count_feed(
                lines, open_sink(args.output), _build_run_config(args)
            ),
            stop=stop_event,
        )


def _run_snapshot(args: argparse.Namespace) -> None:
    """List every vehicle's current status from the telemetry application's state, whether or not it is running."""
    spark = build_session("voltrail snapshot")
    run = Run(args.restart_folder).of(STATUS_TOPIC)
    if status_table(spark, run).last_batch() is None:
        raise SystemExit(
            f"The status job has stored nothing in {args.restart_folder} yet."
        )
    _write_or_show(status_snapshot(spark, run), args.output)


def _list_obsolete_state(args: argparse.Namespace) -> None:
    """List the folders of a state table that earlier runs have left behind and that are safe to delete."""
    for folder in KeyedTable(
        build_session("voltrail state"), args.table, schema="", keys=[]
    ).obsolete_parts():
        print(folder)


def _run_query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    query = all_queries()[args.name]
    options = (
        {"work_dir": args.work_dir}
        if "work_dir" in inspect.signature(query).parameters
        else {}
    )
    try:
        _write_or_show(
            query(build_session(f"voltrail {args.name}"), args.tables, **options),
            args.output,
        )
    except FileExistsError as exc:
        raise SystemExit(str(exc)) from None


def _list_queries(args: argparse.Namespace) -> None:
    """Describe the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_run_config(args: argparse.Namespace) -> Run:
    return Run(args.restart_folder, None if args.once else args.interval)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so that jobs can shut down gracefully."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    restart_options = argparse.ArgumentParser(add_help=False)
    restart_options.add_argument(
        "--restart-folder",
        required=True,
        help="shared folder that holds progress and state",
    )
    stream_options = argparse.ArgumentParser(add_help=False, parents=[restart_options])
    stream_options.add_argument(
        "--source", required=True, help="a Parquet folder or kafka://host:port/topic"
    )
    stream_options.add_argument(
        "--interval",
        default="10 seconds",
        help="time between batches (default: %(default)s)",
    )
    stream_options.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    stream_options.add_argument(
        "--batch-limit",
        type=int,
        help="most records (topic) or files (folder) in one batch",
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output",
        help="new Parquet folder for the result (default: print its first rows)",
    )

    parser = argparse.ArgumentParser(
        prog="voltrail", description="Analytics for electric-vehicle telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    telemetry_parser = add_command("telemetry", _run_telemetry, stream_options)
    telemetry_parser.add_argument(
        "--outputs",
        required=True,
        help="a folder or kafka://host:port; each job adds its name",
    )
    telemetry_parser.add_argument(
        "--jobs",
        nargs="+",
        choices=[*ALL_JOBS, *REGISTRY_JOBS],
        default=list(DEFAULT_JOBS),
        metavar="JOB",
        help=f"any of %(choices)s (default: {' '.join(DEFAULT_JOBS)})",
    )
    telemetry_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable message instead of skipping it",
    )
    telemetry_parser.add_argument(
        "--vehicles",
        help=f"Parquet registry, for the jobs {' and '.join(REGISTRY_JOBS)}",
    )
    telemetry_parser.add_argument(
        "--restore-statuses",
        metavar="LOG",
        help="topic or folder with the statuses to begin with",
    )
    sums_group = telemetry_parser.add_mutually_exclusive_group()
    sums_group.add_argument(
        "--restore-sums",
        metavar="LOG",
        help="topic or folder with the minute sums to begin with",
    )
    sums_group.add_argument(
        "--max-lateness",
        type=_parse_duration_ms,
        help="such as '1 day': messages further behind their partition go to the output 'expired', not into the sums",
    )
    for field in fields(MetricCodes):
        flag = f"--{field.name.replace('_', '-')}"
        telemetry_parser.add_argument(
            flag, default=field.default, metavar="CODE", help="default: %(default)s"
        )

    word_count_parser = add_command("word-count", _run_word_count, stream_options)
    word_count_parser.add_argument(
        "--output", required=True, help="a folder or kafka://host:port/topic"
    )

    add_command("snapshot", _run_snapshot, restart_options, output_options)

    query_parser = add_command("query", _run_query, output_options)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder that holds the input tables"
    )
    query_parser.add_argument(
        "--work-dir",
        help="folder for the query's own tables and progress; streaming ones resume it",
    )

    obsolete_state_parser = add_command("obsolete-state", _list_obsolete_state)
    obsolete_state_parser.add_argument(
        "table",
        help="a table inside a restart folder, such as state/ONLINE_OFFLINE/statuses",
    )

    add_command("list", _list_queries)
    return parser
