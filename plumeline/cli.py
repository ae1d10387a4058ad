"""The command line: load a feed, decode a topic, or run a ready-made query."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from plumeline.catalog import QUERIES
from plumeline.operators.pages import DEFAULT_PAGE_LIMIT, RAW, TYPED
from plumeline.plans.feed.ingest import ingest_run
from plumeline.session import job_session
from plumeline.sources.feed import LiveFeed, RecordedFeed
from plumeline.sources.tables import read_recording
from plumeline.sources.topics import open_topic
from plumeline.sources.versioned import VersionedTable
from plumeline.streaming.decode import decode_loose, decode_typed
from plumeline.streaming.runner import StreamSettings, await_termination
from plumeline.workspace import scratch_scope

_TOPIC_HELP = "kafka://host:port/name, or a folder"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a non-zero exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plumeline").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("endpoint", help="URL of the feed")
    ingest.add_argument("topic", help=_TOPIC_HELP)
    ingest.add_argument("--profile", choices=(TYPED, RAW), default=TYPED)
    ingest.add_argument("--as-of", type=datetime.fromisoformat, help="default: now")
    ingest.add_argument("--lookback-minutes", type=float, default=60)
    ingest.add_argument(
        "--limit", type=int, default=DEFAULT_PAGE_LIMIT, help="records per page"
    )
    ingest.add_argument(
        "--recording", help="data folder to replay instead of asking the feed"
    )
    ingest.add_argument(
        "--report", help="folder in which to keep failed runs and page counts"
    )
    ingest.add_argument(
        "--page-log", help="table to append each page's URL and outcome to"
    )

    decode = add_command("decode", _decode)
    decode.add_argument("topic", help=_TOPIC_HELP)
    decode.add_argument(
        "--checkpoint", required=True, help="shared folder for the progress"
    )
    decode.add_argument("--sink", help="Parquet folder; default: print the rows")
    decode.add_argument("--loose", action="store_true", help="keep values as text")
    decode.add_argument("--start", choices=("latest", "earliest"), default="latest")
    decode.add_argument("--drain", action="store_true", help="stop once caught up")

    run = add_command("run", _run)
    run.add_argument("query", choices=QUERIES, metavar="query")
    run.add_argument("data_dir", help="folder with the input tables")
    run.add_argument(
        "--output", help="new Parquet folder; default: print the first rows"
    )

    add_command("superseded", _superseded).add_argument(
        "table", help="folder of a versioned table"
    )
    add_command("list", _list_queries)
    return parser


def _ingest(options: argparse.Namespace) -> None:
    """Publish the trailing window of a feed to a topic."""
    spark = job_session()
    lookback = timedelta(minutes=options.lookback_minutes)
    if options.recording:
        feed = RecordedFeed(
            options.endpoint, *read_recording(spark, options.recording), lookback
        )
    else:
        feed = LiveFeed(spark, options.endpoint)
    topic = open_topic(spark, options.topic)
    page_log = VersionedTable(spark, options.page_log) if options.page_log else None
    request_args = options.as_of, lookback, options.profile, options.limit
    with scratch_scope(spark):
        ingest_run(
            feed, topic, *request_args, report_dir=options.report, page_log=page_log
        )


def _decode(options: argparse.Namespace) -> None:
    """Decode a topic as a stream."""
    consumer = decode_loose if options.loose else decode_typed
    settings = StreamSettings(options.checkpoint, options.start, options.drain)
    topic = open_topic(job_session(), options.topic)
    topic.create()
    await_termination(consumer(topic, options.sink, settings))


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    spark = job_session()
    with scratch_scope(spark):
        result = QUERIES[options.query](spark, options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=40)


def _superseded(options: argparse.Namespace) -> None:
    """Print the folders that a table no longer reads. Run it while no job writes to the table."""
    for folder in VersionedTable(job_session(), options.table).superseded_folders():
        print(folder)


def _list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__}")
