"""Load SQL warehouse query history into a table, once or continuously."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import NoReturn

from pyspark.sql import SparkSession

from querytrail.clock import utc, utc_now
from querytrail.loading.loader import HistoryLoader, UnknownCallerError
from querytrail.loading.settings import LoadSettings
from querytrail.session import session_builder
from querytrail.sources.published import PublishedLog, read_published
from querytrail.sources.request import HistorySource
from querytrail.sources.service import LiveService
from querytrail.sources.service_client import ServiceClient, file_token_provider
from querytrail.tables import BatchLog
from querytrail.tables.time_table import PARTITION_WIDTHS

log = logging.getLogger(__name__)

TOKEN_VARIABLE = "QUERYTRAIL_TOKEN"
SERVICE_URL_VARIABLE = "QUERYTRAIL_SERVICE_URL"

_MAIN_SETTINGS = {
    "catalog": "catalog of the history table",
    "schema": "schema of the history table; created if missing",
    "table": "name of the history table; created if missing",
    "mode": "triggered (default) or continuous",
    "backfill_period": "how far back an empty table is filled (default: 7 days)",
    "reset": "yes replaces the table by an empty one first (default: no)",
}
_USAGE = """%(prog)s CATALOG SCHEMA TABLE MODE BACKFILL_PERIOD RESET [options]
       %(prog)s --catalog CATALOG --schema SCHEMA --table TABLE [options]"""


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a load from command-line arguments and return its exit code. Invalid arguments print the usage and exit 1."""
    parser = _build_parser()
    options = parser.parse_intermixed_args(argv)
    try:
        settings = _build_settings(options)
        settings.target.check_catalog()
        client = None if options.published_log else _build_client(options)
    except ValueError as error:
        parser.error(str(error))
    spark = spark or session_builder().getOrCreate()
    source: HistorySource
    if client:
        quarantine = BatchLog(spark, settings.target.companion("rejected_fetches"))
        source = LiveService(spark, client, quarantine, options.connections)
    else:
        source = PublishedLog(
            read_published(spark, options.published_log), options.caller_id
        )
    loader = HistoryLoader(
        spark, source, settings, clock=lambda: options.as_of or utc_now()
    )
    with stages_logged():
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            log.warning(
                "The session's catalog is in memory, so the table will be unknown to the next application"
            )
        try:
            loader.run()
        except UnknownCallerError as caller_error:
            log.error("The load was refused: %s", caller_error)
            return 1
        log.info("The load of %s is complete", settings.target)
    return 0


@contextmanager
def stages_logged() -> Iterator[None]:
    """Temporarily log the library's progress to stderr with timestamps."""
    library_logger = logging.getLogger("querytrail")
    handler = logging.StreamHandler()
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    previous_level = library_logger.level
    library_logger.setLevel(logging.INFO)
    library_logger.addHandler(handler)
    try:
        yield
    finally:
        library_logger.removeHandler(handler)
        library_logger.setLevel(previous_level)


def _build_parser() -> _Parser:
    parser = _Parser(prog="querytrail", usage=_USAGE, description=__doc__)
    parser.add_argument("in_order", nargs="*", help=argparse.SUPPRESS)
    main_group = parser.add_argument_group("the six main settings, by name")
    for name, help_text in _MAIN_SETTINGS.items():
        main_group.add_argument(f"--{name.replace('_', '-')}", help=help_text)

    source_group = parser.add_argument_group("source")
    source_group.add_argument(
        "--service-url",
        default=os.environ.get(SERVICE_URL_VARIABLE),
        help=f"listing endpoint (default: ${SERVICE_URL_VARIABLE}); the access token is read from ${TOKEN_VARIABLE}",
    )
    source_group.add_argument(
        "--token-file",
        metavar="PATH",
        help="read the token here, on every machine and anew on expiry",
    )
    source_group.add_argument(
        "--identity-url",
        help="endpoint that describes the token's owner, for --only-current-user",
    )
    source_group.add_argument(
        "--connections",
        type=int,
        default=8,
        help="requests in flight at a time (default: 8)",
    )
    source_group.add_argument(
        "--published-log",
        metavar="PATH",
        help="read a published log in Parquet, not the service",
    )
    source_group.add_argument(
        "--caller-id",
        type=int,
        help="the current user's id, when reading a published log",
    )
    source_group.add_argument(
        "--as-of",
        type=utc,
        metavar="TIME",
        help="run as if it were this time (default: now)",
    )

    load_group = parser.add_argument_group("further settings")
    load_group.add_argument(
        "--location",
        metavar="PATH",
        help="folder for the schema, if it has to be created",
    )
    load_group.add_argument(
        "--partition-by",
        choices=PARTITION_WIDTHS,
        help="for a new table (default: by the mode)",
    )
    load_group.add_argument(
        "--start-time",
        type=utc,
        metavar="TIME",
        help="with --end-time: reload this range",
    )
    load_group.add_argument("--end-time", type=utc, metavar="TIME")
    load_group.add_argument(
        "--overlap-minutes",
        type=float,
        default=0,
        help="resume this much earlier, for late arrivals",
    )
    load_group.add_argument(
        "--commit-hours",
        type=float,
        help="load a long range in steps of this many hours",
    )
    load_group.add_argument(
        "--user-id",
        type=int,
        action="append",
        help="load only this user; may be repeated",
    )
    load_group.add_argument(
        "--warehouse-id",
        action="append",
        help="load only this warehouse; may be repeated",
    )
    load_group.add_argument(
        "--only-current-user",
        action="store_true",
        help="load only the caller's own queries",
    )
    load_group.add_argument(
        "--no-metrics", action="store_true", help="do not fetch execution metrics"
    )
    load_group.add_argument(
        "--column",
        nargs=2,
        action="append",
        metavar=("NAME", "SQL"),
        help="add a computed column",
    )
    load_group.add_argument(
        "--poll-seconds",
        type=float,
        default=30,
        help="pause in continuous mode (default: 30)",
    )
    return parser


def _build_settings(options: argparse.Namespace) -> LoadSettings:
    named_settings = {
        name: value
        for name in _MAIN_SETTINGS
        if (value := getattr(options, name)) is not None
    }
    if options.in_order and (
        named_settings or len(options.in_order) != len(_MAIN_SETTINGS)
    ):
        raise ValueError(
            "give either all six main settings in order, or the ones you need by name"
        )
    raw_settings = dict(zip(_MAIN_SETTINGS, options.in_order)) or {
        "catalog": "",
        "schema": "",
        "table": "",
        **named_settings,
    }
    return LoadSettings.from_text(
        **raw_settings,
        location=options.location,
        incremental=options.start_time is None and options.end_time is None,
        start_time=options.start_time,
        end_time=options.end_time,
        overlap=timedelta(minutes=options.overlap_minutes),
        commit_every=(
            timedelta(hours=options.commit_hours) if options.commit_hours else None
        ),
        user_ids=options.user_id,
        warehouse_ids=options.warehouse_id,
        only_current_user=options.only_current_user,
        include_metrics=not options.no_metrics,
        extra_columns=options.column or (),
        poll_interval=timedelta(seconds=options.poll_seconds),
        partition_width=PARTITION_WIDTHS.get(options.partition_by),
    )


def _build_client(options: argparse.Namespace) -> ServiceClient:
    if not options.service_url:
        raise ValueError(
            f"name a source with --service-url, ${SERVICE_URL_VARIABLE} or --published-log"
        )
    token = (
        file_token_provider(options.token_file)
        if options.token_file
        else os.environ.get(TOKEN_VARIABLE, "")
    )
    return ServiceClient(options.service_url, token, options.identity_url)
