"""Run an upkeep job on a history table, at a time when no load is writing to it."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from querytrail.cli import stages_logged
from querytrail.clock import utc, utc_now
from querytrail.session import session_builder
from querytrail.sources.published import PublishedLog, read_published
from querytrail.tables import HistoryTable, Target
from querytrail.upkeep.catch_up import catch_up
from querytrail.upkeep.duplicates import repair_duplicates
from querytrail.upkeep.erasure import erase_departed
from querytrail.upkeep.retention import archive_before
from querytrail.upkeep.stuck import refresh_stuck


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return its exit code: 1 if an erasure leaves folders that still need to be deleted from storage."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or session_builder().getOrCreate()
    table = HistoryTable(spark, Target(args.catalog, args.schema, args.table))
    if not table.exists():
        parser.error(f"there is no table {table.target}")
    source = (
        PublishedLog(read_published(spark, args.published_log))
        if "published_log" in args
        else None
    )

    with stages_logged():
        if args.job == "list-superseded":
            print(*table.superseded_folders(), sep="\n")
            return 0
        table.create()
        match args.job:
            case "compact":
                table.compact(recheck=True)
            case "repair-duplicates":
                repair_duplicates(table)
            case "refresh-stuck":
                refresh_stuck(table, source, utc_now())
            case "catch-up":
                catch_up(table, source, args.start_time, args.end_time, utc_now())
            case "archive":
                archive_before(table, args.cutoff)
            case "erase-departed":
                if remaining_folders := erase_departed(
                    table, spark.read.parquet(args.users)
                ):
                    print(*remaining_folders, sep="\n")
                    return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    table, source, period = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    for name in ("catalog", "schema", "table"):
        table.add_argument(name)
    source.add_argument("--published-log", required=True, metavar="PATH")
    for name in ("--start-time", "--end-time"):
        period.add_argument(name, required=True, type=utc, metavar="TIME")

    parser = argparse.ArgumentParser(
        prog="python -m querytrail.upkeep", description=__doc__
    )
    jobs = parser.add_subparsers(dest="job", required=True)
    jobs.add_parser(
        "compact",
        parents=[table],
        help="rewrite overlapping or splintered files into sorted ones",
    )
    jobs.add_parser(
        "repair-duplicates",
        parents=[table],
        help="keep one row per query and quarantine the others",
    )
    jobs.add_parser(
        "refresh-stuck",
        parents=[table, source],
        help="end the queries that loads have given up on",
    )
    jobs.add_parser(
        "catch-up",
        parents=[table, source, period],
        help="fetch the missing and stale queries of a range",
    )
    archive = jobs.add_parser(
        "archive", parents=[table], help="move old rows to the table's archive"
    )
    archive.add_argument(
        "--cutoff",
        required=True,
        type=utc,
        metavar="TIME",
        help="rows that start earlier are moved",
    )
    erase = jobs.add_parser(
        "erase-departed",
        parents=[table],
        help="blank the names and texts of departed accounts",
    )
    erase.add_argument(
        "--users",
        required=True,
        metavar="PATH",
        help="Parquet table with user_id and is_active",
    )
    jobs.add_parser(
        "list-superseded",
        parents=[table],
        help="print the folders that the table no longer uses",
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
