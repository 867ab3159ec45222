"""Run one plan over a snapshot folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from querytrail.plans.common import discover_plans
from querytrail.session import session_builder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    plans = discover_plans()
    parser = argparse.ArgumentParser(
        prog="python -m querytrail.plans",
        description=__doc__,
        epilog="plans:\n"
        + "\n".join(
            f"  {name}: {plan.__doc__.splitlines()[0]}" for name, plan in plans.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("plan", choices=plans, metavar="PLAN")
    parser.add_argument("data_dir", metavar="SNAPSHOT")
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    args = parser.parse_args(argv)

    result = plans[args.plan](spark or session_builder().getOrCreate(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
