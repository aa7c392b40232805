"""Command line: run the daily consolidation, or any job, against a folder of tables.

    spark-submit salesledger/__main__.py run --input /data/raw --silver /data/silver \\
        --gold /data/gold --audit /data/audit
    python -m salesledger job yearly_branch_sales --input /data/raw --output /data/out

``run`` executes the daily consolidation with its audit; ``job`` writes one job's result
as Parquet (replacing the output folder). The session is the one ``spark-submit``
configures; run directly, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salesledger import jobs
from salesledger.plans.consolidation_run import RunLayout, run_consolidation
from salesledger.plans.storage import refuse_overlaps, write_table
from salesledger.schemas import INPUTS


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesledger")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="daily consolidation: inputs to silver, gold and audit")
    for flag in ("--input", "--silver", "--gold", "--audit"):
        run.add_argument(flag, required=True)
    job = sub.add_parser("job", help="write one job's result as Parquet")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--input", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    if args.command == "run":
        sales, audit = run_consolidation(spark, RunLayout.from_roots(args.input, args.silver, args.gold, args.audit))
        print(f"run {audit.run_id}: {len(audit.rows)} audit rows written to {args.audit}")
    else:
        refuse_overlaps(spark, [f"{args.input.rstrip('/')}/{name}.parquet" for name in INPUTS], [args.output])
        write_table(getattr(jobs, args.name)(spark, args.input), args.output)
        print(f"{args.name} written to {args.output}")


if __name__ == "__main__":
    main()
