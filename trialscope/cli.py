"""Command line: list the registry queries, or run one over a folder of tables.

    python -m trialscope list
    python -m trialscope run top_conditions --tables /data/registry --show 10
    python -m trialscope report --csv /data/download.csv --show 100
    spark-submit trialscope/cli.py run latest_trial_versions --tables /data/registry \\
        --output /data/out/current --format parquet

The session comes from `SparkSession.builder.getOrCreate()`, so master,
resources and `spark.checkpoint.dir` are whatever spark-submit (or the
environment) configured; the web UI is turned off for these batch runs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from trialscope.catalog import QUERIES, describe
from trialscope.plans.report import analysis_report_from_csv
from trialscope.sources.csv_files import write_csv


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialscope", description="Registry export queries on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")
    run = commands.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True, help="folder holding trial_export and the lookup tables")
    report = commands.add_parser("report", help="profile a CSV download and answer the four questions")
    report.add_argument("--csv", required=True, help="export CSV file, or a folder of them")
    for command in (run, report):
        command.add_argument("--output", help="folder to write the result to (must not exist)")
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        command.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            print(f"{name}: {describe(name)}")
        return 0
    spark = (
        SparkSession.builder.appName(f"trialscope-{getattr(args, 'query', args.command)}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "report":
        result = analysis_report_from_csv(spark, args.csv)
    else:
        result = QUERIES[args.query](spark, args.tables)
    if args.output is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
