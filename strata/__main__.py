"""Run one lake job from the command line.

    python -m strata layers.gold_sales_monthly /data/landed --show 20
    python -m strata reports.sql_monthly_revenue /data/landed --csv /data/results/july

The job is ``<module>.<function>`` under ``strata.jobs``; it receives the session
and the folder of landed tables, and its result is shown or written as CSV.
"""

from __future__ import annotations

import argparse
import importlib

from strata.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run a strata job.")
    parser.add_argument("job", help="job as <module>.<function>, e.g. layers.gold_sales_monthly")
    parser.add_argument("tables_dir", help="folder holding the landed tables (or a landing root)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--csv", help="write the result as header CSV to this new folder instead")
    parser.add_argument("--lake-root", help="shared folder for the tables jobs store (strata.lake.root)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"strata.jobs.{module_name}"), function_name)
    extra = {"strata.lake.root": args.lake_root} if args.lake_root else None
    spark = build_session(args.master, f"strata {args.job}", extra=extra)
    result = job(spark, args.tables_dir)
    if args.csv:
        from strata.sources.sinks import write_csv
        write_csv(result, args.csv)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
