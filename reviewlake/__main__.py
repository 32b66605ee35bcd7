"""Command-line entry point: ``python -m reviewlake <command> ...`` (or spark-submit this file).

Commands:
  daily-run  TABLES WORKSPACE RUN        extract, prepare, load, publish and test one run day
  restart    TABLES WORKSPACE            finish batches a stopped run left behind
  marts      TABLES OUT                  write the six dashboard marts as Parquet under OUT
  tests      TABLES                      print the thirteen data tests
"""

from __future__ import annotations

import argparse

from reviewlake.plans import checks, jobs
from reviewlake.session import build_session
from reviewlake.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewlake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-run")
    daily.add_argument("tables")
    daily.add_argument("workspace")
    daily.add_argument("run")
    restart = sub.add_parser("restart")
    restart.add_argument("tables")
    restart.add_argument("workspace")
    out = sub.add_parser("marts")
    out.add_argument("tables")
    out.add_argument("out")
    tests = sub.add_parser("tests")
    tests.add_argument("tables")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily-run":
        ws = jobs.Workspace.over_snapshot(spark, args.tables, root=args.workspace)
        jobs.daily_run(ws, args.run).show(100, truncate=False)
    elif args.command == "restart":
        ws = jobs.Workspace.over_snapshot(spark, args.tables, root=args.workspace)
        prepared = jobs.prepare_pending_raw_batches(ws)
        loaded = jobs.load_pending_prep_batches(ws)
        print(f"prepared {prepared.ledger_rows.count()} batches, "
              f"loaded {loaded.inserted.count()} reviews")
    elif args.command == "marts":
        t = Tables(spark, args.tables)
        for name, df in checks.dashboard_marts(t.reviews, t.products, t.short_names).items():
            df.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{name}")
    elif args.command == "tests":
        checks.run_quality_tests(spark, args.tables).show(20, truncate=False)


if __name__ == "__main__":
    main()
