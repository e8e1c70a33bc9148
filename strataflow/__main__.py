"""Command line: list the jobs, run one over a tables folder, or lint the contract catalog.

    python -m strataflow list
    python -m strataflow run JOB TABLES_DIR [--show N] [--output DIR]
    python -m strataflow load TABLES_DIR STORE [--seed] [--today DAY] [--fresh-until DAY]   # exit 1 if a gate failed
    python -m strataflow compact STORE        # silver with one row per coin and day in few files
    python -m strataflow enforce TABLES_DIR   # exit 1 if stored data break a declared rule
    python -m strataflow lint TABLES_DIR      # exit 1 on findings or no contract file
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from strataflow.plans import bronze, contracts, gold, history, loads, market, operations, planning, reconcile, silver, streams

_MODULES = (bronze, silver, gold, reconcile, planning, contracts, operations, history, market, loads, streams)


def jobs() -> dict:
    """Public functions of the plan modules whose first parameters are ``(spark, tables_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strataflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    load = sub.add_parser("load")
    load.add_argument("tables_dir", help="holds run_requests and landed_objects")
    load.add_argument("store", help="folder of the silver and gold stores")
    load.add_argument("--seed", action="store_true", help="first fill both stores from silver_files and gold_metrics")
    load.add_argument("--today", type=dt.date.fromisoformat)
    load.add_argument("--fresh-until", type=dt.date.fromisoformat, help="fail unless gold reaches this day")
    compact = sub.add_parser("compact")
    compact.add_argument("store", help="folder of the stores")
    enforce = sub.add_parser("enforce")
    enforce.add_argument("tables_dir")
    lint = sub.add_parser("lint")
    lint.add_argument("tables_dir")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    from strataflow.session import build_session

    spark = build_session()
    if args.command == "lint":
        from strataflow.operators.contracts import ContractLintError

        try:
            contracts.contract_lint(spark, args.tables_dir, fail=True)
        except ContractLintError as err:
            print(f"contract validation failed: {err}")
            return 1
        print("contract validation passed")
        return 0

    if args.command == "enforce":
        from strataflow.operators.contract_rules import ContractBroken

        try:
            contracts.contract_enforcement(spark, args.tables_dir, fail=True)
        except ContractBroken as err:
            print(err)
            return 1
        return 0

    if args.command == "compact":
        from strataflow.plans.pipeline import Layout
        from strataflow.sources import silver as silver_store

        kept = silver_store.compact(spark, Layout(args.store).silver)
        print(f"{kept.count()} silver rows")
        return 0

    if args.command == "load":
        return _load(spark, args)

    registry = jobs()
    if args.job not in registry:
        print(f"unknown job {args.job}; see 'python -m strataflow list'", file=sys.stderr)
        return 2
    df = registry[args.job](spark, args.tables_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=80)
    return 0


def _load(spark, args: argparse.Namespace) -> int:
    """Load all requested runs into a lasting store; 1 if any gate failed."""
    from strataflow.plans import pipeline
    from strataflow.sources import tables

    layout = pipeline.Layout(args.store)
    if args.seed:
        pipeline.seed_silver(tables.silver_files(spark, args.tables_dir), layout)
        pipeline.seed_gold(tables.gold_metrics(spark, args.tables_dir), layout)
    run_name = f"load-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}"
    runs, landed = tables.run_requests(spark, args.tables_dir), tables.landed_objects(spark, args.tables_dir)
    result = pipeline.load_landed_runs(spark, runs, landed, layout, run_name, args.today, fresh_until=args.fresh_until)
    result.report.orderBy("run_id").show(50, truncate=False)
    for problem in result.problems:
        print(problem, file=sys.stderr)
    return 1 if result.problems else 0


if __name__ == "__main__":
    sys.exit(main())
