"""Run a job by name: ``python -m kpiflow <job> <tables folder> [--out folder] [--param name=value ...]``.

The result is written as Parquet to ``--out`` (or shown when no output is
given). Parameter values are read as JSON when they parse (numbers, lists,
true/false) and as text otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from kpiflow.plans import (archive_metrics, audits, chain, documents, inventory, maintenance, messages, network, returns, social,
                           streams, transfers, warehouse)

MODULES = [inventory, chain, transfers, warehouse, documents, social, messages, archive_metrics, network, returns, audits, maintenance, streams]


def jobs() -> dict:
    """Every public job: functions of (spark, root, ...) defined in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kpiflow", description="Run a kpiflow job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list' to show them")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    from kpiflow.session import build_session

    spark = build_session(master=args.master)
    result = available[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
