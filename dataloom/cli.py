"""Command line: run one job over a folder of input tables and save its result as Parquet.

    spark-submit dataloom/cli.py JOB INPUT_DIR OUTPUT_DIR
    python -m dataloom.cli --list

A job is any function of ``(spark, base)`` in ``dataloom.plans`` that returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

PLAN_MODULES = ["retail", "purchases", "staff", "logs", "media", "orders", "insurance", "profiles", "sensors",
                "crm", "quotes", "streams", "baskets", "identity", "campaigns"]


def jobs() -> dict[str, Callable]:
    """Every public job of the plan modules, by name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"dataloom.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.input_dir or not args.output_dir:
        parser.error("give a known JOB, an INPUT_DIR and an OUTPUT_DIR")
    from dataloom.session import build_session
    spark = build_session(app_name=f"dataloom-{args.job}")
    registry[args.job](spark, args.input_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
