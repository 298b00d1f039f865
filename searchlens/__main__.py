"""Run one job from the command line.

    python -m searchlens service_metrics /data/search-logs --show 20
    python -m searchlens cost_by_user /data/search-logs --out /data/reports/cost_by_user

Without ``--out`` the first rows are printed; with it the result is written
as parquet (overwriting that folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from searchlens import build_session
from searchlens.plans import jobs, upkeep
from searchlens.streaming import consumers


def available() -> dict:
    found = {}
    for module in (jobs, upkeep, consumers):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    registry = available()
    parser = argparse.ArgumentParser(prog="python -m searchlens", description="Run a searchlens job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
