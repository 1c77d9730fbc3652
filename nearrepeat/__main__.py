"""Command line: ``python -m nearrepeat <job> <tables-folder> [--out path]``."""

from __future__ import annotations

import argparse
import inspect

from nearrepeat import jobs
from nearrepeat.session import local_session


def _jobs() -> dict:
    return {n[:-4]: f for n, f in inspect.getmembers(jobs, inspect.isfunction) if n.endswith("_job")}


def main() -> None:
    table = _jobs()
    ap = argparse.ArgumentParser(prog="nearrepeat", description="Run a nearrepeat job over a folder of tables.")
    ap.add_argument("job", nargs="?", choices=sorted(table))
    ap.add_argument("folder", nargs="?")
    ap.add_argument("--out", help="write the result as parquet here instead of printing a sample")
    ap.add_argument("--list", action="store_true", help="list the jobs")
    args = ap.parse_args()
    if args.list or not args.job:
        for name, f in sorted(table.items()):
            print(f"{name:32s} {(f.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = local_session()
    df = table[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
