"""Run one job over a folder of Parquet tables and write its result.

    python -m docspark JOB TABLES_DIR [--out PATH] [--master local[*]] [--show N]

``JOB`` is a job name such as ``amount_due_by_buyer`` (any ``*_job`` function of
``docspark.plans`` or ``docspark.streaming.jobs``); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import sys

from docspark.plans import acceptance, corpus, documents, invoices, responses, stages
from docspark.streaming import jobs as streams

MODULES = (stages, streams, corpus, documents, responses, acceptance, invoices)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m docspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    from docspark.session import build_session
    spark = build_session(args.master or "local[*]")
    df = available[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
