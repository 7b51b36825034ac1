"""Run one job over an extract and write its result as Parquet.

    spark-submit --py-files certloom.zip certloom/__main__.py department_gaps /data/x /out/gaps
    python -m certloom compliance_report /data/x /out/report --set as_of=2025-03-31 --set course=SAF-101
    python -m certloom enroll_employees /data/x /out/enrolled --runs /data/x-runs
    python -m certloom --list

The session comes from the environment (``spark-submit`` settings, or a local
session when run with plain Python); ``spark.checkpoint.dir`` should name
shared storage for the jobs that write snapshots or checkpoints.
"""

from __future__ import annotations

import argparse
import sys

from certloom import catalog
from certloom.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="certloom", description="Run a training-compliance job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("extract", nargs="?", help="folder holding the extract's <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs with their options and exit")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the result folder")
    parser.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE", help="a job option (see --list)")
    parser.add_argument("--runs", metavar="FOLDER", help="build on the write jobs stored in this folder, and add to them")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(" ".join([name, *catalog.options(name)]) for name in sorted(catalog.JOB_PATHS)))
        return 0
    if not (args.job and args.extract and args.output):
        parser.error("job, extract and output are required")
    if args.job not in catalog.JOB_PATHS:
        parser.error(f"unknown job {args.job!r}; see --list")
    values = dict(pair.partition("=")[::2] for pair in args.set)
    if values.keys() - catalog.options(args.job).keys():
        parser.error(f"{args.job} takes these options: {', '.join(catalog.options(args.job)) or 'none'}")
    spark = build_session(app_name=f"certloom-{args.job}")
    catalog.run(args.job, spark, args.extract, values, args.runs).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
