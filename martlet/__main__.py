"""Command line: load the mart or run one job.

    python -m martlet load SOURCE_DIR [--out MART_DIR]
    python -m martlet run JOB SOURCE_DIR [--out RESULT_DIR] [--show N]
    python -m martlet list

Runs under ``spark-submit`` as well; the session comes from the usual
Spark configuration (set ``spark.checkpoint.dir`` to shared storage).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from martlet import jobs


def job_names() -> list[str]:
    """Every job: public functions of ``martlet.jobs`` taking (spark, source_dir)."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martlet", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load the whole mart and print the audit")
    load.add_argument("source_dir")
    load.add_argument("--out", help="folder for the mart (default: a new folder in the workspace)")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("source_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName("martlet").getOrCreate()
    if args.command == "load":
        from martlet.plans.load import MartBuild
        from martlet.sources.tables import SourceTables, write_table
        build = MartBuild(SourceTables(spark, args.source_dir), args.out)
        written = build.write_all()
        audit = jobs.audit_counts(build, written)
        write_table(audit, f"{build.out_dir}/load_audit")
        print(f"mart written to {build.out_dir}")
        spark.read.parquet(f"{build.out_dir}/load_audit").orderBy("table_name").show(20, False)
        return 0
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
        print(f"result written to {args.out}")
    if args.show:
        result.show(args.show, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
