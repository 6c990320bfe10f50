"""Run one warehouse job from the command line.

    python -m ticketyard rebuild_warehouse /path/to/exports
    python -m ticketyard top_affiliates /path/to/exports --show 10
    python -m ticketyard sales_by_location /path/to/exports --output /path/to/out --format parquet

The Spark session comes from the environment (spark-submit settings or a local
default); the job's result is shown, or written to ``--output``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import jobs
from .streaming import jobs as streaming


def job_names() -> list[str]:
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    names += [n for n in dir(streaming) if n.startswith("stream_")]
    return sorted(set(names))


def find(name: str):
    module = streaming if name.startswith("stream_") else jobs
    job = getattr(module, name, None)
    if job is None or not callable(job):
        raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(job_names())}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticketyard", description="Run one ticket warehouse job.")
    parser.add_argument("job", help="job name, e.g. rebuild_warehouse or top_affiliates")
    parser.add_argument("data_dir", help="folder holding ticket_rows.parquet, ticket_rows_next.parquet, ...")
    parser.add_argument("--output", help="write the result to this new folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ticketyard-{args.job}").getOrCreate()
    result = find(args.job)(spark, args.data_dir)
    if args.output:
        # never replace what is already at a path given on the command line
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
