"""Run one job and write its result: ``python -m yearpanel JOB DATA_DIR OUT_PATH``.

Meant for ``spark-submit``: the session comes from the submit settings; the
result is written as Parquet to ``OUT_PATH``, replacing earlier output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from yearpanel.plans import areas, deliveries, exports, history, ingest, labels, releases, series, snapshots, summary, trends
from yearpanel.streaming import deadlines
from yearpanel.streaming import releases as streams

JOB_MODULES = [ingest, history, summary, releases, labels, series, trends, areas, snapshots, exports, deliveries, streams, deadlines]


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="yearpanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. trend_curves or current_panel")
    parser.add_argument("data_dir", help="folder with case_rows, suspect_rows, areas and panel_snapshots")
    parser.add_argument("out_path", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"yearpanel-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.out_path)


if __name__ == "__main__":
    main(sys.argv[1:])
