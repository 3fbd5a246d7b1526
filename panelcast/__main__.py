"""Run one job on a folder of input tables.

    python -m panelcast JOB DATA_DIR [--output PATH] [--show N] [--master URL]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet.  On a cluster, submit this module with ``spark-submit``
and leave ``--master`` out.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from panelcast.jobs import JOBS
from panelcast.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"panelcast-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
