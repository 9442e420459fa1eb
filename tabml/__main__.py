"""Run one job from the command line and write its result as Parquet.

    python -m tabml tabml.plans.scoring:auc_per_run /data/tables /data/out/auc

The job is named as ``module:function``; every job takes (spark, folder).
Jobs that write state or models use the session's checkpoint folder, set
with ``--work`` (or ``spark.checkpoint.dir`` in the Spark configuration).
"""

from __future__ import annotations

import argparse
import importlib

from tabml.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabml", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function, e.g. tabml.plans.scoring:auc_per_run")
    parser.add_argument("folder", help="folder holding one <table>.parquet per input table")
    parser.add_argument("output", help="where to write the job's result as Parquet")
    parser.add_argument("--work", help="shared work folder for checkpoints, models and state")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)
    spark = build_session(args.master)
    if args.work:
        spark.sparkContext.setCheckpointDir(args.work)
    job(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
