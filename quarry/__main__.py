"""Run one job from the command line.

    python -m quarry courses.course_popularity /data/tables --output /data/out/popularity
    spark-submit --py-files quarry.zip quarry/__main__.py loans.loan_describe /data/tables --show 20

The job is named ``<module>.<function>`` under ``quarry.plans``. Its result is
written as Parquet to ``--output`` (which must not exist) and/or printed with
``--show``. The session comes from ``spark-submit`` or, when run directly,
from ``quarry.session.build_session``.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> under quarry.plans, e.g. courses.course_popularity")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as <module>.<function>")
    job = getattr(importlib.import_module(f"quarry.plans.{module_name}"), function_name)

    from quarry.session import build_session

    spark = build_session(app_name=f"quarry {args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
