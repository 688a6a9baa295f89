"""Run one job from the command line.

    python -m eventide items.hot_items_top_n /data/shop --show 20
    python -m eventide ads.ad_pv_uv_upsert /data/shop --output /data/out/pv_uv

The job is ``<module>.<function>`` in ``eventide.plans``; its result is shown
or written as Parquet.  Spark settings come from the usual ``spark-submit``
or ``spark-defaults.conf``; stateful jobs need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from eventide.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventide")
    parser.add_argument("job", help="<module>.<function> in eventide.plans")
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"eventide.plans.{module_name}"), function_name)
    spark = build_session(app_name=f"eventide {args.job}")
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
