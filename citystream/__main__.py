"""Run one ready-made query over a data folder.

    python -m citystream taxi.borough_distance_stats /data/folder [--show 20] [--out /path/result]

The query is ``<module>.<function>`` from :mod:`citystream.plans`; with
``--out`` the result is written as Parquet (replacing earlier output),
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from citystream.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m citystream")
    parser.add_argument("query", help="module.function in citystream.plans, e.g. taxi.borough_trip_counts")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.query.rpartition(".")
    job = getattr(importlib.import_module(f"citystream.plans.{module_name}"), func_name)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
