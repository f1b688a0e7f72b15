"""Run one job from the command line.

    python -m linkpulse <query> <data_dir> [--out PATH] [--show N] [--master URL]

``<query>`` is the name of a ``*_query`` function in ``linkpulse.plans``
(without the suffix), e.g. ``pagerank`` or ``trending_words``. The result is
written as Parquet to ``--out`` or shown on the console.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ("graph", "interactions", "tweets", "requests", "numbers", "metrics",
                "transactional", "vehicles", "rankings", "activity", "campaigns", "notices")


def find_query(name: str):
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"linkpulse.plans.{mod_name}")
        fn = getattr(mod, f"{name}_query", None)
        if fn is not None:
            return fn
    return None


def available() -> list[str]:
    names = []
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"linkpulse.plans.{mod_name}")
        names += [n[: -len("_query")] for n in dir(mod) if n.endswith("_query")]
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m linkpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="job name; 'list' prints all names")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.query == "list":
        print("\n".join(available()))
        return 0
    fn = find_query(args.query)
    if fn is None or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data_dir; try 'list'")
    from linkpulse.session import build_session

    spark = build_session(args.master)
    df = fn(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
